"""A fastText-style classifier that averages embeddings of hashed word and character n-grams.

The model follows Joulin et al., "Bag of Tricks for Efficient Text Classification" (2017).
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.llm.batches import with_computed_columns
from barloom.llm.ngrams import NUM_BUCKETS, NgramShares, build_ngram_bags
from barloom.llm.training import TrainingExamples

# Averaging over thousands of n-grams leaves each embedding with only a small gradient, so
# embeddings use a higher learning rate.
_EMBEDDING_RATE_FACTOR = 300


@dataclass(frozen=True)
class SubwordClassifier:
    """One embedding per n-gram bucket, with a softmax layer over each text's mean embedding."""

    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def fit(
        cls,
        examples: TrainingExamples,
        *,
        dimensions: int = 8,
        epochs: int = 6,
        min_steps: int = 6_000,
        learning_rate: float = 0.05,
        seed: int = 0,
    ) -> "SubwordClassifier":
        """Train with SGD, one text per step, decaying the learning rate linearly to zero.

        Small training sets run for extra epochs to reach ``min_steps``. If only one label is
        present, the model predicts the smoothed prior for every text; with no examples, 0.5.
        """
        rng = np.random.default_rng(seed)
        labels = examples.labels
        embeddings = np.zeros((NUM_BUCKETS, dimensions), np.float32)
        output = rng.normal(0, dimensions**-0.5, (dimensions, 2)).astype(np.float32)
        bias = np.array([0, examples.prior_margin()], np.float32)
        if len(set(labels.tolist())) < 2:
            return cls(embeddings, output, bias)
        features = build_ngram_bags(examples.texts)
        num_epochs = max(epochs, math.ceil(min_steps / len(labels)))
        sample_order = np.concatenate(
            [rng.permutation(len(labels)) for _ in range(num_epochs)]
        )
        step_sizes = np.linspace(
            learning_rate, 0, len(sample_order), endpoint=False, dtype=np.float32
        )
        for row, step_size in zip(sample_order, step_sizes, strict=True):
            buckets, frequencies = features[row]
            vectors = embeddings.take(buckets, axis=0)
            mean_embedding = frequencies @ vectors
            error = softmax(mean_embedding @ output + bias)
            error[labels[row]] -= 1
            error *= step_size
            vectors -= (
                frequencies[:, None]
                @ (_EMBEDDING_RATE_FACTOR * output @ error)[None, :]
            )
            embeddings[buckets] = vectors
            output -= np.outer(mean_embedding, error)
            bias -= error
        return cls(embeddings, output, bias)


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def with_quality_score(
    documents: DataFrame, model: SubwordClassifier, threshold: float = 0.5
) -> DataFrame:
    """Add ``score`` (the probability of label 1) and ``predicted`` (1 if ``score >= threshold``).

    Null and empty texts have a zero mean embedding, so their score depends only on the bias. Long
    texts are not truncated. Each row, including duplicates, is scored independently from its text.
    Empty input produces empty output. Other columns are preserved unless an output column has the
    same name.
    """
    # Averaging commutes with the output layer, so tasks need only two logits per bucket rather
    # than the full embedding.
    bucket_logits = np.ascontiguousarray((model.embeddings @ model.output).T)
    bias = model.bias

    def score_batch(texts: pa.Array) -> dict[str, np.ndarray]:
        matrix = NgramShares.of(texts)
        terms = (
            class_logits.take(matrix.buckets) * matrix.shares
            for class_logits in bucket_logits
        )
        logits = [matrix.row_sums(class_terms) for class_terms in terms]
        return {"score": softmax(np.column_stack(logits) + bias.astype(float))[:, 1]}

    scored = with_computed_columns(documents, score_batch, {"score": "double"}, "text")
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
