"""Shared helpers for the quality models: bounded sampling of labelled texts, and the sigmoid."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


@dataclass(frozen=True)
class TrainingExamples:
    """Full texts with binary labels, in a deterministic pseudo-random order."""

    texts: pa.Array
    labels: np.ndarray

    def prior_margin(self) -> float:
        """Return the smoothed log-odds of the positive class, or 0 if there are no examples."""
        return float(np.log((self.labels.sum() + 1) / ((1 - self.labels).sum() + 1)))


def sample_examples(
    documents: DataFrame,
    labels: DataFrame,
    *,
    label: str = "quality",
    max_rows: int = 4_000,
    max_text_bytes: int = 32_768,
) -> TrainingExamples:
    """Sample up to ``max_rows`` labelled documents by the hash of their ids.

    Texts larger than ``max_text_bytes`` are excluded, so the product of the two limits bounds
    training memory. Labels are sampled first and broadcast to avoid shuffling the corpus.
    Rows with a null id, null text or a label other than 0 or 1 are dropped, as are ids with
    conflicting labels. Duplicate rows count once.
    """
    sort_keys = (F.xxhash64("doc_id"), "doc_id")
    sampled_labels_df = (
        labels.filter(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min(label).cast("int").alias("label"), F.max(label).alias("highest"))
        .filter("label = highest")
        .orderBy(*sort_keys)
        .limit(max_rows)
    )
    sample = (
        documents.select("doc_id", "text")
        .filter(F.octet_length("text") <= max_text_bytes)
        .join(F.broadcast(sampled_labels_df), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
        .withColumn("draw", sort_keys[0])
        .toArrow()
        .sort_by([("draw", "ascending"), ("doc_id", "ascending")])
    )
    return TrainingExamples(sample["text"].combine_chunks(), sample["label"].to_numpy())
