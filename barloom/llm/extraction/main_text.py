"""Main text extraction: score DOM nodes, then select a subset consistent with the tree."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.llm.batches import iter_run_slices, with_computed_columns
from barloom.llm.extraction.boosting import BoostedTrees
from barloom.llm.extraction.dom import DomForest
from barloom.llm.extraction.features import extract_node_features
from barloom.llm.extraction.layouts import generate_synthetic_pages
from barloom.llm.training import sigmoid


@dataclass(frozen=True)
class Extractor:
    """Boosted trees predicting the log-odds that a node has main text, given that its parent does."""

    trees: BoostedTrees

    @classmethod
    def fit(
        cls, labelled_pages: Sequence[tuple[str, str]] = (), *, composed: int = 3_000
    ) -> "Extractor":
        """Train on labelled (HTML, main text) pairs plus ``composed`` synthetic pages."""
        pages, main_texts = zip(
            *labelled_pages, *generate_synthetic_pages(composed), strict=True
        )
        forest = DomForest(pages)
        main_text_by_root = dict(zip(forest.roots.tolist(), main_texts, strict=True))
        node_texts = zip(forest.texts, forest.root.tolist(), strict=True)
        is_main = [
            bool(text) and " ".join(text.split()) in main_text_by_root[root]
            for text, root in node_texts
        ]
        labels = forest.subtree_sums(np.array(is_main)) > 0
        train_mask = labels[forest.parent] | (forest.depth == 0)
        return cls(
            BoostedTrees.fit(
                extract_node_features(forest)[train_mask], labels[train_mask]
            )
        )

    def main_texts(self, pages: Sequence[str | None]) -> list[str]:
        """Return the main text of each page in a batch."""
        forest = DomForest(pages)
        margins = self.trees.margins(extract_node_features(forest))
        return forest.page_texts(decode(forest.parent, forest.depth, margins))


def decode(parents: np.ndarray, depths: np.ndarray, margins: np.ndarray) -> np.ndarray:
    """Return the mask of selected nodes that minimizes the expected number of errors.

    A node's probability is the product of the conditional probabilities on its path from the root.
    It never increases with depth, so dropping a node drops all its descendants, however many.
    """
    order = np.argsort(depths, kind="stable")
    probabilities = sigmoid(margins)
    for level in list(iter_run_slices(depths[order]))[1:]:
        probabilities[order[level]] *= probabilities[parents[order[level]]]
    return probabilities > 0.5


def with_main_text(pages: DataFrame, extractor: Extractor) -> DataFrame:
    """Add the main ``text`` extracted from ``html``, and its length in code points as ``n_chars``.

    Character references are decoded, whitespace is collapsed, and blocks are joined with single
    spaces in document order. No shuffle is required.

    A page that is null, empty or has no article yields an empty string. Malformed markup is parsed
    on a best-effort basis, and there is no limit on page length or nesting depth. Rows are processed
    independently, including duplicates. Empty input produces empty output. Other columns are
    preserved unless an output column has the same name.
    """

    def extract_text(html: pa.Array) -> dict[str, pa.Array]:
        return {"text": pa.array(extractor.main_texts(html.to_pylist()), pa.string())}

    extracted_df = with_computed_columns(
        pages, extract_text, {"text": "string"}, "html"
    )
    return extracted_df.withColumn("n_chars", F.length("text").cast("long"))
