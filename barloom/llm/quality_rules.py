"""Document quality filtering with count-based heuristics and a calibrated quality model."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.llm.batches import with_computed_columns
from barloom.llm.quality_model import QualityModel
from barloom.llm.words import (
    RollingHash,
    Words,
    interval_mask,
    segment_sums,
    hash_spans,
)

SYMBOLS = b"#*$%&|<>"

_REPEAT_WINDOW = 3
_STATISTICS_SCHEMA = {
    "n_words": "bigint",
    "word_chars": "bigint",
    "n_symbols": "bigint",
    "n_dup_lines": "bigint",
    "n_repeat_words": "bigint",
    "probability": "double",
}


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds a document must meet to be kept, independent of the rest of the corpus."""

    min_words: int = 50
    max_repeat_percent: int = 50
    min_probability: float = 0.5


def with_quality_verdict(
    documents: DataFrame,
    model: QualityModel,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add the :func:`compute_text_statistics` counts, ``probability``, ``base_failed`` and ``kept``.

    ``base_failed`` flags texts that are too short or too repetitive. ``kept`` flags the remaining
    texts whose predicted probability meets the threshold. No shuffle is required.

    A null text is treated as empty: its counts are 0 and it fails. Long texts are not truncated.
    Each row, including duplicates, is evaluated independently from its text. Empty input produces
    empty output. Other columns are preserved unless an output column has the same name.
    """

    def compute_metrics(texts: pa.Array) -> dict[str, np.ndarray]:
        return compute_text_statistics(texts) | {
            "probability": model.probabilities(texts)
        }

    n_words = F.col("n_words")
    is_repetitive = (
        100 * F.col("n_repeat_words") > thresholds.max_repeat_percent * n_words
    )
    fails_rules = (n_words < thresholds.min_words) | is_repetitive
    passes_model = F.col("probability") >= thresholds.min_probability
    scored = with_computed_columns(
        documents, compute_metrics, _STATISTICS_SCHEMA, "text"
    )
    return scored.withColumns(
        {"base_failed": fails_rules, "kept": ~fails_rules & passes_model}
    )


def filter_by_quality(
    documents: DataFrame,
    model: QualityModel,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the rows that :func:`with_quality_verdict` marks as ``kept``, unchanged."""
    packed = documents.select("text", F.struct("*").alias("document"))
    return (
        with_quality_verdict(packed, model, thresholds)
        .filter("kept")
        .select("document.*")
    )


def compute_text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute word, symbol and repetition counts for each text in a block.

    ``n_words`` and ``word_chars`` count words and their code points. ``n_symbols`` counts
    :data:`SYMBOLS` characters, ``n_dup_lines`` counts non-blank lines that duplicate an earlier
    line, and ``n_repeat_words`` counts words in a trigram that occurs more than once in the text.
    """
    words = Words.of(texts)
    whitespace_counts = (
        np.diff(words.text_bounds)
        - 1
        - segment_sums(words.ends - words.starts, words.bounds)
    )
    symbol_offsets = np.flatnonzero(
        np.logical_or.reduce([words.data == symbol for symbol in SYMBOLS])
    )
    return {
        "n_words": words.counts(),
        "word_chars": pc.utf8_length(texts).fill_null(0).to_numpy() - whitespace_counts,
        "n_symbols": np.diff(np.searchsorted(symbol_offsets, words.text_bounds)),
        "n_dup_lines": _count_duplicate_lines(words),
        "n_repeat_words": _count_repeated_words(words),
    }


def _count_duplicate_lines(words: Words) -> np.ndarray:
    ends = np.flatnonzero(words.data == ord("\n"))
    starts = np.concatenate([[0], ends[:-1] + 1])
    has_word = np.searchsorted(words.starts, starts) < np.searchsorted(
        words.starts, ends
    )
    starts, ends = starts[has_word], ends[has_word]
    text_indices = np.searchsorted(words.text_bounds, starts, side="right") - 1
    _, duplicate_lines = _find_duplicate_pairs(
        hash_spans(words.data, starts, ends), text_indices
    )
    return np.bincount(text_indices[duplicate_lines], minlength=len(words.bounds) - 1)


def _count_repeated_words(words: Words) -> np.ndarray:
    text_indices, starts = words.windows(_REPEAT_WINDOW)
    hashes = RollingHash(words.hashes())(starts, starts + _REPEAT_WINDOW)
    starts = starts[np.concatenate(_find_duplicate_pairs(hashes, text_indices))]
    return segment_sums(
        interval_mask(starts, starts + _REPEAT_WINDOW, len(words.starts)), words.bounds
    )


def _find_duplicate_pairs(
    hashes: np.ndarray, text_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return index pairs with the same hash and text; ``n`` occurrences yield ``n - 1`` pairs."""
    keys = hashes + (text_indices.view(np.uint64) << 40)
    order = np.argsort(keys)
    pair_starts = np.flatnonzero(np.diff(keys[order]) == 0)
    return order[pair_starts], order[pair_starts + 1]
