"""Partition-local steps of substring deduplication. Positions are zero-based word offsets."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from barloom.llm.batches import iter_text_blocks, rebatch_by_key
from barloom.llm.fm_index import FmIndex
from barloom.llm.words import (
    RollingHash,
    Words,
    interval_mask,
    counts_to_offsets,
    concat_ranges,
    segment_sums,
)

Batches = Iterable[pa.RecordBatch]


def anchored_passages(batches: Batches, window: int) -> Iterator[pa.RecordBatch]:
    """Split each text into overlapping passages: runs of consecutive windows with the same anchor.

    A window's anchor is its minimizer, the minimum hash over its n-grams of a third of the window
    length. Identical windows therefore have the same anchor regardless of position. A passage is
    always shorter than two windows.
    """
    ngram_size = max(window // 3, 1)
    ngrams_per_window = window - ngram_size + 1
    for block in iter_text_blocks(batches):
        words = Words.of(block["text"])
        text_indices, starts = words.windows(window)
        if not len(starts):
            continue
        rolling_hash = RollingHash(words.hashes())
        ngram_starts = np.arange(len(words.starts) - ngram_size + 1)
        anchors = _sliding_minimum(
            rolling_hash(ngram_starts, ngram_starts + ngram_size), ngrams_per_window
        )[starts]
        run_boundaries = (
            np.flatnonzero((np.diff(anchors) != 0) | (np.diff(text_indices) != 0)) + 1
        )
        run_lengths = np.diff(run_boundaries, prepend=0, append=len(starts))
        first_windows = np.flatnonzero(
            concat_ranges(np.zeros_like(run_lengths), run_lengths) % ngrams_per_window
            == 0
        )
        ends = starts[np.append(first_windows[1:], len(starts)) - 1] + window
        text_indices = text_indices[first_windows]
        starts = starts[first_windows]
        yield _append_columns(
            block.drop_columns("text").take(text_indices),
            start=(starts - words.bounds[text_indices]).astype(np.int32),
            end=(ends - words.bounds[text_indices]).astype(np.int32),
            anchor=anchors[first_windows].view(np.int64),
            wording=rolling_hash(starts, ends).view(np.int64),
        )


def passage_texts(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Explode the ``wanted`` list into one row per span, with the ``text`` that the span covers."""
    for block in iter_text_blocks(batches):
        words = Words.of(block["text"])
        spans = block["wanted"]
        starts, ends = _word_spans(words, spans)
        starts = words.starts[starts]
        ends = words.ends[ends - 1]
        texts = _to_string_array(
            words.data[concat_ranges(starts, ends - starts)],
            counts_to_offsets(ends - starts),
        )
        span_rows = pa.RecordBatch.from_struct_array(spans.flatten())
        yield _append_columns(span_rows.drop_columns(["start", "end"]), text=texts)


def repeated_intervals(
    batches: Batches, window: int, shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield the maximal intervals of at least ``window`` words shared with earlier passages.

    Passages must be sorted by anchor. They are indexed in shards that never split an anchor, then
    queried against the FM-index. The earliest passage of each anchor is not queried, since it
    cannot contain a duplicate.
    """
    for shard in rebatch_by_key(batches, "anchor", shard_bytes):
        words = Words.of(shard["text"])
        encoded = pc.dictionary_encode(pa.array(words.hashes()))
        symbols = encoded.indices.to_numpy()
        doc_ranks = np.unique_inverse(
            shard["doc_id"].to_numpy()
        ).inverse_indices.astype(np.int32)
        index = FmIndex(symbols, words.bounds, doc_ranks, len(encoded.dictionary))

        query_rows = np.flatnonzero(
            shard["doc_id"].to_numpy() > shard["earliest"].to_numpy()
        )
        word_counts = words.counts()[query_rows]
        query_offsets = counts_to_offsets(word_counts)
        query_symbols = symbols[concat_ranges(words.bounds[query_rows], word_counts)]
        match_lengths = index.matching_statistics(
            query_symbols, query_offsets, doc_ranks[query_rows]
        )
        match_positions = np.flatnonzero(
            (match_lengths >= window) & (np.diff(match_lengths, prepend=0) != -1)
        )
        passage_indices = (
            np.searchsorted(query_offsets, match_positions, side="right") - 1
        )
        starts = (match_positions - query_offsets[passage_indices]).astype(np.int32)
        matches = shard.select(["anchor", "wording"]).take(query_rows[passage_indices])
        yield _append_columns(
            matches, start=starts, end=starts + match_lengths[match_positions]
        )


def window_hashes(batches: Batches, window: int) -> Iterator[pa.RecordBatch]:
    """Yield one row per sliding window of each text, with its ``start`` and ``window_hash``."""
    for block in iter_text_blocks(batches):
        words = Words.of(block["text"])
        text_indices, starts = words.windows(window)
        yield _append_columns(
            block.drop_columns("text").take(text_indices),
            start=(starts - words.bounds[text_indices]).astype(np.int32),
            window_hash=RollingHash(words.hashes())(starts, starts + window).view(
                np.int64
            ),
        )


def cut_spans(texts: pa.Array, spans: pa.Array) -> dict[str, np.ndarray | pa.Array]:
    """Remove the words in each span along with their trailing whitespace. Spans may overlap."""
    words = Words.of(texts)
    is_removed = interval_mask(*_word_spans(words, spans), len(words.starts))
    text_indices, _ = words.windows(1)
    continues_span = (
        is_removed[1:] & is_removed[:-1] & (text_indices[1:] == text_indices[:-1])
    )
    first_words = np.flatnonzero(is_removed & ~np.append(False, continues_span))
    last_words = np.flatnonzero(is_removed & ~np.append(continues_span, False))
    text_indices, separator_offsets = (
        text_indices[first_words],
        words.text_bounds[1:] - 1,
    )

    keep_mask = np.ones(len(words.data), bool)
    keep_mask[separator_offsets] = False
    span_byte_ends = np.minimum(
        np.append(words.starts, len(keep_mask))[last_words + 1],
        separator_offsets[text_indices],
    )
    for start, end in zip(words.starts[first_words], span_byte_ends, strict=True):
        keep_mask[start:end] = False
    span_offsets = np.searchsorted(first_words, words.bounds)
    removed_bytes = segment_sums(
        span_byte_ends - words.starts[first_words], span_offsets
    )
    kept_bytes = np.diff(words.text_bounds) - 1 - removed_bytes
    merged_spans = [
        (positions - words.bounds[text_indices]).astype(np.int32)
        for positions in (first_words, last_words + 1)
    ]
    return {
        "n_words": words.counts(),
        "n_removed": segment_sums(is_removed, words.bounds),
        "removed": pa.ListArray.from_arrays(
            span_offsets.astype(np.int32),
            pa.StructArray.from_arrays(merged_spans, ["start", "end"]),
        ),
        "kept_text": _to_string_array(
            words.data[keep_mask], counts_to_offsets(kept_bytes)
        ),
    }


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _word_spans(words: Words, spans: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Convert each text's ``start`` and ``end`` positions to word offsets within the block."""
    base_offsets = np.repeat(words.bounds[:-1], pc.list_value_length(spans).to_numpy())
    return tuple(
        base_offsets + spans.flatten().field(name).to_numpy()
        for name in ("start", "end")
    )


def _to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = (pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data))
    return pa.StringArray.from_buffers(len(offsets) - 1, *buffers)


def _append_columns(
    batch: pa.RecordBatch, **new_columns: np.ndarray | pa.Array
) -> pa.RecordBatch:
    return pa.record_batch(
        [*batch.columns, *new_columns.values()], [*batch.schema.names, *new_columns]
    )
