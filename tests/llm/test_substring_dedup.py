"""Tests for the wavelet tree, the FM-index and substring deduplication."""

from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barloom.llm.fm_index import FmIndex
from barloom.llm.substring_dedup import with_repeats_removed
from barloom.llm.wavelet_tree import WaveletTree
from barloom.llm.words import counts_to_offsets
from tests.compare import to_sorted_records
from tests.llm.brute_force import remove_duplicate_ngrams
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    build_partitioned_df,
    prose,
    with_conflicting_columns,
    tokenize,
)

TEXTS_WITH_IDS = st.lists(
    st.tuples(st.integers(0, 3), st.text("abc", max_size=20)), min_size=1
)


def assert_matches_brute_force(spark, rows, window=50, **options):
    result = to_sorted_records(
        with_repeats_removed(
            build_partitioned_df(spark, rows), window=window, **options
        )
    )
    expected = dict(zip(rows, remove_duplicate_ngrams(rows, window), strict=True))
    assert len(result) == len(rows)
    for row in result:
        words = tokenize(row["text"])
        expected_words = expected[row["doc_id"], row["text"]]
        assert tokenize(row["kept_text"]) == expected_words
        assert (row["n_words"], row["n_removed"]) == (
            len(words),
            len(words) - len(expected_words),
        )
        assert (
            sum(span["end"] - span["start"] for span in row["removed"])
            == row["n_removed"]
        )
    return result


@given(st.lists(st.integers(0, 8), min_size=1, max_size=200))
@settings(deadline=None)
def test_wavelet_tree_rank_matches_brute_force(sequence):
    tree = WaveletTree(np.array(sequence, np.int32), alphabet=10)
    positions = np.repeat(np.arange(len(sequence) + 1)[:, None], 10, axis=1)
    assert tree.sorted_rank(np.arange(10), positions).tolist() == [
        [
            sum(s < symbol for s in sequence) + sequence[:position].count(symbol)
            for symbol in range(10)
        ]
        for position in range(len(sequence) + 1)
    ]


def test_wavelet_tree_compresses_to_near_entropy():
    symbols = np.minimum(np.random.default_rng(0).zipf(1.5, 50_000), 4_095)
    probabilities = np.unique_counts(symbols).counts / len(symbols)
    entropy = -(probabilities * np.log2(probabilities)).sum()
    assert WaveletTree(symbols, 4_096).bits.size / len(symbols) < entropy + 2 < 12


@given(TEXTS_WITH_IDS, TEXTS_WITH_IDS)
@settings(deadline=None, max_examples=200)
def test_matching_statistics_return_longest_match_in_earlier_documents(
    indexed_rows, query_rows
):
    def encode(rows):
        doc_ids, texts = zip(*rows)
        symbols = np.array(["abc".index(letter) for letter in "".join(texts)], int)
        return (
            symbols,
            counts_to_offsets(np.array(list(map(len, texts)))),
            np.array(doc_ids),
        )

    def get_longest_match_length(suffix, query_doc_id):
        earlier_texts = [text for doc_id, text in indexed_rows if doc_id < query_doc_id]
        return sum(
            any(suffix[: n + 1] in text for text in earlier_texts)
            for n in range(len(suffix))
        )

    match_lengths = FmIndex(*encode(indexed_rows), alphabet=3).matching_statistics(
        *encode(query_rows)
    )
    assert match_lengths.tolist() == [
        get_longest_match_length(text[start:], doc_id)
        for doc_id, text in query_rows
        for start in range(len(text))
    ]


def test_dedup_handles_duplicates_shared_passages_and_edge_cases(spark):
    rng = Random(1)
    base_text = prose(rng, 300)
    passage = prose(rng, 50)
    long_text = prose(rng, 30_000)
    texts = [
        base_text,
        base_text,
        replace_random_words(rng, base_text, 3),
        base_text.replace(" ", "\n\t"),
        base_text.upper(),
        long_text,
    ]
    texts += [f"{prose(rng, 20)} {passage} {prose(rng, 9)}" for _ in range(4)]
    texts += [
        f"x {passage.partition(' ')[2]} y",
        f"{long_text[-3_000:]} end",
        "la " * 400,
        "la " * 70,
    ]
    texts += [
        f"{(repeated_passage := prose(rng, 60))} {repeated_passage}",
        *EDGE_CASE_TEXTS,
    ]
    rows = list(zip(rng.sample(range(-5, 90), len(texts)), texts))
    same_id_text = prose(rng, 80)
    rows += [
        rows[0],
        rows[1],
        (None, base_text),
        (95, same_id_text),
        (95, f"{same_id_text} more"),
    ]
    assert (
        sum(row["n_removed"] > 0 for row in assert_matches_brute_force(spark, rows))
        >= 8
    )


@pytest.mark.parametrize("options", [{"shard_bytes": 200}, {"max_wordings": 12}])
def test_dedup_is_exact_with_small_shards_and_hot_anchors(spark, options):
    rng = Random(2)
    rows = [(n, " ".join(rng.choices("abc", k=rng.randint(0, 40)))) for n in range(90)]
    assert_matches_brute_force(spark, rows, window=7, **options)


def test_dedup_preserves_whitespace_and_other_columns(spark):
    documents_df = build_partitioned_df(
        spark, [(1, "a b c"), (2, " x\n\ny a\tb  c z\n"), (3, "a b c")]
    )
    conflicting_df = with_conflicting_columns(
        documents_df, "text_hash", "found", "anchor", "REMOVED", "n_words"
    )
    result = to_sorted_records(with_repeats_removed(conflicting_df, window=3), "doc_id")
    assert [row["kept_text"] for row in result] == ["a b c", " x\n\ny z\n", ""]
    assert (
        result[1]["removed"] == [{"start": 2, "end": 5}] and result[1]["n_words"] == 6
    )
    assert all(
        row[column] == column
        for row in result
        for column in ("text_hash", "found", "anchor")
    )


def test_empty_input_returns_no_rows(spark):
    assert with_repeats_removed(build_partitioned_df(spark, [])).collect() == []
