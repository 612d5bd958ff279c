"""Tests for tokenization, hashing and rebatching within a Spark task."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from barloom.llm.batches import iter_block_slices, map_batches, rebatch_by_key
from barloom.llm.ngrams import build_ngram_bags
from barloom.llm.words import RollingHash, Words
from tests.llm.corpus import tokenize

TEXTS = st.lists(
    st.none() | st.text("ab \n\t\x00\xa0é😀", max_size=40), min_size=1, max_size=8
)


@given(TEXTS)
@settings(deadline=None)
def test_words_match_reference_tokenizer_and_hash_one_to_one(texts):
    words = Words.of(pa.array(["cut off", *texts], pa.string())[1:])
    tokens = [
        words.data[start:end].tobytes().decode()
        for start, end in zip(words.starts, words.ends)
    ]
    assert tokens == [word for text in texts for word in tokenize(text)]
    assert words.counts().tolist() == [len(tokenize(text)) for text in texts]
    hashes = words.hashes().tolist()
    assert len(set(tokens)) == len(set(hashes)) == len(set(zip(tokens, hashes)))


def test_rolling_hash_is_position_independent_and_order_sensitive():
    rolling_hash = RollingHash(Words.of(pa.array(["a b c x a b c b a"])).hashes())
    first_hash, repeated_hash, reversed_hash = rolling_hash(
        np.array([0, 4, 6]), np.array([3, 7, 9])
    )
    assert first_hash == repeated_hash != reversed_hash


@given(TEXTS)
@settings(deadline=None)
def test_ngram_bags_are_independent_of_other_texts_in_batch(texts):
    for text, (buckets, weights) in zip(
        texts, build_ngram_bags(pa.array(texts, pa.string())), strict=True
    ):
        [(expected_buckets, expected_weights)] = build_ngram_bags(
            pa.array([text], pa.string())
        )
        assert (
            buckets.tolist() == expected_buckets.tolist()
            and weights.tolist() == expected_weights.tolist()
        )
        assert np.isclose(weights.sum(), bool(text))


def test_block_slices_cover_each_text_once_and_are_bounded():
    texts = pa.array(["x" * 300, None, "x" * 5_000, *[""] * 100])
    blocks = [texts[block_slice] for block_slice in iter_block_slices(texts, 1_000)]
    assert pa.concat_arrays(blocks) == texts
    assert max(map(len, blocks)) < 20


def test_rebatch_by_key_never_splits_a_group():
    keys = [1, 1, 2, 2, 2, 2, 2, 3, 4, 4]
    rows = pa.record_batch({"key": keys, "text": ["x"] * len(keys)})
    batches = [rows[start : start + 3] for start in range(0, len(keys), 3)]
    keys_per_batch = [
        batch["key"].to_pylist()
        for batch in rebatch_by_key(batches, "key", min_bytes=1)
    ]
    assert keys_per_batch == [[1, 1, 2, 2, 2, 2, 2], [3, 4, 4]]


def test_map_batches_limits_batch_bytes_for_long_texts(spark):
    def measure_batch_sizes(batches):
        yield pa.record_batch({"bytes": [batch.nbytes for batch in batches]})

    texts_df = (
        spark.newSession()
        .range(40, numPartitions=1)
        .selectExpr("repeat('x', 500000) as text")
    )
    batch_sizes = [
        row.bytes
        for row in map_batches(texts_df, measure_batch_sizes, "bytes long").collect()
    ]
    assert sum(batch_sizes) > 20_000_000 and max(batch_sizes) < 5_000_000
