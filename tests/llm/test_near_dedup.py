"""Tests for circulant MinHash and near-duplicate clustering."""

from itertools import pairwise
from random import Random

import numpy as np
import pytest

from barloom.llm import near_dedup
from barloom.llm.components import find_connected_components
from barloom.llm.minhash import CirculantMinHash, SimilaritySettings
from barloom.llm.near_dedup import (
    find_duplicate_clusters,
    drop_near_duplicates,
    with_duplicate_clusters,
)
from barloom.llm.workspace import workspace
from tests.compare import get_physical_plan, to_sorted_records, values
from tests.llm.brute_force import components, get_shingles
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    build_partitioned_df,
    prose,
    with_conflicting_columns,
)

STRICT_SETTINGS = SimilaritySettings(shingle_words=3, threshold=0.85)


@pytest.fixture
def tile_sizes(monkeypatch):
    """Record the number of texts in each comparison tile."""
    sizes = []
    original_links = near_dedup._DuplicateSearch._links

    def links_spy(search, tiles_df, texts_df):
        sizes.extend(row["count"] for row in tiles_df.groupBy("tile").count().collect())
        return original_links(search, tiles_df, texts_df)

    monkeypatch.setattr(near_dedup._DuplicateSearch, "_links", links_spy)
    return sizes


def assert_matches_brute_force(spark, texts, settings=STRICT_SETTINGS, **options):
    rows = list(zip(Random(0).sample(range(-9, 9_000), len(texts)), texts))
    docs_df = build_partitioned_df(spark, rows)
    result = to_sorted_records(
        with_duplicate_clusters(
            docs_df, find_duplicate_clusters(docs_df, settings, **options)
        )
    )
    expected = components(rows, settings.shingle_words, str(settings.threshold))
    assert {row["doc_id"]: row["component_id"] for row in result} == expected
    for row in result:
        assert row["n_shingles"] == len(
            get_shingles(row["text"], settings.shingle_words)
        )
        assert row["kept"] == (row["doc_id"] == row["component_id"])
    return [expected[doc_id] for doc_id, _ in rows]


@pytest.mark.parametrize("shared", [200, 600, 900])
def test_minhash_signatures_estimate_jaccard_similarity(shared):
    hashes = np.random.default_rng(shared).integers(0, 2**63, 2_000).astype(np.uint64)
    minhash = CirculantMinHash(4_000, seed=0)
    left_sig = minhash.signature(hashes[:1_000])
    right_sig = minhash.signature(hashes[1_000 - shared :][:1_000])
    assert (left_sig == right_sig).mean() == pytest.approx(
        shared / (2_000 - shared), abs=0.025
    )


def test_connected_components_assign_min_id_in_long_chains_and_star_graph(spark):
    ids = Random(5).sample(range(10_000), 600)
    clusters = ids[:300], ids[300:400], ids[400:]
    pairs = [
        *pairwise(clusters[0]),
        *pairwise(clusters[1]),
        *((ids[400], n) for n in ids[401:]),
    ]
    edges_df = build_partitioned_df(
        spark, [(max(pair), min(pair)) for pair in pairs * 2], "node long, root long"
    )
    with workspace(spark) as store:
        roots = values(find_connected_components(edges_df, store))
    assert roots == sorted(
        (n, min(cluster)) for cluster in clusters for n in cluster if n != min(cluster)
    )


def test_clusters_duplicates_edit_chains_and_edge_case_texts(spark):
    rng = Random(1)
    edit_chain = [prose(rng, 150)]
    long_text = prose(rng, 20_000)
    for _ in range(12):
        edit_chain.append(replace_random_words(rng, edit_chain[-1], 2))
    texts = [
        *edit_chain,
        long_text,
        replace_random_words(rng, long_text, 100),
        replace_random_words(rng, long_text, 900),
        *EDGE_CASE_TEXTS * 2,
    ]
    texts += ["Two Words", "two\nwords", "words two", "É x", "é x"]
    cluster_ids = assert_matches_brute_force(spark, texts, SimilaritySettings())
    assert len(set(cluster_ids[:13])) == 1


def test_matches_pair_at_similarity_threshold_but_not_below(spark):
    def make_text(prefix, num_shingles):
        return " ".join(f"{prefix}{n}" for n in range(num_shingles + 2))

    texts = [
        make_text("a", 100),
        make_text("a", 85),
        make_text("b", 100),
        make_text("b", 84),
    ]
    cluster_ids = assert_matches_brute_force(spark, texts)
    assert cluster_ids[0] == cluster_ids[1] and cluster_ids[2] != cluster_ids[3]


def test_small_block_size_misses_no_matches_among_highly_similar_texts(spark):
    rng = Random(2)
    vocabulary = prose(rng, 24).split()
    texts = [" ".join(rng.sample(vocabulary, 16)) for _ in range(150)]
    settings = SimilaritySettings(shingle_words=1, threshold=0.85)
    assert (
        50
        < len(set(assert_matches_brute_force(spark, texts, settings, block_texts=3)))
        < 150
    )


def test_boilerplate_and_variants_take_linear_work_in_bounded_tiles(spark, tile_sizes):
    rng = Random(3)
    boilerplate = prose(rng, 80)
    original = prose(rng, 120)
    texts = [f"{boilerplate} {prose(rng, 20)}" for _ in range(500)]
    texts += [replace_random_words(rng, text, 1) for text in texts[:50]]
    texts += [
        original,
        *(replace_random_words(rng, original, rng.randint(1, 8)) for _ in range(500)),
    ]
    assert_matches_brute_force(spark, texts, block_texts=8)
    assert max(tile_sizes) < 40
    assert sum(size * size for size in tile_sizes) < len(texts) ** 2 / 2


def test_handles_duplicate_rows_null_ids_and_column_name_collisions(uncoalesced):
    text = prose(Random(4), 60)
    rows = [(2, text), (2, text), (5, text), (None, text), (7, None), (8, None)]
    docs_df = with_conflicting_columns(
        build_partitioned_df(uncoalesced, rows), "key", "document", "text_hash", "kept"
    )
    clusters_df = find_duplicate_clusters(docs_df)
    result = to_sorted_records(with_duplicate_clusters(docs_df, clusters_df), "doc_id")
    assert [row["component_id"] for row in result] == [2, 2, 2, 7, 8, None]
    assert [row["kept"] for row in result] == [True, True, False, True, True, True]
    deduplicated = drop_near_duplicates(docs_df, clusters_df)
    assert get_physical_plan(deduplicated).count("Exchange hashpartitioning") == 2
    deduplicated = to_sorted_records(deduplicated, "doc_id")
    assert [row["doc_id"] for row in deduplicated] == [2, 7, 8, None]
    assert all(
        row[name] == name for row in deduplicated for name in docs_df.columns[2:]
    )


def test_empty_input_has_no_clusters(spark):
    assert find_duplicate_clusters(build_partitioned_df(spark, [])).collect() == []
