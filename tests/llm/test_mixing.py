"""Tests for source mixing: weighted word-count targets and document resampling."""

from collections import Counter
from random import Random

import pytest

from barloom.llm.mixing import (
    cyclic_weights,
    mix_documents,
    named_weights,
    plan_mix,
    with_copy_counts,
)
from tests.compare import to_sorted_records
from tests.llm.corpus import build_partitioned_df, with_conflicting_columns

SCHEMA = "doc_id long, text string, source string"


@pytest.fixture(scope="module")
def documents(spark):
    sources = ["web"] * 6_000 + ["books"] * 2_000 + [None] * 2_000
    return build_partitioned_df(
        spark, [(n, "two words", source) for n, source in enumerate(sources)], SCHEMA
    )


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    word_counts = {"Z": 800, "a": 10, "é": 150, "😀": 0, None: 40}
    docs_df = build_partitioned_df(
        spark,
        [(1, "w " * count, source) for source, count in word_counts.items()],
        SCHEMA,
    )
    plan = to_sorted_records(plan_mix(docs_df, cyclic_weights([1, 2, 3])), "source")
    assert [(row["source"], row["weight"]) for row in plan] == list(
        zip(word_counts, [1, 2, 3, 1, 2])
    )
    assert [row["target"] for row in plan] == pytest.approx([400, 30, 450, 0, 120])
    assert [row["rate"] for row in plan] == pytest.approx([0.5, 3, 3, 0, 3])


def test_copy_count_is_floor_or_ceiling_of_sampling_rate(documents):
    plan_df = plan_mix(documents, named_weights({"web": 3, "books": 5}, default=2))
    copy_counts = Counter(
        (row["source"], row["doc_id"])
        for row in to_sorted_records(mix_documents(documents, plan_df))
    )
    expected = (("web", {1}, 3_000), ("books", {2, 3}, 5_000), (None, {1}, 2_000))
    for source, expected_counts, target in expected:
        source_counts = [
            count for (name, _), count in copy_counts.items() if name == source
        ]
        assert set(source_counts) == expected_counts and sum(
            source_counts
        ) == pytest.approx(target, rel=0.04)


def test_sampling_depends_on_seed_but_not_on_partitioning_or_join_strategy(
    documents, monkeypatch
):
    def sample_copy_counts(df, seeds):
        plan_df = plan_mix(df, cyclic_weights([1, 2, 3]), seeds=seeds)
        return to_sorted_records(with_copy_counts(df, plan_df), "doc_id")

    baseline = sample_copy_counts(documents, [0, 1])
    assert sample_copy_counts(documents, [2]) != baseline
    monkeypatch.setattr("barloom.llm.mixing.BROADCAST_BYTES", 0)
    assert sample_copy_counts(documents.repartition(5), [0, 1]) == baseline


def test_small_sources_with_skewed_document_lengths_approximate_targets(spark):
    rng = Random(1)
    rows = [(n, "w " * int(rng.lognormvariate(4, 1)), f"s{n % 6}") for n in range(300)]
    docs_df = build_partitioned_df(spark, rows, SCHEMA)
    plan_df = plan_mix(docs_df, cyclic_weights([1, 2, 3]))
    word_counts = Counter()
    for row in to_sorted_records(mix_documents(docs_df, plan_df)):
        word_counts[row["source"]] += len(row["text"].split())
    assert word_counts == pytest.approx(
        {row["source"]: row["target"] for row in to_sorted_records(plan_df)}, rel=0.03
    )


def test_unattainable_budget_samples_every_weighted_source_at_max_rate(documents):
    plan_df = plan_mix(documents, named_weights({"web": 1, "books": 7}), budget=10)
    assert {row["source"]: row["rate"] for row in to_sorted_records(plan_df)} == {
        "web": 3,
        "books": 3,
        None: 0,
    }


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [
        (None, "a b", "s"),
        (1, None, "s"),
        (2, "c " * 100_000, "s"),
        *[(3, "d", "s")] * 2,
    ]
    docs_df = build_partitioned_df(spark, [*rows, (4, "", "wordless")], SCHEMA)
    docs_df = with_conflicting_columns(
        docs_df, "copies", "rate", "draw", "document", "weight", "col"
    )
    result = to_sorted_records(
        mix_documents(docs_df, plan_mix(docs_df, cyclic_weights([1]), budget=2))
    )
    assert Counter(row["doc_id"] for row in result) == {None: 2, 1: 2, 2: 2, 3: 4}
    assert all(row[name] == name for row in result for name in docs_df.columns[3:])
    empty_df = build_partitioned_df(spark, [], SCHEMA)
    assert (
        mix_documents(empty_df, plan_mix(empty_df, cyclic_weights([1]))).collect() == []
    )
