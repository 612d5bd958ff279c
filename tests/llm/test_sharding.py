"""Tests for virtual slot assignment, the versioned slot map and shard output files."""

from collections import Counter
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest

from barloom.llm.sharding import with_shards, write_shards
from barloom.llm.slot_map import SlotMap, SlotMapHistory
from tests.compare import get_physical_plan, to_sorted_records
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    build_partitioned_df,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def documents(spark):
    """Return a skewed corpus in which a third of the rows have the same text."""
    rng = Random(1)
    texts = ["é" * int(rng.lognormvariate(4, 1)) for _ in range(2_000)] + [
        "copy " * 40
    ] * 1_000
    return build_partitioned_df(spark, enumerate(texts))


def assert_shards_balanced_and_contiguous(rows, num_shards, tolerance):
    shard_bytes = Counter()
    row_counts = Counter(row["shard"] for row in rows)
    for row in rows:
        shard_bytes[row["shard"]] += len((row["text"] or "").encode()) + 1
    assert (
        max(shard_bytes.values()) <= (1 + tolerance) * shard_bytes.total() / num_shards
    )
    positions = sorted((row["shard"], row["position"]) for row in rows)
    assert positions == [
        (shard, n) for shard in range(num_shards) for n in range(row_counts[shard])
    ]


def test_shards_are_balanced_and_independent_of_partitioning(documents, folder):
    sharded_df = with_shards(documents, 8, f"{folder}/one")
    rows = to_sorted_records(sharded_df, "doc_id")
    assert_shards_balanced_and_contiguous(rows, 8, tolerance=0.001)
    assert (
        to_sorted_records(
            with_shards(documents.repartition(7), 8, f"{folder}/two"), "doc_id"
        )
        == rows
    )
    assert "Python" not in get_physical_plan(
        sharded_df
    ) and "Join" not in get_physical_plan(sharded_df)


def test_heavily_duplicated_row_is_spread_across_slots(spark, documents, folder):
    skewed_df = documents.union(
        build_partitioned_df(spark, [(None, "again " * 40)] * 1_500)
    )
    rows = to_sorted_records(with_shards(skewed_df, 8, folder))
    assert_shards_balanced_and_contiguous(rows, 8, tolerance=0.001)
    assert (
        len(rows) == 4_500
        and max(Counter(row["virtual_slot"] for row in rows).values()) < 10
    )


def test_adding_a_shard_moves_rows_only_to_the_new_shard(spark, documents, folder):
    before = to_sorted_records(with_shards(documents, 8, folder), "doc_id")
    assert to_sorted_records(with_shards(documents, 8, folder), "doc_id") == before
    after = to_sorted_records(with_shards(documents, 9, folder), "doc_id")
    assert_shards_balanced_and_contiguous(after, 9, tolerance=0.01)
    assert [row["virtual_slot"] for row in before] == [
        row["virtual_slot"] for row in after
    ]
    assert {
        new["shard"] for old, new in zip(before, after) if old["shard"] != new["shard"]
    } == {8}
    history = SlotMapHistory(spark, folder)
    assert history.versions() == [1, 2] and after[0]["map_version"] == 2
    initial_map = history.read(1)
    assert all(
        initial_map.owners[row["virtual_slot"]] == row["shard"] for row in before
    )


def test_rebalancing_moves_slots_only_from_overloaded_or_removed_shards():
    initial_map = SlotMap.first([10] * 120, 4)
    skewed_sizes = [20 if owner == 0 else 10 for owner in initial_map.owners]
    for slot_sizes, num_shards, source_shard in (
        (skewed_sizes, 4, 0),
        ([10] * 120, 3, 3),
    ):
        rebalanced_map = initial_map.rebalanced(slot_sizes, num_shards, tolerance=0.05)
        assert {
            old
            for old, new in zip(initial_map.owners, rebalanced_map.owners)
            if old != new
        } == {source_shard}
        loads = [
            sum(
                size
                for size, owner in zip(slot_sizes, rebalanced_map.owners)
                if owner == shard
            )
            for shard in range(num_shards)
        ]
        assert max(loads) <= 1.05 * sum(slot_sizes) / num_shards


def test_partially_written_version_is_ignored_and_rewritten(spark, folder):
    history = SlotMapHistory(spark, folder)
    slot_map = SlotMap.first([3, 1, 2], 2)
    partial_df = spark.sql("select 0 as slot, 9 as shard, 9 as shards")
    partial_df.write.parquet(f"{folder}/version=1/attempt=0")
    assert history.read() is None
    history.append(slot_map)
    assert history.read() == slot_map
    with pytest.raises(FileExistsError):
        history.append(slot_map)


def test_shard_files_are_sorted_by_position(documents, folder):
    write_shards(with_shards(documents, 2, f"{folder}/map"), f"{folder}/out")
    tables = [
        pq.read_table(path) for path in Path(folder).glob("out/shard=[01]/*.parquet")
    ]
    assert sum(map(len, tables)) == 3_000
    assert all(table["position"] == table["position"].sort() for table in tables)


def test_sharding_handles_edge_case_rows_and_empty_input(spark, folder):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(None, None), (9, "x")] * 2,
        (10, "long " * 200_000),
    ]
    documents_df = with_conflicting_columns(
        build_partitioned_df(spark, rows), "shard", "virtual_slot", "size", "count"
    )
    result = to_sorted_records(with_shards(documents_df, 3, f"{folder}/odd"))
    assert len(result) == len(rows) and all(row["size"] == "size" for row in result)
    assert_shards_balanced_and_contiguous(result, 3, tolerance=2)
    assert (
        with_shards(
            build_partitioned_df(spark, []), 3, f"{folder}/empty", slots=6
        ).collect()
        == []
    )
    assert SlotMapHistory(spark, f"{folder}/empty").read().owners == (0, 1, 2, 0, 1, 2)
