"""Tests that skew-safe plans match their plain equivalents, and checks on the main jobs' plans."""

import random
from itertools import combinations
from threading import Barrier

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from barloom import storage
from barloom.operators.cleaning import clean_bars
from barloom.operators.market import aggregate_market_by_date
from barloom.operators.tagging import with_company_tags
from barloom.plans.components import find_connected_components
from barloom.plans.joins import get_latest_bar_as_of, filter_by_keys, salted_join
from barloom.plans.lineage import materialize
from barloom.plans.ordering import (
    split_into_overlapping_chunks,
    with_group_row_number,
    with_row_index,
)
from barloom.plans.overlap import run_concurrently
from barloom.plans.sizing import estimate_window_task_count
from barloom.plans.tiles import map_tiles
from barloom.queries.inputs import read_risk, read_technical
from barloom.sources.tables import read_table
from tests.builders import make_bar, raw_bars, get_session_date
from tests.compare import assert_same_rows, get_physical_plan, values


@pytest.fixture(scope="module")
def skewed(uncoalesced):
    """Return 3,000 rows where two thirds have key 0 and some have a null key."""
    key = F.expr("case when id % 3 > 0 then 0 when id % 99 > 0 then id % 50 end").alias(
        "key"
    )
    return uncoalesced.range(3_000, numPartitions=4).select(
        "id", key, F.hash("id").alias("value")
    )


def get_max_partition_rows(df):
    return max(
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join_and_reduces_skew(uncoalesced, skewed, how):
    lookup_df = uncoalesced.range(60).selectExpr("id % 40 as key", "id as match")
    salted_df = salted_join(
        skewed, lookup_df, ["key"], spread_by="id", how=how, rows_per_lane=50
    )
    plain_df = skewed.join(lookup_df, "key", how)
    assert_same_rows(salted_df, plain_df)
    assert get_max_partition_rows(salted_df) < get_max_partition_rows(plain_df) / 2


@pytest.mark.parametrize(
    ("limit", "join"), [(1_000, "BroadcastHashJoin"), (10, "SortMergeJoin")]
)
def test_keys_are_broadcast_only_within_threshold(
    uncoalesced, skewed, limit, join, monkeypatch
):
    monkeypatch.setattr("barloom.plans.joins.BROADCAST_BYTES", limit)
    matched_df = filter_by_keys(skewed, uncoalesced.range(5).toDF("key"))
    assert join in get_physical_plan(matched_df)
    assert_same_rows(matched_df, skewed.filter("key < 5"))


def test_small_key_set_uses_predicate_pushdown(spark, folder):
    symbols = ["A", "o'x", "back\\", "株"]
    bars_df = raw_bars(
        spark, [make_bar(symbol, 0, 9.0) for symbol in (*symbols, "a", "A ")]
    )
    bars_df.write.parquet(f"{folder}/bars")
    keys_df = raw_bars(
        spark, [make_bar(symbol, 0, 9.0) for symbol in (*symbols, None)]
    ).select("symbol")
    matched_df = filter_by_keys(spark.read.parquet(f"{folder}/bars"), keys_df)
    assert "PushedFilters: [In(symbol" in get_physical_plan(matched_df)
    assert values(matched_df, "symbol") == [(symbol,) for symbol in sorted(symbols)]


def test_large_key_set_is_joined_instead_of_collected(spark):
    symbols_df = spark.range(5_000).selectExpr("string(id) as symbol")
    matched_df = filter_by_keys(symbols_df, symbols_df.filter("length(symbol) = 4"))
    assert "BroadcastHashJoin" in get_physical_plan(matched_df)
    assert matched_df.count() == 4_000


def test_empty_key_set_returns_no_rows(uncoalesced, skewed):
    assert filter_by_keys(skewed, uncoalesced.range(0).toDF("key")).collect() == []


def test_group_row_number_matches_window_without_partition_skew(skewed):
    df = skewed.dropna()
    ranked_df = with_group_row_number(df, ["key"], [F.desc("value"), "id"])
    window = Window.partitionBy("key")
    expected_columns = {
        "place": F.row_number()
        .over(window.orderBy(F.desc("value"), "id"))
        .cast("bigint"),
        "group_size": F.count("*").over(window),
    }
    assert_same_rows(ranked_df, df.withColumns(expected_columns))
    assert get_max_partition_rows(ranked_df) < 1_500


def test_row_index_is_consecutive_across_partitions(skewed):
    indexed_df = with_row_index(skewed, [F.desc("id")])
    assert values(indexed_df, "row_index", "id") == list(
        enumerate(range(2_999, -1, -1))
    )


def test_chunks_overlap_end_of_previous_chunk(spark):
    indexed_df = spark.range(7).toDF("row_index")
    overlap_rows = (
        split_into_overlapping_chunks(indexed_df, chunk_rows=3, overlap=2)
        .filter("is_overlap")
        .collect()
    )
    assert sorted((row.chunk, row.row_index) for row in overlap_rows) == [
        (1, 1),
        (1, 2),
        (2, 4),
        (2, 5),
    ]
    with pytest.raises(ValueError):
        split_into_overlapping_chunks(indexed_df, chunk_rows=1, overlap=2)


def test_as_of_join_returns_latest_bar_on_or_before_date(spark):
    bars_df = raw_bars(spark, [make_bar("A", 1, 1.0), make_bar("A", 3, 3.0)])
    requests_df = raw_bars(
        spark,
        [
            *(make_bar("A", day, None) for day in (0, 1, 2, 2, 9)),
            make_bar("B", 1, None),
        ],
    )
    result_df = get_latest_bar_as_of(
        requests_df.withColumnRenamed("trade_date", "as_of"), bars_df
    )
    assert sorted(result_df.select("symbol", "as_of", "bar.close_price").collect()) == [
        ("A", get_session_date(0), None),
        ("A", get_session_date(1), 1.0),
        ("A", get_session_date(2), 1.0),
        ("A", get_session_date(9), 3.0),
        ("B", get_session_date(1), None),
    ]


def test_connected_components_handle_long_chains_and_large_stars(spark):
    chain = random.Random(0).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(200, 300)),
        (7, 7),
        (500, 500),
    ]
    roots = dict(
        find_connected_components(
            spark.createDataFrame(edges * 2, "a int, b int")
        ).collect()
    )
    assert roots == dict.fromkeys(range(1, 100), 0) | dict.fromkeys(
        [*range(201, 300), 999], 200
    )


def test_tiles_cover_each_pair_in_a_group_exactly_once(spark):
    def get_owned_pairs(tile):
        return pa.table(tile.symbol_pairs(*np.nonzero(tile.owned)))

    groups = {
        "large": [f"L{n:02}" for n in range(23)],
        "pair": ["P0", "P1"],
        "single": ["S"],
    }
    rows = [(group, symbol) for group, symbols in groups.items() for symbol in symbols]
    series_df = spark.createDataFrame(rows, "industry string, symbol string")
    pairs_df = map_tiles(
        series_df, ["industry"], get_owned_pairs, "symbol_a string, symbol_b string", 4
    )
    assert sorted(pairs_df.collect()) == [
        pair for symbols in groups.values() for pair in combinations(symbols, 2)
    ]


@pytest.mark.parametrize(
    ("bars", "tasks"),
    [(0, None), (10**5, None), (10**6, 8), (10**9, 250), (10**13, 100_000)],
)
def test_window_task_count_scales_with_bar_count(spark, bars, tasks):
    assert estimate_window_task_count(spark, bars) == tasks


@pytest.mark.parametrize("partitions", [None, 8, 250])
def test_large_metadata_join_reuses_bar_partitioning(
    uncoalesced, data_root, partitions
):
    sample_dir = f"{data_root}/sf0.001"
    bars_df = clean_bars(
        read_table(uncoalesced, sample_dir, "raw_bars"), partitions=partitions
    )
    plan = get_physical_plan(
        with_company_tags(
            bars_df, read_table(uncoalesced, sample_dir, "symbol_metadata")
        )
    )
    assert "SortMergeJoin" in plan and plan.count("Exchange") == 2


def test_technical_dataset_uses_one_shuffle_and_one_sort(spark, data_root):
    plan = get_physical_plan(read_technical(spark, f"{data_root}/sf0.001"))
    assert (plan.count("Exchange"), plan.count("Sort ")) == (1, 1)
    assert "Python" not in plan


def test_daily_aggregates_use_partial_aggregation_and_prune_tag_columns(
    spark, data_root
):
    plan = get_physical_plan(
        aggregate_market_by_date(read_technical(spark, f"{data_root}/sf0.001"))
    )
    assert "partial_avg" in plan and "company_name" not in plan


def test_risk_uses_one_shuffle_and_predicate_pushdown(spark, data_root):
    plan = get_physical_plan(read_risk(spark, f"{data_root}/sf0.001"))
    assert plan.count("Exchange") == 1
    assert "PushedFilters: [IsNotNull(close_price)" in plan and "high_price" not in plan


def test_materialize_uses_reliable_checkpoint(spark):
    lineage = materialize(spark.range(3))._jdf.queryExecution().toRdd().toDebugString()
    assert "ReliableCheckpointRDD" in lineage


def test_work_dirs_are_unique_and_under_configured_dir(spark):
    shared_dir = spark.conf.get(
        storage.CHECKPOINT_DIR_KEY, None
    ) or storage.get_shared_dir(spark)
    first_dir, second_dir = (storage.new_work_dir(spark, "work") for _ in range(2))
    assert first_dir != second_dir and first_dir.startswith(shared_dir.rstrip("/"))


def test_concurrent_steps_overlap_inherit_job_group_and_propagate_errors(spark):
    sc = spark.sparkContext
    barrier = Barrier(2, timeout=30)

    def get_job_group():
        barrier.wait()
        return sc.getLocalProperty("spark.jobGroup.id")

    sc.setLocalProperty("spark.jobGroup.id", "nightly")
    try:
        assert run_concurrently(spark, get_job_group, get_job_group) == [
            "nightly",
            "nightly",
        ]
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: None, lambda: 1 / 0)
