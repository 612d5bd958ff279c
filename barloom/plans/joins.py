"""Joins with size-bounded broadcasts and salting for hot keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.functions.filters import is_one_of
from barloom.functions.groupings import day_bucket
from barloom.functions.windows import SeriesWindow
from barloom.plans.lineage import materialize_with_metrics
from barloom.plans.sizing import get_fixed_partition_count

BROADCAST_BYTES = 32 * 1024 * 1024
ROWS_PER_LANE = 50_000
_FIELD_BYTES = 16
# About a thousand symbols.
_FILTER_BYTES = 24 * 1024
_MAX_HOT_KEYS = 10_000
_MAX_SALT_BUCKETS = 4_096
# Small enough that one number per bucket fits within the broadcast size limit.
_SYMBOL_HASH_BUCKETS = 2**19


def filter_by_keys(
    df: DataFrame, keys_df: DataFrame, *, has_hot_keys: bool = True
) -> DataFrame:
    """Semi-join ``df`` to ``keys_df`` on all columns of ``keys_df``.

    The keys are materialized first and their size selects the strategy. A short list of strings
    becomes a filter pushed down to the file scan. Other small key sets are broadcast, so ``df`` is
    filtered without a shuffle. Larger ones use a :func:`salted_join`, salted by the first non-key
    column of ``df``, such as a bar's date, or a plain join if ``has_hot_keys`` is false.
    """
    string_cols = [name for name, dtype in keys_df.dtypes if dtype == "string"]
    string_bytes = (F.coalesce(F.octet_length(name), F.lit(0)) for name in string_cols)
    row_bytes = sum(string_bytes, F.lit(_FIELD_BYTES * len(keys_df.columns)))
    keys_df, metrics = materialize_with_metrics(keys_df, bytes=F.sum(row_bytes))
    if metrics["bytes"] is None:
        return df.limit(0)
    if (
        len(keys_df.columns) == len(string_cols) == 1
        and metrics["bytes"] <= _FILTER_BYTES
    ):
        return df.filter(
            is_one_of(string_cols[0], (key for (key,) in keys_df.dropna().collect()))
        )
    if metrics["bytes"] <= BROADCAST_BYTES:
        return df.join(F.broadcast(keys_df), keys_df.columns, "left_semi").select(
            *df.columns
        )
    if not has_hot_keys:
        return df.join(keys_df, keys_df.columns, "left_semi").select(*df.columns)
    spread_by = next(
        (name for name in df.columns if name not in keys_df.columns), keys_df.columns[0]
    )
    matched_df = salted_join(
        df,
        keys_df,
        keys_df.columns,
        spread_by=spread_by,
        how="left_semi",
        rows_per_lane=ROWS_PER_LANE,
    )
    return matched_df.select(*df.columns)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    *,
    spread_by: str,
    how: str = "inner",
    rows_per_lane: int = ROWS_PER_LANE,
) -> DataFrame:
    """Perform an inner, left or semi join that tolerates any key skew in ``df``.

    A key with more than ``rows_per_lane`` rows is split into salt buckets by a hash of
    ``spread_by``, and its lookup rows are replicated to each bucket. Only the 10,000 most frequent
    keys are salted, which bounds the broadcast; any other key holds under a ten-thousandth of the
    rows and joins as usual.

    AQE skew handling is no substitute: it skips joins that follow an aggregation, and it considers
    input size, not join fan-out. For a high fan-out, lower ``rows_per_lane`` from its default; this
    also prevents Spark from coalescing the salt buckets into a few tasks.
    """
    key_hash = F.xxhash64(*join_keys).alias("_key_hash")
    hot_keys_df = F.broadcast(
        df.groupBy(key_hash)
        .agg(F.ceil(F.count("*") / rows_per_lane).alias("_lanes"))
        .filter(F.col("_lanes") > 1)
        .orderBy(F.desc("_lanes"), "_key_hash")
        .limit(_MAX_HOT_KEYS)
    )
    num_salts = F.least(F.coalesce("_lanes", F.lit(1)), F.lit(_MAX_SALT_BUCKETS))

    def add_salt(side_df: DataFrame, salt) -> DataFrame:
        flagged_df = side_df.select("*", key_hash).join(
            hot_keys_df, "_key_hash", "left"
        )
        return flagged_df.select(*side_df.columns, salt.alias("_lane"))

    salted_df = add_salt(df, F.pmod(F.xxhash64(spread_by), num_salts))
    if rows_per_lane < ROWS_PER_LANE:
        salted_df = salted_df.repartition(
            get_fixed_partition_count(df.sparkSession), *join_keys, "_lane"
        )
    replicated_df = add_salt(lookup_df, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    return salted_df.join(replicated_df, [*join_keys, "_lane"], how).drop("_lane")


def symbol_hash_bucket() -> Column:
    """Hash ``symbol`` into few enough buckets that one row per bucket can be broadcast."""
    return F.pmod(F.xxhash64("symbol"), F.lit(_SYMBOL_HASH_BUCKETS))


def split_candidate_bars(
    bars_df: DataFrame, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split bars into possible matches of ``keys_df`` on symbol and date, and definite non-matches.

    Only the candidates need an exact join. The bars are not shuffled: each
    :func:`symbol_hash_bucket` is broadcast with a bitmask of the date buckets in which it has a key.
    Matching is null-safe.
    """
    date_bucket = F.coalesce(day_bucket(F.col("trade_date")), F.lit(0))
    date_bit = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), date_bucket.bitwiseAND(63)
    )
    bitmasks_df = keys_df.groupBy(symbol_hash_bucket().alias("_slot")).agg(
        F.bit_or(date_bit).alias("_stretches")
    )
    is_candidate = (symbol_hash_bucket() == F.col("_slot")) & (
        date_bit.bitwiseAND(F.col("_stretches")) != 0
    )
    candidates_df, unmatched_df = (
        bars_df.join(F.broadcast(bitmasks_df), is_candidate, how)
        for how in ("left_semi", "left_anti")
    )
    return candidates_df, unmatched_df


def get_latest_bar_as_of(requests_df: DataFrame, bars_df: DataFrame) -> DataFrame:
    """Return the latest bar on or before each distinct ``symbol`` and ``as_of`` date.

    The match is returned as the struct ``bar``, and the symbol's latest bar overall as ``last_bar``;
    either is null if there is none. This as-of join uses a union and a window instead of a range
    join, so the work is linear.
    """
    bar_struct = F.struct(*(name for name in bars_df.columns if name != "symbol"))
    bar_structs_df = bars_df.select(
        "symbol", F.col("trade_date").alias("as_of"), bar_struct.alias("bar")
    )
    request_keys_df = requests_df.select("symbol", "as_of").distinct()
    bars_first_window = SeriesWindow(keys=("symbol",), order=("as_of", "is_request"))
    return (
        bar_structs_df.unionByName(request_keys_df, allowMissingColumns=True)
        .withColumn("is_request", F.col("bar").isNull())
        .withColumns(
            {
                "bar": bars_first_window.latest_before("bar"),
                "last_bar": F.last("bar", ignorenulls=True).over(
                    bars_first_window.whole()
                ),
            }
        )
        .filter("is_request")
        .drop("is_request")
    )
