"""Upsample and downsample documents so that each source gets its target share of tokens."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.functions.filters import constant_array
from barloom.llm.documents import unpack_documents, word_count
from barloom.plans.joins import BROADCAST_BYTES, salted_join
from barloom.plans.lineage import materialize, materialize_with_metrics
from barloom.plans.ordering import with_row_index

# Adds a ``weight`` column to a DataFrame with one row per ``source`` and its ``source_size``.
Weighting = Callable[[DataFrame], DataFrame]

_SAMPLING_KEY = ("doc_id", "text")
_PLAN_ROW_BYTES = 96


def named_weights(weights: Mapping[str, float], default: float = 0.0) -> Weighting:
    """Assign weights by source name. Unlisted sources and the null source get ``default``."""
    weight_map = F.map_from_arrays(
        F.lit(list(weights)), F.lit(list(map(float, weights.values())))
    )
    weight = F.coalesce(F.try_element_at(weight_map, F.col("source")), F.lit(default))
    return lambda sources_df: sources_df.withColumn("weight", weight)


def cyclic_weights(weights: Sequence[float]) -> Weighting:
    """Assign weights round-robin to the sources in code point order, with the null source last."""

    def assign_weights(sources_df: DataFrame) -> DataFrame:
        ranked_df = with_row_index(sources_df, [F.asc_nulls_last("source")])
        weight_index = (F.col("row_index") % len(weights)).cast("int")
        return ranked_df.withColumn(
            "weight", F.lit(list(map(float, weights)))[weight_index]
        ).drop("row_index")

    return assign_weights


def plan_mix(
    documents: DataFrame,
    weighting: Weighting,
    *,
    size: Column | None = None,
    key: Sequence[str] = _SAMPLING_KEY,
    budget: float = 1.0,
    max_rate: float = 3.0,
    seeds: Sequence[int] = range(32),
) -> DataFrame:
    """Compute ``source_size``, ``weight``, ``target``, ``rate`` and ``seed`` for each ``source``.

    ``size`` is a document's token count and defaults to its word count. A total of ``budget`` times
    the input tokens is allocated to the sources by weight. Each target is capped at ``max_rate``
    times its source's size, and the excess is redistributed to the other sources by weight. A few
    long documents can skew a sample, so each source uses the seed from ``seeds`` whose sampled token
    count is closest to its target.

    Null is treated as a regular source, and a null text has no tokens. A source with no tokens or no
    positive weight gets a target and rate of 0. Empty input produces an empty plan.
    """
    token_count = F.zeroifnull(word_count() if size is None else size).alias("size")
    doc_sizes_df = materialize(
        documents.select("source", F.xxhash64(*key).alias("hash"), token_count)
    )
    source_sizes_df = materialize(
        doc_sizes_df.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    sources_df = materialize(
        weighting(source_sizes_df).withColumn(
            "weight", F.greatest("weight", F.lit(0.0))
        )
    )
    token_cap = F.col("source_size") * float(max_rate)
    uncapped_target = F.col("weight") * _solve_tokens_per_weight(
        sources_df, token_cap, budget
    )
    rate = F.least(F.lit(float(max_rate)), uncapped_target / F.col("source_size"))
    plan = sources_df.select(
        "source",
        "source_size",
        "weight",
        F.least(token_cap, uncapped_target).alias("target"),
        F.when(F.col("source_size") > 0, rate).otherwise(0.0).alias("rate"),
    )
    sampled_totals = (F.sum(_copy_count(F.lit(seed)) * F.col("size")) for seed in seeds)
    abs_errors = (F.abs(total - F.col("target")) for total in sampled_totals)
    best_seed_index = F.array_position("misses", F.array_min("misses")).cast("int")
    return materialize(
        _join_plan(doc_sizes_df, plan)
        .groupBy(*plan.columns)
        .agg(F.array(*abs_errors).alias("misses"))
        .select(
            *plan.columns,
            F.element_at(constant_array(seeds), best_seed_index).alias("seed"),
        )
    )


def with_copy_counts(
    documents: DataFrame, plan: DataFrame, key: Sequence[str] = _SAMPLING_KEY
) -> DataFrame:
    """Add the plan's ``source_size``, ``target`` and ``rate``, and each document's ``copies``.

    ``copies`` is the integer part of the rate, plus one with probability equal to its fractional
    part. Sampling hashes the source's seed and the ``key`` columns used to build the plan, which may
    be null. It is therefore deterministic across reruns and task retries, and duplicate rows get
    the same count. Long texts are never truncated. Sources missing from the plan get zero copies.
    Empty input produces empty output. Other columns are preserved unless an output column has the
    same name.
    """
    packed_df = documents.select("source", F.xxhash64(*key), F.struct("*"))
    joined_df = _join_plan(packed_df.toDF("source", "hash", "document"), plan)
    counted_df = joined_df.withColumn(
        "copies", F.zeroifnull(_copy_count(F.col("seed")))
    )
    return unpack_documents(counted_df, "source_size", "target", "rate", "copies")


def mix_documents(
    documents: DataFrame, plan: DataFrame, key: Sequence[str] = _SAMPLING_KEY
) -> DataFrame:
    """Emit each document unchanged, the number of times computed by :func:`with_copy_counts`."""
    packed_df = documents.select(
        *dict.fromkeys([*key, "source"]), F.struct("*").alias("original")
    )
    exploded_copies = F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    return (
        with_copy_counts(packed_df, plan, key)
        .select("original", exploded_copies)
        .select("original.*")
    )


def _copy_count(seed: Column) -> Column:
    uniform_sample = F.shiftrightunsigned(
        F.xxhash64(seed.cast("long"), "hash"), 11
    ) / float(1 << 53)
    return F.floor("rate") + (uniform_sample < F.col("rate") % 1).cast("long")


def _join_plan(df: DataFrame, plan: DataFrame) -> DataFrame:
    """Left join the plan, broadcasting it if small enough and otherwise salting skewed sources."""
    # Wrap the key in a struct to make the join null-safe.
    join_key = F.struct("source").alias("origin")
    row_bytes = F.zeroifnull(F.octet_length("origin.source")) + _PLAN_ROW_BYTES
    plan = plan.select("*", join_key).drop("source")
    plan, metrics = materialize_with_metrics(plan, bytes=F.sum(row_bytes))
    df = df.select("*", join_key)
    if (metrics["bytes"] or 0) <= BROADCAST_BYTES:
        return df.join(F.broadcast(plan), "origin", "left")
    return salted_join(df, plan, ["origin"], spread_by="hash", how="left")


def _solve_tokens_per_weight(
    sources_df: DataFrame, token_cap: Column, budget: float
) -> float:
    """Solve for tokens per unit weight by water-filling until no more sources reach their cap.

    Each iteration collects a single row to the driver.
    """
    tokens_per_weight = 0.0
    while True:
        is_capped = (F.col("weight") > 0) & (
            F.col("weight") * tokens_per_weight >= token_cap
        )
        total_tokens, capped_tokens, uncapped_weight = sources_df.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, token_cap)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if not uncapped_weight:
            return tokens_per_weight
        next_estimate = (
            budget * total_tokens - (capped_tokens or 0.0)
        ) / uncapped_weight
        if next_estimate <= tokens_per_weight:
            return tokens_per_weight
        tokens_per_weight = next_estimate
