"""Tests for benchmark decontamination. All questions are synthetic."""

from random import Random

import pytest
from pyspark.sql import functions as F

from barloom.llm.benchmark_index import BenchmarkIndex
from barloom.llm.bloom import apply_bloom_filter
from barloom.llm.decontamination import (
    find_benchmark_leaks,
    with_contamination,
    drop_contaminated,
)
from tests.compare import get_physical_plan, to_sorted_records
from tests.event_log import task_metrics
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    build_partitioned_df,
    prose,
    with_conflicting_columns,
)

ITEM_SCHEMA = "item_id long, text string"
QUESTION_TEMPLATE = (
    "{} walks {} {} to school every morning and {} rides a bike for {} {}. "
    "How much farther than {} does {} travel on the way there?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Tom", 3, "miles", "Ana", 5, "miles", "Tom", "Ana"
)
SHORT = "which river runs through the old town of the north"
CASES = {
    ORIGINAL_QUESTION: (True, False),
    ORIGINAL_QUESTION.upper().replace(" ", "!!\n"): (True, False),
    ORIGINAL_QUESTION.lower(): (True, False),
    " ".join(ORIGINAL_QUESTION.split()[:13]): (True, False),
    " ".join(ORIGINAL_QUESTION.split()[:12]): (False, False),
    ORIGINAL_QUESTION.replace("rides", "rides quickly on"): (True, False),
    QUESTION_TEMPLATE.format("Émile", "1,200.5", "km", "Li", 7, "km", "Émile", "Li"): (
        True,
        True,
    ),
    QUESTION_TEMPLATE.format("Ana", 5, "miles", "Tom", 3, "miles", "Ana", "Tom"): (
        True,
        True,
    ),
    QUESTION_TEMPLATE.format("Bo", 4, "km", "Li", 7, "km", "Max", "Eve"): (
        False,
        False,
    ),
    QUESTION_TEMPLATE.format("Bo", 4, "km", "Bo", 7, "km", "Bo", "Bo"): (False, False),
    QUESTION_TEMPLATE.format("Bo", 4, "km", "Li", 7, "hours", "Bo", "Li"): (
        False,
        False,
    ),
    QUESTION_TEMPLATE.format(
        "she", "many", "steps", "he", "long", "stretches", "her", "he"
    ): (False, False),
    SHORT: (True, False),
    "11 12 13 14 15 16 17 18 19 20 21 22 23 24": (False, False),
    "1 2 3 4 5 6 7 8 9 10 11 12 13 14": (True, False),
    "yes": (False, False),
}


@pytest.fixture(scope="module")
def benchmark(spark):
    numbers = " ".join(map(str, range(1, 15)))
    rows = [
        (1, ORIGINAL_QUESTION),
        (1, ORIGINAL_QUESTION),
        (None, SHORT),
        *enumerate([numbers, "yes", None, ""], 3),
    ]
    return build_partitioned_df(spark, rows, ITEM_SCHEMA)


@pytest.mark.parametrize(
    ("options", "step"),
    [
        ({"broadcast_bytes": 1 << 20}, "BroadcastHashJoin"),
        ({"broadcast_bytes": 0}, "SortMergeJoin"),
        ({"common_items": 1}, "Union"),
    ],
)
def test_flags_question_variants_only_when_substitutions_are_consistent(
    spark, benchmark, options, step
):
    rng = Random(1)
    texts = [f"{prose(rng, 30)} {case} {prose(rng, 30)}" for case in CASES]
    docs_df = build_partitioned_df(spark, enumerate(texts))
    leaks_df = find_benchmark_leaks(docs_df, benchmark, **options)
    result = to_sorted_records(with_contamination(docs_df, leaks_df), "doc_id")
    flags = [(row["contaminated"], row["reparameterised"]) for row in result]
    assert dict(zip(CASES, flags, strict=True)) == CASES
    assert (result[6]["item_ids"], result[6]["coverage"]) == ([1], 1)
    assert result[3]["matched_words"] == 13
    assert step in get_physical_plan(leaks_df) and "Python" not in get_physical_plan(
        leaks_df
    )


def test_keeps_edge_case_rows_unless_contaminated(spark, benchmark):
    long_text = f"{prose(Random(2), 50_000)} {'1,' * 50_000}1"
    contaminated_rows = [
        (None, ORIGINAL_QUESTION),
        (20, f"{long_text} {ORIGINAL_QUESTION}"),
        (21, ORIGINAL_QUESTION),
        (21, ORIGINAL_QUESTION),
    ]
    clean_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (21, "same id"),
        (22, long_text),
        (23, "x"),
        (23, "x"),
        (None, "x"),
    ]
    extra_columns = ("key", "document", "words", "item_id", "window_hash")
    docs_df = with_conflicting_columns(
        build_partitioned_df(spark, contaminated_rows + clean_rows), *extra_columns
    )
    result = to_sorted_records(
        drop_contaminated(docs_df, find_benchmark_leaks(docs_df, benchmark)), "doc_id"
    )
    assert [(row["doc_id"], row["text"]) for row in result] == clean_rows
    assert all(row[name] == name for row in result for name in extra_columns)


def test_empty_tables_have_no_leaks(spark, benchmark):
    assert (
        find_benchmark_leaks(build_partitioned_df(spark, []), benchmark).collect() == []
    )
    assert (
        find_benchmark_leaks(
            build_partitioned_df(spark, [(1, ORIGINAL_QUESTION)]),
            build_partitioned_df(spark, [], ITEM_SCHEMA),
        ).collect()
        == []
    )


def test_passage_shared_by_many_items_does_not_cause_join_fanout(spark):
    rng = Random(3)
    instruction = prose(rng, 20)
    suffix = prose(rng, 10)
    questions = [f"{index} {prose(rng, 30 + index)}" for index in range(60)]
    texts = [f"{instruction} {question} {suffix}" for question in questions]
    items_df = build_partitioned_df(
        spark, enumerate(texts + [texts[7]] * 30), ITEM_SCHEMA
    )
    last_words = " ".join(questions[9].split()[-3:])
    passages = [instruction, suffix, texts[7], f"{last_words} {suffix}", questions[5]]
    docs_df = build_partitioned_df(
        spark, enumerate(f"{prose(rng, 9)} {passage} end" for passage in passages)
    )

    result, fanout_result = (
        to_sorted_records(
            with_contamination(
                docs_df, find_benchmark_leaks(docs_df, items_df, **options)
            ),
            "doc_id",
        )
        for options in ({}, {"common_items": 1_000})
    )
    assert [row.pop("item_ids") for row in result] == [[0], [], [0, 7], [9], [5]]
    assert [len(row.pop("item_ids")) for row in fanout_result] == [60, 0, 60, 1, 1]
    for column in ("contaminated", "matched_words", "coverage"):
        assert [row[column] for row in result] == [row[column] for row in fanout_result]
    probe_counts_df = (
        BenchmarkIndex.of(items_df, 8, 32).probes.groupBy("window_hash").count()
    )
    assert probe_counts_df.agg(F.max("count")).first()[0] < 4


def test_clean_ngrams_are_not_shuffled_when_benchmark_is_too_large_to_broadcast(
    spark, folder
):
    rng = Random(4)
    texts = [prose(rng, 1_000) for _ in range(20)]
    items_df = build_partitioned_df(spark, [(1, ORIGINAL_QUESTION)], ITEM_SCHEMA)
    with task_metrics(spark, folder) as tasks:
        docs_df = build_partitioned_df(spark, enumerate([*texts, ORIGINAL_QUESTION]))
        leaks = find_benchmark_leaks(docs_df, items_df, broadcast_bytes=0).collect()
    assert [row.doc_id for row in leaks] == [20]
    assert (
        sum(task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks)
        < 1_000
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(100_000).select("id", F.xxhash64("id").alias("hash"))
    filtered_df = apply_bloom_filter(df, df.filter("id < 5000"), "hash", cells=1_024)
    assert filtered_df.filter("id < 5000").count() == 5_000
    assert filtered_df.filter("id >= 5000").count() < 0.015 * 95_000
