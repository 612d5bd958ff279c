"""End-to-end tests of the five pipeline stages on a corpus with injected data quality issues."""

from collections import Counter
from random import Random

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

import corpus_pipeline
from barloom.llm.tables import read_corpus_table
from barloom.plans.lineage import materialize
from barloom.sources.tables import get_table_path
from tests.compare import assert_same_rows, to_sorted_records
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    build_partitioned_df,
    make_labelled_texts,
    prose,
    with_conflicting_columns,
)

LABELLED_ROWS = make_labelled_texts(1, 240)
HIGH_QUALITY_IDS = {doc_id for doc_id, _, quality in LABELLED_ROWS if quality}
ORIGINAL, COPY, NEAR_COPY, LEAK, LONG = range(300, 305)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    corpus_dir = str(tmp_path_factory.mktemp("corpus"))
    rng = Random(2)
    text = prose(rng, 200)
    benchmark_item = prose(rng, 20)
    rows = [row[:2] for row in LABELLED_ROWS] + list(enumerate(EDGE_CASE_TEXTS, 400))
    rows += [
        (ORIGINAL, text),
        (ORIGINAL, text),
        (COPY, text),
        (NEAR_COPY, replace_random_words(rng, text, 2)),
    ]
    rows += [(LEAK, f"{prose(rng, 60)} {benchmark_item}"), (LONG, prose(rng, 9_000))]
    rows += [(None, prose(rng, 70))]
    metadata_columns = {
        "lang": F.lit("xx"),
        "source": F.expr("nullif(concat('s', doc_id % 3), 's0')"),
    }
    tables = {
        "documents": build_partitioned_df(spark, rows).withColumns(
            metadata_columns | {"n_chars": F.length("text")}
        ),
        "labels": build_partitioned_df(
            spark, [row[::2] for row in LABELLED_ROWS[:180]], "doc_id long, quality int"
        ),
        "benchmark": build_partitioned_df(
            spark, [(1, benchmark_item)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(get_table_path(corpus_dir, name))
    return corpus_dir


def ids_after_each_stage(spark, docs_df, corpus_dir):
    columns, id_counts = docs_df.columns, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = materialize(stage(spark, docs_df, corpus_dir))
        rows = to_sorted_records(docs_df)
        assert all(row[name] == name for row in rows for name in columns[5:])
        id_counts.append(Counter(row["doc_id"] for row in rows))
    return id_counts


def test_each_stage_drops_expected_rows_and_preserves_extra_columns(
    spark, corpus, folder
):
    extra_columns = ("kept", "key", "document", "text_hash", "copies", "n_words", "a.b")
    docs_df = with_conflicting_columns(
        read_corpus_table(spark, corpus, "documents"), *extra_columns
    )
    filtered, deduplicated, decontaminated, mixed, sharded = ids_after_each_stage(
        spark, docs_df, corpus
    )
    valid_ids = Counter([*HIGH_QUALITY_IDS, ORIGINAL, LONG, None])
    assert filtered == valid_ids + Counter([ORIGINAL, COPY, NEAR_COPY, LEAK])
    assert deduplicated == valid_ids + Counter([LEAK])
    assert decontaminated == valid_ids
    assert mixed.keys() < valid_ids.keys() and 1 < max(mixed.values()) <= 3
    assert sharded == mixed

    corpus_pipeline.main([corpus, f"{folder}/shards"])
    result = to_sorted_records(spark.read.parquet(f"{folder}/shards"))
    assert Counter(row["doc_id"] for row in result) == sharded
    assert len({(row["shard"], row["position"]) for row in result}) == len(result)


def test_stages_are_deterministic_under_task_retries(spark, corpus):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionResetError

    docs_df = read_corpus_table(spark, corpus, "documents")
    for _, stage in corpus_pipeline.STAGES:
        retried_df = stage(
            spark, docs_df.mapInArrow(fail_first_attempt, docs_df.schema), corpus
        )
        assert_same_rows(retried_df, stage(spark, docs_df, corpus))


def test_all_stages_handle_empty_input(spark, corpus):
    empty_df = read_corpus_table(spark, corpus, "documents").filter("doc_id < 0")
    assert not any(ids_after_each_stage(spark, empty_df, corpus))
