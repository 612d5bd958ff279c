"""Test the built-in queries on a sample corpus against reference results and held-out labels."""

import re
from collections import Counter
from hashlib import sha256
from html import unescape
from itertools import groupby
from zlib import crc32

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from barloom.llm import queries, statements
from barloom.sources.tables import get_table_path
from tests.compare import assert_same_rows, to_sorted_records
from tests.llm import brute_force
from tests.llm.corpus import tokenize


@pytest.fixture(scope="module")
def sample(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def documents(sample):
    return read_sorted_rows(sample, "documents", "doc_id", "text")


def read_sorted_rows(data_dir, table_name, *columns):
    rows = pq.read_table(
        get_table_path(data_dir, table_name), columns=list(columns)
    ).to_pylist()
    return sorted(tuple(row.values()) for row in rows)


def run_duckdb_query(query, data_dir):
    with duckdb.connect() as conn:
        conn.register("documents", pq.read_table(get_table_path(data_dir, "documents")))
        return conn.sql(query).to_arrow_table()


def digest(text):
    return sha256(text.encode()).hexdigest()


def get_column_values(rows, column):
    return [row[column] for row in rows]


def test_html_extraction(spark, sample):
    result = to_sorted_records(queries.html_extraction(spark, sample), "page_id")
    pages = read_sorted_rows(sample, "pages", "page_id", "html")
    articles = (re.search("(?s)<article>.*</article>", html)[0] for _, html in pages)
    expected = [
        " ".join(unescape(re.sub("<[^>]*>", " ", html)).split()) for html in articles
    ]
    assert get_column_values(result, "text") == expected
    assert list(result[0]) == ["page_id", "url", "text", "n_chars"]


def test_substring_dedup(spark, sample):
    expected = run_duckdb_query(statements.SUBSTRING_DEDUP_SQL, sample)
    assert_same_rows(queries.substring_dedup(spark, sample), expected)
    assert any(0 < row["n_removed"] < row["n_words"] for row in expected.to_pylist())


def test_quality_rules(spark, sample, documents):
    result = to_sorted_records(queries.quality_rules(spark, sample), "doc_id")
    for row, (_, text) in zip(result, documents, strict=True):
        assert brute_force.compute_text_counts(text).items() <= row.items()
    labels = dict(read_sorted_rows(sample, "labels", "doc_id", "quality"))
    eval_rows = [
        row for row in result if row["doc_id"] in labels and not row["base_failed"]
    ]
    assert np.mean([row["kept"] == labels[row["doc_id"]] for row in eval_rows]) > 0.98


def test_sharding(spark, sample, documents):
    result = to_sorted_records(queries.sharding(spark, sample), "doc_id")
    assert get_column_values(result, "size") == [
        len(text.encode()) + 1 for _, text in documents
    ]
    assert get_column_values(result, "text_crc32") == [
        crc32(text.encode()) for _, text in documents
    ]
    for shard in range(8):
        shard_rows = [row for row in result if row["shard"] == shard]
        assert sorted(get_column_values(shard_rows, "slot")) == list(
            range(len(shard_rows))
        )
        assert sum(get_column_values(shard_rows, "size")) == pytest.approx(
            sum(get_column_values(result, "size")) / 8, rel=0.001
        )


def test_chat_formatting(spark, sample):
    result = to_sorted_records(queries.chat_formatting(spark, sample), "conv_id")
    turns = read_sorted_rows(sample, "conversations", "conv_id", "turn", "role", "text")
    for row, (_, conv_turns) in zip(
        result, groupby(turns, lambda turn: turn[0]), strict=True
    ):
        conv_turns = [turn[2:] for turn in conv_turns]
        assert row["turns_sha256"] == digest(
            "".join(f"{role}\n{text}\n" for role, text in conv_turns)
        )
        assert row["loss_sha256"] == digest(
            "".join(text for role, text in conv_turns if role == "assistant")
        )


def test_source_mixing(spark, sample, documents):
    result = to_sorted_records(queries.source_mixing(spark, sample), "doc_id")
    assert get_column_values(result, "size") == [
        len(tokenize(text)) for _, text in documents
    ]
    targets = {row["source"]: row["target"] for row in result}
    assert sum(targets.values()) == pytest.approx(
        sum(get_column_values(result, "size"))
    )
    for source, target in targets.items():
        source_rows = [row for row in result if row["source"] == source]
        max_stddev = np.linalg.norm(get_column_values(source_rows, "size")) / 2
        assert sum(get_column_values(source_rows, "taken")) == pytest.approx(
            target, abs=3 * max_stddev
        )
    assert all(row["taken"] <= 3 * row["size"] for row in result)


def test_benchmark_decontamination(spark, sample, documents):
    result = to_sorted_records(
        queries.benchmark_decontamination(spark, sample), "doc_id"
    )
    benchmark_items = [
        text.lower() for (text,) in read_sorted_rows(sample, "benchmark", "text")
    ]
    expected = [
        any(item in text.lower() for item in benchmark_items) for _, text in documents
    ]
    assert get_column_values(result, "contaminated") == expected and any(expected)


def test_near_dedup(spark, sample):
    expected = run_duckdb_query(statements.NEAR_DEDUP_SQL, sample)
    assert_same_rows(queries.near_dedup(spark, sample), expected)
    assert max(Counter(expected["component_id"].to_pylist()).values()) > 2


def test_quality_classifier(spark, sample):
    result = to_sorted_records(queries.quality_classifier(spark, sample), "doc_id")
    assert all(
        row["held_out"] == (crc32(b"%d" % row["doc_id"]) % 5 == 0) for row in result
    )
    assert all(row["predicted"] == (row["score"] >= 0.3) for row in result)
    labels = dict(read_sorted_rows(sample, "labels", "doc_id", "quality"))
    held_out_rows = [
        row for row in result if row["held_out"] and row["doc_id"] in labels
    ]
    assert (
        np.mean([row["predicted"] == labels[row["doc_id"]] for row in held_out_rows])
        > 0.97
    )
