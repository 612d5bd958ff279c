"""Tests for heuristic quality rules, the calibrated regression model and the subword classifier."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barloom.llm.quality_classifier import SubwordClassifier, with_quality_score
from barloom.llm.quality_model import QualityModel, fit_platt_scaling
from barloom.llm.quality_rules import (
    filter_by_quality,
    compute_text_statistics,
    with_quality_verdict,
)
from barloom.llm.training import TrainingExamples, sample_examples, sigmoid
from tests.compare import get_physical_plan, to_sorted_records
from tests.llm.brute_force import compute_text_counts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    build_partitioned_df,
    junk,
    make_labelled_texts,
    prose,
    with_conflicting_columns,
)

LABELLED_SCHEMA = "doc_id long, text string, quality int"
LABEL_SCHEMA = "doc_id long, quality int"


def make_examples(rows):
    texts = pa.array([text for _, text, _ in rows], pa.string())
    return TrainingExamples(texts, np.array([label for _, _, label in rows], int))


@pytest.fixture(scope="module")
def regression():
    return QualityModel.fit(make_examples(make_labelled_texts(1, 300)))


@pytest.fixture(scope="module")
def classifier():
    return SubwordClassifier.fit(make_examples(make_labelled_texts(1, 300)))


@given(
    st.lists(
        st.none() | st.text("a é#<\n\n\r \xa0", max_size=60), min_size=1, max_size=6
    )
)
@settings(deadline=None, max_examples=300)
def test_text_statistics_match_brute_force(texts):
    counts = pa.table(compute_text_statistics(pa.array(texts, pa.string()))).to_pylist()
    assert counts == [compute_text_counts(text) for text in texts]


def test_platt_scaling_recovers_true_parameters():
    rng = np.random.default_rng(0)
    margins = rng.normal(0, 4, 20_000)
    labels = (rng.random(len(margins)) < sigmoid(0.5 * margins - 1)).astype(int)
    assert fit_platt_scaling(margins, labels) == pytest.approx((0.5, -1), abs=0.06)


def test_quality_rules_are_accurate_on_held_out_texts(spark, regression):
    held_out_df = build_partitioned_df(
        spark, make_labelled_texts(2, 200), LABELLED_SCHEMA
    )
    result = to_sorted_records(with_quality_verdict(held_out_df, regression))
    assert np.mean([row["kept"] == row["quality"] for row in result]) >= 0.98
    assert (
        np.mean([(row["probability"] - row["quality"]) ** 2 for row in result]) < 0.02
    )


def test_classifier_is_accurate_on_held_out_texts(spark, classifier):
    result = to_sorted_records(
        with_quality_score(
            build_partitioned_df(spark, make_labelled_texts(2, 200), LABELLED_SCHEMA),
            classifier,
        )
    )
    assert np.mean([row["predicted"] == row["quality"] for row in result]) >= 0.98


def test_text_in_unseen_script_is_not_rejected(regression):
    text = " ".join(chr(0x4E00 + n) + chr(0x5E00 + n) for n in range(200))
    assert regression.probabilities(pa.array([text])) > 0.5


def test_heuristic_rules_fail_just_past_thresholds(spark, regression):
    rng = Random(3)
    repeated_passage = prose(rng, 25)
    texts = [prose(rng, 49), prose(rng, 50)]
    texts += [
        f"{repeated_passage} {prose(rng, filler_words)} {repeated_passage}"
        for filler_words in (49, 50)
    ]
    result = to_sorted_records(
        with_quality_verdict(build_partitioned_df(spark, enumerate(texts)), regression),
        "doc_id",
    )
    assert [row["base_failed"] for row in result] == [True, False, True, False]
    assert [row["kept"] for row in result] == [False, True, False, True]


def test_long_texts_are_scored_without_truncation(spark, regression, classifier):
    rng = Random(4)
    prefix = prose(rng, 8_000)
    documents_df = build_partitioned_df(
        spark, [(1, prefix), (2, f"{prefix} {junk(rng, 60_000)}")]
    )
    scored_df = with_quality_score(
        with_quality_verdict(documents_df, regression), classifier
    )
    clean_row, noisy_row = to_sorted_records(scored_df, "doc_id")
    assert clean_row["probability"] > 0.5 > noisy_row["probability"]
    assert clean_row["score"] > 0.5 > noisy_row["score"]


def test_scoring_handles_edge_case_rows_and_empty_input(spark, regression, classifier):
    documents_df = build_partitioned_df(
        spark, [*enumerate(EDGE_CASE_TEXTS), (None, None), (3, "one")]
    )
    conflicting_df = with_conflicting_columns(documents_df, "n_words", "Score", "kept")
    scored_df = with_quality_score(
        with_quality_verdict(conflicting_df, regression), classifier
    )
    result = to_sorted_records(scored_df, "doc_id")
    assert len(result) == len(EDGE_CASE_TEXTS) + 2 and result[3] == result[4]
    assert all(
        0 <= row["score"] <= 1 and 0 <= row["probability"] <= 1 for row in result
    )
    assert all(row["base_failed"] and row["kept"] is False for row in result)
    assert result[0]["score"] == result[1]["score"] and result[0]["n_words"] == 0
    empty_df = build_partitioned_df(spark, [])
    assert (
        with_quality_score(
            with_quality_verdict(empty_df, regression), classifier
        ).collect()
        == []
    )


def test_invalid_utf8_is_decoded_as_replacement_characters(spark, regression):
    # Deliberately malformed: 0xFF never occurs in valid UTF-8.
    [row] = with_quality_verdict(
        spark.sql("select string(x'61ff2062') text"), regression
    ).collect()
    assert (row.n_words, row.word_chars) == (2, 3)


def test_filter_preserves_rows_and_scores_them_once(spark, regression):
    documents_df = build_partitioned_df(
        spark, [(1, prose(Random(5), 80)), (2, "short")]
    )
    documents_df = with_conflicting_columns(
        documents_df, "kept", "document", "probability"
    )
    filtered_df = filter_by_quality(documents_df, regression)
    assert get_physical_plan(filtered_df).count("block_results(") == 1
    assert (
        to_sorted_records(filtered_df) == to_sorted_records(documents_df, "doc_id")[:1]
    )


def test_sampling_respects_limits_and_skips_invalid_labels(spark):
    texts = [
        (1, "a"),
        (None, "d"),
        *enumerate(["a", "b", "c", None, "too long", "e"], 1),
    ]
    labels = [
        (1, 1),
        (1, 1),
        (2, 0),
        (2, 1),
        (3, None),
        (4, 1),
        (5, 0),
        (None, 1),
        (6, 0),
        (9, 1),
    ]
    documents_df = build_partitioned_df(spark, texts)
    labels = build_partitioned_df(spark, labels, LABEL_SCHEMA)
    sample = sample_examples(documents_df, labels, max_text_bytes=5)
    assert sorted(zip(sample.texts.to_pylist(), sample.labels)) == [("a", 1), ("e", 0)]
    assert len(sample_examples(documents_df, labels, max_rows=1).texts) <= 1


@pytest.mark.parametrize(("labels", "rate"), [([], 0.5), ([(1, 1), (2, 1)], 0.75)])
def test_models_fall_back_to_smoothed_base_rate_when_a_class_is_missing(
    spark, labels, rate
):
    documents_df = build_partitioned_df(spark, [(1, "some text"), (2, "more")])
    examples = sample_examples(
        documents_df, build_partitioned_df(spark, labels, LABEL_SCHEMA)
    )
    verdict_df = with_quality_verdict(documents_df, QualityModel.fit(examples))
    for row in to_sorted_records(
        with_quality_score(verdict_df, SubwordClassifier.fit(examples))
    ):
        assert (row["probability"], row["score"]) == pytest.approx((rate, rate))
