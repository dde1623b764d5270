"""Tests for evaluation metrics against hand-calculated values."""

import pytest

from plaintscope.model import drift, evaluation
from plaintscope.model.labels import prediction
from plaintscope.runtime.session import create_local_df
from plaintscope.sources.catalog import load
from tests.builders import (
    OPEN,
    RELIEF,
    complaint,
    make_input_df,
    make_timestamp,
    make_complaint_rows,
    write_input,
)
from tests.comparing import as_tuples, assert_same_rows


def make_scored_df(spark, *rows):
    df = create_local_df(
        spark, rows, "probability DOUBLE, received_relief TINYINT, n BIGINT"
    )
    return df.withColumn("prediction", prediction())


@pytest.mark.parametrize("copies", [1, 10**11])
def test_roc_auc_gives_ties_half_credit_at_any_scale(spark, copies):
    scored_df = make_scored_df(
        spark, *((p, y, copies) for p, y in [(0.1, 0), (0.5, 0), (0.5, 1), (0.9, 1)])
    )
    assert as_tuples(evaluation.roc_auc(scored_df, weight="n")) == [
        (2 * copies, 2 * copies, 0.875)
    ]


def test_binary_metrics_match_confusion_matrix(spark):
    scored_df = make_scored_df(
        spark, (0.9, 1, 6), (0.9, 0, 2), (0.5, 1, 3), (0.1, 0, 21)
    )
    assert as_tuples(evaluation.binary_metrics(scored_df, weight="n")) == [
        (6, 2, 3, 21, 0.8438, 0.75, 0.6667, 0.7059)
    ]


def test_missing_class_yields_zero_rates_and_null_auc(spark):
    scored_df = make_scored_df(spark, (0.2, 0, 1), (0.4, 0, 1))
    assert as_tuples(evaluation.compute_summary_metrics(scored_df)) == [
        (1.0, 0.0, 0.0, 0.0, None)
    ]
    assert as_tuples(evaluation.classification_report(scored_df)) == [
        ("0", 1.0, 1.0, 1.0, 2.0),
        ("1", 0.0, 0.0, 0.0, 0.0),
        ("accuracy", 1.0, 1.0, 1.0, 1.0),
        ("macro avg", 0.5, 0.5, 0.5, 2.0),
        ("weighted avg", 1.0, 1.0, 1.0, 2.0),
    ]
    assert_same_rows(
        evaluation.compute_threshold_curve(scored_df),
        [(0.4, 0, 1, 0.0, None, 0.5), (0.2, 0, 2, 0.0, None, 1.0)],
    )


def test_later_invalid_score_does_not_override_valid_score(spark):
    invalid_scores = [(1, 2, -1.0), (1, 3, float("nan"))]
    scores = [(1, 0, 0.9), (1, 1, 0.7), (1, 1, 0.5), *invalid_scores, (2, 0, 0.9)]
    log_rows = [
        {
            "prediction_id": i,
            "complaint_id": complaint_id,
            "scored_at": make_timestamp(hour),
            "probability": p,
        }
        for i, (complaint_id, hour, p) in enumerate(scores)
    ]
    complaints = [
        complaint(1, company_response=RELIEF),
        complaint(2, company_response=OPEN),
    ]
    labeled_df = evaluation.label_predictions(
        make_input_df(spark, "prediction_log", log_rows * 2),
        make_input_df(spark, "complaints", complaints),
    )
    assert as_tuples(
        labeled_df.select("complaint_id", "probability", "prediction")
    ) == [(1, 0.5, 0)]


def test_stored_negative_zero_is_valid_score(spark, tmp_path):
    write_input(
        tmp_path, "prediction_log", [{"complaint_id": 1, "probability": -0.0}] * 9
    )
    closed_df = make_input_df(
        spark, "complaints", [complaint(1, company_response=RELIEF)]
    )
    labeled_df = evaluation.label_predictions(
        load(spark, tmp_path, "prediction_log"), closed_df
    )
    assert labeled_df.count() == 1


def test_many_rare_categories_do_not_trigger_false_drift(spark):
    def make_complaints_df(companies, channel):
        groups = [
            (1, {"company": str(name), "submitted_via": channel}) for name in companies
        ]
        return make_input_df(spark, "complaints", make_complaint_rows(groups))

    baseline_df = make_complaints_df(list(range(500)) * 4, "Web")
    assert drift.find_max_drift(
        baseline_df, make_complaints_df(range(0, 500, 5), "Web")
    )[1] == pytest.approx(0)
    feature, drift_score = drift.find_max_drift(
        baseline_df, make_complaints_df(range(0, 500, 5), "Phone")
    )
    assert feature == "submitted_via" and drift_score > 1
