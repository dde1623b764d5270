"""Tests for drift-triggered retraining, model promotion and rollback."""

import random
from datetime import date

import pytest

from plaintscope.plans.retraining import (
    ModelRegistry,
    RetrainingPolicy,
    AucResult,
    retrain_on_drift,
)
from tests.builders import (
    EXPLANATION,
    RELIEF,
    complaint,
    make_input_df,
    make_timestamp,
    update,
    write_input,
)
from tests.faults import Stopped, fail_on_call


def make_labelled_complaints(first_id, count, relief_company):
    """Yield (complaint ID, fields) for two companies; only ``relief_company`` grants relief."""
    for complaint_id in range(first_id, first_id + count):
        company = "AB"[complaint_id % 2]
        response = RELIEF if company == relief_company else EXPLANATION
        yield complaint_id, {"company": company, "company_response": response}


def test_model_is_kept_promoted_and_rolled_back_under_concept_drift(spark, tmp_path):
    initial_rows = [
        complaint(i, **fields) for i, fields in make_labelled_complaints(0, 200, "A")
    ]
    daily_batches = [(200, "A"), (4, "B"), (3000, "B"), (200, "A"), (120, "B")]
    updates = [
        update(complaint_id, complaint_id, 24 * day, **fields)
        for day, (count, relief_company) in enumerate(daily_batches)
        for complaint_id, fields in make_labelled_complaints(
            10_000 * (day + 1), count, relief_company
        )
    ]
    inputs = {
        "complaints": initial_rows,
        "complaint_updates": updates[:-120],
        "prediction_log": [],
    }
    paths = [write_input(tmp_path, name, rows) for name, rows in inputs.items()]
    registry_dir = tmp_path / "registry"

    with fail_on_call(ModelRegistry, "record", 3), pytest.raises(Stopped):
        retrain_on_drift(
            spark, *paths, registry_dir, RetrainingPolicy(check_every_days=1)
        )
    retrain_on_drift(spark, *paths, registry_dir, RetrainingPolicy(check_every_days=1))
    write_input(tmp_path, "complaint_updates", updates)
    history = retrain_on_drift(
        spark, *paths, registry_dir, RetrainingPolicy(min_auc_gain=1.5)
    ).collect()

    assert [(row.action, row.trigger, row.serving_version) for row in history] == [
        ("initial", None, 1),
        ("kept", None, 1),
        ("waited", None, 1),
        ("promoted", "auc_drop", 4),
        ("rolled_back", None, 1),
        ("rejected", "auc_drop", 1),
    ]
    assert history[3].as_of_date == date(2026, 7, 3)
    assert (history[3].incumbent_auc, history[3].candidate_auc) == (0.0, 1.0)
    serving_model = ModelRegistry(spark, registry_dir).load()
    assert (
        serving_model.score(
            make_input_df(spark, "complaints", [complaint(1, company="A")])
        )
        .first()
        .prediction
    )


def test_retraining_triggers_on_benchmark_gap_or_feature_drift_but_not_noise(
    spark, tmp_path
):
    rng, prediction_log = random.Random(0), []

    def generate_complaints(first_id, perfect_benchmark, channel="Web"):
        """Yield complaints (relief rates: A 70%, B 30%) and log optionally perfect predictions."""
        for i in range(first_id, first_id + 1000):
            company, relief_rate = [("A", 0.7), ("B", 0.3)][i % 2]
            has_relief = rng.random() < relief_rate
            prediction = {
                "model_version": "v1",
                "probability": 1.0 * has_relief if perfect_benchmark else relief_rate,
            }
            prediction_log.append(
                dict(
                    prediction,
                    prediction_id=i,
                    complaint_id=i,
                    scored_at=make_timestamp(-1),
                )
            )
            response = RELIEF if has_relief else EXPLANATION
            yield i, dict(
                company=company, company_response=response, submitted_via=channel
            )

    # Perfect benchmark predictions on the initial complaints must not count against the model.
    initial_rows = [
        complaint(i, date_received=date(2026, 6, 1), **row)
        for i, row in generate_complaints(0, True)
    ]
    daily_batches = [
        generate_complaints(1000, False),
        generate_complaints(2000, True),
        generate_complaints(3000, False, "Phone"),
    ]
    updates = [
        update(i, i, 24 * day, **row)
        for day, rows in enumerate(daily_batches)
        for i, row in rows
    ]
    inputs = {
        "complaints": initial_rows,
        "complaint_updates": updates,
        "prediction_log": prediction_log,
    }
    paths = [write_input(tmp_path, name, rows) for name, rows in inputs.items()]
    history_df = retrain_on_drift(
        spark, *paths, tmp_path / "registry", RetrainingPolicy(check_every_days=1)
    )

    _, stable_check, benchmark_check, drift_check = history_df.collect()
    assert (stable_check.action, stable_check.benchmark_auc) == (
        "kept",
        stable_check.matched_auc,
    )
    assert stable_check.benchmark_rows == stable_check.holdout_rows
    assert (benchmark_check.trigger, benchmark_check.benchmark_auc) == (
        "behind_benchmark",
        1.0,
    )
    assert drift_check.trigger == "feature_drift"
    assert (benchmark_check.action, drift_check.action) == ("rejected", "rejected")


def test_small_auc_gain_is_significant_only_on_large_holdout():
    for class_size, is_significant in ((150, False), (150_000, True)):
        gain_lower_bound = RetrainingPolicy().sure_lead(
            AucResult(0.758, class_size, class_size),
            AucResult(0.75, class_size, class_size),
        )
        assert (gain_lower_bound > 0) == is_significant


def test_policy_returns_first_matching_trigger():
    policy = RetrainingPolicy()
    assert policy.trigger(0.3, 0.3, 0.3) == "feature_drift"
    assert policy.trigger(0.0, 0.1, 0.1) == "auc_drop"
    assert policy.trigger(0.0, 0.0, 0.1) == "behind_benchmark"
    assert policy.trigger(0.05, 0.01, 0.01) is None
    assert policy.trigger(None, None, None) is None
