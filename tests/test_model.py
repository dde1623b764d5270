"""Tests for the relief model and its jobs, using an exact solver as the reference."""

from collections import Counter, defaultdict
from datetime import date
from math import ceil

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from plaintscope.model import encoding, labels, relief, validation
from plaintscope.model.labels import LABEL, SingleClassError
from plaintscope.model.relief import ReliefModel
from plaintscope.plans import training
from plaintscope.queries import relief as queries
from plaintscope.sources import files
from plaintscope.sources.catalog import load, get_table_path
from tests.builders import (
    EXPLANATION,
    OPEN,
    RELIEF,
    make_input_df,
    make_complaint_rows,
    read_input,
    write_input,
)
from tests.comparing import as_tuples, assert_same_rows, sample_key, run_reference_query
from tests.exact_model import INTERCEPT, ReferenceModel, log_loss, pairwise_auc


def load_labelled_rows(data_dir):
    return run_reference_query(data_dir, "label_outcomes").to_pylist()


def get_labels(rows):
    return [row[LABEL] for row in rows]


@pytest.fixture(scope="module")
def fitted(spark, odd_data):
    return relief.fit_relief_model(queries.label_outcomes(spark, odd_data))


@pytest.fixture(scope="module")
def exact(odd_data):
    return ReferenceModel(load_labelled_rows(odd_data))


def test_encoding_distinguishes_missing_infrequent_and_unseen_values(spark):
    counts = {"a": 25, "b": 20, "c": 19, "d": 1, None: 2}
    groups = [
        (n, {"tags": tag, "company_response": RELIEF}) for tag, n in counts.items()
    ]
    unlabelled_groups = [(30, {"tags": "z"}), (1, {"tags": "NA"})]
    complaints_df = make_input_df(
        spark, "complaints", make_complaint_rows([*groups, *unlabelled_groups])
    )
    fitted_encoding = encoding.fit_encoding(labels.label_outcomes(complaints_df))

    encoded_df = encoding.one_hot_encode(complaints_df, fitted_encoding).select(
        "tags", F.slice("features", 3, 9)
    )
    assert dict(encoded_df.collect()) == {
        **dict.fromkeys(["a", None, "NA"], ["tags_a"]),
        **dict.fromkeys("cd", ["tags_infrequent"]),
        "b": ["tags_b"],
        "z": [],
    }


def test_fit_modes_breaks_ties_by_smallest_value(spark):
    groups = [
        (2, {"state": state, "company_response": RELIEF}) for state in ("b", "B", None)
    ]
    labelled_df = labels.label_outcomes(
        make_input_df(spark, "complaints", make_complaint_rows(groups))
    )
    assert encoding.fit_modes(labelled_df) == {
        "product": "Card",
        "company": "Acme",
        "state": "B",
    }


@pytest.mark.parametrize("data", ["small_data", "odd_data"])
def test_fit_converges_to_optimum(spark, request, data):
    data_dir = request.getfixturevalue(data)
    if data == "odd_data":
        request.getfixturevalue("as_if_large")
    reference = ReferenceModel(load_labelled_rows(data_dir))
    result = as_tuples(queries.fit_relief_model(spark, data_dir))

    indicator_counts = zip(reference.names, reference.design.sum(axis=0))
    assert_same_rows(
        [row[:3] for row in result], [(*name, int(n)) for name, n in indicator_counts]
    )
    assert reference.excess({row[:2]: row[3] for row in result}) < 1e-5


def test_reloaded_model_scores_match_fitted_and_reference_models(
    spark, odd_data, tmp_path, fitted, exact
):
    # Built-in MLlib models cannot be serialised in a session that has used an Observation.
    spark.range(1).observe(Observation(), count("*")).collect()
    fitted.save(tmp_path / "model")
    source = get_table_path(odd_data, "complaints")
    scores_df = training.score_complaints(
        spark, source, tmp_path / "model", tmp_path / "scores"
    )

    expected_df = fitted.score(load(spark, odd_data, "complaints"))
    assert_same_rows(
        scores_df.drop(LABEL),
        expected_df.select("complaint_id", "probability", "prediction"),
    )
    scores_by_id = {row.complaint_id: row for row in scores_df.collect()}
    complaints = read_input(odd_data, "complaints")
    probabilities = [
        scores_by_id[row["complaint_id"]].probability for row in complaints
    ]
    assert probabilities == pytest.approx(exact.probabilities(complaints), abs=0.005)
    assert all(
        row.prediction == (row.probability > 0.5) for row in scores_by_id.values()
    )
    labels_by_id = {
        row["complaint_id"]: row[LABEL] for row in load_labelled_rows(odd_data)
    }
    assert all(
        row[LABEL] == labels_by_id.get(complaint_id)
        for complaint_id, row in scores_by_id.items()
    )


def test_top_features_have_highest_and_lowest_coefficients(fitted):
    weights = [(row.coefficient, row.feature) for row in fitted.indicators().collect()]
    rankings = {
        relief.RELIEF_DIRECTION: sorted(weights, key=lambda pair: (-pair[0], pair[1])),
        relief.EXPLANATION_DIRECTION: sorted(weights),
    }
    for n in (15, 500):
        assert as_tuples(fitted.top_features(n)) == [
            (direction, position, feature, round(weight, 4))
            for direction, pairs in rankings.items()
            for position, (weight, feature) in enumerate(pairs[:n], start=1)
        ]


def test_explain_ranks_active_indicators_by_absolute_weight(
    spark, odd_data, fitted, exact
):
    weights = {row[:2]: row[3] for row in as_tuples(fitted.coefficients())}
    open_rows = [
        row
        for row in read_input(odd_data, "complaints")
        if row["company_response"] == OPEN
    ]
    expected = []
    for row, indicators in zip(open_rows, exact.encode(open_rows)):
        active_indicators = [exact.names[index] for index in np.flatnonzero(indicators)]
        probability = float(
            1 / (1 + np.exp(-sum(weights[name] for name in active_indicators)))
        )
        contributions = sorted(
            (-abs(weights[name]), f"{name[0]}_{name[1] or 'infrequent'}", weights[name])
            for name in active_indicators
            if name != INTERCEPT
        )
        for position, (_, feature, weight) in enumerate(contributions[:3], start=1):
            expected.append(
                (row["complaint_id"], position, feature, weight, probability)
            )
    open_df = labels.open_complaints(load(spark, odd_data, "complaints"))
    assert_same_rows(fitted.explain(open_df), expected)


def test_forecast_corrects_for_class_balancing(spark, odd_data, exact):
    open_rows = [
        row
        for row in read_input(odd_data, "complaints")
        if row["company_response"] == OPEN
    ]
    negatives, positives = np.bincount(exact.labels)
    expected = defaultdict(list)
    for row, p in zip(open_rows, exact.probabilities(open_rows)):
        corrected_probability = p * positives / (p * positives + (1 - p) * negatives)
        expected[row["company"], row["product"]].append(corrected_probability)

    forecast = as_tuples(queries.forecast_relief_workload(spark, odd_data))
    assert {row[:2]: row[2] for row in forecast} == {
        key: len(p) for key, p in expected.items()
    }
    assert sum(abs(row[3] - sum(expected[row[:2]])) for row in forecast) < 0.002 * len(
        open_rows
    )


def test_holdout_metrics_use_model_fitted_on_training_split_only(
    spark, tiny_data, tmp_path
):
    source = get_table_path(tiny_data, "complaints")
    metrics = training.train_and_evaluate(
        spark, source, tmp_path / "model", tmp_path
    ).first()
    model = ReliefModel.load(spark, tmp_path / "model")

    rows = load_labelled_rows(tiny_data)
    split_df = queries.stratified_split(spark, tiny_data)
    holdout_ids = {
        row.complaint_id for row in split_df.filter("split = 'test'").collect()
    }
    reference = ReferenceModel(
        [row for row in rows if row["complaint_id"] not in holdout_ids]
    )
    assert (
        reference.excess({row[:2]: row[3] for row in as_tuples(model.coefficients())})
        < 1e-5
    )

    scored_rows = model.score(queries.label_outcomes(spark, tiny_data)).collect()
    test_rows = [row for row in scored_rows if row.complaint_id in holdout_ids]
    confusion_matrix = Counter((row.prediction, row[LABEL]) for row in test_rows)
    tp = confusion_matrix[1, 1]
    fp = confusion_matrix[1, 0]
    fn = confusion_matrix[0, 1]
    expected = {
        "training_rows": len(rows) - len(test_rows),
        "test_rows": ceil(len(rows) / 5),
        "classes": 2,
        "positive_rate": np.mean(get_labels(rows)),
        "accuracy": 1 - (fp + fn) / len(test_rows),
        "precision": tp / (tp + fp),
        "recall": tp / (tp + fn),
        "f1": 2 * tp / (2 * tp + fp + fn),
        "roc_auc": pairwise_auc(
            get_labels(test_rows), [row.probability for row in test_rows]
        ),
        "random_state": 42,
    }
    assert {name: metrics[name] for name in expected} == pytest.approx(
        expected, abs=5.1e-5
    )

    report = files.read_report_csv(
        spark, tmp_path / training.CLASSIFICATION_REPORT
    ).collect()
    assert [row.label for row in report] == [
        "0",
        "1",
        "accuracy",
        "macro avg",
        "weighted avg",
    ]
    assert float(report[1].recall) == pytest.approx(expected["recall"])
    assert files.read_report_csv(spark, tmp_path / training.TOP_FEATURES).count() == 30


def test_training_fails_on_missing_source_or_single_class(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        training.train_and_evaluate(
            spark, tmp_path / "absent", tmp_path / "model", tmp_path
        )
    source = write_input(
        tmp_path, "complaints", make_complaint_rows([(9, {"company_response": RELIEF})])
    )
    with pytest.raises(SingleClassError):
        training.train_and_evaluate(spark, source, tmp_path / "model", tmp_path)


@pytest.mark.parametrize("copies", [1000, 10_000])
def test_fit_converges_to_optimum_with_large_row_counts(spark, tiny_data, copies):
    patterns_df = labels.count_patterns(queries.label_outcomes(spark, tiny_data))
    (model,) = relief.fit_patterns(
        patterns_df.withColumn("row_count", col("row_count") * copies)
    )
    reference = ReferenceModel(load_labelled_rows(tiny_data), copies=copies)
    assert (
        reference.excess({row[:2]: row[3] for row in as_tuples(model.coefficients())})
        < 1e-4
    )


def test_fit_raises_when_not_converged_within_max_iterations(
    spark, odd_data, monkeypatch
):
    monkeypatch.setattr(relief, "MAX_ITERATIONS", 3)
    with pytest.raises(relief.NotConvergedError, match="After 3 iterations"):
        relief.fit_relief_model(queries.label_outcomes(spark, odd_data))


def test_model_supports_over_one_million_indicators(spark):
    company_count = 2**20 + 2
    null_exprs = (
        f"string(NULL) AS {name}" for name in labels.FEATURES if name != "company"
    )
    patterns_df = spark.range(company_count).selectExpr(
        *null_exprs,
        "string(id) AS company",
        f"tinyint(id % 2) AS {LABEL}",
        "20L AS row_count",
    )
    (model,) = relief.fit_patterns(patterns_df)
    assert (
        model.score(patterns_df).filter(f"prediction = {LABEL}").count()
        == company_count
    )


def assert_close_to_optimum(result, training_rows, test_rows, c=1.0):
    probabilities = ReferenceModel(training_rows, c).probabilities(test_rows)
    assert (result.training_rows, result.test_rows) == (
        len(training_rows),
        len(test_rows),
    )
    assert result.roc_auc == pytest.approx(
        pairwise_auc(get_labels(test_rows), probabilities), rel=0.002
    )
    assert result.log_loss == pytest.approx(
        log_loss(get_labels(test_rows), probabilities), rel=0.002
    )


def test_cross_validation_matches_reference_and_saves_best_setting(
    spark, odd_data, tmp_path
):
    source = get_table_path(odd_data, "complaints")
    results = training.tune_regularization(spark, source, tmp_path).collect()
    grid = [(c, fold) for c in (0.1, 1, 10) for fold in range(3)]
    assert [(row.c, row.fold) for row in results] == grid

    rows = load_labelled_rows(odd_data)
    total_auc = Counter()
    for result in results:
        splits = defaultdict(list)
        for row in rows:
            splits[sample_key(row["complaint_id"]) % 3 == result.fold].append(row)
        assert_close_to_optimum(result, splits[False], splits[True], result.c)
        total_auc[result.c] += result.roc_auc
    best_setting = files.read_summary_json(
        spark, tmp_path / "best_setting", "c DOUBLE"
    ).first()
    assert best_setting.c == max(total_auc, key=total_auc.get)


def test_backtest_trains_only_on_earlier_quarters(spark, odd_data):
    complaints = read_input(odd_data, "complaints")
    received_dates = {row["complaint_id"]: row["date_received"] for row in complaints}
    quarter_starts = [
        date(2024, 7, 1),
        date(2024, 10, 1),
        date(2025, 1, 1),
        date(2025, 4, 1),
        date.max,
    ]
    results = queries.backtest_relief_model(spark, odd_data).collect()
    assert [row.quarter_start for row in results] == quarter_starts[:4]

    rows = load_labelled_rows(odd_data)
    for result, start, end in zip(results, quarter_starts, quarter_starts[1:]):
        training_rows = [
            row for row in rows if received_dates[row["complaint_id"]] < start
        ]
        test_rows = [
            row for row in rows if start <= received_dates[row["complaint_id"]] < end
        ]
        assert_close_to_optimum(result, training_rows, test_rows)


def test_metrics_are_null_when_either_split_lacks_a_class(spark, empty_data):
    monthly_responses = [(1, RELIEF), (1, EXPLANATION), (4, RELIEF)]
    groups = [
        (2, {"date_received": date(2025, m, 1), "company_response": r})
        for m, r in monthly_responses
    ]
    assert as_tuples(
        validation.backtest(
            make_input_df(spark, "complaints", make_complaint_rows(groups))
        )
    ) == [
        (date(2025, 1, 1), 0, 4, None, None),
        (date(2025, 4, 1), 4, 2, None, None),
    ]
    assert queries.backtest_relief_model(spark, empty_data).count() == 0
    tuning_df = queries.tune_regularization(spark, empty_data).drop("c", "fold")
    assert as_tuples(tuning_df) == [(0, 0, None, None)] * 9
