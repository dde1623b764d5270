"""Evaluate predictions against observed outcomes.

*Scored* rows have ``probability``, ``prediction`` and ``received_relief`` columns. Results are
grouped by ``by``, or global if it is empty. Where supported, ``weight`` gives the number of
complaints each row represents.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    desc,
    greatest,
    least,
    lit,
    stack,
    trunc,
    try_divide,
    zeroifnull,
)

from plaintscope.functions.dates import year_month
from plaintscope.functions.rounding import rounded_ratio, to_wide_decimal
from plaintscope.model.labels import LABEL, label_closed_complaints, prediction
from plaintscope.operators.keyed import first_per_key
from plaintscope.operators.ordered import SLICE, with_running_totals, with_range_slices
from plaintscope.runtime.session import create_local_df

VERSION_KEYS = ("model_version",)
METRICS = ("accuracy", "precision", "recall", "f1", "roc_auc")

_DECIMAL_PLACES = 4
_SQUARED_ERROR = f"power(probability - {LABEL}, 2)"
_MIN_PROBABILITY = "1e-15"

# Each metric as an integer numerator and denominator, so that it can be rounded exactly.
_METRIC_FRACTIONS = {
    "accuracy": ("tp + tn", "tp + fp + fn + tn"),
    "precision": ("tp", "tp + fp"),
    "recall": ("tp", "tp + fn"),
    "f1": ("2 * tp", "2 * tp + fp + fn"),
}

# Contribution of each distinct probability's positives and negatives to the ranking summary.
_SCORE_TOTALS = {
    "positives": "positives",
    "negatives": "negatives",
    "tp": "positives * prediction",
    "fp": "negatives * prediction",
    "fn": "positives * (1 - prediction)",
    "tn": "negatives * (1 - prediction)",
    "pair_points": "cast(negatives AS DECIMAL(38, 0)) * positives",
    "probabilities": "(positives + negatives) * probability",
    "losses": (
        f"-positives * ln(greatest(probability, {_MIN_PROBABILITY}))"
        f" - negatives * ln(greatest(1 - probability, {_MIN_PROBABILITY}))"
    ),
}


def label_predictions(
    prediction_log: DataFrame, complaints: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Join the latest valid score per model version and closed complaint to its label.

    The complaint columns in ``keep`` are passed through.
    """
    # Adding zero prevents predicate pushdown to Parquet, which orders -0.0 below 0.
    latest_scores = first_per_key(
        prediction_log.filter("probability + 0 BETWEEN 0 AND 1"),
        ["model_version", "complaint_id"],
        [desc("scored_at"), desc("prediction_id")],
    )
    return latest_scores.join(
        label_closed_complaints(complaints), "complaint_id"
    ).select(
        "model_version",
        "complaint_id",
        "date_received",
        "probability",
        prediction().alias("prediction"),
        LABEL,
        *keep,
    )


def confusion_counts(
    scored_df: DataFrame, by: Sequence[str] = (), weight: str = "1"
) -> DataFrame:
    """Compute the confusion matrix counts, with relief as the positive class."""
    cells = {"tp": (1, 1), "fp": (1, 0), "fn": (0, 1), "tn": (0, 0)}
    count_exprs = (
        f"coalesce(sum(if(prediction = {predicted} AND {LABEL} = {actual}, {weight}, 0)), 0) AS {cell}"
        for cell, (predicted, actual) in cells.items()
    )
    return scored_df.groupBy(*by).agg(*map(F.expr, count_exprs))


def _with_rates(counts: DataFrame) -> DataFrame:
    return counts.withColumns(
        {
            name: zeroifnull(
                rounded_ratio(*map(F.expr, fraction), _DECIMAL_PLACES, half_even=True)
            )
            for name, fraction in _METRIC_FRACTIONS.items()
        }
    )


def binary_metrics(
    scored_df: DataFrame, by: Sequence[str] = (), weight: str = "1"
) -> DataFrame:
    """Compute confusion counts, accuracy, precision, recall and F1. Undefined metrics are 0."""
    return _with_rates(confusion_counts(scored_df, by, weight))


def classification_report(
    scored_df: DataFrame, by: Sequence[str] = (), weight: str = "1"
) -> DataFrame:
    """Return five unrounded rows: class 0, class 1, accuracy, and macro and weighted averages."""
    tp, fp, fn, tn = (F.col(cell).cast("double") for cell in ("tp", "fp", "fn", "tn"))
    negatives = tn + fp
    positives = tp + fn
    total = tp + fp + fn + tn
    negative_metrics = _class_metrics(tn, fn, fp)
    positive_metrics = _class_metrics(tp, fp, fn)
    metric_pairs = list(zip(negative_metrics, positive_metrics))
    rows = {
        "0": [*negative_metrics, negatives],
        "1": [*positive_metrics, positives],
        "accuracy": [_safe_divide(tp + tn, total)] * 4,
        "macro avg": [*((a + b) / 2 for a, b in metric_pairs), total],
        "weighted avg": [
            *(
                _safe_divide(a * negatives + b * positives, total)
                for a, b in metric_pairs
            ),
            total,
        ],
    }
    cells = [cell for label, values in rows.items() for cell in (lit(label), *values)]
    columns = ("label", "precision", "recall", "f1_score", "support")
    report = stack(lit(len(rows)), *cells).alias(*columns)
    return confusion_counts(scored_df, by, weight).select(*by, report)


def _safe_divide(numerator: Column, denominator: Column) -> Column:
    return zeroifnull(try_divide(numerator, denominator))


def _class_metrics(tp: Column, fp: Column, fn: Column) -> list[Column]:
    """Return precision, recall and F1 for one class."""
    return [
        _safe_divide(tp, tp + fp),
        _safe_divide(tp, tp + fn),
        _safe_divide(2 * tp, 2 * tp + fp + fn),
    ]


def _count_labels_by_score(
    scored_df: DataFrame, by: Sequence[str], weight: str
) -> DataFrame:
    return scored_df.groupBy(*by, "probability").agg(
        F.expr(f"sum(if({LABEL} = 1, {weight}, 0)) AS positives"),
        F.expr(f"sum(if({LABEL} = 0, {weight}, 0)) AS negatives"),
    )


def compute_threshold_curve(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the ROC and precision-recall curves, with one point per distinct probability."""
    score_counts = _count_labels_by_score(scored_df, by, "1")
    return with_running_totals(
        score_counts, by, desc("probability"), ["positives", "negatives"]
    ).selectExpr(
        *by,
        "probability AS threshold",
        "positives_so_far AS tp",
        "negatives_so_far AS fp",
        "positives_so_far / (positives_so_far + negatives_so_far) AS precision",
        "try_divide(positives_so_far, positives_total) AS recall",
        "try_divide(negatives_so_far, negatives_total) AS false_positive_rate",
    )


def _sum_ranked_totals(
    partial_totals: DataFrame, by: Sequence[str], order_by: Column | str
) -> DataFrame:
    """Merge partial ``_SCORE_TOTALS``. ``order_by`` must sort them by descending probability.

    Each row's ``pair_points`` is increased by the pairs of its negatives with all earlier positives.
    """
    preceding_window = (
        Window.partitionBy(*by)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        partial_totals.withColumn(
            "above", zeroifnull(F.sum("positives").over(preceding_window))
        )
        .withColumn(
            "pair_points",
            F.col("pair_points") + 2 * to_wide_decimal("negatives") * F.col("above"),
        )
        .groupBy(*by)
        .agg(*(F.expr(f"sum({name}) AS {name}") for name in _SCORE_TOTALS))
    )


def compute_ranking_summary(
    scored_df: DataFrame, by: Sequence[str] = (), weight: str = "1"
) -> DataFrame:
    """Compute class sizes, confusion counts, and unrounded ROC AUC, log loss and mean probability.

    ``pair_points`` is twice the Mann-Whitney U statistic: each negative contributes 2 per
    higher-scored positive and 1 per tie, so the AUC is exact without materializing the pairs.
    Totals are aggregated within range slices of the scores, then across slices.
    """
    probability_desc = desc("probability")
    score_counts = with_range_slices(
        _count_labels_by_score(scored_df, by, weight), *by, probability_desc
    )
    score_totals = score_counts.withColumn("prediction", prediction()).withColumns(
        {name: F.expr(expr) for name, expr in _SCORE_TOTALS.items()}
    )
    slice_totals = _sum_ranked_totals(score_totals, [*by, SLICE], probability_desc)
    numerator, denominator = (col.cast("double") for col in _auc_fraction())
    return (
        _sum_ranked_totals(slice_totals, by, SLICE)
        .withColumn("roc_auc", try_divide(numerator, denominator))
        .selectExpr(
            "* EXCEPT (probabilities, losses)",
            "probabilities / (positives + negatives) AS mean_probability",
            "losses / (positives + negatives) AS log_loss",
        )
    )


def _auc_fraction() -> tuple[Column, Column]:
    """Return the AUC numerator and denominator: ``pair_points`` and its maximum possible value."""
    return F.col("pair_points"), 2 * to_wide_decimal("positives") * F.col("negatives")


def _with_rounded_auc(summary: DataFrame) -> DataFrame:
    return summary.withColumn(
        "roc_auc", rounded_ratio(*_auc_fraction(), _DECIMAL_PLACES, half_even=True)
    )


def roc_auc(
    scored_df: DataFrame, by: Sequence[str] = (), weight: str = "1"
) -> DataFrame:
    """Compute the exact ROC AUC, counting ties as half. The AUC is null if a class is absent."""
    summary = _with_rounded_auc(compute_ranking_summary(scored_df, by, weight))
    return summary.select(*by, "positives", "negatives", "roc_auc")


def compute_summary_metrics(
    scored_df: DataFrame, by: Sequence[str] = (), weight: str = "1"
) -> DataFrame:
    """Compute the five rounded :data:`METRICS` in one pass over the scores."""
    return _with_rates(
        _with_rounded_auc(compute_ranking_summary(scored_df, by, weight))
    ).select(*by, *METRICS)


def compute_latest_version_metrics(
    prediction_log: DataFrame, complaints: DataFrame
) -> DataFrame:
    """Run :func:`compute_summary_metrics` for the highest version with a labelled score, if any.

    Versions are tried in descending order, so older scores usually do not need to be read.
    """
    version = F.col("model_version")
    while True:
        latest_version = prediction_log.agg(F.max(version)).first()[0]
        scored_df = label_predictions(
            prediction_log.filter(version == latest_version), complaints
        )
        metrics = compute_summary_metrics(scored_df, VERSION_KEYS)
        if (rows := metrics.collect()) or latest_version is None:
            return create_local_df(prediction_log.sparkSession, rows, metrics.schema)
        prediction_log = prediction_log.filter(version < latest_version)


def compute_segment_metrics(
    scored_df: DataFrame, fields: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute the five :data:`METRICS` per field value to identify underperforming segments."""
    group_keys = [*by, "field", "value"]
    segments = scored_df.unpivot(
        [*by, "probability", LABEL], list(fields), "field", "value"
    )
    summary = _with_rates(
        _with_rounded_auc(compute_ranking_summary(segments, group_keys))
    )
    return summary.select(
        *group_keys, F.expr("positives + negatives AS row_count"), *METRICS
    )


def build_calibration_table(
    scored_df: DataFrame, by: Sequence[str] = (), num_bins: int = 10
) -> DataFrame:
    """Compare predicted and observed relief rates in equal-width probability bins."""
    bin_index = F.expr(
        f"int(least(floor({num_bins} * probability), {num_bins - 1}))"
    ).alias("band")
    return scored_df.groupBy(*by, bin_index).agg(
        count("*").alias("row_count"),
        avg("probability").alias("mean_probability"),
        avg(LABEL).alias("relief_rate"),
        avg(F.expr(_SQUARED_ERROR)).alias("brier"),
    )


def compute_performance_drift(scored_df: DataFrame) -> DataFrame:
    """Compute each version's metrics by month received, with its first non-null AUC as baseline."""
    with_month_df = scored_df.withColumn("month", trunc("date_received", "month"))
    baseline_auc = F.expr("min_by(roc_auc, if(roc_auc IS NULL, NULL, month))")
    return compute_ranking_summary(with_month_df, [*VERSION_KEYS, "month"]).select(
        *VERSION_KEYS,
        year_month("month").alias("year_month"),
        F.expr("positives + negatives AS row_count"),
        F.expr("positives / (positives + negatives) AS relief_rate"),
        "mean_probability",
        F.expr("(tp + tn) / (positives + negatives) AS accuracy"),
        "roc_auc",
        baseline_auc.over(Window.partitionBy(*VERSION_KEYS)).alias("baseline_auc"),
    )


def compare_model_versions(scored_df: DataFrame) -> DataFrame:
    """Compare model versions pairwise on the complaints that both scored.

    Complaints are first aggregated by outcome pattern: which versions scored them and which were
    correct. Version pairs are then generated for these few patterns instead of for each complaint.
    """
    outcome_expr = f"""struct(
        model_version AS version, prediction = {LABEL} AS is_right, {_SQUARED_ERROR} AS error
    )"""
    outcome_patterns = (
        scored_df.groupBy("complaint_id")
        .agg(F.expr(f"sort_array(collect_list({outcome_expr})) AS verdicts"))
        .filter("size(verdicts) > 1")
        .selectExpr(
            "verdicts.version AS rival",
            "verdicts.is_right AS rival_is_right",
            "inline(verdicts)",
        )
        .groupBy("rival", "rival_is_right", "version", "is_right")
        .agg(count("*").alias("n"), F.sum("error").alias("error"))
    )
    version_pairs = (
        outcome_patterns.selectExpr(
            "version",
            "is_right",
            "n",
            "error",
            "inline(arrays_zip(rival, rival_is_right))",
        )
        .filter("version != rival")
        .withColumn("is_a", F.expr("version < rival"))
    )
    conditions = {
        "shared": "true",
        "both_right": "is_right AND rival_is_right",
        "only_a_right": "is_right AND NOT rival_is_right",
        "only_b_right": "NOT is_right AND rival_is_right",
        "neither_right": "NOT is_right AND NOT rival_is_right",
    }
    return version_pairs.groupBy(
        least("version", "rival").alias("version_a"),
        greatest("version", "rival").alias("version_b"),
    ).agg(
        *(
            F.expr(f"sum(if(is_a AND {condition}, n, 0)) AS {name}")
            for name, condition in conditions.items()
        ),
        F.expr("sum(if(is_a, error, 0)) / sum(if(is_a, n, 0)) AS brier_a"),
        F.expr("sum(if(is_a, 0, error)) / sum(if(is_a, n, 0)) AS brier_b"),
    )
