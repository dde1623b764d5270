"""Cross-validation and backtesting for the relief model.

Complaints are read once and aggregated into patterns per fold or quarter. Imputation, encoding and
class weights are fitted separately for each split, using only its training data.
"""

from collections import Counter
from collections.abc import Hashable, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import chain

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import avg, col, desc, lit, trunc

from plaintscope.model.evaluation import compute_ranking_summary
from plaintscope.model.labels import LABEL, count_patterns, label_outcomes
from plaintscope.model.relief import fit_patterns
from plaintscope.operators.sampling import with_fold
from plaintscope.runtime.session import run_concurrently, create_local_df


@dataclass(frozen=True)
class _ValidationSplit:
    """The folds or quarters that make up one train/test split."""

    training_parts: Sequence[Hashable]
    test_part: Hashable


def _count_labels_by_fold(patterns: DataFrame, fold_col: str) -> Counter:
    """Count rows per fold and label. There are few folds or quarters, so collecting is safe."""
    label_counts = patterns.groupBy(fold_col, LABEL).sum("row_count").collect()
    return Counter({(fold, label): count for fold, label, count in label_counts})


def _evaluate_splits(
    patterns: DataFrame,
    fold_col: str,
    label_counts: Counter,
    splits: Sequence[_ValidationSplit],
    c_values: Sequence[float],
) -> DataFrame:
    """Return metrics per split and ``c``. They are null if the train or test set lacks a class."""
    spark = patterns.sparkSession
    split_rows, valid_splits = [], []
    for split in splits:
        train_counts = [
            sum(label_counts[fold, label] for fold in split.training_parts)
            for label in (0, 1)
        ]
        test_counts = [label_counts[split.test_part, label] for label in (0, 1)]
        split_rows += [
            (c, split.test_part, sum(train_counts), sum(test_counts)) for c in c_values
        ]
        if all(train_counts + test_counts):
            valid_splits.append(split)

    def evaluate_split(split: _ValidationSplit) -> list[Row]:
        train_df = patterns.filter(col(fold_col).isin(list(split.training_parts)))
        test_df = patterns.filter(col(fold_col) == split.test_part)
        scored_dfs = (
            model.score(test_df).withColumn("c", lit(c))
            for c, model in zip(c_values, fit_patterns(train_df, c_values))
        )
        return compute_ranking_summary(
            reduce(DataFrame.union, scored_dfs), ["c", fold_col], "row_count"
        ).collect()

    results = run_concurrently(
        spark, *(partial(evaluate_split, split) for split in valid_splits)
    )
    metrics = {
        (row.c, row[fold_col]): (row.roc_auc, row.log_loss) for row in chain(*results)
    }
    return create_local_df(
        spark,
        ((*row, *metrics.get(row[:2], (None, None))) for row in split_rows),
        f"""c DOUBLE, {fold_col} {patterns.schema[fold_col].dataType.simpleString()},
        training_rows BIGINT, test_rows BIGINT, roc_auc DOUBLE, log_loss DOUBLE""",
    )


def cross_validate(
    complaints: DataFrame,
    c_values: Sequence[float] = (0.1, 1.0, 10.0),
    num_folds: int = 3,
) -> DataFrame:
    """Compute holdout ROC AUC and log loss per ``c`` (inverse regularisation strength) and fold."""
    patterns = count_patterns(
        with_fold(label_outcomes(complaints), num_folds), ["fold"]
    )
    splits = [
        _ValidationSplit([other for other in range(num_folds) if other != fold], fold)
        for fold in range(num_folds)
    ]
    label_counts = _count_labels_by_fold(patterns, "fold")
    return _evaluate_splits(
        patterns, "fold", label_counts, splits, [float(c) for c in c_values]
    )


def best_setting(cv_results: DataFrame) -> DataFrame:
    """Return one row for the ``c`` with the best mean ROC AUC. Ties favour the stronger penalty."""
    mean_metrics = cv_results.groupBy("c").agg(
        avg("roc_auc").alias("mean_roc_auc"), avg("log_loss").alias("mean_log_loss")
    )
    return mean_metrics.dropna().orderBy(desc("mean_roc_auc"), "c").limit(1)


def backtest(complaints: DataFrame, num_quarters: int = 4, c: float = 1.0) -> DataFrame:
    """Evaluate each of the latest quarters with a model trained on all earlier quarters."""
    quarterly_df = complaints.withColumn(
        "quarter_start", trunc("date_received", "quarter")
    )
    patterns = count_patterns(
        label_outcomes(quarterly_df, keep=["quarter_start"]), ["quarter_start"]
    )
    label_counts = _count_labels_by_fold(patterns, "quarter_start")
    quarters = sorted({quarter for quarter, _ in label_counts})
    splits = [
        _ValidationSplit(quarters[:index], quarter)
        for index, quarter in enumerate(quarters)
    ]
    return _evaluate_splits(
        patterns, "quarter_start", label_counts, splits[-num_quarters:], [float(c)]
    ).drop("c")
