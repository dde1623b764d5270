"""Jobs that train, tune and apply the relief model."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from plaintscope.model import evaluation, validation
from plaintscope.model.encoding import MIN_FREQUENCY
from plaintscope.model.labels import (
    LABEL,
    class_sizes,
    count_patterns,
    label_outcomes,
    relief_label,
    positive_rate,
)
from plaintscope.model.relief import ReliefModel, fit_patterns, fit_relief_model
from plaintscope.operators.sampling import SEED, cap_rows, stratified_split
from plaintscope.runtime import filesystem
from plaintscope.runtime.filesystem import PathType, join
from plaintscope.runtime.scratch import materialize, stash, temporary_dir
from plaintscope.runtime.session import run_concurrently
from plaintscope.sources import files
from plaintscope.sources.tables import read_table

METRICS = "model_metrics"
CLASSIFICATION_REPORT = "classification_report"
TOP_FEATURES = "top_model_features"

DESCRIPTION = {
    "model": "logistic regression on category indicators, with balanced class weights",
    "purpose": "estimate at intake whether a complaint will be closed with relief",
    "positive_class": "relief, monetary or not",
}


def _is_csv(spark: SparkSession, source: PathType) -> bool:
    suffixes = (".csv", ".csv.gz")
    return str(source).endswith(suffixes) or any(
        filesystem.count_glob_matches(spark, source, f"*{suffix}")
        for suffix in suffixes
    )


def read_complaints(spark: SparkSession, source: PathType) -> DataFrame:
    """Read complaints from a stored table, plain Parquet files or a CSV export."""
    filesystem.require(spark, source, "complaint table or export")
    return (files.read_clean_csv if _is_csv(spark, source) else read_table)(
        spark, source
    )


def _build_holdout_summary(
    scored_df: DataFrame, class_counts: tuple[int, int], training_rows: int, seed: int
) -> DataFrame:
    """Build a one-row training summary. ``class_counts`` are taken before the train/test split."""

    def bigint_lit(value: int, name: str) -> Column:
        return lit(value).cast("bigint").alias(name)

    return evaluation.compute_summary_metrics(scored_df, weight="row_count").select(
        *(lit(text).alias(name) for name, text in DESCRIPTION.items()),
        bigint_lit(training_rows, "training_rows"),
        bigint_lit(sum(class_counts) - training_rows, "test_rows"),
        bigint_lit(len(class_counts), "classes"),
        positive_rate(class_counts).alias("positive_rate"),
        *evaluation.METRICS,
        bigint_lit(seed, "random_state"),
    )


def train_and_evaluate(
    spark: SparkSession,
    source: PathType,
    model_path: PathType,
    out: PathType,
    max_rows: int | None = None,
    test_share: float = 0.2,
    seed: int = SEED,
    c: float = 1.0,
    min_frequency: int = MIN_FREQUENCY,
) -> DataFrame:
    """Train, save and evaluate the relief model using a stratified train/test split.

    If ``max_rows`` is set, a seeded sample of the labelled complaints is taken first. ``c`` is the
    inverse regularization strength, and a category needs ``min_frequency`` training rows to get its
    own one-hot feature. The metrics, classification report and top features are all computed from
    the saved model and written under ``out``. Returns the metrics.
    """
    labelled_df = label_outcomes(read_complaints(spark, source))
    with temporary_dir(spark, "training") as temp_dir:
        if _is_csv(spark, source):
            # Splitting takes several passes, so persist the rows to avoid reparsing every narrative.
            labelled_df = stash(labelled_df, join(temp_dir, "labelled"))
        if max_rows is not None:
            labelled_df = cap_rows(labelled_df, max_rows, seed)
        patterns_df = count_patterns(
            stratified_split(labelled_df, LABEL, test_share, seed), ["split"]
        )

    class_counts, (fitted_model,) = run_concurrently(
        spark,
        lambda: class_sizes(patterns_df, "row_count"),
        lambda: fit_patterns(patterns_df.filter("split = 'train'"), [c], min_frequency),
    )
    fitted_model.save(model_path)
    model = ReliefModel.load(spark, model_path)
    scored_df = model.score(patterns_df.filter("split = 'test'"))
    scored_df = materialize(
        scored_df.select("probability", "prediction", LABEL, "row_count")
    )
    summary_df = _build_holdout_summary(
        scored_df, class_counts, sum(model.class_sizes), seed
    )
    report_df = evaluation.classification_report(scored_df, weight="row_count")
    metrics_df, *_ = run_concurrently(
        spark,
        lambda: files.write_summary_json(summary_df, join(out, METRICS)),
        lambda: files.write_report_csv(report_df, join(out, CLASSIFICATION_REPORT)),
        lambda: files.write_report_csv(model.top_features(), join(out, TOP_FEATURES)),
    )
    return metrics_df


def train_model(
    spark: SparkSession, source: PathType, model_path: PathType
) -> ReliefModel:
    """Fit the relief model on all labelled complaints, save it and return the reloaded model."""
    fit_relief_model(label_outcomes(read_complaints(spark, source))).save(model_path)
    return ReliefModel.load(spark, model_path)


def score_complaints(
    spark: SparkSession, source: PathType, model_path: PathType, path: PathType
) -> DataFrame:
    """Score all complaints with a saved model and write the predictions with any known labels."""
    scored_df = ReliefModel.load(spark, model_path).score(
        read_complaints(spark, source)
    )
    return files.write_parquet(
        scored_df.select(
            "complaint_id", relief_label().alias(LABEL), "probability", "prediction"
        ),
        path,
    )


def tune_regularization(
    spark: SparkSession, source: PathType, out: PathType
) -> DataFrame:
    """Cross-validate the regularization strength and write ``experiments`` and ``best_setting``."""
    experiments_df = validation.cross_validate(read_complaints(spark, source))
    files.write_summary_json(
        validation.best_setting(experiments_df), join(out, "best_setting")
    )
    return files.write_report_csv(
        experiments_df.orderBy("c", "fold"), join(out, "experiments")
    )
