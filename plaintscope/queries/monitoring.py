"""Performance and feature drift monitoring for logged model versions."""

from pyspark.sql import DataFrame, SparkSession

from plaintscope.model import drift, evaluation
from plaintscope.model.evaluation import VERSION_KEYS
from plaintscope.sources.catalog import load


def label_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join logged intake predictions to their eventual outcomes."""
    predictions_df = load(spark, data_dir, "prediction_log")
    return evaluation.label_predictions(
        predictions_df, load(spark, data_dir, "complaints")
    )


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion matrix counts, accuracy, precision, recall and F1 per model version."""
    return evaluation.binary_metrics(label_predictions(spark, data_dir), VERSION_KEYS)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact area under the ROC curve for each model version."""
    return evaluation.roc_auc(label_predictions(spark, data_dir), VERSION_KEYS)


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class precision, recall, F1 and support by model version, with averages."""
    return evaluation.classification_report(
        label_predictions(spark, data_dir), VERSION_KEYS
    )


def threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full ROC and precision-recall curves for each model version."""
    return evaluation.compute_threshold_curve(
        label_predictions(spark, data_dir), VERSION_KEYS
    )


def calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed relief rates per model version in ten probability bins."""
    return evaluation.build_calibration_table(
        label_predictions(spark, data_dir), VERSION_KEYS
    )


def performance_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly accuracy and ranking performance for each model version."""
    return evaluation.compute_performance_drift(label_predictions(spark, data_dir))


def segment_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model version's metrics by product, intake channel and consumer tag."""
    segment_columns = ("product", "submitted_via", "tags")
    predictions_df = load(spark, data_dir, "prediction_log")
    complaints_df = load(spark, data_dir, "complaints")
    labelled_df = evaluation.label_predictions(
        predictions_df, complaints_df, keep=segment_columns
    )
    return evaluation.compute_segment_metrics(
        labelled_df, segment_columns, VERSION_KEYS
    )


def compare_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare model versions pairwise on the complaints that both scored."""
    return evaluation.compare_model_versions(label_predictions(spark, data_dir))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift of each model feature over the last 90 days."""
    return drift.feature_drift(load(spark, data_dir, "complaints"))
