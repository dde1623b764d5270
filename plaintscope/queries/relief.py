"""Relief model queries: labelling, encoding, training, scoring, tuning and retraining."""

from pyspark.sql import DataFrame, SparkSession

from plaintscope.model import encoding, labels, narratives, outcomes, relief, validation
from plaintscope.model.labels import FEATURES, LABEL
from plaintscope.operators import sampling
from plaintscope.plans import retraining, training
from plaintscope.queries.samples import SMALL_SAMPLE_ROWS
from plaintscope.runtime.filesystem import join
from plaintscope.runtime.scratch import new_scratch_path
from plaintscope.sources.catalog import load, get_table_path
from plaintscope.sources.files import write_report_csv


def _train_and_save_model(spark: SparkSession, data_dir: str) -> relief.ReliefModel:
    return training.train_model(
        spark, get_table_path(data_dir, "complaints"), new_scratch_path(spark, "model")
    )


def label_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return closed complaints with their eight intake features and a binary relief label."""
    return labels.label_outcomes(load(spark, data_dir, "complaints"))


def cap_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw seeded uniform training samples of exact size."""
    labelled_df = label_outcomes(spark, data_dir)
    samples_df = sampling.random_samples(
        labelled_df, (sampling.TRAINING_ROWS, SMALL_SAMPLE_ROWS)
    )
    return samples_df.select("max_rows", *labelled_df.columns)


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute class counts, the relief rate and balanced class weights."""
    return labels.class_balance(label_outcomes(spark, data_dir))


def balanced_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training weight of every labelled complaint."""
    weighted_df = labels.balanced_weights(label_outcomes(spark, data_dir))
    return weighted_df.select("complaint_id", LABEL, "weight")


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each labelled complaint's assignment in an exact 80/20 stratified split."""
    split_df = sampling.stratified_split(label_outcomes(spark, data_dir), LABEL)
    return split_df.select("complaint_id", LABEL, "split")


def relief_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the observed relief rate for each intake attribute."""
    return outcomes.compute_relief_rates(load(spark, data_dir, "complaints"))


def case_mix_relief(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each high-volume company's relief with that expected from its product-issue mix."""
    return outcomes.compute_case_mix_relief(load(spark, data_dir, "complaints"))


def outcome_maturity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly relief rates by product and their possible range given open complaints."""
    return outcomes.compute_outcome_maturity(load(spark, data_dir, "complaints"))


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every complaint's features, imputing missing values with the training mode."""
    modes = encoding.fit_modes(label_outcomes(spark, data_dir))
    complaints_df = load(spark, data_dir, "complaints").select(
        "complaint_id", *FEATURES
    )
    return encoding.impute_mode(complaints_df, modes)


def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every category seen in training with its one-hot indicator."""
    return encoding.fit_encoding(label_outcomes(spark, data_dir)).vocabulary


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode every complaint and return its active indicators."""
    fitted_encoding = encoding.fit_encoding(label_outcomes(spark, data_dir))
    encoded_df = encoding.one_hot_encode(
        load(spark, data_dir, "complaints"), fitted_encoding
    )
    return encoded_df.select("complaint_id", "features", "active")


def fit_relief_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the model on all labelled complaints, save it and return its coefficients."""
    return _train_and_save_model(spark, data_dir).coefficients()


def top_model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the features most associated with relief and with explanation-only outcomes."""
    top_features_df = _train_and_save_model(spark, data_dir).top_features()
    return write_report_csv(
        top_features_df, new_scratch_path(spark, training.TOP_FEATURES)
    )


def score_relief(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload the model, then write a score for every stored complaint."""
    source_path = get_table_path(data_dir, "complaints")
    output_dir = new_scratch_path(spark, "scoring")
    training.train_model(spark, source_path, join(output_dir, "model"))
    return training.score_complaints(
        spark, source_path, join(output_dir, "model"), join(output_dir, "scores")
    )


def explain_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three features that contribute most to each open complaint's score."""
    open_df = labels.open_complaints(load(spark, data_dir, "complaints"))
    return _train_and_save_model(spark, data_dir).explain(open_df)


def forecast_relief_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast how many open complaints will end in relief, by company and product."""
    complaints_df = load(spark, data_dir, "complaints")
    model = relief.fit_relief_model(labels.label_outcomes(complaints_df))
    return relief.forecast_relief_workload(complaints_df, model)


def train_and_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full training job and return the saved holdout metrics."""
    source_path = get_table_path(data_dir, "complaints")
    output_dir = new_scratch_path(spark, "training")
    metrics_df = training.train_and_evaluate(
        spark, source_path, join(output_dir, "model"), output_dir
    )
    return metrics_df.drop(*training.DESCRIPTION)


def tune_regularization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate three regularization strengths over three folds, logging every experiment."""
    source_path = get_table_path(data_dir, "complaints")
    return training.tune_regularization(
        spark, source_path, new_scratch_path(spark, "tuning")
    )


def backtest_relief_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the model on each of the last four quarters, training only on earlier data."""
    return validation.backtest(load(spark, data_dir, "complaints"))


def route_by_narrative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the product from the complaint narrative on a 20% holdout set."""
    return narratives.classify_narratives(load(spark, data_dir, "complaints"))


def retrain_on_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the serving model as updates arrive and return each drift check and decision."""
    table_names = ("complaints", "complaint_updates", "prediction_log")
    input_paths = (get_table_path(data_dir, name) for name in table_names)
    return retraining.retrain_on_drift(
        spark, *input_paths, new_scratch_path(spark, "registry")
    )
