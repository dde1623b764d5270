"""Monitor and retrain the relief model as updates arrive.

Each check evaluates the serving model on outcomes that were unknown at the last decision. A
candidate is trained if the features have drifted, ROC AUC has dropped, or an external model
performs better on the same complaints. The candidate is promoted only if it outperforms the serving
model on a holdout that neither was trained on, and is rolled back if it later proves worse. An AUC
difference counts only beyond the sampling error for a holdout of that size. Every check is
recorded and the latest record determines the serving version, so an interrupted run has no effect
until its decision is recorded.
"""

from dataclasses import asdict, dataclass
from datetime import date, timedelta
from functools import cache, reduce
from math import sqrt
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, date_sub, lit, to_date

from plaintscope.functions.dates import DateLike, as_date_column, to_utc_date
from plaintscope.model import drift, evaluation
from plaintscope.model.labels import FEATURES, label_outcomes
from plaintscope.model.relief import ReliefModel, fit_relief_model
from plaintscope.operators import revisions
from plaintscope.operators.cleaning import received_since
from plaintscope.operators.keyed import semi_join, anti_join
from plaintscope.operators.risk import PERIOD_DAYS
from plaintscope.operators.sampling import with_fold
from plaintscope.runtime.filesystem import PathType, join
from plaintscope.runtime.journal import Journal
from plaintscope.runtime.scratch import materialize
from plaintscope.runtime.session import run_concurrently, create_local_df
from plaintscope.schema import PREDICTION_SCHEMA, UPDATE_SCHEMA
from plaintscope.sources.files import read_parquet
from plaintscope.sources.tables import read_table

_COLUMNS = ("complaint_id", "date_received", "company_response", *FEATURES)


class AucResult(NamedTuple):
    """A ROC AUC and the class counts it was computed on."""

    auc: float
    positives: int
    negatives: int

    def variance(self) -> float:
        """Return the sampling variance of the AUC (Hanley and McNeil, 1982)."""
        auc = self.auc
        positive_term = (self.positives - 1) * (auc / (2 - auc) - auc**2)
        negative_term = (self.negatives - 1) * (2 * auc**2 / (1 + auc) - auc**2)
        pair_count = self.positives * self.negatives
        return (auc * (1 - auc) + positive_term + negative_term) / pair_count


@dataclass(frozen=True)
class RetrainingPolicy:
    """Check interval and thresholds for retraining, promotion and rollback."""

    check_every_days: int = 15
    min_holdout_rows: int = 50
    max_drift: float = 0.1
    max_auc_drop: float = 0.02
    min_auc_gain: float = 0.0
    standard_errors: float = 2.0

    def sure_lead(self, result: AucResult, baseline: AucResult) -> float:
        """Return the lower confidence bound of ``result.auc - baseline.auc``."""
        standard_error = sqrt(result.variance() + baseline.variance())
        return result.auc - baseline.auc - self.standard_errors * standard_error

    def trigger(
        self,
        drift_score: float | None,
        auc_drop: float | None,
        benchmark_gap: float | None,
    ) -> str | None:
        """Return the first applicable reason to retrain, or ``None``.

        ``auc_drop`` and ``benchmark_gap`` are lower confidence bounds on how far the serving model
        trails its expected AUC and the best external model, respectively.
        """
        if drift_score is not None and drift_score > self.max_drift:
            return "feature_drift"
        if auc_drop is not None and auc_drop > self.max_auc_drop:
            return "auc_drop"
        if benchmark_gap is not None and benchmark_gap > self.max_auc_drop:
            return "behind_benchmark"
        return None


@dataclass
class CheckResult:
    """The result of one model check.

    ``action`` is ``initial``, ``waited`` (too few new outcomes), ``kept``, ``promoted``,
    ``rejected`` (candidate not promoted) or ``rolled_back``. Versions reflect the state after the
    check. ``expected_auc`` is the serving version's AUC when it started serving. ``benchmark_auc``
    is the AUC of the external model with the highest lower confidence bound on its AUC gain,
    measured on the ``benchmark_rows`` holdout rows it scored. ``matched_auc`` is the serving
    version's AUC on the same rows.
    """

    as_of_date: str
    action: str
    serving_version: int
    fallback_version: int | None
    expected_auc: float | None
    trigger: str | None = None
    drifted_feature: str | None = None
    drift: float | None = None
    holdout_rows: int = 0
    incumbent_auc: float | None = None
    candidate_auc: float | None = None
    benchmark_auc: float | None = None
    matched_auc: float | None = None
    benchmark_rows: int = 0


_CHECK_SCHEMA = """run INT, as_of_date STRING, action STRING, serving_version INT,
    fallback_version INT, expected_auc DOUBLE, trigger STRING, drifted_feature STRING, drift DOUBLE,
    holdout_rows BIGINT, incumbent_auc DOUBLE, candidate_auc DOUBLE, benchmark_auc DOUBLE,
    matched_auc DOUBLE, benchmark_rows BIGINT"""


class ModelRegistry:
    """Saved model versions and their check history. A model trained by check n is version n."""

    def __init__(self, spark: SparkSession, path: PathType):
        self.spark = spark
        self._path = path
        self._journal = Journal(spark, join(path, "checks"))

    @property
    def next_version(self) -> int:
        """The sequence number of the next check."""
        return len(self._journal) + 1

    def check(self, check_number: int) -> CheckResult:
        """Return the result of the given check."""
        return CheckResult(**self._journal[check_number])

    def latest(self) -> CheckResult | None:
        """Return the latest check result, or ``None`` if there is none."""
        record = self._journal.latest()
        return record and CheckResult(**record)

    def last_decision_day(self) -> date:
        """Return the date of the latest check whose action was not ``waited``.

        Outcomes known by that date have already been used.
        """
        checks = map(self.check, range(len(self._journal), 0, -1))
        last_decision = next(check for check in checks if check.action != "waited")
        return date.fromisoformat(last_decision.as_of_date)

    def record(self, check: CheckResult) -> None:
        """Append a check result to the journal, which commits its decision."""
        self._journal.append(asdict(check))

    def model_path(self, version: int) -> str:
        """Return the storage path of a model version."""
        return join(self._path, "models", str(version))

    def load(self, version: int | None = None) -> ReliefModel:
        """Load a model version, defaulting to the serving version."""
        path = self.model_path(version or self.latest().serving_version)
        return ReliefModel.load(self.spark, path)

    def history(self) -> DataFrame:
        """Return all check results, numbered by ``run``."""
        rows = (
            (run, *asdict(self.check(run)).values())
            for run in range(1, self.next_version)
        )
        checks_df = create_local_df(self.spark, rows, _CHECK_SCHEMA)
        return checks_df.withColumn("as_of_date", to_date("as_of_date"))


def _compute_auc_by_group(scored_df: DataFrame, group_col: str) -> dict:
    """Return an :class:`AucResult` for each group that contains both classes."""
    auc_rows = evaluation.roc_auc(scored_df, [group_col]).dropna().collect()
    return {
        row[group_col]: AucResult(row.roc_auc, row.positives, row.negatives)
        for row in auc_rows
    }


def _evaluate_versions(
    registry: ModelRegistry, holdout_df: DataFrame, *versions: int | None
) -> dict:
    """Return each version's AUC on the same holdout, or an empty dict if a class is missing."""
    scored_dfs = (
        registry.load(version).score(holdout_df).withColumn("version", lit(version))
        for version in versions
        if version
    )
    return _compute_auc_by_group(reduce(DataFrame.unionByName, scored_dfs), "version")


def _train_next_version(
    registry: ModelRegistry, train_df: DataFrame, holdout_df: DataFrame
) -> AucResult | None:
    """Train and save the next model version, and return its holdout AUC."""
    version = registry.next_version
    fit_relief_model(train_df).save(registry.model_path(version))
    return _evaluate_versions(registry, holdout_df, version).get(version)


def _filter_last_period(complaints_df: DataFrame, as_of_date: DateLike) -> DataFrame:
    return received_since(
        complaints_df, date_sub(as_date_column(as_of_date), PERIOD_DAYS - 1)
    )


def _measure_drift_since(
    complaints_df: DataFrame, cutoff_date: DateLike
) -> tuple[str | None, float | None]:
    """Return the feature with the largest drift and its drift score.

    Compares rows delivered after ``cutoff_date`` with the period ending on that date. With the full
    history as the baseline, a gradual trend would keep registering as drift even after retraining.
    """
    is_new = coalesce(col("delivery_date") > as_date_column(cutoff_date), lit(False))
    baseline_df = _filter_last_period(complaints_df.filter(~is_new), cutoff_date)
    return drift.find_max_drift(baseline_df, complaints_df.filter(is_new))


def _benchmark_external_models(
    registry: ModelRegistry,
    predictions_df: DataFrame,
    holdout_df: DataFrame,
    as_of_date: date,
    policy: RetrainingPolicy,
) -> tuple[AucResult, AucResult] | None:
    """Return the AUCs of the best external model and the serving model on the rows both scored.

    The best external model has the highest lower confidence bound on its AUC gain over the serving
    model. Returns ``None`` if no external model scored enough rows covering both classes.
    """
    external_scores_df = semi_join(
        predictions_df.filter(to_utc_date("scored_at") <= as_date_column(as_of_date)),
        holdout_df,
        "complaint_id",
    )
    serving_scores_df = (
        registry.load()
        .score(holdout_df)
        .withColumnRenamed("probability", "own_probability")
    )
    matched_df = materialize(
        evaluation.label_predictions(
            external_scores_df, serving_scores_df, keep=["own_probability"]
        )
    )
    external_aucs = _compute_auc_by_group(matched_df, "model_version")
    serving_aucs = _compute_auc_by_group(
        matched_df.withColumn("probability", col("own_probability")), "model_version"
    )
    auc_pairs = [
        (external_result, serving_aucs[version])
        for version, external_result in sorted(external_aucs.items())
        if external_result.positives + external_result.negatives
        >= policy.min_holdout_rows
    ]
    return max(auc_pairs, key=lambda pair: policy.sure_lead(*pair), default=None)


def train_initial_model(
    registry: ModelRegistry, complaints_df: DataFrame, as_of_date: date
) -> None:
    """Train the first version on 90% of the labelled complaints and evaluate it on the rest."""
    labelled_df = with_fold(label_outcomes(complaints_df), 10)
    holdout_df = materialize(labelled_df.filter("fold = 0"))
    auc_result = _train_next_version(
        registry, labelled_df.filter("fold != 0"), holdout_df
    )
    auc = auc_result and auc_result.auc
    check = CheckResult(
        as_of_date.isoformat(), "initial", registry.next_version, None, auc
    )
    check.holdout_rows, check.candidate_auc = holdout_df.count(), auc
    registry.record(check)


def check_model(
    registry: ModelRegistry,
    previous_df: DataFrame,
    current_df: DataFrame,
    predictions_df: DataFrame,
    as_of_date: date,
    policy: RetrainingPolicy,
) -> None:
    """Decide and record which model version to serve starting on ``as_of_date``.

    ``previous_df`` and ``current_df`` are complaint snapshots as of the last decision and
    ``as_of_date``, respectively. Each row has the ``delivery_date`` of its current version.
    """
    last_check = registry.latest()
    serving_version = last_check.serving_version
    fallback_version = last_check.fallback_version
    check = CheckResult(
        as_of_date.isoformat(),
        "kept",
        serving_version,
        fallback_version,
        last_check.expected_auc,
    )

    # Hold out half of the newly labelled rows, leaving the other half to train a candidate.
    last_decision_date = as_date_column(registry.last_decision_day())
    delivered_df = current_df.filter(col("delivery_date") > last_decision_date)
    labelled_df = label_outcomes(
        delivered_df, keep=["complaint_id", "date_received", "company_response"]
    )
    newly_labelled_df = labelled_df.join(
        label_outcomes(previous_df).select("complaint_id"), "complaint_id", "anti"
    )
    holdout_df = materialize(with_fold(newly_labelled_df, 2).filter("fold = 0"))

    training_date = registry.check(serving_version).as_of_date
    check.holdout_rows, drift_result, benchmark_pair, auc_by_version = run_concurrently(
        registry.spark,
        holdout_df.count,
        lambda: _measure_drift_since(current_df, training_date),
        lambda: _benchmark_external_models(
            registry, predictions_df, holdout_df, as_of_date, policy
        ),
        lambda: _evaluate_versions(
            registry, holdout_df, serving_version, fallback_version
        ),
    )
    check.drifted_feature, check.drift = drift_result
    auc_drop = benchmark_gap = None
    if serving_result := auc_by_version.get(serving_version):
        check.incumbent_auc = serving_result.auc
        if last_check.expected_auc is not None:
            auc_drop = policy.sure_lead(
                serving_result._replace(auc=last_check.expected_auc), serving_result
            )
    if benchmark_pair:
        external_result, matched_result = benchmark_pair
        check.benchmark_auc, check.matched_auc = external_result.auc, matched_result.auc
        check.benchmark_rows = external_result.positives + external_result.negatives
        benchmark_gap = policy.sure_lead(external_result, matched_result)

    if serving_result is None or check.holdout_rows < policy.min_holdout_rows:
        check.action = "waited"
    elif (
        fallback_version
        and policy.sure_lead(auc_by_version[fallback_version], serving_result)
        > policy.max_auc_drop
    ):
        check.action, check.expected_auc = (
            "rolled_back",
            auc_by_version[fallback_version].auc,
        )
        check.serving_version, check.fallback_version = fallback_version, None
    elif trigger := policy.trigger(check.drift, auc_drop, benchmark_gap):
        train_df = anti_join(label_outcomes(current_df), holdout_df, "complaint_id")
        candidate_result = _train_next_version(registry, train_df, holdout_df)
        check.action, check.trigger, check.candidate_auc = (
            "rejected",
            trigger,
            candidate_result.auc,
        )
        if policy.sure_lead(candidate_result, serving_result) > policy.min_auc_gain:
            check.action, check.expected_auc = "promoted", candidate_result.auc
            check.serving_version, check.fallback_version = (
                registry.next_version,
                serving_version,
            )
    registry.record(check)


def _get_check_dates(
    delivery_dates: list[date], last_check_date: date, interval_days: int
) -> list[date]:
    """Return the last delivery date in each ``interval_days`` window after ``last_check_date``."""
    last_date_by_window = {
        ((day - last_check_date).days - 1) // interval_days: day
        for day in delivery_dates
        if day > last_check_date
    }
    return list(last_date_by_window.values())


def retrain_on_drift(
    spark: SparkSession,
    table: PathType,
    updates: PathType,
    prediction_log: PathType,
    registry_path: PathType,
    policy: RetrainingPolicy = RetrainingPolicy(),
) -> DataFrame:
    """Run model checks on updates delivered since the last check and return the check history.

    ``table`` is the complaint snapshot from before the first update was delivered.
    """
    base_df = read_table(spark, table).select(*_COLUMNS)
    updates_df = read_parquet(spark, updates, UPDATE_SCHEMA).select(
        *_COLUMNS, *revisions.VERSION_ORDER, "delivery_date"
    )
    predictions_df = read_parquet(spark, prediction_log, PREDICTION_SCHEMA)
    delivery_dates_df = updates_df.select("delivery_date").distinct()
    delivery_dates = sorted(day for (day,) in delivery_dates_df.collect())

    @cache
    def get_snapshot(as_of_date: date) -> DataFrame:
        delivered_df = updates_df.filter(
            col("delivery_date") <= as_date_column(as_of_date)
        )
        return revisions.apply_updates(base_df, delivered_df)

    registry = ModelRegistry(spark, registry_path)
    if registry.latest() is None:
        if delivery_dates:
            initial_date = delivery_dates[0] - timedelta(days=1)
        else:
            initial_date = base_df.agg(F.max("date_received")).first()[0]
        train_initial_model(registry, base_df, initial_date)

    last_check_date = date.fromisoformat(registry.latest().as_of_date)
    for day in _get_check_dates(
        delivery_dates, last_check_date, policy.check_every_days
    ):
        check_model(
            registry,
            get_snapshot(registry.last_decision_day()),
            get_snapshot(day),
            predictions_df,
            day,
            policy,
        )
    return registry.history()
