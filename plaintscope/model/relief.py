"""Class-weighted logistic regression for predicting relief.

Coefficients are fitted with MLlib and stored as a vocabulary column, so a model is a single table
and scoring only needs a lookup and a sum.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import accumulate
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_repeat,
    col,
    count,
    desc,
    exp,
    expr,
    from_json,
    lit,
    posexplode,
    sort_array,
    struct,
    to_json,
    when,
    zeroifnull,
)

from plaintscope.model.encoding import MIN_FREQUENCY, CategoricalEncoding, fit_encoding
from plaintscope.model.labels import (
    LABEL,
    class_sizes,
    class_weight,
    count_patterns,
    open_complaints,
    prediction,
)
from plaintscope.operators.keyed import top_per_group
from plaintscope.operators.ordered import with_running_totals
from plaintscope.runtime.filesystem import PathType
from plaintscope.runtime.scratch import cached, materialize
from plaintscope.runtime.session import run_concurrently, create_local_df
from plaintscope.schema import build_schema
from plaintscope.sources.versioned import VersionedTable

MAX_ITERATIONS = 1000
TOP_N_FEATURES = 15

# Display labels for the largest and smallest coefficients.
RELIEF_DIRECTION = "more associated with relief"
EXPLANATION_DIRECTION = "more associated with explanation only"

# Convergence criteria. A looser tolerance leaves an optimality gap that grows with the row count.
_TOLERANCE = 1e-6
_CONVERGENCE_WINDOW = 20

# Every solver iteration is a Spark job, so each task needs enough patterns to amortise its launch
# overhead while still fitting in memory.
_MIN_TASK_PATTERNS = 150_000
_MAX_TASK_PATTERNS = 1_000_000


class NotConvergedError(ValueError):
    """Raised when the solver reaches its iteration limit with the objective still decreasing."""


@dataclass(frozen=True)
class ReliefModel:
    """A fitted model. Its encoding's vocabulary has a ``coefficient`` for every value."""

    encoding: CategoricalEncoding
    intercept: float
    class_sizes: tuple[int, int]

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``probability`` and ``prediction``, using only the eight feature columns."""
        encoded_df, coefficient_cols = self.encoding.look_up(df, "coefficient")
        return self._with_probability(encoded_df, coefficient_cols).drop(
            *coefficient_cols
        )

    def _with_probability(
        self, df: DataFrame, coefficient_cols: Sequence[str]
    ) -> DataFrame:
        log_odds = sum(map(zeroifnull, coefficient_cols), lit(self.intercept))
        probability = 1 / (1 + exp(-log_odds))
        return df.withColumn("probability", probability).withColumn(
            "prediction", prediction()
        )

    def explain(self, df: DataFrame, top_n: int = 3) -> DataFrame:
        """Return each complaint's ``top_n`` features by absolute contribution to its score."""
        reason = expr("struct(-abs(coefficient) AS weakness, feature, coefficient)")
        vocabulary = self.encoding.vocabulary.withColumn("reason", reason)
        encoded_df, reason_cols = replace(self.encoding, vocabulary=vocabulary).look_up(
            df, "reason"
        )
        top_reasons = F.slice(sort_array(array_compact(array(*reason_cols))), 1, top_n)
        return (
            self._with_probability(
                encoded_df, [f"{name}.coefficient" for name in reason_cols]
            )
            .select("complaint_id", "probability", posexplode(top_reasons))
            .selectExpr(
                "complaint_id",
                "pos + 1 AS position",
                "col.feature",
                "col.coefficient AS contribution",
                "probability",
            )
        )

    def indicators(self) -> DataFrame:
        """Return each one-hot indicator with the number of training rows in which it is active."""
        return self.encoding.vocabulary.groupBy(
            "column_name", expr("if(infrequent, NULL, value) AS value"), "feature"
        ).agg(
            F.sum("row_count").alias("row_count"),
            F.max("coefficient").alias("coefficient"),
        )

    def coefficients(self) -> DataFrame:
        """Return the indicator coefficients and the intercept."""
        indicators = self.indicators().drop("feature")
        intercept_row = ("intercept", None, sum(self.class_sizes), self.intercept)
        spark = indicators.sparkSession
        return indicators.union(
            create_local_df(spark, [intercept_row], indicators.schema)
        )

    def top_features(self, n: int = TOP_N_FEATURES) -> DataFrame:
        """Return the ``n`` largest coefficients, then the ``n`` smallest, regardless of sign."""
        stacked_df = self.indicators().selectExpr(
            "feature",
            "coefficient",
            f"""stack(2, '{RELIEF_DIRECTION}', -coefficient, '{EXPLANATION_DIRECTION}', coefficient)
            AS (direction, weakness)""",
        )
        return (
            top_per_group(stacked_df, ["direction"], ["weakness", "feature"], n)
            .selectExpr(
                "direction",
                "position",
                "feature",
                "bround(coefficient, 4) AS coefficient",
            )
            .orderBy(desc("direction"), "position")
        )

    def save(self, path: PathType) -> None:
        """Save modes, vocabulary and coefficients in one commit, replacing any existing model."""
        vocabulary = self.encoding.vocabulary
        metadata = {
            "modes": dict(self.encoding.modes),
            "lookup_bytes": dict(self.encoding.lookup_bytes),
            "intercept": self.intercept,
            "class_sizes": self.class_sizes,
        }
        VersionedTable(vocabulary.sparkSession, path).replace(
            vocabulary, notes=metadata
        )

    @classmethod
    def load(cls, spark: SparkSession, path: PathType) -> "ReliefModel":
        """Load the latest model saved at ``path``."""
        snapshot = VersionedTable(spark, path).current()
        encoding = CategoricalEncoding(
            snapshot.notes["modes"], snapshot.rows, snapshot.notes["lookup_bytes"]
        )
        return cls(
            encoding, snapshot.notes["intercept"], tuple(snapshot.notes["class_sizes"])
        )


class _FeatureLayout:
    """Maps indicators to MLlib feature vector indices, stored in the vocabulary's ``slot`` column.

    Each column's indicators have consecutive indices, with the shared infrequent category last.
    """

    def __init__(self, encoding: CategoricalEncoding):
        flagged_df = encoding.vocabulary.withColumn("own", expr("int(NOT infrequent)"))
        local_index = expr("if(infrequent, own_total, own_so_far - 1)").alias("slot")
        running_totals = with_running_totals(
            flagged_df, ["column_name"], "value", ["own"]
        )
        indexed_df = materialize(
            running_totals.select(*encoding.vocabulary.columns, local_index)
        )
        widths = sorted(
            indexed_df.groupBy("column_name").agg(F.max("slot") + 1).collect()
        )
        self._offsets = list(accumulate((width for _, width in widths), initial=0))

        offset = lit(0)
        for (column, _), start_index in zip(widths, self._offsets):
            offset = when(col("column_name") == column, start_index).otherwise(offset)
        vocabulary = indexed_df.withColumn("slot", col("slot") + offset)
        self._encoding = replace(encoding, vocabulary=vocabulary)

    def vectors(self, df: DataFrame) -> DataFrame:
        """Add the sparse one-hot vector column ``features`` to the training data."""
        encoded_df, index_cols = self._encoding.look_up(df, "slot")
        sparse_vector = struct(
            lit(0).alias("type"),
            lit(self._offsets[-1]).alias("size"),
            sort_array(array(*index_cols)).alias("indices"),
            array_repeat(lit(1.0), len(index_cols)).alias("values"),
        )
        # Round-trip through JSON to build a sparse vector without a Python UDF.
        vector_json = to_json(struct(sparse_vector.alias("vector")))
        return encoded_df.withColumn(
            "features", from_json(vector_json, build_schema(vector=VectorUDT())).vector
        )

    def model(
        self, weights: np.ndarray, intercept: float, class_counts: tuple[int, int]
    ) -> ReliefModel:
        """Build a model, centring each column's weights and adding their means to the intercept.

        Every training row has one active indicator per column, so centring preserves training
        scores and reduces the L2 penalty. The solver converges slowest along these directions,
        which determine the scores of unseen values.
        """
        weights_by_column = np.split(weights, self._offsets[1:-1])
        centred = np.concatenate([group - group.mean() for group in weights_by_column])
        vocabulary = self._encoding.vocabulary
        coefficients = pa.table(
            {"slot": np.arange(len(centred)), "coefficient": centred}
        )
        joined_df = vocabulary.join(
            vocabulary.sparkSession.createDataFrame(coefficients), "slot"
        )
        encoding = replace(
            self._encoding, vocabulary=materialize(joined_df.drop("slot"))
        )
        return ReliefModel(
            encoding,
            intercept + float(sum(map(np.mean, weights_by_column))),
            class_counts,
        )


def _require_converged(objective_history: Sequence[float]) -> None:
    """Raise :class:`NotConvergedError` unless the solver converged or the objective plateaued."""
    recent_objectives = objective_history[-_CONVERGENCE_WINDOW:]
    relative_decrease = recent_objectives[0] / recent_objectives[-1] - 1
    if len(objective_history) > MAX_ITERATIONS and relative_decrease > _TOLERANCE:
        raise NotConvergedError(
            f"After {MAX_ITERATIONS} iterations the objective had just fallen by {relative_decrease:.1e}"
        )


def _choose_solver_partitions(spark: SparkSession, patterns: int) -> int:
    """Choose a partition count that targets one task per core, within the task size limits."""
    target_partitions = min(
        spark.sparkContext.defaultParallelism, ceil(patterns / _MIN_TASK_PATTERNS)
    )
    return max(target_partitions, ceil(patterns / _MAX_TASK_PATTERNS))


def fit_patterns(
    patterns: DataFrame,
    c_values: Sequence[float] = (1.0,),
    min_frequency: int = MIN_FREQUENCY,
) -> list[ReliefModel]:
    """Fit one model for each ``c`` on the output of :func:`count_patterns`.

    Each model minimises ``c`` times the class-weighted log loss plus half the squared L2 norm.
    The intercept is not penalised. A fit that does not converge raises :class:`NotConvergedError`.
    """
    spark = patterns.sparkSession
    class_counts, pattern_count, encoding = run_concurrently(
        spark,
        lambda: class_sizes(patterns, "row_count"),
        patterns.count,
        lambda: fit_encoding(patterns, min_frequency, "row_count"),
    )
    if not encoding.modes:
        raise ValueError("No feature has a value in any training row")
    layout = _FeatureLayout(encoding)
    train_df = layout.vectors(patterns).select(
        col("features").alias("features", metadata={}),
        col(LABEL).alias("label"),
        (col("row_count") * class_weight(class_counts)).alias("weight"),
    )

    def fit_model(df: DataFrame, c: float) -> ReliefModel:
        # MLlib divides the loss by the total weight, which equals the row count after balancing.
        lr_model = LogisticRegression(
            weightCol="weight",
            regParam=1 / (c * sum(class_counts)),
            standardization=False,
            family="binomial",
            maxIter=MAX_ITERATIONS,
            tol=_TOLERANCE,
        ).fit(df)
        _require_converged(lr_model.summary.objectiveHistory)
        return layout.model(
            lr_model.coefficients.toArray(), lr_model.intercept, class_counts
        )

    with cached(
        train_df.repartition(_choose_solver_partitions(spark, pattern_count))
    ) as cached_df:
        return run_concurrently(
            spark, *(partial(fit_model, cached_df, c) for c in c_values)
        )


def fit_relief_model(
    labelled_df: DataFrame, c: float = 1.0, min_frequency: int = MIN_FREQUENCY
) -> ReliefModel:
    """Fit imputation, encoding, class weights and coefficients on labelled data."""
    return fit_patterns(count_patterns(labelled_df), [c], min_frequency)[0]


def forecast_relief_workload(complaints: DataFrame, model: ReliefModel) -> DataFrame:
    """Estimate how many open complaints will end in relief per company and product.

    The model is trained with balanced class weights, so its odds are rescaled to the class priors.
    """
    negatives, positives = model.class_sizes
    relief = col("probability") * positives
    explanation = (1 - col("probability")) * negatives
    return (
        model.score(open_complaints(complaints))
        .groupBy("company", "product")
        .agg(
            count("*").alias("open_complaints"),
            F.sum(relief / (relief + explanation)).alias("expected_relief"),
        )
    )
