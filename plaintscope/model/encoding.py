"""One-hot encoding of categorical features.

Missing values are imputed with the column's mode. Values with enough training rows get their own
indicator, a column's infrequent values share one, and unseen values get none. The vocabulary is
kept as a DataFrame and applied with joins, so it does not need to fit on a single machine.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    expr,
    lit,
    size,
    when,
)

from plaintscope.functions.text import null_if_missing
from plaintscope.model.labels import FEATURES
from plaintscope.operators.lookup import (
    fits_broadcast,
    lookup_join,
    estimate_size_bytes,
)
from plaintscope.runtime.scratch import materialize

MIN_FREQUENCY = 20

# String key that identifies a category across all columns.
CATEGORY_KEY = "column_name || '=' || value"

# The most frequent value of a column; ties resolve to the smallest value.
_MODE_EXPR = "min(if(value IS NULL, NULL, struct(-row_count, value))).value AS mode"


@dataclass(frozen=True)
class CategoricalEncoding:
    """Modes and category vocabulary fitted on the training data.

    ``modes`` omits features that were entirely null. ``vocabulary`` has one row per
    ``column_name`` and ``value``, with its ``row_count``, an ``infrequent`` flag, and the
    name of its indicator as ``feature``. ``lookup_bytes`` is each column's estimated lookup size.
    """

    modes: Mapping[str, str]
    vocabulary: DataFrame
    lookup_bytes: Mapping[str, int]

    def look_up(self, df: DataFrame, attribute: str) -> tuple[DataFrame, list[str]]:
        """Join the vocabulary column ``attribute`` for each usable feature; unseen values get null.

        Returns the joined DataFrame and the names of the new columns, in feature order.
        """
        feature_cols = [name for name in FEATURES if name in self.modes]
        salt_cols = ["complaint_id"] if "complaint_id" in df.columns else FEATURES
        join_keys = {
            name: concat(lit(f"{name}="), _fill_with_mode(name, self.modes))
            for name in feature_cols
        }
        df = keyed_df = df.withColumns(
            {f"_{name}": key for name, key in join_keys.items()}
        )
        for group in self._lookup_groups(feature_cols):
            group_bytes = sum(self.lookup_bytes[name] for name in group)
            group_vocab = self.vocabulary.filter(col("column_name").isin(group))
            lookup_df = group_vocab.selectExpr(CATEGORY_KEY, attribute)
            for name in group:
                df = lookup_join(
                    df,
                    lookup_df.toDF(f"_{name}", f"_{name}_{attribute}"),
                    f"_{name}",
                    spread_by=salt_cols,
                    lookup_bytes=group_bytes,
                    key_counts=keyed_df.groupBy(f"_{name}").count(),
                )
        output_cols = [f"_{name}_{attribute}" for name in feature_cols]
        return df.drop(*(f"_{name}" for name in feature_cols)), output_cols

    def _lookup_groups(self, columns: list[str]) -> list[list[str]]:
        """Group small columns to share one broadcast, and put each large one in its own group."""
        spark = self.vocabulary.sparkSession
        sizes = self.lookup_bytes
        broadcast_cols = [
            name
            for name in columns
            if fits_broadcast(spark, len(columns) * sizes[name])
        ]
        return [
            broadcast_cols,
            *([name] for name in columns if name not in broadcast_cols),
        ]


def _fill_with_mode(name: str, modes: Mapping[str, str]) -> Column:
    if name not in modes:
        return lit(None).cast("string")
    return coalesce(null_if_missing(name), lit(modes[name]))


def _value_counts(train_df: DataFrame, weight: str) -> DataFrame:
    return (
        train_df.selectExpr(*FEATURES, f"{weight} AS weight")
        .unpivot("weight", list(FEATURES), "column_name", "value")
        .groupBy("column_name", "value")
        .agg(F.sum("weight").alias("row_count"))
    )


def fit_modes(train_df: DataFrame) -> dict[str, str]:
    """Return the most frequent non-null value of each feature, omitting all-null features."""
    modes = _value_counts(train_df, "1").groupBy("column_name").agg(expr(_MODE_EXPR))
    return dict(modes.dropna().collect())


def impute_mode(df: DataFrame, modes: Mapping[str, str]) -> DataFrame:
    """Impute missing features with their modes, and count the imputed values in ``filled``."""
    missing_flags = (null_if_missing(name).isNull().cast("int") for name in modes)
    counted_df = df.withColumn("filled", sum(missing_flags, lit(0)))
    return counted_df.withColumns(
        {name: _fill_with_mode(name, modes) for name in FEATURES}
    )


def fit_encoding(
    train_df: DataFrame, min_frequency: int = MIN_FREQUENCY, weight: str = "1"
) -> CategoricalEncoding:
    """Fit modes and vocabulary in one pass. Each row counts as ``weight`` labelled complaints."""
    counts = materialize(_value_counts(train_df, weight))
    column_stats = (
        counts.groupBy("column_name")
        .agg(
            expr(_MODE_EXPR),
            expr("sum(if(value IS NULL, row_count, 0)) AS missing"),
            estimate_size_bytes(counts).alias("size"),
        )
        .dropna()
        .collect()
    )

    imputed_count = lit(0)
    for stats in column_stats:
        is_mode = (col("column_name") == stats.column_name) & (
            col("value") == stats.mode
        )
        imputed_count = when(is_mode, stats.missing).otherwise(imputed_count)
    vocabulary = (
        counts.filter("value IS NOT NULL")
        .withColumn("row_count", col("row_count") + imputed_count)
        .selectExpr("*", f"row_count < {min_frequency} AS infrequent")
        .selectExpr(
            "*", "column_name || '_' || if(infrequent, 'infrequent', value) AS feature"
        )
    )
    return CategoricalEncoding(
        {stats.column_name: stats.mode for stats in column_stats},
        vocabulary,
        {stats.column_name: stats.size for stats in column_stats},
    )


def one_hot_encode(df: DataFrame, encoding: CategoricalEncoding) -> DataFrame:
    """Add ``features``, the names of a row's active indicators, and ``active``, their count."""
    joined_df, indicator_cols = encoding.look_up(df, "feature")
    features = array_compact(array(*indicator_cols).cast("array<string>"))
    encoded_df = joined_df.withColumn("features", features).drop(*indicator_cols)
    return encoded_df.withColumn("active", size("features"))
