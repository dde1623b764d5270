"""Predict a complaint's product from its narrative with multinomial naive Bayes.

Training is a word count and scoring is a join, so words and products stay in DataFrames and can
scale to any size. With add-one smoothing, a narrative's score for a product is::

    log(narratives) - known words * log(words + vocabulary) + sum over its words of log(uses + 1)

The sum needs only the observed word-product pairs; the other terms need one row per product.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    explode,
    expr,
    lit,
    log1p,
    lower,
    rint,
    row_number,
    sort_array,
)

from plaintscope.functions.text import WORD, words
from plaintscope.operators.lookup import lookup_join
from plaintscope.operators.sampling import with_fold
from plaintscope.runtime.scratch import materialize

# Logarithms are stored as fixed-point integers scaled by _UNITS. Their sum is then independent of
# the order of addition, so identical narratives get identical results regardless of shuffle order.
_UNITS = 2**30


@dataclass(frozen=True)
class NarrativeClassifier:
    """A fitted naive Bayes model with one row per observed (``word``, ``class``) pair.

    The empty word is a sentinel that counts narratives and holds the prior for every class.
    """

    weights: DataFrame

    def suggest(self, complaints: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Return each complaint's ``predicted_product`` and its probability, ``confidence``.

        Out-of-vocabulary words are ignored. The ``keep`` columns are passed through.
        """
        columns = ["complaint_id", *keep]
        # Word frequencies are similar to those in training, so training counts identify hot keys.
        train_word_counts = self.weights.groupBy("word").agg(
            F.sum("uses").alias("count")
        )
        word_counts = _count_words(complaints, columns)
        joined_df = lookup_join(
            word_counts,
            self.weights,
            "word",
            "inner",
            spread_by=["complaint_id"],
            key_counts=train_word_counts,
        )
        class_scores = joined_df.groupBy(*columns, "class").agg(
            expr("sum(times * gain) AS gain"),
            expr("sum(if(is_first, times, 0)) AS known"),
            expr("max(log_prior) AS log_prior"),
            expr("max(log_size) AS log_size"),
        )
        cost_expr = f"known * c.log_size - c.log_prior - c.gain / {_UNITS}"
        softmax_denominator = (
            "aggregate(ranked, 0D, (odds, c) -> odds + exp(ranked[0].cost - c.cost))"
        )
        return (
            class_scores.groupBy(*columns)
            .agg(
                expr("sum(known) AS known"),
                expr(
                    "collect_list(struct(class, gain, log_prior, log_size)) AS classes"
                ),
            )
            .withColumn(
                "ranked",
                expr(
                    f"sort_array(transform(classes, c -> struct({cost_expr} AS cost, c.class)))"
                ),
            )
            .selectExpr(
                *columns,
                "ranked[0].class AS predicted_product",
                f"1 / {softmax_denominator} AS confidence",
            )
        )


def _count_words(complaints: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each distinct ``word`` per narrative and its count, ``times``, without a shuffle."""
    run_starts_expr = "filter(sequence(0, size(sorted) - 1), i -> NOT sorted[i] <=> get(sorted, i - 1))"
    word_count_expr = "struct(sorted[s] AS word, coalesce(get(starts, i + 1), size(sorted)) - s AS times)"
    tokens = array_append(words(lower(coalesce("narrative", lit("")))), "")
    return (
        complaints.select(*columns, sort_array(tokens).alias("sorted"))
        .withColumn("starts", expr(run_starts_expr))
        .selectExpr(*columns, f"inline(transform(starts, (s, i) -> {word_count_expr}))")
    )


def fit_narrative_classifier(train_df: DataFrame) -> NarrativeClassifier | None:
    """Fit a ``product`` classifier on lowercased words of full narratives, with add-one smoothing.

    Returns ``None`` if there are no training rows.
    """
    # Splitting on spaces is several times cheaper than regex tokenization, which then runs only on
    # distinct pieces. Each narrative also adds a null piece, which becomes the empty-word sentinel.
    counts = materialize(
        train_df.selectExpr(
            "product", "explode(array_append(split(narrative, ' '), NULL)) piece"
        )
        .groupBy("product", "piece")
        .count()
        .withColumn("word", explode(coalesce(words(lower("piece")), array(lit("")))))
        .groupBy("word", col("product").alias("class"))
        .agg(F.sum("count").alias("uses"))
    )
    num_distinct_words = counts.select("word").distinct().count()
    if not num_distinct_words:
        return None

    class_stats = counts.groupBy("class").agg(
        expr("sum(if(word = '', uses, 0)) AS uses"),
        expr(
            f"ln(greatest(sum(if(word = '', 0, uses)) + {num_distinct_words - 1}, 1)) AS log_size"
        ),
    )
    word_weights = counts.filter("word != ''").withColumns(
        {
            "gain": rint(_UNITS * log1p("uses")).cast("bigint"),
            "is_first": row_number().over(Window.partitionBy("word").orderBy("class"))
            == 1,
        }
    )
    priors = class_stats.selectExpr(
        "*", "'' AS word", "0L AS gain", "ln(uses) AS log_prior"
    )
    return NarrativeClassifier(
        materialize(word_weights.unionByName(priors, allowMissingColumns=True))
    )


def classify_narratives(complaints: DataFrame, num_folds: int = 5) -> DataFrame:
    """Predict products for one holdout fold after training on the remaining folds.

    Complaints whose narratives contain no words are excluded.
    """
    narratives = complaints.select("complaint_id", "product", "narrative")
    folds_df = with_fold(narratives.filter(col("narrative").rlike(WORD)), num_folds)
    holdout_df = folds_df.filter("fold = 0")
    classifier = fit_narrative_classifier(folds_df.filter("fold != 0"))
    if classifier is None:
        null_predictions = (
            "string(NULL) AS predicted_product",
            "double(NULL) AS confidence",
        )
        return holdout_df.selectExpr("complaint_id", "product", *null_predictions)
    return classifier.suggest(holdout_df, keep=["product"])
