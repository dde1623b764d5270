"""Distinctive narrative terms for each emerging risk."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    col,
    count,
    date_sub,
    expr,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    struct,
)

from plaintscope.operators.cleaning import received_since
from plaintscope.operators.keyed import top_per_group
from plaintscope.operators.risk import (
    RISK_KEYS,
    PERIOD_DAYS,
    emerging_risks,
    get_latest_received_date,
)
from plaintscope.runtime.scratch import materialize


def find_risk_narrative_terms(
    complaints: DataFrame, n: int = 10, min_narratives: int = 5
) -> DataFrame:
    """Return the top ``n`` terms per emerging risk by lift over all other recent narratives.

    A term is a lowercased sequence of letters, counted once per narrative. Lift is the ratio of
    its smoothed relative document frequencies inside and outside the risk group.
    """
    recent = received_since(
        complaints, date_sub(get_latest_received_date(complaints), PERIOD_DAYS - 1)
    )
    # A struct join key is null-safe for missing issues. The top-N limit bounds both broadcasts.
    top_risks = broadcast(
        emerging_risks(complaints).select(struct(*RISK_KEYS).alias("pair"))
    )
    terms = array_distinct(regexp_extract_all(lower("narrative"), lit(r"\p{L}+"), 0))
    # Counting the terms at position 0 gives the narrative count in the same aggregation.
    term_counts = materialize(
        recent.join(top_risks, struct(*RISK_KEYS) == col("pair"), "left")
        .select("pair", posexplode(terms).alias("place", "term"))
        .groupBy("pair", "term")
        .agg(count("*").alias("narratives"), expr("count_if(place = 0) AS firsts"))
    )
    pair_sizes = term_counts.groupBy("pair").agg(
        F.sum("firsts").alias("pair_narratives")
    )
    total_narratives = term_counts.agg(F.sum("firsts")).scalar()
    document_frequency = F.sum("narratives").over(Window.partitionBy("term"))
    candidates = (
        term_counts.withColumn(
            "other_narratives", document_frequency - col("narratives")
        )
        .filter(col("narratives") >= min_narratives)
        .join(broadcast(pair_sizes), "pair")
    )

    pair_freq = col("narratives") + 1
    other_freq = col("other_narratives") + 1
    # A decimal scale of 25 avoids false ties between ratios of counts up to a trillion.
    freq_ratio = pair_freq.cast("decimal(13, 0)") / other_freq.cast("decimal(24, 0)")
    pair_size = col("pair_narratives")
    return top_per_group(candidates, ["pair"], [freq_ratio.desc(), "term"], n).select(
        "pair.*",
        "position",
        "term",
        "narratives",
        "other_narratives",
        pair_size,
        (
            (pair_freq / (pair_size + 2))
            / (other_freq / (total_narratives - pair_size + 2))
        ).alias("lift"),
    )
