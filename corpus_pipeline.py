"""Prepare training token ids from raw documents: filter, deduplicate, decontaminate, tokenize.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. All
stages accept an empty DataFrame, and all but the last preserve the input columns.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from plaintscope.llm.corpus import materialize_step
from plaintscope.llm.decontamination import drop_contaminated
from plaintscope.llm.near_dedup import drop_near_duplicates
from plaintscope.llm.pieces import encode_and_verify
from plaintscope.llm.quality import drop_low_quality
from plaintscope.llm.queries import PIECE_MODEL, load
from plaintscope.llm.suffix_dedup import remove_repeated_bytes
from plaintscope.llm.vocabularies import resolve_tokenizer_path
from plaintscope.runtime.session import get_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    return drop_low_quality(docs)


def drop_duplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (5-word shingles, similarity 0.8).

    Identical rows are reduced to one. Texts without words are never treated as duplicates.
    """
    return drop_near_duplicates(docs)


def remove_repeated_substrings(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all repeated 200-byte substrings and drop documents that become blank.

    ``n_chars`` is recomputed for modified texts. Other rows, including null texts, are unchanged.
    """
    # Pack the input columns into a struct to avoid name collisions with the operator's output.
    deduped_df = remove_repeated_bytes(
        docs.select("doc_id", "text", struct("*").alias("row"))
    )
    updated_row = col("row").withField("text", col("kept_text"))
    if "n_chars" in docs.columns:
        n_chars = length("kept_text").cast(docs.schema["n_chars"].dataType)
        updated_row = updated_row.withField("n_chars", n_chars)
    is_unchanged = col("n_removed") == 0
    return (
        deduped_df.filter(is_unchanged | col("kept_text").rlike(r"\S"))
        .select(when(is_unchanged, col("row")).otherwise(updated_row).alias("row"))
        .select("row.*")
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents contaminated by a ``benchmark`` item. Rows with null text are kept."""
    return drop_contaminated(docs, load(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids and whether they round-trip. Null text yields no tokens."""
    return encode_and_verify(docs, resolve_tokenizer_path(PIECE_MODEL))


STAGES = [
    ("quality_rules", filter_quality),
    ("minhash_near_dedup", drop_duplicate_documents),
    ("suffix_array_dedup", remove_repeated_substrings),
    ("benchmark_decontamination", decontaminate),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in shared scratch storage."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_step(spark, partial(stage, spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("out", help="new folder for the token ids")
    args = parser.parse_args()
    run(get_session(), args.data_dir).write.parquet(args.out)


if __name__ == "__main__":
    main()
