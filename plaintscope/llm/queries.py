"""Predefined queries over a directory of corpus tables. Each takes ``(spark, data_dir)``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
)

from plaintscope.llm.decontamination import flag_contaminated
from plaintscope.llm.html_extraction import extract_main_text
from plaintscope.llm.near_dedup import SimilarityConfig, find_near_duplicate_groups
from plaintscope.llm.pieces import encode_and_verify
from plaintscope.llm.quality import assess_quality
from plaintscope.llm.substring_dedup import remove_repeated_words
from plaintscope.llm.suffix_dedup import remove_repeated_bytes
from plaintscope.llm.token_counts import count_tokens
from plaintscope.llm.toxicity import fit_toxicity, score_toxicity
from plaintscope.llm.vocabularies import resolve_tokenizer_path
from plaintscope.sources.catalog import get_table_path

COUNTING_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
CONTEXT_TOKENS = 512
NUM_FOLDS = 5


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table: ``documents``, ``pages``, ``benchmark`` or ``labels``."""
    return spark.read.parquet(get_table_path(data_dir, table_name))


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate 35-word windows and return word counts and a hash of each remaining text."""
    return remove_repeated_words(load(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context length."""
    docs = load(spark, data_dir, "documents")
    return count_tokens(docs, resolve_tokenizer_path(COUNTING_TOKENIZER)).select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate 200-byte substrings and return counts and a hash of the remaining bytes."""
    return remove_repeated_bytes(load(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def quality_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic text signals, quality probability and filter flags."""
    signal_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    quality_df = assess_quality(load(spark, data_dir, "documents"))
    return quality_df.select("doc_id", *signal_cols, "base_failed", "kept", "quality")


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using two-word shingles and a Jaccard threshold of 0.8."""
    groups_df = find_near_duplicate_groups(
        load(spark, data_dir, "documents"), SimilarityConfig(shingle_words=2)
    )
    return groups_df.select("doc_id", "n_shingles", "component_id", "kept")


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents contaminated with benchmark data and list the matching items."""
    flagged_df = flag_contaminated(
        load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark")
    )
    return flagged_df.select(
        "doc_id", "contaminated", "item_ids", "matched_terms", "reparameterised"
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text from each HTML page."""
    return extract_main_text(load(spark, data_dir, "pages")).select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out one of five folds' labels from training."""
    is_held_out = (crc32(col("doc_id").cast("string")) % NUM_FOLDS).eqNullSafe(0)
    docs = load(spark, data_dir, "documents")
    model = fit_toxicity(docs, load(spark, data_dir, "labels").filter(~is_held_out))
    prediction = (col("score") >= 0.5).cast("int")
    return score_toxicity(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", prediction.alias("predicted")
    )


def sentence_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as SentencePiece IDs and check that they decode to the original text."""
    return encode_and_verify(
        load(spark, data_dir, "documents"), resolve_tokenizer_path(PIECE_MODEL)
    )
