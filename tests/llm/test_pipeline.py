"""Test pipeline stages end to end and in isolation, including empty tables and column conflicts."""

import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from plaintscope.llm import queries
from plaintscope.llm.pieces import decode_documents
from plaintscope.llm.vocabularies import resolve_tokenizer_path
from tests.llm.samples import (
    SCHEMA,
    documents,
    to_sorted_tuples,
    make_edge_case_rows,
    generate_text,
)

ITEM = generate_text("item", 20)
PASSAGE = generate_text("passage", 60)
CONFLICTING_COLUMNS = """key row words lines windows votes node component removed_spans kept_text n_removed
    n_words n_tokens token_ids score toxic item_ids kept start a.b""".split()
STANDALONE_QUERIES = [
    queries.substring_dedup,
    queries.token_counts,
    queries.decontamination,
    queries.toxicity,
]


def write_tables(spark, folder, docs_df, benchmark_items, labels):
    docs_df.write.parquet(f"{folder}/documents.parquet")
    for name, rows, schema in (
        ("benchmark", benchmark_items, "item_id long, text string"),
        ("labels", labels, "doc_id long, toxic int"),
    ):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(
            f"{folder}/{name}.parquet"
        )
    return str(folder)


@pytest.fixture(scope="module")
def odd_tables(spark, tmp_path_factory):
    docs_df = documents(spark, make_edge_case_rows()).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, lit("mine"))
    )
    return write_tables(
        spark, tmp_path_factory.mktemp("odd"), docs_df, [(None, ITEM)], [(9004, 1)]
    )


@pytest.fixture(scope="module")
def empty_tables(spark, tmp_path_factory):
    docs_df = spark.createDataFrame([], SCHEMA)
    return write_tables(spark, tmp_path_factory.mktemp("empty"), docs_df, [], [])


def test_pipeline_applies_every_stage(spark, tmp_path):
    texts = {n: generate_text(n, 150) for n in range(30)}
    expected = texts | {
        32: f"{generate_text(32, 50)}(",
        33: f"{generate_text(33, 50)}[",
    }
    texts |= {
        30: "buy now " * 50,
        31: texts[0] + " Thanks.",
        32: expected[32] + PASSAGE,
        33: expected[33] + PASSAGE,
        34: f"{generate_text(34, 90)} {ITEM}",
        35: texts[1],
    }
    docs_df = documents(spark, list(texts.items())).withColumn(
        "n_chars", length("text")
    )
    encoded_df = corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, docs_df, [(1, ITEM)], [])
    )
    decoded_df = decode_documents(
        encoded_df, resolve_tokenizer_path(queries.PIECE_MODEL)
    )
    assert dict(decoded_df.select("doc_id", "decoded").collect()) == expected
    deduped_df = corpus_pipeline.remove_repeated_substrings(
        spark, docs_df, str(tmp_path)
    )
    assert (
        deduped_df.dtypes == docs_df.dtypes
        and deduped_df.filter("n_chars != length(text)").isEmpty()
    )


@pytest.mark.parametrize(
    "stage, survivors",
    [
        (
            corpus_pipeline.filter_quality,
            [row for row in make_edge_case_rows() if len(row[1] or "") > 100],
        ),
        (corpus_pipeline.drop_duplicate_documents, set(make_edge_case_rows())),
        (
            corpus_pipeline.remove_repeated_substrings,
            [row for row in make_edge_case_rows() if row[0] != 9004],
        ),
        (corpus_pipeline.decontaminate, make_edge_case_rows()),
    ],
)
def test_stage_preserves_input_columns_on_edge_case_rows(
    spark, odd_tables, stage, survivors
):
    docs_df = queries.load(spark, odd_tables, "documents")
    result_df = stage(spark, docs_df, odd_tables)
    assert result_df.dtypes == docs_df.dtypes
    extra_values = ["mine"] * len(CONFLICTING_COLUMNS)
    assert to_sorted_tuples(result_df.collect()) == to_sorted_tuples(
        (*row, *extra_values) for row in survivors
    )


@pytest.mark.parametrize(
    "query", [*STANDALONE_QUERIES, queries.suffix_dedup, queries.sentence_pieces]
)
def test_query_returns_one_result_per_edge_case_row(spark, odd_tables, query):
    rows = query(spark, odd_tables).collect()
    assert len(rows) == len(make_edge_case_rows())
    assert not any(
        value is None or value == "mine" for row in rows for value in row[1:]
    )


@pytest.mark.parametrize("query", [*STANDALONE_QUERIES, corpus_pipeline.run])
def test_empty_tables(spark, empty_tables, query):
    assert query(spark, empty_tables).collect() == []
