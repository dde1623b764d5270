"""Test token counts against each tokenizer library's encoding of the full text."""

import random

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import AddedToken, Tokenizer

from plaintscope.llm.token_counts import count_tokens
from plaintscope.llm.vocabularies import resolve_tokenizer_path
from tests.llm.samples import (
    documents,
    to_sorted_tuples,
    make_edge_case_rows,
    generate_text,
)

EDGE_CASE_FRAGMENTS = [
    " ",
    " ",
    "  ",
    "\n",
    "\r\n",
    "\t",
    " ",
    " ",
    "　",
    "\x85",
    "\x1c",
    "▁",
]
EDGE_CASE_FRAGMENTS += [
    "a",
    "The",
    "'s",
    "'",
    "12",
    ".",
    "é",
    "é",
    "梦",
    "🙂",
    "<|endoftext|>",
    "<s>",
]


def load_reference_token_counter(path):
    if path.suffix == ".model":
        processor = SentencePieceProcessor(model_file=str(path))
        return lambda text: len(processor.encode(text))
    tokenizer = Tokenizer.from_file(str(path))
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_token_counts_match_library(spark, name):
    rng = random.Random(1)
    rows = [
        (n, "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(1, 25))))
        for n in range(3000)
    ]
    rows += [
        (-1, generate_text("long", 30_000)),
        (-2, "x" * 20_000),
        *make_edge_case_rows(),
    ]
    path = resolve_tokenizer_path(name)
    reference_counter = load_reference_token_counter(path)
    actual = count_tokens(documents(spark, rows), path, batch_bytes=5000).collect()
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        (*row, reference_counter(row[1] or "")) for row in rows
    )


def test_token_containing_space_is_not_split(spark, tmp_path):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path("byte_bpe_50k.json")))
    tokenizer.add_tokens([AddedToken("credit report")])
    tokenizer.save(str(tmp_path / "joined.json"))
    counts_df = count_tokens(
        documents(spark, [(1, "credit report")]), tmp_path / "joined.json"
    )
    assert counts_df.first().n_tokens == 1
