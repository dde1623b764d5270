"""Test chunked SentencePiece encoding against the library's encoding of the full text."""

import random
import struct

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from plaintscope.llm.piece_model import PieceModel
from plaintscope.llm.pieces import (
    viterbi_states,
    decode_documents,
    encode_documents,
    max_plus_matmul,
)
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
    "   ",
    "\n",
    "\r",
    "a",
    "aaa",
    "the",
    "ing",
    "--",
    "=",
    "é",
    "梦",
    "🦩",
    "<s>",
]


@pytest.fixture(scope="module")
def model():
    return resolve_tokenizer_path("piece_bpe_32k.model")


def write_unigram_model(path):
    """Write a small unigram model without byte fallback, serializing the protobuf manually."""
    rng, proto = random.Random(0), b""
    for piece in "<unk> ▁ a b c ab bc ca abc cab ▁a ▁ab c▁ bca".split():
        type_field = b"\x18\x02" if piece == "<unk>" else b""
        entry = bytes([10, len(piece.encode())]) + piece.encode() + type_field
        entry += b"\x15" + struct.pack("<f", -rng.uniform(1, 4))
        proto += bytes([10, len(entry)]) + entry
    path.write_bytes(proto)
    return path


@pytest.mark.parametrize("chunk_chars", [3, 50])
def test_token_ids_match_library_regardless_of_chunk_boundaries(
    spark, model, chunk_chars
):
    rng = random.Random(chunk_chars)
    rows = [
        (n, "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(1, 60))))
        for n in range(120)
    ]
    rows += [
        (-1, " " * 333),
        (-2, "a" * 401),
        (-3, "internationalization" * 9),
        *make_edge_case_rows(),
    ]
    processor = SentencePieceProcessor(model_file=str(model))
    encoded_df = encode_documents(documents(spark, rows), model, chunk_chars)
    assert to_sorted_tuples(
        decode_documents(encoded_df, model).collect()
    ) == to_sorted_tuples(
        (doc_id, text, processor.encode(text or ""), text or "")
        for doc_id, text in rows
    )


def test_encodes_very_large_document(spark, model):
    text = generate_text("giant", 150_000) + "x" * 50_001
    encoded = encode_documents(documents(spark, [(1, text)]), model).first()
    assert encoded.token_ids == SentencePieceProcessor(model_file=str(model)).encode(
        text
    )


def test_unigram_encoding_finds_best_scoring_path(spark, tmp_path):
    path = write_unigram_model(tmp_path / "unigram.model")
    rng = random.Random(1)
    rows = [
        (n, "".join(rng.choices("aaabbbccc ?", k=rng.randint(1, 80))))
        for n in range(100)
    ]
    rows += [(-1, " " * 30), (-2, "?" * 30)]
    processor = SentencePieceProcessor(model_file=str(path))
    for row in decode_documents(
        encode_documents(documents(spark, rows), path, 7), path
    ).collect():
        expected_ids = processor.encode(row.text)
        assert row.decoded == processor.decode(expected_ids)
        score = sum(map(processor.get_score, row.token_ids))
        assert score == pytest.approx(sum(map(processor.get_score, expected_ids)))


def test_decoding_arbitrary_ids_matches_library(model):
    rng = random.Random(2)
    processor = SentencePieceProcessor(model_file=str(model))
    token_ids = [
        0,
        1,
        2,
        35,
        68,
        198,
        172,
        229,
        153,
        132,
        259,
        261,
        28705,
        28706,
        31999,
    ]
    sequences = [rng.choices(token_ids, k=rng.randint(1, 5)) for _ in range(5000)]
    invalid_sequences = [None, [32000], [5, None], [-1]]
    decoded = PieceModel(model.read_bytes()).decode(
        pa.array([*sequences, [], *invalid_sequences])
    )
    assert decoded == [*map(processor.decode, sequences), "", None, None, None, None]


@pytest.mark.parametrize("count", [1, 2, 5, 8, 11])
def test_viterbi_scan_finds_best_path(count):
    rng = np.random.default_rng(count)
    sizes = rng.integers(1, 5, count + 1)
    matrices = [rng.normal(size=shape) for shape in zip(sizes, sizes[1:])]
    sequential_scores = np.zeros((1, sizes[0]))
    for matrix in matrices:
        sequential_scores = max_plus_matmul(sequential_scores, matrix)
    states = viterbi_states(matrices)
    path_score = sum(matrix[a, b] for matrix, a, b in zip(matrices, states, states[1:]))
    assert len(states) == count + 1 and path_score == pytest.approx(
        sequential_scores.max()
    )
