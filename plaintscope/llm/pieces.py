"""SentencePiece encoding and decoding, with long documents distributed across the cluster.

A long document is split into chunks at arbitrary offsets, including inside words. The state at a
boundary is the piece that crosses it or ends at it. Encoding then takes three steps:

1. Compute each chunk's transfer matrix: the best path score from every entry state to every exit
   state.
2. Multiply a document's matrices pairwise in the max-plus semiring, then traverse the product tree
   top-down to resolve the best path's state at every boundary. This step does not read the text.
3. Backtrace each chunk's segment of the path between its entry and exit states.
"""

import math
import os
from collections.abc import Iterator
from functools import lru_cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    flatten,
    length,
    lit,
    make_valid_utf8,
    size,
    sort_array,
    struct,
)

from plaintscope.llm import arrays
from plaintscope.llm.corpus import (
    Batches,
    left_join_by_key,
    select_keyed_texts,
    map_batches,
    map_groups,
    saved,
)
from plaintscope.llm.piece_model import PieceModel, Span
from plaintscope.llm.vocabularies import broadcast_file
from plaintscope.runtime.session import register_pickle_by_value, repartition_if_small

CHUNK_CHARS = 16_384

_BATCH_BYTES = 4 * 2**20
_BATCH_IDS = 2**19


class Chunk(NamedTuple):
    """The chunk ``text[start:stop]``, with up to the maximum piece length of context on each side."""

    text: str
    start: int
    stop: int


def encode_documents(
    docs: DataFrame, model_path: str | os.PathLike, chunk_chars: int = CHUNK_CHARS
) -> DataFrame:
    """Add ``token_ids``: the full text encoded with the ``.model`` file, without BOS or EOS tokens.

    Texts of at most ``chunk_chars`` are encoded directly, without chunking. BPE ids never depend on
    the chunking. With a unigram model, chunking may affect how ties between paths are broken.

    A null or empty text gives no ids, and invalid UTF-8 is replaced with U+FFFD. Duplicate rows are
    preserved, and a null or duplicate ``doc_id`` has no effect. An existing ``token_ids`` column is
    replaced, and empty input gives empty output.
    """
    register_pickle_by_value()
    proto = broadcast_file(docs.sparkSession, model_path)

    @arrow_udf("array<int>")
    def encode_unchunked(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = PieceModel(proto.value)
        for texts in batches:
            for batch_slice in arrays.balanced_slices(
                arrays.byte_sizes(texts), _BATCH_BYTES
            ):
                yield pieces.encode(
                    list(map(pieces.normalise, texts[batch_slice].to_pylist()))
                )

    docs = docs.drop("token_ids")
    is_long = coalesce(length("text"), lit(0)) > chunk_chars
    short_docs = repartition_if_small(docs.filter(~is_long))
    short_docs = short_docs.withColumn(
        "token_ids", encode_unchunked(make_valid_utf8("text"))
    )
    long_docs = docs.filter(is_long)
    return short_docs.union(
        left_join_by_key(long_docs, _encode_in_chunks(long_docs, proto, chunk_chars))
    )


def decode_documents(encoded: DataFrame, model_path: str | os.PathLike) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` column, replacing any existing column of that name.

    An empty list gives an empty string. A null list, or one with a null or out-of-range id, gives null.
    """
    register_pickle_by_value()
    proto = broadcast_file(encoded.sparkSession, model_path)

    @arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = PieceModel(proto.value)
        for ids in batches:
            sizes = ids.value_lengths().fill_null(0).to_numpy()
            for batch_slice in arrays.balanced_slices(sizes, _BATCH_IDS):
                yield pa.array(pieces.decode(ids[batch_slice]), pa.string())

    return encoded.withColumn("decoded", decode("token_ids"))


def encode_and_verify(docs: DataFrame, model_path: str | os.PathLike) -> DataFrame:
    """Encode documents and check that the token ids decode back to the original text.

    The result has ``doc_id``, ``n_tokens``, ``token_ids`` and the ``round_trip`` flag. A null text
    is treated as empty. A text changed by the model's normaliser does not round-trip.
    """
    encoded = encode_documents(docs.select("doc_id", "text"), model_path)
    return decode_documents(encoded, model_path).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        (col("decoded") == coalesce("text", lit(""))).alias("round_trip"),
    )


def transfer_matrix(pieces: PieceModel, chunk: Chunk) -> np.ndarray:
    """Compute the best path scores from entry to exit states, up to a shared additive constant."""
    text = chunk.text

    def compute_scores(entry_states: list[Span], stop: int) -> np.ndarray:
        best_scores = pieces.scores(text, entry_states, stop)
        unreachable = np.full(len(entry_states), -math.inf)
        return np.column_stack(
            [best_scores.get(span, unreachable) for span in pieces.states(text, stop)]
        )

    entry_states = pieces.states(text, chunk.start)
    if (core := _find_core_slice(pieces, chunk)) is None:
        return compute_scores(entry_states, chunk.stop)
    head_scores = compute_scores(entry_states, core.start).max(axis=1, keepdims=True)
    return max_plus_matmul(
        head_scores, compute_scores([(core.stop, core.stop)], chunk.stop)
    )


def max_plus_matmul(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Multiply two matrices in the max-plus semiring. The operation is associative."""
    return (left[:, :, None] + right[None, :, :]).max(axis=1)


def viterbi_states(matrices: list[np.ndarray]) -> list[int]:
    """Return the best path's state before the first matrix, between matrices and after the last."""
    if len(matrices) == 1:
        return list(np.unravel_index(matrices[0].argmax(), matrices[0].shape))
    pairs = list(zip(matrices[::2], matrices[1::2]))
    outer_states = viterbi_states(
        [max_plus_matmul(*pair) for pair in pairs] + matrices[2 * len(pairs) :]
    )
    states = []
    for (left, right), entry_idx, exit_idx in zip(
        pairs, outer_states, outer_states[1:]
    ):
        states += [entry_idx, (left[entry_idx] + right[:, exit_idx]).argmax()]
    return states + outer_states[len(pairs) :]


def _find_core_slice(pieces: PieceModel, chunk: Chunk) -> slice | None:
    """Return the slice between the first and last offsets that no piece crosses, if there are any.

    All paths pass through both offsets, so this core is independent of the entry and exit states.
    """

    def is_split_point(pos: int) -> bool:
        return all(end == pos for _, end in pieces.states(chunk.text, pos))

    positions = range(chunk.start, chunk.stop)
    first = next(filter(is_split_point, positions), None)
    return (
        None
        if first is None
        else slice(first, next(filter(is_split_point, reversed(positions))))
    )


def _backtrace_chunk(
    pieces: PieceModel, chunk: Chunk, entered: int, left: int
) -> tuple:
    """Return the ids before the chunk's core, the core's text, and the ids after it.

    ``entered`` and ``left`` are the indices of the chunk's entry and exit states.
    """
    text = chunk.text
    entry_state = pieces.states(text, chunk.start)[entered]
    exit_state = pieces.states(text, chunk.stop)[left]
    if (core := _find_core_slice(pieces, chunk)) is None:
        return pieces.backtrace(text, entry_state, [exit_state]), "", []
    head = pieces.backtrace(text, entry_state, pieces.states(text, core.start))
    return (
        head,
        text[core],
        pieces.backtrace(text, (core.stop, core.stop), [exit_state]),
    )


def _encode_in_chunks(docs: DataFrame, proto: Broadcast, chunk_chars: int) -> DataFrame:
    texts = select_keyed_texts(docs).select(
        "key", make_valid_utf8("text").alias("text")
    )
    chunks = map_batches(
        texts,
        partial(_split_into_chunks, proto, chunk_chars),
        "key binary, number int, text string, start int, stop int",
    )
    chunks = saved(chunks.dropDuplicates(["key", "number"]), "chunks")
    matrices = map_batches(
        chunks,
        partial(_compute_transfer_matrices, proto),
        "key binary, number int, matrix array<array<double>>",
    )
    states = map_groups(
        matrices,
        ["key"],
        _resolve_boundary_states,
        "key binary, number int, entered int, left int",
    )
    encoded_chunks = map_batches(
        chunks.join(states, ["key", "number"]),
        partial(_backtrace_batches, proto),
        "key binary, number int, ids array<int>",
    )
    ordered_ids = sort_array(collect_list(struct("number", "ids")))["ids"]
    return saved(
        encoded_chunks.groupBy("key").agg(flatten(ordered_ids).alias("token_ids")),
        "encoded",
    )


def _iter_chunks(batch: pa.RecordBatch) -> Iterator[Chunk]:
    return map(Chunk, *(batch[name].to_pylist() for name in Chunk._fields))


def _split_into_chunks(
    proto: Broadcast, chunk_chars: int, batches: Batches
) -> Iterator:
    pieces = PieceModel(proto.value)
    for batch in arrays.split_batches(batches):
        rows = []
        for key, text in zip(batch["key"].to_pylist(), batch["text"].to_pylist()):
            text = pieces.normalise(text)
            for chunk_idx, start in enumerate(range(0, max(len(text), 1), chunk_chars)):
                offset = max(start - pieces.longest, 0)
                stop = min(start + chunk_chars, len(text))
                text_with_context = text[offset : stop + pieces.longest]
                rows.append(
                    (key, chunk_idx, text_with_context, start - offset, stop - offset)
                )
        yield map(list, zip(*rows))


def _compute_transfer_matrices(proto: Broadcast, batches: Batches) -> Iterator:
    # Long runs of one character have no core and are slow to search. Their chunks repeat, so cache them.
    compute_matrix = lru_cache(16)(partial(transfer_matrix, PieceModel(proto.value)))
    for batch in arrays.split_batches(batches):
        yield batch["key"], batch["number"], [
            compute_matrix(chunk).tolist() for chunk in _iter_chunks(batch)
        ]


def _resolve_boundary_states(batches: Batches) -> Iterator:
    document = pa.concat_batches(list(batches)).sort_by("number")
    states = viterbi_states(list(map(np.array, document["matrix"].to_pylist())))
    yield document["key"], document["number"], states[:-1], states[1:]


def _backtrace_batches(proto: Broadcast, batches: Batches) -> Iterator:
    pieces = PieceModel(proto.value)
    backtrace = lru_cache(16)(partial(_backtrace_chunk, pieces))
    for batch in arrays.split_batches(batches, _BATCH_BYTES):
        chunks = list(_iter_chunks(batch))
        entry_indices = batch["entered"].to_pylist()
        heads, cores, tails = zip(
            *map(backtrace, chunks, entry_indices, batch["left"].to_pylist())
        )
        ids, cores = [], pieces.encode(cores)
        for chunk, entry_idx, head, core, tail in zip(
            chunks, entry_indices, heads, cores, tails
        ):
            # Prepend the entry piece so that unknown characters across the boundary collapse to one id.
            entry_ids = pieces.spell(
                chunk.text[slice(*pieces.states(chunk.text, chunk.start)[entry_idx])]
            )
            ids.append(
                pieces.join([entry_ids, head, core.values, tail])[len(entry_ids) :]
            )
        yield batch["key"], batch["number"], ids
