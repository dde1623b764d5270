"""Count tokens in Python workers without serialising the tokens back to Spark."""

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from plaintscope.llm import arrays, vocabularies
from plaintscope.runtime.session import register_pickle_by_value, repartition_if_small

BATCH_BYTES = 16 * 2**20

_CALL_BYTES = 2**16
# The second-to-last UTF-8 byte of each non-ASCII space and of SentencePiece's whitespace marker.
_WIDE_SPACE_BYTES = (0x80, 0x81, 0x96, 0x9A, 0xA0, 0xC2)
_PROBE_TEXT = " It's one of the  best: 12 345.6 \n\n in a café , \t(so) \r\nthey say . "


def count_tokens(
    docs: DataFrame, tokenizer_path: str | os.PathLike, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Add an ``n_tokens`` column that matches the tokenizer library's count for the full text.

    ``tokenizer_path`` is a ``tokenizers`` JSON file or a SentencePiece ``.model``. Special tokens,
    truncation and padding are disabled. Texts are processed in batches of ``batch_bytes`` and split
    at boundaries that no token can span. Fragments are deduplicated per batch and encoded in evenly
    sized chunks, and only the counts are returned to Spark. A long text therefore uses no more
    memory than many short ones, unless it has no spaces to split on.

    Null or empty texts have 0 tokens. Each row is counted independently of its other columns, and
    an existing ``n_tokens`` column is overwritten. Empty input returns an empty DataFrame.
    """
    register_pickle_by_value()
    tokenizer_broadcast = vocabularies.broadcast_file(docs.sparkSession, tokenizer_path)
    counter_cls = (
        _SentencePieceCounter
        if str(tokenizer_path).endswith(".model")
        else _HuggingFaceCounter
    )

    @arrow_udf("long")
    def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = counter_cls(tokenizer_broadcast.value)
        is_splittable = (
            _count_split(counter, pa.array([_PROBE_TEXT]))[0]
            == counter.lengths([_PROBE_TEXT])[0]
        )
        count_fn = (
            _count_split if is_splittable and not counter.joins_words else _count_whole
        )
        for texts in batches:
            for chunk in arrays.balanced_slices(arrays.byte_sizes(texts), batch_bytes):
                yield pa.array(count_fn(counter, texts[chunk].fill_null("")))

    return repartition_if_small(docs).withColumn(
        "n_tokens", count_tokens_udf(make_valid_utf8("text"))
    )


def find_safe_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the positions of spaces that follow a visible character and do not end their text."""
    is_candidate = np.append(data == 0x20, False)
    is_candidate[text_offsets] = is_candidate[text_offsets - 1] = False
    space_positions = np.flatnonzero(is_candidate)
    prev_bytes = data[space_positions - 1]
    follows_visible = (prev_bytes > 0x20) & (prev_bytes < 0x7F)
    non_ascii = np.flatnonzero(prev_bytes >= 0x80)
    follows_visible[non_ascii] = ~np.isin(
        data[space_positions[non_ascii] - 2], _WIDE_SPACE_BYTES
    )
    return space_positions[follows_visible]


class _HuggingFaceCounter:
    adds_space = False

    def __init__(self, content: bytes):
        # Disable tokenizer parallelism because Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_buffer(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        pre_tokenizer = self._tokenizer.pre_tokenizer
        self.joins_words = (
            pre_tokenizer is None
            or len(pre_tokenizer.pre_tokenize_str("a b")) < 2
            or any(token.rstrip or " " in token.content for token in added_tokens)
        )

    def lengths(self, texts: list[str]) -> list[int]:
        return list(
            map(len, self._tokenizer.encode_batch_fast(texts, add_special_tokens=False))
        )


class _SentencePieceCounter:
    def __init__(self, content: bytes):
        self._processor = SentencePieceProcessor(model_proto=content)
        pieces = self._processor.id_to_piece(list(range(len(self._processor))))
        self.joins_words = any("▁" in piece.lstrip("▁") for piece in pieces)
        self.adds_space = self._processor.normalize("a") == "▁a"

    def lengths(self, texts: list[str]) -> list[int]:
        return list(map(len, self._processor.encode(texts, num_threads=1)))


def _count_whole(
    counter: _HuggingFaceCounter | _SentencePieceCounter, texts: pa.Array
) -> np.ndarray:
    token_counts = np.zeros(len(texts), np.int64)
    for chunk in arrays.balanced_slices(arrays.byte_sizes(texts), _CALL_BYTES):
        token_counts[chunk] = counter.lengths(
            texts[chunk].to_numpy(zero_copy_only=False).tolist()
        )
    return token_counts


def _count_split(
    counter: _HuggingFaceCounter | _SentencePieceCounter, texts: pa.Array
) -> np.ndarray:
    data, text_offsets = arrays.flatten(texts)
    split_points = find_safe_boundaries(data, text_offsets)
    if counter.adds_space:
        # Drop the space at each split point, since the tokenizer prepends one to every fragment.
        data = np.delete(data, split_points)
        text_offsets = text_offsets - split_points.searchsorted(text_offsets)
        split_points = split_points - np.arange(len(split_points))
    insert_indices = split_points.searchsorted(text_offsets)
    fragments = arrays.cut(
        data, np.insert(split_points, insert_indices, text_offsets)
    ).dictionary_encode()
    token_counts = _count_whole(counter, fragments.dictionary.cast(pa.large_string()))
    cumulative_counts = arrays.sizes_to_offsets(
        token_counts[fragments.indices.to_numpy()]
    )
    return np.diff(cumulative_counts[insert_indices + np.arange(len(text_offsets))])
