"""SentencePiece model wrapper for batch encoding, batch decoding and lattice search.

An encoding is the best path through the piece lattice. For a unigram model, the transition weight
is the piece's score. For a BPE model, it is 0 if encoding the two concatenated pieces returns the
same two pieces, and negative infinity otherwise. Exactly one path has only zero-weight transitions,
and it is the BPE encoding: a merge across a boundary in the full text would also occur in the pair.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from plaintscope.llm import arrays

SPACE = "▁"

Span = tuple[int, int]

# Field numbers and enum values in the model's protobuf.
_TRAINER_SPEC, _MODEL_TYPE, _USER_SYMBOLS = 2, 3, 31
_UNIGRAM, _BPE = 1, 2
# A normaliser spec with no character map, dummy prefix or trimming. Appending it to the serialised
# model overrides the model's own normaliser.
_NO_NORMALISER = b"\x1a\x06\x12\x00\x18\x00\x20\x00"
_UNKNOWN_PENALTY = 10.0
_CALL_BYTES = 2**18


class PieceModel:
    """A unigram or BPE model without user-defined symbols."""

    def __init__(self, proto: bytes):
        trainer_spec = {}
        for field_number, value in _fields(proto):
            if field_number == _TRAINER_SPEC:
                trainer_spec.update(_fields(value))
        model_type = trainer_spec.get(_MODEL_TYPE, _UNIGRAM)
        if model_type not in (_UNIGRAM, _BPE) or _USER_SYMBOLS in trainer_spec:
            raise ValueError(
                "The model must be unigram or BPE, without user-defined symbols"
            )
        self._merges = model_type == _BPE
        self._processor = SentencePieceProcessor(model_proto=proto)
        self._raw = raw = SentencePieceProcessor(model_proto=proto + _NO_NORMALISER)
        self._pieces = raw.id_to_piece(list(range(len(raw))))
        self._ids = {
            piece: piece_id
            for piece_id, piece in enumerate(self._pieces)
            if not (
                raw.is_control(piece_id)
                or raw.is_unknown(piece_id)
                or raw.is_byte(piece_id)
            )
        }
        self.longest = max(map(len, self._ids))
        self._splits_at_spaces = not any(
            SPACE in piece.lstrip(SPACE) for piece in self._ids
        )
        self._weight = lru_cache(2**16)(self._step_weight)

    def normalise(self, text: str | None) -> str:
        """Apply the model's normaliser, which replaces spaces with ``▁``."""
        return self._processor.normalize(text) if text else ""

    def encode(self, normalised: list[str]) -> pa.ListArray:
        """Encode normalised texts that need no surrounding context, each distinct word only once."""
        data, bounds = arrays.flatten(pa.array(normalised, pa.large_string()))
        split_points = np.empty(0, np.int64)
        if self._splits_at_spaces:
            lead, middle, last = SPACE.encode()
            is_space = (data[:-2] == lead) & (data[1:-1] == middle) & (data[2:] == last)
            space_offsets = np.flatnonzero(is_space)
            split_points = space_offsets[np.diff(space_offsets, prepend=0) != 3]
        insert_idx = split_points.searchsorted(bounds)
        words = arrays.cut(
            data, np.insert(split_points, insert_idx, bounds)
        ).dictionary_encode()
        distinct_words = words.dictionary.view(pa.large_string())
        encoded = [pa.array([], pa.list_(pa.int32()))]
        for batch_slice in arrays.balanced_slices(
            arrays.byte_sizes(distinct_words), _CALL_BYTES
        ):
            ids = self._raw.encode(
                np.asarray(distinct_words[batch_slice]).tolist(), num_threads=1
            )
            encoded.append(pa.array(ids, encoded[0].type))
        ids = pa.concat_arrays(encoded).take(words.indices)
        offsets = ids.offsets.take(insert_idx + np.arange(len(bounds)))
        return pa.ListArray.from_arrays(offsets, ids.values)

    def decode(self, ids: pa.ListArray) -> list[str | None]:
        """Decode each id list, returning null if it is null or has a null or out-of-range id."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        bounds = arrays.sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        invalid_idx = np.flatnonzero((flat_ids < 0) | (flat_ids >= len(self._pieces)))
        is_decodable = np.asarray(ids.is_valid()) & (
            np.diff(invalid_idx.searchsorted(bounds)) == 0
        )
        data, offsets = arrays.flatten(
            self._surfaces.take(flat_ids.clip(0, len(self._pieces) - 1))
        )

        def decode_range(start: int, stop: int) -> str:
            # Let SentencePiece decode the first piece, whose space may be a dummy prefix. Also fall
            # back to it if the rest contains control pieces or invalid byte sequences.
            head = self._processor.decode(flat_ids[start : start + 1].tolist())
            if head and "�" not in head:
                try:
                    return (
                        head
                        + data[offsets[start + 1] : offsets[stop]].tobytes().decode()
                    )
                except UnicodeDecodeError:
                    pass
            return self._processor.decode(flat_ids[start:stop].tolist())

        return [
            None if not valid else decode_range(start, stop) if start < stop else ""
            for valid, start, stop in zip(
                is_decodable, bounds[:-1].tolist(), bounds[1:].tolist()
            )
        ]

    @cached_property
    def _surfaces(self) -> pa.Array:
        """The surface bytes of each piece. Control and unknown pieces map to an invalid UTF-8 byte."""

        def to_surface_bytes(piece_id: int, piece: str) -> bytes:
            if piece in self._ids:
                return piece.replace(SPACE, " ").encode()
            return bytes.fromhex(piece[3:5]) if self._raw.is_byte(piece_id) else b"\xff"

        return pa.array(
            [to_surface_bytes(*piece) for piece in enumerate(self._pieces)],
            pa.large_binary(),
        )

    def join(self, id_lists: list) -> np.ndarray:
        """Concatenate id lists, collapsing consecutive unknown ids into one as SentencePiece does."""
        ids = np.concatenate(
            [np.asarray(id_list, np.int32) for id_list in [[], *id_lists]]
        )
        is_unknown = ids == self._raw.unk_id()
        return np.delete(ids, np.flatnonzero(is_unknown[1:] & is_unknown[:-1]))

    def spell(self, piece: str) -> list[int]:
        """Return a lattice piece's vocabulary id, or the fallback ids for an unknown character."""
        return [self._ids[piece]] if piece in self._ids else self._raw.encode(piece)

    def states(self, text: str, boundary: int) -> list[Span]:
        """Return the piece spans covering the character before ``boundary``, or an empty span at 0."""
        starts = range(max(boundary - self.longest, 0), boundary)
        spans = (span for start in starts for span in self._spans_from(text, start))
        return [span for span in spans if span[1] >= boundary] or [(0, 0)]

    def scores(
        self, text: str, entry_states: list[Span], stop: int
    ) -> dict[Span, np.ndarray]:
        """Compute the best path score from each entry state to each piece starting before ``stop``."""
        best_scores = dict(
            zip(entry_states, np.where(np.eye(len(entry_states)), 0.0, -math.inf))
        )
        pieces_by_end = defaultdict(list)
        for span in entry_states:
            pieces_by_end[span[1]].append((text[slice(*span)], best_scores[span]))
        for start in range(min(pieces_by_end), stop):
            predecessors = pieces_by_end.pop(start, ())
            for span in self._spans_from(text, start) if predecessors else ():
                piece = text[slice(*span)]
                for prev_piece, prev_scores in predecessors:
                    if (weight := self._weight(prev_piece, piece)) > -math.inf:
                        best_scores[span] = np.maximum(
                            best_scores.get(span, -math.inf), prev_scores + weight
                        )
                if span in best_scores:
                    pieces_by_end[span[1]].append((piece, best_scores[span]))
        return best_scores

    def backtrace(
        self, text: str, entry_state: Span, exit_states: list[Span]
    ) -> np.ndarray:
        """Return the ids on the best path from ``entry_state`` (exclusive) to any of ``exit_states``."""
        best_scores = self.scores(text, [entry_state], max(exit_states)[0] + 1)
        span = max(
            (span for span in exit_states if span in best_scores),
            key=lambda span: best_scores[span][0],
        )
        reversed_ids = []
        while span != entry_state:
            piece, end = text[slice(*span)], span[0]
            reversed_ids.append(self.spell(piece))
            predecessors = (
                (start, end) for start in range(end - self.longest, end + 1)
            )
            span = max(
                (span for span in predecessors if span in best_scores),
                key=lambda span: best_scores[span][0]
                + self._weight(text[slice(*span)], piece),
            )
        return self.join(reversed_ids[::-1])

    def _spans_from(self, text: str, start: int) -> Iterator[Span]:
        yield start, start + 1
        for end in range(start + 2, min(start + self.longest, len(text)) + 1):
            if text[start:end] in self._ids:
                yield start, end

    def _step_weight(self, prev_piece: str, piece: str) -> float:
        if self._merges:
            unmerged_ids = self.join(
                [self.spell(prev_piece), self.spell(piece)]
            ).tolist()
            return (
                0.0
                if self._raw.encode(prev_piece + piece) == unmerged_ids
                else -math.inf
            )
        return (
            self._raw.get_score(self._ids[piece])
            if piece in self._ids
            else self._unknown_score
        )

    @cached_property
    def _unknown_score(self) -> float:
        return min(map(self._raw.get_score, self._ids.values())) - _UNKNOWN_PENALTY


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the number and value of each top-level field in a protobuf message."""
    pos = 0

    def read_varint() -> int:
        nonlocal pos
        value = shift = 0
        while True:
            byte, pos = message[pos], pos + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while pos < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else 8 if wire_type == 1 else 4
            yield field_number, message[pos : pos + size]
            pos += size
