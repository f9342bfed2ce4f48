"""SentencePiece byte-pair encoding (BPE) using a prefix table, and the corresponding decoding.

A sequence of pieces is the encoding of its text if and only if every adjacent pair is the encoding of
its own text. Each prefix of a text therefore has a unique last piece: among the automaton's matches
ending there, the one compatible with the last piece of the preceding prefix. Token IDs are recovered
by backtracking through this table. The sentencepiece library is only used to load the model file.

Texts are split into *words* at boundaries that no piece can span. The tables for a chunk's distinct
words are filled together with vectorized operations, one byte position at a time.
"""

import codecs
import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.errors import UnusableInput
from riskloom.llm.arrays import (
    GOLDEN_RATIO_64,
    sizes_to_offsets,
    flatten_list_array,
    indices_by_position,
    find_run_offsets,
    to_list_array,
)
from riskloom.llm.tasks import CHUNK_BYTES, apply_text_udf
from riskloom.llm.texts import Texts

SPACE_MARK = "▁"

_NO_MERGE_SCORE = -math.inf
_CACHE_BITS = 21
_MAX_CACHE_ENTRIES = 2**15
_SMALL_BATCH_WORDS = 16
_SMALL_BATCH_PAIRS = 16
# Bytes 0xFE and 0xFF never occur in UTF-8. Both map to 0xFE, leaving 0xFF as the sentinel for control IDs.
_CONTROL_BYTE = b"\xff"
_PROBE_TEXT = "  Ｕnusual   ﬁne\tprint, naïvely retokenised: 1234 \U000e0041 "

# One step in a piece's merge history: (first symbol, last symbol, score of the next merge).
MergeState = tuple[str, str, float]


def _merge_history(piece: str, scores: dict[str, float]) -> list[MergeState] | None:
    """Return the merge states that build a piece from its characters, or None if BPE cannot produce it."""
    symbols, history = list(piece), []
    while len(symbols) > 1:
        merge_scores = [
            scores.get(left + right, _NO_MERGE_SCORE)
            for left, right in pairwise(symbols)
        ]
        if max(merge_scores) == _NO_MERGE_SCORE:
            return None
        history.append((symbols[0], symbols[-1], max(merge_scores)))
        pos = merge_scores.index(max(merge_scores))
        symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
    return [*history, (piece, piece, _NO_MERGE_SCORE)]


def _stay_apart(
    left: list[MergeState], right: list[MergeState], scores: dict[str, float]
) -> bool:
    """Return whether BPE builds both pieces with no merge across their boundary. Ties go to the leftmost merge."""
    left_states = iter(left)
    right_states = iter(right)
    (_, last, left_score), (first, _, right_score) = next(left_states), next(
        right_states
    )
    while True:
        cross_score = scores.get(last + first, _NO_MERGE_SCORE)
        if cross_score > left_score and cross_score >= right_score:
            return False
        if left_score == right_score == _NO_MERGE_SCORE:
            return True
        if left_score >= right_score:
            _, last, left_score = next(left_states)
        else:
            first, _, right_score = next(right_states)


class _MergeTable:
    """Merge histories of all pieces, flattened into arrays for vectorized compatibility checks."""

    def __init__(
        self,
        ids: dict[str, int],
        scores: dict[str, float],
        histories: dict[int, list[MergeState]],
        vocab_size: int,
    ):
        encoded = {
            piece_id: [(ids[a], ids[b], score) for a, b, score in history]
            for piece_id, history in histories.items()
        }
        rows = [
            encoded.get(piece_id, [(piece_id, piece_id, _NO_MERGE_SCORE)])
            for piece_id in range(vocab_size)
        ]
        self._starts = sizes_to_offsets([len(row) for row in rows])
        self._firsts, self._lasts, self._next = map(
            np.array, zip(*(state for row in rows for state in row))
        )
        splits = (
            (piece[:pos], piece[pos:]) for piece in ids for pos in range(1, len(piece))
        )
        merges = [
            (ids[a] << 32 | ids[b], scores[a + b])
            for a, b in splits
            if a in ids and b in ids
        ]
        self._pairs, self._scores = map(
            np.array, zip((-1, _NO_MERGE_SCORE), *sorted(merges))
        )

    def stay_apart(self, lefts: np.ndarray, rights: np.ndarray) -> np.ndarray:
        """Vectorized ``_stay_apart`` over pairs of piece IDs."""
        compatible = np.ones(len(lefts), bool)
        pending = np.arange(len(lefts))
        lefts = self._starts[lefts]
        rights = self._starts[rights]
        while len(pending):
            pairs = self._lasts[lefts] << 32 | self._firsts[rights]
            indices = np.searchsorted(self._pairs, pairs, "right") - 1
            cross_scores = np.where(
                self._pairs[indices] == pairs, self._scores[indices], _NO_MERGE_SCORE
            )
            left_scores = self._next[lefts]
            right_scores = self._next[rights]
            merged = (cross_scores > left_scores) & (cross_scores >= right_scores)
            compatible[pending[merged]] = False
            active = ~merged & (np.maximum(left_scores, right_scores) > _NO_MERGE_SCORE)
            advance_left = left_scores >= right_scores
            lefts = (lefts + advance_left)[active]
            rights = (rights + ~advance_left)[active]
            pending = pending[active]
        return compatible


class _Automaton:
    """Byte-level Aho-Corasick automaton with vectorized transitions.

    ``longest[state]`` is the ID of the longest piece matched in a state, and ``shorter[id]`` is the ID of
    the next longest; both are -1 if there is none. ``joinable`` flags byte pairs that occur in any piece.
    """

    def __init__(self, ids: dict[bytes, int]):
        prefixes = {piece[:size] for piece in ids for size in range(len(piece) + 1)} | {
            bytes([b]) for b in range(256)
        }
        states = {
            prefix: state
            for state, prefix in enumerate(
                sorted(prefixes, key=lambda text: (len(text), text))
            )
        }

        def find_longest_suffix(text: bytes, lookup: dict[bytes, int]) -> int:
            return next(
                (
                    lookup[text[pos:]]
                    for pos in range(len(text) + 1)
                    if text[pos:] in lookup
                ),
                -1,
            )

        # Store edges in a bitmap indexed by (state, byte). They are in target order, so edge n leads to state n.
        edges = np.array(
            [states[prefix[:-1]] << 8 | prefix[-1] for prefix in states if prefix],
            np.uint64,
        )
        self._edge_bits = np.zeros(4 * len(states), np.uint64)
        np.bitwise_or.at(self._edge_bits, edges >> 6, 1 << (edges & 63))
        self._edges_before = sizes_to_offsets(np.bitwise_count(self._edge_bits)).astype(
            np.int32
        )
        self._fallback = np.array(
            [find_longest_suffix(prefix[1:], states) for prefix in states], np.int32
        )
        self.longest = np.array(
            [find_longest_suffix(prefix, ids) for prefix in states], np.int32
        )
        self.shorter = np.full(max(ids.values()) + 1, -1, np.int32)
        self.joinable = np.zeros(2**16, bool)
        self.shorter[list(ids.values())] = [
            find_longest_suffix(piece[1:], ids) for piece in ids
        ]
        self.joinable[
            [first << 8 | second for piece in ids for first, second in pairwise(piece)]
        ] = True

    def move(self, states: np.ndarray, data: np.ndarray) -> np.ndarray:
        """Return the next state for each (state, byte) pair."""
        bitmap_indices = states.astype(np.int64) << 2 | data >> 6
        prefix_bits = self._edge_bits.take(bitmap_indices) << (~data & 63)
        next_states = self._edges_before.take(bitmap_indices) + np.bitwise_count(
            prefix_bits
        )
        missing = np.flatnonzero(prefix_bits < 2**63)
        if len(missing):
            next_states[missing] = self.move(
                self._fallback[states[missing]], data[missing]
            )
        return next_states


@dataclass(frozen=True)
class Vocabulary:
    """A BPE model with byte fallback and no normalization other than escaping spaces."""

    scores: dict[str, float]
    surfaces: list[bytes]
    byte_ids: list[int]
    begin_id: int
    end_id: int
    unknown_id: int
    automaton: _Automaton
    merges: _MergeTable


def load_vocabulary(model_file: str) -> Vocabulary:
    """Load and validate a ``.model`` file on the driver, which ships the vocabulary to the executors."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    all_ids = range(model.get_piece_size())
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    normal_ids = (
        piece_id
        for piece_id in all_ids
        if not any(check(piece_id) for check in special_checks)
    )
    ids = {
        model.id_to_piece(piece_id).replace(SPACE_MARK, " "): piece_id
        for piece_id in normal_ids
    }
    model_error = UnusableInput(
        f"{model_file} is not a byte-pair model with byte fallback and no normalisation"
    )
    if not set("".join(ids)) <= ids.keys():
        raise model_error
    scores = {piece: model.get_score(piece_id) for piece, piece_id in ids.items()}
    byte_ids = [model.piece_to_id(f"<0x{code:02X}>") for code in range(256)]
    surface_by_id = {piece_id: piece.encode() for piece, piece_id in ids.items()}
    surface_by_id |= {
        piece_id: bytes([min(code, 0xFE)]) for code, piece_id in enumerate(byte_ids)
    }
    surface_by_id[model.unk_id()] = model.decode([model.unk_id()]).encode()
    surfaces = [surface_by_id.get(piece_id, _CONTROL_BYTE) for piece_id in all_ids]
    histories = {
        piece_id: history
        for piece, piece_id in ids.items()
        if (history := _merge_history(piece, scores))
    }
    tables = _Automaton(
        {surfaces[piece_id]: piece_id for piece_id in histories}
    ), _MergeTable(ids, scores, histories, len(surfaces))
    vocabulary = Vocabulary(
        scores,
        surfaces,
        byte_ids,
        model.bos_id(),
        model.eos_id(),
        model.unk_id(),
        *tables,
    )

    probe_ids = (
        _Encoder(vocabulary).encode(Texts.of(pa.array([_PROBE_TEXT])))[0].as_py()
    )
    if probe_ids[1:-1] != model.encode(_PROBE_TEXT):
        raise model_error
    return vocabulary


def _register_utf8_error_handler() -> str:
    """Register an error handler that replaces each invalid UTF-8 byte with U+FFFD, and return its name."""
    codecs.register_error("replace-each-byte", lambda error: ("�", error.start + 1))
    return "replace-each-byte"


class _Encoder:
    """Per-task BPE encoder that memoizes piece-pair compatibility in fixed-size caches."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._history, self._apart, self._step = map(
            lru_cache(_MAX_CACHE_ENTRIES), (self._history, self._apart, self._step)
        )
        self._lengths = np.array([len(surface) for surface in vocabulary.surfaces])
        self._byte_ids = set(vocabulary.byte_ids)
        self._pairs = np.full(2**_CACHE_BITS, -1)
        self._verdicts = np.zeros(2**_CACHE_BITS, bool)

    def _history(self, piece_id: int) -> list[MergeState]:
        return _merge_history(
            self._vocabulary.surfaces[piece_id].decode(), self._vocabulary.scores
        )

    def _apart(self, left: int, right: int) -> bool:
        return left in self._byte_ids or _stay_apart(
            self._history(left), self._history(right), self._vocabulary.scores
        )

    def _step(self, state: int, byte: int) -> tuple[int, list[tuple[int, int]]]:
        """Return the next state and the (ID, length) of each piece matched in it."""
        automaton = self._vocabulary.automaton
        matches = []
        (state,) = automaton.move(
            np.array([state]), np.array([byte], np.uint8)
        ).tolist()
        piece_id = int(automaton.longest[state])
        while piece_id >= 0:
            matches.append((piece_id, int(self._lengths[piece_id])))
            piece_id = int(automaton.shorter[piece_id])
        return state, matches

    def _compatible(self, lefts: np.ndarray, rights: np.ndarray) -> np.ndarray:
        pairs = lefts << 32 | rights
        slots = (pairs.view(np.uint64) * GOLDEN_RATIO_64 >> 64 - _CACHE_BITS).view(
            np.int64
        )
        compatible = self._verdicts[slots]
        misses = np.flatnonzero(self._pairs[slots] != pairs)
        if len(misses):
            new_pairs, inverse = np.unique(pairs[misses], return_inverse=True)
            if len(new_pairs) < _SMALL_BATCH_PAIRS:
                compatible[misses] = np.array(
                    [self._apart(*divmod(pair, 2**32)) for pair in new_pairs.tolist()]
                )[inverse]
            else:
                compatible[misses] = self._vocabulary.merges.stay_apart(
                    *np.divmod(new_pairs, 2**32)
                )[inverse]
            self._pairs[slots[misses]], self._verdicts[slots[misses]] = (
                pairs[misses],
                compatible[misses],
            )
        return compatible

    def _finish_word(
        self, data: list[int], last_ids: list[int], start: int, state: int
    ) -> list[int]:
        """Fill the rest of one word's prefix table in a scalar loop, avoiding per-byte NumPy overhead on long words."""
        for end in range(start, len(data)):
            state, candidates = self._step(state, data[end])
            for piece_id, length in candidates:
                if length > end or self._apart(last_ids[end - length], piece_id):
                    last_ids[end] = piece_id
                    break
        return last_ids

    def _prefix_table(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the last piece ID for every prefix of every word, using byte fallback where no piece matches."""
        automaton = self._vocabulary.automaton
        states = np.zeros(len(offsets) - 1, np.int64)
        last_ids = np.array(self._vocabulary.byte_ids)[data]
        for pos, ends in enumerate(indices_by_position(offsets)):
            if len(ends) < _SMALL_BATCH_WORDS:
                for state, cursor, stop in zip(
                    states, ends, offsets[np.searchsorted(offsets, ends, "right")]
                ):
                    word = slice(cursor - pos, stop)
                    last_ids[word] = self._finish_word(
                        data[word].tolist(), last_ids[word].tolist(), pos, int(state)
                    )
                break
            states = automaton.move(states[: len(ends)], data[ends])
            candidates = automaton.longest[states]
            while len(ends := ends[candidates >= 0]):
                last_ids[ends] = candidates = candidates[candidates >= 0]
                lengths = self._lengths[candidates]
                non_initial = np.flatnonzero(lengths <= pos)
                rejected = non_initial[
                    ~self._compatible(
                        last_ids[(ends - lengths)[non_initial]], candidates[non_initial]
                    )
                ]
                ends = ends[rejected]
                candidates = automaton.shorter[candidates[rejected]]
        return last_ids

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        offsets = np.frombuffer(words.buffers()[1], np.int64, len(words) + 1)
        last_ids = self._prefix_table(
            np.frombuffer(words.buffers()[2], np.uint8, offsets[-1]), offsets
        )
        is_piece_end = np.zeros(len(last_ids), bool)
        starts = offsets[:-1]
        ends = offsets[1:] - 1
        while len(ends):
            is_piece_end[ends] = True
            ends = ends - self._lengths[last_ids[ends]]
            starts, ends = starts[ends >= starts], ends[ends >= starts]
        return to_list_array(
            np.searchsorted(np.flatnonzero(is_piece_end), offsets),
            last_ids[is_piece_end].astype(np.int32),
        )

    def encode(self, texts: Texts) -> pa.Array:
        """Return the token IDs of each text, wrapped in BOS and EOS."""
        errors = _register_utf8_error_handler()
        prefixed = [
            text and b" " + text.decode(errors=errors).replace(SPACE_MARK, " ").encode()
            for text in texts
        ]
        data = np.frombuffer(b"".join(prefixed), np.uint8)
        offsets = sizes_to_offsets([len(text) for text in prefixed])
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._vocabulary.automaton.joinable[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = pa.Array.from_buffers(
            pa.large_binary(),
            len(word_offsets) - 1,
            [None, pa.py_buffer(word_offsets), pa.py_buffer(data)],
        )
        dict_array = words.dictionary_encode()
        encoded = self._encode_words(dict_array.dictionary).take(dict_array.indices)

        offsets = encoded.offsets.to_numpy()[np.searchsorted(word_offsets, offsets)]
        bos_eos_ids = np.tile(
            [self._vocabulary.begin_id, self._vocabulary.end_id], len(texts)
        )
        ids = np.insert(
            encoded.flatten().to_numpy(), np.repeat(offsets, 2)[1:-1], bos_eos_ids
        )
        return to_list_array(offsets + 2 * np.arange(len(offsets)), ids)


def encode(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each row, returning ``doc_id`` and ``ids``. Null or empty text yields only BOS and EOS."""

    def create_encoder() -> Callable[[Texts], pa.Array]:
        return _Encoder(vocabulary).encode

    return documents.select(
        "doc_id",
        apply_text_udf(create_encoder, "array<int>", 4 * CHUNK_BYTES).alias("ids"),
    )


def decode_ids(ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode arrays of token IDs to text. Control IDs are skipped, and a null array yields an empty string."""
    surfaces = pa.array(vocabulary.surfaces)
    is_visible = pc.not_equal(surfaces, _CONTROL_BYTE).to_numpy(False)
    has_space_prefix = pc.starts_with(surfaces, " ").to_numpy(False)
    has_space_prefix[[vocabulary.unknown_id, *vocabulary.byte_ids]] = False
    lookup = pa.concat_arrays([surfaces, pc.binary_replace_slice(surfaces, 0, 1, b"")])

    # Unlike an iterator UDF, a scalar UDF shares its Python worker and input with other UDFs on the same IDs.
    def decode_batch(id_lists: pa.Array) -> pa.Array:
        (rows, values), errors = (
            flatten_list_array(id_lists),
            _register_utf8_error_handler(),
        )
        values = values.to_numpy().copy()
        # Strip the space prepended during encoding from each text's first piece.
        visible_indices = np.flatnonzero(is_visible[values])
        first_indices = visible_indices[find_run_offsets(rows[visible_indices])[:-1]]
        values[first_indices[has_space_prefix[values[first_indices]]]] += len(
            is_visible
        )
        parts = to_list_array(
            np.searchsorted(rows, np.arange(len(id_lists) + 1)), lookup.take(values)
        )
        texts = (
            raw.split(_CONTROL_BYTE) for raw in pc.binary_join(parts, b"").to_pylist()
        )
        return pa.array(
            ["".join(part.decode(errors=errors) for part in text) for text in texts],
            pa.string(),
        )

    return F.arrow_udf(decode_batch, "string")(ids)
