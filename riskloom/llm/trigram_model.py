"""A smoothed word trigram language model, stored as a sharded Elias-Fano trie.

Each order is smoothed towards the next lower order by a Dirichlet prior whose strength m grows with context frequency:

    P(w | v)    = (c(v w)   + m(v)   P(w))     / (c(v)   + m(v))
    P(w | u v)  = (c(u v w) + m(u v) P(w | v)) / (c(u v) + m(u v))

A text's log probability is then a sum with one term per unigram, bigram and trigram. Each term combines
the n-gram's gain over the lower order with its back-off weight as the next context. The trie quantizes
each term to one byte. N-grams are stored in reverse word order and sharded by their last two words,
so building or looking up a trigram needs only one shard.
"""

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs

from riskloom.llm.arrays import mix64, row_sums, find_run_offsets
from riskloom.llm.elias_fano import TrieLevel, encode_level

# Log10 terms are quantized in steps of 1/16, starting at -4.
QUANTIZATION_STEP = 1 / 16
ZERO_CODE = 64

# The number of distinct words following a context grows roughly as the context count to this power.
_DIVERSITY_EXPONENT = 2 / 3


def bigram_keys(prev_ids: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
    """Hash each pair of word ids to a 64-bit key."""
    return mix64(mix64(prev_ids).view(np.int64) + word_ids).view(np.int64)


def _quantize(terms: np.ndarray) -> np.ndarray:
    return np.clip(
        np.rint(terms / QUANTIZATION_STEP), -ZERO_CODE, 255 - ZERO_CODE
    ).astype(np.int64)


def _trie_order(trigrams: np.ndarray) -> np.ndarray:
    """Return indices that sort by last, middle and first word. Packed keys sort faster than ``lexsort``."""
    (first, middle, last), radix = trigrams, int(trigrams.max()) + 1
    if radix >= 2**31:
        return np.lexsort(trigrams)
    packed_keys = last * radix + middle
    order = np.argsort(packed_keys)
    ranks = np.cumsum(np.diff(packed_keys[order], prepend=0) != 0)
    return order[np.argsort(ranks * radix + first[order], kind="stable")]


def aggregate_trigram_counts(
    trigrams: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct trigrams (columns of three word ids) in trie order, and their summed counts."""
    order = _trie_order(trigrams)
    trigrams = trigrams.take(order, axis=1)
    run_offsets = find_run_offsets(*trigrams)
    return trigrams.take(run_offsets[:-1], axis=1), row_sums(counts[order], run_offsets)


@dataclass(frozen=True)
class TrigramModel:
    """Lightweight model metadata serialized with each task. The vocabulary and shards are stored in ``folder``.

    Word ids are assigned by descending count, with 0 reserved for the unknown word. Counts are run-length
    encoded: each word in the run ending at ``last_ids[i]`` occurred ``counts[i]`` times, which takes fewer
    than sqrt(2 N) entries for N tokens. ``heavy_pairs`` holds the keys of heavy-hitter bigrams, which occur
    more than ``shard_tokens`` times, so there are fewer of them than shards. Their trigrams are salted
    across shards, and their bigram terms are computed from this metadata.
    """

    folder: str
    prior: float
    shard_tokens: int
    n_texts: int
    boundary_id: int
    last_ids: np.ndarray
    counts: np.ndarray
    heavy_pairs: np.ndarray
    heavy_counts: np.ndarray

    @property
    def n_tokens(self) -> int:
        """The number of training tokens."""
        return int(np.diff(self.last_ids) @ self.counts[1:])

    @property
    def n_shards(self) -> int:
        """The number of shards, including empty shards, which have no file."""
        return self.n_tokens // self.shard_tokens + 1

    def count(self, word_ids: np.ndarray) -> np.ndarray:
        """Return each word's count in the training data."""
        return self.counts[np.searchsorted(self.last_ids, word_ids)]

    def unigram(self, counts: np.ndarray) -> np.ndarray:
        """Return P(w) for the given counts, with add-0.5 smoothing over the vocabulary and the unknown word."""
        return (counts + 0.5) / (self.n_tokens + 0.5 * (self.last_ids[-1] + 1))

    def strength(
        self, counts: np.ndarray, prev_counts: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the prior strength m from a word's count, or from a bigram's expected count under independence."""
        expected = (
            counts
            if prev_counts is None
            else counts * (prev_counts / max(self.n_tokens, 1))
        )
        return self.prior * np.maximum(expected, 1) ** _DIVERSITY_EXPONENT

    def opening_term(self) -> float:
        """Return the log back-off weight of the two boundary tokens that precede every text."""
        return -np.log10(1 + self.n_texts / self.strength(self.n_texts, self.n_texts))

    def unigram_terms(self, counts: np.ndarray) -> np.ndarray:
        """Return the unigram log-probability terms for the given word counts."""
        return np.log10(self.unigram(counts) / (1 + counts / self.strength(counts)))

    def bigram_steps(
        self, prev_ids: np.ndarray, word_ids: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Return quantized bigram terms. A bigram that ends a text is never a context, so it has no back-off weight."""
        n_prev = self.count(prev_ids)
        n_word = self.count(word_ids)
        gain = 1 + counts / (self.strength(n_prev) * self.unigram(n_word))
        return _quantize(
            np.log10(
                gain
                / (
                    1
                    + (word_ids != self.boundary_id)
                    * counts
                    / self.strength(n_word, n_prev)
                )
            )
        )

    def heavy_count(self, keys: np.ndarray) -> np.ndarray:
        """Return the count for each bigram key, or 0 if it is not a heavy hitter."""
        if not len(self.heavy_pairs):
            return np.zeros_like(keys)
        indices = np.searchsorted(self.heavy_pairs, keys)
        return np.append(self.heavy_counts, 0)[indices] * (
            np.append(self.heavy_pairs, 0)[indices] == keys
        )

    def shards(self, trigrams: np.ndarray) -> np.ndarray:
        """Return each trigram's shard id, salting heavy-hitter keys with the first word."""
        keys = bigram_keys(*trigrams[1:])
        return (keys + trigrams[0] * (self.heavy_count(keys) > 0)) % self.n_shards

    def _levels(
        self, trigrams: np.ndarray, counts: np.ndarray
    ) -> Iterator[list[bytes]]:
        (first, middle, last), counts = aggregate_trigram_counts(trigrams, counts)
        bigram_offsets = find_run_offsets(middle, last)
        middle = middle[bigram_offsets[:-1]]
        last = last[bigram_offsets[:-1]]
        run_lengths = np.diff(bigram_offsets)
        word_offsets = find_run_offsets(last)
        yield encode_level(
            np.array([0, len(word_offsets) - 1]),
            last[word_offsets[:-1]],
            np.full(len(word_offsets) - 1, ZERO_CODE),
        )

        n_heavy = self.heavy_count(bigram_keys(middle, last))
        n_bigram = np.maximum(row_sums(counts, bigram_offsets), n_heavy)
        yield encode_level(
            word_offsets,
            middle,
            self.bigram_steps(middle, last, n_bigram) * (n_heavy == 0) + ZERO_CODE,
        )

        n_middle = self.count(middle)
        strength = self.strength(n_middle)
        bigram_probs = (n_bigram + strength * self.unigram(self.count(last))) / (
            n_middle + strength
        )
        expected = self.strength(
            np.repeat(n_middle, run_lengths), self.count(first)
        ) * np.repeat(bigram_probs, run_lengths)
        yield encode_level(
            bigram_offsets,
            first,
            _quantize(np.log10(1 + counts / expected)) + ZERO_CODE,
        )

    def _locate(self, shard_id: int) -> tuple[fs.FileSystem, str]:
        return fs.FileSystem.from_uri(
            f"{self.folder.replace('s3a://', 's3://')}/shards/{shard_id}.arrow"
        )

    def write_shard(
        self, shard_id: int, trigrams: np.ndarray, counts: np.ndarray
    ) -> None:
        """Build and write a shard file. The write is atomic and idempotent."""
        levels = pa.table(
            {
                "level": pa.array(
                    self._levels(trigrams, counts), pa.list_(pa.large_binary())
                )
            }
        )
        filesystem, path = self._locate(shard_id)
        temp_path = f"{path}.{uuid.uuid4().hex}.draft"
        with filesystem.open_output_stream(temp_path) as stream, pa.ipc.new_file(
            stream, levels.schema
        ) as writer:
            writer.write(levels)
        filesystem.move(temp_path, path)

    def look_up(self, shard_id: int, trigrams: np.ndarray) -> np.ndarray:
        """Return the sum of the quantized terms a shard stores for each trigram and its trailing bigram.

        Shards on a mounted file system are memory-mapped; those in remote storage are downloaded.
        """
        filesystem, path = self._locate(shard_id)
        with (
            pa.memory_map(path)
            if filesystem.type_name == "local"
            else filesystem.open_input_file(path)
        ) as source:
            levels = pa.ipc.open_file(source).read_all()["level"]
        order = _trie_order(trigrams)
        nodes, term_sums = np.zeros((2, len(order)), np.int64)
        for parts, word_ids in zip(levels, trigrams.take(order, axis=1)[::-1]):
            level = TrieLevel([part.as_buffer() for part in parts])
            run_offsets = find_run_offsets(nodes, word_ids)
            nodes = np.repeat(
                level.children(nodes[run_offsets[:-1]], word_ids[run_offsets[:-1]]),
                np.diff(run_offsets),
            )
            term_sums += np.where(nodes >= 0, level.codes[nodes], ZERO_CODE)
        term_sums[order] = term_sums - ZERO_CODE * len(levels)
        return term_sums
