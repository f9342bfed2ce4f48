"""Classify text as toxic or benign by which of two zstandard dictionaries compresses it better.

Toxic text is mostly benign words, so a dictionary of its most frequent strings would differ from
the benign one mainly by chance. Each dictionary is therefore trained discriminatively: it contains
word prefixes that cover its own class and are rare in the other. Each text is split into windows,
and the features count those on which the toxic dictionary saves at least one, two, three or four bytes.
A logistic regression fitted on out-of-fold features converts them to a calibrated probability.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.arrays import (
    sizes_to_offsets,
    row_sums,
    ragged_indices,
    window_hashes,
)
from riskloom.llm.tasks import apply_text_udf, iter_text_chunks, join_labels
from riskloom.llm.texts import NORMALIZE_WORDS, Texts

# Including its overlap, a window stays under 64 bytes, below which zstandard does not entropy-code literals.
# Every byte that a dictionary matches then counts as a whole byte saved.
WINDOW_STEP = 48

_SHORTEST, _LONGEST = 5, 14
_WINDOW_SIZE = WINDOW_STEP + _LONGEST - 1
_THRESHOLDS = (1, 2, 3, 4)
_N_WEIGHTS = 1 + 2 * len(_THRESHOLDS)
_N_FOLDS = 4
_EVIDENCE_PER_LOG_COUNT = 2.5
_TARGET_COVERAGE = 3
# Dictionary size limit: this many maximum-length segments fill the compressor's window.
_MAX_SEGMENTS = 1024
_DEFAULT_LOG_ODDS = -2.0
# Appended to both dictionaries and prepended to every window, so that no window is stored uncompressed.
_PRIMER = bytes(range(1, 32))


@dataclass(frozen=True)
class ToxicityModel:
    """The benign (``ordinary``) and toxic dictionaries, and a calibrated weight per ``_build_design_matrix`` column."""

    ordinary: bytes
    toxic: bytes
    weights: np.ndarray


def _normalize_texts(texts: Texts) -> Texts:
    """Lowercase each text, replace punctuation with spaces and pad both ends with a space."""
    return Texts.of(
        pa.array(
            [b" %b " % text.translate(NORMALIZE_WORDS) for text in texts], pa.binary()
        )
    )


def _make_compressor(content: bytes) -> Callable[[bytes], bytes]:
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY,
        min_match=_SHORTEST,
        search_log=8,
        hash_log=15,
        chain_log=15,
        window_log=14,
    )
    # The match finder's hash tables are sized from the dictionary, so pad it to avoid collisions.
    dictionary = zstandard.ZstdCompressionDict(
        content.rjust(2**14, b"\0"), zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=params
    ).compress


def _compression_savings(
    benign_dict: bytes, toxic_dict: bytes, normalized: Texts
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes the toxic dictionary saves over the benign one per window, and each text's window bounds."""
    counts = -(-normalized.sizes // WINDOW_STEP)
    rows, window_idx = ragged_indices(counts)
    starts = normalized.bounds[rows] + window_idx * WINDOW_STEP
    ends = np.minimum(starts + _WINDOW_SIZE, normalized.bounds[rows + 1] - 1)
    # zstandard does not search for matches in the last eight bytes, so pad each text's last window.
    windows = [
        _PRIMER + (window + bytes(8))[:_WINDOW_SIZE]
        for window in normalized.slices(starts, ends)
    ]
    lengths = [
        np.fromiter(map(len, map(_make_compressor(content), windows)), np.int64)
        for content in (benign_dict, toxic_dict)
    ]
    return lengths[0] - lengths[1], sizes_to_offsets(counts)


def _build_design_matrix(savings: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Build per-text features: an intercept, plus the rescaled count and fraction of windows meeting each threshold."""
    counts = np.column_stack(
        [row_sums(savings >= threshold, bounds) for threshold in _THRESHOLDS]
    )
    return np.column_stack(
        [
            np.ones(len(counts)),
            np.log1p(counts),
            2 * np.sqrt(counts / np.diff(bounds)[:, None]),
        ]
    )


def _predict_proba(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-_DEFAULT_LOG_ODDS - features @ weights))


def _calibrate(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit a logistic regression with a small L2 penalty and return its weights."""
    weights = np.zeros(features.shape[1])
    ridge = 0.5 * np.eye(features.shape[1])
    for _ in range(60):
        probabilities = _predict_proba(features, weights)
        hessian = features.T * (probabilities * (1 - probabilities)) @ features + ridge
        weights += 0.5 * np.linalg.solve(
            hessian, features.T @ (labels - probabilities) - ridge @ weights
        )
    return weights


def _distinct_segments(normalized: Texts) -> tuple[np.ndarray, ...]:
    """Return the hash, text index, start and end of each text's distinct word prefixes, including boundary spaces."""
    words = normalized.words()
    word_idx, extra_bytes = ragged_indices(
        np.clip(words.ends - words.starts + 2, _SHORTEST - 1, _LONGEST) - _SHORTEST + 1
    )
    rows = ragged_indices(words.counts)[0][word_idx]
    starts = words.starts[word_idx] - 1
    sizes = _SHORTEST + extra_bytes
    hashes = normalized.hashes(starts, starts + sizes)
    _, unique_idx = np.unique(hashes ^ rows.view(np.uint64), return_index=True)
    return (
        hashes[unique_idx],
        rows[unique_idx],
        starts[unique_idx],
        (starts + sizes)[unique_idx],
    )


def _find_duplicate_hashes(hashes: np.ndarray) -> np.ndarray:
    """Return the hashes that occur more than once, in ascending order. Sorts the input in place."""
    hashes.sort()
    is_duplicate = hashes[1:] == hashes[:-1]
    return hashes[1:][is_duplicate & np.diff(is_duplicate, prepend=False)]


class _SegmentIndex:
    """An index of the word prefixes (``values``) found in multiple examples, and of the examples containing each."""

    def __init__(self, chunks: list[Texts]):
        shared_hashes = _find_duplicate_hashes(
            np.concatenate([_distinct_segments(chunk)[0] for chunk in chunks])
        )
        self.values = [b""] * len(shared_hashes)
        self._entries = []
        is_unset = np.ones(len(shared_hashes), bool)
        for row_offset, chunk in zip(sizes_to_offsets(list(map(len, chunks))), chunks):
            hashes, rows, starts, ends = _distinct_segments(chunk)
            segment_ids = np.searchsorted(shared_hashes, hashes)
            matched_idx = np.flatnonzero(
                np.searchsorted(shared_hashes, hashes, "right") > segment_ids
            )
            self._entries.append(
                np.array(
                    [row_offset + rows[matched_idx], segment_ids[matched_idx]], np.int32
                )
            )
            new_idx = matched_idx[is_unset[segment_ids[matched_idx]]]
            is_unset[segment_ids[new_idx]] = False
            for segment_id, segment in zip(
                segment_ids[new_idx].tolist(),
                chunk.slices(starts[new_idx], ends[new_idx]),
            ):
                self.values[segment_id] = segment

    def counts(self, mask: np.ndarray) -> np.ndarray:
        """Return each segment's document frequency among the examples selected by ``mask``."""
        return sum(
            np.bincount(segment_ids[mask[rows]], minlength=len(self.values))
            for rows, segment_ids in self._entries
        )

    def cover(self, is_target: np.ndarray, is_other: np.ndarray) -> list[bytes]:
        """Greedily select the segments that best separate the target class from the other, none containing another.

        A frequent segment needs more evidence, since selecting it wrongly would affect more windows. A segment
        is skipped if all its examples are already well covered. Ties go to the longest, which saves the most bytes.
        """
        n_target = self.counts(is_target)
        n_other = self.counts(is_other)
        precision = n_target / (n_target + n_other + 0.5)
        base_rate = (is_target.sum() + 1) / (is_target.sum() + is_other.sum() + 2)
        evidence = (
            -np.log(base_rate)
            * n_target
            * ((precision - base_rate) / (1 - base_rate)).clip(0) ** 2
        )
        is_predictive = evidence > _EVIDENCE_PER_LOG_COUNT * np.log(n_target + 2)
        example_ids, segment_ids = np.hstack(
            [
                part[:, is_target[part[0]] & is_predictive[part[1]]]
                for part in self._entries
            ]
        )
        coverage, selected = np.zeros(len(is_target)), []
        for segment_id in sorted(
            np.flatnonzero(is_predictive),
            key=lambda i: (-evidence[i], -len(self.values[i])),
        ):
            segment, examples = (
                self.values[segment_id],
                example_ids[segment_ids == segment_id],
            )
            needs_coverage = coverage[examples].min() < _TARGET_COVERAGE
            if needs_coverage and not any(
                segment in other or other in segment for other in selected
            ):
                selected.append(segment)
                coverage[examples] += 1
        return selected[:_MAX_SEGMENTS]


def _find_benign_substrings(segment: bytes, benign_text: bytes) -> Iterator[bytes]:
    """Yield the maximal proper substrings of a segment that are long enough to match and occur in benign text."""
    last_end = 0
    for start in range(len(segment) - _SHORTEST + 1):
        end = initial_end = max(last_end, start + _SHORTEST - 1)
        while (
            end < len(segment) - (start == 0)
            and segment[start : end + 1] in benign_text
        ):
            end += 1
        if end > initial_end:
            yield segment[start : (last_end := end)]


def _distinct_words(texts: Texts) -> bytes:
    """Return the distinct normalized words, separated and surrounded by spaces."""
    words = (
        pc.split_pattern(pa.array([texts.raw.translate(NORMALIZE_WORDS)]), " ")
        .flatten()
        .unique()
    )
    return b" %b " % b" ".join(words.to_pylist())


def _build_dictionaries(
    index: _SegmentIndex, texts: pa.Array, is_benign: np.ndarray, is_toxic: np.ndarray
) -> list[bytes]:
    """Build the benign and toxic dictionaries from the examples selected by the two masks.

    Both include the substrings of toxic segments that also occur in benign text, so that matching
    only such a substring gives neither dictionary an advantage.
    """
    benign_segments = index.cover(is_benign, is_toxic)
    toxic_segments = index.cover(is_toxic, is_benign)
    benign_text = _distinct_words(Texts.of(texts.filter(is_benign)))
    shared = sorted(
        {
            part
            for segment in toxic_segments
            for part in _find_benign_substrings(segment, benign_text)
        }
    )
    return [
        b"\0".join([*segments, *shared, _PRIMER])
        for segments in (benign_segments, toxic_segments)
    ]


def _fit(examples: pa.Table) -> ToxicityModel:
    is_toxic = examples["toxic"].to_numpy()
    folds = np.arange(len(examples)) % _N_FOLDS
    if is_toxic.all() or not is_toxic.any():
        return ToxicityModel(_PRIMER, _PRIMER, np.zeros(_N_WEIGHTS))
    index = _SegmentIndex(
        [
            _normalize_texts(texts)
            for _, texts in iter_text_chunks(examples.to_batches())
        ]
    )
    features = np.zeros((len(examples), _N_WEIGHTS))
    for held_out in (folds == fold for fold in range(_N_FOLDS)):
        normalized = _normalize_texts(Texts.of(examples["text"].filter(held_out)))
        savings = _compression_savings(
            *_build_dictionaries(
                index, examples["text"], ~is_toxic & ~held_out, is_toxic & ~held_out
            ),
            normalized,
        )
        features[held_out] = _build_design_matrix(*savings)
    return ToxicityModel(
        *_build_dictionaries(index, examples["text"], ~is_toxic, is_toxic),
        _calibrate(features, is_toxic),
    )


def _compute_minhash(texts: Texts) -> pa.Array:
    """Compute one MinHash per text. Near-duplicates usually get the same value."""
    words, hashes = texts.lower().hashed_words()
    rows, starts = words.windows(5)
    minhashes = row_sums(hashes, words.bounds)
    np.minimum.at(minhashes, rows, window_hashes(hashes, starts, 5))
    return pa.array(minhashes.view(np.int64))


def train(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 6000,
    max_example_bytes: int = 2**14,
) -> ToxicityModel:
    """Train on a deterministic sample of the labelled documents (``doc_id``, ``toxic`` as 0 or 1).

    The sample has at most ``max_examples`` texts. It excludes those above ``max_example_bytes`` and most
    near-duplicates, which would make irrelevant words look predictive. Null labels are ignored, and conflicting
    labels resolve to toxic. Without examples of both classes, the model gives every text the same low score.
    """
    resolved_labels = (
        labels.filter("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg((F.max("toxic") == 1).alias("toxic"))
    )
    sampled_labels = resolved_labels.orderBy(F.xxhash64("doc_id")).limit(max_examples)
    examples = join_labels(documents, sampled_labels).filter(
        F.octet_length("text") <= max_example_bytes
    )
    examples = examples.withColumn(
        "family", apply_text_udf(lambda: _compute_minhash, "long")
    )
    examples = examples.groupBy("family", "toxic").agg(F.min("text").alias("text"))
    return _fit(
        examples.toArrow().sort_by([("toxic", "ascending"), ("family", "ascending")])
    )


def _score(model: ToxicityModel, texts: Texts) -> pa.Array:
    savings = _compression_savings(model.ordinary, model.toxic, _normalize_texts(texts))
    return pa.array(_predict_proba(_build_design_matrix(*savings), model.weights))


def toxicity_score(model: ToxicityModel) -> Column:
    """Return the probability that the whole ``text`` is toxic. Null and empty texts count as one benign window."""
    return apply_text_udf(lambda: partial(_score, model), "double")


def classify(
    documents: DataFrame, model: ToxicityModel, cutoff: float = 0.3
) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` (1 if ``score >= cutoff``, else 0) for every row."""
    scored = documents.select("doc_id", toxicity_score(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= cutoff).cast("int"))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, cutoff: float = 0.3
) -> DataFrame:
    """Return the rows that ``classify`` predicts as benign, with all their columns."""
    return documents.filter(toxicity_score(model) < cutoff)
