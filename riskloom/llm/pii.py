"""Detect PII with format rules plus a conditional random field (CRF) over word shapes.

A token is an alphanumeric run or any other single non-whitespace character. Each line is tagged as one
sequence with BIO labels. The CRF uses the surrounding word shapes and a few cue words as features,
never the token's own value, so it only needs a small training set.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm import crf
from riskloom.llm.arrays import find_run_offsets, to_struct_array, ragged_indices
from riskloom.llm.pii_rules import KINDS, Span, formatted_spans, is_card, secret_spans
from riskloom.llm.tasks import CHUNK_BYTES, apply_text_udf, join_labels
from riskloom.llm.texts import Spans, Texts, byte_table
from riskloom.operators.frames import union
from riskloom.sources.scratch import stored

_LOWER, _UPPER, _DIGIT, _MARK = 1, 2, 4, 8
_LENGTH_BIN_EDGES = (2, 3, 4, 5, 9, 13, 20, 32)
# Relative token positions for the shape, shape bigram and cue word features, respectively.
_CONTEXT_OFFSETS = (range(-4, 5), range(-1, 3), range(-3, 0))
_SPANS_TYPE = "array<struct<kind: string, start: long, end: long>>"
_ARROW_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


def _character_class(byte: bytes) -> int:
    if byte.isalnum():
        return _DIGIT if byte.isdigit() else _UPPER if byte.isupper() else _LOWER
    return 0 if byte.isspace() else _MARK if byte.isascii() else _LOWER


_CHARACTER_CLASSES = byte_table(_character_class)


@dataclass(frozen=True)
class Tagger:
    """A trained CRF with BIO labels: 0 is O, and 2k + 1 and 2k + 2 are B and I for ``kinds[k]``."""

    kinds: tuple[str, ...]
    vocabularies: tuple[np.ndarray, ...]
    weights: np.ndarray
    transitions: np.ndarray


class _Tokens:
    """Token spans, line offsets and per-token feature values for a batch of texts."""

    def __init__(self, texts: Texts):
        classes = texts.classify(_CHARACTER_CLASSES)
        in_word = (classes > 0) & (classes < _MARK)
        is_punct = classes == _MARK
        starts = np.flatnonzero(is_punct | in_word & ~np.roll(in_word, 1))
        ends = np.flatnonzero(is_punct | in_word & ~np.roll(in_word, -1)) + 1
        self.spans: Spans = texts.spans(starts, ends)
        self.lines = np.append(
            np.searchsorted(starts, texts.lines().starts), len(starts)
        )

        class_bits = np.bitwise_or.reduceat(classes, starts).astype(np.int64)
        length_bins = np.searchsorted(_LENGTH_BIN_EDGES, ends - starts, "right") * (
            class_bits >= _DIGIT
        )
        # Card-length numbers that pass the Luhn check get a dedicated shape.
        candidates = np.flatnonzero((class_bits == _DIGIT) & (ends - starts >= 13))
        is_valid_card = [
            is_card(digits.decode())
            for digits in texts.slices(starts[candidates], ends[candidates])
        ]
        length_bins[candidates[is_valid_card]] = len(_LENGTH_BIN_EDGES) + 1
        shapes = (
            np.where(class_bits == _MARK, texts.data[starts], length_bins) << 5
            | class_bits << 1
            | (classes[starts - 1] > 0)
        )
        prev_shapes = np.where(
            ragged_indices(np.diff(self.lines))[1] > 0, np.roll(shapes, 1), 0
        )
        self.values = (
            shapes,
            prev_shapes << 16 | shapes,
            texts.lower().hashes(starts, ends).view(np.int64),
        )

    def features(self, vocabularies: tuple[np.ndarray, ...]) -> Iterator[np.ndarray]:
        """Yield per-token feature IDs for each feature type and offset. Unknown values share the padding ID."""
        padding = max(abs(offset) for offsets in _CONTEXT_OFFSETS for offset in offsets)
        base_id = 0
        positions = np.arange(len(self.spans)) + padding * (
            ragged_indices(np.diff(self.lines))[0] + 1
        )
        for values, vocabulary, offsets in zip(
            self.values, vocabularies, _CONTEXT_OFFSETS
        ):
            padded = np.zeros(len(positions) + padding * len(self.lines), np.int64)
            padded[positions] = (
                pc.index_in(values, pa.array(vocabulary)).fill_null(-1).to_numpy() + 1
            )
            for offset in offsets:
                yield padded[positions + offset] + base_id
                base_id += len(vocabulary) + 1


def _encode_bio_labels(
    texts: Texts, tokens: Spans, annotations: list, kinds: list[str]
) -> np.ndarray:
    labels, (starts, ends) = np.zeros(len(tokens), np.int64), texts.code_points(tokens)
    for start, stop, spans in zip(tokens.bounds, tokens.bounds[1:], annotations):
        for span in spans:
            span_tokens = start + np.flatnonzero(
                (starts[start:stop] < span["end"]) & (ends[start:stop] > span["start"])
            )
            labels[span_tokens] = (
                2 * kinds.index(span["kind"]) + 1 + (span_tokens > span_tokens[:1])
            )
    return labels


def train(
    labeled_df: DataFrame, max_examples: int = 4000, max_example_bytes: int = 2000
) -> Tagger:
    """Train a tagger on ``text`` annotated with ``spans`` (``kind``, plus ``start`` and ``end`` in code points).

    Uses at most ``max_examples`` rows, skipping texts longer than ``max_example_bytes``. Null texts and
    spans with null fields are ignored. If the input has no spans, the tagger predicts none.
    """
    valid_spans_expr = "filter(coalesce(spans, array()), span -> span.kind IS NOT NULL AND span.start < span.end) AS spans"
    eligible_df = labeled_df.filter(
        F.octet_length("text") <= max_example_bytes
    ).selectExpr("text", valid_spans_expr)
    examples = (
        eligible_df.orderBy(F.xxhash64("text", "spans")).limit(max_examples).toArrow()
    )
    texts = Texts.of(examples["text"])
    annotations = examples["spans"].to_pylist()
    kinds = sorted({span["kind"] for spans in annotations for span in spans})
    tokens = _Tokens(texts)
    labels = _encode_bio_labels(texts, tokens.spans, annotations, kinds)
    line_starts = tokens.lines[:-1][np.diff(tokens.lines) > 0]
    labels[line_starts] -= (labels[line_starts] > 0) & (labels[line_starts] % 2 == 0)

    # A cue word appears shortly before a span at least 3 times, and in at least half of its occurrences.
    words, inverse = np.unique(tokens.values[2], return_inverse=True)
    precedes_span = np.logical_or.reduce(
        [np.roll(labels % 2, offset) for offset in _CONTEXT_OFFSETS[2]]
    ) & (labels == 0)
    cue_words = words[
        np.bincount(inverse, precedes_span) >= np.maximum(np.bincount(inverse) / 2, 3)
    ]
    vocabularies = (np.unique(tokens.values[0]), np.unique(tokens.values[1]), cue_words)

    prev_label, next_label = np.ogrid[: 2 * len(kinds) + 2, : 2 * len(kinds) + 1]
    allowed_transitions = (
        (next_label == 0)
        | (next_label % 2 == 1)
        | (prev_label == next_label)
        | (prev_label == next_label - 1)
    )
    n_features = sum(
        len(offsets) * (len(vocabulary) + 1)
        for offsets, vocabulary in zip(_CONTEXT_OFFSETS, vocabularies)
    )
    features = np.stack(list(tokens.features(vocabularies)))
    return Tagger(
        tuple(kinds),
        vocabularies,
        *crf.fit(features, labels, tokens.lines, n_features, allowed_transitions),
    )


def _decode_texts(texts: Texts) -> Iterator[str]:
    return (text.decode(errors="replace") for text in texts)


def _find_rule_spans(lines: Texts) -> pa.Array:
    return pa.array(
        [formatted_spans(line) + secret_spans(line) for line in _decode_texts(lines)],
        _ARROW_SPANS_TYPE,
    )


def label_by_rules(
    documents: DataFrame,
    max_documents: int = 10_000,
    max_per_stratum: int = 150,
    max_line_chars: int = 600,
) -> DataFrame:
    """Build a small rule-labeled dataset for ``train`` when no manual annotations are available.

    Samples up to ``max_documents`` documents and keeps lines of at most ``max_line_chars`` characters.
    Returns up to ``max_per_stratum`` lines from each stratum: one per PII kind, one for secrets, and
    two for negative examples (with and without digits).
    """
    sampled_ids = (
        documents.select("doc_id")
        .distinct()
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_documents)
    )
    lines = join_labels(documents, sampled_ids).select(
        F.explode(F.split("text", "\n")).alias("text")
    )
    lines = lines.filter(F.length("text").between(1, max_line_chars)).distinct()
    lines = stored(
        lines.withColumn(
            "spans", apply_text_udf(lambda: _find_rule_spans, _SPANS_TYPE)
        ),
        "labelled-lines",
    )
    stratum = F.expr(
        "coalesce(get(spans, 0).kind, IF(text RLIKE '[0-9]', 'digits', 'plain'))"
    )
    strata = (
        lines.filter(stratum == name) for name in (*KINDS, "secret", "digits", "plain")
    )
    return union(
        stratum_df.orderBy(F.xxhash64("text")).limit(max_per_stratum)
        for stratum_df in strata
    )


def _predict_spans(tagger: Tagger, texts: Texts) -> Iterator[tuple[int, Span]]:
    """Run Viterbi decoding and return the predictions as (text index, span) pairs."""
    tokens = _Tokens(texts)
    emissions = np.zeros((len(tokens.spans), tagger.weights.shape[1]), np.float32)
    for features in tokens.features(tagger.vocabularies):
        emissions += tagger.weights.take(features, axis=0)
    labels = crf.viterbi(emissions, tagger.transitions, tokens.lines)
    first_tokens = np.flatnonzero(labels % 2)
    span_tokens = np.flatnonzero(labels)
    last_tokens = span_tokens[
        find_run_offsets(np.searchsorted(first_tokens, span_tokens, "right"))[1:] - 1
    ]
    spans = texts.spans(
        tokens.spans.starts[first_tokens], tokens.spans.ends[last_tokens]
    )
    kinds = [tagger.kinds[label // 2] for label in labels[first_tokens]]
    offsets = texts.code_points(spans)
    return zip(
        ragged_indices(spans.counts)[0].tolist(),
        zip(kinds, *(part.tolist() for part in offsets)),
    )


def _find_pii_spans(tagger: Tagger, texts: Texts) -> pa.Array:
    rule_spans = list(map(formatted_spans, _decode_texts(texts)))
    rule_mask = np.zeros(len(texts.raw), bool)
    crf_spans = [[] for _ in rule_spans]
    for offset, spans in zip(texts.bounds, rule_spans):
        for _, start, end in spans:
            rule_mask[offset + start : offset + end] = True
    for row, (kind, start, end) in _predict_spans(tagger, texts):
        if not rule_mask[texts.bounds[row] :][start:end].any():
            crf_spans[row].append((kind, start, end))
    kind_order = (*KINDS, *tagger.kinds)
    spans = [
        sorted(a + b, key=lambda span: (kind_order.index(span[0]), span[1]))
        for a, b in zip(rule_spans, crf_spans)
    ]
    return to_struct_array(
        formatted=pa.array(rule_spans, _ARROW_SPANS_TYPE),
        spans=pa.array(spans, _ARROW_SPANS_TYPE),
    )


def find_personal_data(documents: DataFrame, tagger: Tagger) -> DataFrame:
    """Detect PII in each row, returning ``doc_id``, ``text``, ``formatted`` (rule matches) and ``spans``.

    ``spans`` holds the rule matches plus any tagger predictions that do not overlap them, sorted by kind
    (email, ip, card, phone, then others) and start. Offsets are in code points and end-exclusive.
    Null texts have no spans.
    """
    detections = apply_text_udf(
        lambda: partial(_find_pii_spans, tagger),
        f"formatted {_SPANS_TYPE}, spans {_SPANS_TYPE}",
        2 * CHUNK_BYTES,
    )
    return documents.select("doc_id", "text", detections.alias("found")).select(
        "doc_id", "text", "found.*"
    )


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span with a placeholder such as ``[EMAIL]``. Where spans overlap, their union is redacted."""

    def redact_span(acc: Column, span: Column) -> Column:
        gap = F.substring(text, acc.end + 1, span.start - acc.end)
        redacted = F.concat(acc.shown, gap, F.lit("["), F.upper(span.kind), F.lit("]"))
        return F.struct(
            redacted.alias("shown"), F.greatest(acc.end, span.end).alias("end")
        )

    sorted_spans = F.array_sort(
        spans, lambda left, right: F.sign(left.start - right.start).cast("int")
    )
    initial = F.struct(F.lit("").alias("shown"), F.lit(0).cast("long").alias("end"))
    return F.aggregate(
        sorted_spans,
        initial,
        redact_span,
        lambda acc: F.concat(acc.shown, F.substr(text, acc.end + 1)),
    )
