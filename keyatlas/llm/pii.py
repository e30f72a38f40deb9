"""Detect and redact personally identifiable information (PII).

Regex patterns match plain e-mail and IP addresses, card numbers and international phone numbers. A conditional random
field (CRF) over word shapes and their context adds what patterns cannot express: names, secrets, national phone
numbers, spelled-out addresses, and adjacent values with no clear boundary.
"""

import re
from collections import defaultdict
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyatlas.llm.arrays import bounds_of, factorize, find_sorted, row_counts
from keyatlas.llm.batches import bounded_sample, sanitize_text, with_computed
from keyatlas.llm.crf import OUTSIDE, LinearChainCRF
from keyatlas.llm.pii_patterns import (
    PATTERNS,
    has_byte_sized_parts,
    passes_luhn,
    pattern_spans,
)
from keyatlas.llm.texts import ByteRanges, TextBatch, between, is_continuation
from keyatlas.llm.word_shapes import FEATURE_TEMPLATES, token_attributes, tokenize

# Attribute values seen fewer times than this in the training data share a single "unknown" feature.
_MIN_EXAMPLES = 12
_MAX_NAME_WORDS = 5
# Word shape alone is not enough for these kinds, so predicted values must also pass validation.
_VALIDATORS = {
    "email": re.compile(r"@|\bat\b").search,
    "ip": lambda address: ":" in address or has_byte_sized_parts(address),
    "card": passes_luhn,
    "name": lambda name: len(name.split()) <= _MAX_NAME_WORDS,
}


class Span(NamedTuple):
    """A PII span from code point ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int
    by_pattern: bool


@dataclass(frozen=True)
class PiiTagger:
    """CRF tagger with BIO labels: kind k in ``kinds`` uses 2k + 1 for a span's first token and 2k + 2 for the rest."""

    kinds: list[str]
    known_values: dict[str, np.ndarray]
    field: LinearChainCRF

    @classmethod
    def fit(cls, texts: pa.Array, spans: list[list[dict]]) -> Self:
        batch = TextBatch.of(texts)
        tokens = tokenize(batch)
        attributes = token_attributes(batch, tokens)
        value_counts = {
            name: np.unique(hashes, return_counts=True)
            for name, hashes in attributes.items()
        }
        vocabularies = {
            name: hashes[counts >= _MIN_EXAMPLES]
            for name, (hashes, counts) in value_counts.items()
        }
        kinds = [
            *PATTERNS,
            *sorted({span["kind"] for row in spans for span in row} - set(PATTERNS)),
        ]

        labels = np.full(len(tokens.starts), OUTSIDE)
        starts, ends = _to_code_point_ranges(batch, tokens.starts, tokens.ends)
        for first, last, row in zip(
            tokens.bounds[:-1], tokens.bounds[1:], spans, strict=True
        ):
            for span in row:
                span_tokens = first + np.flatnonzero(
                    (starts[first:last] < span["end"])
                    & (ends[first:last] > span["start"])
                )
                labels[span_tokens] = 2 * kinds.index(span["kind"]) + 2
                labels[span_tokens[:1]] -= 1
        features, n_features = _features(vocabularies, attributes, tokens)
        return cls(
            kinds,
            vocabularies,
            LinearChainCRF.fit(
                features, tokens.bounds, labels, (n_features, 2 * len(kinds) + 1)
            ),
        )

    def tag(self, batch: TextBatch) -> dict[int, list[Span]]:
        """Return the spans predicted by the CRF, keyed by text index."""
        tokens = tokenize(batch)
        labels = self.field.decode(
            _features(self.known_values, token_attributes(batch, tokens), tokens)[0],
            tokens.bounds,
        )
        tagged = np.flatnonzero(labels)
        kinds, is_inside = np.divmod(labels[tagged] - 1, 2)
        text_indices = np.searchsorted(tokens.bounds, tagged, side="right") - 1
        continues_span = np.zeros(len(tagged) + 1, bool)
        continues_span[1:-1] = (
            (np.diff(tagged) == 1)
            & (np.diff(kinds) == 0)
            & (np.diff(text_indices) == 0)
            & (is_inside[1:] == 1)
        )
        first = np.flatnonzero(~continues_span[:-1])
        last = np.flatnonzero(~continues_span[1:])
        starts, ends = _to_code_point_ranges(
            batch, tokens.starts[tagged[first]], tokens.ends[tagged[last]]
        )

        spans_by_text = defaultdict(list)
        for text_index, kind, start, end in np.column_stack(
            [text_indices[first], kinds[first], starts, ends]
        ).tolist():
            spans_by_text[text_index].append(Span(self.kinds[kind], start, end, False))
        return spans_by_text

    def find(self, texts: pa.Array) -> dict[str, list]:
        """Return each text's PII spans and its redacted form, which is None if there are no spans."""
        batch = TextBatch.of(texts)
        crf_spans = self.tag(batch)
        may_match = row_counts(
            between(batch.data, "0", "9") | (batch.data == ord("@")), batch.bounds
        )
        all_spans = [[] for _ in range(len(texts))]
        redacted = [None] * len(texts)
        for row in {*crf_spans, *np.flatnonzero(may_match).tolist()}:
            text = texts[row].as_py()
            if spans := _merge_spans(
                text,
                [Span(*match, True) for match in pattern_spans(text)],
                crf_spans[row],
            ):
                all_spans[row] = sorted(
                    spans, key=lambda span: (self.kinds.index(span.kind), span)
                )
                redacted[row] = _redact(text, spans)
        return {"pii_spans": all_spans, "redacted": redacted}


def _to_code_point_ranges(
    batch: TextBatch, starts: np.ndarray, ends: np.ndarray
) -> list[np.ndarray]:
    """Convert byte ranges in the batch to code point ranges relative to each text."""
    continuations = np.flatnonzero(is_continuation(batch.data))
    text_starts = batch.bounds[np.searchsorted(batch.bounds, starts, side="right") - 1]
    text_starts, starts, ends = (
        offsets - np.searchsorted(continuations, offsets)
        for offsets in (text_starts, starts, ends)
    )
    return [starts - text_starts, ends - text_starts]


def _features(
    vocabularies: dict[str, np.ndarray],
    attributes: dict[str, np.ndarray],
    tokens: ByteRanges,
) -> tuple[np.ndarray, int]:
    """Return a feature id per token and template, and the total number of features.

    Each template reserves two extra ids, for unknown values and for padding at text boundaries.
    """
    value_ids = {}
    for name, hashes in attributes.items():
        unique_hashes, inverse = factorize(hashes)
        value_ids[name] = find_sorted(vocabularies[name], unique_hashes).take(inverse)
    template_offsets = bounds_of(
        [len(vocabularies[name]) + 2 for name, _ in FEATURE_TEMPLATES]
    )
    features = np.empty((len(FEATURE_TEMPLATES), len(tokens.starts)), np.intp)
    for row, offset, (name, distance) in zip(
        features, template_offsets, FEATURE_TEMPLATES, strict=False
    ):
        row[:] = np.roll(value_ids[name], -distance) + offset
        pad_indices = (
            tokens.bounds[:, None] + np.arange(min(-distance, 0), max(-distance, 0))
        ).ravel()
        row[pad_indices[(pad_indices >= 0) & (pad_indices < len(row))]] = (
            offset + len(vocabularies[name]) + 1
        )
    return features.T, template_offsets[-1]


def _merge_spans(
    text: str, regex_spans: list[Span], crf_spans: list[Span]
) -> list[Span]:
    """Return the regex spans plus any CRF spans that cover additional text and pass validation."""
    covered = np.zeros(len(text), bool)
    for span in regex_spans:
        covered[span.start : span.end] = True
    candidates = (
        span for span in crf_spans if not covered[span.start : span.end].all()
    )
    return regex_spans + [
        span
        for span in candidates
        if _VALIDATORS.get(span.kind, bool)(text[span.start : span.end])
    ]


def _redact(text: str, spans: list[Span]) -> str:
    parts, position = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= position:
            parts += [text[position : span.start], f"[{span.kind.upper()}]"]
        position = max(position, span.end)
    return "".join([*parts, text[position:]])


def train_pii_tagger(examples: DataFrame, max_rows: int = 20_000) -> PiiTagger:
    """Train a tagger on labelled sentences: ``text`` and ``spans`` (``kind``, ``start`` and ``end`` in code points).

    At most ``max_rows`` rows are sampled by hash. Null texts and span lists are treated as empty, and spans with a
    null field are ignored. With no examples, the tagger returns only regex matches.
    """
    valid_spans = F.filter(
        "spans", lambda span: span.kind.isNotNull() & (span.start < span.end)
    )
    sample = bounded_sample(
        examples.select(
            sanitize_text("text").alias("text"), valid_spans.alias("spans")
        ),
        max_rows,
    )
    return PiiTagger.fit(
        sample["text"].combine_chunks(),
        [row or [] for row in sample["spans"].to_pylist()],
    )


def find_pii(
    documents: DataFrame, tagger: PiiTagger, text_column: str = "text"
) -> DataFrame:
    """Add ``pii_spans`` and ``redacted`` columns, replacing any existing columns with those names.

    Each span has ``kind``, ``start``, ``end`` (code points, end exclusive) and ``by_pattern``. Spans are sorted by kind
    (email, ip, card, phone, then learned kinds by name) and start. Redaction substitutes a placeholder such as
    ``[EMAIL]``. Overlapping spans share one placeholder, using the kind of the earliest span (the longest on ties).

    Null or empty texts have no spans and are left unchanged. All rows are kept, and each text is scanned in full.
    """
    schema = "pii_spans array<struct<kind string, start int, end int, by_pattern boolean>>, redacted string"
    annotated = with_computed(
        documents, sanitize_text(text_column), tagger.find, schema
    )
    return annotated.withColumn("redacted", F.coalesce("redacted", text_column))
