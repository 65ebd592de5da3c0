"""Detect and mask spans of personal data (PII) in documents."""

import bisect
import functools
import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelab.llm.arrays import map_texts
from quotelab.llm.pii.patterns import (
    Span,
    extract_digits,
    passes_luhn,
    find_pattern_spans,
)
from quotelab.llm.pii.tagger import TAGGED_KINDS, Tagger

CHUNK_BYTES = 2**19

DETECTED_SPANS_SCHEMA = (
    "array<struct<kind string, start int, end int, by_pattern boolean>>"
)
DETECTED_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "by_pattern": pa.bool_(),
        }
    )
)

# Valid digit counts per PII kind, and the accepted forms of the at sign that an email address must contain.
DIGIT_COUNT_RANGES = {"ip": range(4, 13), "card": range(13, 20), "phone": range(9, 16)}
AT_SIGNS = ("@", "[at]", "(at)")

MIN_SECRET_LENGTH = 8
SECRET_SUFFIX_PATTERN = re.compile(r"(?:\.?[A-Za-z0-9_+/-])*+=*")


def _is_whole_value(text: str, span: Span) -> bool:
    """Return whether a tagged span is a plausible value of its kind and not part of a longer word or number."""
    if (
        text[span.start - 1 : span.start].isalnum()
        or text[span.end : span.end + 1].isalnum()
    ):
        return False
    value = text[span.start : span.end].lower()
    if span.kind == "email":
        return any(sign in value[1:-3] for sign in AT_SIGNS)
    digits = extract_digits(value)
    if span.kind == "secret":
        return (
            len(value) >= MIN_SECRET_LENGTH
            and 0 < len(digits) < len(value)
            and len(value.split()) == 1
        )
    if len(digits) not in DIGIT_COUNT_RANGES[span.kind]:
        return False
    return (
        passes_luhn(digits)
        if span.kind == "card"
        else span.kind == "phone" or value.count(".") == 3
    )


def _extend_secret_spans(text: str, tagger_spans: list[Span]) -> Iterator[Span]:
    """Extend each secret span to the end of its word, skipping spans that start inside an earlier one.

    Secrets are recognised by their prefix and may be much longer than the tagger's window.
    """
    last_end = 0
    for span in tagger_spans:
        if span.start >= last_end:
            last_end = (
                SECRET_SUFFIX_PATTERN.match(text, span.end).end()
                if span.kind == "secret"
                else span.end
            )
            yield span._replace(end=last_end)


def _merge_spans(spans: list[Span]) -> list[Span]:
    """Sort spans by position and merge overlapping ones, keeping the kind of the first."""
    merged = []
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if merged and span.start < merged[-1].end:
            merged[-1] = merged[-1]._replace(end=max(merged[-1].end, span.end))
        else:
            merged.append(span)
    return merged


def _get_additional_spans(
    text: str, pattern_spans: list[Span], tagger_spans: list[Span]
) -> list[Span]:
    merged = _merge_spans(pattern_spans)
    starts = [span.start for span in merged]
    ends = [span.end for span in merged]

    def is_new(span: Span) -> bool:
        return span.kind == "secret" or bisect.bisect_right(
            ends, span.start
        ) == bisect.bisect_left(starts, span.end)

    return [
        span
        for span in _extend_secret_spans(text, tagger_spans)
        if is_new(span) and _is_whole_value(text, span)
    ]


def _detect(texts: pa.Array, tagger: Tagger) -> list[tuple[list[Span], list[Span]]]:
    """Return the pattern spans and the additional tagger spans for each text.

    Every pattern requires a digit or an @, so pattern matching is skipped for texts with neither.
    """
    results = []
    candidate_mask = pc.match_substring_regex(texts, "[0-9@]").to_pylist()
    for text, tagger_spans, may_match in zip(
        texts, tagger.spans(texts), candidate_mask
    ):
        pattern_spans = find_pattern_spans(text.as_py()) if may_match else []
        results.append(
            (
                pattern_spans,
                (
                    _get_additional_spans(text.as_py(), pattern_spans, tagger_spans)
                    if tagger_spans
                    else []
                ),
            )
        )
    return results


def _build_span_array(texts: pa.Array, tagger: Tagger) -> pa.Array:
    spans_per_text = (
        [(*span, True) for span in pattern_spans]
        + [(*span, False) for span in additional_spans]
        for pattern_spans, additional_spans in _detect(texts, tagger)
    )
    sorted_spans = [
        sorted(spans, key=lambda span: (TAGGED_KINDS.index(span[0]), span[1]))
        for spans in spans_per_text
    ]
    return pa.array(sorted_spans, DETECTED_SPANS_TYPE)


def _mask_texts(texts: pa.Array, tagger: Tagger) -> pa.Array:
    masked = []
    for text, (pattern_spans, additional_spans) in zip(
        texts.to_pylist(), _detect(texts, tagger)
    ):
        parts, last_end = [], 0
        for span in _merge_spans(pattern_spans + additional_spans):
            parts += [text[last_end : span.start], f"[{span.kind.upper()}]"]
            last_end = span.end
        masked.append("".join([*parts, text[last_end:]]))
    return pa.array(masked, pa.string())


def find_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Add a `spans` column of PII in each full text: `kind`, `start`, `end` (code points, exclusive) and `by_pattern`.

    Spans are sorted by kind (email, ip, card, phone, secret), then by start. All pattern matches are kept, even where
    different kinds overlap. The tagger adds secrets, and other complete values that don't overlap a pattern match; its
    card numbers must also pass the Luhn check. A null or empty text has no spans. Rows are processed independently
    without a shuffle, an existing `spans` column is replaced, and empty input gives empty output.
    """
    return docs.withColumn(
        "spans",
        map_texts(
            "text",
            functools.partial(_build_span_array, tagger=tagger),
            DETECTED_SPANS_SCHEMA,
            CHUNK_BYTES,
        ),
    )


def mask_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Replace each PII span in `text` with a placeholder such as `[EMAIL]`, merging overlaps and preserving nulls."""
    masked = map_texts(
        "text", functools.partial(_mask_texts, tagger=tagger), "string", CHUNK_BYTES
    )
    return docs.withColumn("text", F.when(F.isnotnull("text"), masked))
