"""Detect and redact credentials in text using regex patterns and a conditional random field (CRF)."""

import re
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from itertools import accumulate
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from flightstate.llm import crf
from flightstate.llm.frames import batch_texts, apply_text_udf
from flightstate.llm.secret_examples import Example, generate_synthetic_examples
from flightstate.llm.secret_features import extract_token_features
from flightstate.llm.tokens import Tokens

ASSIGNMENT_PATTERN = r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
# Maps each secret kind to (regex that captures the secret in group 1, minimum secret length).
PATTERNS = {
    "assign": (re.compile(ASSIGNMENT_PATTERN), 6),
    "access": (re.compile("(AKIA[A-Z0-9]+)"), 20),
    "hex": (re.compile("([0-9a-f]{24,})"), 24),
}
CRF_SPAN_KIND = "crf"
PLACEHOLDER = "[SECRET]"
# The tagger processes text in windows of this many characters, with a context margin on each side.
WINDOW_CHARS = 2**20
MARGIN_CHARS = 2**14


class Span(NamedTuple):
    """A secret's kind and code point offsets. `end` is exclusive."""

    kind: str
    start: int
    end: int


def train_tagger(examples: Sequence[Example] | None = None) -> crf.Crf:
    """Train the tagger on labelled examples (4,000 synthetic ones by default). The corpus is not used."""
    examples = generate_synthetic_examples() if examples is None else examples
    tokens = Tokens.of([example.text for example in examples])
    tags = np.full(len(tokens.start), crf.OUTSIDE)
    for offset, example in zip(tokens.origins, examples):
        for start, end in example.spans:
            span_tags = tags[
                tokens.end.searchsorted(
                    offset + start, "right"
                ) : tokens.start.searchsorted(offset + end)
            ]
            span_tags[:1], span_tags[1:] = crf.BEGIN, crf.INSIDE
    features, feature_count = extract_token_features(tokens)
    return crf.train(features, tags, tokens.bounds, feature_count)


def find_secrets(
    docs: DataFrame, tagger: crf.Crf, whole_matches: bool = False
) -> DataFrame:
    """Add a `secrets` column with the spans (`kind`, `start`, `end`) detected in each row's full `text`.

    Each regex in `PATTERNS` contributes its leftmost non-overlapping matches. Tagger spans not contained in any of
    these are added with kind `crf`. Spans are sorted by start offset, with ties in `PATTERNS` order and `crf` last.

    An assignment's span covers only its value. With `whole_matches` it starts at the key name, as in `token = "abcdef`.

    Null or empty text yields no spans. Rows are processed independently, so duplicates and nulls are allowed.
    """
    spans_schema = "array<struct<kind: string, start: bigint, end: bigint>>"
    return docs.withColumn(
        "secrets",
        apply_text_udf(
            docs,
            "text",
            lambda texts: scan_texts(texts, tagger, whole_matches),
            spans_schema,
        ),
    )


def redact_secrets(
    docs: DataFrame, tagger: crf.Crf, placeholder: str = PLACEHOLDER
) -> DataFrame:
    """Redact the `find_secrets` spans in `text`. Overlapping spans share one placeholder; null text becomes empty."""

    def redact(texts: list[str]) -> list[str]:
        return [
            placeholder.join(_split_around_spans(text, spans))
            for text, spans in zip(texts, scan_texts(texts, tagger))
        ]

    return docs.withColumn("text", apply_text_udf(docs, "text", redact, "string"))


def scan_texts(
    texts: list[str], tagger: crf.Crf, whole_matches: bool = False
) -> list[list[Span]]:
    """Return the secret spans for each text, as described in `find_secrets`."""
    spans_by_text = []
    for text, crf_spans in zip(texts, predict_spans(texts, tagger)):
        regex_spans = sorted(
            _find_pattern_spans(text, whole_matches), key=lambda span: span.start
        )
        starts, max_ends = [span.start for span in regex_spans], [
            0,
            *accumulate((span.end for span in regex_spans), max),
        ]
        uncovered_spans = [
            span
            for span in crf_spans
            if max_ends[bisect_right(starts, span.start)] < span.end
        ]
        spans_by_text.append(
            sorted(regex_spans + uncovered_spans, key=lambda span: span.start)
        )
    return spans_by_text


def predict_spans(texts: list[str], tagger: crf.Crf) -> list[list[Span]]:
    """Predict spans using only the tagger. Windowing bounds memory use, and spans that cross windows are merged."""
    windows = [
        (text_idx, start)
        for text_idx, text in enumerate(texts)
        for start in range(0, len(text), WINDOW_CHARS)
    ]
    window_texts = (
        texts[i][max(start - MARGIN_CHARS, 0) : start + WINDOW_CHARS + MARGIN_CHARS]
        for i, start in windows
    )
    predictions = (
        window_spans
        for batch in batch_texts(window_texts)
        for window_spans in _tag_texts(batch, tagger)
    )
    spans_by_text = [[] for _ in texts]
    for (text_idx, window_start), window_spans in zip(windows, predictions):
        spans = spans_by_text[text_idx]
        offset = max(window_start - MARGIN_CHARS, 0)
        for span_start, span_end in window_spans:
            span_start = offset + span_start
            span_end = min(offset + span_end, window_start + WINDOW_CHARS)
            if max(span_start, window_start) < span_end:
                is_continuation = (
                    span_start < window_start
                    and spans
                    and spans[-1].end == window_start
                )
                spans.append(
                    Span(
                        CRF_SPAN_KIND,
                        spans.pop().start if is_continuation else span_start,
                        span_end,
                    )
                )
    return spans_by_text


def _tag_texts(texts: list[str], tagger: crf.Crf) -> list[list[tuple[int, int]]]:
    tokens = Tokens.of(texts)
    tags = tagger.decode(extract_token_features(tokens)[0], tokens.bounds)
    is_span_end = (tags != crf.OUTSIDE) & (np.roll(tags, -1) != crf.INSIDE)
    spans_by_text = [[] for _ in texts]
    for first, last in zip(
        np.flatnonzero(tags == crf.BEGIN), np.flatnonzero(is_span_end)
    ):
        offset = tokens.origins[text_idx := tokens.text[first]]
        spans_by_text[text_idx].append(
            (int(tokens.start[first] - offset), int(tokens.end[last] - offset))
        )
    return spans_by_text


def _find_pattern_spans(text: str, whole_matches: bool) -> Iterator[Span]:
    group = 0 if whole_matches else 1
    for kind, (pattern, min_length) in PATTERNS.items():
        yield from (
            Span(kind, *match.span(group))
            for match in pattern.finditer(text)
            if len(match[1]) >= min_length
        )


def _split_around_spans(text: str, spans: list[Span]) -> Iterator[str]:
    """Yield the text segments before, between and after the spans."""
    cursor = 0
    for span in spans:
        if span.start >= cursor:
            yield text[cursor : span.start]
        cursor = max(cursor, span.end)
    yield text[cursor:]
