"""Column expressions for finding, summarizing and masking text spans.

A span is a struct with ``start``, ``end`` and ``kind``. Offsets are zero-based code points; the end is exclusive.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat,
    concat_ws,
    decode,
    encode,
    flatten,
    get,
    greatest,
    lit,
    make_valid_utf8,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    upper,
    when,
)

from cabstand.llm.expressions import all_matches, let, prefix_sums

_MATCH_ARRAY_TYPE = (
    "array<struct<start: int, end: int, value: string, before: string, after: string>>"
)
_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def find_match_spans(
    text: Column, pattern: str, prefilters: Sequence[str] = ()
) -> Column:
    """Return the leftmost non-overlapping matches as ``start``, ``end``, ``value``, ``before`` and ``after``.

    ``before`` and ``after`` hold the text up to the adjacent matches. If every match must contain one of a few known
    substrings, pass them as ``prefilters`` to skip the regex on texts that contain none of them.
    """

    def build_spans(values: Column, gaps: Column) -> Column:
        ends = prefix_sums(
            transform(values, lambda value, i: F.length(gaps[i]) + F.length(value))
        )
        return transform(
            ends,
            lambda end, i: struct(
                end - F.length(values[i]), end, values[i], gaps[i], gaps[i + 1]
            ),
        )

    def build_spans_or_empty(values: Column) -> Column:
        spans = let(split(text, pattern), lambda gaps: build_spans(values, gaps))
        return when(size(values) > 0, spans.cast(_MATCH_ARRAY_TYPE)).otherwise(
            array().cast(_MATCH_ARRAY_TYPE)
        )

    may_match = reduce(or_, map(text.contains, prefilters)) if prefilters else lit(True)
    return let(when(may_match, all_matches(text, pattern)), build_spans_or_empty)


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each span in the text with ``[KIND]``. Overlapping spans are merged under the first one's label."""

    def make_boundary(pos: Column, step: int, kind: Column) -> Column:
        return struct(pos.alias("at"), lit(step).alias("step"), kind.alias("kind"))

    def get_boundaries(span: Column) -> Column:
        return array(
            make_boundary(span["start"], 1, span["kind"]),
            make_boundary(span["end"], -1, span["kind"]),
        )

    def keep_outermost(boundaries: Column) -> Column:
        return let(
            prefix_sums(boundaries["step"]),
            lambda depths: F.filter(
                boundaries,
                lambda boundary, i: depths[i] == greatest(boundary["step"], lit(0)),
            ),
        )

    def rebuild_text(boundaries: Column, utf32: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            length = coalesce(end * 4, F.length(utf32)) - start * 4
            return decode(
                concat(lit(_BYTE_ORDER_MARK), utf32.substr(start * 4 + 1, length)),
                "UTF-32",
            )

        def render_segment(boundary: Column, i: Column) -> Column:
            label = concat(lit("["), upper(boundary["kind"]), lit("]"))
            return when(boundary["step"] == 1, label).otherwise(
                slice_text(boundary["at"], get(boundaries, i + 1)["at"])
            )

        return concat_ws(
            "",
            slice_text(lit(0), boundaries[0]["at"]),
            transform(boundaries, render_segment),
        )

    def apply_mask(boundaries: Column) -> Column:
        # A fixed-width encoding allows slicing by offset without scanning the preceding characters.
        masked = let(
            encode(make_valid_utf8(text), "UTF-32"),
            lambda utf32: rebuild_text(boundaries, utf32),
        )
        return when(size(boundaries) > 0, masked).otherwise(text)

    return let(
        let(sort_array(flatten(transform(spans, get_boundaries))), keep_outermost),
        apply_mask,
    )


def span_summary_columns(
    spans: Column,
    base_kinds: Sequence[str],
    sort_key: Callable[[Column], Sequence[Column]],
) -> list[Column]:
    """Build flat report columns: ``n_<kind>`` and ``base_sha256`` for the base kinds, and all ``spans`` as a string.

    Spans are formatted as ``kind:start:end``, sorted by ``sort_key`` and joined with commas.
    """

    def to_sortable_entry(span: Column) -> Column:
        return struct(
            *sort_key(span),
            concat_ws(":", span["kind"], span["start"], span["end"]).alias("label"),
        )

    def format_spans(selected_spans: Column) -> Column:
        return array_join(
            sort_array(transform(selected_spans, to_sortable_entry))["label"], ","
        )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(spans, lambda span: span["kind"].isin(*kinds))

    return [
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    ]
