"""Column expressions shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_prepend,
    coalesce,
    get,
    greatest,
    lit,
    log2,
    regexp_count,
    regexp_extract_all,
    sequence,
    transform,
    zip_with,
)

WHITESPACE = r"[\x20\x09-\x0D]"
NON_WHITESPACE = r"[^\x20\x09-\x0D]"
WORD = NON_WHITESPACE + "+"


def or_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row however often the body references it.

    An intermediate column is not enough: Spark inlines it into filters, and into lambdas that run per element.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def all_matches(text: Column, pattern: str, group: int = 0) -> Column:
    return regexp_extract_all(text, lit(pattern), group)


def count_matches(text: Column, pattern: str) -> Column:
    return regexp_count(text, lit(pattern)).cast("long")


def prefix_sums(numbers: Column) -> Column:
    """Compute an array's prefix sums by doubling strides. Appending them one by one would take quadratic time."""

    def add_shifted(totals: Column, stride: Column) -> Column:
        return transform(
            totals,
            lambda total, index: total + coalesce(get(totals, index - stride), lit(0)),
        )

    def scan(values: Column) -> Column:
        steps = sequence(lit(0), log2(greatest(F.size(values), lit(1))).cast("int"))
        return aggregate(
            transform(steps, lambda step: F.pow(2, step).cast("int")),
            values,
            add_shifted,
        )

    return let(numbers, scan)


def map_range_gaps(
    ranges: Column, size: Column, map_gap: Callable[[Column, Column], Column]
) -> Column:
    """Map the gaps around sorted, disjoint ``[start, end)`` ``ranges`` in a sequence of length ``size``.

    Each gap becomes ``map_gap(position, length)``, with 1-based positions as in ``slice`` and ``substr``.
    """
    starts = array_prepend(ranges["end"], 0)
    ends = array_append(ranges["start"], size)
    return zip_with(starts, ends, lambda start, end: map_gap(start + 1, end - start))
