"""Operators for saved pages of a paginated JSON API, with the columns ``feed_id``, ``page_number`` and ``body``.

The API returns no total count. A feed's live pages run from page 1 up to, but excluding, its first
absent, empty or broken (malformed) page. All other pages are stale. The input may contain duplicate pages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    forall,
    format_string,
    from_json,
    get,
    lit,
    min_by,
    raise_error,
    size,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, StructType, VariantType

from cabstand.operators.hints import (
    materialize_lookup,
    prevent_filter_pushdown,
    repartition_if_small,
)
from cabstand.session import changed_settings

PAGE_KEY = ["feed_id", "page_number"]
FILLED = "filled"

_PAGES_PER_BUCKET = 1_000
_STRICT_UNBOUNDED_JSON_OPTIONS = {
    **dict.fromkeys(("allowSingleQuotes", "allowNonNumericNumbers"), "false"),
    **dict.fromkeys(("maxStringLen", "maxNumLen", "maxNestingDepth"), str(2**31 - 1)),
}


def _parse_page_body(pages: DataFrame) -> DataFrame:
    """Replace ``body`` with ``page``, a variant array starting with the parsed body; null only for an invalid page.

    The fast parser also rejects valid pages with duplicate keys or very long strings, so rejected pages get a
    separate syntax check and go to fallback parsers. A valid page that no parser can handle fails the job,
    because marking it broken would drop the rest of its feed.
    """
    # Parsers ignore trailing content after a complete value. An appended sentinel is the second element only if the
    # body is exactly one value. The sentinel is the body's own hash, so the body cannot spoof it.
    sentinel = xxhash64("body")
    wrapped = concat(
        lit("["), "body", lit(',[{"end of page":'), sentinel.cast("string"), lit("}]]")
    )
    is_single_value = (
        try_variant_get("page", "$[1][0]['end of page']", "bigint") == sentinel
    )
    syntax_check = from_json(
        wrapped,
        "array<array<struct<`end of page`: bigint>>>",
        _STRICT_UNBOUNDED_JSON_OPTIONS,
    )
    is_valid = get(get(syntax_check, 1), 0)["end of page"] == sentinel
    double_wrapped = concat(lit("["), wrapped, lit("]"))
    long_string_fallback = get(
        from_json(double_wrapped, "array<variant>", _STRICT_UNBOUNDED_JSON_OPTIONS), 0
    )
    page = when(is_single_value, col("page"))
    too_large_error = raise_error(
        format_string("feed %d: page %d is sound, but too large to parse", *PAGE_KEY)
    )
    page = page.when(
        is_valid,
        coalesce(long_string_fallback, from_json(wrapped, "variant"), too_large_error),
    )
    # The last fallback parser captures this setting at plan time. For duplicate keys, it keeps the last value.
    with changed_settings(
        pages.sparkSession, {"spark.sql.variant.allowDuplicateKeys": "true"}
    ):
        return (
            pages.withColumn("page", try_parse_json(wrapped))
            .withColumn("page", page)
            .drop("body")
        )


def parse_pages(pages: DataFrame, record_type: DataType = StructType()) -> DataFrame:
    """Replace ``body`` with its parsed ``records`` and a ``state``: filled, empty or broken.

    A page is broken unless it is a JSON array of objects. ``record_type`` is a struct of the fields to keep, or
    the variant type for whole records.
    """
    records = col("records")
    objects = (
        records
        if isinstance(record_type, StructType)
        else records.try_cast(ArrayType(StructType()))
    )
    is_object_array = forall(objects, lambda record: record.isNotNull())
    state = when(
        is_object_array, when(size(records) > 0, FILLED).otherwise("empty")
    ).otherwise("broken")
    element_ddl = (
        f"struct<{record_type.toDDL()}>"
        if isinstance(record_type, StructType)
        else "variant"
    )
    typed_records = try_variant_get("page", "$[0]", f"array<{element_ddl}>")
    parsed = _parse_page_body(pages).withColumn(
        "records", prevent_filter_pushdown(typed_records)
    )
    return parsed.withColumn("state", state).drop("page")


def get_page_states(pages: DataFrame) -> DataFrame:
    """Return one row per saved page, with its ``state`` and ``record_count``."""
    parsed = parse_pages(repartition_if_small(pages))
    return parsed.select(
        *PAGE_KEY, "state", array_size("records").alias("record_count")
    ).distinct()


def find_feed_ends(page_states: DataFrame) -> DataFrame:
    """Return each feed's ``end_page`` (its first unfilled page), ``end_reason`` and count of later ``stale_pages``.

    The end page can only be page 1, a saved page or the page after one. Taking a minimum over these
    candidates avoids scanning a long feed sequentially in a single task.
    """
    state = col("state")
    unfilled_page = when(~state.eqNullSafe(FILLED), col("page"))
    end_page = F.min(unfilled_page)
    end_state = min_by(state, unfilled_page)
    return (
        page_states.selectExpr(
            "feed_id",
            "stack(3, 1L, NULL, page_number, state, try_add(page_number, 1), NULL) AS (page, state)",
        )
        .filter(col("page") >= 1)
        .groupBy("feed_id", "page")
        .agg(F.max(state).alias("state"))
        .groupBy("feed_id")
        .agg(
            end_page.alias("end_page"),
            coalesce(end_state, lit("absent")).alias("end_reason"),
            (count(state) - end_page + end_state.isNull().cast("int")).alias(
                "stale_pages"
            ),
        )
    )


def build_live_page_buckets(feed_ends: DataFrame) -> DataFrame:
    """Replicate each feed's ``end_page`` for every page bucket (``stretch``) up to that page.

    Adding the bucket to the join key spreads a long feed over many tasks.
    """
    return feed_ends.selectExpr(
        "feed_id",
        "end_page",
        f"explode(sequence(0L, end_page DIV {_PAGES_PER_BUCKET})) AS stretch",
    )


def filter_live_pages(df: DataFrame, page_buckets: DataFrame) -> DataFrame:
    """Keep the rows from page 1 up to, but excluding, their feed's ``end_page``."""
    bucketed = df.selectExpr("*", f"page_number DIV {_PAGES_PER_BUCKET} AS stretch")
    live_rows = bucketed.join(page_buckets, ["feed_id", "stretch"]).filter(
        "page_number >= 1 AND page_number < end_page"
    )
    return live_rows.select(*df.columns)


def extract_live_records(pages: DataFrame) -> DataFrame:
    """Return each ``record`` of the live pages as a variant, with its page key. Pages are not deduplicated."""
    pages = repartition_if_small(pages)
    live_pages = filter_live_pages(
        pages,
        materialize_lookup(build_live_page_buckets(find_feed_ends(parse_pages(pages)))),
    )
    return parse_pages(live_pages, VariantType()).select(
        *PAGE_KEY, explode("records").alias("record")
    )


def adjust_for_duplicate_pages(
    df: DataFrame, pages: DataFrame, *count_cols: str
) -> DataFrame:
    """Divide ``count_cols`` by the number of copies of each page. This avoids shuffling bodies to deduplicate them."""
    copy_counts = pages.groupBy(*PAGE_KEY).agg(count("*").alias("copies"))
    return df.join(copy_counts, PAGE_KEY).withColumns(
        {name: expr(f"{name} DIV copies") for name in count_cols}
    )
