"""Helpers for preserving input columns through an operator, building document keys, and joining on skewed keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_construct_agg,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sha2,
    struct,
    substring,
    unhex,
    xxhash64,
)

from cabstand.llm.expressions import or_empty
from cabstand.operators.hints import MAX_BROADCAST_BYTES
from cabstand.workspace import shuffle_partitions, materialize_to_scratch

_MIN_ROWS_PER_SALT = 100
_BITS_PER_KEY = 32
# The size of the bitmaps produced by Spark's bitmap functions.
_BITMAP_BYTES = 4096


def pack_rows(rows: DataFrame, **temp_columns: Column) -> DataFrame:
    """Pack the input columns into a ``row`` struct so that their names cannot collide with ``temp_columns``."""
    return rows.select(
        struct("*").alias("row"),
        *(value.alias(name) for name, value in temp_columns.items()),
    )


def unpack_rows(rows: DataFrame, **output_columns: Column) -> DataFrame:
    """Restore the input columns. ``output_columns`` replace columns of the same name and are otherwise appended."""
    input_names = rows.schema["row"].dataType.names
    columns = {
        name.lower(): col("row").getField(name).alias(name) for name in input_names
    }
    return rows.select(
        *(
            columns
            | {name: value.alias(name) for name, value in output_columns.items()}
        ).values()
    )


def text_digest(text: Column | str = "text") -> Column:
    """Return the first 128 bits of the text's SHA-256, used in place of the text for equality comparisons."""
    return unhex(substring(sha2(or_empty(text), 256), 1, 32))


def document_key() -> Column:
    """Build a key that identifies a document even if ids are null or duplicated. Keys sort by id, nulls last."""
    return struct(
        col("doc_id").isNull().alias("unnamed"), "doc_id", text_digest().alias("digest")
    )


def summarize_distinct_texts(docs: DataFrame, summary: Column) -> DataFrame:
    """Materialize one row per distinct text with its ``text_id``, ``digest`` and ``summary``, but not the text.

    ``members`` is the number of rows with that text, and ``key`` is their minimum document key.
    """
    summaries = docs.select(document_key().alias("key"), summary.alias("summary"))
    texts = summaries.groupBy(col("key.digest").alias("digest")).agg(
        F.min("key").alias("key"),
        count("*").alias("members"),
        first("summary").alias("summary"),
    )
    return materialize_to_scratch(
        texts.withColumn("text_id", monotonically_increasing_id()), "texts"
    )


def split_by_key_bitmap(
    rows: DataFrame, lookup: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, without a shuffle, into those whose ``key`` may be in the materialized ``lookup`` and the rest.

    This lets most texts skip a join with a table that matches few of them. Membership is tested against a broadcast
    bitmap of key hashes, at most 16 MB. If the bitmap would be saturated, all rows are treated as candidates.
    """
    n_keys = lookup.count()
    max_bits = 8 * MAX_BROADCAST_BYTES
    if n_keys > max_bits:
        return rows, rows.limit(0)
    slot = pmod(xxhash64(key), lit(min(_BITS_PER_KEY * (n_keys + 1), max_bits)))
    slot_columns = {
        "bitmap": floor(slot / (8 * _BITMAP_BYTES)),
        "bit": (slot % (8 * _BITMAP_BYTES)).cast("int"),
    }
    bitmaps = (
        lookup.withColumns(slot_columns)
        .groupBy("bitmap")
        .agg(bitmap_construct_agg("bit").alias("bits"))
    )
    is_set = expr(
        "getbit(int(conv(hex(substr(bits, shiftright(bit, 3) + 1, 1)), 16, 10)), bit & 7) <=> 1"
    )
    with_bitmaps = rows.withColumns(slot_columns).join(
        broadcast(bitmaps), "bitmap", "left"
    )
    return with_bitmaps.filter(is_set).select(*rows.columns), with_bitmaps.filter(
        ~is_set
    ).select(*rows.columns)


def attach_document_text(docs: DataFrame, targets: DataFrame) -> DataFrame:
    """Add each document's ``text`` to ``targets``, a materialized table with one row per document ``key``."""
    candidates, _ = split_by_key_bitmap(
        docs.select(document_key().alias("key"), "text"), targets, "key"
    )
    return candidates.join(targets, "key").dropDuplicates(["key"])


def salted_join(
    rows: DataFrame, groups: DataFrame, key: str, salt_by: Column, how: str = "inner"
) -> DataFrame:
    """Join rows to their group, salting skewed keys with a hash of ``salt_by`` to spread them across tasks.

    ``groups`` is a materialized table with one row per ``key`` and the group's row count in ``members``; for a
    left join it should include every large group. Only groups larger than the average partition are salted, so the
    broadcast table of hot keys has fewer rows than there are partitions.
    """
    total_rows, max_group_size = groups.agg(F.sum("members"), F.max("members")).first()
    rows_per_salt = max(
        (total_rows or 0) / shuffle_partitions(rows.sparkSession), _MIN_ROWS_PER_SALT
    )
    if (max_group_size or 0) <= rows_per_salt:
        return rows.join(groups, key, how)
    n_salts = ceil(col("members") / rows_per_salt)
    hot_keys = broadcast(groups.filter(n_salts > 1).select(key, n_salts.alias("salts")))
    salt = pmod(xxhash64(salt_by), coalesce("salts", lit(1)))
    salted_rows = (
        rows.join(hot_keys, key, "left").withColumn("salt", salt).drop("salts")
    )
    replicated_groups = groups.withColumn(
        "salt", explode(sequence(lit(0), n_salts - 1))
    )
    return salted_rows.join(replicated_groups, [key, "salt"], how).drop("salt")


def join_annotations(
    rows: DataFrame, annotations: DataFrame, key: str, salt_by: Column | None = None
) -> DataFrame:
    """Left-join wide rows to sparse, materialized ``annotations``, using ``salted_join`` if ``salt_by`` is given."""
    candidates, unmatched = split_by_key_bitmap(rows, annotations, key)
    # A shuffle hash join avoids sorting the wide rows.
    annotations = annotations.hint("shuffle_hash")
    joined = (
        candidates.join(annotations, key, "left")
        if salt_by is None
        else salted_join(candidates, annotations, key, salt_by, "left")
    )
    return joined.unionByName(unmatched, allowMissingColumns=True)
