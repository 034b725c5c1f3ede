"""Stratified sampling with exact sizes."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, lit, shiftright, shiftrightunsigned

from cabstand.functions.hashing import fingerprint
from cabstand.operators.hints import materialize_lookup, broadcast_if_few_rows
from cabstand.operators.joins import join_null_safe
from cabstand.operators.ranking import weight_before
from cabstand.workspace import checkpoint

_BUCKET_BITS = 12
_FINGERPRINT_COLUMNS = ["_print", "_second_print"]
_DUPLICATE_THRESHOLD = 3


def stratified_sample(
    df: DataFrame, group_col: str, interval: int, seed: int = 0, margin: float = 6
) -> DataFrame:
    """Sample one in ``interval`` of each group's rows, rounded up, and add the group size as ``group_rows``.

    Every row has equal probability, and duplicates count separately. Randomness comes from hashing row
    values, so the sample depends on neither the order nor the partitioning of the input.

    Bernoulli sampling first reduces each group to its target size plus ``margin`` standard deviations.
    If a group has too few candidates, this is retried with a wider margin. Sampling operates on 128-bit
    fingerprints; only the few rows that may have been selected are shuffled in full.
    """
    sizes = df.groupBy(group_col).agg(F.count("*").alias("group_rows"))
    sizes = checkpoint(
        sizes.selectExpr(
            "*", f"(group_rows + {interval - 1:d}) DIV {interval:d} AS _wanted"
        )
    )
    sizes = broadcast_if_few_rows(sizes, sizes.count())
    hashed = df.withColumns(
        {
            name: fingerprint(df.columns, 2 * seed + i)
            for i, name in enumerate(_FINGERPRINT_COLUMNS)
        }
    )
    hash_counts = join_null_safe(
        hashed.groupBy(group_col, *_FINGERPRINT_COLUMNS).agg(
            F.count("*").alias("_rows")
        ),
        sizes,
        [group_col],
    )
    random_value = shiftrightunsigned("_print", 11) / 2**53
    for attempt in count():
        fraction = expr(
            f"least(1, (_wanted + {margin + 2**attempt - 1} * (sqrt(_wanted) + 3)) / group_rows)"
        )
        num_copies = floor(col("_rows") * fraction + random_value)
        candidates = checkpoint(
            hash_counts.withColumn("_copies", num_copies).filter("_copies > 0")
        )
        satisfied_groups = (
            candidates.groupBy(group_col, "_wanted")
            .agg(F.sum("_copies").alias("found"))
            .filter("found >= _wanted")
        )
        if join_null_safe(
            sizes, satisfied_groups.select(group_col), [group_col], "left_anti"
        ).isEmpty():
            break

    # Candidates with few duplicates always pass the hash prefilter. Look up other sampled rows by fingerprint.
    sampled = checkpoint(_systematic_sample(candidates, group_col, seed))
    passes_prefilter = _DUPLICATE_THRESHOLD * fraction + random_value >= 1
    fallback_lookup = materialize_lookup(
        sampled.filter(~passes_prefilter).select(
            *_FINGERPRINT_COLUMNS, lit(True).alias("_is_listed")
        )
    )
    prefiltered = (
        join_null_safe(hashed, sizes, [group_col])
        .join(fallback_lookup, _FINGERPRINT_COLUMNS, "left")
        .filter(passes_prefilter | col("_is_listed"))
    )
    sampled_rows = prefiltered.dropDuplicates(_FINGERPRINT_COLUMNS).join(
        sampled.select(*_FINGERPRINT_COLUMNS, "_drawn"), _FINGERPRINT_COLUMNS
    )
    return sampled_rows.withColumn(
        "_copy", expr("explode(sequence(1L, _drawn))")
    ).select(*df.columns, "group_rows")


def _systematic_sample(candidates: DataFrame, group_col: str, seed: int) -> DataFrame:
    """Order each group's candidates by hash and select ``_wanted`` of them at even intervals from a random offset."""
    with_offset = candidates.withColumn("_start", fingerprint([group_col], seed))
    with_position = weight_before(
        with_offset,
        [group_col],
        shiftright("_second_print", 64 - _BUCKET_BITS),
        _FINGERPRINT_COLUMNS[::-1],
        "_copies",
    )

    def samples_before_sql(position: str) -> str:
        return f"(CAST({position} AS decimal(19, 0)) * _wanted + pmod(_start, group_weight)) DIV group_weight"

    sample_count_sql = f"{samples_before_sql('weight_before + _copies')} - {samples_before_sql('weight_before')} AS _drawn"
    return with_position.selectExpr("*", sample_count_sql).filter("_drawn > 0")
