"""Weighted source mixing with exact word budgets.

Documents are ordered pseudo-randomly within each source by a hash key. The key space is split into equal ranges.
A document's word offset is the word count of earlier ranges plus a running sum within its own range, so no task
processes an entire source. Each source is repeated for as many full epochs as its budget allows, followed by a
partial epoch that uses the remaining budget.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    call_function,
    ceil,
    col,
    concat_ws,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    row_number,
    sequence,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    split,
    struct,
    try_divide,
    when,
    xxhash64,
)

from cabstand.frames import create_small_df
from cabstand.llm.expressions import (
    WHITESPACE,
    NON_WHITESPACE,
    WORD,
    count_matches,
    or_empty,
)
from cabstand.llm.rows import pack_rows, unpack_rows
from cabstand.llm.tables import read_documents
from cabstand.workspace import shuffle_partitions, materialize_to_scratch

MAX_EPOCHS = 3
WEIGHT_CYCLE = (5, 2, 1)

_RANGES_PER_PARTITION = 4

Weights = DataFrame | Mapping[str | None, float]


def _source_join_key() -> Column:
    """Wrap ``source`` in a struct to get a null-safe join key."""
    return struct(col("source").cast("string").alias("name"))


def _exclusive_running_sum(column: str, window: Window) -> Column:
    return F.sum(column).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ) - col(column)


def assign_cyclic_weights(
    docs: DataFrame, cycle: Sequence[float] = WEIGHT_CYCLE
) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle`` round-robin, sorting sources by code point, nulls last."""
    sorted_sources = docs.select("source").distinct().orderBy(asc_nulls_last("source"))
    sources = materialize_to_scratch(
        sorted_sources.withColumn("range", spark_partition_id()), "sources"
    )
    range_offsets = (
        sources.groupBy("range")
        .count()
        .withColumn("start", _exclusive_running_sum("count", Window.orderBy("range")))
    )
    rank = (
        col("start")
        + row_number().over(
            Window.partitionBy("range").orderBy(asc_nulls_last("source"))
        )
        - 1
    )
    weight = get(
        lit([float(value) for value in cycle]), (rank % len(cycle)).cast("int")
    )
    return sources.join(range_offsets, "range").select("source", weight.alias("weight"))


def _compute_source_targets(
    sources: DataFrame, total_words: float | None, max_epochs: float
) -> DataFrame:
    """Allocate words by weight, redistributing the excess from capped sources until every target fits its cap."""
    cap = col("source_size") * float(max_epochs)
    words_per_weight = 0.0
    while True:
        is_capped = col("weight") * words_per_weight > cap
        corpus_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        next_words_per_weight = (
            ((corpus_words if total_words is None else total_words) - capped_words)
            / uncapped_weight
            if uncapped_weight
            else 0
        )
        if next_words_per_weight <= words_per_weight:
            return sources.withColumn(
                "target", least(col("weight") * words_per_weight, cap)
            )
        words_per_weight = next_words_per_weight


def _allocate_word_budget(
    docs: DataFrame,
    weights: Weights,
    total_words: float | None,
    max_epochs: float,
    seed: int,
) -> DataFrame:
    spark = docs.sparkSession
    if isinstance(weights, Mapping):
        weights = create_small_df(
            spark,
            ((name, float(w)) for name, w in weights.items()),
            "source string, weight double",
        )
    key = shiftrightunsigned(xxhash64(lit(seed), "doc_id", "text"), 1)
    keyed_docs = pack_rows(
        docs,
        group=_source_join_key(),
        key=key,
        size=count_matches(or_empty("text"), WORD),
    )
    range_bits = (_RANGES_PER_PARTITION * shuffle_partitions(spark)).bit_length()
    keyed_docs = keyed_docs.withColumn("range", shiftright("key", 63 - range_bits))

    ranges = materialize_to_scratch(
        keyed_docs.groupBy("group", "range").agg(F.sum("size").alias("words")),
        "mix_ranges",
    )
    source_weights = (
        weights.filter("weight > 0")
        .groupBy(_source_join_key().alias("group"))
        .agg(F.sum("weight").alias("weight"))
    )
    sources = ranges.groupBy("group").agg(F.sum("words").alias("source_size"))
    sources = materialize_to_scratch(
        sources.join(source_weights, "group", "left").fillna(0, "weight"), "mix_sources"
    )
    range_offsets = ranges.withColumn(
        "start",
        _exclusive_running_sum("words", Window.partitionBy("group").orderBy("range")),
    )
    range_offsets = range_offsets.join(
        _compute_source_targets(sources, total_words, max_epochs), "group"
    )

    word_offset = col("start") + _exclusive_running_sum(
        "size", Window.partitionBy("group", "range").orderBy("key", "row.doc_id")
    )
    budget = least(F.round("target"), floor(col("source_size") * max_epochs)).cast(
        "long"
    )
    epoch_size = greatest("source_size", lit(1))
    partial_epoch_words = least(
        greatest(budget % epoch_size - word_offset, lit(0)), "size"
    )
    allocated_words = (
        call_function("div", budget, epoch_size) * col("size") + partial_epoch_words
    )
    return keyed_docs.join(range_offsets, ["group", "range"]).withColumn(
        "taken", allocated_words
    )


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    total_words: float | None = None,
    max_epochs: float = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Add each document's word count (``size``), ``source_size``, source ``target`` and allocated words (``taken``).

    ``weights`` maps ``source`` values, including null, to weights. Sources without a positive weight contribute no
    words. ``total_words`` defaults to the corpus size and is split by weight, with each source capped at
    ``max_epochs`` epochs. Within a source, ``taken`` sums to the rounded target. Null or empty text has size zero,
    and duplicate rows are counted separately. The result depends on ``seed`` but not on the partitioning.
    """
    allocations = _allocate_word_budget(docs, weights, total_words, max_epochs, seed)
    return unpack_rows(
        allocations,
        **{name: col(name) for name in ("size", "source_size", "target", "taken")},
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    total_words: float | None = None,
    max_epochs: float = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Build the mix described by ``plan_mix``: one row per document and 1-based ``epoch``, with its ``n_words``.

    At most one row per source is truncated, at a word boundary, to fit the budget. Documents with no words are
    dropped.
    """
    allocations = _allocate_word_budget(
        docs, weights, total_words, max_epochs, seed
    ).filter("taken > 0")
    epochs = allocations.withColumn(
        "epoch", explode(sequence(lit(1), ceil(try_divide("taken", "size"))))
    )
    n_words = least(col("taken") - (col("epoch") - 1) * col("size"), "size")
    words_with_whitespace = split("row.text", f"(?<={NON_WHITESPACE})(?={WHITESPACE})")
    truncated_text = concat_ws(
        "", F.slice(words_with_whitespace, 1, n_words.cast("int"))
    )
    text = when(n_words < col("size"), truncated_text).otherwise(col("row.text"))
    return unpack_rows(epochs, text=text, epoch=col("epoch"), n_words=n_words)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document word allocations, using cyclic source weights 5, 2, 1 and the corpus size as the budget."""
    docs = read_documents(spark, data_dir)
    return plan_mix(docs, assign_cyclic_weights(docs)).select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )
