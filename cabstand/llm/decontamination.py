"""Detect benchmark items in training documents: BM25 retrieval, then verification of question and answer overlap.

Questions and answers are indexed in overlapping sections, with word trigrams as terms. Every passage of every
document is a query; passages overlap so that any section fits into one of them. A section's BM25 score is normalized
by the score of its own text, so one threshold works for items of any length. Case and punctuation are
ignored throughout.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    array_union,
    arrow_udf,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count_distinct,
    explode,
    flatten,
    greatest,
    lit,
    log1p,
    make_valid_utf8,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    sort_array,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, DataType, StructType

from cabstand.frames import union_all
from cabstand.llm.expressions import or_empty
from cabstand.llm.rows import (
    join_annotations,
    document_key,
    salted_join,
    pack_rows,
    unpack_rows,
)
from cabstand.llm.tables import read_benchmark, read_documents
from cabstand.llm.wand import BlockMaxIndex
from cabstand.llm.words import (
    ALPHANUMERIC_BYTES,
    to_list_array,
    sizes_to_offsets,
    iter_text_batches,
    shingle_hashes,
    window_hashes,
    word_hashes,
)
from cabstand.operators.hints import prevent_filter_pushdown
from cabstand.workspace import materialize_to_scratch

TERM_WORDS = 3
SECTION_TERMS = 30
SHARD_WORDS = 500_000

# Standard BM25 parameters for term frequency saturation and length normalization.
_K1, _B = 1.2, 0.75
# Scores are integers so that their sums are exact. This is a section's score against its own text.
_SCORE_SCALE = 1 << 20


@dataclass(frozen=True)
class MatchThresholds:
    """Thresholds for retrieving and confirming matches.

    An item is retrieved if one of its sections scores at least ``min_score`` for a passage. It is confirmed if the
    surrounding text quotes ``quote_words`` consecutive words of it, or if n-grams of ``run_words`` words cover
    ``min_overlap`` of its question. A question of under ``distinct_words`` words is too generic for overlap alone,
    so its answer, if there is one, must overlap as well.
    """

    min_score: float = 0.2
    min_overlap: float = 0.6
    run_words: int = 4
    quote_words: int = 13
    distinct_words: int = 8

    def weigh(
        self, context: np.ndarray, question: np.ndarray, answer: np.ndarray
    ) -> dict[str, float | None] | None:
        """Return the question and answer overlap with ``context``, or None if the match is not confirmed."""
        question_overlap, answer_overlap = (
            _ngram_coverage(words, context, min(self.run_words, len(words)))
            for words in (question, answer)
        )
        is_quoted = any(
            _ngram_coverage(words, context, self.quote_words)
            for words in (question, answer)
        )
        is_distinctive = (
            len(question) >= self.distinct_words
            or not len(answer)
            or answer_overlap >= self.min_overlap
        )
        if is_quoted or (question_overlap >= self.min_overlap and is_distinctive):
            return {
                "question_overlap": question_overlap,
                "answer_overlap": answer_overlap if len(answer) else None,
            }
        return None


def _ngram_coverage(words: np.ndarray, context: np.ndarray, ngram_size: int) -> float:
    """Return the fraction of ``words`` covered by n-grams that also occur in ``context``."""
    if not 0 < ngram_size <= len(words):
        return 0.0
    is_shared = np.isin(
        window_hashes(words, ngram_size), window_hashes(context, ngram_size)
    )
    return float(np.mean(np.convolve(is_shared, np.ones(ngram_size)) > 0))


def _hash_normalized_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash words, ignoring case and punctuation. Each Han, Hiragana or Katakana character counts as a word."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pN\pM]", " "
    )
    segmented = pc.replace_substring_regex(
        normalized, r"[\p{Han}\p{Hiragana}\p{Katakana}]", r" \0 "
    )
    return word_hashes(segmented, ALPHANUMERIC_BYTES)


def _sanitize_utf8(text: Column | str) -> Column:
    return make_valid_utf8(or_empty(text))


def _hash_shingles(text_column: str, shingle_size: int) -> Column:
    def hash_texts(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                to_list_array(
                    *shingle_hashes(*_hash_normalized_words(batch), shingle_size)
                )
                for [batch] in iter_text_batches(texts)
            ]
        )

    return arrow_udf(hash_texts, "array<bigint>")(_sanitize_utf8(text_column))


def _hash_items(items_df: DataFrame) -> DataFrame:
    """Deduplicate items, assign IDs, and hash each question and answer into ``words`` and ``terms``.

    A question shorter than ``TERM_WORDS`` becomes a single term, provided there is an answer to confirm the match.
    """
    answer = col("answer") if "answer" in items_df.columns else lit(None)
    items_df = items_df.select(
        "item_id", "question", answer.cast("string").alias("answer")
    ).distinct()
    question_words = _hash_shingles("question", 1)
    answer_words = _hash_shingles("answer", 1)
    short_terms = (
        when(F.size(question_words) == size, _hash_shingles("question", size))
        for size in range(1, TERM_WORDS)
    )
    question_terms = coalesce(
        when(F.size(answer_words) > 0, coalesce(*short_terms)),
        _hash_shingles("question", TERM_WORDS),
    )
    terms = array(question_terms, _hash_shingles("answer", TERM_WORDS))
    hashed_df = items_df.select(
        "item_id",
        array(question_words, answer_words).alias("words"),
        terms.alias("terms"),
    )
    return materialize_to_scratch(
        hashed_df.withColumn("item", monotonically_increasing_id()), "items"
    )


def _build_postings(items_df: DataFrame) -> DataFrame:
    """Compute the BM25 impact of each ``term`` per ``item`` and ``section``, using statistics from all items."""

    def split_sections(terms: Column) -> Column:
        last_start = greatest(F.size(terms) - SECTION_TERMS, lit(0))
        starts = array_union(
            sequence(lit(0), last_start, lit(SECTION_TERMS // 2)), array(last_start)
        )
        return transform(starts, lambda start: F.slice(terms, start + 1, SECTION_TERMS))

    sections_df = items_df.select(
        "item",
        posexplode(flatten(transform("terms", split_sections))).alias(
            "section", "terms"
        ),
    )
    sections_df = sections_df.withColumn("length", F.size("terms")).where("length > 0")
    n_items, mean_length = sections_df.agg(
        count_distinct("item"), avg("length")
    ).first()
    term_counts_df = (
        sections_df.withColumn("term", explode("terms"))
        .groupBy("item", "section", "length", "term")
        .count()
    )
    # Compute IDF over items: counting overlapping sections would inflate a term's document frequency.
    aggregations = F.count("*").alias("members"), count_distinct("item").alias(
        "holders"
    )
    frequencies_df = materialize_to_scratch(
        term_counts_df.groupBy("term").agg(*aggregations), "frequencies"
    )

    idf = log1p((n_items - col("holders") + 0.5) / (col("holders") + 0.5))
    weight = (
        idf
        * col("count")
        / (col("count") + _K1 * (1 - _B + _B * col("length") / mean_length))
    )
    impact = ceil(
        _SCORE_SCALE
        * weight
        / F.sum(weight).over(Window.partitionBy("item", "section"))
    )
    term_stats_df = salted_join(term_counts_df, frequencies_df, "term", col("item"))
    return materialize_to_scratch(
        term_stats_df.select("item", "section", "term", impact.alias("impact")),
        "postings",
    )


def _build_shard_filters(items_df: DataFrame, shard_words: int) -> list[Column]:
    """Build filters that split items into shards of at most ``shard_words`` words, excluding each one's longest item."""
    word_count = F.size(flatten("words"))
    for n_shards in (1 << power for power in count()):
        shard = pmod(xxhash64("item"), lit(n_shards))
        shard_sizes_df = items_df.groupBy(shard).agg(
            (F.sum(word_count) - F.max(word_count)).alias("size")
        )
        if shard_sizes_df.where(col("size") > shard_words).isEmpty():
            return [shard == shard_id for shard_id in range(n_shards)]


class _Shard(NamedTuple):
    """A subset of ``items`` and the inverted ``index`` of their sections. ``term_sizes`` holds its n-gram sizes."""

    index: BlockMaxIndex
    term_sizes: np.ndarray
    item_of_section: np.ndarray
    items: pa.Table


def _retrieve_candidates(
    shard: _Shard, words: np.ndarray, word_counts: np.ndarray, min_score: float
) -> Iterator[tuple]:
    """Yield the text index, the passage's word offset, the section and the score for every passage hit."""
    offsets = sizes_to_offsets(word_counts)
    passage_offsets = sizes_to_offsets(word_counts // SECTION_TERMS + 1)
    positions, ranks = zip(
        *(
            shard.index.look_up(window_hashes(words, size).view(np.int64))
            for size in shard.term_sizes
        )
    )
    sizes = np.repeat(shard.term_sizes, list(map(len, positions)))
    positions = np.concatenate(positions)
    ranks = np.concatenate(ranks)
    text_indices = np.searchsorted(offsets, positions, side="right") - 1
    local_passages = (positions - offsets[text_indices]) // SECTION_TERMS
    is_within_text = np.tile(positions + sizes <= offsets[text_indices + 1], 2)
    passages = np.tile(passage_offsets[text_indices], 2) + np.concatenate(
        [local_passages, np.maximum(local_passages - 1, 0)]
    )
    threshold = max(round(min_score * _SCORE_SCALE), 1)
    for passage, section, score in shard.index.search(
        passages[is_within_text], np.tile(ranks, 2)[is_within_text], threshold
    ):
        text_index = np.searchsorted(passage_offsets, passage, side="right") - 1
        yield text_index, (
            passage - passage_offsets[text_index]
        ) * SECTION_TERMS, section, min(score / _SCORE_SCALE, 1.0)


def _find_matches(
    texts: pa.Array, shard: _Shard, thresholds: MatchThresholds
) -> list[list[dict]]:
    words, word_counts = _hash_normalized_words(texts)
    offsets = sizes_to_offsets(word_counts)
    candidates = defaultdict(list)
    for text_index, start, section, score in _retrieve_candidates(
        shard, words, word_counts, thresholds.min_score
    ):
        candidates[text_index, shard.item_of_section[section]].append((score, start))

    matches = [[] for _ in word_counts]
    for (text_index, item), hits in candidates.items():
        question, answer = (
            hashes.values.to_numpy().view(np.uint64)
            for hashes in shard.items["words"][item]
        )
        margin = len(question) + len(answer)
        context_mask = np.zeros(word_counts[text_index], bool)
        for _, start in hits:
            context_mask[
                max(start - margin, 0) : start + 2 * SECTION_TERMS + margin
            ] = True
        if overlaps := thresholds.weigh(
            words[offsets[text_index] : offsets[text_index + 1]][context_mask],
            question,
            answer,
        ):
            matches[text_index].append(
                {
                    "item_id": shard.items["item_id"][item].as_py(),
                    "score": max(hits)[0],
                    **overlaps,
                }
            )
    return matches


def _search_shard(
    items_df: DataFrame,
    postings_df: DataFrame,
    thresholds: MatchThresholds,
    match_type: DataType,
) -> Column:
    """Broadcast the index of one shard of items and return a column of its matches in ``row.text``."""
    items_table = items_df.select("item", "item_id", "words").toArrow().sort_by("item")
    postings_table = postings_df.toArrow()
    if not len(postings_table):
        return array().cast(match_type)
    item, section, term, impact = (
        postings_table[name].to_numpy()
        for name in ("item", "section", "term", "impact")
    )
    section_keys, section_indices = np.unique(
        np.searchsorted(items_table["item"].to_numpy(), item) << 32 | section,
        return_inverse=True,
    )
    index = BlockMaxIndex.build(term, section_indices, impact)
    question_lengths = pc.list_value_length(
        pc.list_element(items_table["words"], 0)
    ).to_numpy()
    term_sizes = np.union1d(
        question_lengths[(question_lengths > 0) & (question_lengths < TERM_WORDS)],
        [TERM_WORDS],
    )
    sc = items_df.sparkSession.sparkContext
    shard_broadcast = sc.broadcast(
        (tuple(index), term_sizes, section_keys >> 32, items_table.combine_chunks())
    )

    def search(texts: pa.Array) -> pa.Array:
        index_arrays, *lookups = shard_broadcast.value
        shard = _Shard(BlockMaxIndex(*index_arrays), *lookups)
        match_batches = (
            _find_matches(batch, shard, thresholds)
            for [batch] in iter_text_batches(texts)
        )
        return pa.array(
            [matches for batch in match_batches for matches in batch],
            to_arrow_type(match_type),
        )

    return arrow_udf(search, match_type)(_sanitize_utf8("row.text"))


def _with_matches(
    docs_df: DataFrame,
    items_df: DataFrame,
    thresholds: MatchThresholds,
    shard_words: int,
) -> DataFrame:
    """Return the packed documents with a ``matches`` column.

    Each shard is searched in a separate pass, so no task holds two indexes. All but the last materialize their hits.
    """
    match_schema = (
        StructType()
        .add("item_id", items_df.schema["item_id"].dataType)
        .add("score", "double")
    )
    match_type = ArrayType(
        match_schema.add("question_overlap", "double").add("answer_overlap", "double")
    )
    items_df = _hash_items(items_df)
    postings_df = _build_postings(items_df)
    packed_df = pack_rows(docs_df, key=document_key())

    def find_shard_matches(shard_filter: Column) -> Column:
        return _search_shard(
            items_df.where(shard_filter),
            postings_df.where(shard_filter),
            thresholds,
            match_type,
        )

    def materialize_hits(shard_filter: Column) -> DataFrame:
        searched_df = packed_df.select(
            "key",
            prevent_filter_pushdown(find_shard_matches(shard_filter)).alias("matches"),
        )
        return materialize_to_scratch(
            searched_df.where(F.size("matches") > 0).distinct(), "hits"
        )

    *earlier_filters, last_filter = _build_shard_filters(items_df, shard_words)
    if not earlier_filters:
        return packed_df.withColumn("matches", find_shard_matches(last_filter))
    earlier_matches_df = (
        union_all(map(materialize_hits, earlier_filters))
        .groupBy("key")
        .agg(flatten(collect_list("matches")).alias("matches"))
    )
    annotated_df = join_annotations(
        packed_df, materialize_to_scratch(earlier_matches_df, "matches"), "key"
    )
    return annotated_df.withColumn(
        "matches", concat(coalesce("matches", array()), find_shard_matches(last_filter))
    )


def find_contamination(
    docs_df: DataFrame,
    items_df: DataFrame,
    thresholds: MatchThresholds = MatchThresholds(),
    shard_words: int = SHARD_WORDS,
) -> DataFrame:
    """Add ``matches``: ``item_id``, ``score``, ``question_overlap`` and ``answer_overlap`` of each item in the text.

    ``items_df`` has an ``item_id``, a ``question`` and optionally an ``answer``; duplicate items count once. A question
    of one or two words without an answer is indistinguishable from ordinary text and never matches. Neither do null
    or empty items or texts. Every row is searched independently, including duplicates.

    The corpus is scanned once per shard of about ``shard_words`` item words; the shard count does not affect the
    result. No text is stored. With one shard no text is shuffled; with more, only potentially matching texts are.
    """
    return unpack_rows(
        _with_matches(docs_df, items_df, thresholds, shard_words),
        matches=sort_array("matches"),
    )


def drop_contaminated(
    docs_df: DataFrame,
    items_df: DataFrame,
    thresholds: MatchThresholds = MatchThresholds(),
    shard_words: int = SHARD_WORDS,
) -> DataFrame:
    """Drop the rows that ``find_contamination`` matches and return the rest unchanged."""
    return unpack_rows(
        _with_matches(docs_df, items_df, thresholds, shard_words).where(
            F.size("matches") == 0
        )
    )


def benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items in ``data_dir``, treating each text as a question with no separate answer."""
    return read_benchmark(spark, data_dir).selectExpr("item_id", "text AS question")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contamination flag, matched benchmark items and maximum question overlap."""
    return find_contamination(
        read_documents(spark, data_dir), benchmark_items(spark, data_dir)
    ).select(
        "doc_id",
        (F.size("matches") > 0).alias("contaminated"),
        F.size("matches").cast("long").alias("n_items"),
        array_join(col("matches.item_id").cast("array<string>"), ",").alias("item_ids"),
        coalesce(array_max("matches.question_overlap"), lit(0.0)).alias("overlap"),
    )
