"""Near-duplicate document clustering by weighted Jaccard similarity of word shingles.

Texts whose BagMinHash signatures match in a band share an LSH bucket, and each candidate edge is verified against
the two shingle bags. Duplicate classes are the connected components of the resulting graph. A bucket may hold a
large share of the corpus, so an all-pairs comparison is avoided:

1. Exact duplicates are collapsed into one text.
2. Each text in a bucket is compared only with the bucket's representative.
3. Buckets that still span multiple classes are resolved with an exact prefix filter (Xiao et al., "Efficient
   similarity joins for near duplicate detection", 2008), which searches only for edges between different classes.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    row_number,
    size,
    struct,
)

from cabstand.llm.bag_minhash import (
    ShingleBags,
    compute_band_keys,
    expand_weighted_tokens,
    build_shingle_bags,
    weighted_jaccard,
)
from cabstand.llm.expressions import or_empty
from cabstand.llm.rows import (
    document_key,
    salted_join,
    pack_rows,
    attach_document_text,
    split_by_key_bitmap,
    summarize_distinct_texts,
    unpack_rows,
)
from cabstand.llm.tables import read_documents
from cabstand.llm.words import to_list_array, iter_text_batches
from cabstand.operators.graphs import find_component_roots
from cabstand.workspace import materialize_to_scratch

# Prevents floating-point error from excluding a pair that is exactly at the threshold.
_FLOAT_TOLERANCE = 1e-6


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity and LSH settings. The default bands miss 1 in 200,000 pairs at 0.8 and 1 in 10^13 at 0.9."""

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 40
    band_size: int = 6

    def _of_bags(
        self, function: Callable[..., pa.Array], return_type: str, *texts: Column | str
    ) -> Column:
        def apply(*columns: pa.Array) -> pa.Array:
            bag_batches = (
                [build_shingle_bags(column, self.shingle_words) for column in batch]
                for batch in iter_text_batches(*columns)
            )
            return pa.concat_arrays([function(*batch) for batch in bag_batches])

        return arrow_udf(apply, return_type)(*map(or_empty, texts))

    def buckets(self, text: str) -> Column:
        def compute_bucket_keys(bags: ShingleBags) -> pa.Array:
            return to_list_array(
                compute_band_keys(bags, self.bands, self.band_size).ravel(),
                np.full_like(bags.totals, self.bands),
            )

        return self._of_bags(compute_bucket_keys, "array<bigint>", text)

    def tokens(self, text: str) -> Column:
        return self._of_bags(
            lambda bags: to_list_array(expand_weighted_tokens(bags), bags.totals),
            "array<bigint>",
            text,
        )

    def similarity(self, left: str, right: str) -> Column:
        return self._of_bags(
            lambda *bags: pa.array(weighted_jaccard(*bags)), "double", left, right
        )


def _member_count() -> Column:
    return count("*").alias("members")


def _filter_by_group_aggregates(
    df: DataFrame, key: str, *aggregates: Column, having: str = "true"
) -> DataFrame:
    """Join per-``key`` aggregates onto each row, keeping only groups that satisfy ``having``."""
    groups = materialize_to_scratch(
        df.groupBy(key).agg(_member_count(), *aggregates).filter(having), key
    )
    return salted_join(df, groups, key, col("text_id"))


def _filter_multi_class_groups(df: DataFrame, key: str) -> DataFrame:
    return _filter_by_group_aggregates(
        df, key, (F.min("label") < F.max("label")).alias("is_mixed"), having="is_mixed"
    )


def _with_labels(df: DataFrame, labels: DataFrame) -> DataFrame:
    return (
        df.drop("label")
        .join(labels, "text_id", "left")
        .withColumn("label", coalesce("label", "text_id"))
    )


def _label_components(edges: DataFrame) -> DataFrame:
    return find_component_roots(edges.toDF("source", "target")).toDF("text_id", "label")


def _verify_pairs(
    pairs: DataFrame, candidates: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the (``text_id``, ``partner``) pairs whose exact similarity meets the threshold."""
    pairs = materialize_to_scratch(
        pairs.select("text_id", "partner").distinct(), "pairs"
    )
    if pairs.isEmpty():
        return pairs
    partners = (
        pairs.groupBy("partner")
        .agg(_member_count())
        .join(candidates.toDF("partner", "partner_text"), "partner")
    )
    text_pairs = salted_join(
        pairs, materialize_to_scratch(partners, "partners"), "partner", col("text_id")
    ).join(candidates, "text_id")
    scored = materialize_to_scratch(
        text_pairs.select(
            *pairs.columns, config.similarity("text", "partner_text").alias("score")
        ),
        "scores",
    )
    return scored.filter(col("score") >= config.threshold).drop("score")


def _assign_bucket_partners(texts: DataFrame) -> DataFrame:
    """Pair each text in a shared bucket with the bucket's representative (``partner``).

    The representative is the member whose shared buckets have the largest total size.
    """
    entries = _filter_by_group_aggregates(
        texts.select("text_id", explode("summary").alias("bucket")),
        "bucket",
        having="members > 1",
    )
    total_bucket_size = F.sum("members").over(Window.partitionBy("text_id"))
    entries = materialize_to_scratch(
        entries.select("bucket", "text_id", total_bucket_size.alias("company")),
        "entries",
    )
    representative = F.max(struct("company", "text_id"))["text_id"].alias("partner")
    return materialize_to_scratch(
        _filter_by_group_aggregates(entries, "bucket", representative).select(
            "bucket", "text_id", "partner"
        ),
        "stars",
    )


def _build_prefix_index(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Index each token that could be the rarest one a labelled text shares with a similar text in another class.

    The overlap of such a pair is limited to that token and the more frequent ones, which gives ``reach``, an upper
    bound on the other text's token count (``weight``). A text with too many unshared tokens has an empty prefix,
    regardless of how many texts share its other passages.
    """
    bags = materialize_to_scratch(
        texts.select("text_id", "label", config.tokens("text").alias("tokens")), "bags"
    )
    tokens = bags.select("text_id", "label", size("tokens").alias("weight"), "tokens")
    tokens = _filter_multi_class_groups(
        tokens.withColumn("token", explode("tokens")).drop("tokens"), "token"
    )
    max_overlap = row_number().over(
        Window.partitionBy("text_id").orderBy(desc("members"), "token")
    )
    max_partner_weight = (
        max_overlap * (1 + 1 / config.threshold) - col("weight") + _FLOAT_TOLERANCE
    )
    ranked = tokens.select(
        "token", "text_id", "label", "weight", max_partner_weight.alias("reach")
    )
    return materialize_to_scratch(
        ranked.filter(col("reach") >= config.threshold * col("weight")), "prefixes"
    )


_CANDIDATE_PAIR_CONDITION = (
    "label != other.label AND weight <= other.reach AND other.weight <= reach"
)


def _find_top_candidate_pairs(prefixes: DataFrame) -> DataFrame:
    """Pair texts with each token's pivot (highest ``reach / weight``), keeping the best pair per pair of classes."""
    slack = (col("reach") / col("weight")).alias("slack")
    pivot = F.max(struct(slack, "text_id", "label", "weight", "reach")).alias("other")
    pair = struct(
        slack + col("other.slack"), "text_id", col("other.text_id").alias("partner")
    )
    candidate_pairs = _filter_by_group_aggregates(prefixes, "token", pivot).filter(
        _CANDIDATE_PAIR_CONDITION
    )
    class_pair = least("label", "other.label"), greatest("label", "other.label")
    return (
        candidate_pairs.groupBy(*class_pair)
        .agg(F.max(pair).alias("pair"))
        .select("pair.*")
    )


def _find_remaining_pairs(prefixes: DataFrame) -> DataFrame:
    """Return all remaining cross-class candidate pairs, pruning on per-class bounds before joining to members."""
    index_prefixes = prefixes.filter("reach >= weight")
    bounds = struct(
        "label", F.min("weight").alias("weight"), F.max("reach").alias("reach")
    ).alias("other")
    class_bounds = materialize_to_scratch(
        index_prefixes.groupBy("token", "label").agg(bounds).drop("label"), "bounds"
    )
    members = index_prefixes.select(
        "token", col("label").alias("met"), struct("*").alias("other")
    )
    pair_condition = f"{_CANDIDATE_PAIR_CONDITION} AND other.weight <= weight"
    class_matches = (
        prefixes.join(class_bounds, "token")
        .filter(pair_condition)
        .selectExpr(*prefixes.columns, "other.label AS met")
    )
    return (
        class_matches.join(members, ["token", "met"])
        .filter(pair_condition)
        .selectExpr("text_id", "other.text_id AS partner")
    )


def _resolve_labels(
    labels: DataFrame,
    prefixes: DataFrame,
    candidates: DataFrame,
    config: SimilarityConfig,
) -> DataFrame:
    """Update the labels with all edges found through the prefix index.

    Verifying the most likely pairs first leaves few pairs to enumerate.
    """
    if prefixes.isEmpty():
        return labels
    edges = _verify_pairs(_find_top_candidate_pairs(prefixes), candidates, config)
    if not edges.isEmpty():
        labels = _label_components(labels.union(edges))
        prefixes = materialize_to_scratch(_with_labels(prefixes, labels), "prefixes")
    edges = _verify_pairs(_find_remaining_pairs(prefixes), candidates, config)
    return labels if edges.isEmpty() else _label_components(labels.union(edges))


def _classify_texts(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return distinct texts that have exact duplicates or share a bucket, with their ``copies`` and class ``label``."""
    texts = summarize_distinct_texts(docs, config.buckets("text"))
    bucket_members = _assign_bucket_partners(texts)
    texts = texts.join(
        bucket_members.selectExpr("text_id", "true AS has_company").distinct(),
        "text_id",
        "left",
    )
    texts = materialize_to_scratch(
        texts.filter("has_company OR members > 1").drop("summary"), "wanted"
    )
    candidates = materialize_to_scratch(
        attach_document_text(docs, texts.filter("has_company")).select(
            "text_id", "text"
        ),
        "candidates",
    )

    candidate_pairs = bucket_members.filter("text_id != partner")
    labels = _label_components(_verify_pairs(candidate_pairs, candidates, config))
    unresolved = _filter_multi_class_groups(
        materialize_to_scratch(_with_labels(candidate_pairs, labels), "spokes"),
        "bucket",
    ).select("text_id", "label")
    prefixes = _build_prefix_index(
        candidates.join(unresolved.distinct(), "text_id"), config
    )
    return _with_labels(
        texts, _resolve_labels(labels, prefixes, candidates, config)
    ).withColumnRenamed("members", "copies")


def _with_classes(
    docs: DataFrame, config: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Split packed documents into possible duplicates and known singletons.

    Possible duplicates get their class's ``first`` key and ``class_size``, both null for false positives.
    """
    texts = materialize_to_scratch(_classify_texts(docs, config), "classified")
    class_aggregates = F.min("key").alias("first"), F.sum("copies").alias("class_size")
    duplicate_texts = _filter_by_group_aggregates(
        texts, "label", *class_aggregates, having="class_size > 1"
    )
    duplicate_texts = materialize_to_scratch(
        duplicate_texts.selectExpr(
            "digest", "copies AS members", "first", "class_size"
        ),
        "classes",
    )
    candidates, singletons = split_by_key_bitmap(
        pack_rows(docs, key=document_key()).withColumn("digest", col("key.digest")),
        duplicate_texts,
        "digest",
    )
    return (
        salted_join(candidates, duplicate_texts, "digest", col("key"), "left"),
        singletons,
    )


def classify_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Add ``class_id`` (the smallest ``doc_id`` in the document's class), ``class_size`` and ``is_duplicate``.

    ``is_duplicate`` is true for every document except the one that provides ``class_id``. Words are compared without
    normalisation. Texts shorter than one shingle match only if their words are identical, so all null, empty and
    blank texts form one class. Duplicate rows each count towards ``class_size`` and get the same result.
    """
    classified, singletons = _with_classes(docs, config)
    return unpack_rows(
        classified.unionByName(singletons, allowMissingColumns=True),
        class_id=coalesce("first.doc_id", "key.doc_id"),
        class_size=coalesce("class_size", lit(1)),
        is_duplicate=coalesce(col("key") != col("first"), lit(False)),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the row with the smallest ``doc_id`` in each class, unchanged and only once even if it is duplicated."""
    classified, singletons = _with_classes(docs, config)
    canonical_docs = classified.filter("first IS NULL OR key = first").dropDuplicates(
        ["key"]
    )
    return unpack_rows(canonical_docs.select("row").union(singletons.select("row")))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's class of exact and near duplicates, using five-word shingles and a 0.8 threshold."""
    return classify_near_duplicates(read_documents(spark, data_dir)).select(
        "doc_id", "class_id", "class_size", "is_duplicate"
    )
