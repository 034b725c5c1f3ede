from collections import Counter, defaultdict
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import array, lit

from cabstand.llm.bag_minhash import (
    build_shingle_bags,
    compute_signatures,
    weighted_jaccard,
)
from cabstand.llm.near_duplicates import (
    SimilarityConfig,
    classify_near_duplicates,
    drop_near_duplicates,
    near_duplicate_classes,
)
from cabstand.llm.words import word_hashes
from tests.llm.corpora import (
    corpus,
    generate_text,
    table,
    with_conflicting_columns,
    split_words,
)


def count_shingles(text):
    words = split_words(text)
    return Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))


def similarity(left, right):
    return (left & right).total() / (left | right).total()


def reference_duplicate_clusters(documents):
    bags = {doc_id: count_shingles(text) for doc_id, text in documents}
    inverted_index = defaultdict(list)
    for doc_id, shingles in bags.items():
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    clusters = {doc_id: {doc_id} for doc_id in bags}
    for left, right in {
        pair
        for group in set(map(tuple, inverted_index.values()))
        for pair in combinations(group, 2)
    }:
        if (
            clusters[left] is not clusters[right]
            and similarity(bags[left], bags[right]) >= 0.8
        ):
            merged = clusters[left] | clusters[right]
            clusters |= dict.fromkeys(merged, merged)
    return {
        (doc_id, min(group), len(group), doc_id != min(group))
        for doc_id, group in clusters.items()
    }


def apply_random_edits(text, rng, num_edits):
    words = split_words(text)
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def make_near_duplicate_texts():
    """Build copies at varying edit distances, a transitive chain, shared-passage texts and repeated-word texts."""
    rng = Random(0)
    chain_words = split_words(generate_text("chain", 400))
    return [
        *(
            apply_random_edits(generate_text(seed, 120), rng, i % 5)
            for seed in range(3)
            for i in range(40)
        ),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)),
        *(
            f"{generate_text('passage', 100)} {generate_text(i, 5 + i)}"
            for i in range(10, 50)
        ),
        *("go " * count for count in (12, 14, 18, 100, 124, 155, 200, 40_000, 45_000)),
        *(None, "", " \n", "one two", "one  two", "one two three"),
    ]


def test_word_hashes_match_iff_words_are_equal():
    texts = [
        "",
        "a a\0 \0a ab\x0bab é",
        " ",
        "abcdefgh12345678 12345678abcdefgh abcdefgh",
        "a",
        "x" * 999 + " a\xa0b",
    ]
    hashes, counts = word_hashes(pa.array(["skipped", *texts])[1:])
    words = [word for text in texts for word in split_words(text)]

    assert counts.tolist() == [len(split_words(text)) for text in texts]
    assert len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))


@pytest.mark.parametrize(
    ("left", "right"),
    [((1, 1, 0), (0, 1, 1)), ((3, 100, 7), (5, 77, 0)), ((600, 1, 1), (900, 2, 1))],
)
def test_minhash_agreement_estimates_weighted_jaccard(left, right):
    def make_bags(weights):
        texts = [
            "".join(f"w{trial}-{i} " * weight for i, weight in enumerate(weights))
            for trial in range(400)
        ]
        return build_shingle_bags(pa.array(texts), 1)

    expected = sum(map(min, left, right)) / sum(map(max, left, right))
    agreement = (
        compute_signatures(make_bags(left), 128)
        == compute_signatures(make_bags(right), 128)
    ).mean(axis=1)

    assert weighted_jaccard(make_bags(left), make_bags(right)) == pytest.approx(
        np.full(400, expected)
    )
    assert agreement.mean() == pytest.approx(expected, abs=0.007)
    assert agreement.var() == pytest.approx(expected * (1 - expected) / 128, rel=0.25)


def test_signatures_are_independent_of_batching():
    texts = ["", "go " * 5_000, *(generate_text(seed, 10 * seed) for seed in range(60))]
    unbatched = [
        compute_signatures(build_shingle_bags(pa.array([text]), 5), 240)[0]
        for text in texts
    ]
    assert np.array_equal(
        compute_signatures(build_shingle_bags(pa.array(texts), 5), 240), unbatched
    )


@pytest.mark.parametrize("in_one_bucket", [False, True])
def test_clusters_match_all_pairs_comparison(spark, monkeypatch, in_one_bucket):
    if in_one_bucket:
        monkeypatch.setattr(
            SimilarityConfig, "buckets", lambda self, text: array(lit(0))
        )
    texts = make_near_duplicate_texts()
    actual = classify_near_duplicates(corpus(spark, texts)).select(
        "doc_id", "class_id", "class_size", "is_duplicate"
    )
    assert sorted(actual.collect()) == sorted(
        reference_duplicate_clusters(enumerate(texts))
    )


def test_deduplication_keeps_one_row_per_cluster(spark):
    text = generate_text(1)
    rows = [
        (3, text),
        (None, generate_text(2)),
        (3, generate_text(3)),
        (3, text),
        (None, text + " more"),
        (None, generate_text(2)),
    ]
    docs = with_conflicting_columns(
        corpus(spark, [*rows, *((doc_id, text) for doc_id in range(10, 600))])
    )

    assert Counter(drop_near_duplicates(docs).collect()) == Counter(docs.collect()[:3])
    assert classify_near_duplicates(corpus(spark, [])).collect() == []


def test_clusters_match_reference_on_test_corpus(spark, test_data):
    expected = reference_duplicate_clusters(
        table(test_data, "documents", "doc_id", "text")
    )
    assert sorted(
        near_duplicate_classes(spark, str(test_data / "sf0.01")).collect()
    ) == sorted(expected)
