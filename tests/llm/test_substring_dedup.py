from collections import Counter
from hashlib import sha256
from random import Random

import numpy as np
import pytest

from cabstand.llm import suffix_buckets
from cabstand.llm.substring_dedup import remove_repeated_substrings, substring_dedup
from cabstand.llm.suffix_buckets import ByteWindows, multikey_quicksort
from tests.llm.corpora import (
    corpus,
    generate_text,
    table,
    with_conflicting_columns,
    split_words,
)


def reference_dedup_substrings(texts, length):
    """Yield the removed byte spans and remaining bytes for each text, computed by brute force."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        hash(data[i : i + length])
        for data in encoded
        for i in range(len(data) - length + 1)
    )
    for data in encoded:
        is_duplicate = np.zeros(len(data), bool)
        for i in range(len(data) - length + 1):
            if counts[hash(data[i : i + length])] > 1:
                is_duplicate[i : i + length] = True
        spans = np.flatnonzero(
            np.diff(is_duplicate, prepend=False, append=False)
        ).reshape(-1, 2)
        yield list(map(tuple, spans.tolist())), np.frombuffer(data, np.uint8)[
            ~is_duplicate
        ].tobytes()


def reference_repeated_passages(texts, length):
    """Yield the word spans covered by repeated passages for each text."""
    tokenized = [tuple(split_words(text)) for text in texts]
    counts = Counter(
        hash(words[i : i + length])
        for words in tokenized
        for i in range(len(words) - length + 1)
    )
    for words in tokenized:
        is_duplicate = np.zeros(len(words), bool)
        for i in range(len(words) - length + 1):
            if counts[hash(words[i : i + length])] > 1:
                is_duplicate[i : i + length] = True
        spans = np.flatnonzero(
            np.diff(is_duplicate, prepend=False, append=False)
        ).reshape(-1, 2)
        yield list(map(tuple, spans.tolist()))


def assert_matches_brute_force(spark, texts, length, **options):
    rows = (
        remove_repeated_substrings(corpus(spark, texts), length, **options)
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.removed, row.kept_bytes) for row in rows] == list(
        reference_dedup_substrings(texts, length)
    )


def test_multikey_quicksort_sorts_rows():
    tokens = np.random.default_rng(1).integers(3, size=(2_000, 6))
    assert tokens[multikey_quicksort(tokens)].tolist() == sorted(tokens.tolist())


@pytest.mark.parametrize(
    ("length", "alphabet"), [(1, "abcdef"), (5, "abcdeé"), (14, "a\0"), (24, "aaaaab")]
)
def test_deduplicates_random_texts_across_small_buckets(spark, length, alphabet):
    rng = Random(length)
    texts = [
        None,
        "",
        "z",
        *("".join(rng.choices(alphabet, k=rng.randrange(120))) for _ in range(40)),
    ]
    assert_matches_brute_force(spark, texts, length, bucket_bytes=600)


def test_deduplicates_common_passage_spanning_many_buckets(spark):
    rng = Random(0)
    passage = generate_text("passage", 130)
    excerpts = (
        passage[rng.randrange(250) : -rng.randrange(1, 250)] for _ in range(300)
    )
    texts = [
        generate_text(i, i % 90) + excerpt + generate_text(-i, i % 70)
        for i, excerpt in enumerate(excerpts)
    ]
    assert_matches_brute_force(spark, texts, 400, bucket_bytes=15_000)


def test_matches_respect_min_length_and_document_boundaries(spark):
    short, exact, split = (
        generate_text(seed, 100).encode("ascii", "ignore").decode()[:400]
        for seed in range(3)
    )
    texts = [
        f"A{short[1:]}B",
        f"C{short[1:]}D",
        f"A{exact}B{exact}C",
        split,
        split[:200],
        split[200:],
    ]
    assert_matches_brute_force(
        spark, [*texts, "x" * 400, "y" * 401, "go " * 3_000 + "stop"], 400
    )


def test_finds_match_across_window_batch_boundary(spark):
    text = generate_text(1, 200_000)
    boundary = suffix_buckets._WINDOW_BATCH_SIZE
    assert_matches_brute_force(
        spark,
        [text, text.encode()[boundary - 100 : boundary + 500].decode(errors="ignore")],
        400,
    )


def test_single_repeated_word_yields_few_segments():
    segments, repeats = ByteWindows(400).outline(b"go " * 100_000)
    assert len(segments) <= 3 and len(repeats) == 1


def test_handles_split_utf8_characters_duplicate_rows_and_null_ids(spark):
    rows = [
        (1, "xé0123456789éx"),
        (2, "y©0123456789èy"),
        (None, "a repeated row"),
        (None, "a repeated row"),
        (3, None),
    ]
    docs = with_conflicting_columns(corpus(spark, rows))
    deduped_df = remove_repeated_substrings(docs, 10)

    assert deduped_df.columns == [*docs.columns, "n_bytes", "removed", "kept_bytes"]
    assert Counter((row.text, row.kept_bytes) for row in deduped_df.collect()) == {
        ("xx", "xéx".encode()): 1,
        ("yy", b"y\xc2\xa8y"): 1,
        ("", b""): 2,
        (None, b""): 1,
    }
    assert remove_repeated_substrings(corpus(spark, [])).collect() == []


def test_reports_passage_over_fifty_words_below_removal_threshold(spark, tmp_path):
    long, short = (
        [f"{letter}{i}" for i in range(size)] for letter, size in [("a", 51), ("b", 50)]
    )
    texts = [
        " ".join(["one", *long]),
        "\n\t".join([*long, "two"]),
        *(" ".join([*short, end]) for end in "xy"),
    ]
    corpus(spark, [*texts, None]).write.parquet(str(tmp_path / "documents.parquet"))

    rows = substring_dedup(spark, str(tmp_path)).orderBy("doc_id").collect()

    assert [(row.n_removed, row.n_passages, row.n_passage_words) for row in rows] == [
        (0, 1, 51)
    ] * 2 + [(0, 0, 0)] * 3


@pytest.mark.parametrize(("length", "vocabulary"), [(1, 3_000), (6, 4), (51, 2)])
def test_finds_repeated_passages_across_small_buckets(spark, length, vocabulary):
    rng = Random(length)
    shared_words = generate_text("passage", 130).split()

    def make_filler():
        return [f"é{rng.randrange(vocabulary)}" for _ in range(rng.randrange(40))]

    excerpts = (
        shared_words[rng.randrange(60) : -rng.randrange(1, 60)] for _ in range(60)
    )
    texts = [
        rng.choice([" ", "\r\n"]).join([*make_filler(), *excerpt, *make_filler()])
        for excerpt in excerpts
    ]
    texts += [
        None,
        "",
        " ",
        "go " * 200 + "stop",
        *[generate_text("copy", 51)] * 2,
        *[generate_text("shorter copy", 50)] * 2,
    ]

    deduped_df = remove_repeated_substrings(
        corpus(spark, texts), bucket_bytes=6_000, passage_words=length
    )

    rows = deduped_df.orderBy("doc_id").collect()
    assert [row.passages for row in rows] == list(
        reference_repeated_passages(texts, length)
    )
    assert [(row.removed, row.kept_bytes) for row in rows] == list(
        reference_dedup_substrings(texts, 400)
    )


def test_dedup_matches_reference_on_test_corpus(spark, test_data):
    doc_ids, texts = zip(*table(test_data, "documents", "doc_id", "text"))
    passage_counts = [
        (len(spans), sum(end - start for start, end in spans))
        for spans in reference_repeated_passages(texts, 51)
    ]
    expected = {
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
            *counts,
        )
        for doc_id, text, (spans, kept_bytes), counts in zip(
            doc_ids, texts, reference_dedup_substrings(texts, 400), passage_counts
        )
    }
    assert set(substring_dedup(spark, str(test_data / "sf0.01")).collect()) == expected
