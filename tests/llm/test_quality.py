import re
from collections import Counter
from random import Random

from cabstand.llm.quality import (
    QualityRule,
    assess_quality,
    drop_low_quality,
    quality_rules,
)
from tests.llm.corpora import (
    corpus,
    has_no_python_udfs,
    get_executed_plan,
    generate_text,
    table,
    with_conflicting_columns,
    split_words,
)

BASE_METRICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def measures(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    symbols = re.findall("[#*$%&|<>]", text or "")
    return (
        len(words),
        sum(map(len, words)),
        len(symbols),
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_metrics_match_reference_on_edge_cases(spark):
    rng = Random(0)
    fragments = ["a", "b", "😀", "#", " ", " ", "\n", "\t", "\r\n", "\x0b", "\xa0", " "]
    texts = [
        None,
        "",
        " \n \n",
        "a",
        "a b",
        "a a a",
        "a a a a",
        "a b c x a b c",
        generate_text(1, 60_000),
        "go " * 50_000,
    ]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(200)]

    actual = (
        assess_quality(corpus(spark, texts))
        .orderBy("doc_id")
        .select(*BASE_METRICS)
        .collect()
    )

    assert [tuple(row) for row in actual] == [measures(text) for text in texts]


def test_each_rule_flags_only_its_own_violation(spark):
    words = split_words(generate_text(1))
    lines = [generate_text(seed, 12) for seed in range(10)]
    bad_texts = {
        "too_short": generate_text(1, 49),
        "repeated_words": " ".join([generate_text(1, 40)] * 2),
        "word_length": " ".join(word if len(word) < 4 else word * 3 for word in words),
        "symbols": " ".join(word + "##" for word in words),
        "few_letters": " ".join(f"{word} {1000 + i}" for i, word in enumerate(words)),
        "shouting": generate_text(1).upper(),
        "few_stop_words": " ".join(word + "x" for word in words),
        "repeated_lines": "\n".join([generate_text(1), *["menu"] * 4]),
        "bullet_lines": "\n".join(f" - {line}" for line in lines),
        "ellipsis_lines": "\n".join(f"{line}..." for line in lines),
    }
    results = (
        assess_quality(corpus(spark, [*bad_texts.values(), generate_text(1, 50)]))
        .orderBy("doc_id")
        .collect()
    )

    assert [row.broken_rules for row in results] == [
        *([name] for name in bad_texts),
        [],
    ]
    assert [row.kept for row in results] == [False] * len(bad_texts) + [True]


def test_bounds_are_inclusive_and_undefined_ratios_pass(spark):
    rules = [QualityRule("symbols", "n_symbols", per="n_words", at_most=0.5)]
    valid_df = drop_low_quality(corpus(spark, ["a #", "# # a", None]), rules)
    assert sorted(row.doc_id for row in valid_df.collect()) == [0, 2]


def test_filtering_leaves_valid_rows_unchanged(spark):
    docs = with_conflicting_columns(
        corpus(
            spark,
            [
                (None, generate_text(1)),
                (1, generate_text(2)),
                (1, generate_text(2)),
                (2, None),
            ],
        )
    )
    assert drop_low_quality(docs).collect() == docs.collect()[:3]
    assert assess_quality(docs).columns[: len(docs.columns)] == docs.columns
    assert (
        assess_quality(assess_quality(docs)).collect() == assess_quality(docs).collect()
    )
    assert assess_quality(corpus(spark, [])).collect() == []


def test_rules_use_no_python_udfs_or_shuffle(spark, test_data):
    assessed_df = assess_quality(
        spark.read.parquet(str(test_data / "sf0.01/documents.parquet"))
    )
    assert has_no_python_udfs(assessed_df) and "Exchange" not in get_executed_plan(
        assessed_df
    )


def test_quality_results_match_labels(spark, test_data):
    rows_by_id = {
        row.doc_id: row
        for row in quality_rules(spark, str(test_data / "sf0.01")).collect()
    }

    for doc_id, text in table(test_data, "documents", "doc_id", "text"):
        expected = measures(text)
        assert rows_by_id[doc_id][1:7] == (
            *expected,
            expected[0] < 50 or 2 * expected[4] > expected[0],
        )
    for doc_id, quality in table(test_data, "labels", "doc_id", "quality"):
        assert rows_by_id[doc_id].kept == (
            quality == 1 and not rows_by_id[doc_id].base_failed
        )
