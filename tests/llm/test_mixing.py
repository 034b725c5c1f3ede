from collections import Counter
from itertools import cycle

import pytest

from cabstand.llm.mixing import assign_cyclic_weights, mix_sources, plan_mix, source_mix
from cabstand.session import changed_settings
from tests.llm.corpora import (
    corpus,
    has_no_python_udfs,
    get_executed_plan,
    generate_text,
    table,
    with_conflicting_columns,
    split_words,
)


def reference_source_targets(sizes, weights):
    targets, remaining = {}, dict(weights)
    while True:
        budget = sum(sizes.values()) - sum(targets.values())
        shares = {
            source: budget * weight / sum(remaining.values())
            for source, weight in remaining.items()
        }
        capped = {
            source: 3 * sizes[source]
            for source in shares
            if shares[source] > 3 * sizes[source]
        }
        if not capped:
            return targets | shares
        targets |= capped
        remaining = {
            source: weight
            for source, weight in remaining.items()
            if source not in capped
        }


def total_by_source(rows, column):
    totals = Counter()
    for row in rows:
        totals[row.source] += row[column]
    return totals


def make_imbalanced_corpus(spark):
    counts = {"B": 1, "a": 9, "b": 200, "é": 14, "😀": 0, None: 30}
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [
        (doc_id, generate_text(doc_id, 5 + doc_id % 17), source)
        for doc_id, source in enumerate(sources)
    ]
    return corpus(
        spark,
        [
            *rows,
            rows[20],
            (None, generate_text(1), "b"),
            (900, None, "😀"),
            (901, " ", "b"),
        ],
    )


def assert_matches_targets(rows):
    sizes = total_by_source(rows, "size")
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = reference_source_targets(
        sizes, dict(zip(sorted_sources, cycle([5, 2, 1])))
    )
    sampled_words = total_by_source(rows, "taken")
    for row in rows:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert abs(sampled_words[row.source] - row.target) <= 0.5
        epochs = sampled_words[row.source] // max(row.source_size, 1)
        assert epochs * row.size <= row.taken <= min(epochs + 1, 3) * row.size


def test_plan_redistributes_capped_budget_and_meets_word_targets(spark):
    docs = make_imbalanced_corpus(spark)
    rows = plan_mix(docs, assign_cyclic_weights(docs)).collect()

    assert len(rows) == docs.count()
    assert all(row.size == len(split_words(row.text)) for row in rows)
    assert_matches_targets(rows)


def test_cyclic_weights_continue_across_partitions(spark):
    sources = [*sorted(f"site {number}" for number in range(500)), "\uffff", "😀", None]
    with changed_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        weights = assign_cyclic_weights(
            corpus(spark, [(1, "", source) for source in reversed(sources)])
        )
        assert dict(weights.collect()) == dict(zip(sources, cycle([5, 2, 1])))


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    def collect_sample(docs, seed):
        return Counter(
            plan_mix(docs, {"b": 1}, total_words=500, seed=seed)
            .select("doc_id", "taken")
            .collect()
        )

    docs = make_imbalanced_corpus(spark)
    baseline = collect_sample(docs, 0)
    with changed_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert (
            collect_sample(docs.repartition(5), 0)
            == baseline
            != collect_sample(docs, 1)
        )


def test_mix_matches_planned_word_counts(spark):
    docs = with_conflicting_columns(make_imbalanced_corpus(spark))
    mix_df = mix_sources(docs, {"a": 1, None: 1, "b": 0, "absent": 9}, total_words=410)
    rows = mix_df.collect()
    texts = dict(docs.select("doc_id", "text").collect())

    assert mix_df.columns == [*docs.columns, "epoch", "n_words"]
    assert total_by_source(rows, "n_words") == {"a": 205, None: 205}
    assert {row.epoch for row in rows if row.source == "a"} == {1, 2, 3}
    assert all(
        row.n_words == len(split_words(row.text))
        and texts[row.doc_id].startswith(row.text)
        for row in rows
    )
    assert sum(row.text != texts[row.doc_id] for row in rows) <= 2


def test_oversized_budget_is_capped_at_max_epochs(spark):
    plan_df = plan_mix(
        corpus(spark, [generate_text(1, 100_000)]), {"web": 1}, total_words=10**9
    )
    assert plan_df.first().taken == 300_000


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_plan_handles_corpus_without_words(spark, texts):
    docs = corpus(spark, texts)
    assert [
        row[-4:] for row in plan_mix(docs, assign_cyclic_weights(docs)).collect()
    ] == [(0, 0, 0.0, 0)] * len(texts)


def test_source_mix_matches_reference_on_test_corpus(spark, test_data):
    mix_df = source_mix(spark, str(test_data / "sf0.01"))
    rows = mix_df.collect()

    assert has_no_python_udfs(mix_df) and "SinglePartition" not in get_executed_plan(
        mix_df
    )
    documents = table(test_data, "documents", "doc_id", "text")
    assert {row.doc_id: row.size for row in rows} == {
        doc_id: len(split_words(text)) for doc_id, text in documents
    }
    assert_matches_targets(rows)
