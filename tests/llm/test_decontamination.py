from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from cabstand import workspace
from cabstand.frames import create_small_df
from cabstand.llm.decontamination import (
    benchmark_contamination,
    drop_contaminated,
    find_contamination,
)
from cabstand.llm.wand import BlockMaxIndex
from tests.llm.corpora import (
    corpus,
    get_executed_plan,
    generate_text,
    table,
    with_conflicting_columns,
    split_words,
)

ITEMS_SCHEMA = "item_id long, question string, answer string"


def surround_with_filler(text, n_prefix_words=70):
    return f"{generate_text('before', n_prefix_words)} {text} {generate_text('after')}"


def matches(spark, texts, items, **options):
    result_df = find_contamination(
        corpus(spark, texts), create_small_df(spark, items, ITEMS_SCHEMA), **options
    )
    return [row.matches for row in result_df.orderBy("doc_id").collect()]


@pytest.mark.parametrize("block_postings", [1, 3, 64])
@pytest.mark.parametrize("threshold", [1, 60, 150])
def test_wand_matches_exhaustive_scoring(block_postings, threshold):
    rng = np.random.default_rng(threshold)
    impacts = np.ceil(100 * rng.random((40, 200)) ** 4).astype(int) * (
        rng.random((40, 200)) < 0.2
    )
    query_term_mask = rng.random((50, 45)) < 0.2
    terms, entries = np.nonzero(impacts)
    index = BlockMaxIndex.build(
        terms - 20, entries, impacts[terms, entries], block_postings
    )
    queries, query_terms = np.nonzero(query_term_mask)
    in_index, ranks = index.look_up(query_terms - 20)

    scores = query_term_mask[:, :40] @ impacts
    expected = [
        (query, entry, scores[query, entry])
        for query, entry in np.argwhere(scores >= threshold)
    ]
    assert (
        expected
        and sorted(index.search(queries[in_index], ranks, threshold)) == expected
    )


def test_finds_items_at_any_offset_and_in_any_shard(spark):
    items = [
        (n_words, generate_text(n_words, n_words), None)
        for n_words in (3, 14, 32, 33, 59, 300)
    ]
    texts = [
        surround_with_filler(question, offset)
        for _, question, _ in items
        for offset in range(65)
    ]
    actual = matches(spark, texts, [*items, items[0]])

    assert actual == [
        [(item_id, 1.0, 1.0, None)] for item_id, *_ in items for _ in range(65)
    ]
    assert matches(spark, texts, items, shard_words=60) == actual


def test_sharding_writes_no_text_and_preserves_rows_with_duplicate_or_null_ids(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(workspace, "scratch_root", lambda spark: str(tmp_path))
    questions = [generate_text(f"item {i}", 20) for i in range(8)]
    items = create_small_df(
        spark,
        [(i, question, None) for i, question in enumerate(questions)],
        ITEMS_SCHEMA,
    )
    doc_item_ids = [
        (1, range(8)),
        (1, range(8)),
        (1, [3]),
        (1, []),
        (None, [0, 7]),
        (None, []),
    ]
    rows = [
        (doc_id, surround_with_filler(" ".join(questions[i] for i in ids)))
        for doc_id, ids in doc_item_ids
    ]
    docs = with_conflicting_columns(corpus(spark, [*rows, (2, None)]))

    actual = (
        find_contamination(docs, items, shard_words=80)
        .select("doc_id", "matches.item_id")
        .collect()
    )

    expected = Counter((doc_id, tuple(ids)) for doc_id, ids in [*doc_item_ids, (2, [])])
    assert Counter((doc_id, tuple(ids)) for doc_id, ids in actual) == expected
    schemas = [
        str(pq.read_schema(path).remove_metadata())
        for path in tmp_path.rglob("*.parquet")
    ]
    assert any("matches" in schema for schema in schemas) and not any(
        "text" in schema for schema in schemas
    )


def test_matches_modified_and_partial_copies_but_not_word_overlap_alone(spark):
    words = split_words(generate_text("item", 48))
    expected_by_text = {
        "“" + ",\n".join(words).upper() + "”": True,
        " ".join("other" if i % 8 == 7 else word for i, word in enumerate(words)): True,
        " ".join(words[20:33]): True,
        " ".join(words[20:30]): False,
        " ".join(reversed(words)): False,
    }
    actual = matches(
        spark,
        [surround_with_filler(text) for text in expected_by_text],
        [(1, " ".join(words), None)],
    )
    assert list(map(bool, actual)) == list(expected_by_text.values())


def test_short_question_requires_nearby_answer(spark):
    short = "What is the capital of Zubia?"
    long = "请问这座虚构城市里最高的那座山叫什么名字"
    texts = [
        surround_with_filler(short),
        surround_with_filler(f"{short} Port Vone."),
        surround_with_filler(short) + generate_text(1, 200) + " Port Vone",
        f"他说{long}呢",
    ]
    actual = matches(spark, texts, [(1, short, "Port Vone"), (2, long, "青山")])
    assert actual == [[], [(1, 1.0, 1.0, 1.0)], [], [(2, 1.0, 1.0, 0.0)]]


def test_question_shorter_than_index_term_matches_with_answer(spark):
    items = [
        (1, "Zubia, capital?", "Vone"),
        (2, "Quorble", "to wander"),
        (3, "Mount Ezzel", None),
        (4, None, "Vone"),
    ]
    expected_by_text = {
        surround_with_filler("Q: zubia capital A: Vone"): [1],
        f"{generate_text(1)} to wander: quorble": [2],
        f"{generate_text(2)} Vone Zubia": [],
        f"capital {generate_text(3)}": [],
        surround_with_filler("Zubia, capital? Quorble. Mount Ezzel"): [],
    }
    actual = matches(spark, list(expected_by_text), items)
    assert [[match.item_id for match in doc_matches] for doc_matches in actual] == list(
        expected_by_text.values()
    )


def test_keeps_edge_case_rows_unless_contaminated(spark):
    question = generate_text("item", 20)
    rows = [
        (None, None),
        (1, ""),
        (2, generate_text(2)),
        (2, generate_text(2)),
        (None, surround_with_filler(question, 200_000)),
    ]
    docs = with_conflicting_columns(corpus(spark, rows))
    items = create_small_df(
        spark,
        [(None, question, None), (2, None, None), (3, "", ""), (4, "the", None)],
        ITEMS_SCHEMA,
    )
    clean_df = drop_contaminated(docs, items)

    assert "Exchange" not in get_executed_plan(clean_df)
    assert Counter(clean_df.collect()) == Counter(docs.collect()[:4])
    assert drop_contaminated(docs, items.limit(0)).count() == 5
    assert find_contamination(corpus(spark, []), items).collect() == []


def test_benchmark_contamination_on_sample_corpus(spark, test_data):
    items = table(test_data, "benchmark", "item_id", "text")
    actual = {
        row.doc_id: row
        for row in benchmark_contamination(spark, str(test_data / "sf0.01")).collect()
    }

    for doc_id, text in table(test_data, "documents", "doc_id", "text"):
        expected_ids = [str(item_id) for item_id, question in items if question in text]
        assert actual[doc_id][1:4] == (
            bool(expected_ids),
            len(expected_ids),
            ",".join(expected_ids),
        )
