from collections import Counter
from random import Random

from pyspark.sql.functions import length
from xxhash import xxh64_intdigest

from cabstand.llm import line_dedup
from cabstand.llm.line_dedup import drop_repeated_lines, remove_repeated_lines
from tests.llm.corpora import (
    corpus,
    generate_text,
    table,
    with_conflicting_columns,
    split_words,
)


def lines(seed, count):
    return [generate_text(f"{seed} {i}", 6) for i in range(count)]


def find_chunk_boundaries(all_lines):
    """Return the (start, last non-blank, exclusive end) line indices of each chunk."""
    nonblank_indices = [i for i, line in enumerate(all_lines) if split_words(line)]
    hashes = [xxh64_intdigest(all_lines[i].encode(), seed=42) for i in nonblank_indices]
    rolling = [
        (curr ^ (prev << 1 | prev >> 63) ^ 1 << 63) % 2**64
        for prev, curr in zip([0, *hashes], hashes)
    ]
    cut_points = [
        i
        for i in range(2, len(nonblank_indices) - 1)
        if rolling[i - 1] > rolling[i] <= rolling[i + 1]
    ]
    bounds = (
        zip([0, *cut_points], [*cut_points, len(nonblank_indices)])
        if len(nonblank_indices) > 1
        else []
    )
    return [
        (
            nonblank_indices[start],
            nonblank_indices[end - 1],
            [*nonblank_indices, len(all_lines)][end],
        )
        for start, end in bounds
    ]


def reference_dedup_lines(documents):
    seen, results = set(), {}
    for doc_id, text in sorted(documents):
        all_lines, removed_indices, n_removed_chunks = (
            (text or "").split("\n"),
            set(),
            0,
        )
        for start, last, end in find_chunk_boundaries(all_lines):
            if (content := tuple(all_lines[start : last + 1])) in seen:
                removed_indices, n_removed_chunks = (
                    removed_indices | set(range(start, end)),
                    n_removed_chunks + 1,
                )
            seen.add(content)
        deduped_text = "\n".join(
            line for i, line in enumerate(all_lines) if i not in removed_indices
        )
        results[doc_id] = (
            n_removed_chunks,
            len(removed_indices),
            deduped_text if removed_indices else text,
        )
    return results


def collect_dedup_results(df):
    return {
        row.doc_id: (row.n_removed_chunks, row.n_removed_lines, row.text)
        for row in df.collect()
    }


def random_texts():
    rng = Random(0)
    texts = [
        "\n".join(rng.choices(["a", "b", "é\r", "", " "], k=rng.randrange(25)))
        for _ in range(400)
    ]
    return [
        None,
        None,
        "",
        "\n\n",
        "one line",
        "one line",
        "x\n" * 20_000,
        "\n".join(lines(0, 5_000) * 2),
        *texts,
    ]


def test_matches_sequential_reference_implementation(spark):
    texts = random_texts()
    assert collect_dedup_results(
        remove_repeated_lines(corpus(spark, texts))
    ) == reference_dedup_lines(enumerate(texts))


def test_hash_collisions_do_not_remove_distinct_chunks(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "_fingerprint", lambda content: length(content) % 2)
    texts = random_texts()
    assert collect_dedup_results(
        remove_repeated_lines(corpus(spark, texts))
    ) == reference_dedup_lines(enumerate(texts))


def test_detects_duplicate_block_at_any_offset(spark):
    block = lines("shared", 40)
    texts = [
        [*lines(offset, offset), *block, *lines(-offset - 1, 3)] for offset in range(12)
    ]
    actual = collect_dedup_results(
        remove_repeated_lines(corpus(spark, ["\n".join(text) for text in texts]))
    )

    assert actual[0] == (0, 0, "\n".join(texts[0]))
    for offset in range(1, 12):
        removed_lines = set(texts[offset]) - set(actual[offset][2].split("\n"))
        assert set(block[6:-6]) <= removed_lines <= set(block)


def test_handles_duplicate_rows_null_ids_and_emptied_documents(spark):
    rows = [
        (5, "a\nb"),
        (5, "a\nb"),
        (None, "a\nb"),
        (6, "\na\nb\n"),
        (None, "c\nd"),
        (7, None),
        (8, ""),
    ]
    docs = with_conflicting_columns(corpus(spark, rows))
    input_rows = docs.collect()

    assert Counter(drop_repeated_lines(docs).collect()) == Counter(
        input_rows[:2] + input_rows[4:]
    )
    assert remove_repeated_lines(corpus(spark, [])).collect() == []


def test_line_dedup_on_sample_corpus(spark, test_data):
    expected = reference_dedup_lines(table(test_data, "documents", "doc_id", "text"))
    assert (
        collect_dedup_results(line_dedup.line_dedup(spark, str(test_data / "sf0.01")))
        == expected
    )
