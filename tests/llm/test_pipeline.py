from collections import Counter

import pytest
from pyspark.sql.functions import col, count, spark_partition_id

import corpus_pipeline
from cabstand.frames import create_small_df
from cabstand.llm import rows as rows_module
from cabstand.llm.rows import salted_join, split_by_key_bitmap
from cabstand.session import changed_settings
from cabstand.workspace import materialize_to_scratch
from tests.llm.corpora import (
    corpus,
    generate_text,
    with_conflicting_columns,
    split_words,
)

QUESTION = generate_text("question", 30)


def write_data_folder(spark, data_dir, docs):
    docs.write.parquet(str(data_dir / "documents.parquet"))
    create_small_df(spark, [(1, QUESTION)], "item_id long, text string").write.parquet(
        str(data_dir / "benchmark.parquet")
    )
    return str(data_dir)


def test_each_stage_drops_expected_documents(spark, tmp_path):
    footer = "\n".join(generate_text(f"footer {i}", 6) for i in range(20))
    rows = [
        *(
            (doc_id, generate_text(doc_id), source)
            for doc_id, source in enumerate(["a", "a", "b", "b", None])
        ),
        *((10, None), (11, "too short"), (12, "buy now " * 60)),
        *(
            (20, f"{generate_text(20)}\n{footer}"),
            (21, f"{generate_text(21)}\n{footer}"),
            (22, f"{generate_text(20)}\n{footer}"),
        ),
        *(
            (30, generate_text(30)),
            (30, generate_text(30)),
            (31, generate_text(30) + " the end"),
            (None, generate_text(30)),
        ),
        (40, f"{generate_text(40)} {QUESTION}"),
    ]
    docs = with_conflicting_columns(corpus(spark, rows))
    data_dir = write_data_folder(spark, tmp_path, docs)
    columns = docs.columns
    dropped_ids = {}

    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_df, docs = docs, materialize_to_scratch(
            stage(spark, docs, data_dir), name
        )
        assert docs.columns == columns
        input_ids, output_ids = (
            Counter(row.doc_id for row in df.collect()) for df in (input_df, docs)
        )
        dropped_ids[name] = set(input_ids - output_ids)

    assert dropped_ids == {
        "quality_rules": {10, 11, 12},
        "line_dedup": {22},
        "near_dedup": {30, 31, None},
        "decontamination": {40},
    }
    texts = dict(docs.select("doc_id", "text").collect())
    assert (
        footer in texts[20]
        and texts[21].startswith(generate_text(21))
        and texts[21].count("\n") < 8
    )

    mix = corpus_pipeline.run(spark, data_dir, report=f"{data_dir}/report").collect()
    counts = dict(
        spark.read.parquet(f"{data_dir}/report").groupBy("stage").sum("rows").collect()
    )
    assert (counts["documents"], counts["decontamination"], counts["source_mix"]) == (
        len(rows),
        len(texts),
        len(mix),
    )
    assert all(
        texts[row.doc_id].startswith(row.text) and row.n_chars == len(row.text)
        for row in mix
    )
    assert (
        abs(
            sum(row.n_words for row in mix)
            - sum(len(split_words(text)) for text in texts.values())
        )
        <= 2
    )
    assert sorted(row.epoch for row in mix if row.source is None) == [1, 2, 3]


def test_empty_corpus_returns_empty_mix(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_data_folder(spark, tmp_path, corpus(spark, []))
        ).collect()
        == []
    )


def test_salted_join_spreads_hot_key_across_partitions(spark):
    skewed_df = spark.range(40_000).selectExpr("id", "if(id % 2 = 0, 0, id) AS key")
    counts_df = materialize_to_scratch(
        skewed_df.groupBy("key").agg(count("*").alias("members")), "groups"
    )
    shuffle_conf = {
        "autoBroadcastJoinThreshold": "-1",
        "adaptive.enabled": "false",
        "shuffle.partitions": "40",
    }

    with changed_settings(
        spark, {f"spark.sql.{name}": value for name, value in shuffle_conf.items()}
    ):
        joined_df = salted_join(skewed_df, counts_df, "key", col("id"))
        partition_sizes = [
            row["count"]
            for row in joined_df.groupBy(spark_partition_id()).count().collect()
        ]

    assert sum(partition_sizes) == 40_000 and max(partition_sizes) < 5_000


@pytest.mark.parametrize(
    ("bitmap_bytes", "most_likely"), [(1 << 20, 6_500), (1_000, 30_000), (100, 40_000)]
)
def test_bitmap_filter_has_no_false_negatives(
    spark, monkeypatch, bitmap_bytes, most_likely
):
    monkeypatch.setattr(rows_module, "MAX_BROADCAST_BYTES", bitmap_bytes)
    splits = split_by_key_bitmap(spark.range(40_000), spark.range(0, 40_000, 8), "id")
    candidate_ids, unmatched_ids = ([row.id for row in df.collect()] for df in splits)

    assert sorted(candidate_ids + unmatched_ids) == list(range(40_000))
    assert (
        set(range(0, 40_000, 8)) <= set(candidate_ids)
        and len(candidate_ids) <= most_likely
    )
