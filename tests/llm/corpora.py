"""Helpers for building small synthetic test corpora."""

import re
from random import Random

import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from cabstand.frames import create_small_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

_FUNCTION_WORDS = ["the", "of", "and", "to", "in"]
_SYLLABLES = ["ka", "lo", "mi", "ru", "sen", "tü", "vo", "ne", "pé", "zi", "go", "hu"]
# Column names that the operators use internally, plus some that require quoting.
CONFLICTING_COLUMNS = [
    "row",
    "key",
    "group",
    "range",
    "digest",
    "members",
    "salt",
    "start",
    "measures",
    "a.b",
    "c`d",
]


def generate_text(seed, n_words=80):
    rng = Random(seed)

    def generate_word():
        return (
            rng.choice(_FUNCTION_WORDS)
            if rng.random() < 0.25
            else "".join(rng.choices(_SYLLABLES, k=3))
        )

    return " ".join(generate_word() for _ in range(n_words))


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def corpus(spark, rows):
    """Build a documents DataFrame from texts (IDs start at 0), ``(doc_id, text)`` or ``(doc_id, text, source)``."""
    normalized_rows = [
        (*row, "web")[:3] if isinstance(row, tuple) else (i, row, "web")
        for i, row in enumerate(rows)
    ]
    records = [
        (doc_id, text, None, source, len(text or ""))
        for doc_id, text, source in normalized_rows
    ]
    return create_small_df(spark, records, DOCUMENTS_SCHEMA)


def with_conflicting_columns(df):
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def table(test_data, name, *columns):
    """Read the given columns of an sf0.01 table as a list of tuples."""
    arrow_table = pq.read_table(
        test_data / "sf0.01" / f"{name}.parquet", columns=list(columns)
    )
    return list(zip(*(arrow_table[column].to_pylist() for column in columns)))


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def has_no_python_udfs(df):
    return not re.search("Python|Pandas|InArrow", get_executed_plan(df))
