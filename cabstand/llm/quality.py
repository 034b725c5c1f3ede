"""Rule-based quality filtering: a table of thresholds, compiled into one projection over the text.

The default thresholds follow Rae et al., "Scaling Language Models" (2021), appendix A.1.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    arrays_overlap,
    col,
    concat_ws,
    flatten,
    get,
    greatest,
    length,
    lit,
    lower,
    ltrim,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from cabstand.llm.expressions import (
    NON_WHITESPACE,
    WORD,
    all_matches,
    count_matches,
    let,
    or_empty,
)
from cabstand.llm.rows import pack_rows, unpack_rows
from cabstand.llm.tables import read_documents


@dataclass(frozen=True)
class QualityRule:
    """Inclusive bounds on the metric ``measure``, optionally divided by the metric ``per``.

    A ratio with a zero denominator never fails the rule.
    """

    name: str
    measure: str
    per: str | None = None
    at_least: float = float("-inf")
    at_most: float = float("inf")

    def is_broken(self, metrics: Column) -> Column:
        value = (
            try_divide(metrics[self.measure], metrics[self.per])
            if self.per
            else metrics[self.measure]
        )
        return ~value.between(self.at_least, self.at_most)


BASE_RULES = (
    QualityRule("too_short", "n_words", at_least=50),
    QualityRule("repeated_words", "n_repeat_words", per="n_words", at_most=0.5),
)
RULES = (
    *BASE_RULES,
    QualityRule("word_length", "word_chars", per="n_words", at_least=3, at_most=10),
    QualityRule("symbols", "n_symbols", per="n_words", at_most=0.1),
    QualityRule("few_letters", "n_letter_words", per="n_words", at_least=0.8),
    QualityRule("shouting", "n_capital_words", per="n_words", at_most=0.3),
    QualityRule("few_stop_words", "n_stop_words", per="n_words", at_least=0.02),
    QualityRule("repeated_lines", "n_dup_lines", per="n_lines", at_most=0.5),
    QualityRule("bullet_lines", "n_bullet_lines", per="n_lines", at_most=0.9),
    QualityRule("ellipsis_lines", "n_ellipsis_lines", per="n_lines", at_most=0.3),
)

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a an and are as at be by for from have in is it not of on or that the this to was with
    als auf das dem den der des die ein eine für im ist mit nicht sich und von zu
    au avec dans de du en est et la le les par pas pour que qui sur un une
    al con del el es las lo los no para por se su una y
    """.split())

# Captures the first run of letters in a word. The rest of the word is consumed so that each word counts once.
_WORD_LETTERS_PATTERN = rf"(\p{{L}}++){NON_WHITESPACE}*+"


def _filter_duplicate_key_entries(
    entries: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the entries whose key occurs more than once. Sorting the entries must make equal keys adjacent."""

    def keep_duplicates(ordered: Column, keys: Column) -> Column:
        return F.filter(
            ordered,
            lambda _, i: (keys[i] == get(keys, i - 1)) | (keys[i] == get(keys, i + 1)),
        )

    return let(
        sort_array(entries),
        lambda ordered: let(
            transform(ordered, key), lambda keys: keep_duplicates(ordered, keys)
        ),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by trigrams that occur more than once in the text.

    Trigrams are first sorted as longs, with the hash in the high bits and the position in the low bits. Only those
    with equal hashes are compared as strings.
    """

    def get_trigram(pos: Column) -> list[Column]:
        return [words[pos], words[pos + 1], words[pos + 2]]

    def unpack_trigram(packed_key: Column) -> Column:
        pos = packed_key.bitwiseAND(2**32 - 1).cast("int")
        return struct(
            concat_ws(" ", *get_trigram(pos)).alias("window"), pos.alias("at")
        )

    first_words = F.slice(words, 1, greatest(size(words) - 2, lit(0)))
    packed_keys = transform(
        first_words,
        lambda _, pos: shiftleft(F.hash(*get_trigram(pos)).cast("long"), 32).bitwiseOR(
            pos
        ),
    )
    candidates = transform(
        _filter_duplicate_key_entries(packed_keys, lambda key: shiftright(key, 32)),
        unpack_trigram,
    )
    starts = _filter_duplicate_key_entries(candidates, lambda entry: entry["window"])[
        "at"
    ]
    return size(
        array_distinct(
            flatten(transform(starts, lambda pos: array(pos, pos + 1, pos + 2)))
        )
    )


def _compute_metrics(text: Column, stop_words: Collection[str]) -> Column:
    def build_metrics(tokenized: Column) -> Column:
        words = tokenized["words"]
        letters = tokenized["letters"]
        lines = tokenized["lines"]
        metrics = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": count_matches(text, "[#*$%&|<>]"),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
            "n_letter_words": size(letters),
            "n_capital_words": count_matches(
                text, rf"\p{{Lu}}(?<!\p{{L}}.)\p{{Lu}}++(?!\p{{L}}){NON_WHITESPACE}*+"
            ),
            "n_stop_words": size(
                F.filter(letters, lambda word: word.isin(sorted(stop_words)))
            ),
            "n_bullet_lines": size(
                F.filter(
                    lines, lambda line: ltrim(line).substr(1, 2).rlike(r"^[-*•‣◦]\s")
                )
            ),
            "n_ellipsis_lines": size(
                F.filter(
                    lines, lambda line: line.substr(-8, 8).rlike(r"(\.\.\.|…)\s*$")
                )
            ),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in metrics.items())
        )

    tokenized = struct(
        all_matches(text, WORD).alias("words"),
        all_matches(lower(text), _WORD_LETTERS_PATTERN, 1).alias("letters"),
        F.filter(split(text, "\n"), lambda line: line.rlike(NON_WHITESPACE)).alias(
            "lines"
        ),
    )
    return let(tokenized, build_metrics)


def _find_failed_rules(metrics: Column, rules: Sequence[QualityRule]) -> Column:
    names = array(*(when(rule.is_broken(metrics), rule.name) for rule in rules))
    return array_compact(names.cast("array<string>"))


def assess_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Add each document's quality metrics, the names of the rules it fails (``broken_rules``), and a ``kept`` flag.

    Rows are evaluated independently, so duplicate rows get the same result and no shuffle is needed. Null or empty
    text has all metrics zero and fails ``too_short``. Blank lines are not counted. For languages other than the four
    in ``STOP_WORDS``, pass their lowercase ``stop_words``.
    """
    with_metrics = pack_rows(
        docs, measures=_compute_metrics(or_empty("text"), stop_words)
    )
    metrics = col("measures")
    columns = {
        name: metrics[name] for name in with_metrics.schema["measures"].dataType.names
    }
    failed_rules = _find_failed_rules(metrics, rules)
    return unpack_rows(
        with_metrics, **columns, broken_rules=failed_rules, kept=size(failed_rules) == 0
    )


def drop_low_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that ``assess_quality`` would flag as ``kept``, without adding columns."""
    return docs.filter(
        let(
            _compute_metrics(or_empty("text"), stop_words),
            lambda metrics: size(_find_failed_rules(metrics, rules)) == 0,
        )
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's main metrics, whether it is too short or repetitive, and the result of all rules."""
    base_failed = arrays_overlap(
        "broken_rules", lit([rule.name for rule in BASE_RULES])
    )
    return assess_quality(read_documents(spark, data_dir)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        base_failed.alias("base_failed"),
        "kept",
        array_join("broken_rules", ",").alias("broken_rules"),
    )
