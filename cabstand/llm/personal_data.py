"""Personal data (PII) detection and masking using regex matching, checksum validation and context scoring.

Detection runs as a single projection. The patterns are possessive and anchored at the start of a run, to avoid
quadratic backtracking and deep recursion on long runs of letters or digits.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    forall,
    isnotnull,
    least,
    left,
    lit,
    reverse,
    right,
    sort_array,
    split,
    struct,
    substr,
    transform,
    translate,
    when,
)

from cabstand.llm.expressions import all_matches, count_matches, or_empty
from cabstand.llm.spans import find_match_spans, mask_spans, span_summary_columns
from cabstand.llm.tables import read_documents

MIN_SCORE = 0.5
CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.35
NEGATIVE_CONTEXT_PENALTY = 0.2

# Context words that suggest a number is not personal data.
_NEGATIVE_CONTEXT_WORDS = (
    "build|dummy|invoice|isbn|order|sample|serial|sku|tracking|version"
)


def passes_luhn(value: Column) -> Column:
    """Check whether the digits of ``value`` pass the Luhn checksum used for payment card numbers."""

    def weight_digit(digit: Column, index_from_right: Column) -> Column:
        return (
            when(
                index_from_right % 2 == 1, translate(digit, "0123456789", "0246813579")
            )
            .otherwise(digit)
            .cast("int")
        )

    digits = transform(reverse(all_matches(value, "[0-9]")), weight_digit)
    return aggregate(digits, lit(0), lambda acc, digit: acc + digit) % 10 == 0


def passes_mod97(value: Column) -> Column:
    """Check whether ``value`` passes the ISO 7064 mod-97 checksum used for IBANs."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        number = conv(character, 36, 10).cast("int")
        return (remainder * when(number < 10, 10).otherwise(100) + number) % 97

    rotated = concat(substr(value, lit(5)), value.substr(1, 4))
    return aggregate(all_matches(rotated, "[0-9A-Z]"), lit(0), update_remainder) == 1


def _digit_count_between(value: Column, min_digits: int, max_digits: int) -> Column:
    return count_matches(value, "[0-9]").between(min_digits, max_digits)


def _is_ipv4(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


@dataclass(frozen=True)
class Recognizer:
    """Detects one kind of PII.

    Matches of ``pattern`` are validated by ``confirm`` and given a base ``score``, boosted by nearby ``context`` words.
    """

    kind: str
    pattern: str
    score: float
    context: str
    confirm: Callable[[Column], Column] = isnotnull
    needs: Sequence[str] = ()

    def spans(self, text: Column) -> Column:
        def score_match(match: Column) -> Column:
            context_chars = lit(CONTEXT_CHARS)
            context_text = concat_ws(
                " ",
                right(match["before"], context_chars),
                left(match["after"], context_chars),
            )
            bonus = when(
                context_text.rlike(rf"(?iU)\b(?:{self.context})\b"), CONTEXT_BONUS
            ).otherwise(0)
            penalty = when(
                context_text.rlike(rf"(?iU)\b(?:{_NEGATIVE_CONTEXT_WORDS})\b"),
                NEGATIVE_CONTEXT_PENALTY,
            ).otherwise(0)
            score = F.round(least(self.score + bonus - penalty, lit(1.0)), 2)
            offsets = (match[name].alias(name) for name in ("start", "end"))
            return struct(*offsets, lit(self.kind).alias("kind"), score.alias("score"))

        candidates = find_match_spans(text, self.pattern, self.needs)
        return transform(
            F.filter(candidates, lambda match: self.confirm(match["value"])),
            score_match,
        )


# Country codes by IBAN length.
_IBAN_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK|FI|NL",
    19: "SI",
    20: "AT|EE|LT|LU",
    21: "CH|HR|LI|LV",
    22: "BG|DE|GB|IE|RS",
    23: "AE|IL",
    24: "AD|CZ|ES|RO|SA|SE|SK",
    25: "PT",
    26: "IS|TR",
    27: "FR|GR|IT|MC|SM",
    28: "CY|HU|PL",
    29: "BR|UA",
    31: "MT",
}
_IBAN_BODIES = "|".join(
    rf"(?<=(?:{countries})..)(?:\x20?[0-9A-Z]){{{length - 4}}}"
    for length, countries in _IBAN_LENGTHS.items()
)
_CARD_CONTEXT_WORDS = "amex|card|carte|credit|debit|kreditkarte|mastercard|tarjeta|visa"
_PHONE_CONTEXT_WORDS = (
    "call|cell|fax|mobile|móvil|phone|tel|telefon|teléfono|telephone|téléphone"
)

# These base scores are high enough to meet MIN_SCORE regardless of context.
BASE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        score=0.9,
        context="contact|correo|courriel|email|kontakt|mail",
        needs=["@"],
    ),
    Recognizer(
        "ip",
        r"[0-9](?<![0-9].)[0-9]*+(?:\.[0-9]++){3}",
        score=0.7,
        context="address|client|host|ip|server",
        confirm=_is_ipv4,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[\x20-]?[0-9]){15,}+",
        score=0.8,
        context=_CARD_CONTEXT_WORDS,
        confirm=lambda value: _digit_count_between(value, 16, 19) & passes_luhn(value),
    ),
    Recognizer(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        score=0.7,
        context=_PHONE_CONTEXT_WORDS,
        confirm=lambda value: _digit_count_between(value, 8, 15),
        needs=["+"],
    ),
)
RECOGNIZERS = (
    *BASE_RECOGNIZERS,
    Recognizer(
        "iban",
        rf"[A-Z](?<!\w.)[A-Z][0-9]{{2}}(?:{_IBAN_BODIES})(?!\w)",
        score=0.8,
        context="account|bank|compte|cuenta|iban|konto",
        confirm=passes_mod97,
    ),
    Recognizer(
        "short_card",
        r"[0-9](?:[\x20-]?[0-9]){12,}+",
        score=0.3,
        context=_CARD_CONTEXT_WORDS,
        confirm=lambda value: _digit_count_between(value, 13, 15) & passes_luhn(value),
    ),
    Recognizer(
        "ssn",
        r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        score=0.3,
        context="social security|ssn|taxpayer",
        confirm=lambda value: ~value.rlike("^(000|666|9)|-00-|-0000"),
        needs=["-"],
    ),
    Recognizer(
        "local_phone",
        r"(?<![\w+-]|[0-9]\x20)(?:\([0-9]{3}\)\x20?|[0-9]{3}-)[0-9]{3}-[0-9]{4}(?![\w-])",
        score=0.3,
        context=_PHONE_CONTEXT_WORDS,
        needs=["-"],
    ),
)


def _detect_spans(recognizers: Sequence[Recognizer], min_score: float) -> Column:
    spans = concat(*(recognizer.spans(or_empty("text")) for recognizer in recognizers))
    return sort_array(F.filter(spans, lambda span: span["score"] >= min_score))


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add ``spans`` with the ``start``, ``end``, ``kind`` and ``score`` of each PII match, ordered by position.

    Each row is scanned independently, including duplicate rows. Null or empty text has no spans. Spans of different
    kinds may overlap. A match that fails validation is discarded, and its substrings are not retried.
    """
    return docs.withColumn("spans", _detect_spans(recognizers, min_score))


def mask_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Replace each PII match in ``text`` with a placeholder such as ``[EMAIL]``. Null text stays null."""
    return docs.withColumn(
        "text", mask_spans(col("text"), _detect_spans(recognizers, min_score))
    )


def personal_data_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's email, IP, card and phone counts, and all its spans ordered by kind, then position."""
    kinds = lit([recognizer.kind for recognizer in RECOGNIZERS])
    summary_columns = span_summary_columns(
        col("spans"),
        [recognizer.kind for recognizer in BASE_RECOGNIZERS],
        lambda span: (array_position(kinds, span["kind"]), span["start"]),
    )
    scanned = find_personal_data(read_documents(spark, data_dir))
    return scanned.select(
        "doc_id", *summary_columns, array_max("spans.score").alias("top_score")
    )
