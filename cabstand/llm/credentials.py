"""Detect secrets by linking the parts of a credential.

A credential often consists of an identifier, a secret and an endpoint. Strong matches are always reported. Weak ones,
such as a user name, a URL or a random-looking string, are harmless alone and reported only if an interval join finds
a complementary part nearby in the same scope. Blank lines, horizontal rules and ``[section]`` headers end a scope.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    floor,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from cabstand.llm.expressions import let, or_empty, prefix_sums
from cabstand.llm.spans import find_match_spans, span_summary_columns
from cabstand.llm.tables import read_documents
from cabstand.workspace import materialize_to_scratch

MAX_GAP_CHARS = 300

_SCOPE_DELIMITER_PATTERN = r"\n[\x20\t]*+(?:-{3,}+|\[[^\]\n]++\])?[\x20\t\r]*+(?=\n)"
_ASSIGNMENT_PATTERN = r"""["']?\x20*+[:=]\x20*+["']?"""
_ASSIGNMENT_OPERATORS = (":", "=")


@dataclass(frozen=True)
class SecretRule:
    """A rule for matches of ``pattern`` that also match ``confirm``. If set, ``partners`` requires one such kind nearby."""

    kind: str
    pattern: str
    confirm: str = ""
    needs: Sequence[str] = ()
    partners: Sequence[str] = ()

    def spans(self, text: Column) -> Column:
        def to_span(match: Column) -> Column:
            return struct(
                match["start"].alias("start"),
                match["end"].alias("end"),
                lit(self.kind).alias("kind"),
            )

        matches = find_match_spans(text, self.pattern, self.needs)
        return transform(
            F.filter(matches, lambda match: match["value"].rlike(self.confirm)), to_span
        )


BASE_SECRET_RULES = (
    SecretRule(
        "assign",
        rf"(?i)(?:password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}[A-Za-z0-9+/_.=-]++",
        confirm=rf"^\w++{_ASSIGNMENT_PATTERN}[A-Za-z0-9+/_.=-]{{6}}",
        needs=_ASSIGNMENT_OPERATORS,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{16,}+", needs=["AKIA"]),
    SecretRule("hex", "[0-9a-f]{24,}+"),
)
SECRET_RULES = (
    *BASE_SECRET_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[\w\s+/=\\]*+(?:-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
        needs=["-----BEGIN"],
    ),
    SecretRule("url_login", r"(?<=://)[^\s:/@]++:[^\s/@]++(?=@)", needs=["://"]),
    SecretRule(
        "identifier",
        rf"(?i)(?<![a-z])(?:user(?:_?name|_?id)?|uid|login|(?:client|account|app|key)_?s?id){_ASSIGNMENT_PATTERN}[\w.@-]{{2,}}+",
        needs=_ASSIGNMENT_OPERATORS,
        partners=["assign", "hex", "private_key", "passphrase", "random_string"],
    ),
    SecretRule(
        "endpoint",
        r"""(?i)(?<![a-z])(?:[a-z][a-z0-9+]{1,15}://[^\s"'<>]++"""
        rf"""|(?:host(?:name)?|server|endpoint){_ASSIGNMENT_PATTERN}[^\s"'<>;,]++)""",
        needs=_ASSIGNMENT_OPERATORS,
        partners=["assign", "access", "private_key", "passphrase"],
    ),
    SecretRule(
        "passphrase",
        rf"""(?i)(?<![a-z])(?:pass(?:phrase|code)?|pwd|pw|pin|auth){_ASSIGNMENT_PATTERN}[^\s"';,]{{4,}}+""",
        needs=_ASSIGNMENT_OPERATORS,
        partners=["access", "identifier", "endpoint"],
    ),
    SecretRule(
        "random_string",
        r"(?<![\w+/.:-])[\w+/-]{20,}+={0,2}",
        confirm="^(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9])",
        partners=["access", "identifier"],
    ),
)


def _find_candidate_spans(text: Column, rules: Sequence[SecretRule]) -> Column:
    """Return every candidate ``span`` in the text with its ``scope`` index."""

    def assign_scopes(spans: Column) -> Column:
        scopes = prefix_sums(
            transform(spans, lambda span: (span["kind"] == "").cast("int"))
        )
        scoped_spans = zip_with(
            spans,
            scopes,
            lambda span, scope: struct(span.alias("span"), scope.alias("scope")),
        )
        return F.filter(scoped_spans, lambda entry: entry["span"]["kind"] != "")

    def add_scope_delimiters(spans: Column) -> Column:
        delimited_spans = sort_array(
            concat(spans, SecretRule("", _SCOPE_DELIMITER_PATTERN).spans(text))
        )
        return when(size(spans) > 1, delimited_spans).otherwise(spans)

    return let(
        let(concat(*(rule.spans(text) for rule in rules)), add_scope_delimiters),
        assign_scopes,
    )


def _find_linked_spans(
    candidates_df: DataFrame, rules: Sequence[SecretRule], max_gap: int
) -> DataFrame:
    """Return each row's weak spans that have a partner within ``max_gap`` characters in the same scope.

    The interval join is binned by text position, so a span is compared only with the few spans that share its bins.
    """

    def explode_bins(df: DataFrame, margin: int) -> DataFrame:
        start = col("span.start") - margin
        end = col("span.end") + margin
        bins = sequence(
            floor(start / (2 * max_gap + 1)), floor(end / (2 * max_gap + 1))
        )
        return df.withColumn("stretch", explode(bins))

    weak_df = candidates_df.filter(
        col("span.kind").isin([rule.kind for rule in rules if rule.partners])
    )
    partners_df = explode_bins(candidates_df, 0).withColumnRenamed("span", "partner")
    allowed_pairs = [
        f"{rule.kind} {partner}" for rule in rules for partner in rule.partners
    ]
    gap = greatest(
        col("span.start") - col("partner.end"), col("partner.start") - col("span.end")
    )
    return (
        explode_bins(weak_df, max_gap)
        .join(partners_df, ["row", "scope", "stretch"])
        .filter(
            gap.between(0, max_gap)
            & concat_ws(" ", "span.kind", "partner.kind").isin(allowed_pairs)
        )
        .groupBy("row")
        .agg(collect_set("span").alias("linked"))
    )


def find_secrets(
    docs_df: DataFrame,
    rules: Sequence[SecretRule] = SECRET_RULES,
    max_gap: int = MAX_GAP_CHARS,
) -> DataFrame:
    """Scan for secrets and return ``doc_id``, ``spans`` sorted by position, and ``n_linked`` for each input row.

    ``n_linked`` counts the weak spans confirmed by a partner; overlapping spans cannot be partners.
    Rows are scanned independently, so spans never link across rows with duplicate or null ids. A null or empty
    text has no spans, and other input columns are ignored. Texts are read once; only positions are stored or
    shuffled, never the secrets themselves.
    """
    candidate_spans = _find_candidate_spans(or_empty("text"), rules).alias("parts")
    scanned_df = materialize_to_scratch(
        docs_df.select("doc_id", candidate_spans).withColumn(
            "row", monotonically_increasing_id()
        ),
        "secret_parts",
    )
    has_multiple_spans = size("parts") > 1
    linked_df = _find_linked_spans(
        scanned_df.filter(has_multiple_spans).select("row", inline("parts")),
        rules,
        max_gap,
    )
    result_df = scanned_df.filter(has_multiple_spans).join(linked_df, "row", "left")
    result_df = result_df.unionByName(
        scanned_df.filter(~has_multiple_spans), allowMissingColumns=True
    )

    strong_spans = F.filter(
        "parts.span",
        lambda span: span["kind"].isin(
            [rule.kind for rule in rules if not rule.partners]
        ),
    )
    linked_spans = coalesce("linked", array())
    return result_df.select(
        "doc_id",
        sort_array(concat(strong_spans, linked_spans)).alias("spans"),
        size(linked_spans).cast("long").alias("n_linked"),
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's assigned secrets, access keys and hex strings, and list all its spans by position."""
    kinds = lit([rule.kind for rule in SECRET_RULES])
    summary_columns = span_summary_columns(
        col("spans"),
        [rule.kind for rule in BASE_SECRET_RULES],
        lambda span: (span["start"], array_position(kinds, span["kind"])),
    )
    return find_secrets(read_documents(spark, data_dir)).select(
        "doc_id", *summary_columns, "n_linked"
    )
