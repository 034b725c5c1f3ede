"""Sentence-based licence detection.

Each text is split into sentences. Those containing legal keywords are normalised and mapped to sentence IDs, and
ordered rules map sequences of IDs to licences. Based on German, Manabe and Inoue, "A sentence-matching method for
automatic license identification of source code files" (2010). Detection runs as a single projection.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    arrays_zip,
    coalesce,
    col,
    concat,
    exists,
    flatten,
    lit,
    lower,
    regexp_extract,
    regexp_instr,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
)

from cabstand.llm.expressions import all_matches, let, or_empty
from cabstand.llm.rows import pack_rows, unpack_rows
from cabstand.llm.tables import read_documents

UNKNOWN = "unknown"
# Ordered from least to most restrictive.
CATEGORIES = ("public_domain", "permissive", "copyleft", "restricted", "proprietary")

_LEGAL_KEYWORDS = (
    *(
        "licen",
        "copyright",
        "©",
        "(c)",
        "rights",
        "permission",
        "redistribut",
        "warrant",
        "liable",
        "endorse",
    ),
    *("advertising", "domain", "commons", "under", "spdx"),
)
_COMMENT_PREFIX_PATTERN = r"(?m)^[\x20\t]*+(?:/[/*]++|\*++/?|#++|;++|--++|%++)"
_SENTENCE_END_PATTERN = (
    r"[.!?:](?<!\bv\.|license:|licence:|identifier:)\s++|\n[\x20\t\r]*+\n"
)
_NORMALISATIONS = (
    (r"©|\(c\)", " copyright "),
    ("licenc", "licens"),
    (r"(?<=[0-9])\+", " or later"),
    (r"(?:\b(?:version|ver|v)|(?<=gpl)v)\.?\s*+(?=[0-9])", " "),
    (r"(?<=[0-9])\.0\b", ""),
    (r"(?:[^a-z0-9.]|(?<![0-9])\.|\.(?![0-9]))++", " "),
)

_GRANT_PATTERN = (
    r"(?:(?<!not )(?:licensed|released|distributed|published|available|provided|modify it|to you) under"
    r"|subject to the terms of|governed by|spdx license identifier|^license)\b.{0,100}?\b"
)
_GNU_NAME_PATTERNS = {
    "agpl": "(?:affero general public license|agpl)",
    "lgpl": "(?:(?:lesser|library) general public license|lgpl)",
    "gpl": "(?:(?<!affero |lesser |library )general public license|gpl)",
}
_GNU_VERSION_PATTERN = (
    r"\b(?: [al]?gpl)?(?: as published by the free software foundation)?(?: either)?( [0-9](?:\.1)?\b)?"
    r"(?:(?: of the license)? or(?: at your option)?(?: any)?( later))?"
)

# Regexes for normalised sentences, keyed by sentence ID. ``$1`` in an ID is replaced by that capture group.
SENTENCE_PATTERNS = {
    "copyright": r"\bcopyright (?:copyright )?(?:19|20)[0-9]{2}\b",
    "all_rights": r"\ball rights reserved\b",
    "mit_grant": "permission is hereby granted free of charge to any person obtaining a copy of this software",
    "mit_notice": "the above copyright notice and this permission notice shall be included in all copies",
    "isc_grant": "permission to use copy modify and(?: or)? distribute this software for any purpose with or without",
    "isc_notice": "provided that the above copyright notice and this permission notice appear in all copies",
    "bsd_grant": "redistribution and use in source and binary forms with or without modification are permitted",
    "bsd_source": "redistributions of source code must retain the above copyright notice",
    "bsd_binary": "redistributions in binary form must reproduce the above copyright notice",
    "bsd_advertising": "all advertising materials mentioning features or use of this software must display",
    "bsd_endorsement": "be used to endorse or promote products derived from this software",
    "no_warranty": "software is provided .{0,80}?as is|without any warranty|on an as is basis without warranties",
    "no_liability": "in no event shall .{1,80}? be liable",
    "unlicense_grant": "this is free and unencumbered software released into the public domain",
    "public_domain": "(?:dedicated to|placed in(?:to)?|this (?:work|file|code|text) is in) the public domain",
    "mit": _GRANT_PATTERN + r"mit\b",
    "isc": _GRANT_PATTERN + r"isc\b",
    "unlicense": _GRANT_PATTERN + r"unlicense\b",
    "cc0": _GRANT_PATTERN + r"(?:cc0|creative commons zero)\b",
    "bsd$1$2": _GRANT_PATTERN + r"(?:( [234]) clause bsd|bsd(?:( [234]) clause)?)\b",
    "apache$1": _GRANT_PATTERN + r"apache(?: software)?(?: license)?( 2| 1\.1)?\b",
    "mpl$1": _GRANT_PATTERN + r"(?:mozilla public license|mpl)( 2| 1\.1)?\b",
    "epl$1": _GRANT_PATTERN + r"(?:eclipse public license|epl)( [12])?\b",
    **{
        f"{name}$1$2": _GRANT_PATTERN + pattern + _GNU_VERSION_PATTERN
        for name, pattern in _GNU_NAME_PATTERNS.items()
    },
    "cc by$1$2": _GRANT_PATTERN
    + r"cc by((?: nc)?(?: sa| nd)?)(?: license)?( 2\.5| [1-4])?\b",
}
# Map the full names of Creative Commons terms to their abbreviations.
_ABBREVIATIONS = (
    ("creative commons (?:cc by|attribution|by)", "cc by"),
    ("non ?commercial", "nc"),
    ("share ?alike", "sa"),
    ("no ?deriv(?:ative works|atives|s)", "nd"),
)


class LicenseRule(NamedTuple):
    """Maps ``sentences``, a comma-separated list of consecutive sentence IDs, to a ``license`` and ``category``."""

    sentences: str
    license: str
    category: str


def _normalize_version(version: str) -> str:
    return version if "." in version else f"{version}.0"


def _build_versioned_rules(
    name: str, versions: Sequence[str], category: str
) -> list[LicenseRule]:
    """Build one rule per version of a named licence, plus an unversioned rule."""
    sentence_id = name.lower().replace("-", " ")
    versioned_rules = [
        LicenseRule(
            f"{sentence_id} {version}",
            f"{name}-{_normalize_version(version)}",
            category,
        )
        for version in versions
    ]
    return [*versioned_rules, LicenseRule(sentence_id, name, category)]


def _build_gnu_rules(name: str, versions: Sequence[str]) -> list[LicenseRule]:
    versioned_rules = [
        LicenseRule(
            f"{name.lower()} {version}{id_suffix}",
            f"{name}-{_normalize_version(version)}-{spdx_suffix}",
            "copyleft",
        )
        for version in versions
        for id_suffix, spdx_suffix in ((" later", "or-later"), ("", "only"))
    ]
    return [*versioned_rules, LicenseRule(name.lower(), name, "copyleft")]


_CC_VERSIONS = ("1", "2", "2.5", "3", "4")
_CC_TERMS = {"BY": "permissive", "BY-SA": "copyleft"} | dict.fromkeys(
    ("BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND"), "restricted"
)

# A rule consumes the sentences it matches, so a longer sequence must precede any sequence it contains.
RULES = (
    LicenseRule(
        "bsd_grant,bsd_source,bsd_binary,bsd_advertising,bsd_endorsement",
        "BSD-4-Clause",
        "permissive",
    ),
    LicenseRule(
        "bsd_grant,bsd_source,bsd_binary,bsd_endorsement", "BSD-3-Clause", "permissive"
    ),
    LicenseRule("bsd_grant,bsd_source,bsd_binary", "BSD-2-Clause", "permissive"),
    LicenseRule("mit_grant,mit_notice", "MIT", "permissive"),
    LicenseRule("mit_grant,no_warranty", "MIT-0", "permissive"),
    LicenseRule("isc_grant,isc_notice", "ISC", "permissive"),
    LicenseRule("isc_grant,no_warranty", "0BSD", "permissive"),
    LicenseRule("unlicense_grant", "Unlicense", "public_domain"),
    LicenseRule("unlicense", "Unlicense", "public_domain"),
    LicenseRule("cc0", "CC0-1.0", "public_domain"),
    LicenseRule("public_domain", "Public-Domain", "public_domain"),
    LicenseRule("mit", "MIT", "permissive"),
    LicenseRule("isc", "ISC", "permissive"),
    *(
        LicenseRule(f"bsd {clauses}", f"BSD-{clauses}-Clause", "permissive")
        for clauses in "234"
    ),
    LicenseRule("bsd", "BSD", "permissive"),
    *_build_versioned_rules("Apache", ("1.1", "2"), "permissive"),
    *_build_versioned_rules("MPL", ("1.1", "2"), "copyleft"),
    *_build_versioned_rules("EPL", ("1", "2"), "copyleft"),
    *_build_gnu_rules("GPL", ("1", "2", "3")),
    *_build_gnu_rules("LGPL", ("2", "2.1", "3")),
    *_build_gnu_rules("AGPL", ("1", "3")),
    *(
        rule
        for terms, category in _CC_TERMS.items()
        for rule in _build_versioned_rules(f"CC-{terms}", _CC_VERSIONS, category)
    ),
)
# Applied only when no other rule matches, because many open licences start with "all rights reserved".
FALLBACK_RULES = (LicenseRule("all_rights", "All-Rights-Reserved", "proprietary"),)


def _has_legal_keyword(text: Column) -> Column:
    return exists(lit(list(_LEGAL_KEYWORDS)), lambda keyword: text.contains(keyword))


def _match_sentence_ids(sentence: Column, patterns: Mapping[str, str]) -> Column:
    """Return the IDs matching a normalised sentence, ordered by position. A sentence may name several licences."""

    def match_pattern(sentence_id: str, pattern: str) -> Column:
        resolved_id = regexp_replace(
            regexp_extract(sentence, pattern, 0), pattern, sentence_id
        )
        match = struct(
            regexp_instr(sentence, lit(pattern)).alias("at"),
            resolved_id.alias("identifier"),
        )
        return when(sentence.rlike(pattern), match)

    matched_ids = sort_array(
        array_compact(array(*(match_pattern(*entry) for entry in patterns.items())))
    )["identifier"]
    fallback_ids = when(
        sentence.rlike(r"\b(?:licen|redistribut)"), lit([UNKNOWN])
    ).otherwise(array())
    return let(
        matched_ids, lambda ids: when(size(ids) > 0, ids).otherwise(fallback_ids)
    )


def _extract_sentence_ids(text: Column, patterns: Mapping[str, str]) -> Column:
    def identify_sentence(sentence: Column) -> Column:
        normalized = reduce(
            lambda acc, step: regexp_replace(acc, *step),
            (*_NORMALISATIONS, *_ABBREVIATIONS),
            sentence,
        )
        return let(
            trim(normalized), lambda trimmed: _match_sentence_ids(trimmed, patterns)
        )

    def scan_text(lower_text: Column) -> Column:
        sentences = split(
            regexp_replace(lower_text, _COMMENT_PREFIX_PATTERN, " "),
            _SENTENCE_END_PATTERN,
        )
        sentence_ids = flatten(
            transform(F.filter(sentences, _has_legal_keyword), identify_sentence)
        )
        return when(_has_legal_keyword(lower_text), sentence_ids).otherwise(array())

    return let(lower(text), scan_text)


def _apply_rules(sentence_ids: Column, rules: Sequence[LicenseRule]) -> Column:
    """Encode the IDs as a string of ``<id>`` tokens and replace each rule match with ``[license|category]``."""
    replacements = arrays_zip(
        lit(["<" + rule.sentences.replace(",", "><") + ">" for rule in rules]).alias(
            "sequence"
        ),
        lit([f"[{rule.license}|{rule.category}]" for rule in rules]).alias("verdict"),
    )
    sequence = concat(lit("<"), array_join(sentence_ids, "><"), lit(">"))
    return aggregate(
        replacements,
        sequence,
        lambda acc, rule: replace(acc, rule["sequence"], rule["verdict"]),
    )


def find_licenses(
    docs: DataFrame,
    sentence_patterns: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[LicenseRule] = RULES,
    fallback_rules: Sequence[LicenseRule] = FALLBACK_RULES,
) -> DataFrame:
    """Add ``sentence_ids``, ``licenses`` in order of appearance, and their most restrictive ``category``.

    Licences use SPDX identifiers where available. An unrecognised licensing sentence gets the ID ``unknown`` and
    prevents a rule from matching across it. The category is ``unknown`` if there are legal sentences but no rule
    matches, and ``none`` if there are no legal sentences, as with null or empty text. Each row is scanned
    independently, including duplicate rows.
    """
    sentence_ids = col("identifiers")
    rule_matches = col("verdicts")
    match_expr = let(
        _apply_rules(sentence_ids, rules),
        lambda primary: when(primary.contains("["), primary).otherwise(
            _apply_rules(sentence_ids, fallback_rules)
        ),
    )
    scanned = pack_rows(
        docs, identifiers=_extract_sentence_ids(or_empty("text"), sentence_patterns)
    )
    classified = scanned.withColumn(
        "verdicts", when(size(sentence_ids) > 0, match_expr).otherwise("")
    )
    category_matches = (
        when(rule_matches.contains(f"|{category}]"), category)
        for category in reversed(CATEGORIES)
    )
    return unpack_rows(
        classified,
        sentence_ids=sentence_ids,
        licenses=array_distinct(all_matches(rule_matches, r"\[([^|]+)\|", 1)),
        category=coalesce(
            *category_matches, when(rule_matches == "", "none").otherwise(UNKNOWN)
        ),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the detected licences, most restrictive category and sentence IDs for each document."""
    return find_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        size("licenses").cast("long").alias("n_licenses"),
        array_join("licenses", ",").alias("licenses"),
        "category",
        array_join("sentence_ids", ",").alias("sentence_ids"),
    )
