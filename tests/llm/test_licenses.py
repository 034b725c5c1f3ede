from textwrap import fill

from cabstand.llm.licenses import find_licenses, license_scan
from tests.llm.corpora import (
    corpus,
    has_no_python_udfs,
    get_executed_plan,
    generate_text,
    table,
    with_conflicting_columns,
)

BSD_GRANT = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met: "
)
BSD_SOURCE = (
    "1. Redistributions of source code must retain the above copyright notice. "
)
BSD_BINARY = (
    "2. Redistributions in binary form must reproduce the above copyright notice. "
)
BSD_NAMES = "3. Neither the name of Example Inc. may be used to endorse or promote products derived from this software."
NOTICES = {
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "All rights reserved.": "All-Rights-Reserved",
}


def scan_licenses(spark, texts):
    return find_licenses(corpus(spark, texts)).orderBy("doc_id").collect()


def test_detects_single_sentence_notice_variants(spark):
    notices = NOTICES | {
        "LICENCED   UNDER THE\nmit LICENCE": "MIT",
        "// SPDX-License-Identifier: LGPL-2.1-or-later": "LGPL-2.1-or-later",
        "License: GPLv2+": "GPL-2.0-or-later",
        "Distributed under the GNU Affero General Public License v3.0.": "AGPL-3.0-only",
        "It is subject to the terms of the Mozilla Public License, v. 2.0.": "MPL-2.0",
        "Available under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 licence.": "CC-BY-NC-SA-4.0",
        "Released under the 3-clause BSD license.": "BSD-3-Clause",
        "You can redistribute it and/or modify it under the terms of the GNU General Public License as published by "
        "the Free Software Foundation; either version 2 of the License, or (at your option) any later version.": (
            "GPL-2.0-or-later"
        ),
    }
    assert [row.licenses for row in scan_licenses(spark, list(notices))] == [
        [name] for name in notices.values()
    ]


def test_license_match_depends_on_sentence_order(spark):
    notice_prefix = (
        "Copyright (c) 2020 Example Inc. All rights reserved. "
        + BSD_GRANT
        + BSD_SOURCE
        + BSD_BINARY
    )
    texts = [
        fill(
            notice_prefix + BSD_NAMES, 50, initial_indent=" * ", subsequent_indent=" * "
        ),
        BSD_GRANT + BSD_SOURCE + BSD_BINARY,
        BSD_GRANT + BSD_BINARY + BSD_SOURCE,
        BSD_GRANT + BSD_SOURCE + "Redistribution for money is forbidden. " + BSD_BINARY,
    ]
    actual = scan_licenses(spark, texts)

    assert [row.licenses for row in actual] == [
        ["BSD-3-Clause"],
        ["BSD-2-Clause"],
        [],
        [],
    ]
    assert [row.category for row in actual] == [
        "permissive",
        "permissive",
        "unknown",
        "unknown",
    ]
    assert actual[3].sentence_ids == [
        "bsd_grant",
        "bsd_source",
        "unknown",
        "bsd_binary",
    ]


def test_multiple_licenses_use_most_restrictive_category(spark):
    [row] = scan_licenses(
        spark,
        [
            "SPDX-License-Identifier: MIT OR GPL-3.0-only\n\nReleased under the MIT License."
        ],
    )
    assert (sorted(row.licenses), row.category) == (["GPL-3.0-only", "MIT"], "copyleft")


def test_mentions_are_not_treated_as_license_grants(spark):
    texts = [
        None,
        "",
        "Sie kam mit dem Apache.",
        "I worked under Ada at MIT.",
        "It is not licensed under the GPL.",
    ]
    actual = scan_licenses(spark, texts)
    assert [row.licenses for row in actual] == [[]] * 5
    assert [row.category for row in actual] == ["none"] * 4 + ["unknown"]


def test_handles_long_texts_edge_case_rows_and_empty_input(spark):
    text = generate_text(1, 100_000) + " released under the MIT License"
    docs = with_conflicting_columns(corpus(spark, [(None, text)] * 2))
    result_df = find_licenses(find_licenses(docs))
    assert result_df.columns == [*docs.columns, "sentence_ids", "licenses", "category"]
    assert [row.licenses for row in result_df.collect()] == [["MIT"]] * 2
    assert scan_licenses(spark, []) == []


def test_license_scan_on_sample_corpus(spark, test_data):
    actual = dict(
        license_scan(spark, str(test_data / "sf0.01"))
        .select("doc_id", "licenses")
        .collect()
    )

    for doc_id, text in table(test_data, "documents", "doc_id", "text"):
        assert actual[doc_id] == ",".join(
            name for notice, name in NOTICES.items() if notice in text
        ), text


def test_scan_uses_no_python_udfs_or_shuffle(spark, test_data):
    result_df = find_licenses(
        spark.read.parquet(str(test_data / "sf0.01/documents.parquet"))
    )
    assert has_no_python_udfs(result_df) and "Exchange" not in get_executed_plan(
        result_df
    )
