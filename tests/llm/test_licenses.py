import pytest

from tests.compare import get_query_plan, rows
from tests.llm.helpers import create_df, create_text_df, read_rows
from threatlens.llm import queries
from threatlens.llm.license_rules import Rule
from threatlens.llm.licenses import scan_licenses

# Excerpts from public license texts. The copyright holders are fictitious.
BSD_GRANT = """/* Copyright (c) 2020, Example Inc. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
"""
BSD_SOURCE = " * 1. Redistributions of source code must retain the above\n *    copyright notice.\n"
BSD_BINARY = (
    " * 2. Redistributions in binary form must reproduce the above copyright notice.\n"
)
BSD_NAMES = """ * 3. Neither the name of the holder nor the names of its contributors may be used to endorse or
 *    promote products derived from this software without specific prior written permission.
"""
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software, to deal in the Software without restriction, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies."""
GPL = """# This program is free software: you can redistribute it and/or modify it
# under the terms of the GNU General Public License as published by the Free
# Software Foundation, either version 3 of the License, or any later version."""

CASES = {
    "three clauses": (
        BSD_GRANT + BSD_SOURCE + BSD_BINARY + BSD_NAMES,
        ["BSD-3-Clause"],
        "permissive",
    ),
    "two clauses": (
        BSD_GRANT + BSD_SOURCE + BSD_BINARY,
        ["BSD-2-Clause"],
        "permissive",
    ),
    "clauses out of order": (BSD_BINARY + BSD_SOURCE, [], "unknown"),
    "wrapped text": (MIT, ["MIT"], "permissive"),
    "comment marks": (GPL, ["GPL-3.0"], "copyleft"),
    "spelling and case": ("LICENCED UNDER THE GPLv2", ["GPL-2.0"], "copyleft"),
    "abbreviation": (
        "It is subject to the terms of the Mozilla Public License, v. 2.0.",
        ["MPL-2.0"],
        "copyleft",
    ),
    "tag line": (
        "int x\n// SPDX-License-Identifier: LGPL-2.1-only\nint y",
        ["LGPL-2.1"],
        "copyleft",
    ),
    "longest name": (
        "Licensed under CC BY-NC-SA 3.0.",
        ["CC-BY-NC-SA-3.0"],
        "noncommercial",
    ),
    "repeated": ("Released under the MIT License. " * 3, ["MIT"], "permissive"),
    "strictest wins": (
        "Released under MIT. All rights reserved.",
        ["MIT", "All-Rights-Reserved"],
        "proprietary",
    ),
    "own copyright line": (
        "Copyright 2020 Example. All Rights Reserved.\n\nLicensed under the Apache License, Version 2.0.",
        ["Apache-2.0"],
        "permissive",
    ),
    "negated": ("This is not licensed under the MIT License.", [], "unknown"),
    "mere mention": ("I like the MIT license.", [], "unknown"),
    "ordinary prose": ("The cat sat under the table.", [], "none"),
    "very long": (
        "Under a tree. " * 50_000 + "x" * 10**6 + "\nReleased under the ISC license.",
        ["ISC"],
        "permissive",
    ),
    "empty": ("", [], "none"),
    "null": (None, [], "none"),
}


@pytest.fixture(scope="module")
def scanned(spark):
    records = [(None, name, text, 7) for name, (text, *_) in CASES.items()] * 2
    docs = create_df(
        spark, records, "doc_id bigint, name string, text string, licenses int"
    )
    return scan_licenses(docs).drop("text").toArrow().to_pylist()


@pytest.mark.parametrize("name", CASES)
def test_detects_licenses_in_both_duplicate_rows(scanned, name):
    actual = [
        (row["licenses"], row["license_category"])
        for row in scanned
        if row["name"] == name
    ]
    assert actual == [CASES[name][1:]] * 2


def test_reports_matched_license_sentences(scanned):
    sentences = {row["name"]: row["license_sentences"] for row in scanned}
    assert sentences["wrapped text"] == ["MitGrant", "MitCondition"]
    assert sentences["mere mention"] == ["Unknown"]
    assert sentences["null"] == []


def test_custom_rules_and_empty_input(spark):
    config = (
        {"Share": "share this", "Thank": "say thanks"},
        [Rule("Polite", "permissive", "Share Thank")],
        ["please"],
    )
    docs = create_text_df(
        spark,
        [
            "Please share this. Please say thanks.",
            "Please say thanks. Please share this.",
        ],
    )
    assert rows(scan_licenses(docs, *config), "doc_id", "licenses") == [
        (0, ["Polite"]),
        (1, []),
    ]
    assert rows(scan_licenses(create_text_df(spark, []), *config)) == []


def test_query_detects_license_notices_in_corpus(spark, data_dir):
    notices = {
        "Released under the MIT License.": "MIT",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "All rights reserved.": "All-Rights-Reserved",
    }
    result = queries.license_scan(spark, data_dir)
    licenses_by_doc = dict(rows(result, "doc_id", "licenses"))
    for doc_id, text in read_rows(data_dir, "documents", "doc_id", "text"):
        assert {name for notice, name in notices.items() if notice in text} <= set(
            licenses_by_doc[doc_id].split(",")
        )
        assert not licenses_by_doc[doc_id] or "under" in text or "reserved" in text
    assert not any(
        operator in get_query_plan(result)
        for operator in ("Exchange", "Python", "Arrow")
    )
