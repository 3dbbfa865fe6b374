"""Tests for licence detection, using public licence wording embedded in synthetic documents."""

from __future__ import annotations

from random import Random

import pytest

from plumbline.llm.licence_rules import RULES, SENTENCE_PATTERNS, LicenceRule
from plumbline.llm.licences import scan_licences
from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df, generate_text
from tests.support import get_physical_plan, collect_sorted_rows

BSD_PREAMBLE = """/* Copyright (c) 2020 Example Ltd. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
"""
BSD_SOURCE_CLAUSE = " * 1. Redistributions of source code must retain the above copyright notice, this list of conditions.\n"
BSD_BINARY_CLAUSE = " * 2. Redistributions in binary form must reproduce the above\n *    copyright notice, and so on.\n"
BSD_ENDORSEMENT_CLAUSE = """ * 3. Neither the name of Example Inc. nor others may be used to endorse or promote
 *    products derived from this software.
"""
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal in it.

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED “AS IS”, WITHOUT WARRANTY OF ANY KIND."""
APACHE = """# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.
# You may obtain a copy of the License at the usual address."""
LGPL = """This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser
General Public License as published by the Free Software Foundation; either version 2.1 of the License."""

CASES = {
    "three clauses": (
        BSD_PREAMBLE + BSD_SOURCE_CLAUSE + BSD_BINARY_CLAUSE + BSD_ENDORSEMENT_CLAUSE,
        ["BSD-3-Clause"],
        "permissive",
    ),
    "two clauses": (
        BSD_PREAMBLE + BSD_SOURCE_CLAUSE + BSD_BINARY_CLAUSE,
        ["BSD-2-Clause"],
        "permissive",
    ),
    "clauses out of order": (
        BSD_PREAMBLE + BSD_BINARY_CLAUSE + BSD_SOURCE_CLAUSE,
        ["LicenseRef-All-Rights-Reserved"],
        "proprietary",
    ),
    "paragraphs": (MIT, ["MIT"], "permissive"),
    "commented header": (APACHE, ["Apache-2.0"], "permissive"),
    "lesser": (LGPL, ["LGPL-2.1"], "copyleft"),
    "one line": (
        "This work is licensed under the GNU General Public License, version 3.",
        ["GPL-3.0"],
        "copyleft",
    ),
    "no version": ("Distributed under the GPL", ["GPL"], "copyleft"),
    "short name": ("Licensed under CC BY-NC 4.0.", ["CC-BY-NC-4.0"], "restricted"),
    "long name": (
        "Licenced under Creative Commons Attribution-ShareAlike 3.0.",
        ["CC-BY-SA-3.0"],
        "copyleft",
    ),
    "tag": ("// SPDX-License-Identifier: MPL-2.0\nint main;", ["MPL-2.0"], "copyleft"),
    "decorated": ("RELEASED!! UNDER### the | MIT | License.", ["MIT"], "permissive"),
    "two licences": (
        "Released under the MIT License\nAvailable under GPLv2",
        ["MIT", "GPL-2.0"],
        "copyleft",
    ),
    "expression": (
        "SPDX-License-Identifier: (GPL-2.0-only OR ISC) AND MIT",
        ["MIT", "ISC", "GPL-2.0"],
        "copyleft",
    ),
    "dual": (
        "Licensed under the MIT license and under CC BY-NC 4.0.",
        ["MIT", "CC-BY-NC-4.0"],
        "restricted",
    ),
    "name in passing": (
        "Released under the ISC license by Example Ltd and MIT.",
        ["ISC"],
        "permissive",
    ),
    "at the far end": (
        generate_text(Random(0), 100_000) + "\nReleased under the MIT License.",
        ["MIT"],
        "permissive",
    ),
    "denied": ("This is not licensed under the MIT License.", [], "unknown"),
    "unheard of": ("Licensed under the Example Special License.", [], "unknown"),
    "lookalike": (
        "The report was published under Mitterrand. Simple software.",
        [],
        "none",
    ),
}


@pytest.fixture(scope="module")
def scanned(spark):
    rows = [(doc_id, text) for doc_id, (text, *_) in enumerate(CASES.values())]
    return dict(
        zip(CASES, collect_sorted_rows(scan_licences(create_documents_df(spark, rows))))
    )


@pytest.mark.parametrize("case", CASES)
def test_detects_licences_and_category(scanned, case):
    assert scanned[case][1:3] == CASES[case][1:]


def test_matched_sentences_are_reported_in_order(scanned):
    assert scanned["paragraphs"][3] == ["mit_permission", "mit_condition", "as_is"]


def test_edge_case_rows_and_empty_input_have_no_licences(spark):
    actual = collect_sorted_rows(
        scan_licences(create_documents_df(spark, EDGE_CASE_ROWS))
    )
    assert [row[1:] for row in actual] == [([], "none", [])] * len(EDGE_CASE_ROWS)
    assert scan_licences(create_documents_df(spark, [])).isEmpty()


def test_custom_rules_run_without_shuffle_or_python_udf(spark):
    docs_df = spark.range(1).selectExpr(
        "id AS doc_id", "'Share it freely. Never sell it.' AS text"
    )
    rule = LicenceRule("LicenseRef-Gift", "restricted", ("share", "sell"))
    result_df = scan_licences(
        docs_df,
        sentences={"share": "share it", "sell": "never sell"},
        rules=[rule],
        triggers=["it"],
    )
    assert collect_sorted_rows(result_df, "licences") == [(["LicenseRef-Gift"],)]
    assert not any(
        node in get_physical_plan(result_df) for node in ("Exchange", "Python")
    )


def test_rules_reference_exactly_the_defined_sentence_patterns():
    assert {name.rstrip("?") for rule in RULES for name in rule.sentences} == set(
        SENTENCE_PATTERNS
    )
