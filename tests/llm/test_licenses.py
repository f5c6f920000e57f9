"""License scanner tests, using synthetic notices based on each license's standard wording."""

from __future__ import annotations

import random

import pytest

from fleetwright.llm.license_rules import (
    CATEGORIES,
    COMMON_LICENSES,
    LicenseRule,
    LicenseRuleSet,
    SentencePattern,
)
from fleetwright.llm.licenses import scan_licenses
from fleetwright.llm.queries import license_findings
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_prose
from tests.support import get_physical_plan, collect_rows, get_sample_data_dir

BSD_GRANT = """/* Copyright (c) 2019 Nobody. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
"""
BSD_SOURCE_CLAUSE = " * 1. Redistributions of source code must\n *    retain the above copyright notice.\n"
BINARY = (
    " * 2. Redistributions in binary form must reproduce the above copyright notice.\n"
)
BSD_ENDORSEMENT_CLAUSE = " * 3. No name may be used to endorse or promote products derived from this software.\n"
MIT_GRANT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy. "
)
MIT_NOTICE = (
    "This copyright notice and this permission notice shall be included in all copies."
)
GNU = """# You can redistribute it and/or modify it under the terms of the GNU {}General Public
# License as published by the Free Software Foundation, either version {} of the License, or
# (at your option) any later version."""
RIGHTS_RESERVED_NOTICE = "Copyright 2020 Acme. All rights reserved.\n"
AS_IS_DISCLAIMER = 'THE SOFTWARE IS PROVIDED "AS IS".'

CASES = [
    ("Released under the MIT License.", ["MIT"], "permissive"),
    ("LICENCED UNDER THE APACHE LICENCE, VERSION 2.0", ["Apache-2.0"], "permissive"),
    ("Licensed under CC BY-NC 4.0.", ["CC-BY-NC-4.0"], "restricted"),
    (
        "Available under a Creative Commons Attribution-ShareAlike License.",
        ["CC-BY-SA"],
        "copyleft",
    ),
    (
        "It is licensed under the GNU General Public License, version 3.",
        ["GPL-3.0-only"],
        "copyleft",
    ),
    (GNU.format("", 2), ["GPL-2.0-or-later"], "copyleft"),
    (GNU.format("Lesser ", 2.1), ["LGPL-2.1-or-later"], "copyleft"),
    (
        "// SPDX-License-Identifier: AGPL-3.0-or-later",
        ["AGPL-3.0-or-later"],
        "copyleft",
    ),
    (
        "It is subject to the terms of the Mozilla Public License, v. 2.0.",
        ["MPL-2.0"],
        "copyleft",
    ),
    ("Licensed under the MIT license or GPLv2.", ["GPL-2.0-only", "MIT"], "copyleft"),
    (BSD_GRANT + BSD_SOURCE_CLAUSE + BINARY, ["BSD-2-Clause"], "permissive"),
    (
        BSD_GRANT + BSD_SOURCE_CLAUSE + BINARY + BSD_ENDORSEMENT_CLAUSE,
        ["BSD-3-Clause"],
        "permissive",
    ),
    (BSD_GRANT + BINARY + BSD_SOURCE_CLAUSE, ["All-Rights-Reserved"], "proprietary"),
    (MIT_GRANT + MIT_NOTICE, ["MIT"], "permissive"),
    (MIT_GRANT, ["MIT-0"], "permissive"),
    ("Dedicated to the public domain.", ["Public-Domain"], "public_domain"),
    ("Tous droits réservés.", ["All-Rights-Reserved"], "proprietary"),
    (
        generate_prose(0, 30_000) + "\nno stop before it\nAll rights reserved",
        ["All-Rights-Reserved"],
        "proprietary",
    ),
    ("This is not licensed under the MIT License.", [], "unknown"),
    ("Licensed under the Teapot Terms.", [], "unknown"),
    (
        "She studied at MIT under an Apache elder and lost her driving licence.",
        [],
        "none",
    ),
    ("The report was published under MIT supervision.", [], "none"),
    (
        RIGHTS_RESERVED_NOTICE + "Licensed under the Apache License, Version 2.0.",
        ["Apache-2.0"],
        "permissive",
    ),
    (
        RIGHTS_RESERVED_NOTICE * 2 + "This is part of Tea. " + MIT_GRANT + MIT_NOTICE,
        ["MIT"],
        "permissive",
    ),
    (
        RIGHTS_RESERVED_NOTICE + "Use of this code is governed by a BSD-style license.",
        ["BSD"],
        "permissive",
    ),
    ("SPDX-License-Identifier: MIT\n" + RIGHTS_RESERVED_NOTICE, ["MIT"], "permissive"),
    (
        RIGHTS_RESERVED_NOTICE
        + generate_prose(1, 100)
        + " Released under the MIT License.",
        ["All-Rights-Reserved", "MIT"],
        "proprietary",
    ),
    ("Name: foo\nLicense: GPL-3.0\nVersion: 2", ["GPL-3.0-only"], "copyleft"),
    ("Name: foo\r\nLicense: MIT\r\nMakes tea", ["MIT"], "permissive"),
    (
        "  GNU GENERAL PUBLIC LICENSE\n  Version 3, 29 June 2007\n\n Copyright (C) 2007 Nobody",
        ["GPL-3.0-only"],
        "copyleft",
    ),
    (
        "Apache License\nVersion 2.0, January 2004\nhttp://a.example/",
        ["Apache-2.0"],
        "permissive",
    ),
    (
        "Mozilla Public License Version 2.0\n=====\n\n1. Definitions",
        ["MPL-2.0"],
        "copyleft",
    ),
    ("GPL version 3 was debated at length.", [], "none"),
    (MIT_GRANT + "Commercial use is forbidden. " + MIT_NOTICE, [], "unknown"),
    (MIT_GRANT + "Keep this notice in every copy. " + AS_IS_DISCLAIMER, [], "unknown"),
    (MIT_GRANT + AS_IS_DISCLAIMER + " Enjoy.", ["MIT-0"], "permissive"),
    (
        BSD_GRANT
        + BSD_SOURCE_CLAUSE
        + BINARY
        + BSD_ENDORSEMENT_CLAUSE.replace("No name", "Neither Acme Inc. nor its staff"),
        ["BSD-3-Clause"],
        "permissive",
    ),
]


@pytest.fixture(scope="module")
def findings(spark) -> list[tuple]:
    rows = [*[(doc_id, case[0]) for doc_id, case in enumerate(CASES)], *EDGE_CASE_ROWS]
    return collect_rows(scan_licenses(documents(spark, rows)))


@pytest.mark.parametrize("number", range(len(CASES)))
def test_detects_expected_licenses_and_category(findings, number):
    assert findings[len(EDGE_CASE_ROWS) + number][1:3] == CASES[number][1:]


def test_edge_case_rows_have_no_license(findings):
    assert [row[1:] for row in findings[: -len(CASES)]] == [([], "none", [])] * len(
        EDGE_CASE_ROWS
    )


SAMPLE_SENTENCES = {
    "copyright": "Copyright 2020 Acme.",
    "all_rights_reserved": "All rights reserved.",
    "mit_grant": MIT_GRANT,
    "mit_notice": MIT_NOTICE,
    "as_is": AS_IS_DISCLAIMER,
    "bsd_grant": "Redistribution and use in source and binary forms are permitted.",
    "bsd_source": BSD_SOURCE_CLAUSE,
    "bsd_binary": BINARY,
    "bsd_endorsement": BSD_ENDORSEMENT_CLAUSE,
    "under_GPL=2.0": "Released under GPLv2.",
    "or_later": "You may take at your option any later version.",
    "unknown": "See the license agreement.",
    "other": "Tea is served under the trees.",
}


def fit(rule: LicenseRule, labels: list, pos: int) -> tuple[int, str] | None:
    """Match the rule at ``pos`` and return the end index and captured value, or None."""
    value = ""
    for token in rule.sequence.split():
        name, _, captured = str([*labels, "end"][pos]).partition("=")
        if name == token.rstrip("?=") and (captured or not token.endswith("=")):
            pos = pos + (name != "end")
            value = value or captured
        elif not token.endswith("?"):
            return None
    return pos, value


def reference_match_licenses(sentences: list[str]) -> tuple[list[str], str]:
    labels: list = list(sentences)
    for rule in COMMON_LICENSES.rules:
        for pos in range(len(labels)):
            if pos < len(labels) and (match := fit(rule, labels, pos)):
                preceding = (
                    [] if labels[pos - 1] == "other" else labels[max(pos - 2, 0) : pos]
                )
                context = preceding + labels[match[0] : match[0] + 6]
                if not (
                    rule.yields and any(isinstance(label, tuple) for label in context)
                ):
                    labels[pos : match[0]] = [
                        (rule.license.format(match[1]), rule.category)
                    ]
    licenses = dict(label for label in labels if isinstance(label, tuple))
    fallback = (
        "unknown" if set(sentences) - {"other", *COMMON_LICENSES.neutral} else "none"
    )
    return list(licenses), max(
        licenses.values(), key=CATEGORIES.index, default=fallback
    )


def test_random_sentence_sequences_match_reference(spark):
    rng = random.Random(0)
    fragments = [
        *SAMPLE_SENTENCES,
        "mit_grant mit_notice",
        "bsd_grant bsd_source bsd_binary",
        "other other",
    ]
    sequences = [
        " ".join(rng.choices(fragments, k=rng.randrange(9))).split() for _ in range(600)
    ]
    rows = [
        (n, " ".join(map(SAMPLE_SENTENCES.get, labels)))
        for n, labels in enumerate(sequences)
    ]
    actual = collect_rows(scan_licenses(documents(spark, rows)))
    for labels, (_, *result, sentences) in zip(sequences, actual, strict=True):
        assert sentences == [label for label in labels if label != "other"]
        assert tuple(result) == reference_match_licenses(labels), labels


def test_supports_custom_rule_set(spark):
    patterns = (
        SentencePattern("pour", r"pour tea v(\d)"),
        SentencePattern("share", "share the tea"),
    )
    rule_set = LicenseRuleSet(
        ("tea",),
        patterns,
        (LicenseRule("Teapot-{}", "copyleft", "pour= other? share"),),
    )
    rows = [
        (1, "Pour tea, v2. Wait. Share the tea!"),
        (2, "Share the tea. Pour tea, v2."),
    ]
    assert collect_rows(scan_licenses(documents(spark, rows), rule_set)) == [
        (1, ["Teapot-2.0"], "copyleft", ["pour=2.0", "share"]),
        (2, [], "unknown", ["share", "pour=2.0"]),
    ]
    assert scan_licenses(documents(spark, []), rule_set).isEmpty()


def test_scan_plan_has_no_python_udf_or_shuffle(spark):
    plan = get_physical_plan(license_findings(spark, get_sample_data_dir("sf0.001")))
    assert not any(node in plan for node in ("Exchange", "Python", "Arrow"))
