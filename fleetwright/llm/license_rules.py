"""Sentence patterns for common licence notices, and rules mapping sentence sequences to licences.

Patterns are matched against normalised sentences: lowercased, using the spelling "license", with
punctuation replaced by single spaces and dots kept only inside version numbers.
"""

from __future__ import annotations

from dataclasses import dataclass

# Ordered from least to most restrictive.
CATEGORIES = ("public_domain", "permissive", "copyleft", "restricted", "proprietary")

# These terms mark a sentence as licence-related even if no sentence pattern matches it.
LEGAL_TERMS_PATTERN = (
    r"\b(?:licensed|license (?:agreement|terms)|spdx|copyleft|redistributions?)\b"
)


@dataclass(frozen=True)
class SentencePattern:
    """A named regex for a known sentence. It may capture one value, such as a version."""

    name: str
    pattern: str


@dataclass(frozen=True)
class LicenseRule:
    """A rule that maps a sequence of consecutive sentences to a licence.

    ``sequence`` lists sentence names. A ``?`` suffix makes a sentence optional, and ``=`` requires
    a captured value, which replaces ``{}`` in the licence name. ``other`` matches a sentence
    unrelated to licensing, and ``end`` matches the end of the text. If ``yields`` is set, the rule
    is skipped within the header of a licence matched by an earlier rule.
    """

    license: str
    category: str
    sequence: str
    yields: bool = False


@dataclass(frozen=True)
class LicenseRuleSet:
    """Sentence patterns and ordered rules. Every known sentence must contain a keyword in ``cues``.

    Sentences listed in ``neutral`` do not indicate a licence unless they are part of a rule match.
    """

    cues: tuple[str, ...]
    sentences: tuple[SentencePattern, ...]
    rules: tuple[LicenseRule, ...]
    neutral: tuple[str, ...] = ()


_GRANT_PATTERN = (
    r"(?:(?<!not )(?<!no longer )(?:licensed|released|distributed|available|published|provided"
    r"|modify it) (?:to you )?under|(?<!not )(?:subject to|governed by|covered by)"
    r"|spdx license identifier|^license) (?:the terms (?:and conditions )?of )?(?:either )?"
)
# A grant may name other licences first, as in "under the MIT license or the Apache license".
_LICENSED_UNDER_PATTERN = (
    _GRANT_PATTERN + r"(?:(?:[\w.]+ ){1,8}?(?:or|and) )?(?:the |an? )?"
)
_VERSION_PATTERN = r"(?: version| ?v)? ?(\d(?:\.\d)?)"
_FSF_SUFFIX_PATTERN = r"(?: as published by the free software foundation)?(?: either)?"
# Names that are also ordinary words match only in an SPDX tag or before licence-like wording.
_LICENSE_CONTEXT_PATTERN = r"(?:(?<=identifier \w{3,6})|(?=$| (?:license|software|style|version|v?\d|or|and|copyright)\b))"

# Licences that notices refer to by name: (identifier, category, name pattern, has versions).
_NAMED_LICENSES = (
    ("AGPL", "copyleft", r"(?:gnu )?(?:affero general public license|agpl)", True),
    (
        "LGPL",
        "copyleft",
        r"(?:gnu )?(?:(?:lesser|library) general public license|lgpl)",
        True,
    ),
    ("GPL", "copyleft", r"(?:gnu )?(?:general public license|gpl)", True),
    ("GFDL", "copyleft", r"(?:gnu )?(?:free documentation license|gfdl)", True),
    ("MPL", "copyleft", r"(?:mozilla public license|mpl)", True),
    ("EPL", "copyleft", r"(?:eclipse public license|epl)", True),
    ("ODbL", "copyleft", r"(?:open database license|odbl)", True),
    (
        "Apache",
        "permissive",
        rf"apache{_LICENSE_CONTEXT_PATTERN}(?: software)?(?: license)?",
        True,
    ),
    ("BSL", "permissive", r"boost software license", True),
    ("CC0", "public_domain", r"(?:creative commons )?(?:cc0|cc zero)", True),
    (
        "BSD-3-Clause",
        "permissive",
        r"(?:bsd 3 clause|3 clause bsd|(?:new|modified) bsd)",
        False,
    ),
    (
        "BSD-2-Clause",
        "permissive",
        r"(?:bsd 2 clause|2 clause bsd|simplified bsd)",
        False,
    ),
    ("BSD", "permissive", r"bsd(?: style)? license", False),
    ("MIT", "permissive", f"mit{_LICENSE_CONTEXT_PATTERN}", False),
    ("ISC", "permissive", f"isc{_LICENSE_CONTEXT_PATTERN}", False),
    ("Zlib", "permissive", f"zlib{_LICENSE_CONTEXT_PATTERN}", False),
    ("Unlicense", "public_domain", r"unlicense", False),
)

# Creative Commons conditions (abbreviated or spelled out) and their six valid combinations.
_CC_CONDITIONS = {
    "NC": "(?:nc|non ?commercial)",
    "SA": "(?:sa|share ?alike)",
    "ND": "(?:nd|no ?deriv(?:ative)?s)",
}
_CC_LICENSES = tuple(
    (
        "-".join(["CC-BY", *conditions]),
        category,
        " ".join(
            [
                "(?:cc by|creative commons attribution)",
                *map(_CC_CONDITIONS.get, conditions),
            ]
        )
        + rf"(?! (?:{'|'.join(_CC_CONDITIONS.values())})\b)(?: license)?",
        True,
    )
    for conditions, category in (
        ((), "permissive"),
        (("SA",), "copyleft"),
        (("ND",), "restricted"),
        (("NC",), "restricted"),
        (("NC", "SA"), "restricted"),
        (("NC", "ND"), "restricted"),
    )
)

# Distinctive phrases that identify the clauses of full licence texts.
_CLAUSE_PATTERNS = (
    SentencePattern("copyright", r"copyright (?:c )?(?:19|20)\d\d"),
    SentencePattern(
        "all_rights_reserved",
        "all rights reserved|alle rechte vorbehalten|tous droits réservés"
        "|todos los derechos reservados",
    ),
    SentencePattern(
        "no_copying", r"(?:unauthorized|no) (?:copying|reproduction) .{0,120}prohibited"
    ),
    SentencePattern(
        "or_later", r"(?<=\d |license |option )(?:or later|(?:or )?any later version)"
    ),
    SentencePattern(
        "mit_grant",
        "permission is hereby granted free of charge to any person obtaining a",
    ),
    SentencePattern(
        "mit_notice",
        "copyright notice and this permission notice shall be included in all",
    ),
    SentencePattern(
        "isc_grant",
        "permission to use copy modify and (?:or )?distribute this software for",
    ),
    SentencePattern(
        "isc_notice", "copyright notice and this permission notice appear in all copies"
    ),
    SentencePattern("bsd_grant", "redistribution and use in source and binary forms"),
    SentencePattern("bsd_source", "redistributions of source code must retain the"),
    SentencePattern("bsd_binary", "redistributions in binary form must reproduce the"),
    SentencePattern(
        "bsd_advertising",
        "all advertising materials mentioning features or use of this",
    ),
    SentencePattern(
        "bsd_endorsement", "be used to endorse or promote products derived from this"
    ),
    SentencePattern(
        "zlib_grant",
        "permission is granted to anyone to use this software for any purpose",
    ),
    SentencePattern(
        "zlib_origin", "the origin of this software must not be misrepresented"
    ),
    SentencePattern("as_is", "software is provided (?:by .{0,80} )?as is"),
    SentencePattern("unencumbered", "this is free and unencumbered software"),
    SentencePattern(
        "public_domain",
        "(?<!not )(?:released into|dedicated to|placed in) the public domain",
    ),
)

# Licences whose full text is identified by its title.
_TITLED_LICENSES = tuple(
    entry for entry in _NAMED_LICENSES if entry[0].endswith(("PL", "GFDL", "Apache"))
)

# Longer sequences must precede the shorter sequences they contain.
_BSD_BASE_SEQUENCE = "bsd_grant bsd_source bsd_binary"
_FULL_TEXT_RULES = (
    LicenseRule(
        "BSD-4-Clause",
        "permissive",
        f"{_BSD_BASE_SEQUENCE} bsd_advertising other? bsd_endorsement",
    ),
    LicenseRule("BSD-3-Clause", "permissive", f"{_BSD_BASE_SEQUENCE} bsd_endorsement"),
    LicenseRule("BSD-2-Clause", "permissive", _BSD_BASE_SEQUENCE),
    LicenseRule("MIT", "permissive", "mit_grant mit_notice"),
    LicenseRule("ISC", "permissive", "isc_grant isc_notice"),
    # A grant is unconditional only if directly followed by the disclaimer or the end of the text.
    *[
        LicenseRule(license_id, "permissive", f"{grant} {terminator}")
        for license_id, grant in (("MIT-0", "mit_grant"), ("0BSD", "isc_grant"))
        for terminator in ("as_is", "end")
    ],
    LicenseRule("Zlib", "permissive", "zlib_grant zlib_origin"),
    LicenseRule("Unlicense", "public_domain", "unencumbered public_domain"),
)


def _build_grant_sentence(
    license_id: str, name_pattern: str, has_versions: bool
) -> SentencePattern:
    version_pattern = (
        f"(?:{_FSF_SUFFIX_PATTERN}{_VERSION_PATTERN})?" if has_versions else ""
    )
    return SentencePattern(
        f"under_{license_id}", _LICENSED_UNDER_PATTERN + name_pattern + version_pattern
    )


def _build_title_sentence(license_id: str, name_pattern: str) -> SentencePattern:
    title_lookahead = (
        r"(?=$| (?:\d+ )?[a-z]+ (?:19|20)\d\d\b| \d$| terms\b| copyright\b)"
    )
    return SentencePattern(
        f"title_{license_id}", f"^{name_pattern}{_VERSION_PATTERN}{title_lookahead}"
    )


def _build_title_rule(license_id: str, category: str) -> LicenseRule:
    suffix = "-{}-only" if license_id.endswith(("GPL", "GFDL")) else "-{}"
    return LicenseRule(license_id + suffix, category, f"title_{license_id}=")


def _build_grant_rules(
    license_id: str, category: str, has_versions: bool
) -> list[LicenseRule]:
    sentence_name = f"under_{license_id}"
    variants = [("", sentence_name)]
    if license_id.endswith(("GPL", "GFDL")):
        variants = [
            ("-{}-or-later", f"{sentence_name}= or_later"),
            ("-{}-only", f"{sentence_name}="),
            *variants,
        ]
    elif has_versions:
        variants = [("-{}", f"{sentence_name}="), *variants]
    return [
        LicenseRule(license_id + suffix, category, sequence)
        for suffix, sequence in variants
    ]


COMMON_LICENSES = LicenseRuleSet(
    cues=tuple(
        """licen copyright copyleft gpl gfdl under subject governed covered reserv vorbehalten
        réservés prohibited later permission redistribut advertising endorse misrepresented
        unencumbered domain spdx provided""".split()
    ),
    sentences=(
        *[
            _build_grant_sentence(name, *pattern_args)
            for name, _, *pattern_args in _NAMED_LICENSES + _CC_LICENSES
        ],
        *[
            _build_title_sentence(name, name_pattern)
            for name, _, name_pattern, _ in _TITLED_LICENSES
        ],
        *_CLAUSE_PATTERNS,
    ),
    rules=(
        *_FULL_TEXT_RULES,
        *[
            _build_title_rule(name, category)
            for name, category, _, _ in _TITLED_LICENSES
        ],
        *[
            rule
            for name, category, _, has_versions in _NAMED_LICENSES + _CC_LICENSES
            for rule in _build_grant_rules(name, category, has_versions)
        ],
        LicenseRule("Public-Domain", "public_domain", "public_domain"),
        LicenseRule(
            "All-Rights-Reserved", "proprietary", "all_rights_reserved", yields=True
        ),
        LicenseRule("Proprietary", "proprietary", "no_copying"),
    ),
    neutral=("copyright", "or_later", "as_is"),
)
