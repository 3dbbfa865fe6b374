"""Sentence patterns for licence notices, and rules that map sentence sequences to licences.

Patterns are matched against normalised sentences: lower case, words and version numbers separated by
single spaces, and "licence" spelt "license". The wording is taken from the public licence texts.
"""

from __future__ import annotations

from itertools import product
from typing import NamedTuple

# Ordered from least to most restrictive for reuse as training text.
CATEGORIES = (
    "public_domain",
    "permissive",
    "copyleft",
    "unknown",
    "restricted",
    "proprietary",
)


class LicenceRule(NamedTuple):
    """A sequence of consecutive sentence ids that identifies a licence. A trailing ``?`` marks an id as optional."""

    licence: str
    category: str
    sentences: tuple[str, ...]


# A sentence that contains one of these keywords but matches no known pattern needs manual review.
LICENCE_KEYWORD_PATTERN = r"\b(?:license[ds]?|licensing|spdx)\b"

# Phrases that precede the licence name in a one-sentence notice.
_GRANT_PATTERN = (
    r"(?:(?<!not )(?<!never )(?<!no longer )(?:licensed|released|distributed|available|published|provided|modify it)"
    r" under (?:the terms of )?(?:the |an? )?|governed by (?:the |an? )|spdx license identifier |^license )"
)

# An additional licence named immediately after the previous match, as in "MIT OR Apache-2.0".
_ADDITIONAL_LICENCE_PATTERN = (
    r"\G(?: license| only| or later)* (?:and or|and|or) (?:under )?(?:the )?"
)

# SPDX identifier, category and licence name pattern.
_NAMED_LICENCES = [
    ("MIT", "permissive", r"mit"),
    (
        "Apache-2.0",
        "permissive",
        r"apache (?:software )?(?:license )?(?:version |v)?2(?:\.0)?",
    ),
    ("BSD-3-Clause", "permissive", r"(?:bsd 3 clause|3 clause bsd|new bsd)"),
    ("BSD-2-Clause", "permissive", r"(?:bsd 2 clause|2 clause bsd|simplified bsd)"),
    ("ISC", "permissive", r"isc"),
    ("BSL-1.0", "permissive", r"(?:boost software license|bsl 1\.0)"),
    ("Zlib", "permissive", r"zlib"),
    (
        "MPL-2.0",
        "copyleft",
        r"(?:mozilla public license|mpl) (?:version |v ?)?2(?:\.0)?",
    ),
    (
        "EPL-2.0",
        "copyleft",
        r"(?:eclipse public license|epl) (?:version |v ?)?2(?:\.0)?",
    ),
    ("GFDL", "copyleft", r"(?:gnu free documentation license|gfdl)"),
    ("CC0-1.0", "public_domain", r"(?:creative commons )?(?:cc0|zero 1\.0)"),
    ("Unlicense", "public_domain", r"unlicense"),
]
# GNU licence families: abbreviation, name pattern and versions.
_GNU_LICENCES = [
    ("AGPL", "affero general public license", ("3.0",)),
    ("LGPL", "(?:lesser|library) general public license", ("2.1", "3.0")),
    ("GPL", "general public license", ("2.0", "3.0")),
]
# Creative Commons terms (abbreviated and in full), their valid combinations, and versions.
_CC_TERMS = {
    "NC": "(?:nc|non ?commercial)",
    "SA": "(?:sa|share ?alike)",
    "ND": r"(?:nd|no ?deriv\w*)",
}
_CC_COMBINATIONS = {
    ("NC", "SA"): "restricted",
    ("NC", "ND"): "restricted",
    ("NC",): "restricted",
    ("ND",): "restricted",
    ("SA",): "copyleft",
    (): "permissive",
}
_CC_VERSIONS = ("2.0", "2.5", "3.0", "4.0")


def _build_version_pattern(version: str) -> str:
    """Build the regex for a version as written in notices, or an empty string for an unversioned licence."""
    major, _, minor = version.partition(".")
    digits = rf"{major}(?:\.0)?" if minor == "0" else rf"{major}\.{minor}"
    publisher = "(?: as published by the free software foundation)?(?: either)?"
    return version and rf"{publisher} ?(?:version |v ?)?{digits}(?!\.)"


def _list_named_licences() -> list[tuple[str, str, str]]:
    gnu = [
        (
            f"{abbrev}-{version}".rstrip("-"),
            "copyleft",
            f"(?:gnu )?(?:{name}|{abbrev.lower()}){_build_version_pattern(version)}",
        )
        for abbrev, name, versions in _GNU_LICENCES
        for version in (*versions, "")
    ]
    creative_commons = [
        (
            "-".join(("CC-BY", *terms, version)).rstrip("-"),
            _CC_COMBINATIONS[terms],
            " ".join(
                ("(?:cc by|creative commons attribution)", *map(_CC_TERMS.get, terms))
            )
            + _build_version_pattern(version),
        )
        for terms, version in product(_CC_COMBINATIONS, (*_CC_VERSIONS, ""))
    ]
    return [*_NAMED_LICENCES, *gnu, *creative_commons]


# Maps each known sentence id to its pattern. If two match at the same position, the first takes precedence.
SENTENCE_PATTERNS: dict[str, str] = {
    "mit_permission": r"permission is hereby granted free of charge to any person obtaining a copy of this software",
    "mit_condition": r"copyright notice and this permission notice shall be included in all copies",
    "isc_permission": r"permission to use copy modify and(?: or)? distribute this software for any purpose with or",
    "bsd_permission": r"redistribution and use in source and binary forms with or without modification are permitted",
    "bsd_source": r"redistributions of source code must retain the above copyright notice",
    "bsd_binary": r"redistributions in binary form must reproduce the above copyright notice",
    "bsd_advertising": r"all advertising materials mentioning features or use of this software must display",
    "bsd_endorsement": r"be used to endorse or promote products derived from this software",
    "zlib_permission": r"permission is granted to anyone to use this software for any purpose",
    "zlib_origin": r"the origin of this software must not be misrepresented",
    "unlicense_release": r"free and unencumbered software released into the public domain",
    "apache_compliance": r"you may not use this file except in compliance with the license",
    "licence_copy": r"(?:you may obtain|should have received|if) a copy of the (?:license|gnu|mpl)",
    "licence_details": r"see the (?:[a-z]+ ){0,4}license (?:file )?for (?:the specific language|(?:more )?details)",
    "as_is": r"software is provided (?:by [a-z ]{1,60} )?as is",
    "public_domain": r"(?:released into|dedicated to|placed in) the public domain",
    "rights_reserved": r"all rights reserved",
    **{
        f"under_{licence}": rf"(?:{_GRANT_PATTERN}|{_ADDITIONAL_LICENCE_PATTERN}){name}\b"
        for licence, _, name in _list_named_licences()
    },
}
# Every known sentence contains one of these keywords, so text without them can skip normalisation.
TRIGGER_KEYWORDS = tuple(
    "licen permission redistribution software reserved domain under governed spdx mpl".split()
)

# In order of precedence. A rule consumes the sentences it matches, so a longer notice suppresses a shorter
# one within it, and "all rights reserved" at the start of an open licence is not reported separately.
RULES: tuple[LicenceRule, ...] = (
    *(
        LicenceRule(licence, category, ("rights_reserved?", *sentences))
        for licence, category, *sentences in (
            (
                "BSD-4-Clause",
                "permissive",
                "bsd_permission",
                "bsd_source",
                "bsd_binary",
                "bsd_advertising",
                "bsd_endorsement",
                "as_is?",
            ),
            (
                "BSD-3-Clause",
                "permissive",
                "bsd_permission",
                "bsd_source",
                "bsd_binary",
                "bsd_endorsement",
                "as_is?",
            ),
            (
                "BSD-2-Clause",
                "permissive",
                "bsd_permission",
                "bsd_source",
                "bsd_binary",
                "as_is?",
            ),
            ("MIT", "permissive", "mit_permission", "mit_condition", "as_is?"),
            ("MIT-0", "permissive", "mit_permission", "as_is"),
            ("ISC", "permissive", "isc_permission", "as_is?"),
            ("Zlib", "permissive", "as_is?", "zlib_permission", "zlib_origin"),
            ("Unlicense", "public_domain", "unlicense_release", "as_is?"),
            ("LicenseRef-Public-Domain", "public_domain", "public_domain"),
            *(
                (
                    licence,
                    category,
                    f"under_{licence}",
                    "apache_compliance?",
                    "licence_copy?",
                    "licence_details?",
                )
                for licence, category, _ in _list_named_licences()
            ),
        )
    ),
    LicenceRule("LicenseRef-All-Rights-Reserved", "proprietary", ("rights_reserved",)),
)
