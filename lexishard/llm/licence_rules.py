"""Sentence patterns for licence notices, and the rules that map sentence sequences to licences.

Patterns are Java regular expressions without capturing groups, matched against normalised text:
lower case, "license" spelled with an s, and punctuation replaced by single spaces, so "2.0" becomes
"2 0". Their wording follows each licence's standard notice. Licences use SPDX identifiers.
"""

from __future__ import annotations

from dataclasses import dataclass

# Identifier for any span of text that matches no known sentence.
OTHER_TEXT = "other"

# Ordered from most to least restrictive.
CATEGORIES = (
    "proprietary",
    "non-commercial",
    "no-derivatives",
    "copyleft",
    "weak-copyleft",
    "permissive",
    "public-domain",
)


@dataclass(frozen=True)
class LicenceRule:
    """A sentence sequence that identifies a licence. A trailing ``?`` makes a sentence optional."""

    licence: str
    category: str
    sentences: tuple[str, ...]


@dataclass(frozen=True)
class LicenceCatalogue:
    """Sentence patterns by identifier, and licence rules. In both, earlier entries take precedence.

    ``cues`` are case-insensitive prefilter keywords: any text that contains a known sentence must
    also contain one of them.
    """

    sentences: dict[str, str]
    rules: tuple[LicenceRule, ...]
    cues: tuple[str, ...]


_GRANT_PATTERN = (
    "(?:(?:this|the|all) [a-z]+(?: [a-z]+){0,3} (?:is|are) )?"
    "(?:(?:licensed|released|distributed|published|available) under(?: the terms of)?(?: the| a)?"
    "|spdx license identifier)"
)
_ANY_WORDS_PATTERN = r"(?: [\p{L}\p{N}]+){1,14}"
_GNU_TITLES = {"GPL": "", "LGPL": "(?:lesser|library) ", "AGPL": "affero "}
# (family, version, date in the licence title)
_GNU_VERSIONS = [
    ("GPL", "1.0", "february 1989"),
    ("GPL", "2.0", "june 1991"),
    ("GPL", "3.0", "29 june 2007"),
    ("LGPL", "2.0", "june 1991"),
    ("LGPL", "2.1", "february 1999"),
    ("LGPL", "3.0", "29 june 2007"),
    ("AGPL", "3.0", "19 november 2007"),
]
_CC_TERMS = {
    "BY": "(?:by|attribution)",
    "NC": "(?:nc|non ?commercial)",
    "ND": "(?:nd|no ?deriv(?:ative)?s)",
    "SA": "(?:sa|share ?alike)",
}
_CC_CATEGORIES = {
    "BY": "permissive",
    "BY-SA": "copyleft",
    "BY-ND": "no-derivatives",
    "BY-NC": "non-commercial",
    "BY-NC-SA": "non-commercial",
    "BY-NC-ND": "non-commercial",
}

_NOTICE_SENTENCES = {
    "rights_reserved": "all rights reserved",
    "mit_permission": (
        "permission is hereby granted free of charge to any person obtaining a copy of this "
        "software and associated documentation files the software to deal in the software without "
        "restriction including without limitation the rights to use copy modify merge publish "
        "distribute sublicense and or sell copies of the software and to permit persons to whom "
        "the software is furnished to do so subject to the following conditions"
    ),
    "mit_notice": (
        "the above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the software"
    ),
    "isc_permission": (
        "permission to use copy modify and(?: or)? distribute this software for any purpose with "
        "or without fee is hereby granted provided that the above copyright notice and this "
        "permission notice appear in all copies"
    ),
    "zero_clause_permission": (
        "permission to use copy modify and(?: or)? distribute this software for any purpose with "
        "or without fee is hereby granted"
    ),
    "isc_disclaimer": (
        "the software is provided as is and the author disclaims all warranties with regard to "
        "this software including all implied warranties of merchantability and fitness"
    ),
    "bsd_permission": (
        "redistribution and use in source and binary forms with or without modification are "
        "permitted provided that the following conditions are met"
    ),
    "bsd_source": (
        "(?:1 )?redistributions of source code must retain the above copyright notice this list of "
        "conditions and the following disclaimer"
    ),
    "bsd_binary": (
        "(?:2 )?redistributions in binary form must reproduce the above copyright notice this list "
        "of conditions and the following disclaimer in the documentation and or other materials "
        "provided with the distribution"
    ),
    "bsd_advertising": (
        "(?:3 )?all advertising materials mentioning features or use of this software must display "
        "the following acknowledge?ment"
    ),
    "bsd_credit": r"this product includes software developed by[^\n]*",
    "bsd_endorsement": (
        f"(?:[34] )?(?:neither the name of{_ANY_WORDS_PATTERN} may|the names? of{_ANY_WORDS_PATTERN} may not) be "
        "used to endorse or promote products derived from this software without specific prior "
        "written permission"
    ),
    "zlib_permission": (
        "permission is granted to anyone to use this software for any purpose including commercial "
        "applications and to alter it and redistribute it freely subject to the following "
        "restrictions"
    ),
    "zlib_origin": "(?:1 )?the origin of this software must not be misrepresented",
    "apache_title": "apache license version 2 0 january 2004",
    "apache_contribution": (
        "the asf licenses this file to you under the apache license version 2 0 the license"
    ),
    "boost_title": "boost software license version 1 0 august 17th 2003",
    "commons_zero_title": "creative commons legal code cc0 1 0 universal",
    "apache_compliance": "you may not use this file except in compliance with the license",
    "gnu_placeholder": "copyright c (?:year|yyyy|19yy) name of author",
    "old_mozilla_notice": (
        "the contents of this file are subject to the mozilla public license version 1 1 the "
        "license"
    ),
    "mozilla_notice": (
        "this source code form is subject to the terms of the mozilla public license v 2 0"
    ),
    "unlicense_release": "this is free and unencumbered software released into the public domain",
}
_BSD_CLAUSES = ("bsd_permission", "bsd_source", "bsd_binary")
_BSD_ADVERTISING = ("bsd_advertising", "bsd_credit", f"{OTHER_TEXT}?")
_NOTICE_RULES = [
    (
        "BSD-4-Clause",
        "permissive",
        (*_BSD_CLAUSES, *_BSD_ADVERTISING, "bsd_endorsement"),
    ),
    ("BSD-3-Clause", "permissive", (*_BSD_CLAUSES, "bsd_endorsement")),
    ("BSD-2-Clause", "permissive", _BSD_CLAUSES),
    ("MIT", "permissive", ("mit_permission", "mit_notice")),
    ("Apache-2.0", "permissive", ("names_Apache-2.0", "apache_compliance")),
    ("Apache-2.0", "permissive", ("apache_contribution", "apache_compliance")),
    ("Apache-2.0", "permissive", ("apache_title",)),
    ("ISC", "permissive", ("isc_permission", "isc_disclaimer?")),
    ("0BSD", "permissive", ("zero_clause_permission", "isc_disclaimer")),
    ("Zlib", "permissive", ("zlib_permission", "zlib_origin")),
    ("BSL-1.0", "permissive", ("boost_title",)),
    ("CC0-1.0", "public-domain", ("commons_zero_title",)),
    ("MPL-1.1", "weak-copyleft", ("old_mozilla_notice", "apache_compliance")),
    ("MPL-2.0", "weak-copyleft", ("mozilla_notice",)),
    ("Unlicense", "public-domain", ("unlicense_release",)),
]
_CUE_WORDS = tuple(
    "author legal licen permission redistribution reserved software under".split()
)


def standard_catalogue() -> LicenceCatalogue:
    """Build a catalogue of common software and content licences, in full and one-line forms."""
    name_patterns = [
        ("MIT", "permissive", "mit"),
        ("ISC", "permissive", "isc"),
        ("Apache-2.0", "permissive", f"apache(?: license)? {_version_pattern('2.0')}"),
        ("BSD-2-Clause", "permissive", "(?:bsd 2 clause|2 clause bsd|simplified bsd)"),
        ("BSD-3-Clause", "permissive", "(?:bsd 3 clause|3 clause bsd|new bsd)"),
        ("0BSD", "permissive", "(?:0bsd|zero clause bsd)"),
        ("Zlib", "permissive", "zlib"),
        (
            "BSL-1.0",
            "permissive",
            f"(?:bsl|boost software license) {_version_pattern('1.0')}",
        ),
        (
            "EPL-1.0",
            "weak-copyleft",
            f"(?:epl|eclipse public license) {_version_pattern('1.0')}",
        ),
        (
            "EPL-2.0",
            "weak-copyleft",
            f"(?:epl|eclipse public license) {_version_pattern('2.0')}",
        ),
        (
            "MPL-2.0",
            "weak-copyleft",
            f"(?:mpl|mozilla public license) {_version_pattern('2.0')}",
        ),
        ("CC0-1.0", "public-domain", "cc0(?: 1 0)?(?: universal)?"),
        ("Unlicense", "public-domain", "unlicense"),
    ]
    sentences = dict(_NOTICE_SENTENCES)
    rules = list(_NOTICE_RULES)
    for family, version, date in _GNU_VERSIONS:
        base_id = f"{family}-{version}"
        category = "weak-copyleft" if family == "LGPL" else "copyleft"
        title = f"gnu {_GNU_TITLES[family]}general public license"
        name_pattern = (
            f"(?:{title} |(?:gnu )?{family.lower()} ?){_version_pattern(version)}"
        )
        notice = (
            "[a-z]+(?: [a-z]+)? is free software you can redistribute it and or modify it under "
            f"the terms of the {title} as published by the free software foundation "
            f"(?:either )?{_version_pattern(version)}(?: of the license)?"
        )
        # The full licence text has a title and ends with a sample "or later" notice. The sample
        # does not itself grant later versions, so both map to the "-only" identifier.
        sentences[f"title_{base_id}"] = f"{title} {_version_pattern(version)} {date}"
        for sentence_ids in (
            (f"title_{base_id}",),
            ("gnu_placeholder", f"grants_{base_id}-or-later"),
        ):
            rules.append((f"{base_id}-only", category, sentence_ids))
        for scope, suffix in (
            ("or-later", " or(?: at your option)?(?: any)? later(?: version)?"),
            ("only", "(?: only)?"),
        ):
            licence = f"{base_id}-{scope}"
            name_patterns.append((licence, category, name_pattern + suffix))
            sentences[f"grants_{licence}"] = notice + suffix
            rules.append((licence, category, (f"grants_{licence}",)))
    for terms, category in _CC_CATEGORIES.items():
        terms_pattern = " ".join(_CC_TERMS[term] for term in terms.split("-"))
        for version, edition in (("3.0", "unported"), ("4.0", "international")):
            name_pattern = f"(?:cc|creative commons) {terms_pattern} {_version_pattern(version)}(?: {edition})?"
            name_patterns.append((f"CC-{terms}-{version}", category, name_pattern))
    for licence, category, name_pattern in name_patterns:
        sentences[f"names_{licence}"] = (
            f"{_GRANT_PATTERN} {name_pattern}(?: license)?(?: the license)?"
        )
        rules.append((licence, category, (f"names_{licence}",)))

    # "All rights reserved" often precedes a licence grant, so it means proprietary only on its own.
    ordered_rules = [
        LicenceRule(licence, category, ("rights_reserved?", *sentence_ids))
        for licence, category, sentence_ids in rules
    ]
    ordered_rules.append(
        LicenceRule(
            "LicenseRef-All-Rights-Reserved", "proprietary", ("rights_reserved",)
        )
    )
    return LicenceCatalogue(sentences, tuple(ordered_rules), _CUE_WORDS)


def _version_pattern(version: str) -> str:
    major, minor = version.split(".")
    return f"(?:version |v ?)?{major}" + ("(?: 0)?" if minor == "0" else f" {minor}")
