"""The fixtures use standard licence notices with fictitious copyright holders."""

from __future__ import annotations

from lexishard.llm import jobs
from lexishard.llm.licence_rules import LicenceCatalogue, LicenceRule
from lexishard.llm.licences import scan_licences
from tests.helpers import assert_same_rows
from tests.llm.corpora import (
    assert_columns_passed_through,
    make_documents_df,
    read_table_rows,
)

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"
BSD_OPENING = """Copyright (c) 2020 A. Person. All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:
"""
BSD_SOURCE = """
1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.
"""
BSD_BINARY = """
 * Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""
BSD_ENDORSEMENT = """
3. Neither the name of Example, Inc. nor the names of its contributors may be used to endorse or
   promote products derived from this software without specific prior written permission.
"""
BSD_ADVERTISING = """
3. All advertising materials mentioning features or use of this software
   must display the following acknowledgement:
     This product includes software developed by the University of
     Nowhere and its contributors.
4. The name of the author may not be used to endorse or promote products
   derived from this software without specific prior written permission.
"""
ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted"""
ISC_CONDITION = """,
provided that the above copyright notice and this permission notice appear in all copies"""
ISC_DISCLAIMER = """.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS."""
ZLIB = """Permission is granted to anyone to use this software for any purpose, including commercial
applications, and to alter it and redistribute it freely, subject to the following restrictions:

1. The origin of this software must not be misrepresented; you must not claim that you wrote it."""
APACHE_HEADER = """/*\r
 * Licensed under the Apache License, Version 2.0 (the "License");\r
 * you may not use this file except in compliance with the License.\r
 */"""
GPL_HEADER = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version."""
GPL_SAMPLE = """GNU GENERAL PUBLIC LICENSE
Version 3, 29 June 2007
How to Apply These Terms to Your New Programs
Copyright (C) <year>  <name of author>
"""
OLD_MOZILLA_HEADER = """The contents of this file are subject to the Mozilla Public License
Version 1.1 (the "License"); you may not use this file except in compliance with the License."""

# Each case is (text, expected licences, expected category, expected number of unexplained sentences).
CASES = [
    (BSD_OPENING + BSD_SOURCE + BSD_BINARY, ["BSD-2-Clause"], "permissive", 0),
    (
        BSD_OPENING + BSD_SOURCE + BSD_BINARY + BSD_ENDORSEMENT,
        ["BSD-3-Clause"],
        "permissive",
        0,
    ),
    (BSD_OPENING + BSD_BINARY + BSD_SOURCE, [ALL_RIGHTS_RESERVED], "proprietary", 3),
    (
        BSD_OPENING + BSD_SOURCE + "You must pay." + BSD_BINARY,
        [ALL_RIGHTS_RESERVED],
        "proprietary",
        3,
    ),
    (
        BSD_OPENING + BSD_SOURCE + BSD_BINARY + BSD_ADVERTISING,
        ["BSD-4-Clause"],
        "permissive",
        0,
    ),
    (ISC_GRANT + ISC_CONDITION + ISC_DISCLAIMER, ["ISC"], "permissive", 0),
    (ISC_GRANT + ISC_DISCLAIMER, ["0BSD"], "permissive", 0),
    (ISC_GRANT + "\nto those who pay" + ISC_DISCLAIMER, [], None, 2),
    (ZLIB, ["Zlib"], "permissive", 0),
    (
        "GNU GENERAL PUBLIC LICENSE\n  Version 2, June 1991\n",
        ["GPL-2.0-only"],
        "copyleft",
        0,
    ),
    (
        "Creative Commons Legal Code\n\nCC0 1.0 Universal\n",
        ["CC0-1.0"],
        "public-domain",
        0,
    ),
    (
        "Distributed under the Boost Software License, Version 1.0.",
        ["BSL-1.0"],
        "permissive",
        0,
    ),
    ("# SPDX-License-Identifier: EPL-2.0", ["EPL-2.0"], "weak-copyleft", 0),
    (APACHE_HEADER, ["Apache-2.0"], "permissive", 0),
    (GPL_HEADER, ["GPL-3.0-or-later"], "copyleft", 0),
    (GPL_SAMPLE + GPL_HEADER, ["GPL-3.0-only"], "copyleft", 0),
    (OLD_MOZILLA_HEADER, ["MPL-1.1"], "weak-copyleft", 0),
    (
        "// SPDX-License-Identifier: LGPL-2.1-only",
        ["LGPL-2.1-only"],
        "weak-copyleft",
        0,
    ),
    ("no full stop\nRELEASED UNDER THE MIT LICENCE", ["MIT"], "permissive", 0),
    ("Licensed under CC BY-NC-SA 4.0. More.", ["CC-BY-NC-SA-4.0"], "non-commercial", 0),
    (
        "Licensed under GPLv2. Released under MIT.",
        ["GPL-2.0-only", "MIT"],
        "copyleft",
        0,
    ),
    ("It was never released under the MIT License.", [], None, 0),
    ("This work is not licensed under the MIT License.", [], None, 0),
    (
        "Words. " * 100_000 + " " * 100_000 + "All rights reserved.",
        [ALL_RIGHTS_RESERVED],
        "proprietary",
        0,
    ),
    ("", [], None, 0),
    (None, [], None, 0),
    (None, [], None, 0),
]


def test_detects_licence_notices_and_handles_edge_case_rows(spark):
    documents_df = make_documents_df(
        spark, [case[0] for case in CASES], [None] * len(CASES)
    )
    scanned_df = scan_licences(documents_df)
    assert_columns_passed_through(scanned_df, documents_df, "licensing")
    assert_same_rows(scanned_df.select("text", "licensing.*").drop("sentences"), CASES)


def test_supports_custom_catalogue(spark):
    rule = LicenceRule("House", "proprietary", ("ours", "asked?", "ban"))
    sentence_patterns = {
        "ours": "this is ours",
        "asked": "we asked",
        "ban": "do not (?:copy|share) it",
    }
    catalogue = LicenceCatalogue(
        sentence_patterns, (rule,), cues=("ours", "asked", "not")
    )
    documents_df = make_documents_df(spark, ["Hi. This is ours! Do not\nshare it."])
    actual = scan_licences(documents_df, catalogue).first().licensing
    assert actual == (["House"], "proprietary", ["ours", "ban"], 0)
    assert scan_licences(documents_df.limit(0), catalogue).collect() == []


def test_job_detects_licences_without_python_udfs_or_shuffle(spark, medium, capsys):
    licence_by_notice = {
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
        "All rights reserved.": ALL_RIGHTS_RESERVED,
        "Released under the MIT License.": "MIT",
    }
    expected = [
        (
            doc_id,
            [
                licence
                for notice, licence in licence_by_notice.items()
                if notice in text
            ],
        )
        for doc_id, text in read_table_rows(
            medium.folder, "documents", "doc_id", "text"
        )
    ]
    scanned_df = jobs.licences(spark, medium.folder)
    assert_same_rows(scanned_df.select("doc_id", "licences"), expected)
    scanned_df.explain()
    plan = capsys.readouterr().out
    assert not any(operator in plan for operator in ("Python", "Arrow", "Exchange"))
