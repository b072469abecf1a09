import re

from lexmill.llm import license_catalog, queries
from lexmill.llm.licenses import scan_licenses
from tests.frames import get_physical_plan, rows_of
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    read_table_rows,
    with_extra_columns,
)

# These notices are abridged from the real license texts; the copyright holders are fictional.
BSD = """Copyright (c) 2020 Nobody. All rights reserved.

 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above
 *    copyright notice.
 * 2. Redistributions in binary form must reproduce the above copyright notice.
"""
BSD_ENDORSEMENT_CLAUSE = """ * 3. No name may be used to endorse or promote products derived from this
 *    software without specific prior written permission."""
MIT_GRANT = (
    "Permission is hereby granted, free of charge, to any person\nobtaining a copy. "
)
MIT_NOTICE = (
    "The copyright notice and this permission notice shall be included in all copies."
)
GPL = """You can redistribute it under the terms of the GNU General Public License as published by
the Free Software Foundation; either version 2 of the License, or (at your option)
any later version."""

CASES = {
    BSD: (["BSD-2-Clause"], "permissive"),
    BSD + BSD_ENDORSEMENT_CLAUSE: (["BSD-3-Clause"], "permissive"),
    MIT_GRANT + MIT_NOTICE: (["MIT"], "permissive"),
    f"{MIT_NOTICE} {MIT_GRANT}": ([], "unstated"),
    MIT_GRANT + "The weather was fine. " + MIT_NOTICE: ([], "unstated"),
    GPL: (["GPL-2.0-or-later"], "copyleft"),
    "SPDX-License-Identifier: LGPL-2.1-or-later": (["LGPL-2.1-or-later"], "copyleft"),
    "It is subject to the terms of the Mozilla Public\nLicense, v. 2.0.": (
        ["MPL-2.0"],
        "copyleft",
    ),
    "RELEASED UNDER THE MIT LICENCE\nText under CC BY-NC-SA 3.0": (
        ["MIT", "CC-BY-NC-SA-3.0"],
        "restricted",
    ),
    "This work is in the public\ndomain.": (["Public-Domain"], "public-domain"),
    "Tous droits réservés.": (["All-Rights-Reserved"], "reserved"),
    "This is not licensed under the MIT License.": ([], "unstated"),
    "The MIT License is short. Er kam mit <MIT> [MIT].": ([], "unstated"),
    "Text is available under the GFDL.": (["GFDL"], "copyleft"),
    "Distributed under the terms of the MPL 2.0.": (["MPL-2.0"], "copyleft"),
    "Governed by the EPL 2.0.": (["EPL-2.0"], "copyleft"),
    "Released under the 3-clause BSD.": (["BSD-3-Clause"], "permissive"),
    "Code under MIT. Text under the GFDL.": (["MIT", "GFDL"], "copyleft"),
    "Under the GPL; either version 2, or any later version.": (
        ["GPL-2.0-or-later"],
        "copyleft",
    ),
    "Under the GPL 2; or (at your option) any later version.": (
        ["GPL-2.0-or-later"],
        "copyleft",
    ),
    "Under the GPL 2. Sooner or later it rains.": (["GPL-2.0-only"], "copyleft"),
    MIT_GRANT + 'THE SOFTWARE IS PROVIDED "AS IS".': (["MIT-0"], "permissive"),
    "Some words. " * 100_000
    + "Licensed under the GPLv3": (["GPL-3.0-only"], "copyleft"),
} | dict.fromkeys(EDGE_CASE_TEXTS, ([], "unstated"))

SAMPLE_LINES = {
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Released under the MIT License.": "MIT",
    "All rights reserved.": "All-Rights-Reserved",
}

LICENSE_PREFIXES = [
    "under",
    "subject to",
    "governed by",
    "license",
    "licence",
    "identifier",
]
ARTICLES = ["", "the ", "a ", "an ", "the terms of ", "the terms of the "]
LICENSE_NAMES = {
    "APACHE:2": ["apache2", "apache software license version 2"],
    "MPL:2.0": ["mpl v2.0", "mozilla public license ver 2.0"],
    "EPL:1.0": ["epl1.0", "eclipse public licence v 1.0"],
    "MIT": ["mit"],
    "ISC": ["isc"],
    "BSD:3": ["bsd 3 clause", "3 clause bsd"],
    "AGPL:": ["agpl", "gnu affero general public license"],
    "LGPL:": [
        "lgpl",
        "lesser general public license",
        "library general public license",
    ],
    "GPL:": ["gpl", "general public license"],
    "GFDL:": ["gfdl", "fdl", "gnu fdl", "free documentation license"],
    "CC-BY-NC-SA:": [
        "cc by nc sa",
        "creative commons attribution noncommercial sharealike",
    ],
    "CC-BY-NC-ND:": ["cc by nc nd", "cc by non commercial no derivatives"],
    "CC-BY-NC:": ["cc by nc"],
    "CC-BY-SA:": ["cc by sa", "cc by share alike"],
    "CC-BY-ND:": ["cc by nd", "cc by noderivs"],
    "CC-BY:": ["cc by", "creative commons attribution"],
    "CC0": ["cc0", "creative commons zero", "creative commons cc0"],
}
LICENSE_PHRASES = {
    "DENIAL": [
        "not under the gfdl",
        "never under an epl 2",
        "no longer under the 2 clause bsd",
    ],
    "MIT_PERMISSION": [
        "permission is hereby granted free of charge to any person obtaining"
    ],
    "MIT_NOTICE": [MIT_NOTICE],
    "ISC_PERMISSION": [
        "permission to use copy modify and or distribute it without fee"
    ],
    "ISC_NOTICE": ["copyright notice and this permission notice appear in all copies"],
    "BSD_PERMISSION": [
        "redistribution and use in source and binary forms with or without"
    ],
    "BSD_SOURCE": ["redistributions of source code must retain the above copyright"],
    "BSD_BINARY": ["redistributions in binary form must reproduce the above copyright"],
    "BSD_ENDORSEMENT": [
        "be used to endorse or promote products derived from this software"
    ],
    "ZLIB_PERMISSION": [
        "permission is granted to anyone to use this software for any purpose"
    ],
    "UNLICENSE": ["free and unencumbered software released into the public domain"],
    "EITHER_VERSION:3": ["either version 3"],
    "EITHER_VERSION:3 OR_LATER": [
        "either version 3 or later",
        "either version 3; or any later",
    ],
    "PUBLIC_DOMAIN": ["is in the public domain", "dedicated to the public domain"],
    "NO_WARRANTY": [
        "provided to you as is",
        "distributed on an as is",
        "without any warranty",
    ],
    "RESERVED": [
        "all rights reserved",
        "tous droits réservés",
        "alle rechte vorbehalten",
        "todos los derechos reservados",
    ],
    "COPYRIGHT": ["copyright 2020", "copyright c 2020"],
} | {
    identifier: [
        f"{prefix} {article}{name}"
        for prefix in LICENSE_PREFIXES
        for article in ARTICLES
        for name in names
    ]
    for identifier, names in LICENSE_NAMES.items()
}


def test_detects_each_catalog_sentence_without_other_license_keywords(spark):
    sentence_types = {
        identifier.partition(":")[0]
        for identifier, _ in license_catalog.SENTENCE_PATTERNS
    }
    assert sentence_types == {
        identifier.partition(":")[0] for identifier in " ".join(LICENSE_PHRASES).split()
    }
    expected = {
        convert_case(f"it {phrase} here").replace(" ", separator): identifiers.split()
        for identifiers, phrases in LICENSE_PHRASES.items()
        for phrase in phrases
        for convert_case, separator in [
            (str.lower, " "),
            (str.upper, "_"),
            (str.title, "\n *" + " " * 30),
        ]
    }
    expected[
        "The cat is not under the table. Sooner or later it comes. Or later still."
    ] = []
    rows = collect_by_id(scan_licenses(make_documents_df(spark, list(expected))))
    assert len(rows) == len(expected)
    assert [
        row.text for row in rows.values() if row.sentence_ids != expected[row.text]
    ] == []


def test_identifies_licenses_from_sentence_sequences(spark):
    documents = with_extra_columns(
        make_documents_df(spark, [*CASES, BSD]), "licenses", "sentence_ids", "x"
    )
    rows = collect_by_id(scan_licenses(documents))
    assert len(rows) == len(CASES) + 1
    for row in rows.values():
        assert (row.licenses, row.terms) == CASES[row.text], row.text[-80:]
        assert row.license == next(iter(row.licenses), None) and row.x == "x"
    assert (
        rows[0].sentence_ids
        == "COPYRIGHT RESERVED BSD_PERMISSION BSD_SOURCE BSD_BINARY".split()
    )
    assert rows_of(scan_licenses(documents.limit(0))) == []


def test_license_scan_query_detects_notices_without_python_udfs(spark, large_data_dir):
    result_df = queries.license_scan(spark, large_data_dir)
    assert not any(
        keyword in get_physical_plan(result_df)
        for keyword in ("Python", "Arrow", "Pandas")
    )
    rows = collect_by_id(result_df)
    for document in read_table_rows(large_data_dir, "documents"):
        expected = {
            name for line, name in SAMPLE_LINES.items() if line in document["text"]
        }
        actual = set(rows[document["doc_id"]].licenses)
        # A license notice may also appear with symbols inserted between its words.
        is_garbled = not expected and re.search("(?i)licen|rights", document["text"])
        assert actual == expected or is_garbled
