"""Sentence patterns for licence notices, and the rules that map sentence sequences to licences.

Sentence patterns are Java regular expressions over normalized text: lower-case words, digits and
version numbers separated by single spaces. A sentence ID may reference its pattern's capture groups.
"""

LICENSE_PREFIX_PATTERN = r"(?:under|subject to|governed by|license|identifier) (?:the terms of )?(?:the |an? )?"
_VERSION = r" ?(?:version |ver |v ?)?"
_GNU_PUBLISHER = r"(?: (?:a|l)?gpl)?(?: as published by the free software foundation)?"
_CREATIVE_COMMONS = LICENSE_PREFIX_PATTERN + r"(?:cc by|creative commons attribution)"
_NC = r" (?:nc|non ?commercial)"
_SA = r" (?:sa|share ?alike)"
_ND = r" (?:nd|no ?deriv\w*)"
_CC_KINDS = {
    "BY-NC-SA": _NC + _SA,
    "BY-NC-ND": _NC + _ND,
    "BY-NC": _NC,
    "BY-SA": _SA,
    "BY-ND": _ND,
    "BY": "",
}
_GNU_KINDS = {
    "AGPL": "affero general public license|agpl",
    "LGPL": "(?:lesser|library) general public license|lgpl",
    "GPL": "general public license|gpl",
    "GFDL": "free documentation license|g?fdl",
}

# Keywords that mark even an unrecognized sentence as legal text. Each must start with a literal letter.
LEGAL_KEYWORD_PATTERNS = [
    r"licen[cs]",
    r"copyright",
    r"creative\W+commons",
    r"cc(?:0|\W+by)\b",
    r"gpl",
    r"permission",
    r"public\W+domain",
    r"redistribut",
    r"r[eéÉ]serv",
    r"under\W+(?:the\W+)?(?:apache|bsd|epl|isc|mit|mpl)\b",
    r"vorbehalten",
    r"warrant",
]

# (sentence ID, pattern) pairs. Order matters: earlier patterns consume the text that they match.
SENTENCE_PATTERNS = [
    (
        "DENIAL",
        r"(?:not|never|no longer) (?:\w+ ){0,2}(?:under|in the public domain)\b.*",
    ),
    (
        "MIT_PERMISSION",
        r"permission is hereby granted free of charge to any person obtaining",
    ),
    (
        "MIT_NOTICE",
        r"copyright notice and this permission notice shall be included in all copies",
    ),
    (
        "ISC_PERMISSION",
        r"permission to use copy modify and(?: or)? distribute .{0,50}without fee",
    ),
    ("ISC_NOTICE", r"copyright notice and this permission notice appear in all copies"),
    (
        "BSD_PERMISSION",
        r"redistribution and use in source and binary forms with or without",
    ),
    ("BSD_SOURCE", r"redistributions of source code must retain the above copyright"),
    (
        "BSD_BINARY",
        r"redistributions in binary form must reproduce the above copyright",
    ),
    (
        "BSD_ENDORSEMENT",
        r"be used to endorse or promote products derived from this software",
    ),
    (
        "ZLIB_PERMISSION",
        r"permission is granted to anyone to use this software for any purpose",
    ),
    ("UNLICENSE", r"free and unencumbered software released into the public domain"),
    (
        "APACHE:$1",
        LICENSE_PREFIX_PATTERN
        + r"apache(?: software)?(?: license)?"
        + _VERSION
        + r"(\d(?:\.\d)?)",
    ),
    (
        "MPL:$1",
        LICENSE_PREFIX_PATTERN
        + r"(?:mozilla public license|mpl)"
        + _VERSION
        + r"(\d(?:\.\d)?)",
    ),
    (
        "EPL:$1",
        LICENSE_PREFIX_PATTERN
        + r"(?:eclipse public license|epl)"
        + _VERSION
        + r"(\d(?:\.\d)?)",
    ),
    ("MIT", LICENSE_PREFIX_PATTERN + r"mit\b"),
    ("ISC", LICENSE_PREFIX_PATTERN + r"isc\b"),
    ("BSD:$1$2", LICENSE_PREFIX_PATTERN + r"(?:bsd ([234]) clause|([234]) clause bsd)"),
    *(
        (
            f"{family}:$1",
            rf"{LICENSE_PREFIX_PATTERN}(?:gnu )?(?:{pattern}){_GNU_PUBLISHER}(?:{_VERSION}(\d(?:\.\d)?))?",
        )
        for family, pattern in _GNU_KINDS.items()
    ),
    ("EITHER_VERSION:$1", r"either version (\d(?:\.\d)?)"),
    ("OR_LATER", r"or (?:at your option )?(?:any )?later"),
    *(
        (
            f"CC-{variant}:$1",
            rf"{_CREATIVE_COMMONS}{pattern}\b(?: license)?(?:{_VERSION}(\d\.\d))?",
        )
        for variant, pattern in _CC_KINDS.items()
    ),
    ("CC0", LICENSE_PREFIX_PATTERN + r"(?:cc0|creative commons (?:zero|cc0))"),
    (
        "PUBLIC_DOMAIN",
        r"(?:is|are|placed|released|dedicated) (?:in|into|to) the public domain",
    ),
    (
        "NO_WARRANTY",
        r"(?:provided|distributed on an) .{0,50}as is|without any warranty",
    ),
    ("RESERVED", r"all rights reserved|tous droits réservés|alle rechte vorbehalten"),
    ("RESERVED", r"todos los derechos reservados"),
    ("COPYRIGHT", r"copyright (?:c )?\d{4}"),
]
# Patterns that also match ordinary prose, such as "not under the table" or "sooner or later". They
# only qualify a notice, so they must occur within a legal sentence or start their own clause.
QUALIFIERS = {"DENIAL", "OR_LATER"}

_GNU = r"(AGPL|LGPL|GPL|GFDL)"
_NUMBER = r"([\d.]+)"

# Each rule pairs a licence name (its SPDX ID, if any) with the sequence of sentence IDs that
# declares it. The first matching rule consumes those sentences.
RULES = [
    ("BSD-3-Clause", ["BSD_PERMISSION", "BSD_SOURCE", "BSD_BINARY", "BSD_ENDORSEMENT"]),
    ("BSD-2-Clause", ["BSD_PERMISSION", "BSD_SOURCE", "BSD_BINARY"]),
    ("BSD-$1-Clause", [f"BSD:{_NUMBER}"]),
    ("MIT", ["MIT_PERMISSION", "MIT_NOTICE"]),
    ("MIT-0", ["MIT_PERMISSION", "NO_WARRANTY"]),
    ("ISC", ["ISC_PERMISSION", "ISC_NOTICE"]),
    ("0BSD", ["ISC_PERMISSION", "NO_WARRANTY"]),
    ("$1", ["(MIT|ISC)"]),
    ("Zlib", ["ZLIB_PERMISSION"]),
    ("Unlicense", ["UNLICENSE"]),
    ("Apache-$1", [f"APACHE:{_NUMBER}"]),
    ("$1-$2-or-later", [f"{_GNU}:", f"EITHER_VERSION:{_NUMBER}", "OR_LATER"]),
    ("$1-$2-or-later", [f"{_GNU}:{_NUMBER}", "OR_LATER"]),
    ("$1-$2-only", [f"{_GNU}:{_NUMBER}"]),
    ("$1-$2", [f"(MPL|EPL|CC-[A-Z-]+):{_NUMBER}"]),
    ("$1", [f"{_GNU}:"]),
    ("$1", ["(CC-[A-Z-]+):"]),
    ("CC0-1.0", ["CC0"]),
    ("Public-Domain", ["PUBLIC_DOMAIN"]),
]
# Fallback licence name for a text that reserves all rights and grants no licence.
ALL_RIGHTS_RESERVED = "All-Rights-Reserved"

# (category, licence name pattern) pairs, from most to least restrictive.
LICENSE_CATEGORIES = [
    ("reserved", ALL_RIGHTS_RESERVED),
    ("restricted", "-NC|-ND"),
    ("copyleft", "GPL|GFDL|MPL|EPL|-SA"),
    ("permissive", "BSD|MIT|ISC|Zlib|Apache|CC-BY"),
    ("public-domain", "Unlicense|CC0|Public-Domain"),
]
