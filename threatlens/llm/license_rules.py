"""Sentence patterns from public licence texts and notices, and the matching rules used by the licence scanner.

Sentence patterns expect normalised text: lowercase, American spelling, words and version numbers
separated by single spaces, and "v2" or "v. 2" expanded to "version 2".
"""

from typing import NamedTuple


class Rule(NamedTuple):
    """A licence and its ordered sentence IDs. ``A?`` marks an optional sentence and ``A+B?`` an optional group."""

    license: str
    category: str
    sentences: str


# Ordered from most to least restrictive.
CATEGORIES = (
    "proprietary",
    "noncommercial",
    "no-derivatives",
    "copyleft",
    "permissive",
    "public-domain",
)

# Licences that a single sentence can grant by name, as (SPDX ID, category, name pattern). Longer names come first.
_GNU_TAIL = (
    r"(?: as published by the free software foundation)?(?: either)?(?: version)?"
)
_AGPL = r"(?:gnu )?(?:affero general public license|agpl)"
_LGPL = r"(?:gnu )?(?:(?:lesser|library) general public license|lgpl)"
_GPL = r"(?:gnu )?(?:general public license|gpl)"
_CC_BY = r"(?:cc by|creative commons attribution)"
_NC = r" (?:nc|non ?commercial)"
_ND = r" (?:nd|no ?deriv\w+)"
_SA = r" (?:sa|share ?alike)"
_CC_VARIANTS = (
    ("CC-BY-NC-ND", "noncommercial", _CC_BY + _NC + _ND),
    ("CC-BY-NC-SA", "noncommercial", _CC_BY + _NC + _SA),
    ("CC-BY-NC", "noncommercial", _CC_BY + _NC),
    ("CC-BY-ND", "no-derivatives", _CC_BY + _ND),
    ("CC-BY-SA", "copyleft", _CC_BY + _SA),
    ("CC-BY", "permissive", _CC_BY),
)
_CC_VERSIONS = (
    ("-4.0", r" (?:version )?4\.0"),
    ("-3.0", r" (?:version )?3\.0"),
    ("", ""),
)
NAMED_LICENSES = (
    ("Apache-2.0", "permissive", r"apache(?: software)?(?: license)?(?: version)? 2"),
    ("MIT", "permissive", r"(?:mit|expat)"),
    (
        "BSD-3-Clause",
        "permissive",
        r"(?:bsd 3 clause|3 clause bsd|new bsd|modified bsd)",
    ),
    ("BSD-2-Clause", "permissive", r"(?:bsd 2 clause|2 clause bsd|simplified bsd)"),
    ("BSD", "permissive", r"bsd"),
    ("ISC", "permissive", r"isc"),
    ("Zlib", "permissive", r"zlib"),
    ("BSL-1.0", "permissive", r"(?:boost software license|bsl 1\.0)"),
    ("MPL-2.0", "copyleft", r"(?:mozilla public license|mpl)(?: version)? 2"),
    ("EPL-2.0", "copyleft", r"(?:eclipse public license|epl)(?: version)? 2"),
    ("AGPL-3.0", "copyleft", _AGPL),
    ("LGPL-3.0", "copyleft", _LGPL + _GNU_TAIL + " 3"),
    ("LGPL-2.1", "copyleft", _LGPL + _GNU_TAIL + r" 2\.1"),
    ("LGPL", "copyleft", _LGPL),
    ("GPL-3.0", "copyleft", _GPL + _GNU_TAIL + " 3"),
    ("GPL-2.0", "copyleft", _GPL + _GNU_TAIL + " 2"),
    ("GPL", "copyleft", _GPL),
    ("CC0-1.0", "public-domain", r"(?:creative commons )?(?:cc0|zero)"),
    ("Unlicense", "public-domain", r"unlicense"),
    *(
        (license + suffix, category, name + version)
        for license, category, name in _CC_VARIANTS
        for suffix, version in _CC_VERSIONS
    ),
)

# Grant phrase that must precede the licence name. Mentioning a licence does not count as a grant.
_GRANT = (
    r"(?:(?<!not )(?<!never )(?<!no longer )\b(?:licensed|released|distributed|published|provided|available"
    r"|modify it|to you) under|subject to|governed by|spdx license identifier|^license)"
    r"(?: the terms(?: and conditions)? of)?(?: the| an?)? "
)

# Keyword prefilter: only sentences containing one of these substrings are scanned.
LEGAL_WORDS = (
    "licens",
    "licenc",
    "copyright",
    "rights",
    "permission",
    "warrant",
    "redistribut",
    "liable",
    "domain",
    "acknowledg",
    "under",
)

# Unrecognised sentences that match this fallback are reported so that patterns can be added for them.
UNKNOWN_SENTENCE = r"\b(?:licens|warrant|redistribut)"

# Maps sentence IDs to patterns. Each sentence gets the ID of the first matching pattern.
SENTENCES = {
    "MitGrant": r"permission is hereby granted free of charge to any person obtaining a copy of this software",
    "MitCondition": r"copyright notice and this permission notice .{0,40}shall be included in all copies",
    "IscGrant": r"permission to use copy modify and (?:or )?distribute this software for any purpose with or without",
    "BsdGrant": r"redistribution and use in source and binary forms with or without modification are permitted",
    "BsdSource": r"redistributions? of source code must retain the (?:above )?copyright notice",
    "BsdBinary": r"redistributions? in binary form must reproduce the (?:above )?copyright notice",
    "BsdAdvertising": r"all advertising materials mentioning features or use of this software must display",
    "BsdEndorsement": r"be used to endorse or promote products derived from this software without specific prior",
    "UnlicenseGrant": r"this is free and unencumbered software released into the public domain",
    "PublicDomain": r"(?<!not )(?:released|placed|dedicated|(?:work|file|code) is) (?:in|into|to) the public domain",
    **{f"Grants{license}": rf"{_GRANT}{name}\b" for license, _, name in NAMED_LICENSES},
    "ApacheCompliance": r"you may not use this file except in compliance with the license",
    "LicenseCopy": r"you (?:may obtain|should have received) a copy of the .{0,40}license",
    "SeeLicense": r"see the .{0,40}license for (?:more details|the specific language)",
    "NoWarranty": r"(?:provided|distributed) .{0,60}as is|without any warranty",
    "NoLiability": r"in no event shall .{0,80} be liable",
    "AllRightsReserved": r"all rights reserved",
    "Copyright": r"^copyright (?:c |\d{4})",
}

# Order matters: each rule consumes the sentences it matches. This stops BSD-4-Clause from also matching as
# BSD-2-Clause, and "All rights reserved" in a licence's own copyright line from marking the work as proprietary.
_BSD = "AllRightsReserved? BsdGrant BsdSource BsdBinary"
RULES = (
    Rule("BSD-4-Clause", "permissive", f"{_BSD} BsdAdvertising BsdEndorsement"),
    Rule("BSD-3-Clause", "permissive", f"{_BSD} BsdEndorsement"),
    Rule("BSD-2-Clause", "permissive", _BSD),
    Rule("MIT", "permissive", "AllRightsReserved? MitGrant MitCondition"),
    Rule("MIT-0", "permissive", "AllRightsReserved? MitGrant NoWarranty"),
    Rule("ISC", "permissive", "AllRightsReserved? IscGrant NoWarranty"),
    Rule("Unlicense", "public-domain", "UnlicenseGrant"),
    *(
        Rule(name, category, f"Copyright+AllRightsReserved? Grants{name}")
        for name, category, _ in NAMED_LICENSES
    ),
    Rule("Public-Domain", "public-domain", "PublicDomain"),
    Rule("All-Rights-Reserved", "proprietary", "AllRightsReserved"),
)
