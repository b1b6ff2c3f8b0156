"""License sentence patterns, and rules that map sentence sequences to licenses.

Each pattern is a regular expression over normalized text: lowercase, with words and version
numbers separated by single spaces, and "licence" respelled as "license".
"""

from typing import NamedTuple

PUBLIC_DOMAIN = "public_domain"
PERMISSIVE = "permissive"
COPYLEFT = "copyleft"
RESTRICTED = "restricted"
PROPRIETARY = "proprietary"
UNKNOWN = "unknown"

# Ordered from least to most restrictive. Unknown terms cannot be assumed to be permissive.
CATEGORIES = [PUBLIC_DOMAIN, PERMISSIVE, UNKNOWN, COPYLEFT, RESTRICTED, PROPRIETARY]

# These keywords mark a sentence as license-related even if it matches no known pattern.
LEGAL_KEYWORDS = ["licen", "copyright"]

# Prefilter: only sentences containing one of these keywords are scanned.
KEYWORDS = [
    *LEGAL_KEYWORDS,
    *"available distribut domain permission published released reserved software".split(),
]

# Placeholder for "License:" in normalized text.
LICENSE_LABEL = "license label"

_LICENSED_UNDER = "(?:licensed|released|distributed|published|available) under"
_ARTICLE = "(?:either (?:of )?)?(?:the terms of )?(?:the |an? )?"
_DEDICATED_TO = "(?:released into|placed in(?:to)?|dedicated to|is in)"
_FREE_SOFTWARE = "you can redistribute it and or modify it under the terms of the "
_FREE_DOCUMENT = "distribute and or modify this document under the terms of the "
_SPDX_PREFIX = "spdx license identifier "
# Prefix for the next license in a list, anchored to the previous match. Normalization strips
# commas, so a conjunction must precede or closely follow it, unless the match is tested in isolation.
_NEXT_IN_LIST = (
    r"\G(?<![0-9]{4}|reserved)(?:\.0| [0-9]\.[0-9])?(?: license)?"
    r"(?: and or| and| or|\A|(?=(?: [^ ]+){1,4} (?:and|or) )) (?:under )?(?:the |an? )?"
)
_GRANTED = (
    f"(?:(?:{_LICENSED_UNDER}|governed by|but under) {_ARTICLE}"
    f"|{_FREE_SOFTWARE}|{_SPDX_PREFIX}|{LICENSE_LABEL} (?:the )?|{_NEXT_IN_LIST})"
)
_SUBJECT_TO = f"(?:{_GRANTED}|subject to {_ARTICLE})"
_ANY_GRANT = f"(?:{_LICENSED_UNDER}|governed by|subject to|{_DEDICATED_TO} the public)"
_FILLER = (
    "(?:any|anymore|at|be|been|being|ever|longer|made|more|now|present|to|yet|[a-z]+ly)"
)
_NEGATION = f"(?:not|cannot|never|neither|nor|no longer|[a-z]+n t) (?:{_FILLER} )*+"
_NEGATED_SUBJECT = (
    f"(?:no part|none|nothing) (?:(?!{_ANY_GRANT}|(?:no part|none|nothing) )[^ ]++ )*+"
)
_PUBLISHER = "(?: as published by the free software foundation)?"
_VERSION = f"(?: license)?{_PUBLISHER}(?: either)? ?(?:version |v ?)?"
_CREATIVE_COMMONS = f"{_GRANTED}(?:cc by|creative commons attribution)"
_NON_COMMERCIAL = "(?:nc|non ?commercial)"
_SHARE_ALIKE = "(?:sa|share ?alike)"
_NO_DERIVATIVES = "(?:nd|no ?deriv(?:ative)?s)"
_GPL = f"{_GRANTED}(?:gnu )?(?:gpl|general public license)"
_LGPL = f"{_GRANTED}(?:gnu )?(?:lgpl|(?:lesser|library) general public license)"

# Order matters: if several patterns match at the same position, the first takes precedence.
SENTENCE_PATTERNS = {
    "denial": f"(?:{_NEGATION}|{_NEGATED_SUBJECT}){_ANY_GRANT} ",
    "copyright": "copyright (?:c )?[12][0-9]{3}",
    "all_rights_reserved": "all rights reserved",
    "public_domain": f"{_DEDICATED_TO} the public domain",
    "anyone_is_free": "anyone is free to copy modify publish use compile sell or distribute",
    "cc0_notice": f"{_GRANTED}(?:cc0|creative commons zero)",
    "unlicense_notice": f"{_GRANTED}unlicense",
    "mit_0_notice": f"{_GRANTED}mit (?:0|no attribution)",
    "mit_notice": f"{_GRANTED}mit",
    "mit_grant": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit_condition": "the above copyright notice and this permission notice shall be included",
    "isc_notice": f"{_GRANTED}isc",
    "isc_grant": "permission to use copy modify and (?:or )?distribute this software for any",
    "isc_condition": "provided that the above copyright notice and this permission notice appear",
    "zlib_notice": f"{_GRANTED}zlib",
    "zlib_grant": "permission is granted to anyone to use this software for any purpose",
    "zlib_origin": "the origin of this software must not be misrepresented",
    "boost_notice": rf"{_GRANTED}(?:boost software license|bsl 1\.0)",
    "boost_grant": "permission is hereby granted free of charge to any person or organization",
    "boost_condition": "the copyright notices in the software and this entire statement",
    "as_is": "software is provided (?:by (?:(?!as is|is provided)[^ ]++ )*+)?as is",
    "bsd_0_notice": f"{_GRANTED}(?:0bsd|bsd zero clause|zero clause bsd)",
    "bsd_2_notice": f"{_GRANTED}(?:bsd 2 clause|2 clause bsd|simplified bsd)",
    "bsd_3_notice": f"{_GRANTED}(?:bsd 3 clause|3 clause bsd|new bsd)",
    "bsd_notice": f"{_GRANTED}bsd",
    "bsd_grant": "redistribution and use in source and binary forms with or without modification",
    "bsd_source": "redistributions of source code must retain the above copyright notice",
    "bsd_binary": "redistributions in binary form must reproduce the above copyright notice",
    "bsd_advertising": "all advertising materials mentioning features or use of this software",
    "bsd_endorsement": "used to endorse or promote products derived from this software without",
    "apache_2_notice": f"{_GRANTED}apache{_VERSION}2",
    "artistic_notice": f"{_GRANTED}artistic",
    "mpl_1_1_notice": rf"{_SUBJECT_TO}(?:mpl|mozilla public){_VERSION}1\.1",
    "mpl_2_notice": f"{_SUBJECT_TO}(?:mpl|mozilla public){_VERSION}2",
    "epl_1_notice": f"{_GRANTED}(?:epl|eclipse public){_VERSION}1",
    "epl_2_notice": f"{_GRANTED}(?:epl|eclipse public){_VERSION}2",
    "eupl_notice": f"{_GRANTED}(?:eupl|european union public license)",
    "gfdl_notice": f"(?:{_GRANTED}|{_FREE_DOCUMENT})(?:gfdl|gnu free documentation license)",
    "odbl_notice": f"{_GRANTED}(?:odbl|(?:open data commons )?open database license)",
    "agpl_3_notice": f"{_GRANTED}(?:gnu )?(?:agpl|affero general public license){_VERSION}3",
    "lgpl_2_1_notice": rf"{_LGPL}{_VERSION}2\.1",
    "lgpl_2_notice": f"{_LGPL}{_VERSION}2",
    "lgpl_3_notice": f"{_LGPL}{_VERSION}3",
    "lgpl_notice": _LGPL,
    "gpl_2_notice": f"{_GPL}{_VERSION}2",
    "gpl_3_notice": f"{_GPL}{_VERSION}3",
    "gpl_notice": _GPL,
    "or_later": "or (?:at your option )?(?:any )?later(?: version)?",
    "cc_by_nc_nd_notice": f"{_CREATIVE_COMMONS} {_NON_COMMERCIAL} {_NO_DERIVATIVES}",
    "cc_by_nc_sa_notice": f"{_CREATIVE_COMMONS} {_NON_COMMERCIAL} {_SHARE_ALIKE}",
    "cc_by_nc_notice": f"{_CREATIVE_COMMONS} {_NON_COMMERCIAL}",
    "cc_by_nd_notice": f"{_CREATIVE_COMMONS} {_NO_DERIVATIVES}",
    "cc_by_sa_notice": f"{_CREATIVE_COMMONS} {_SHARE_ALIKE}",
    "cc_by_notice": _CREATIVE_COMMONS,
    "busl_notice": f"{_GRANTED}(?:busl|business source license)",
    "elastic_notice": f"{_GRANTED}elastic",
    "sspl_notice": f"{_GRANTED}(?:sspl|server side public license)",
    "commons_clause": "commons clause",
    "proprietary_notice": f"{_GRANTED}(?:licenseref )?(?:commercial|proprietary)",
    "other_notice": f"(?:{_SPDX_PREFIX}|licensed under (?>{_ARTICLE})(?!following|license|this))[^ ]+",
    "apache_2_title": r"apache license version 2\.0 january 2004",
    "apache_terms": "terms and conditions for use reproduction and distribution",
    "agpl_3_title": "gnu affero general public license version 3 19 november 2007",
    "lgpl_2_1_title": r"gnu lesser general public license version 2\.1 february 1999",
    "lgpl_2_title": "gnu library general public license version 2 june 1991",
    "lgpl_3_title": "gnu lesser general public license version 3 29 june 2007",
    "gfdl_title": r"gnu free documentation license version 1\.[0-9] (?:3 )?november 200[28]",
    "gpl_1_title": "gnu general public license version 1 february 1989",
    "gpl_2_title": "gnu general public license version 2 june 1991",
    "gpl_3_title": "gnu general public license version 3 29 june 2007",
    "verbatim_copies": "everyone is permitted to copy and distribute verbatim copies",
}


class LicenseRule(NamedTuple):
    """Maps an ordered sequence of consecutive sentence IDs to a license and its category."""

    license: str
    category: str
    sentences: str


# Order matters: the first rule that matches at a position applies and consumes its sentences.
RULES = [
    LicenseRule(
        "BSD-4-Clause", PERMISSIVE, "bsd_grant bsd_source bsd_binary bsd_advertising"
    ),
    LicenseRule(
        "BSD-3-Clause", PERMISSIVE, "bsd_grant bsd_source bsd_binary bsd_endorsement"
    ),
    LicenseRule("BSD-2-Clause", PERMISSIVE, "bsd_grant bsd_source bsd_binary"),
    LicenseRule("BSD-3-Clause", PERMISSIVE, "bsd_3_notice"),
    LicenseRule("BSD-2-Clause", PERMISSIVE, "bsd_2_notice"),
    LicenseRule("BSD", PERMISSIVE, "bsd_notice"),
    LicenseRule("MIT", PERMISSIVE, "mit_grant mit_condition"),
    LicenseRule("MIT-0", PERMISSIVE, "mit_grant as_is"),
    LicenseRule("MIT", PERMISSIVE, "mit_notice"),
    LicenseRule("MIT-0", PERMISSIVE, "mit_0_notice"),
    LicenseRule("ISC", PERMISSIVE, "isc_grant isc_condition"),
    LicenseRule("ISC", PERMISSIVE, "isc_notice"),
    LicenseRule("0BSD", PERMISSIVE, "isc_grant as_is"),
    LicenseRule("0BSD", PERMISSIVE, "bsd_0_notice"),
    LicenseRule("Zlib", PERMISSIVE, "as_is zlib_grant zlib_origin"),
    LicenseRule("Zlib", PERMISSIVE, "zlib_notice"),
    LicenseRule("BSL-1.0", PERMISSIVE, "boost_grant boost_condition"),
    LicenseRule("BSL-1.0", PERMISSIVE, "boost_notice"),
    LicenseRule("Apache-2.0", PERMISSIVE, "apache_2_title apache_terms"),
    LicenseRule("Apache-2.0", PERMISSIVE, "apache_2_notice"),
    LicenseRule("Artistic", COPYLEFT, "artistic_notice"),
    # The MPL 1.1 notice also names the initial developer, followed by "All Rights Reserved".
    LicenseRule(
        "MPL-1.1",
        COPYLEFT,
        "mpl_1_1_notice(?: unknown)*+(?: copyright)? all_rights_reserved",
    ),
    LicenseRule("MPL-1.1", COPYLEFT, "mpl_1_1_notice"),
    LicenseRule("MPL-2.0", COPYLEFT, "mpl_2_notice"),
    LicenseRule("EPL-1.0", COPYLEFT, "epl_1_notice"),
    LicenseRule("EPL-2.0", COPYLEFT, "epl_2_notice"),
    LicenseRule("EUPL", COPYLEFT, "eupl_notice"),
    LicenseRule("GFDL", COPYLEFT, "gfdl_notice"),
    LicenseRule("ODbL", COPYLEFT, "odbl_notice"),
    LicenseRule("AGPL-3.0", COPYLEFT, "agpl_3_title copyright verbatim_copies"),
    LicenseRule("LGPL-2.1", COPYLEFT, "lgpl_2_1_title copyright verbatim_copies"),
    LicenseRule("LGPL-2.0", COPYLEFT, "lgpl_2_title copyright verbatim_copies"),
    LicenseRule("LGPL-3.0", COPYLEFT, "lgpl_3_title copyright verbatim_copies"),
    LicenseRule("GFDL", COPYLEFT, "gfdl_title copyright verbatim_copies"),
    LicenseRule("GPL-1.0", COPYLEFT, "gpl_1_title copyright verbatim_copies"),
    LicenseRule("GPL-2.0", COPYLEFT, "gpl_2_title copyright verbatim_copies"),
    LicenseRule("GPL-3.0", COPYLEFT, "gpl_3_title copyright verbatim_copies"),
    LicenseRule("AGPL-3.0-or-later", COPYLEFT, "agpl_3_notice or_later"),
    LicenseRule("AGPL-3.0", COPYLEFT, "agpl_3_notice"),
    LicenseRule("LGPL-2.1-or-later", COPYLEFT, "lgpl_2_1_notice or_later"),
    LicenseRule("LGPL-2.1", COPYLEFT, "lgpl_2_1_notice"),
    LicenseRule("LGPL-2.0-or-later", COPYLEFT, "lgpl_2_notice or_later"),
    LicenseRule("LGPL-2.0", COPYLEFT, "lgpl_2_notice"),
    LicenseRule("LGPL-3.0-or-later", COPYLEFT, "lgpl_3_notice or_later"),
    LicenseRule("LGPL-3.0", COPYLEFT, "lgpl_3_notice"),
    LicenseRule("LGPL", COPYLEFT, "lgpl_notice"),
    LicenseRule("GPL-2.0-or-later", COPYLEFT, "gpl_2_notice or_later"),
    LicenseRule("GPL-2.0", COPYLEFT, "gpl_2_notice"),
    LicenseRule("GPL-3.0-or-later", COPYLEFT, "gpl_3_notice or_later"),
    LicenseRule("GPL-3.0", COPYLEFT, "gpl_3_notice"),
    LicenseRule("GPL", COPYLEFT, "gpl_notice"),
    LicenseRule("CC-BY-NC-ND", RESTRICTED, "cc_by_nc_nd_notice"),
    LicenseRule("CC-BY-NC-SA", RESTRICTED, "cc_by_nc_sa_notice"),
    LicenseRule("CC-BY-NC", RESTRICTED, "cc_by_nc_notice"),
    LicenseRule("CC-BY-ND", RESTRICTED, "cc_by_nd_notice"),
    LicenseRule("CC-BY-SA", COPYLEFT, "cc_by_sa_notice"),
    LicenseRule("CC-BY", PERMISSIVE, "cc_by_notice"),
    LicenseRule("CC0", PUBLIC_DOMAIN, "cc0_notice"),
    LicenseRule("Unlicense", PUBLIC_DOMAIN, "public_domain anyone_is_free"),
    LicenseRule("Unlicense", PUBLIC_DOMAIN, "unlicense_notice"),
    LicenseRule("Public-Domain", PUBLIC_DOMAIN, "public_domain"),
    LicenseRule("BUSL", RESTRICTED, "busl_notice"),
    LicenseRule("Elastic", RESTRICTED, "elastic_notice"),
    LicenseRule("SSPL", RESTRICTED, "sspl_notice"),
    LicenseRule("Commons-Clause", RESTRICTED, "commons_clause"),
    LicenseRule("Proprietary", PROPRIETARY, "proprietary_notice"),
    LicenseRule("All-Rights-Reserved", PROPRIETARY, "all_rights_reserved"),
]

# Optional prefix for any rule. "All rights reserved" here is overridden by the license that follows.
PREAMBLE_SENTENCES = ["copyright", "all_rights_reserved"]

# Sentence ID for a license notice that no rule covers.
OTHER_TERMS = "other_notice"

# Sentences that do not indicate a license on their own.
INCIDENTAL_SENTENCES = ["copyright", "denial", "or_later"]
