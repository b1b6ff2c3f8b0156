"""Test license detection on hand-labeled notices and headers. Copyright holders are fictional."""

import random

from gavelworks.llm.license_rules import PREAMBLE_SENTENCES, RULES
from gavelworks.llm.licenses import scan_licenses
from tests.llm.samples import prose, with_conflicting_columns
from tests.support import collect_mapping, collect_tuples

BSD_GRANT = """/* Copyright (c) 2019 Example Works. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
"""
BSD_SOURCE = """ * 1. Redistributions of source code must retain the above copyright
 *    notice, this list of conditions and the following disclaimer.
"""
BSD_BINARY = """ * 2. Redistributions in binary form must reproduce the above copyright notice,
 *    this list of conditions and the following disclaimer in the documentation.
"""
BSD_ENDORSEMENT = """ * 3. Neither the name of Example Works nor those of its authors may be
 *    used to endorse or promote products derived from this software without permission.
"""
MIT = """# Permission is hereby granted, free of charge, to any person obtaining a copy of this
# software, to deal in the Software without restriction, subject to the following conditions:
#
# The above copyright notice and this permission notice shall be included in all copies.
"""
GPL = """This program is free software: you can redistribute it and/or modify it under the terms of
the GNU General Public License as published by the Free Software Foundation, either version 2 of
the License, or (at your option) any later version."""
GNU_OPENING = """
 Copyright (C) 2007 Example Foundation, Inc. <https://foundation.example/>
 Everyone is permitted to copy and distribute verbatim copies
 of this license document, but changing it is not allowed."""
GPL_FILE = f"  GNU GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007\n{GNU_OPENING}"
LGPL_FILE = (
    f"GNU LESSER GENERAL PUBLIC LICENSE\n Version 2.1, February 1999\n{GNU_OPENING}"
)
APACHE_FILE = """      Apache License
   Version 2.0, January 2004

   TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION"""
ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with
or without fee is hereby granted"""
ISC_CONDITION = (
    ", provided that the above copyright notice and this permission notice appear"
)
AS_IS = '.\n\nTHE SOFTWARE IS PROVIDED "AS IS".'
ZLIB = """Copyright 2020 Example Works. All rights reserved.
This software is provided 'as-is', without any express or implied warranty.
Permission is granted to anyone to use this software for any purpose, subject to these restrictions:
1. The origin of this software must not be misrepresented."""
BOOST = """Permission is hereby granted, free of charge, to any person or organization obtaining a
copy of the software covered by this license, all subject to the following:

The copyright notices in the Software and this entire statement must be included in all copies."""
GFDL = """Permission is granted to copy, distribute and/or modify this document under the terms of
the GNU Free Documentation License, Version 1.3."""
TAG = "// SPDX-License-Identifier:"
COPYRIGHT_NOTICE = "Copyright 2020 Example Works. All rights reserved.\n"
MPL_1_1 = """The contents of this file are subject to the Mozilla Public License Version 1.1 (the
"License"). See the License for the specific language. The Initial Developer is Example Works.
Portions created by it are Copyright (C) ______. All Rights Reserved."""

CASES = {
    "Released under the MIT License.": (["MIT"], "permissive"),
    "junk### RELEASED!! UNDER!! THE!! MIT!! LICENCE.!!": (["MIT"], "permissive"),
    "no stop\nLicensed under the Apache License, Version 2.0.": (
        ["Apache-2.0"],
        "permissive",
    ),
    "It is licensed under the GNU General Public License, version 3.": (
        ["GPL-3.0"],
        "copyleft",
    ),
    "Licensed under CC BY-NC 4.0.": (["CC-BY-NC"], "restricted"),
    "Licensed under CC BY 4.0.": (["CC-BY"], "permissive"),
    "All rights reserved.": (["All-Rights-Reserved"], "proprietary"),
    "// SPDX-License-Identifier: LGPL-2.1-or-later": (
        ["LGPL-2.1-or-later"],
        "copyleft",
    ),
    "It is subject to the terms of the Mozilla Public License, v. 2.0.": (
        ["MPL-2.0"],
        "copyleft",
    ),
    "Released under MIT. Images are licensed under CC BY-SA.": (
        ["MIT", "CC-BY-SA"],
        "copyleft",
    ),
    BSD_GRANT + BSD_SOURCE + BSD_BINARY: (["BSD-2-Clause"], "permissive"),
    BSD_GRANT
    + BSD_SOURCE
    + BSD_BINARY
    + BSD_ENDORSEMENT: (["BSD-3-Clause"], "permissive"),
    BSD_GRANT + BSD_BINARY + BSD_SOURCE: (["All-Rights-Reserved"], "proprietary"),
    MIT: (["MIT"], "permissive"),
    GPL: (["GPL-2.0-or-later"], "copyleft"),
    GPL_FILE: (["GPL-3.0"], "copyleft"),
    LGPL_FILE: (["LGPL-2.1"], "copyleft"),
    APACHE_FILE: (["Apache-2.0"], "permissive"),
    ISC_GRANT + ISC_CONDITION + AS_IS: (["ISC"], "permissive"),
    ISC_GRANT + AS_IS: (["0BSD"], "permissive"),
    ZLIB: (["Zlib"], "permissive"),
    BOOST: (["BSL-1.0"], "permissive"),
    GFDL: (["GFDL"], "copyleft"),
    "Distributed under the Boost Software License, Version 1.0.": (
        ["BSL-1.0"],
        "permissive",
    ),
    "Made available under the terms of the Eclipse Public License v1.0": (
        ["EPL-1.0"],
        "copyleft",
    ),
    "The data is available under the Open Database License.": (["ODbL"], "copyleft"),
    "# SPDX-License-Identifier: MIT-0": (["MIT-0"], "permissive"),
    "# SPDX-License-Identifier: Unlicense": (["Unlicense"], "public_domain"),
    f"{TAG} MIT OR Apache-2.0": (["MIT", "Apache-2.0"], "permissive"),
    f"{TAG} (ISC OR Zlib) AND (MPL-2.0)": (["ISC", "Zlib", "MPL-2.0"], "copyleft"),
    f"{TAG} GPL-2.0+ WITH Some-exception-1.0 OR MIT": (
        ["GPL-2.0-or-later", "MIT"],
        "copyleft",
    ),
    f"{TAG} LicenseRef-Own OR GPL-3.0-or-later": (["GPL-3.0-or-later"], "copyleft"),
    f"{TAG} GPL-2.0 or later": (["GPL-2.0-or-later"], "copyleft"),
    f"Zlib or MIT?\n{TAG} ISC\nAsk Zlib or MIT": (["ISC"], "permissive"),
    f"{TAG} {'MIT OR ' * 5_000}ISC": (["MIT", "ISC"], "permissive"),
    "An essay on the GNU General Public License, Version 2, June 1991.": (
        [],
        "unknown",
    ),
    ISC_GRANT: ([], "unknown"),
    "Copyright 2020 Example Works. The software needs version 3 or later.": (
        [],
        "none",
    ),
    "It is no longer available under the MIT License.": ([], "unknown"),
    "It may not be distributed under the MIT License.": ([], "unknown"),
    "The film was never released into the public domain.": ([], "none"),
    "This file is not licensed under the MIT License.": ([], "unknown"),
    "Licensed under the Mitigation Terms.": ([], "unknown"),
    "They studied software at MIT. Sie kam mit dem Zug.": ([], "none"),
    f"{prose(0, 100_000)}{'-' * 100_000} Released under the ISC license": (
        ["ISC"],
        "permissive",
    ),
    **{
        COPYRIGHT_NOTICE * count + MIT: (["MIT"], "permissive")
        for count in (8, 9, 5000)
    },
    COPYRIGHT_NOTICE * 5000: (["All-Rights-Reserved"], "proprietary"),
    f'{ISC_GRANT}. The software is provided by {"them and " * 30}us "as is".': (
        ["0BSD"],
        "permissive",
    ),
    f"{TAG} MIT AND LicenseRef-Proprietary": (["MIT", "Proprietary"], "proprietary"),
    f"{TAG} MIT AND SSPL-1.0": (["MIT", "SSPL"], "restricted"),
    f"{TAG} MIT AND Unheard-Of-1.0": (["MIT"], "unknown"),
    "Released under MIT. The data is licensed under our Site Terms.": (
        ["MIT"],
        "unknown",
    ),
    "Licensed under MIT with the Commons Clause.": (
        ["MIT", "Commons-Clause"],
        "restricted",
    ),
    "It isn't licensed under the MIT License.": ([], "unknown"),
    "It is not currently licensed under the MIT and GPL licenses.": ([], "unknown"),
    "No part of this work is released under the MIT License.": ([], "unknown"),
    "It is not licensed under MIT but under the GPL.": (["GPL"], "copyleft"),
    "It is not a toy, and is licensed under the MIT License.": (["MIT"], "permissive"),
    "Dual licensed under the MIT and GPL licenses.": (["MIT", "GPL"], "copyleft"),
    "Released under the MIT, BSD, and GPL Licenses.": (
        ["MIT", "BSD", "GPL"],
        "copyleft",
    ),
    "Licensed under either Apache 2.0 or the MIT license": (
        ["Apache-2.0", "MIT"],
        "permissive",
    ),
    "Copyright 2020 MIT and others.": ([], "none"),
    f"{COPYRIGHT_NOTICE}Use of this source code is governed by a BSD-style license.": (
        ["BSD"],
        "permissive",
    ),
    MPL_1_1: (["MPL-1.1"], "copyleft"),
    "License: CC BY-NC 4.0": (["CC-BY-NC"], "restricted"),
    f"It is licensed under the following license:\n{MIT}": (["MIT"], "permissive"),
    f"GNU LIBRARY GENERAL PUBLIC LICENSE\n Version 2, June 1991\n{GNU_OPENING}": (
        ["LGPL-2.0"],
        "copyleft",
    ),
    "": ([], "none"),
    None: ([], "none"),
}


def test_notices_and_headers_are_recognized(corpus):
    actual = collect_mapping(
        scan_licenses(corpus(list(CASES))), "doc_id", "licenses", "category"
    )
    assert actual == dict(enumerate(CASES.values()))


def match_license_rules(ids):
    """Yield matching licenses by trying every rule at each position in the sentence IDs."""
    pos, rules = 0, [(rule.license, rule.sentences.split()) for rule in RULES]
    while pos < len(ids):
        body_pos = next(
            (n for n in range(pos, len(ids)) if ids[n] not in PREAMBLE_SENTENCES), pos
        )
        candidates = (
            (name, seq, start) for start in (body_pos, pos) for name, seq in rules
        )
        matches = (
            (name, n + len(seq))
            for name, seq, n in candidates
            if ids[n : n + len(seq)] == seq
        )
        name, pos = next(matches, (None, pos + 1))
        yield from filter(None, [name])


def test_generated_texts_match_reference_sentence_ids_and_licenses(corpus):
    passages = {
        COPYRIGHT_NOTICE: PREAMBLE_SENTENCES,
        "Copyright (c) 1999 Someone": ["copyright"],
        BSD_GRANT + BSD_SOURCE: [*PREAMBLE_SENTENCES, "bsd_grant", "bsd_source"],
        BSD_BINARY: ["bsd_binary"],
        BSD_BINARY + BSD_ENDORSEMENT: ["bsd_binary", "bsd_endorsement"],
        MIT: ["mit_grant", "mit_condition"],
        GPL: ["gpl_2_notice", "or_later"],
        GPL_FILE: ["gpl_3_title", "copyright", "verbatim_copies"],
        ISC_GRANT: ["isc_grant"],
        AS_IS: ["as_is"],
        f"{TAG} Zlib OR Other-1.0": ["zlib_notice", "other_notice"],
        "It was never released under the MIT licence": ["denial", "unknown"],
        "See LICENSE": ["unknown"],
        prose(1, 30): [],
    }
    rng = random.Random(1)
    texts = [rng.choices(list(passages), k=rng.randint(1, 9)) for _ in range(400)]
    expected_ids = [
        [name for passage in text for name in passages[passage]] for text in texts
    ]
    actual = scan_licenses(corpus(["\n\n".join(text) for text in texts]))
    assert collect_mapping(actual, "doc_id", "sentence_ids", "licenses") == {
        n: (ids, list(dict.fromkeys(match_license_rules(ids))))
        for n, ids in enumerate(expected_ids)
    }


def test_sentence_ids_are_reported_in_order(corpus):
    actual = collect_tuples(
        scan_licenses(corpus([BSD_GRANT + BSD_SOURCE + "See LICENSE."])), "sentence_ids"
    )
    assert actual == [
        (["copyright", "all_rights_reserved", "bsd_grant", "bsd_source", "unknown"],)
    ]


def test_rows_with_null_or_duplicate_ids_are_scanned_independently(corpus):
    documents = with_conflicting_columns(
        corpus([(None, MIT), (1, MIT), (1, MIT), (1, "x")])
    )
    expected = [(None, ["MIT"]), (1, []), (1, ["MIT"]), (1, ["MIT"])]
    assert collect_tuples(scan_licenses(documents), "doc_id", "licenses") == expected
    assert collect_tuples(scan_licenses(corpus([]))) == []
