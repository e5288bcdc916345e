"""License detection tests using fictional copyright holders and notices based on public license texts."""

from random import Random

from cohortloom.llm.licenses import scan_licenses
from tests.llm.support import listed, make_edge_case_rows, generate_words, table

BSD_GRANT = """ * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
"""
BSD_SOURCE_CLAUSE = (
    " * 1. Redistributions of source code must\n * retain the above copyright notice.\n"
)
BSD_BINARY_CLAUSE = (
    " * 2. Redistributions in binary form must reproduce the above copyright notice.\n"
)
BSD_ENDORSEMENT_CLAUSE = """ * 3. Neither the name of Nobody Inc. nor the names of its contributors may be
 * used to endorse or promote products derived from this software.
"""
MIT = """# Permission is hereby granted, free of charge, to any person obtaining a copy.
#
# The above copyright notice and this permission notice shall be included in
# all copies. THE SOFTWARE IS PROVIDED "AS IS"."""
LGPL_NOTICE = """This library is free software; you can redistribute it and/or modify it under the terms
of the GNU Lesser General Public License as published by the Free Software Foundation; either
version 2.1 of the License, or (at your option) any later version."""
LGPL_TITLE = """GNU LESSER GENERAL PUBLIC LICENSE
Version 3, 29 June 2007

This version of the GNU Lesser General Public License incorporates the terms and conditions of
version 3 of the GNU General Public License, supplemented by the additional permissions below."""

CASES = [
    ("Released under the MIT License.", ["MIT"], "permissive"),
    ("Licensed under the Apache License, Version 2.0.", ["Apache-2.0"], "permissive"),
    ("Licensed under CC BY-NC 4.0.", ["CC-BY-NC-4.0"], "restricted"),
    (
        "Available under Creative Commons Attribution-ShareAlike.",
        ["CC-BY-SA"],
        "copyleft",
    ),
    (
        "It is licensed under the GNU General Public Licence, version 3.",
        ["GPL-3.0"],
        "copyleft",
    ),
    ("// SPDX-License-Identifier: GPL-2.0+", ["GPL-2.0-or-later"], "copyleft"),
    (
        "It is subject to the terms of the Mozilla Public License, v. 2.0.",
        ["MPL-2.0"],
        "copyleft",
    ),
    ("© 2020 Nobody. All rights reserved.", ["All-Rights-Reserved"], "proprietary"),
    (
        "This text is dedicated to the public domain.",
        ["Public-Domain"],
        "public_domain",
    ),
    (MIT, ["MIT"], "permissive"),
    (LGPL_NOTICE, ["LGPL-2.1-or-later"], "copyleft"),
    (
        BSD_GRANT + BSD_SOURCE_CLAUSE + BSD_BINARY_CLAUSE + BSD_ENDORSEMENT_CLAUSE,
        ["BSD-3-Clause"],
        "permissive",
    ),
    (
        f"{BSD_GRANT}{BSD_SOURCE_CLAUSE}{BSD_BINARY_CLAUSE}\nLicense: AGPLv3",
        ["BSD-2-Clause", "AGPL-3.0"],
        "copyleft",
    ),
    (f"All rights reserved\n{MIT}", ["All-Rights-Reserved", "MIT"], "permissive"),
    (BSD_GRANT + BSD_BINARY_CLAUSE + BSD_SOURCE_CLAUSE, [], "unknown"),
    (
        BSD_GRANT + BSD_SOURCE_CLAUSE + "One. Two. Three. " + BSD_BINARY_CLAUSE,
        [],
        "unknown",
    ),
    (
        "It is not licensed under the MIT License, and the GPL was only discussed.",
        [],
        "none",
    ),
    ("Released under the mitigating circumstances of a driving licence.", [], "none"),
    (
        "SPDX-License-Identifier: MIT AND CC-BY-NC-4.0",
        ["MIT", "CC-BY-NC-4.0"],
        "restricted",
    ),
    ("Dual licensed under the MIT and GPL licenses.", ["MIT", "GPL"], "copyleft"),
    (
        "Licensed under version 3 of the GNU General Public License.",
        ["GPL-3.0"],
        "copyleft",
    ),
    ("Photo: X, CC BY-NC 4.0", ["CC-BY-NC-4.0"], "restricted"),
    ("This file isn't licensed under the MIT License.", [], "none"),
    ("Admission is subject to MIT approval.", [], "none"),
    ("The patient was released under MIT supervision.", [], "none"),
    ("This text was never released into the public domain.", [], "none"),
    ("None of this is licensed under CC BY 4.0.", [], "none"),
    ("Licensed under the MIT License, not CC BY-NC 4.0.", ["MIT"], "permissive"),
    ("If not stated otherwise, it is licensed under GPLv2.", ["GPL-2.0"], "copyleft"),
    (LGPL_TITLE, ["LGPL-3.0"], "copyleft"),
    ("Apache License\nVersion 2.0, January 2004", ["Apache-2.0"], "permissive"),
    (
        ". ".join(generate_words(0, 100_000)) + "\nLicensed under CC0 1.0",
        ["CC0-1.0"],
        "public_domain",
    ),
]


def test_classifies_notices_and_edge_case_rows(spark):
    edge_case_rows = make_edge_case_rows(100, MIT)
    docs_df = table(
        spark,
        [*((doc_id, case[0]) for doc_id, case in enumerate(CASES)), *edge_case_rows],
    )
    expected = [(doc_id, *case[1:]) for doc_id, case in enumerate(CASES)]
    expected += [
        (doc_id, ["MIT"], "permissive") if text == MIT else (doc_id, [], "none")
        for doc_id, text in edge_case_rows
    ]
    actual = scan_licenses(docs_df).collect()
    assert listed(
        [(row.doc_id, row.licenses, row.category) for row in actual]
    ) == listed(expected)
    assert actual[-1].sentence_ids == ["mit_grant", "mit_notice", "as_is"]


def test_keyword_prefilter_does_not_drop_license_grants(spark):
    verbs = "licensed released distributed available published provided".split()
    grants = [f"This work is {verb} under" for verb in verbs]
    grants += ["You may modify it under", "You may redistribute it under", "License:"]
    grants += [
        "Its use is governed by",
        "This file is subject to",
        "SPDX-License-Identifier:",
    ]
    license_cases = [
        ("the terms of the GNU GPL v2.", ["GPL-2.0"], "copyleft"),
        ("CC BY-NC 4.0.", ["CC-BY-NC-4.0"], "restricted"),
        (
            "GPL v3. Or, at your option, any later version.",
            ["GPL-3.0-or-later"],
            "copyleft",
        ),
    ]
    prefixes = [
        grant + separator
        for grant in grants
        for separator in (" ", ": ", "\N{NO-BREAK SPACE}", "_ ")
    ]
    cases = [
        (prefix + name, *rest) for prefix in prefixes for name, *rest in license_cases
    ]
    docs_df = table(spark, [(doc_id, case[0]) for doc_id, case in enumerate(cases)])
    expected = [(doc_id, *case[1:]) for doc_id, case in enumerate(cases)]
    actual = scan_licenses(docs_df).collect()
    assert listed(
        [(row.doc_id, row.licenses, row.category) for row in actual]
    ) == listed(expected)
    assert listed(actual) == listed(scan_licenses(docs_df, cues=""))


def test_detects_exactly_the_granted_licenses_in_generated_notices(spark):
    aliases = {
        "MIT": ["the MIT License", "the Expat licence"],
        "Apache-2.0": ["Apache-2.0", "the Apache License, Version 2.0"],
        "BSD-3-Clause": ["BSD-3-Clause", "a 3-clause BSD license"],
        "GPL-2.0": [
            "GPL-2.0-only",
            "GPL-2.0 WITH Classpath-exception-2.0",
            "v2 of the GNU GPL",
        ],
        "GPL-3.0-or-later": [
            "GPLv3+",
            "version 3 or later of the GNU General Public License",
        ],
        "LGPL-2.1": [
            "LGPL 2.1",
            "version 2.1 of the GNU Lesser General Public License",
        ],
        "AGPL-3.0": ["the GNU Affero General Public License v3.0"],
        "CC-BY-NC-SA-4.0": ["CC BY-NC-SA 4.0"],
        "CC-BY-ND-3.0": [
            "a Creative Commons Attribution-NoDerivs 3.0 International License"
        ],
    }
    affirmations = ["is", "is also", "has always been", "is not free but"]
    negations = [
        "is not",
        "isn’t",
        "was never",
        "is no longer",
        "cannot be",
        "may not now be",
    ]
    verbs = [
        "licensed under",
        "released under the terms of",
        "subject to",
        "governed by either",
    ]
    rng, rows, expected = Random(0), [], []
    for doc_id in range(500):
        sentences, granted_ids = [], []
        for _ in range(rng.randint(1, 3)):
            license_ids, verb = rng.sample(
                list(aliases), rng.randint(1, 3)
            ), rng.choice(verbs)
            separator = rng.choice(
                [" and ", " OR ", ", ", " and/or ", ", or at your option under "]
            )
            phrase = rng.choice(affirmations + negations)
            license_text = separator.join(
                rng.choice(aliases[license_id]) for license_id in license_ids
            )
            sentences += [
                f"This part {phrase} {verb} {license_text}.",
                " ".join(generate_words(doc_id, 9)) + ".",
            ]
            granted_ids += license_ids if phrase in affirmations else []
        rows.append((doc_id, " ".join(sentences)))
        expected.append((doc_id, list(dict.fromkeys(granted_ids))))
    assert listed(scan_licenses(table(spark, rows)), "doc_id", "licenses") == listed(
        expected
    )


def test_empty_input(spark):
    assert scan_licenses(table(spark, [])).isEmpty()
