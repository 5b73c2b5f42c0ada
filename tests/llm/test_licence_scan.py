"""Tests for licence scanning. The copyright holders and the custom licence are fictitious."""

import textwrap
from pathlib import Path

import pytest

from tapeline.llm.licence_catalog import (
    builtin_digests,
    builtin_licences,
    read_licence_folder,
)
from tapeline.llm.licence_scan import scan_licences
from tests.llm.texts import edge_case_rows, generate_prose
from tests.rows import values

CUSTOM_LICENCE = """Copyright <year> <owner>

1. The copyright holder authorizes use, study and noncommercial sharing under this license.
2. Whoever sublicenses the program must keep the
copyright notice, as http://example.com/terms says.
"""


@pytest.fixture
def house_licences(spark, tmp_path):
    for name in ("House-1.0", "House-1.0-alias"):
        (tmp_path / f"{name}.txt").write_text(CUSTOM_LICENCE)
    (tmp_path / "Blank.txt").write_text("Copyright 2001 Nobody\n")
    return read_licence_folder(spark, str(tmp_path))


def test_matches_formatting_and_spelling_variants_but_not_changed_wording(
    documents, house_licences
):
    reformatted = """/* © 2020 Ann Example\r
     * Copyright (C) 1999-2024, Example Ltd.\r
     * (c) 2024 Others
     * All Rights Reserved.
     *
     * (a) THE COPYRIGHT OWNER AUTHORISES USE; STUDY & NON-COMMERCIAL
     *     sharing under this “Licence”!
     * (b) Whoever sub-licenses the programme must keep the copyright notice
     *     as <https://example.com/terms> says */"""
    reworded = [
        CUSTOM_LICENCE.replace("must", "may"),
        CUSTOM_LICENCE + "Except on Sundays.",
    ]
    docs = documents(
        list(enumerate([reformatted, *reworded, "Copyright 2024 Somebody"]))
    )
    assert values(scan_licences(docs, house_licences)) == [
        (0, ["House-1.0", "House-1.0-alias"], True),
        *((n, [], False) for n in (1, 2, 3)),
    ]


def test_each_builtin_text_matches_only_its_own_licence(spark, documents):
    catalog = values(builtin_licences(spark))
    headers = [
        textwrap.indent(f"Copyright 2024 Ann\n{text.upper()}", "# ")
        for _, text in catalog
    ]
    findings = values(
        scan_licences(documents(list(enumerate(headers))), builtin_licences(spark))
    )
    # "All rights reserved" after a copyright line is treated as part of the copyright notice.
    expected = [
        [] if "reserved" in licence_id else [licence_id] for licence_id, _ in catalog
    ]
    assert [licences for _, licences, _ in findings] == expected


def test_matches_long_licences_by_digest(spark, documents):
    files = {"Apache-2.0": "Apache-2.0", "GPL-3.0": "GPL-3", "MPL-2.0": "MPL-2.0"}
    paths = {
        name: Path("/usr/share/common-licenses", file) for name, file in files.items()
    }
    if not all(path.exists() for path in paths.values()):
        pytest.skip("This system does not ship the licence texts")
    cases = []
    for name, path in paths.items():
        text = path.read_text()
        with_owner = text.replace(
            "[yyyy] [name of copyright owner]", "2024 Ann Example"
        )
        terms = "".join(text.partition("END OF TERMS AND CONDITIONS")[:2])
        commented = textwrap.indent(text.replace("icense", "icence"), "// ")
        cases += [(variant, [name]) for variant in (text, with_owner, terms, commented)]
        cases.append((text.replace(" must ", " may ", 1), []))
    docs = documents([(n, text) for n, (text, _) in enumerate(cases)])
    findings = scan_licences(docs, builtin_licences(spark), builtin_digests(spark))
    assert values(findings) == [
        (n, names, bool(names)) for n, (_, names) in enumerate(cases)
    ]


def test_detects_only_full_line_notices_among_edge_case_rows(
    spark, documents, as_if_huge
):
    notice = "Released under the MIT Licence"
    rows = [
        *edge_case_rows(),
        *[
            (
                98,
                f"{generate_prose(1, 40_000)}\n-- {notice} --\n{notice}\nLicensed under GPLv3.",
            )
        ]
        * 2,
        (99, f"This is not {notice}."),
    ]
    findings = scan_licences(documents(rows), builtin_licences(spark))
    assert findings.count() == len({doc_id for doc_id, _ in rows})
    assert values(findings.filter("size(licences) > 0")) == [
        (98, ["GPL-3.0", "MIT"], False)
    ]


def test_empty_table_and_empty_catalog(documents, house_licences):
    assert scan_licences(documents([]), house_licences).isEmpty()
    assert values(scan_licences(documents([(1, "a")]), house_licences.limit(0))) == [
        (1, [], False)
    ]
