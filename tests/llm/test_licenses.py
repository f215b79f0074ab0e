"""Test that license detection ignores formatting but rejects modified wording."""

import re
import textwrap
from importlib import resources

import pyarrow.parquet as pq

from halfstar.llm import queries
from halfstar.llm.license_texts import NO_LICENSE, SHORT_LICENSE_TEXTS
from halfstar.llm.licenses import (
    build_license_catalog,
    read_license_texts,
    scan_licenses,
)
from tests.llm.corpora import sort_rows, make_edge_case_rows, make_random_text

SAMPLE_LICENSE_NOTICES = {
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "Released under the MIT License.": "MIT",
    "All rights reserved.": "LicenseRef-All-Rights-Reserved",
}


def collect_license_matches(spark, docs):
    return {
        row.doc_id: row[1:]
        for row in scan_licenses(docs, build_license_catalog(spark)).collect()
    }


def test_detects_license_notices_in_sample(spark, medium_dir):
    expected = {}
    for doc in pq.read_table(f"{medium_dir}/documents.parquet").to_pylist():
        notices = SAMPLE_LICENSE_NOTICES.keys() & doc["text"].split("\n")
        expected[doc["doc_id"]] = sorted(
            SAMPLE_LICENSE_NOTICES[notice] for notice in notices
        )
    findings = queries.license_findings(spark, medium_dir)
    assert {row.doc_id: row.licenses for row in findings.collect()} == expected
    assert any(expected.values())
    assert not re.search(
        "Python|Pandas|Arrow|RDD", findings._jdf.queryExecution().toString()
    )


def test_ignores_formatting_case_spelling_variants_and_copyright_lines(spark, docs_of):
    def reformat_license(text):
        # The copyright holders are fictitious.
        body = (
            text.replace("icense", "icence")
            .replace(" and ", " & ")
            .replace("HOLDER", "OWNER")
        )
        lines = [
            "Copyright (c) 2020 Example, Inc.",
            "© Someone",
            *textwrap.wrap(body.upper(), 23),
        ]
        return "/*\r\n" + "".join(f" * {line}\r\n" for line in lines) + " */"

    rows = [
        (n, reformat_license(text))
        for n, text in enumerate(SHORT_LICENSE_TEXTS.values())
    ]
    assert collect_license_matches(spark, docs_of(rows)) == {
        n: ([spdx], True) for n, spdx in enumerate(SHORT_LICENSE_TEXTS)
    }


def test_license_matching_rules(spark, docs_of):
    mit = SHORT_LICENSE_TEXTS["MIT"]
    # The copyright holders and the license modification are fictitious.
    cases = [
        (
            f"The MIT License (MIT)\n\nCopyright The Example Authors\n\n{mit}",
            ["MIT"],
            True,
        ),
        (
            f"Copyright 1999 Nobody\nAll rights reserved.\n\n{SHORT_LICENSE_TEXTS['ISC']}",
            ["ISC"],
            True,
        ),
        ("Copyright 2001 Nobody. Released under the MIT licence!", ["MIT"], True),
        (
            f"{make_random_text(1, 30)}\n\n{mit}\n\n{make_random_text(2, 30)}",
            ["MIT"],
            False,
        ),
        (
            "# SPDX-License-Identifier: MPL-2.0\ncode\nLicense: GPLv2",
            ["GPL-2.0", "MPL-2.0"],
            False,
        ),
        (mit.replace("free of charge", "for a fee"), [], False),
        ("This work is not licensed under the MIT License.", [], False),
        ("Copyright 2020 Nobody", [], False),
    ]
    docs = docs_of([(n, case[0]) for n, case in enumerate(cases)])
    assert collect_license_matches(spark, docs) == {
        n: case[1:] for n, case in enumerate(cases)
    }


def test_detects_multi_paragraph_license_in_longer_document(spark, docs_of):
    def make_source(paragraphs):
        # The copyright holder is fictitious.
        header = "\n\n".join(
            ["Copyright 1999 Nobody\nAll rights reserved.", *paragraphs]
        )
        return (
            "".join(f"# {line}\n" for line in header.split("\n"))
            + f"\n{make_random_text(1, 30)}"
        )

    bsd2, bsd3 = (SHORT_LICENSE_TEXTS[f"BSD-{n}-Clause"].split("\n\n") for n in (2, 3))
    unwrapped = "\n".join(paragraph.replace("\n", " ") for paragraph in bsd3)
    rows = [(1, make_source(bsd2)), (2, make_source(bsd3)), (2, make_source(bsd3))]
    rows += [
        (3, f"{make_random_text(1, 9)}\n{unwrapped}"),
        (4, make_source(bsd2 + bsd3)),
    ]
    # No BSD match: an extra clause, reordered clauses, or clauses split across rows sharing an ID.
    rows += [
        (5, make_source([*bsd2[:3], make_random_text(2, 9), bsd2[3]])),
        (6, make_source(bsd2[::-1])),
    ]
    rows += [
        (7, make_source([*bsd2[:2], "x", "y"])),
        (7, make_source(["x", "y", *bsd2[2:]])),
    ]
    expected = {1: ["BSD-2-Clause"], 2: ["BSD-3-Clause"], 3: ["BSD-3-Clause"]}
    expected |= {4: ["BSD-2-Clause", "BSD-3-Clause"]} | dict.fromkeys(
        (5, 6, 7), [NO_LICENSE]
    )
    assert collect_license_matches(spark, docs_of(rows)) == {
        n: (licenses, False) for n, licenses in expected.items()
    }


def test_detects_full_license_texts(spark, docs_of):
    names = "Apache-2.0 CC-BY-3.0 CC-BY-SA-3.0 CC-BY-SA-4.0 CC0-1.0 EPL-1.0 EPL-2.0 GPL-2.0 GPL-3.0"
    names += " LGPL-2.1 LGPL-3.0 MPL-1.1 MPL-2.0 Unlicense Zlib"
    license_dir = resources.files("halfstar.llm") / "license_files"
    texts = {
        spdx: (license_dir / f"{spdx}.txt").read_text("utf-8") for spdx in names.split()
    }
    cases = [
        (texts["Apache-2.0"].partition("APPENDIX:")[0], ["Apache-2.0"], True),
        (texts["GPL-3.0"].partition("END OF TERMS")[0], ["GPL-3.0"], True),
        (texts["Unlicense"].partition("For more information")[0], ["Unlicense"], True),
        # The copyright holder and the license modification are fictitious.
        (f"zlib License\n\n(C) 2020 Nobody\n\n{texts['Zlib']}", ["Zlib"], True),
        (texts["EPL-2.0"].replace("royalty-free", "paid"), [], False),
    ]
    for spdx, text in texts.items():
        # The GPL appendix quotes the "or later" header, so that variant also matches.
        licenses = [spdx, f"{spdx}-or-later"] if spdx.startswith("GPL") else [spdx]
        cases += [
            (text, licenses, True),
            (textwrap.indent(text, " * "), licenses, True),
        ]
        cases += [
            (
                f"{make_random_text(1, 30)}\n\n{text}\n{make_random_text(2, 30)}",
                licenses,
                False,
            )
        ]
    docs = docs_of([(n, case[0]) for n, case in enumerate(cases)])
    assert collect_license_matches(spark, docs) == {
        n: case[1:] for n, case in enumerate(cases)
    }


def test_loads_custom_catalog_from_files(spark, docs_of, tmp_path):
    # These licenses are fictitious.
    for filename in ("Twin-A.txt", "Twin-B.txt"):
        (tmp_path / filename).write_text("Copyright <year> <owner>\n\nUse it\nkindly.")
    (tmp_path / "Blank.txt").write_text("--")
    docs = docs_of([(1, "use it kindly"), (2, ""), (3, "License: MIT")])
    actual = scan_licenses(docs, read_license_texts(spark, str(tmp_path))).collect()
    assert sorted(actual) == [
        (1, ["Twin-A", "Twin-B"], True),
        (2, [], False),
        (3, [], False),
    ]


def test_edge_cases_and_empty_table(spark, docs_of):
    actual = scan_licenses(
        docs_of(make_edge_case_rows()), build_license_catalog(spark)
    ).collect()
    assert sort_rows(actual) == sort_rows(
        (doc_id, [], False) for doc_id in dict(make_edge_case_rows())
    )
    assert collect_license_matches(spark, docs_of([])) == {}
