"""Test that license detection tolerates formatting differences and avoids false positives."""

import textwrap
from pathlib import Path

import pytest

from lossbook.llm import queries
from lossbook.llm.corpus import read_table
from lossbook.llm.license_texts import ALL_RIGHTS_RESERVED, MIT, iter_license_texts
from lossbook.llm.licenses import build_catalogue, scan_licenses
from tests.llm import support
from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_corpus,
    document,
    generate_text,
    with_clashing_columns,
)
from tests.support import values

# The copyright holders in these tests are fictional.
COPYRIGHT_NOTICE = "Copyright (c) 2019-2024 Ada Example <ada@example.org>"
SYSTEM_LICENSES = Path("/usr/share/common-licenses")


def run_license_scan(spark, texts, catalogue=None):
    findings_df = scan_licenses(
        create_corpus(spark, map(document, range(len(texts)), texts)), catalogue
    )
    return [
        row[1:]
        for row in values(findings_df, "doc_id", "license_id", "scope", "licenses")
    ]


def test_detects_license_across_formatting_variants(spark):
    wrapped = [
        textwrap.indent(textwrap.fill(MIT, width), " * ") for width in range(20, 100)
    ]
    variants = [
        f"MIT License\r\n\r\n{COPYRIGHT_NOTICE}\r\n© Bo Sample\r\n\r\n{MIT}",
        f"# Copyright The Example Authors. All rights reserved.\n{MIT.upper()}",
        f"(C) 1999 Ada Example\nAll Rights Reserved\n{MIT}",
        " ".join(f"{COPYRIGHT_NOTICE}. {MIT}".split()),
        MIT.replace("sublicense", "sub-licence")
        .replace('"', "“")
        .replace("HOLDERS", "OWNERS")
        .replace(" and ", " & "),
    ]
    assert run_license_scan(spark, wrapped + variants) == [
        ("MIT", "text", ["MIT"])
    ] * len(wrapped + variants)


def test_detects_embedded_notices_and_ignores_near_matches(spark):
    expected_by_text = {
        f"{generate_text(1, 30_000)}\nReleased under the MIT Licence.": (
            "MIT",
            "line",
            ["MIT"],
        ),
        "Top\n\nLicensed under the\nApache License, Version 2.0\n \nEnd": (
            "Apache-2.0",
            "paragraph",
            ["Apache-2.0"],
        ),
        f"x\n{COPYRIGHT_NOTICE}. All rights reserved.\ny": (
            ALL_RIGHTS_RESERVED,
            "line",
            [ALL_RIGHTS_RESERVED],
        ),
        "All rights reserved.\nx\n// SPDX-License-Identifier: Zlib": (
            "Zlib",
            "line",
            [ALL_RIGHTS_RESERVED, "Zlib"],
        ),
        "Licensed under CC BY-NC 4.0.": ("CC-BY-NC-4.0", "text", ["CC-BY-NC-4.0"]),
        "This work is not licensed under the MIT License.": (None, None, []),
        MIT.replace("free of charge", "for a fee"): (None, None, []),
    }
    assert run_license_scan(spark, list(expected_by_text)) == list(
        expected_by_text.values()
    )


def test_each_known_text_matches_its_license_id(spark):
    license_ids, texts = zip(*iter_license_texts())
    assert [row[:2] for row in run_license_scan(spark, texts)] == [
        (license_id, "text") for license_id in license_ids
    ]


@pytest.mark.skipif(
    not SYSTEM_LICENSES.is_dir(), reason="This system has no folder of common licences."
)
def test_matches_long_licenses_by_digest(spark):
    files = {"Apache-2.0": "Apache-2.0", "GPL-3": "GPL-3.0", "MPL-2.0": "MPL-2.0"}
    findings = run_license_scan(
        spark,
        [textwrap.indent((SYSTEM_LICENSES / name).read_text(), "# ") for name in files],
    )
    assert [row[:2] for row in findings] == [
        (license_id, "text") for license_id in files.values()
    ]


def test_custom_catalogue_handles_edge_case_rows(spark):
    rows = [
        ("B", "Do as you please."),
        *[("A", "do as you please")] * 2,
        ("C", None),
        ("D", "..."),
        (None, "x"),
    ]
    catalogue = build_catalogue(
        with_clashing_columns(
            spark.createDataFrame(rows, "license_id string, text string")
        )
    )
    findings = run_license_scan(spark, ["DO AS YOU PLEASE!", "", "x", MIT], catalogue)
    assert findings == [("A", "text", ["A", "B"])] + [(None, None, [])] * 3


def test_handles_edge_case_rows_and_empty_input(spark):
    findings = values(
        scan_licenses(with_clashing_columns(create_corpus(spark, EDGE_CASE_ROWS))),
        "doc_id",
        "licenses",
        "digest",
    )
    assert [row[:2] for row in findings] == [
        (doc_id, []) for doc_id in (None, *range(9001, 9009))
    ]
    assert [doc_id for doc_id, _, digest in findings if digest is None] == [
        support.NULL_TEXT,
        support.EMPTY,
        support.BLANK,
    ]
    assert run_license_scan(spark, []) == []


def test_license_findings_query_detects_every_license_line(spark, sample_folder):
    documents_df = read_table(spark, sample_folder, "documents")
    expected = values(
        documents_df.filter("text RLIKE '(?i)licens|rights reserved'"), "doc_id"
    )
    assert (
        expected
        and values(queries.license_findings(spark, sample_folder).dropna(), "doc_id")
        == expected
    )
