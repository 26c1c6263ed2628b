"""Licences are recognised in any layout and spelling, but only word for word. The copyright holders are made up."""

import hashlib
import textwrap
from pathlib import Path

import pytest

from skyledger.llm.licence_catalogue import known_digests, known_licences
from skyledger.llm.licences import licence_digests, scan_licences
from skyledger.operators.counting import create_small_dataframe
from tests.llm.corpus import (
    documents,
    create_documents_with_ids,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support.results import collect_rows, collect_values

# Debian-based systems install the published texts of long licences here.
SYSTEM_LICENCES_DIR = Path("/usr/share/common-licenses")


@pytest.fixture(scope="module")
def full_texts(spark):
    return {
        licence: text
        for licence, _, text in collect_rows(known_licences(spark))
        if text.startswith("\n")
    }


def run_licence_scan(spark, *texts, catalogue=None):
    digests = licence_digests(catalogue) if catalogue else known_digests(spark)
    return scan_licences(documents(spark, *texts), digests).orderBy("doc_id")


def test_canonical_form_keeps_only_normalised_licence_terms(spark):
    text = " * Copyright (C) 2020 Ada Example\r\n * All rights reserved.\n"
    text += "1. This LICENCE & the above\ncopyright notice, v2.0!"
    canonical = b"this license and the above copyright notice v2 0"
    assert collect_values(run_licence_scan(spark, text), "canonical_sha256") == [
        hashlib.sha256(canonical).hexdigest()
    ]


def test_full_texts_match_despite_formatting_and_spelling_variants(spark, full_texts):
    def reformat(text):
        variant = (
            text.replace("icense", "icence")
            .replace("copyright holder ", "copyright owner ")
            .replace('"', "“")
        )
        lines = [
            part
            for line in variant.splitlines()
            for part in textwrap.wrap(line, 37, break_long_words=False)
        ]
        return "# © 2019-2024 Example Ltd.\n" + "".join(
            f"# {line.upper()}\r\n" for line in lines
        )

    assert collect_values(
        run_licence_scan(spark, *map(reformat, full_texts.values())),
        "whole_text_licence",
    ) == list(full_texts)


@pytest.mark.skipif(
    not SYSTEM_LICENCES_DIR.is_dir(), reason="needs the published licence texts"
)
def test_long_licence_digests_match_published_texts(spark):
    filenames = [
        "Apache-2.0",
        "CC0-1.0",
        "GFDL-1.3",
        "GPL-2",
        "GPL-3",
        "LGPL-2.1",
        "LGPL-3",
        "MPL-2.0",
    ]
    texts = [(SYSTEM_LICENCES_DIR / name).read_text() for name in filenames]
    terms, end_marker, _ = texts[0].partition("END OF TERMS AND CONDITIONS")
    apache_variants = [
        terms,
        terms + end_marker,
        texts[0].replace("[yyyy] [name of copyright owner]", "2021 Example Ltd."),
    ]
    expected = [name if "." in name else f"{name}.0" for name in filenames] + [
        "Apache-2.0"
    ] * len(apache_variants)
    assert (
        collect_values(
            run_licence_scan(spark, *texts, *apache_variants), "whole_text_licence"
        )
        == expected
    )


def test_matches_licences_with_named_holders_or_undated_copyright(spark, full_texts):
    with_holders = full_texts["BSD-3-Clause"].replace(
        "the copyright holder nor", "Example, Inc. nor"
    )
    with_holders = with_holders.replace(
        "THE COPYRIGHT HOLDERS AND", "THE REGENTS AND"
    ).replace("THE COPYRIGHT HOLDER OR", "ADA OR")
    wrapped = f"Copyright (c) 2009 Example, Inc. All\nrights reserved.{with_holders}"
    undated = f"Copyright Example Foundation and other contributors{full_texts['MIT']}"
    assert collect_values(run_licence_scan(spark, wrapped, undated), "licences") == [
        ["BSD-3-Clause"],
        ["MIT"],
    ]


def test_detects_multi_paragraph_header_in_source_file(spark, full_texts):
    def make_source_file(licence):
        return (
            "".join(f"// {line}\n" for line in full_texts[licence].splitlines())
            + "\nint main() { return 0; }\n"
        )

    actual = run_licence_scan(
        spark, make_source_file("Apache-2.0"), make_source_file("GPL-3.0")
    )
    assert collect_rows(actual, "whole_text_licence", "licences") == [
        (None, ["Apache-2.0"]),
        (None, ["GPL-3.0"]),
    ]


def test_modified_or_extended_licence_does_not_match(spark, full_texts):
    modified = full_texts["MIT"].replace("without restriction", "with restriction")
    assert collect_values(
        run_licence_scan(spark, modified, full_texts["MIT"] + "Do no evil."), "licences"
    ) == [[], []]


def test_notices_match_whole_lines_or_paragraphs_and_use_strictest_category(
    spark, full_texts
):
    notices = f"Released under the MIT Licence.\n{generate_text(1, 30)}\nLICENSED UNDER CC-BY-NC 4.0"
    header = f"{full_texts['MPL-2.0']}\n{generate_text(2, 30)}"
    mention = "It is not released under the MIT License."
    assert collect_rows(
        run_licence_scan(spark, notices, header, mention),
        "whole_text_licence",
        "licences",
        "category",
    ) == [
        (None, ["CC-BY-NC-4.0", "MIT"], "non_commercial"),
        (None, ["MPL-2.0"], "copyleft"),
        (None, [], None),
    ]


def test_custom_catalogue_allows_duplicate_and_blank_entries(spark):
    rows = [
        ("B", "odd", "Ask us first."),
        ("A", "odd", "ask US first"),
        ("C", None, "..."),
        ("D", "odd", None),
    ]
    catalogue = create_small_dataframe(
        spark, rows, "licence string, category string, text string"
    )
    assert collect_values(
        run_licence_scan(spark, "Ask us, first!", "", catalogue=catalogue),
        "whole_text_licence",
    ) == ["A", None]


def test_returns_one_result_per_row_for_edge_case_and_empty_inputs(spark):
    rows = [
        *make_edge_case_rows(),
        (9, f"{generate_text(9, 60_000)}\nAll rights reserved."),
    ]
    actual = scan_licences(
        with_conflicting_columns(create_documents_with_ids(spark, rows)),
        known_digests(spark),
    )
    expected = [(row[0], "proprietary" if row[0] == 9 else None) for row in rows]
    assert sorted(collect_rows(actual, "doc_id", "category"), key=str) == sorted(
        expected, key=str
    )
    assert run_licence_scan(spark).isEmpty()
