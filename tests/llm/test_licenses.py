"""Tests for detecting license notices embedded in synthetic texts."""

import textwrap

import pytest

from tests.llm.corpus import make_documents_df, generate_prose, count_by_columns
from tests.support import collect_by_key, collect_rows, read_table_rows
from wardlens.llm.license_templates import TEMPLATES, LicenseTemplate
from wardlens.llm.licenses import NoticeMatcher, find_notices, scan_licenses
from wardlens.llm.queries import document_licenses

LICENSE_TEXTS = {template.license: template.wording for template in reversed(TEMPLATES)}


def detect_licenses(text: str) -> list[tuple[str, list[str]]]:
    return [(match[2], match[-1]) for match in NoticeMatcher(TEMPLATES).find(text)]


def test_detects_every_template_regardless_of_formatting(spark):
    def format_as_comment(text: str) -> str:
        return textwrap.indent(textwrap.fill(text.upper(), 40), "    // ")

    cases = [
        (t.license, formatter(t.wording))
        for t in TEMPLATES
        for formatter in (str, format_as_comment)
    ]
    texts = (
        f"{generate_prose(n, n)}\n{text}\n{generate_prose(n % 70, 0)}"
        for n, (_, text) in enumerate(cases)
    )
    rows = list(enumerate(texts))
    notices = collect_by_key(find_notices(make_documents_df(spark, rows)), "doc_id")
    assert {n: (row["license"], row["differences"]) for n, row in notices.items()} == {
        n: (name, []) for n, (name, _) in enumerate(cases)
    }
    for n, row in notices.items():
        assert rows[n][1][row["start"] : row["end"]] == cases[n][1].strip("/. ")


def test_matching_template_ranks_highest():
    words = (
        f"{generate_prose(40, 0)} {LICENSE_TEXTS['ISC']}".lower()
        .replace(",", "")
        .split()
    )
    (best_score, template_index), (second_score, _), *_ = NoticeMatcher(TEMPLATES).rank(
        words
    )
    assert (
        TEMPLATES[template_index].license == "ISC" and best_score > 1.5 * second_score
    )


def test_modified_license_text_is_reported_or_rejected():
    assert detect_licenses(LICENSE_TEXTS["MIT"].replace("sell", "rent")) == [
        ("MIT", ["sell -> rent"])
    ]
    assert detect_licenses(LICENSE_TEXTS["MIT"].replace("is hereby", "is not")) == []
    assert (
        detect_licenses(LICENSE_TEXTS["GPL-3.0"].replace("version 3", "version 9"))
        == []
    )
    assert (
        detect_licenses(
            "Her driving license ran out, and all rights were reserved for him."
        )
        == []
    )


def test_detects_every_notice_in_long_text():
    names = [
        "BSD-3-Clause",
        "MIT",
        "All-Rights-Reserved",
        "BSD-2-Clause",
        "LGPL-2.1",
    ] * 20
    text = "\n".join(
        f"{generate_prose(n % 13, n)} {LICENSE_TEXTS[name]}"
        for n, name in enumerate(names)
    )
    assert detect_licenses(text) == [(name, []) for name in names]


def test_handles_edge_case_rows(spark):
    dual_license = "Under the MIT License or the ISC License."
    rows = [
        (1, dual_license),
        (1, dual_license),
        (None, dual_license),
        (3, None),
        (4, ""),
        (1, "same id"),
    ]
    rows.append((2, f"{dual_license} {generate_prose(200_000, 0)} All rights reserved"))
    assert count_by_columns(
        scan_licenses(make_documents_df(spark, rows)), "doc_id", "license", "n_notices"
    ) == {
        (1, "MIT", 2): 2,
        (None, "MIT", 2): 1,
        (2, "All-Rights-Reserved", 3): 1,
        **{(doc_id, None, 0): 1 for doc_id in (1, 3, 4)},
    }
    assert collect_rows(scan_licenses(make_documents_df(spark, []))) == []


def test_rejects_template_without_cue_word(spark):
    with pytest.raises(ValueError, match="cue word"):
        find_notices(
            make_documents_df(spark, []),
            [LicenseTemplate("Own", "permissive", "Do as you please")],
        )


def test_query_returns_declared_licenses(spark, medium_data):
    license_phrases = {
        "All-Rights-Reserved": "All rights reserved",
        "Apache-2.0": "Apache License, Version 2.0",
        "CC-BY-NC-4.0": "CC BY-NC 4.0",
        "GPL-3.0": "GNU General Public License, version 3",
        "MIT": "the MIT License",
    }
    rows_by_doc_id = collect_by_key(document_licenses(spark, medium_data), "doc_id")
    assert {doc_id: row["licenses"] for doc_id, row in rows_by_doc_id.items()} == {
        row["doc_id"]: [
            name for name, phrase in license_phrases.items() if phrase in row["text"]
        ]
        for row in read_table_rows(medium_data, "documents")
    }
