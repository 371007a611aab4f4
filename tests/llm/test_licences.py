"""Test licence phrase matching against a naive search, and SPDX expressions against known results."""

import random
import re

import pytest

from courtmart.llm.licence_expressions import LicenceTerms, evaluate, parse
from courtmart.llm.licences import BASE_NOTICES, licence_report, scan_licences
from tests.llm.support import EDGE_CASE_ROWS, LONG_TEXT, documents
from tests.support import collect_sorted_rows


@pytest.mark.parametrize(
    ("text", "terms", "labels"),
    [
        ("MIT", LicenceTerms.PERMISSIVE, "mit"),
        (
            "MIT OR GPL-3.0-only AND CC-BY-NC-4.0",
            LicenceTerms.PERMISSIVE,
            "cc-by-nc gpl-3 mit",
        ),
        (
            "(MIT or GPL-3.0+) and CC-BY-NC-4.0",
            LicenceTerms.RESTRICTED,
            "cc-by-nc gpl-3 mit",
        ),
        (
            "CC0-1.0 AND GPL-2.0 WITH Classpath-exception-2.0",
            LicenceTerms.WEAK_COPYLEFT,
            "cc0 gpl-2",
        ),
        (
            "GPL-2.0 WITH Other-exception OR LicenseRef-x",
            LicenceTerms.COPYLEFT,
            "gpl-2 licenseref-x",
        ),
        ("Apache-2.0. Or so they say */", LicenceTerms.PERMISSIVE, "apache-2"),
        ("LGPL-2.1\nOR MIT", LicenceTerms.WEAK_COPYLEFT, "lgpl-2.1"),
        pytest.param(
            f"{'(' * 9999}ISC{')' * 9999}", LicenceTerms.PERMISSIVE, "isc", id="deep"
        ),
    ],
)
def test_evaluates_expressions(text, terms, labels):
    assert evaluate(parse(text).postfix) == (terms, labels.split())


@pytest.mark.parametrize(
    "text",
    [
        "",
        "()",
        "(MIT",
        "MIT OR",
        "AND MIT",
        "(a) WITH b",
        "a WITH (b)",
        "a WITH b WITH c",
    ],
)
def test_rejects_malformed_expressions(text):
    assert parse(text) is None


def test_findings_have_correct_offsets_and_labels_use_longest_match(spark):
    text = "Zoë: CC BY-NC-SA.\n// SPDX-License-Identifier: (MIT OR 0BSD) x SPDX-License-Identifier:"
    row = scan_licences(documents(spark, [(1, text)])).first()
    assert [
        (text[finding.start : finding.stop], finding.kind, finding.nested)
        for finding in row.findings
    ] == [
        ("CC BY-NC-SA", "notice", False),
        ("CC BY-NC", "notice", True),
        ("SPDX-License-Identifier: (MIT OR 0BSD)", "tag", False),
        ("SPDX-License-Identifier", "malformed tag", False),
    ]
    assert (row.labels, row.terms, row.score) == (
        ["0bsd", "cc-by-nc-sa", "mit"],
        "unknown",
        1,
    )


def test_base_notices_match_naive_search(spark, tmp_path):
    rng = random.Random(2)
    fragments = [
        *BASE_NOTICES,
        "CC_BY",
        "NC",
        "Apache License,\nVersion 2.0",
        "écc by nc",
        "sa",
        "K",
    ]
    separators = [" ", "-", "\t", "", "\xa0", "\0"]
    texts = [
        "".join(rng.choice(fragments) + rng.choice(separators) for _ in range(n % 9))
        for n in range(200)
    ]
    documents(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    report = licence_report(spark, tmp_path).orderBy("doc_id").collect()
    for text, row in zip(texts, report, strict=True):
        words = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower().decode()
        )
        matches = {
            start: label
            for phrase, label in BASE_NOTICES.items()
            for start in range(len(words))
            if words[start : start + phrase.count(" ") + 1] == phrase.split()
        }
        offset_bounds = min(matches, default=None), max(matches, default=None)
        assert row[1:6] == (
            len(words),
            len(matches),
            *offset_bounds,
            ",".join(sorted(set(matches.values()))),
        )
        assert (
            set(matches.values()) <= set(row.labels.split(",")) and 0 <= row.score <= 1
        )


def test_edge_case_rows(spark):
    rows = [*EDGE_CASE_ROWS, (9, f"{LONG_TEXT} all rights reserved")]
    scanned = scan_licences(documents(spark, rows))
    unmatched = scanned.filter("size(labels) = 0 AND terms IS NULL AND score = 0")
    assert unmatched.count() == len(EDGE_CASE_ROWS)
    assert collect_sorted_rows(scanned.filter("doc_id < 4"), "n_words") == [(0,)] * 3
    assert collect_sorted_rows(
        scanned.filter("terms = 'reserved'"), "findings.word"
    ) == [([200_000],)]


def test_empty_input(spark):
    assert scan_licences(documents(spark, [])).isEmpty()
