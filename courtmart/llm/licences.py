"""Detect SPDX licence tags and licence notices in documents.

A single Aho-Corasick automaton matches all phrases in one pass over each text, ignoring case and
punctuation between words. The expression after an SPDX tag is then parsed and evaluated. The scan
requires no shuffle, and each document's findings are aggregated with Spark expressions.
"""

import re
import string
from collections.abc import Iterator, Mapping

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtmart.llm.corpus import DOCUMENTS
from courtmart.llm.licence_expressions import (
    LicenceTerms,
    evaluate,
    parse,
    get_licence_terms,
)
from courtmart.llm.tokens import map_texts
from courtmart.sources.inputs import read_input

SPDX_TAG = "spdx license identifier"
# Maps each notice phrase, normalised to lower-case words, to its licence label.
BASE_NOTICES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
NOTICES = {
    **BASE_NOTICES,
    "under the mit licence": "mit",
    "terms of the mit license": "mit",
    "permission is hereby granted free of charge": "mit",
    "apache license 2 0": "apache-2",
    "redistribution and use in source and binary forms": "bsd",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "gnu general public license": "gpl",
    "gnu general public license version 2": "gpl-2",
    "gnu general public license version 3": "gpl-3",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "gnu free documentation license": "gfdl",
    "cc by 3 0": "cc-by",
    "cc by 4 0": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "cc by nc sa": "cc-by-nc-sa",
    "cc by nc nd": "cc-by-nc-nd",
    "creative commons attribution": "cc-by",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution noderivatives": "cc-by-nd",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution non commercial": "cc-by-nc",
    "cc0 1 0": "cc0",
    "released into the public domain": "public-domain",
    "all rights reserved": "all-rights-reserved",
}
# Confidence that a document declares a licence, given a single finding of each kind.
CONFIDENCE = {"tag": 1.0, "notice": 0.8, "malformed tag": 0.3}

_WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_WORD_BYTES = (string.digits + string.ascii_letters).encode() + bytes(range(128, 256))
_NORMALISATION_TABLE = bytes(
    byte if byte in _WORD_BYTES else ord(" ") for byte in range(256)
).lower()
_TAG_SEPARATOR_PATTERN = re.compile(r"[ \t]*:?")
_SCHEMA = """
    n_words long,
    findings array<struct<
        kind string, phrase string, word long, start long, stop long, labels array<string>,
        terms int, nested boolean
    >>
"""


def scan_licences(docs: DataFrame, notices: Mapping[str, str] = NOTICES) -> DataFrame:
    """Scan each row's full text and return ``doc_id``, ``n_words``, ``findings`` and a summary.

    Words are delimited by ASCII punctuation, spaces and control characters. Each finding has a
    ``kind``, ``phrase``, first ``word`` index, ``start`` and ``stop`` character offsets, ``labels``
    and ``LicenceTerms``. Positions are zero-based. A finding contained in a longer match is marked
    ``nested`` and excluded from the summary columns: the sorted ``labels``, the strictest ``terms``
    and ``score``, the confidence from 0 to 1 that the document declares a licence.

    Texts without findings, including null and empty texts, have no labels, null terms and score 0.
    Duplicate rows and null ids are scanned normally. Extra columns are ignored, and empty input
    returns an empty result.
    """
    automaton = ahocorasick.Automaton()
    for phrase in (SPDX_TAG, *notices):
        pattern = _join_and_pad_words(
            phrase.encode().translate(_NORMALISATION_TABLE).split()
        )
        automaton.add_word(pattern, (phrase, len(pattern)))
    automaton.make_automaton()

    def scan_batch(texts: pa.Array) -> tuple[list, list]:
        word_counts, findings = [], []
        for text in texts.fill_null("").cast(pa.large_binary()).to_pylist():
            words = text.translate(_NORMALISATION_TABLE).split()
            matches = list(_find_phrases(automaton, _join_and_pad_words(words)))
            word_counts.append(len(words))
            findings.append(
                list(_build_findings(text.decode(), matches, notices))
                if matches
                else []
            )
        return word_counts, findings

    top_level = F.filter("findings", lambda finding: ~finding.nested)
    confidence = F.create_map(
        *(F.lit(part) for entry in CONFIDENCE.items() for part in entry)
    )
    no_licence_prob = F.aggregate(
        top_level, F.lit(1.0), lambda acc, x: acc * (1 - confidence[x.kind])
    )
    strictest_terms = F.get(
        F.lit([terms.name.lower() for terms in LicenceTerms]),
        F.array_max(top_level.terms),
    )
    texts = docs.select("doc_id", F.make_valid_utf8("text").alias("text"))
    return map_texts(texts, scan_batch, _SCHEMA).withColumns(
        {
            "labels": _distinct_labels(top_level),
            "terms": strictest_terms,
            "score": 1 - no_licence_prob,
        }
    )


def licence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licences, with separate columns for ``BASE_NOTICES`` matches."""
    base_findings = F.filter(
        "findings", lambda finding: finding.phrase.isin(*BASE_NOTICES)
    )
    return scan_licences(read_input(spark, data_dir, DOCUMENTS)).select(
        "doc_id",
        "n_words",
        F.size(base_findings).cast("long").alias("n_base"),
        F.array_min(base_findings.word).alias("first_word"),
        F.array_max(base_findings.word).alias("last_word"),
        F.array_join(_distinct_labels(base_findings), ",").alias("base_labels"),
        F.array_join(
            F.sort_array(F.array_union("labels", _distinct_labels(base_findings))), ","
        ).alias("labels"),
        "score",
        "terms",
    )


def _distinct_labels(findings: Column) -> Column:
    return F.sort_array(F.array_distinct(F.flatten(findings.labels)))


def _join_and_pad_words(words: list[bytes]) -> str:
    """Join and pad words with single spaces so that phrases only match on word boundaries."""
    return f" {b' '.join(words).decode('latin-1')} "


def _find_phrases(
    automaton: ahocorasick.Automaton, normalised_text: str
) -> Iterator[tuple[int, int, str]]:
    """Yield each match's first and last word index and phrase, by position, then longest first."""
    matches = [
        (end + 1 - length, end, phrase)
        for end, (phrase, length) in automaton.iter(normalised_text)
    ]
    word_index = prev_start = 0
    for start, end, phrase in sorted(matches, key=lambda match: (match[0], -match[1])):
        word_index = word_index + normalised_text.count(" ", prev_start, start)
        prev_start = start
        yield word_index, word_index + normalised_text.count(
            " ", start + 1, end
        ), phrase


def _build_findings(
    text: str, matches: list[tuple[int, int, str]], notices: Mapping[str, str]
) -> Iterator[tuple]:
    word_spans = [word.span() for word in _WORD_PATTERN.finditer(text)]
    max_stop = -1
    for first_word, last_word, phrase in matches:
        start = word_spans[first_word][0]
        stop = word_spans[last_word][1]
        if phrase != SPDX_TAG:
            kind = "notice"
            terms = get_licence_terms(notices[phrase])
            labels = [notices[phrase]]
        elif expression := parse(text, _TAG_SEPARATOR_PATTERN.match(text, stop).end()):
            kind, stop, (terms, labels) = (
                "tag",
                expression.end,
                evaluate(expression.postfix),
            )
        else:
            kind = "malformed tag"
            terms = LicenceTerms.UNKNOWN
            labels = []
        yield kind, phrase, first_word, start, stop, labels, int(
            terms
        ), stop <= max_stop
        max_stop = max(max_stop, stop)
