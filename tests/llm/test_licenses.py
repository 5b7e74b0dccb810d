"""Tests for license template matching and scanning, using synthetic notices."""

from __future__ import annotations

import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import EDGE_CASE_TEXTS, make_documents_df
from tests.support import collect_sorted
from tillhouse.llm.licenses import Automaton, scan_licenses
from tillhouse.llm.words import ALPHANUMERIC, hash_words

# Templates over single-letter words, mapped to their equivalent regular expressions.
EQUIVALENT_REGEXES = {
    "a a": "aa",
    'a <<var;words="0-3">> b': "a.{0,3}b",
    "<<beginOptional>>a <<beginOptional>>b<<endOptional>><<endOptional>> c <<beginOptional>>a b<<endOptional>>": (
        "(ab?)?c(ab)?"
    ),
    '<<var;words="1-2">> c <<beginOptional>><<var;words="2-2">> a<<endOptional>> b': ".{1,2}c(..a)?b",
}


@pytest.mark.parametrize("template", EQUIVALENT_REGEXES)
@given(st.lists(st.text("abc", max_size=14), max_size=3))
@settings(deadline=None, database=None)
def test_automaton_finds_maximal_spans_of_equivalent_regex(template, texts):
    concatenated, matches, offset = "".join(texts), [], 0
    for text in texts:
        spans = (
            (start, end)
            for end in range(offset + len(text) + 1)
            for start in range(offset, end)
        )
        matches += [
            span
            for span in spans
            if re.fullmatch(EQUIVALENT_REGEXES[template], concatenated[slice(*span)])
        ]
        offset += len(text)
    maximal_spans = [
        (s, e)
        for s, e in matches
        if sum(start <= s and e <= end for start, end in matches) == 1
    ]
    words = hash_words(pa.array(map(" ".join, texts), pa.string()), ALPHANUMERIC)
    assert list(zip(*Automaton.compile(template).find(words).tolist())) == maximal_spans


@pytest.mark.parametrize(
    "template",
    ["", "<<var>>", "a <<beginOptional>> b", "a <<endOptional>>", "a <<bold>>"],
)
def test_rejects_invalid_template(template):
    with pytest.raises(ValueError, match="template"):
        Automaton.compile(template)


def test_mandatory_wording_must_match_exactly(spark):
    grant = (
        "Permission is hereby granted, {} of charge, to any person obtaining a copy of {} "
        "to deal in the Work without restriction"
    )
    expected = {
        grant.format("FREE", "this font and its files,"): ["mit"],
        grant.format("devoid", "this font"): [],
        grant.format("free", "word " * 13): [],
        "# Apache\n# License 2.0": ["apache", "apache-2.0"],
        "under the GNU General Public License as published by the Free Software Foundation; either version 2": (
            ["gpl", "gpl-2.0"]
        ),
        "cc-by-nc-sa": ["cc-by", "cc-by-nc", "cc-by-sa"],
        "submit license, the mit licensed": [],
        "ends with MIT": [],
        "License begins this": [],
    }
    scanned_df = scan_licenses(
        make_documents_df(spark, enumerate(expected), tasks=1).sortWithinPartitions(
            "doc_id"
        )
    )
    assert collect_sorted(scanned_df, "doc_id", "labels") == list(
        enumerate(expected.values())
    )


def test_reports_matches_and_word_coverage_for_every_row(spark):
    long_text = f"{EDGE_CASE_TEXTS[2**63 - 1]} MIT License"
    rows = [
        (1, None),
        (1, None),
        (None, "see Apache License 2.0 or CC BY"),
        (2, long_text),
    ]
    assert collect_sorted(
        scan_licenses(make_documents_df(spark, rows)),
        "doc_id",
        "n_words",
        "matches.start",
        "coverage",
    ) == [
        (None, 8, [1, 1, 6], 0.75),
        *[(1, 0, [], 0.0)] * 2,
        (2, 60_002, [60_000], 2 / 60_002),
    ]
