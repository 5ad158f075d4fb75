"""License rules against texts made from their own expressions and a plain search; all texts are made up."""

import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from spendlens.llm.license_notices import NOTICES
from spendlens.llm.license_scan import PHRASES, detections, license_scan, plain, rules, scan


def test_keywords_never_hide_a_match():
    for rule in rules():
        expression = re.compile(rule.pattern.pattern.removesuffix(b"(?= )"))

        @settings(max_examples=5, derandomize=True, database=None, deadline=None)
        @given(st.from_regex(expression, fullmatch=True))
        def holds(match):
            assert rule.keyword in match, rule

        holds()


def test_every_notice_is_another_statement():
    assert len({pattern for *_, pattern in NOTICES}) == len(NOTICES)
    notices = {
        "Neither the name of Example Corp. nor the names of its contributors may be used to endorse or promote products derived from this software": "bsd-3-clause",
        "The origin of this software must not be misrepresented;": "zlib",
        "Released under the Licence Ouverte": "etalab",
        "Tutti i diritti riservati": "reserved",
        "Все права защищены.": "reserved",
        "本站版权所有。": "reserved",
        "Photo: reprinted with kind permission": "with-permission",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License": "gpl",
        "an end to government licences": "",
    }
    assert {text: scan(text.encode())["labels"] for text in notices} == notices


def test_detections_match_a_plain_search():
    rng = random.Random(8)
    pieces = ["gnu", "lesser", "general public license", "version 3", "or later", "cc by", "nc", "sa 4 0", "creative commons attribution", "all rights reserved", "mit license", "x", "the"]
    for _ in range(300):
        words, _ = plain(" ".join(rng.choices(pieces, k=12)).encode())
        found = [(m.start(), m.end(), rank, rule.label) for rank, rule in enumerate(rules()) for m in rule.pattern.finditer(words)]
        # Of two matches of one place, the rule of higher priority stays.
        inside = lambda a, b: b[0] <= a[0] and a[1] <= b[1] and b[2] < a[2]
        expected = {(a[0], a[1], a[3]) for a in found if not any(inside(a, b) for b in found)}
        assert set(detections(words)) == expected


def test_column_counts_every_phrase_of_whole_texts(spark):
    rng = random.Random(2)
    texts = [" ".join(rng.choices(["CC", "by", "all", "Rights-reserved", "general", "public", "license", "é"], k=n)) for n in (0, 1, 5, 40, 200, 50_000)]
    table = spark.createDataFrame([(i, t, 0) for i, t in enumerate([*texts, None, texts[3]])], "doc_id long, text string, n_words long")
    for row in table.select("text", license_scan(table.text).alias("found")).collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (row.text or "").lower())
        places = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
        starts = [i for i, _ in places]
        assert (row.found.n_words, row.found.n_base) == (len(words), len(places))
        assert (row.found.first_word, row.found.last_word) == (min(starts, default=None), max(starts, default=None))
        assert row.found.base_labels == ",".join(sorted({label for _, label in places}))
    assert table.limit(0).select(license_scan(table.text)).count() == 0
