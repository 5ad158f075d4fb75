"""License and rights statements found by ordered signature rules.

A text is reduced to lower-case words one space apart.  A rule's regular
expression runs only if its keyword occurs in the text.  Where detections
overlap, one inside another of equal or higher priority is suppressed, so
"gnu lesser general public license version 3" is one LGPL 3 notice and not also
a GPL one.  The plain phrases of :data:`PHRASES` are always reported at every
place they stand.
"""

import re
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from spendlens.llm.license_notices import NOTICES

# Phrases reported wherever their words stand in a row, and the label of each.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Rules of licenses with several versions, in order of priority: label, keyword, expression over the plain words.
# {v} stands for each of the family's versions; a family without versions has one rule.
FAMILIES = [
    ("spdx:{v}", "spdx", r"spdx license identifier {v}", "0bsd afl artistic blueoak bsl cddl cecill ecl epl eupl isc lppl miros ms mulanpsl ncsa odbl ofl osl pddl postgresql python qpl ruby sleepycat unlicense upl vim w3c wtfpl x11 zlib zpl mit apache bsd gpl lgpl agpl mpl cc0"),
    ("cc-by-nc-nd-{v}", "cc", r"cc by nc nd(?: {v})", "1 0|2 0|2 5|3 0|4 0"),
    ("cc-by-nc-sa-{v}", "cc", r"cc by nc sa(?: {v})", "1 0|2 0|2 5|3 0|4 0"),
    ("cc-by-nc-{v}", "cc", r"cc by nc(?: {v})", "1 0|2 0|2 5|3 0|4 0"),
    ("cc-by-nd-{v}", "cc", r"cc by nd(?: {v})", "1 0|2 0|2 5|3 0|4 0"),
    ("cc-by-sa-{v}", "cc", r"cc by sa(?: {v})", "1 0|2 0|2 5|3 0|4 0"),
    ("cc-by-{v}", "cc", r"cc by(?: {v})", "1 0|2 0|2 5|3 0|4 0"),
    ("cc-by-nc", "cc", r"cc by nc", ""),
    ("cc-by-sa", "cc", r"cc by sa", ""),
    ("cc-by-nc-nd-{v}", "creative", r"creative commons attribution non ?commercial no ?deriv(?:ative)?s?(?: works)?(?: {v})(?: international| unported| generic)?", "2 0|2 5|3 0|4 0"),
    ("cc-by-nc-sa-{v}", "creative", r"creative commons attribution non ?commercial share ?alike(?: {v})(?: international| unported| generic)?", "2 0|2 5|3 0|4 0"),
    ("cc-by-nc-{v}", "creative", r"creative commons attribution non ?commercial(?: {v})(?: international| unported| generic)?", "2 0|2 5|3 0|4 0"),
    ("cc-by-nd-{v}", "creative", r"creative commons attribution no ?deriv(?:ative)?s?(?: works)?(?: {v})(?: international| unported| generic)?", "2 0|2 5|3 0|4 0"),
    ("cc-by-sa-{v}", "creative", r"creative commons attribution share ?alike(?: {v})(?: international| unported| generic)?", "2 0|2 5|3 0|4 0"),
    ("cc-by-{v}", "creative", r"creative commons attribution(?: {v})(?: international| unported| generic)?", "2 0|2 5|3 0|4 0"),
    ("cc0-1.0", "cc0", r"cc0(?: 1 0)?(?: universal)?", ""),
    ("creative-commons", "creative", r"creative commons(?: attribution)?(?: public)?(?: licen[cs]e)?", ""),
    ("agpl-{v}-or-later", "affero", r"(?:gnu )?affero general public licen[cs]e (?:version |v)?{v}(?: 0)? (?:or (?:at your option )?any later version|or later)", "1|2|3"),
    ("agpl-{v}", "affero", r"(?:gnu )?affero general public licen[cs]e (?:version |v)?{v}(?: 0)?", "1|2|3"),
    ("agpl", "affero", r"(?:gnu )?affero general public licen[cs]e", ""),
    ("lgpl-{v}-or-later", "lesser", r"(?:gnu )?lesser general public licen[cs]e (?:version |v)?{v} (?:or (?:at your option )?any later version|or later)", "2 0|2 1|3 0|2|3"),
    ("lgpl-{v}", "lesser", r"(?:gnu )?lesser general public licen[cs]e (?:version |v)?{v}", "2 0|2 1|3 0|2|3"),
    ("lgpl-{v}", "library", r"(?:gnu )?library general public licen[cs]e (?:version |v)?{v}", "2 0|2"),
    ("lgpl", "lesser", r"(?:gnu )?lesser general public licen[cs]e", ""),
    ("gpl-{v}-or-later", "general", r"(?:gnu )?general public licen[cs]e (?:as published by the free software foundation )?(?:either )?(?:version |v)?{v}(?: 0)?(?: of the licen[cs]e)? (?:or (?:at your option )?any later version|or later)", "1|2|3"),
    ("gpl-{v}", "general", r"(?:gnu )?general public licen[cs]e (?:as published by the free software foundation )?(?:either )?(?:version |v)?{v}(?: 0)?", "1|2|3"),
    ("gpl-{v}", "gpl", r"(?:gnu )?gpl ?(?:version |v)?{v}", "1|2|3"),
    ("lgpl-{v}", "lgpl", r"(?:gnu )?lgpl ?(?:version |v)?{v}", "2 1|2|3"),
    ("agpl-{v}", "agpl", r"(?:gnu )?agpl ?(?:version |v)?{v}", "1|3"),
    ("gpl", "gnu", r"gnu general public licen[cs]e", ""),
    ("gfdl-{v}", "documentation", r"gnu free documentation licen[cs]e (?:version )?{v}", "1 1|1 2|1 3"),
    ("gfdl", "documentation", r"gnu free documentation licen[cs]e", ""),
    ("apache-{v}", "apache", r"apache (?:software )?licen[cs]e (?:version |v)?{v}", "1 0|1 1|2 0"),
    ("apache", "apache", r"apache (?:software )?licen[cs]e", ""),
    ("bsd-{v}-clause", "bsd", r"bsd {v} clause(?: licen[cs]e)?|{v} clause bsd(?: licen[cs]e)?", "0|1|2|3|4"),
    ("bsd-2-clause", "bsd", r"simplified bsd licen[cs]e|freebsd licen[cs]e", ""),
    ("bsd-3-clause", "bsd", r"(?:new|modified|revised) bsd licen[cs]e", ""),
    ("bsd", "bsd", r"bsd(?: style)? licen[cs]e", ""),
    ("bsd-text", "redistribution", r"redistribution and use in source and binary forms with or without modification are permitted", ""),
    ("mit", "mit", r"(?:the )?mit licen[cs]e|licen[cs]ed under (?:the )?mit", ""),
    ("mit-text", "permission", r"permission is hereby granted free of charge to any person obtaining a copy of this software", ""),
    ("isc-text", "permission", r"permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", ""),
    ("mpl-{v}", "mozilla", r"mozilla public licen[cs]e (?:version |v)?{v}", "1 0|1 1|2 0"),
    ("mpl", "mozilla", r"mozilla public licen[cs]e", ""),
    ("epl-{v}", "eclipse", r"eclipse public licen[cs]e (?:version |v)?{v}", "1 0|2 0"),
    ("epl", "eclipse", r"eclipse public licen[cs]e", ""),
    ("eupl-{v}", "european", r"european union public licen[cs]e (?:version |v)?{v}", "1 0|1 1|1 2"),
    ("cddl-{v}", "common", r"common development and distribution licen[cs]e (?:version |v)?{v}", "1 0|1 1"),
    ("cpl-{v}", "common", r"common public licen[cs]e (?:version |v)?{v}", "0 5|1 0"),
    ("artistic-{v}", "artistic", r"artistic licen[cs]e (?:version |v)?{v}", "1 0|2 0"),
    ("afl-{v}", "academic", r"academic free licen[cs]e (?:version |v)?{v}", "1 1|1 2|2 0|2 1|3 0"),
    ("osl-{v}", "open", r"open software licen[cs]e (?:version |v)?{v}", "1 0|1 1|2 0|2 1|3 0"),
    ("ofl-{v}", "font", r"sil open font licen[cs]e (?:version |v)?{v}", "1 0|1 1"),
    ("odbl-1.0", "database", r"open (?:data commons )?open database licen[cs]e|open database licen[cs]e", ""),
    ("odc-by-1.0", "commons", r"open data commons attribution licen[cs]e", ""),
    ("pddl-1.0", "dedication", r"public domain dedication and licen[cs]e", ""),
    ("python-2.0", "python", r"python software foundation licen[cs]e", ""),
    ("php-{v}", "php", r"php licen[cs]e (?:version |v)?{v}", "3 0|3 01"),
    ("zlib", "zlib", r"zlib(?: libpng)? licen[cs]e", ""),
    ("boost-1.0", "boost", r"boost software licen[cs]e(?: version 1 0)?", ""),
    ("unlicense", "unlicense", r"(?:the )?unlicense", ""),
    ("unlicense-text", "unencumbered", r"free and unencumbered software released into the public domain", ""),
    ("wtfpl", "want", r"do what the fuck you want to public licen[cs]e", ""),
    ("ms-pl", "microsoft", r"microsoft public licen[cs]e", ""),
    ("ms-rl", "microsoft", r"microsoft reciprocal licen[cs]e", ""),
    ("postgresql", "postgresql", r"postgresql licen[cs]e", ""),
    ("openssl", "openssl", r"openssl licen[cs]e", ""),
    ("busl-1.1", "business", r"business source licen[cs]e(?: 1 1)?", ""),
    ("sspl-1.0", "server", r"server side public licen[cs]e", ""),
    ("elastic-2.0", "elastic", r"elastic licen[cs]e(?: (?:version )?2 0)?", ""),
    ("public-domain", "domain", r"(?:released|placed|dedicated) (?:in|into|to) the public domain", ""),
    ("reserved", "reserved", r"all rights reserved", ""),
    ("reserved", "reservados", r"(?:todos los )?derechos reservados", ""),
    ("reserved", "réservés", r"tous droits réservés", ""),
    ("reserved", "vorbehalten", r"alle rechte vorbehalten", ""),
    ("proprietary", "confidential", r"proprietary and confidential|confidential and proprietary", ""),
    ("no-copying", "reproduced", r"(?:may not|no part of this [a-z]+ may) be reproduced", ""),
    ("copyright", "copyright", r"copyright (?:c )?(?:19|20)[0-9]{2}", ""),
]

_APART = bytes(c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else c + 32 if 65 <= c <= 90 else 32 for c in range(256))


@dataclass(frozen=True)
class Rule:
    """One signature; rules earlier in the list have higher priority."""

    label: str
    keyword: bytes
    pattern: re.Pattern


@lru_cache(maxsize=1)
def rules() -> tuple[Rule, ...]:
    """Every family's rule for every version, then the single notices, in order of priority."""
    out = []
    for label, keyword, pattern, versions in [*FAMILIES, *((*notice, "") for notice in NOTICES)]:
        for version in re.split(r"\|", versions) if "|" in versions else versions.split() or [""]:
            name = label.replace("{v}", version.replace(" ", "."))
            expression = rf" (?:{pattern.replace('{v}', version)})(?= )".encode()
            out.append(Rule(name, keyword.encode(), re.compile(expression)))
    return tuple(out)


def plain(text: bytes | None) -> tuple[bytes, int]:
    """The words of ``text`` between single spaces, with one at either end, and their number."""
    words = (text or b"").translate(_APART).split()
    return b" " + b" ".join(words) + b" ", len(words)


def detections(words: bytes) -> list[tuple[int, int, str]]:
    """(start, end, label) of the rules' matches in ``words`` that no other match outranks."""
    found, held = [], {}
    for rank, rule in enumerate(rules()):
        if rule.keyword not in held:
            held[rule.keyword] = rule.keyword in words
        if held[rule.keyword]:
            found += [(match.start(), -match.end(), rank, rule.label) for match in rule.pattern.finditer(words)]
    kept, reach = [], []
    for start, end, rank, label in sorted(found):
        while reach and reach[-1][0] <= start:
            reach.pop()
        # Earlier matches that reach as far contain this one.
        if not any(-end <= last and above <= rank for last, above in reach):
            kept.append((start, -end, label))
            reach.append((-end, rank))
            reach.sort(reverse=True)
    return kept


def phrase_places(words: bytes) -> list[tuple[int, str]]:
    """Start and label of every place where a phrase of :data:`PHRASES` stands."""
    out = []
    for phrase, label in PHRASES.items():
        needle, at = f" {phrase} ".encode(), -1
        while (at := words.find(needle, at + 1)) >= 0:
            out.append((at, label))
    return sorted(out)


def scan(text: bytes | None) -> dict:
    """Labels and places of one whole text.

    ``score`` is the confidence that the text carries a rights statement: it
    grows with the words that the strongest detection matched.
    """
    words, n = plain(text)
    places = phrase_places(words)
    found = detections(words)
    spans = [(start, end) for start, end, _ in found]
    longest = max([words.count(b" ", start + 1, end) + 1 for start, end in spans], default=0)
    longest = max([longest, *(2 for _ in places)])
    base = {label for _, label in places}
    return {
        "n_words": n,
        "n_base": len(places),
        "first_word": words.count(b" ", 0, places[0][0]) if places else None,
        "last_word": words.count(b" ", 0, places[-1][0]) if places else None,
        "base_labels": ",".join(sorted(base)),
        "labels": ",".join(sorted(base | {label for *_, label in found})),
        "score": 1 - 0.5**longest if longest else 0.0,
    }


def license_scan(text: Column) -> Column:
    """Struct of :func:`scan` for a text column; NULL counts as empty."""
    kind = pa.struct([
        ("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()), ("last_word", pa.int64()),
        ("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64()),
    ])

    @F.arrow_udf("n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([scan(text) for text in texts.cast(pa.binary()).to_pylist()], kind)

    return of(text)
