"""Licences that documents name: notices in words, and identifier tags with licence expressions.

One Aho-Corasick automaton finds the notice phrases and the tags in a text's normalised words.
What follows a tag, such as ``(MIT OR Apache-2.0) AND GPL-2.0-only WITH Classpath-exception-2.0``,
is read by a shunting-yard parser that evaluates it at once. Its value says how far the licence
restricts reuse: both sides of ``and`` apply, ``or`` leaves the choice, ``with`` adds a permission.
"""

from __future__ import annotations

import re
from functools import cache

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.llm.decontaminate import normal_words

#: How far a licence family restricts reuse, from 0 (not at all) to 1 (no reuse). Identifiers belong to the longest name they start with.
FAMILIES = {
    "0bsd": 0.05,
    "agpl": 0.7,
    "apache": 0.2,
    "artistic": 0.3,
    "bsd": 0.2,
    "bsl": 0.1,
    "cc-by": 0.2,
    "cc-by-nc": 0.8,
    "cc-by-nc-nd": 0.9,
    "cc-by-nc-sa": 0.8,
    "cc-by-nd": 0.8,
    "cc-by-sa": 0.5,
    "cc0": 0.05,
    "epl": 0.4,
    "gpl": 0.6,
    "isc": 0.1,
    "lgpl": 0.5,
    "mit": 0.1,
    "mpl": 0.4,
    "public-domain": 0.05,
    "reserved": 1.0,
    "unlicense": 0.05,
    "zlib": 0.1,
}
#: For identifiers of no family: some licence that has to be read.
OTHER, OTHER_RESTRICTS = "other", 0.5

#: Phrases that every scan reports, with their labels.
BASE_PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
PHRASES = {
    "affero general public license": "agpl",
    "apache license": "apache",
    "cc by nc": "cc-by-nc",
    "cc by nc nd": "cc-by-nc-nd",
    "cc by nc sa": "cc-by-nc-sa",
    "cc by nd": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "cc0": "cc0",
    "creative commons attribution": "cc-by",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons zero": "cc0",
    "dedicated to the public domain": "public-domain",
    "eclipse public license": "epl",
    "lesser general public license": "lgpl",
    "mit license": "mit",
    "mozilla public license": "mpl",
    "permission is hereby granted free of charge": "mit",
    "redistribution and use in source and binary forms": "bsd",
}
#: Words before a licence expression.
TAGS = ("spdx license identifier", "license expression")

PRECEDENCE = {"OR": 1, "AND": 2, "WITH": 3}
#: Share of its restriction that a licence keeps when an exception is granted.
EXCEPTION = 0.8
_OPENING = re.compile(r"""["'\]]*[ \t]*[:=]?[ \t]*["']?""")
_TOKEN = re.compile(r"[ \t]*([()]|[A-Za-z0-9][A-Za-z0-9.+:-]*)")
_WORD = re.compile("[0-9A-Za-z\x80-\U0010ffff]+")


def family(identifier: str) -> str:
    """The family of a licence identifier such as ``Apache-2.0``, or ``other``."""
    name = identifier.lower()
    return max((f for f in FAMILIES if name == f or name.startswith(f"{f}-")), key=len, default=OTHER)


def evaluate(text: str, at: int = 0) -> tuple[float, set[str], int] | None:
    """Restriction, families and end of the licence expression that starts at ``at``; None if none does.

    The expression ends where the grammar does. An operator without a right side and an open
    parenthesis that is never closed are passed over.
    """
    values: list[tuple[float, set[str]]] = []
    operators: list[str] = []

    def apply() -> None:
        name = operators.pop()
        if name == "(":
            return
        (right, more), (left, names) = values.pop(), values.pop()
        if name == "WITH":
            values.append((left * EXCEPTION, names))
        else:
            values.append((max(left, right) if name == "AND" else min(left, right), names | more))

    wants_value, end = True, at
    while found := _TOKEN.match(text, at):
        token, at = found[1], found.end()
        name = token.upper()
        if name == "(" or name not in PRECEDENCE and name != ")":
            if not wants_value:
                break
            if name == "(":
                operators.append(name)
                continue
            label = family(token.rstrip(".:-"))
            values.append((FAMILIES.get(label, OTHER_RESTRICTS), {label}))
            wants_value = False
        elif wants_value or name == ")" and "(" not in operators:
            break
        elif name == ")":
            while operators[-1] != "(":
                apply()
            operators.pop()
        else:
            while operators and PRECEDENCE.get(operators[-1], 0) >= PRECEDENCE[name]:
                apply()
            operators.append(name)
            wants_value = True
            continue
        end = at
    if not values:
        return None
    while wants_value and operators:  # what still waits for its right side
        if operators.pop() != "(":
            break
    while operators:
        apply()
    return *values[0], end


@cache
def _automaton() -> ahocorasick.Automaton:
    owners: dict[str, list[tuple[str | None, bool]]] = {}
    for phrases, base in ((BASE_PHRASES, True), (PHRASES, False), (dict.fromkeys(TAGS), False)):
        for phrase, label in phrases.items():
            owners.setdefault(phrase, []).append((label, base))
    automaton = ahocorasick.Automaton()
    for phrase, found in owners.items():
        automaton.add_word(f" {phrase} ", (phrase.count(" ") + 1, found))
    automaton.make_automaton()
    return automaton


def scan(text: str | None) -> tuple[int, list[dict], float]:
    """Number of words of ``text``, the licences found in it, and how far they restrict reuse together."""
    words = [w for w in normal_words(text) if w]
    hits = list(_automaton().iter(f" {' '.join(words)} ")) if words else []
    if not hits:
        return len(words), [], 0.0
    last = np.searchsorted(np.cumsum([len(w) + 1 for w in words]), [end for end, _ in hits])
    spans = [m.span() for m in _WORD.finditer(text)]
    found, restricts = [], 0.0
    for to, (_, (length, labels)) in zip(last.tolist(), hits, strict=True):
        first = to - length + 1
        start, end = spans[first][0], spans[to][1]
        for label, base in labels:
            if label is not None:
                names, value = {label}, FAMILIES[label]
            elif parsed := evaluate(text, _OPENING.match(text, end).end()):
                value, names, end = parsed
            else:
                continue
            restricts = max(restricts, value)
            found += [{"label": x, "base": base, "word": first, "start": start, "end": end} for x in sorted(names)]
    return len(words), found, restricts


def find_licenses(docs: DataFrame, text: str = "text", out: str = "licenses") -> DataFrame:
    """``docs`` with a column ``out``: ``n_words, found, restricts``.

    ``found`` has a row for each place that names a licence: its ``label``, whether the phrase is a
    ``base`` one, the number of its first ``word`` (from 0), and its characters from ``start`` up to
    ``end``, with the whole expression after a tag. ``restricts`` goes from 0 (no licence, or free
    reuse) to 1 (no reuse); all licences of a text apply together.

    Every row comes back, repeated rows too. Null and empty texts have no words and no licences. An
    existing column ``out`` is replaced.
    """

    @F.pandas_udf("n_words long, found array<struct<label:string,base:boolean,word:long,start:long,end:long>>, restricts double")
    def scanned(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([scan(t) for t in texts], columns=["n_words", "found", "restricts"])

    return docs.withColumn(out, scanned(F.col(text)))
