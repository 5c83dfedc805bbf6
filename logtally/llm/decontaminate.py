"""Finding benchmark questions and answers inside training documents.

Every run of ``window`` consecutive words of a benchmark item becomes one pattern of an
Aho-Corasick automaton, which then finds all of them in a single pass over a document's
normalised words. Hits are reported as word ranges and as character spans of the original text.
"""

from __future__ import annotations

import re
from itertools import chain

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.llm.storage import saved, unused_name

#: A-Z become lower case; all ASCII but letters and digits separates words.
_NORMAL = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
_ORIGINAL_WORD = re.compile("[0-9A-Za-z\x80-\U0010ffff]+")
_FOUND = (
    "n_words long, ranges array<struct<first:int,last:int>>, "
    "spans array<struct<start:int,end:int>>, items array<string>"
)
_automata: dict = {}


def normal_words(text: str | None) -> list[str]:
    """Lower-cased words of ``text``; each character stands for one UTF-8 byte."""
    data = (text or "").encode("utf-8", "surrogatepass")
    return data.translate(_NORMAL).decode("latin-1").split(" ") if data else []


def build_automaton(items: list[tuple[str, str]], window: int) -> ahocorasick.Automaton | None:
    """Automaton over the word windows of ``(item id, text)`` pairs; None if they have no words."""
    owners: dict[tuple[str, int], set] = {}
    for item, text in items:
        words = [w for w in normal_words(text) if w]
        for at in range(max(1, len(words) - window + 1) if words else 0):
            part = words[at : at + window]
            owners.setdefault((f" {' '.join(part)} ", len(part)), set()).add(item)
    if not owners:
        return None
    automaton = ahocorasick.Automaton()
    for (pattern, length), names in owners.items():
        automaton.add_word(pattern, (length, tuple(x for x in names if x is not None)))
    automaton.make_automaton()
    return automaton


def scan(text: str | None, automaton: ahocorasick.Automaton | None) -> dict:
    """Number of words of ``text``, merged ranges of hit words, their character spans, and the items hit."""
    words = [w for w in normal_words(text) if w]
    found = {"n_words": len(words), "ranges": [], "spans": [], "items": []}
    hits = list(automaton.iter(f" {' '.join(words)} ")) if automaton and words else []
    if not hits:
        return found
    ends = np.cumsum([len(w) + 1 for w in words])
    last = np.searchsorted(ends, [end for end, _ in hits])
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, last - [length for _, (length, _) in hits] + 1, 1)
    np.add.at(change, last + 1, -1)
    edges = np.flatnonzero(np.diff(np.r_[0, np.cumsum(change[:-1]) > 0, 0])).reshape(-1, 2)
    at = [m.span() for m in _ORIGINAL_WORD.finditer(text)]
    found["ranges"] = [{"first": int(a), "last": int(b) - 1} for a, b in edges]
    found["spans"] = [{"start": at[a][0], "end": at[b - 1][1]} for a, b in edges]
    found["items"] = sorted(set(chain.from_iterable(names for _, (_, names) in hits)))
    return found


def find_benchmark_text(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = 10,
    automaton_bytes: int = 32_000_000,
) -> DataFrame:
    """``docs`` with a column ``contamination``: ``n_words, n_hit, spans, items``.

    A document word is hit when it lies inside any occurrence of ``window`` consecutive item
    words; an item with fewer words is one window as a whole. ``spans`` are character offsets
    of the merged hits in the original text, end exclusive; ``items`` the distinct item ids
    (as strings) found. Null and empty texts have no words; an item without an id marks words
    but is not listed. An empty benchmark hits nothing. Every row comes back, repeated rows too; an
    existing column ``contamination`` is replaced.

    The benchmark is sent to the executors in portions of about ``automaton_bytes`` of text;
    beyond the first, each portion takes another pass over documents kept in the shared folder.
    """
    items = benchmark.select(F.col(item_id).cast("string").alias("item"), F.col(item_text).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    portions = 1 + size // automaton_bytes
    found = []
    for k in range(portions):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(portions)) == k).collect()
        shared = docs.sparkSession.sparkContext.broadcast([tuple(r) for r in rows])
        found.append(unused_name(f"contamination_{k}", docs))
        docs = docs.withColumn(found[-1], _scanner(shared, window)(F.col(text)))
        docs = saved(docs) if k + 1 < portions else docs
    ranges = F.flatten(F.array(*(F.col(c)["ranges"] for c in found)))
    hit = F.array_distinct(F.flatten(F.transform(ranges, lambda r: F.sequence(r["first"], r["last"]))))
    result = F.struct(
        F.col(found[0])["n_words"].alias("n_words"),
        F.size(hit).cast("long").alias("n_hit"),
        F.flatten(F.array(*(F.col(c)["spans"] for c in found))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.array(*(F.col(c)["items"] for c in found))))).alias("items"),
    )
    return docs.withColumn("contamination", result).drop(*found)


def _scanner(shared, window: int):
    @F.pandas_udf(_FOUND)
    def scanner(texts: pd.Series) -> pd.DataFrame:
        key = (shared.id if hasattr(shared, "id") else id(shared), window)
        if key not in _automata:
            _automata.clear()
            _automata[key] = build_automaton(shared.value, window)
        return pd.DataFrame([scan(t, _automata[key]) for t in texts], columns=["n_words", "ranges", "spans", "items"])

    return scanner
