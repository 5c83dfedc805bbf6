"""Credentials in documents, told apart by how many owners share them.

A key that occurs with many owners is an example that people copy; one that only a single
owner has, and that looks random, may well be live. Counting owners needs the whole corpus:
candidate values are hashed, counted per owner first and then over owners.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtally.llm.storage import saved, unused_name

#: Kinds in the order in which spans with the same start are listed: pattern, group that holds
#: the value, its least length, and words of which (in any case) a text must hold one.
PATTERNS = {
    "assign": (
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I
        ),
        2,
        12,
        ("passw", "secret", "token", "key"),
    ),
    "access": (re.compile("AKIA[A-Z0-9]+"), 0, 18, ("akia",)),
    "hex": (re.compile("[0-9a-f]{16,}"), 0, 16, ()),
    "web_token": (re.compile(r"eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}", re.A), 0, 30, ("eyj",)),
    "key_block": (
        re.compile("-----BEGIN [A-Z ]*PRIVATE KEY-----[^-]+-----END [A-Z ]*PRIVATE KEY-----"),
        0,
        60,
        ("private key",),
    ),
}
BASE_KINDS = ("assign", "access", "hex")
_SPANS = "array<struct<start:int,kind_no:int,end:int,kind:string,value:string>>"


def find_candidates(text: str | None) -> list[tuple[int, int, int, str, str]]:
    """``(start, kind number, end, kind, value)`` of every candidate, in order; offsets in code points."""
    if not text:
        return []
    folded, found = text.lower(), []
    for number, (kind, (pattern, group, least, words)) in enumerate(PATTERNS.items()):
        if words and not any(w in folded for w in words):
            continue
        for m in pattern.finditer(text):
            if m.end(group) - m.start(group) >= least:
                found.append((m.start(), number, m.end(), kind, m.group(group)))
    return sorted(found)


def candidates(text: Column) -> Column:
    """:func:`find_candidates` of a text column."""
    names = ("start", "kind_no", "end", "kind", "value")

    def find(texts: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(names, x, strict=True)) for x in find_candidates(t)] for t in texts])

    return F.pandas_udf(find, _SPANS)(text)


def _looks_random(value: Column) -> Column:
    """At least eight different characters, and no word that marks a placeholder."""
    different = F.size(F.array_distinct(F.split(value, "")))
    return (different >= 8) & ~F.lower(value).rlike("example|changeme|placeholder|your")


def find_credentials(
    docs: DataFrame, id: str = "doc_id", text: str = "text", owner: str = "source", copied_by: int = 3
) -> DataFrame:
    """One row per row of ``docs``: its id and ``found``, an array of candidates in text order.

    Each candidate has ``start, end`` (code points, end exclusive), ``kind``, ``repositories``
    (distinct documents with the value), ``owners`` (distinct owners) and ``live``: whether
    fewer than ``copied_by`` owners share the value and it looks random. A document is the
    repository; documents without an owner count as one owner. Values themselves are replaced
    by hashes before anything is shuffled. Null and empty texts have no candidates; repeated
    rows are returned as often as given but count once.
    """
    scanned = docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(id).alias("id"),
        F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("owner"),
        candidates(F.col(text)).alias("span"),
    )
    hashed = F.transform(
        "span",
        lambda s: F.struct(
            s["start"],
            s["kind_no"],
            s["end"],
            s["kind"],
            F.unhex(F.sha2(s["value"], 256)).alias("value"),
            _looks_random(s["value"]).alias("random"),
        ),
    )
    scanned = saved(scanned.withColumn("span", hashed))
    spans = scanned.select("row", "id", "owner", F.explode("span").alias("span")).withColumn("value", F.col("span.value"))
    copies = spans.select("value", "owner", F.xxhash64("id").alias("repository")).distinct()
    copies = copies.groupBy("value", "owner").agg(F.count("*").alias("n"))
    copies = copies.groupBy("value").agg(F.sum("n").alias("repositories"), F.count("*").alias("owners"))
    judged = spans.join(copies, "value").select(
        "row",
        F.struct(
            "span.start",
            "span.kind_no",
            "span.end",
            "span.kind",
            "repositories",
            "owners",
            ((F.col("owners") < copied_by) & F.col("span.random")).alias("live"),
        ).alias("found"),
    )
    judged = judged.groupBy("row").agg(F.array_sort(F.collect_list("found")).alias("found"))
    empty = F.array().cast(judged.schema["found"].dataType)
    return scanned.join(judged, "row", "left").select(F.col("id").alias(id), F.coalesce("found", empty).alias("found"))


def mask_spans(text: str | None, starts: list[int] | None, ends: list[int] | None) -> str | None:
    """``text`` with every span replaced by ``[credential]``; overlapping spans by one mark."""
    if text is None or starts is None or not len(starts):
        return text
    pieces, at = [], 0
    for a, b in sorted(zip(starts, ends, strict=True)):
        if a >= at:
            pieces += [text[at:a], "[credential]"]
        at = max(at, b)
    return "".join(pieces) + text[at:]


def mask_live_credentials(docs: DataFrame, id: str = "doc_id", text: str = "text", owner: str = "source") -> DataFrame:
    """``docs`` with live-looking credentials cut out of ``text``; all rows and columns stay.

    Widely copied examples stay as they are. Rows are matched with their verdicts by id and text,
    so repeated ids with other texts are judged apart.
    """
    key = F.struct(F.col(id).alias("id"), F.xxhash64(text).alias("text"))
    found = find_credentials(docs.select(key.alias("key"), F.col(text).alias("text"), F.col(owner).alias("owner")), "key", "text", "owner")
    masked, spans = unused_name("masked", docs), unused_name("spans", docs)
    live = found.select(F.xxhash64("key").alias(masked), F.filter("found", lambda s: s["live"]).alias(spans))
    live = live.where(F.size(spans) > 0).dropDuplicates([masked])
    rows = docs.join(live, F.xxhash64(key) == F.col(masked), "left")
    names = docs.columns

    def cut_all(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.Series:
        return pd.Series([mask_spans(*x) for x in zip(texts, starts, ends, strict=True)])

    cut = F.pandas_udf(cut_all, "string")(F.col(text), F.col(f"{spans}.start"), F.col(f"{spans}.end"))
    return rows.withColumn(text, F.when(F.size(spans) > 0, cut).otherwise(F.col(text))).select(*names)
