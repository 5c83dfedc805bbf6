"""Near-duplicate documents by 64-bit similarity hashes within a few differing bits.

Fingerprints that differ in at most ``bits`` bits agree on at least one of ``bits + 1`` slices, on
two of ``bits + 2``, and so on. So the distinct fingerprints are grouped by the values of each
choice of slices, of more slices the more fingerprints there are. Inside a group they are
sorted by Gray rank, which puts codes with few differences side by side, and a hierarchy is
built over runs of neighbours: each node keeps the bits that all codes below it share. Two
nodes whose shared bits already differ in too many places are dropped with everything below
them; the others are opened level by level, as more shared bits add to the differences.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtally.llm.blocks import block_map, local_roots, pair_blocks
from logtally.llm.graph import connected_components
from logtally.llm.storage import saved

FAN_OUT = 8
#: Shingles hashed at a time, which bounds memory for very long texts.
SHINGLES_AT_ONCE = 200_000


def fingerprint(text: str | None, width: int = 4, seed: int = 42) -> int:
    """Unsigned 64-bit similarity hash over the ``width``-word shingles of ``text``.

    A bit is set when it is set in more than half of the shingles' XXH64 values. Only A-Z are
    lower-cased; words are separated by ASCII white space. A text shorter than one shingle is
    a shingle as a whole; a text without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined, n = b" ".join(words), max(1, len(words) - width + 1)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts, ends = np.r_[0, ends[:-1]][:n].tolist(), (ends[-n:] - 1).tolist()
    digest, counts = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, n, SHINGLES_AT_ONCE):
        to = at + SHINGLES_AT_ONCE
        hashes = np.array([digest(joined[a:b], seed) for a, b in zip(starts[at:to], ends[at:to], strict=True)], ">u8")
        counts += np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > n).view(">u8")[0])


def fingerprint_column(text: Column, width: int = 4) -> Column:
    """:func:`fingerprint` of a text column, as a signed BIGINT with the same bits."""

    @F.pandas_udf("long")
    def column(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, width) for t in texts], np.uint64).view(np.int64))

    return column(text)


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each unsigned 64-bit code in the order of the reflected Gray code."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def _levels(codes: np.ndarray, depth: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """From the codes up to the top: for each node the bits set in all codes below it, and which bits they share."""
    every, some = codes, codes
    levels = [(every, ~(every ^ some))]
    for _ in range(depth):
        at = np.arange(0, len(every), FAN_OUT)
        every, some = np.bitwise_and.reduceat(every, at), np.bitwise_or.reduceat(some, at)
        levels.append((every, ~(every ^ some)))
    return levels


def close_codes(left: np.ndarray, right: np.ndarray | None, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Indexes of all pairs within ``bits`` differing bits: within ``left``, or between ``left`` and ``right``.

    Both arrays must be in Gray order; pairs within one array are given once, smaller index first.
    """
    own, right, depth = right is None, left if right is None else right, 0
    while FAN_OUT ** (depth + 1) < max(len(left), len(right)):
        depth += 1
    a, b = _levels(left, depth), _levels(right, depth)
    i, j = (x.ravel() for x in np.indices((len(a[-1][0]), len(b[-1][0]))))
    while True:
        (pattern, shared), (other, other_shared) = a[depth], b[depth]
        near = np.bitwise_count((pattern[i] ^ other[j]) & shared[i] & other_shared[j]) <= bits
        if own:
            near &= (i <= j) if depth else (i < j)
        i, j = i[near], j[near]
        if not depth:
            return i, j
        depth -= 1
        children = np.arange(FAN_OUT)
        i = (i[:, None] * FAN_OUT + np.repeat(children, FAN_OUT)).ravel()
        j = (j[:, None] * FAN_OUT + np.tile(children, FAN_OUT)).ravel()
        inside = (i < len(a[depth][0])) & (j < len(b[depth][0]))
        i, j = i[inside], j[inside]


def plan_slices(codes: int, bits: int, group: int) -> int:
    """How many slices have to agree, so that ``codes`` spread evenly give groups of about ``group`` at most."""
    agree = 1
    while codes >> min(63, 64 * agree // (bits + agree)) > group and agree < 4:
        agree += 1
    return agree


def link_fingerprints(codes: DataFrame, bits: int = 4, block: int = 2048) -> DataFrame:
    """``code, component``: distinct BIGINT fingerprints that are linked to others, by connected component.

    ``codes`` has one column ``code``. Two codes are linked when they differ in at most
    ``bits`` bits (below 64); the links are the same however many slices are used. Each block returns only the links that keep its codes connected,
    so a group of many near copies gives as many links as codes, not all pairs.
    """
    agree = plan_slices(codes.count(), bits, block)
    edges = np.linspace(0, 64, bits + agree + 1).astype(int).tolist()
    masks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges[:-1], edges[1:], strict=True)]
    chosen = np.array([sum(some) for some in combinations(masks, agree)], np.uint64).view(np.int64).tolist()
    slices = [F.xxhash64(F.lit(k), F.col("code").bitwiseAND(F.lit(mask))) for k, mask in enumerate(chosen)]
    dealt = pair_blocks(codes.select("code", F.explode(F.array(*slices)).alias("slice")), "slice", F.col("code"), block)

    def compare(frame: pd.DataFrame) -> pd.DataFrame | None:
        values, part = frame["code"].to_numpy().view(np.uint64), frame["part"].to_numpy()
        order = np.argsort(gray_rank(values))
        values, part = values[order], part[order]
        low, high = frame["lo"].iat[0], frame["hi"].iat[0]
        if low == high:
            i, j = close_codes(values, None, bits)
        else:
            at, to = np.flatnonzero(part == low), np.flatnonzero(part == high)
            if not len(at) or not len(to):
                return None
            i, j = close_codes(values[at], values[to], bits)
            i, j = at[i], to[j]
        root = local_roots(len(values), i, j)
        linked = np.flatnonzero(root != np.arange(len(values)))
        return pd.DataFrame({"a": values[linked].view(np.int64), "b": values[root[linked]].view(np.int64)})

    links = block_map(dealt, "slice", compare, "a long, b long")
    return connected_components(links).withColumnRenamed("node", "code")


def near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", width: int = 4, bits: int = 4) -> DataFrame:
    """``id, fingerprint, component_id`` for every row of ``docs``.

    ``component_id`` is the smallest id reachable through documents whose fingerprints differ
    in at most ``bits`` bits, the document itself included. Equal texts share a fingerprint
    and are compared once. Null and empty texts have fingerprint 0 and are linked like others;
    rows with a null id count for no component but get that of their text; repeated rows are
    returned as often as given; an empty table gives an empty result.
    """
    marked = saved(docs.select(F.col(id).alias("id"), fingerprint_column(F.col(text), width).alias("code")))
    first = marked.groupBy("code").agg(F.min("id").alias("first"))
    linked = link_fingerprints(first.select("code"), bits)
    first = first.join(linked, "code", "left").withColumn("component", F.coalesce("component", "code"))
    least = first.groupBy("component").agg(F.min("first").alias("component_id"))
    first = first.join(least, "component").select("code", "component_id")
    hexed = F.lpad(F.lower(F.hex("code")), 16, "0").alias("fingerprint")
    return marked.join(first, "code").select(F.col("id").alias(id), hexed, "component_id")
