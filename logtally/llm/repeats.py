"""Removing byte strings that occur more than once in a corpus, by comparing positions chosen by content.

Every string of ``length`` bytes chooses one position inside itself by its content alone, so
equal strings choose equal places, and about one byte in a hundred is chosen. What stands around
the chosen positions is compared by hash, since only equality matters. There are three rounds,
each on what the one before left open:

1. the first ``SEED`` bytes at the position: if they are unique, so is every string around it;
2. everything covered by the strings that chose the position: if it occurs again, all of them do;
3. the single strings around positions that are alike in the first round but not in the second.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtally.llm.blocks import pair_blocks, whole_groups
from logtally.llm.storage import saved, small_batches

#: Strings of this many bytes choose the sampled positions.
SEED = 64
_rng = np.random.default_rng(20)
_BYTES = _rng.integers(1 << 62, size=256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


class Hashes:
    """Hashes of all substrings of some bytes in constant time each."""

    def __init__(self, data: bytes):
        n = len(data)
        values = _BYTES[np.frombuffer(data, np.uint8)]
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * _powers(_BASE, n)[:n], dtype=np.uint64)])
        self.back = _powers(_INVERSE, n)

    def __call__(self, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        h = (self.sums[end] - self.sums[start]) * self.back[start]
        h ^= h >> np.uint64(31)
        h *= np.uint64(0xD6E8FEB86659FD93)
        return h ^ (h >> np.uint64(32))


_tables: dict = {}


def _powers(base: np.uint64, n: int) -> np.ndarray:
    table = _tables.get(base)
    if table is None or len(table) <= n:
        size = max(1 << 16, 1 << (n + 1).bit_length())
        table = np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(size, base)]))
        _tables[base] = table
    return table


def sampled(hashes: Hashes, size: int, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of window starts that choose the same position: first start, number of starts, position.

    Each window of ``length`` bytes chooses the ``SEED``-byte string in it with the smallest
    hash, the leftmost on ties, so equal windows choose the same place in themselves.
    """
    width, n = length - SEED + 1, size - SEED + 1
    if n < width:
        return (np.zeros(0, np.int64),) * 3
    seeds = hashes(slice(0, n), slice(SEED, SEED + n))
    key = (seeds & ~np.uint64((1 << 24) - 1)) | np.arange(n, dtype=np.uint64)
    span, least = 1, key
    while 2 * span <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if span < width:
        least = np.minimum(least[: n - width + 1], least[width - span :])
    at = (least & np.uint64((1 << 24) - 1)).astype(np.int64)
    first = np.flatnonzero(np.r_[True, at[1:] != at[:-1]])
    return first, np.diff(np.r_[first, len(at)]), at[first]


#: Bytes of a text that are looked at together; positions must fit in 24 bits.
PORTION = 1 << 22


def _runs(data: bytes, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """``first, n, at, seed, whole`` of all runs of window starts in ``data``."""
    for offset in range(0, max(1, len(data) - length + 1), PORTION):
        part = data[offset : offset + PORTION + length - 1]
        if len(part) < length:
            return
        hashes = Hashes(part)
        first, n, at = sampled(hashes, len(part), length)
        place = (at - first).astype(np.uint64) * _BASE
        yield first + offset, n, at - first, hashes(at, at + SEED), hashes(first, first + n - 1 + length) ^ place


def _bytes(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def _find_runs(length: int):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for at in range(0, len(frame), 200):
                found, keys = [], []
                for key, text in zip(frame["key"].iloc[at : at + 200], frame["text"].iloc[at : at + 200], strict=True):
                    for part in _runs(_bytes(text), length):
                        found.append(part)
                        keys.append(np.full(len(part[0]), key))
                if found:
                    first, n, place, seed, whole = map(np.concatenate, zip(*found, strict=True))
                    columns = {"key": np.concatenate(keys), "first": first, "n": n, "place": place}
                    yield pd.DataFrame(columns | {"seed": seed.view(np.int64), "whole": whole.view(np.int64)})

    return run


def _cut_snippets(length: int):
    """From texts and their open runs to one row per run with the bytes that its windows cover."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for at in range(0, len(frame), 200):
                part, rows = frame.iloc[at : at + 200], []
                for key, text, runs in zip(part["key"], part["text"], part["runs"], strict=True):
                    data = _bytes(text)
                    for r in runs:
                        piece = data[r["first"] : r["first"] + r["n"] - 1 + length]
                        rows.append((r["seed"], key, r["first"], r["n"], r["place"], r["open"], piece))
                yield pd.DataFrame(rows, columns=["seed", "key", "first", "n", "place", "open", "bytes"])

    return run


def _compare_windows(length: int):
    """Windows of open runs that equal one of another run with the same seed, as runs of starts."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_groups((f.iloc[a : a + 2000] for f in frames for a in range(0, len(f), 2000)), ["seed", "lo", "hi"]):
            pieces, n = [bytes(b) for b in frame["bytes"]], frame["n"].to_numpy(np.int64)
            offset = np.cumsum([0, *map(len, pieces)])[:-1]
            row = np.repeat(np.arange(len(frame)), n)
            step = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
            start = offset[row] + step
            block = (frame["lo"].to_numpy(np.uint64) << np.uint64(32)) + frame["hi"].to_numpy(np.uint64)
            place = (frame["place"].to_numpy(np.int64)[row] - step).astype(np.uint64) + (block[row] << np.uint64(10))
            window = Hashes(b"".join(pieces))(start, start + length) ^ (place * _BASE)
            _, same, times = np.unique(window, return_inverse=True, return_counts=True)
            hit = np.flatnonzero((times[same] > 1) & frame["open"].to_numpy(bool)[row])
            if not len(hit):
                continue
            new = np.r_[True, (np.diff(hit) > 1) | (np.diff(row[hit]) > 0)]
            at, size = hit[new], np.diff(np.r_[np.flatnonzero(new), len(hit)])
            first = frame["first"].to_numpy(np.int64)[row[at]] + step[at]
            yield pd.DataFrame({"key": frame["key"].to_numpy()[row[at]], "first": first, "n": size})

    return run


def merge_runs(runs: list, length: int) -> list[tuple[int, int]]:
    """Byte spans (end exclusive) covered by windows that start in ``(first, n)`` runs."""
    spans: list[tuple[int, int]] = []
    for first, n in sorted(runs):
        end = first + n - 1 + length
        if spans and first <= spans[-1][1]:
            spans[-1] = (spans[-1][0], max(end, spans[-1][1]))
        else:
            spans.append((first, end))
    return spans


def _text_key(text: Column) -> Column:
    """Equal for equal texts: 64 hashed bits, of which the lowest 20 are mixed with the length."""
    return F.xxhash64(text).bitwiseXOR(F.octet_length(text).cast("long"))


#: Keys with more rows than this can count as common; of these, the ``COMMONEST`` with most rows do.
OFTEN = 1000
COMMONEST = 1000


def commonest(groups: DataFrame, keys: list[str]) -> DataFrame:
    """The few ``keys`` with most rows, from one row per key and its number of rows in ``times``."""
    return groups.where(F.col("times") > OFTEN).orderBy(F.desc("times"), *keys).limit(COMMONEST).select(*keys)


def rows_in(rows: DataFrame, groups: DataFrame, common: DataFrame, keys: list[str]) -> DataFrame:
    """Rows whose ``keys`` are in ``groups``; those with ``common`` keys, all in ``groups``, stay in the tasks they are in."""
    common = F.broadcast(common)
    others = rows.join(common, keys, "left_anti").join(groups.select(*keys), keys, "left_semi")
    return rows.join(common, keys, "left_semi").unionByName(others)


def repeated_runs(
    docs: DataFrame, text: str = "text", length: int = 400, block: int = 16_384
) -> tuple[DataFrame, DataFrame]:
    """``key, first, n``: for each text (by key) the runs of window starts whose ``length`` bytes also start elsewhere.

    Also returns the keys of the texts with most copies.
    """
    texts = docs.select(_text_key(F.col(text)).alias("key"), F.col(text).alias("text")).where(F.octet_length("text") >= length)
    runs = saved(texts.mapInPandas(_find_runs(length), "key long, first int, n short, place short, seed long, whole long"))
    run = F.struct("key", "first", "n", "place")
    classes = runs.groupBy("seed", "whole").agg(F.count("*").alias("times"), F.min(run).alias("run"))
    classes = saved(classes)
    # Every text has one run that starts at its first byte.
    copies = runs.where("first = 0").groupBy("key").agg(F.count("*").alias("times"))
    copied = saved(commonest(copies, ["key"]))
    seeds = classes.groupBy("seed").agg(F.count("*").alias("m"), F.min("times").alias("least")).where("m > 1 and least = 1")
    common = saved(commonest(classes, ["seed", "whole"]))
    repeated = rows_in(runs, classes.where("times > 1"), common, ["seed", "whole"])
    opened = classes.join(seeds, "seed", "left_semi").select("seed", "run.*", (F.col("times") == 1).alias("open"))
    opened = opened.groupBy("key").agg(F.collect_list(F.struct("seed", "first", "n", "place", "open")).alias("runs"))
    once = texts.join(F.broadcast(copied), "key", "left_semi").dropDuplicates(["key"])
    once = once.union(texts.join(F.broadcast(copied), "key", "left_anti"))
    snippets = once.join(opened.hint("shuffle_hash"), "key").dropDuplicates(["key"]).mapInPandas(
        _cut_snippets(length), "seed long, key long, first int, n short, place short, open boolean, bytes binary"
    )
    dealt = pair_blocks(saved(snippets), "seed", F.struct("key", "first"), block)
    dealt = dealt.repartition("seed", "lo", "hi").sortWithinPartitions("seed", "lo", "hi")
    single = dealt.mapInPandas(_compare_windows(length), "key long, first int, n int")
    # Copies of a text share its key, so their runs are the same rows.
    return repeated.select("key", "first", F.col("n").cast("int").alias("n")).union(single).distinct(), copied


def remove_repeats(docs: DataFrame, id: str = "doc_id", text: str = "text", length: int = 400) -> DataFrame:
    """``id, n_bytes, spans, kept`` for every row of ``docs``.

    Every byte covered by a ``length``-byte string that also starts anywhere else in the corpus,
    the same text included, is removed; strings are judged on the input. ``spans`` are the
    removed byte ranges of the UTF-8 text in order (end exclusive), ``kept`` the remaining bytes.
    Null and empty texts have no bytes. Repeated rows are copies of each other and lose all of
    a text that is long enough.
    """
    with small_batches(docs.sparkSession):
        runs, copied = repeated_runs(docs, text, length)
        runs = saved(runs.groupBy("key").agg(F.collect_list(F.struct("first", "n")).alias("runs")))
    rows = docs.select(F.col(id).alias("id"), F.coalesce(_text_key(F.col(text)), F.lit(0)).alias("key"), F.col(text).alias("text"))

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for at in range(0, len(frame), 200):
                part, out = frame.iloc[at : at + 200], []
                for number, text, found in zip(part["id"], part["text"], part["runs"], strict=True):
                    data = _bytes(text)
                    spans = merge_runs([(r["first"], r["n"]) for r in found] if found is not None else [], length)
                    edges = [0, *(x for span in spans for x in span), len(data)]
                    kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
                    out.append((number, len(data), [{"start": a, "end": b} for a, b in spans], kept))
                yield pd.DataFrame(out, columns=[id, "n_bytes", "spans", "kept"])

    # Texts with very many copies lose everything and short ones nothing, so neither need to be brought to their runs.
    rows = rows.join(F.broadcast(copied.withColumn("copied", F.lit(True))), "key", "left")
    size = F.coalesce(F.octet_length("text"), F.lit(0))
    known = F.col("copied").isNotNull() | (size < length)
    every = F.array(F.struct(F.lit(0).alias("first"), (size - length + 1).alias("n")))
    settled = rows.where(known).select("id", "text", F.when(F.col("copied"), every).alias("runs"))
    others = rows.where(~known).join(runs.hint("shuffle_hash"), "key", "left").select("id", "text", "runs")

    kind = docs.schema[id].dataType.simpleString()
    schema = f"`{id}` {kind}, n_bytes long, spans array<struct<start:int,end:int>>, kept binary"
    with small_batches(docs.sparkSession):
        return saved(settled.union(others).mapInPandas(cut, schema))
