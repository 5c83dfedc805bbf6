"""Log-probability of documents under a byte-level model of prediction by partial matching.

A byte is predicted from the ``ORDER`` bytes before it, across word boundaries. If it was never
seen after them, the model pays for an escape and goes on with the next shorter context, where
the symbols already ruled out are excluded from the counts. What a byte costs so depends only on
the run of bytes that it ends. Every distinct run is counted and its cost worked out once, in a
table that is dealt by context; a context with very many runs is dealt by longer ones. A text's score adds up the costs of its runs: those of common runs
travel with the tasks, all others are joined.

Next to it stands a baseline that knows only how often whole words occur. The counts of common
words travel with the tasks; those of rare words are too many for that and are joined.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtally.llm.blocks import whole_groups
from logtally.llm.storage import saved, small_batches

ORDER = 6
#: The token that ends every text. No word holds a line feed.
END = b"\n"
#: Runs whose costs travel with the tasks, at most.
COMMON_RUNS = 2_000_000
#: Bytes of text cut into runs at a time.
BYTES_AT_ONCE = 500_000
#: Distinct runs that a task costs at a time, about.
RUNS_AT_ONCE = 500_000
#: Distinct runs that a task counts before it passes them on.
RUNS_HELD = 2_000_000
#: Runs are dealt by this many of the bytes before their last, or more; shorter contexts are known to all tasks.
_DEALT_BY = 3
#: Words with at least this share of all words count as common; four million at most.
COMMON_SHARE = 2.5e-7
_WORDS_HELD = 400_000
#: Texts that are scored together, 256 at most.
TEXTS_AT_ONCE = 200


def words_of(text: str | None) -> list[bytes]:
    """Words of ``text`` as UTF-8 with A-Z in lower case, then the end token."""
    return [*(text or "").encode("utf-8", "surrogatepass").lower().split(), END]


_MULTIPLIERS = np.random.default_rng(4).integers(1 << 62, size=256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_MULTIPLIERS[ord(" ")] = 0
_BASE = np.uint64(0x9E3779B97F4A7C15)


def hash_words(data: bytes) -> np.ndarray:
    """64-bit hashes of the words in ``data``, which single spaces separate; works through it in portions."""
    found, at = [], 0
    while at <= len(data):
        end = data.find(b" ", at + BYTES_AT_ONCE)
        end = end if end >= 0 else len(data)
        found.append(_hash_portion(data[at:end]))
        at = end + 1
    return np.concatenate(found)


def _hash_portion(data: bytes) -> np.ndarray:
    codes = np.frombuffer(data, np.uint8)
    start = np.concatenate([[0], np.flatnonzero(codes == ord(" ")) + 1])
    length = np.diff(np.append(start, len(codes) + 1))
    place = np.arange(len(codes) + 1) - np.repeat(start, length)
    powers = np.multiply.accumulate(np.full(length.max(), _BASE))
    sums = np.add.reduceat(np.append(_MULTIPLIERS[codes], np.uint64(0)) * powers[place], start)
    sums ^= sums >> np.uint64(31)
    sums *= np.uint64(0xD6E8FEB86659FD93)
    return (sums ^ (sums >> np.uint64(32))).view(np.int64)


def _hash_all(words: pd.Series) -> pd.Series:
    return pd.Series(hash_words(b" ".join(map(bytes, words))) if len(words) else [], dtype="int64")


def _by_text(number: np.ndarray, items: np.ndarray, texts: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Distinct items of each text with their counts, from items with their texts' numbers."""
    order = np.lexsort((items, number))
    number, items = number[order], items[order]
    start = np.flatnonzero(np.r_[True, (items[1:] != items[:-1]) | (number[1:] != number[:-1])][: len(items)])
    times, edges = np.diff(np.append(start, len(items))), np.searchsorted(number[start], np.arange(1, texts))
    return list(zip(np.split(items[start], edges), np.split(times, edges), strict=True))


def count_words(texts: DataFrame) -> DataFrame:
    """``word, n`` over the column ``text``."""

    def flush(counts: Counter) -> Iterator[pd.DataFrame]:
        words = np.array([*counts, None], dtype=object)[:-1]
        for at in range(0, len(words), 50_000):
            part = words[at : at + 50_000]
            yield pd.DataFrame({"word": pd.Series(part, dtype=object), "n": [counts[w] for w in part]})
        counts.clear()

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter = Counter()
        for frame in frames:
            for text in frame["text"]:
                counts.update(words_of(text))
                if len(counts) > _WORDS_HELD:
                    yield from flush(counts)
        yield from flush(counts)

    return texts.mapInPandas(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def runs_of(texts: Iterable[tuple[int, str | None]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Every byte of the numbered texts, packed with the ``ORDER`` bytes before it, and its text's number.

    Words are joined by single spaces. What comes before a text counts as end tokens.
    """

    def pack() -> tuple[np.ndarray, np.ndarray]:
        packed, back = np.frombuffer(b"".join(held), np.uint8).astype(np.uint64), 1
        while back <= ORDER:
            packed[back:] |= packed[:-back] << np.uint64(8 * back)
            back *= 2
        packed &= np.uint64((1 << 8 * (ORDER + 1)) - 1)
        lengths = np.array([len(x) for x in held])
        own = [packed[end - length + ORDER : end] for end, length in zip(np.cumsum(lengths), lengths, strict=True)]
        return np.concatenate(own), np.repeat(np.array(numbers), lengths - ORDER)

    held, numbers, size = [], [], 0
    for number, text in texts:
        data = END * ORDER + b" ".join(words_of(text))
        for at in range(0, len(data) - ORDER, BYTES_AT_ONCE):
            held.append(data[at : at + BYTES_AT_ONCE + ORDER])
            numbers.append(number)
            size += len(held[-1])
            if size >= BYTES_AT_ONCE:
                yield pack()
                held, numbers, size = [], [], 0
    if held:
        yield pack()


def count_runs(texts: DataFrame) -> DataFrame:
    """``run, n, times`` from ``text, learn``: how often each run occurs where ``learn`` is true, and anywhere."""

    def merge(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        keys = np.concatenate([k for k, _ in parts])
        order = np.argsort(keys)
        keys = keys[order]
        start = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        return keys[start], np.add.reduceat(np.concatenate([n for _, n in parts])[order], start)

    def rows(keys: np.ndarray, times: np.ndarray) -> Iterator[pd.DataFrame]:
        run, learned = (keys >> np.uint64(1)).view(np.int64), np.where(keys & np.uint64(1), times, 0)
        for at in range(0, len(keys), 100_000):
            part = slice(at, at + 100_000)
            yield pd.DataFrame({"run": run[part], "n": learned[part], "times": times[part]})

    def tally(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [(np.zeros(0, np.uint64), np.zeros(0, np.int64))], 0
        for runs, learn in runs_of((int(x), t) for frame in frames for x, t in zip(frame["learn"], frame["text"], strict=True)):
            held.append(np.unique(runs << np.uint64(1) | learn.astype(np.uint64), return_counts=True))
            size += len(held[-1][0])
            if size >= max(RUNS_AT_ONCE, len(held[0][0]) // 2):
                held, size = [merge(held)], 0
                if len(held[0][0]) >= RUNS_HELD:
                    yield from rows(*held[0])
                    held = [(held[0][0][:0], held[0][1][:0])]
        if held[1:]:
            held = [merge(held)]
        yield from rows(*held[0])

    # Tasks have added up their own runs, so nothing is gained by doing it again before the shuffle.
    counts = texts.mapInPandas(tally, "run long, n long, times long").repartition("run")
    return counts.groupBy("run").agg(F.sum("n").alias("n"), F.sum("times").alias("times"))


def _key(runs: np.ndarray, order: int) -> np.ndarray:
    """The last byte and ``order`` bytes before it, marked with the order."""
    return (runs & np.uint64((1 << 8 * (order + 1)) - 1)) | np.uint64(order << 56)


def contexts_of(runs: np.ndarray, n: np.ndarray, orders: Iterable[int]) -> tuple[np.ndarray, np.ndarray]:
    """Keys and counts of the runs' contexts of the given orders, each with the byte that follows."""
    keys, counts = [np.zeros(0, np.uint64)], [np.zeros(0)]
    for order in orders:
        found, at = np.unique(_key(runs[n > 0], order), return_inverse=True)
        keys.append(found)
        counts.append(np.bincount(at, n[n > 0], minlength=len(found)))
    return np.concatenate(keys), np.concatenate(counts)


@dataclass
class Trie:
    """Sorted keys of (context, byte) entries with counts, and of contexts with their totals."""

    entries: np.ndarray
    counts: np.ndarray
    nodes: np.ndarray
    totals: np.ndarray
    symbols: np.ndarray
    #: What the context one byte shorter counts for this context's symbols.
    excluded: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray, counts: np.ndarray) -> Trie:
        order = np.argsort(keys)
        keys, counts = keys[order], counts[order].astype(np.float64)
        nodes, node = np.unique(keys >> np.uint64(8), return_inverse=True)
        level = keys >> np.uint64(56)
        shorter = (keys & ((np.uint64(1) << (level * np.uint64(8))) - np.uint64(1))) | ((level - np.uint64(1)) << np.uint64(56))
        below = np.zeros(len(keys))
        deep = level > 0
        below[deep] = counts[np.searchsorted(keys, shorter[deep])] if deep.any() else 0
        sums = [np.bincount(node, w, minlength=len(nodes)) for w in (counts, np.ones(len(keys)), below)]
        return cls(keys, counts, nodes, *sums)

    def score(self, runs: np.ndarray) -> np.ndarray:
        """log10 probability of each run's last byte after the others."""
        result, open_, last = np.zeros(len(runs)), np.arange(len(runs)), np.full(len(runs), -1)
        for order in reversed(range(ORDER + 1)):
            key = _key(runs[open_], order)
            node, known = _find(self.nodes, key >> np.uint64(8))
            at, key, node = open_[known], key[known], node[known]
            from_longer = last[at] >= 0
            total = self.totals[node] - np.where(from_longer, self.excluded[last[at]], 0)
            escapes = self.symbols[node] - np.where(from_longer, self.symbols[last[at]], 0)
            entry, seen = _find(self.entries, key)
            share = np.where(seen, self.counts[entry] - 0.5, escapes / 2) / np.maximum(total, 1)
            result[at] += np.log10(np.where(share > 0, share, 1))
            last[at] = node
            done = np.zeros(len(runs), bool)
            done[at[seen]] = True
            open_ = open_[~done[open_]]
        known = self.symbols[0] if len(self.nodes) else 0  # the empty context comes first
        result[open_] -= np.log10(257 - known)
        return result


def _context(order: int) -> Column:
    """The ``order`` bytes before a run's last one, marked with the order."""
    return F.shiftright("run", 8).bitwiseAND(F.lit((1 << 8 * order) - 1)).bitwiseOR(F.lit(order << 56))


def _entries(counts: DataFrame, orders: Iterable[int]) -> tuple[np.ndarray, np.ndarray]:
    """:func:`contexts_of` for runs that are first added up over what is longer than the longest order."""
    short = F.col("run").bitwiseAND(F.lit((1 << 8 * (max(orders) + 1)) - 1))
    found = counts.where("n > 0").groupBy(short.alias("run")).agg(F.sum("n").alias("n")).toPandas()
    return contexts_of(found["run"].to_numpy(np.int64).view(np.uint64), found["n"].to_numpy(float), orders)


def cost_runs(counts: DataFrame) -> DataFrame:
    """``run, times, log`` from ``run, n, times``: the log10 probability of each run's last byte, learned from ``n``.

    All runs that share their last context bytes come to one task, which so has the full counts
    of every longer context; there are few enough shorter ones to send them along. Where more than
    ``RUNS_AT_ONCE`` runs share a context, they are dealt by the next longer one, and the context's own counts, 256 at most,
    are sent along as well.
    """
    known = [_entries(counts, range(_DEALT_BY))]
    dealt = counts.withColumn("context", _context(_DEALT_BY))
    for order in range(_DEALT_BY, ORDER):
        large = saved(counts.groupBy(_context(order).alias("context")).count().where(F.col("count") > RUNS_AT_ONCE).select("context"))
        if not large.limit(1).count():
            break
        split = counts.withColumn("context", _context(order)).join(F.broadcast(large), "context", "left_semi")
        known.append(_entries(split, [order]))
        longer = F.when(F.col("split"), _context(order + 1)).otherwise(F.col("context"))
        dealt = dealt.join(F.broadcast(large.withColumn("split", F.lit(True))), "context", "left").withColumn("context", longer).drop("split")
    shared = counts.sparkSession.sparkContext.broadcast(tuple(np.concatenate(x) for x in zip(*known, strict=True)))

    def cost(rows: pd.DataFrame) -> pd.DataFrame:
        runs, n = rows["run"].to_numpy(np.int64).view(np.uint64), rows["n"].to_numpy(float)
        shortest, found = rows["context"].to_numpy(np.int64) >> 56, [shared.value]
        for order in range(_DEALT_BY, ORDER + 1):
            found.append(contexts_of(runs[shortest <= order], n[shortest <= order], [order]))
        trie = Trie.build(*(np.concatenate(x) for x in zip(*found, strict=True)))
        return pd.DataFrame({"run": rows["run"], "times": rows["times"], "log": trie.score(runs)})

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for frame in whole_groups(frames, ["context"]):
            held.append(frame)
            if sum(map(len, held)) >= RUNS_AT_ONCE:
                yield cost(pd.concat(held))
                held.clear()
        if held:
            yield cost(pd.concat(held))

    return dealt.repartition("context").sortWithinPartitions("context").mapInPandas(run, "run long, times long, log double")


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if not len(keys):
        return np.zeros(len(wanted), int), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def score_documents(docs: DataFrame, learn: Column, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id, n_tokens, n_known, train_tokens, base_score, score`` for every row of ``docs``.

    Model and counts come from all rows where ``learn`` is true. Tokens are the words and the
    end of each text; ``n_known`` counts those seen in training. ``base_score`` adds up
    ``log10((c + 0.5) / (N + 0.5 (V + 1)))`` over the tokens (c: the token's count, N: all
    tokens, V: distinct ones); ``score`` is the log10 probability of the text under the byte
    model, white space between words counting as one space. Null and empty texts consist of
    the end token. Every context of the training rows counts, however rare. Without training rows all tokens are unknown and all bytes equally likely.
    """
    vocabulary = saved(count_words(docs.where(learn).select(F.col(text).alias("text"))))
    total, distinct = (x or 0 for x in vocabulary.agg(F.sum("n"), F.count("*")).first())
    learned = F.coalesce(learn, F.lit(False)).alias("learn")
    with small_batches(docs.sparkSession):
        counts = saved(count_runs(docs.select(F.col(text).alias("text"), learned)))
    costs = saved(cost_runs(counts))
    sizes = costs.groupBy("times").count().toPandas().sort_values("times", ascending=False)
    often = sizes["times"][sizes["count"].cumsum() <= COMMON_RUNS].min()
    often = int(often) if often == often else 1 << 62
    known_runs = costs.where(F.col("times") >= often).select("run", "log").toArrow()
    order = np.argsort(known_runs["run"].to_numpy())
    bar = COMMON_SHARE * total
    hashed = F.pandas_udf(_hash_all, "long")
    numbered = vocabulary.select(hashed("word").alias("word"), "n")
    common = numbered.where(F.col("n") >= bar).toPandas().sort_values("word")
    norm = np.log10(total + 0.5 * (distinct + 1))
    shared = docs.sparkSession.sparkContext.broadcast(
        (
            known_runs["run"].to_numpy()[order].view(np.uint64),
            known_runs["log"].to_numpy()[order],
            common["word"].to_numpy(np.int64),
            np.log10(common["n"].to_numpy(float) + 0.5) - norm,
        )
    )

    def score_runs(texts: pd.Series) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
        """Sum of the common runs' costs for each text, and its other runs with their counts."""
        runs, costs, *_ = shared.value
        score, rare = np.zeros(len(texts)), [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
        for found, number in runs_of(enumerate(texts)):
            # A run has 56 bits, so the number of its text goes with it through one plain sort.
            found = np.sort(found << np.uint64(8) | number.astype(np.uint64))
            found, number = found >> np.uint64(8), (found & np.uint64(255)).astype(np.int64)
            start = np.flatnonzero(np.r_[True, found[1:] != found[:-1]])
            times = np.diff(np.r_[start, len(found)])
            place, known = _find(runs, found[start])
            if len(runs):
                score += np.bincount(number, np.repeat(np.where(known, costs[place], 0), times), len(texts))
            others = np.flatnonzero(np.repeat(~known, times))
            rare.append((number[others], found[others].view(np.int64)))
        return score, _by_text(*(np.concatenate(x) for x in zip(*rare, strict=True)), len(texts))

    def score_words(texts: pd.Series) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
        """Number of words of each text, how many are common, the sum of these words' logarithms, and its other words with their counts."""
        *_, keys, logs = shared.value
        held = [b" ".join(words_of(text)) for text in texts]
        n = np.array([data.count(b" ") + 1 for data in held])
        number = np.repeat(np.arange(len(texts)), n)
        hashes, at = np.unique(hash_words(b" ".join(held)), return_inverse=True)
        place, known = _find(keys, hashes)
        score = np.bincount(number, np.where(known, logs[place], 0)[at], len(texts)) if len(keys) else np.zeros(len(texts))
        others = np.flatnonzero(~known[at])
        return n, np.bincount(number, known[at], len(texts)).astype(np.int64), score, _by_text(number[others], hashes[at[others]], len(texts))

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ["n_tokens", "n_common", "common_score", "run_score", "rare", "times", "runs", "run_times"]
        for frame in frames:
            for at in range(0, len(frame), TEXTS_AT_ONCE):
                part = frame.iloc[at : at + TEXTS_AT_ONCE].reset_index(drop=True)
                (n, common, score, words), (run_score, runs) = score_words(part["text"]), score_runs(part["text"])
                columns = [n, common, score, run_score, *zip(*words, strict=True), *zip(*runs, strict=True)]
                yield pd.concat([part[["id"]], pd.DataFrame({name: list(c) for name, c in zip(names, columns, strict=True)})], axis=1)

    kind = docs.schema[id].dataType.simpleString()
    schema = f"id {kind}, n_tokens long, n_common long, common_score double, run_score double, rare array<long>, times array<long>, runs array<long>, run_times array<long>"
    scored = docs.select(F.col(id).alias("id"), F.col(text).alias("text")).mapInPandas(run, schema)
    with small_batches(docs.sparkSession):
        scored = saved(scored.withColumn("row", F.monotonically_increasing_id()))
    rare = scored.select("row", F.explode(F.arrays_zip("rare", "times")).alias("r")).select("row", "r.rare", "r.times")
    rare = rare.join(numbered.where(F.col("n") < bar).withColumnRenamed("word", "rare"), "rare", "left")
    logs = F.log10(F.coalesce("n", F.lit(0)) + 0.5) - float(norm)
    rare = rare.groupBy("row").agg(
        F.sum(F.col("times") * logs).alias("rare_score"), F.sum(F.when(F.col("n") > 0, F.col("times"))).alias("n_rare")
    )
    runs = scored.select("row", F.explode(F.arrays_zip("runs", "run_times")).alias("r")).select("row", F.col("r.runs").alias("run"), F.col("r.run_times").alias("n"))
    runs = runs.join(costs.where(F.col("times") < often).select("run", "log"), "run")
    runs = runs.groupBy("row").agg(F.sum(F.col("n") * F.col("log")).alias("rare_runs"))
    return scored.drop("rare", "times", "runs", "run_times").join(rare, "row", "left").join(runs, "row", "left").select(
        F.col("id").alias(id),
        "n_tokens",
        (F.col("n_common") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(int(total)).cast("long").alias("train_tokens"),
        (F.col("common_score") + F.coalesce("rare_score", F.lit(0.0))).alias("base_score"),
        (F.col("run_score") + F.coalesce("rare_runs", F.lit(0.0))).alias("score"),
    )
