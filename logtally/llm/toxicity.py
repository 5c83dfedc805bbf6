"""Toxicity of documents, read through disguises such as ``1d1ot``, ``i.d.i.o.t`` or ``idiooot``.

A disguised word is seen as the output of a noisy channel. Its characters form a lattice: each
may stand for itself, for the letter that it imitates, or for nothing (separators and repeats).
The best path under a character language model is the restored word. Restored text is then
scored by the words and word beginnings that mark labelled toxic documents.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import chain, compress

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.llm.storage import saved

#: Letters that a character may imitate.
IMITATES = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
    "|": "il",
    "+": "t",
    "(": "c",
}
EDGE = "!\"#$%&'()*+,-./:;<=>?@[]^_`{|}~"
#: Costs in nats of the channel's steps.
IMITATION, SEPARATOR, REPEAT, UNLIKELY_SKIP = 0.7, 0.3, 2.5, 12.0
_SPELLED = re.compile(r"(?<!\S)(?:[^\s][\s.*_-]+){3,}[^\s](?!\S)")
_REPEATED = re.compile(r"(.)\1")
_WORD_CACHE = 500_000
#: Letters with costs in a table, and letters of the longest word that is looked up there.
TABLE_LETTERS, TABLE_LENGTH = 100, 24


class CharacterModel:
    """Trigrams of lower-case letters inside words, backed off to single letters."""

    def __init__(self, trigrams: dict[str, int]):
        self.trigrams, self.pairs, self.single = trigrams, Counter(), Counter()
        for key, n in trigrams.items():
            self.pairs[key[:2]] += n
            self.single[key[2]] += n
        self.total = sum(self.single.values()) + 1
        self.known: dict[str, float] = {}

    def cost(self, before: str, letter: str) -> float:
        """``-ln P(letter | the two characters before)``."""
        key = before + letter
        if key not in self.known:
            single = (self.single[letter] + 0.1) / (self.total + 10)
            self.known[key] = -math.log((self.trigrams.get(key, 0) + 5 * single) / (self.pairs[before] + 5))
        return self.known[key]

    @cached_property
    def table(self) -> tuple[dict[str, int], np.ndarray]:
        """Numbers of the commonest letters (0 for a space), and ``cost`` of all triples of them."""
        letters = {c: at for at, c in enumerate([" ", *(c for c, _ in self.single.most_common(TABLE_LETTERS) if c != " ")])}
        single = np.array([self.single[c] + 0.1 for c in letters]) / (self.total + 10)
        seen = np.zeros((len(letters),) * 3)
        for key, n in self.trigrams.items():
            if all(c in letters for c in key):
                seen[*(letters[c] for c in key)] = n
        pairs = np.array([[self.pairs[a + b] for b in letters] for a in letters], float)
        return letters, -np.log((seen + 5 * single) / (pairs[:, :, None] + 5))


def restore(word: str, model: CharacterModel) -> str:
    """The most likely word behind ``word`` (lower case), by Viterbi search over its lattice."""
    paths = {"  ": (0.0, "")}
    previous = ""
    for c in word:
        letters = [(c, 0.0)] if c.isalpha() else [(x, IMITATION) for x in IMITATES.get(c, "")]
        skip = REPEAT if c == previous else SEPARATOR if not c.isalnum() else UNLIKELY_SKIP
        following: dict[str, tuple[float, str]] = {}
        for state, (cost, text) in paths.items():
            if cost + skip < following.get(state, (math.inf,))[0]:
                following[state] = (cost + skip, text)
            for letter, extra in letters:
                to, total = state[1] + letter, cost + extra + model.cost(state, letter)
                if total < following.get(to, (math.inf,))[0]:
                    following[to] = (total, text + letter)
        paths, previous = following, c
    return min((cost + model.cost(state, " "), text) for state, (cost, text) in paths.items())[1]


def _restore_together(codes: np.ndarray, costs: np.ndarray) -> np.ndarray:
    """Which letters :func:`restore` keeps, for words of one length whose rows hold their letters' numbers.

    A path is told by the places of its last two letters; place 0 is the space before the word.
    """
    n, length = codes.shape
    codes = np.pad(codes, ((0, 0), (1, 1)))
    skipped = np.zeros((n, length + 2))
    skipped[:, 2:-1] = np.where(codes[:, 2:-1] == codes[:, 1:-2], REPEAT, UNLIKELY_SKIP)
    skipped[:, 1] = UNLIKELY_SKIP
    skipped = skipped.cumsum(axis=1)
    best, back = np.full((length + 2, length + 1, n), np.inf), np.zeros((length + 2, length + 1, n), np.int8)
    for k in range(1, length + 2):
        for j in range(k):
            between = skipped[:, k - 1] - skipped[:, j]
            if j == 0:
                best[k, j] = between + costs[0, 0, codes[:, k]]
                continue
            ways = best[j, :j] + costs[codes[:, :j].T, codes[:, j], codes[:, k]]
            back[k, j] = ways.argmin(axis=0)
            best[k, j] = between + ways.min(axis=0)
    kept, rows = np.zeros((n, length + 2), bool), np.arange(n)
    k, j = np.full(n, length + 1), best[length + 1].argmin(axis=0)
    while j.any():
        kept[rows, j] = True
        k, j = j, back[k, j, rows]
    kept[:, 0] = False
    return kept[:, 1:-1]


def restore_all(words: list[str], model: CharacterModel) -> dict[str, str]:
    """:func:`restore` for many words made of letters only; those of one length are searched together."""
    letters, costs = model.table
    found, by_length = {}, defaultdict(list)
    for word in words:
        if len(word) <= TABLE_LENGTH and all(c in letters for c in word):
            by_length[len(word)].append(word)
        else:
            found[word] = restore(word, model)
    for same in by_length.values():
        for at in range(0, len(same), 1000):
            part = same[at : at + 1000]
            kept = _restore_together(np.array([[letters[c] for c in w] for w in part]), costs)
            whole = kept.all(axis=1)
            found.update((w, w if all_ else "".join(compress(w, k))) for w, all_, k in zip(part, whole, kept, strict=True))
    return found


def restored_words(tokens: Iterable[str], model: CharacterModel) -> dict[str, list[str]]:
    """Words that white-space separated, lower-case tokens may stand for."""
    cores = {token: token.strip(EDGE) for token in tokens}
    doubled = restore_all([*{c for c in cores.values() if c.isalpha() and _REPEATED.search(c)}], model)
    found = {}
    for token, core in cores.items():
        if core.isalpha():
            found[token] = [core, doubled[core]] if core in doubled else [core]
        elif any(c.isalpha() for c in core):
            found[token] = [restore(token.rstrip(".,;:?"), model), *(x for x in re.split(r"[\W\d_]+", core) if x)]
        else:
            found[token] = []
    return found


def tokens(text: str | None) -> set[str]:
    """Distinct lower-case tokens of a text; words spelled out letter by letter count as one token more."""
    folded = (text or "").lower()
    found = set(folded.split())
    found.update(re.sub(r"\s+", "-", m.group()) for m in _SPELLED.finditer(folded))
    return found


def features(word: str) -> list[str]:
    """The word as a whole, and its beginnings of four to seven letters."""
    return [word + " ", *(word[:k] for k in range(4, 8) if len(word) >= k)]


def _count_trigrams(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    def flush(words: Counter) -> pd.DataFrame:
        counts: Counter = Counter()
        for word, n in words.items():
            if word.isalpha():
                padded = f"  {word} "
                for at in range(len(padded) - 2):
                    counts[padded[at : at + 3]] += n
        return pd.DataFrame(list(counts.items()), columns=["key", "n"])

    words: Counter = Counter()
    for frame in frames:
        for text in frame["text"]:
            words.update((text or "").lower().split())
            if len(words) >= _WORD_CACHE:
                yield flush(words)
                words.clear()
    yield flush(words)


def character_model(texts: DataFrame) -> CharacterModel:
    """Count letter trigrams of the column ``text``; those seen once are left out."""
    counts = texts.mapInPandas(_count_trigrams, "key string, n long").groupBy("key").agg(F.sum("n").alias("n"))
    return CharacterModel({r.key: r.n for r in counts.where("n > 1").collect()})


def toxic_features(labelled: DataFrame, model: CharacterModel, z: float = 3.5, least: float = 0.15) -> dict[str, float]:
    """Features with the lower confidence bound of the share of toxic documents among those that have them.

    Kept are features whose bound reaches ``least``; that bound rises with the number of
    documents, so that features of a few documents say little.
    """

    def flush(numbers: dict[str, int], sums: np.ndarray) -> Iterator[pd.DataFrame]:
        names = np.array([*numbers, None], dtype=object)[:-1]
        for at in range(0, len(names), 50_000):
            part = slice(at, at + 50_000)
            yield pd.DataFrame({"feature": pd.Series(names[part], dtype=object), "n": sums[0, part], "k": sums[1, part]})

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        numbers, words, sums = {}, {}, np.zeros((2, 0), np.int64)
        for frame in frames:
            for at in range(0, len(frame), 200):
                part = frame.iloc[at : at + 200]
                held = [tokens(text) for text in part["text"]]
                new = set().union(*held).difference(words)
                for token, read in restored_words(new, model).items():
                    words[token] = [numbers.setdefault(f, len(numbers)) for w in read for f in features(w)]
                found = [[*set(chain.from_iterable(map(words.__getitem__, own)))] for own in held]
                every = np.array([*chain.from_iterable(found)], np.int64)
                label = np.repeat(part["toxic"].to_numpy(bool), [len(x) for x in found])
                sums = np.pad(sums, ((0, 0), (0, len(numbers) - sums.shape[1])))
                sums += [np.bincount(x, minlength=len(numbers)) for x in (every, every[label])]
                if len(words) >= _WORD_CACHE:
                    yield from flush(numbers, sums)
                    numbers, words, sums = {}, {}, np.zeros((2, 0), np.int64)
        yield from flush(numbers, sums)

    counts = labelled.mapInPandas(count, "feature string, n long, k long")
    counts = counts.groupBy("feature").agg(F.sum("n").alias("n"), F.sum("k").alias("k")).where("k > 1")
    p, n = F.col("k") / F.col("n"), F.col("n")
    bound = (p + z * z / 2 / n - z * F.sqrt(p * (1 - p) / n + z * z / 4 / n / n)) / (1 + z * z / n)
    rows = counts.select("feature", bound.alias("bound")).where(F.col("bound") >= least).collect()
    return {r.feature: r.bound for r in rows}


def add_evidence(docs: DataFrame, model: CharacterModel, bounds: dict[str, float], text: str = "text") -> DataFrame:
    """``docs`` with ``evidence``: the strongest bound of any feature of the restored text, 0 if none."""
    shared = docs.sparkSession.sparkContext.broadcast((model.trigrams, bounds))

    def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        trigrams, known = shared.value
        reader, words = CharacterModel(trigrams), {}

        for texts in batches:
            found = []
            for at in range(0, len(texts), 200):
                held = [tokens(text) for text in texts[at : at + 200]]
                if len(words) >= _WORD_CACHE:
                    words.clear()
                new = set().union(*held).difference(words)
                for token, read in restored_words(new, reader).items():
                    words[token] = max((known.get(f, 0.0) for w in read for f in features(w)), default=0.0)
                found += [max(map(words.__getitem__, own), default=0.0) for own in held]
            yield pd.Series(found, dtype="float64")

    return docs.withColumn("evidence", F.pandas_udf(find, "double")(F.col(text)))


def _calibrate(evidence: np.ndarray, n: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve from evidence to the chance of a toxic label (lightly regularised).

    ``n`` documents have each ``evidence``, and ``toxic`` of them the label.
    """
    x = np.column_stack([evidence, np.ones(len(evidence))])
    weights, rate = np.zeros(2), np.clip(toxic.sum() / n.sum() if len(n) else 0.0, 0.01, 0.99)
    weights[1] = math.log(rate / (1 - rate))
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ weights))
        hessian = (x * (n * p * (1 - p))[:, None]).T @ x + np.diag([0.02, 0.02])
        weights -= np.clip(np.linalg.solve(hessian, x.T @ (n * p - toxic) + 0.02 * weights), -3, 3)
    return float(weights[0]), float(weights[1])


def score_toxicity(docs: DataFrame, labelled: DataFrame, id: str = "doc_id", text: str = "text", toxic: str = "toxic") -> DataFrame:
    """``id, score`` for every row of ``docs``; ``score`` (0 to 1) is the chance of a toxic label.

    ``labelled`` has texts with a 0/1 column; all its rows are learned from. The character model counts
    every text. Two thirds of the rows, told apart by hash, give the features, and the other third, whose labels the
    features have not seen, the curve that turns evidence into a chance. Null and empty texts have no evidence
    and get the lowest score; rows with a null label are not learned from; without labels every
    score is near 0. Repeated rows are scored, and learned from, as often as they occur; an empty table gives an
    empty result. Other columns are ignored.
    """
    rows = labelled.where(F.col(toxic).isNotNull()).select(
        F.col(text).alias("text"), (F.col(toxic) == 1).cast("int").alias("toxic"), F.xxhash64(F.col(id)).alias("h")
    )
    rows = saved(rows)
    third = F.pmod(F.shiftright("h", 24), F.lit(3))
    model = character_model(rows)
    bounds = toxic_features(rows.where(third != 0), model)
    held = add_evidence(rows.where(third == 0), model, bounds).groupBy("evidence")
    held = held.agg(F.count("*").alias("n"), F.sum("toxic").alias("toxic")).orderBy("evidence").toPandas()
    slope, offset = _calibrate(*(held[c].to_numpy(float) for c in ("evidence", "n", "toxic")))
    scored = add_evidence(docs.select(F.col(id).alias(id), F.col(text).alias("text")), model, bounds)
    return scored.select(id, (1 / (1 + F.exp(-(F.col("evidence") * slope + offset)))).alias("score"))
