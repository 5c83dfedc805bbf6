"""Operators against slow versions that try everything, on small random texts made up for the tests."""

import math
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from logtally.llm import decontaminate, language, mixing, ppm, toxicity

WORDS = ["ab", "ba", "abc", "b", "caab"]


def texts(seed: int, n: int, longest: int) -> list[str]:
    draw = np.random.default_rng(seed)
    return [" ".join(draw.choice(WORDS, draw.integers(0, longest))) for _ in range(n)]


def plain_log_probability(text: str, learned: list[str]) -> float:
    """Prediction by partial matching with escapes and exclusion, by counting every context anew."""
    pad = "\n" * ppm.ORDER
    corpus = [pad + (t + " " if t else "") + "\n" for t in learned]
    followers: dict[str, Counter] = defaultdict(Counter)
    for line in corpus:
        for at in range(ppm.ORDER, len(line)):
            for order in range(ppm.ORDER + 1):
                followers[line[at - order : at]][line[at]] += 1
    total, line = 0.0, pad + (text + " " if text else "") + "\n"
    for at in range(ppm.ORDER, len(line)):
        ruled_out: set[str] = set()
        for order in reversed(range(ppm.ORDER + 1)):
            counts = {c: n for c, n in followers[line[at - order : at]].items() if c not in ruled_out} if line[at - order : at] in followers else {}
            if line[at - order : at] not in followers:
                continue
            weight = sum(counts.values())
            if line[at] in counts:
                total += math.log10((counts[line[at]] - 0.5) / weight)
                break
            if counts:
                total += math.log10(len(counts) / 2 / weight)
            ruled_out |= counts.keys()
        else:
            total -= math.log10(257 - len(ruled_out))
    return total


@pytest.mark.parametrize("limit", [500_000, 4])
def test_byte_model(spark, monkeypatch, limit):
    """With a limit of four runs, nearly all contexts are dealt by longer ones."""
    monkeypatch.setattr(ppm, "RUNS_AT_ONCE", limit)
    learned, others = texts(1, 12, 8), [*texts(2, 6, 8), "zz ab", "", "caab caab"]
    rows = [(i, t, i < len(learned)) for i, t in enumerate(learned + others)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, learn boolean")
    found = {r.doc_id: r.score for r in ppm.score_documents(docs, F.col("learn")).collect()}
    assert found == {i: pytest.approx(plain_log_probability(t, learned)) for i, t, _ in rows}


def test_benchmark_words_that_are_hit(spark):
    docs, items = texts(3, 60, 30), texts(4, 25, 9)
    found = decontaminate.find_benchmark_text(
        spark.createDataFrame([*enumerate(docs)], "doc_id long, text string"), spark.createDataFrame([*enumerate(items)], "item_id long, text string"), window=4
    )
    for row in found.collect():
        words, hit, names = docs[row.doc_id].split(), set(), set()
        for name, item in enumerate(items):
            item = item.split()
            for at in range(max(1, len(item) - 3) if item else 0):
                part = item[at : at + 4]
                for start in range(len(words)):
                    if words[start : start + len(part)] == part:
                        hit.update(range(start, start + len(part)))
                        names.add(str(name))
        assert (row.contamination.n_words, row.contamination.n_hit, row.contamination["items"]) == (len(words), len(hit), sorted(names))


def test_targets_of_sources(spark):
    sizes = {"a": 100, "b": 5, "c": 30, "d": 400, None: 7}
    docs = spark.createDataFrame([(i, " ".join(["w"] * n), s) for i, (s, n) in enumerate(sizes.items())], "doc_id long, text string, source string")
    weights, left = dict(zip(sizes, [3, 1, 2, 3, 1])), 1.5 * sum(sizes.values())
    targets: dict = {}
    while True:
        shares = {s: left * w / sum(weights.values()) for s, w in weights.items()}
        full = [s for s, share in shares.items() if share > 2 * sizes[s]]
        if not full:
            break
        for s in full:
            targets[s] = 2 * sizes[s]
            left -= targets[s]
            del weights[s]
    found = {r.source: r.target for r in mixing.mix_sources(docs).collect()}
    assert found == {s: pytest.approx(t) for s, t in (targets | shares).items()}


def test_cheapest_reading_of_a_word():
    model = toxicity.CharacterModel({"  i": 9, " id": 9, "idi": 9, "dio": 8, "iot": 8, "ot ": 9, "  l": 5, " lo": 5, "lot": 4, "dot": 3})

    def cheapest(word: str) -> float:
        ways = []
        for before, c in zip(" " + word, word):
            skip = toxicity.REPEAT if c == before else toxicity.UNLIKELY_SKIP if c.isalnum() else toxicity.SEPARATOR
            letters = [(c, 0.0)] if c.isalpha() else [(x, toxicity.IMITATION) for x in toxicity.IMITATES.get(c, "")]
            ways.append([("", skip), *letters])
        return min(sum(cost for _, cost in way) + cost_of("".join(c for c, _ in way)) for way in product(*ways))

    def cost_of(text: str) -> float:
        padded = f"  {text} "
        return sum(model.cost(padded[at : at + 2], padded[at + 2]) for at in range(len(text) + 1))

    def cost_of_reading(word: str, text: str) -> float:
        """Least cost of reading exactly ``text`` in a word of letters."""
        best = {0: 0.0}
        for before, c in zip(" " + word, word):
            skip = toxicity.REPEAT if c == before else toxicity.UNLIKELY_SKIP
            after = {at: cost + skip for at, cost in best.items()}
            for at, cost in best.items():
                if at < len(text) and text[at] == c:
                    after[at + 1] = min(after.get(at + 1, math.inf), cost)
            best = after
        return best[len(text)] + cost_of(text)

    words = ["iidiot", "idddiot", "iiddiioott", "lloott", "idiot", "aa", "ddot", "lot"]
    together = toxicity.restore_all(words, model)
    for word in words:
        assert together[word] == toxicity.restore(word, model)
        assert cost_of_reading(word, together[word]) == pytest.approx(cheapest(word))
    assert {toxicity.restore(w, model) for w in ("1d1ot", "i.d.i.o.t", "id!0t")} == {"idiot"}


def test_posterior_of_languages(spark):
    labelled = [("the cat and the dog", "en"), ("der hund und die katze", "de"), ("the sun", "en")]
    docs = [(1, "the dog", "x"), (2, "die und", "x"), (3, "hund", "y")]
    names, logs = ["de", "en"], []
    for name in names:
        counts = 0.5 + sum(language.trigrams(t) for t, lang in labelled if lang == name)
        logs.append(np.log(counts / counts.sum() * language.BUCKETS))
    own = {i: np.array([language.trigrams(t) @ x for x in logs]) * language.WEIGHT for i, t, _ in docs}
    best = {i: np.eye(2)[x.argmax()] for i, x in own.items()}
    above = (sum(best.values()) + 1) / (len(docs) + 2)  # of the corpus
    for _ in range(2):  # of the empty suffix and domain, which all documents share
        above = (sum(best.values()) + language.SMOOTHING * above) / (len(docs) + language.SMOOTHING)
    expected = {}
    for i, _, host in docs:
        others = sum((best[j] for j, _, h in docs if h == host and j != i), np.zeros(2))
        prior = (others + language.SMOOTHING * above) / (others.sum() + language.SMOOTHING)
        chances = np.exp(own[i]) * prior
        expected[i] = (names[chances.argmax()], pytest.approx(chances.max() / (chances.sum() + language.UNKNOWN), rel=1e-4))
    table = spark.createDataFrame(docs, "doc_id long, text string, host string")
    found = language.identify_language(table, spark.createDataFrame(labelled, "text string, lang string"), F.col("text"), F.col("host"))
    assert {r.doc_id: (r.language, r.probability) for r in found.collect()} == expected
