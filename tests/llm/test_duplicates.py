"""Near-duplicates, repeated bytes and components against brute force over small made-up rows."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from logtally.llm import blocks, embeddings, graph, repeats, simhash

SCHEMA = "doc_id long, text string, code long, component string"


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 7))) for _ in range(400)]
    base = [" ".join(rng.choices(words, k=rng.choice([1, 30, 300]))) for _ in range(40)]
    near = [t.replace(" ", "  ", 1) + " end" for t in base[:15]]
    shared = base[3][:900]
    return [None, "", " \t", *base, *base[:10], *near, "x " + shared + " y", shared * 2, "ab" * 900]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Extra columns carry names that the operators use themselves."""
    rows = [(i, t, 7, "own") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, (None, texts[5], 7, "own"), (4, texts[4], 7, "own")], SCHEMA)


def brute_components(n, linked):
    root = list(range(n))
    for i in range(n):
        for j in range(i):
            if linked(i, j):
                a, b = sorted((root[i], root[j]))
                root = [a if r == b else r for r in root]
    return root


def test_close_codes_finds_all_pairs():
    rng = np.random.default_rng(1)
    codes = rng.integers(0, 1 << 63, 500, dtype=np.uint64)
    codes[250:] = codes[:250] ^ (np.uint64(1) << rng.integers(0, 64, 250).astype(np.uint64))
    codes = codes[np.argsort(simhash.gray_rank(codes))]
    close = np.bitwise_count(codes[:, None] ^ codes[None]) <= 4
    i, j = simhash.close_codes(codes, None, 4)
    assert {*zip(i.tolist(), j.tolist())} == {*zip(*(x.tolist() for x in np.nonzero(np.triu(close, 1))))}
    i, j = simhash.close_codes(codes[:100], codes[100:], 4)
    assert len(i) == close[:100, 100:].sum()


@pytest.mark.parametrize("block", [3, 2048])
def test_near_duplicates_match_all_pairs(docs, texts, block, monkeypatch):
    link = simhash.link_fingerprints
    monkeypatch.setattr(simhash, "link_fingerprints", lambda codes, bits: link(codes, bits, block))
    found = simhash.near_duplicates(docs).collect()
    assert len(found) == len(texts) + 2
    codes = [simhash.fingerprint(t) for t in texts]
    root = brute_components(len(texts), lambda i, j: (codes[i] ^ codes[j]).bit_count() <= 4)
    for row in found:
        if row.doc_id is not None:
            assert (row.fingerprint, row.component_id) == (f"{codes[row.doc_id]:016x}", root[row.doc_id])


@pytest.mark.parametrize("agree", [1, 2, 3, 4])
def test_any_number_of_slices_gives_the_same_links(spark, monkeypatch, agree):
    monkeypatch.setattr(simhash, "plan_slices", lambda codes, bits, group: agree)
    rng = np.random.default_rng(agree)
    codes = rng.integers(0, 1 << 63, 300, dtype=np.uint64)
    for at in range(100, 300):  # up to five differing bits
        codes[at] = codes[at - 100] ^ np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 64, 5).astype(np.uint64))
    root = brute_components(300, lambda i, j: (int(codes[i]) ^ int(codes[j])).bit_count() <= 4)
    table = spark.createDataFrame([(c,) for c in codes.view(np.int64).tolist()], "code long")
    found = {r.code: r.component for r in simhash.link_fingerprints(table).collect()}
    groups = {(root[i], found.get(c, c)) for i, c in enumerate(codes.view(np.int64).tolist())}
    assert len(groups) == len(set(root)) == len({c for _, c in groups})


def test_more_slices_for_more_codes():
    assert [simhash.plan_slices(n, 4, 2048) for n in (0, 10**6, 10**8, 10**10, 10**13)] == [1, 1, 2, 3, 4]


def test_planted_passages_are_removed_everywhere(spark):
    """400 bytes that five documents share are cut out of all of them; 399 shared bytes stay."""
    draw = random.Random(8)
    passage, short = ("".join(draw.choices("abcdefgh ", k=n)) for n in (400, 399))
    own = ["".join(draw.choices("ijklmnop ", k=500)) for _ in range(8)]
    texts = [f"{own[i][:390]}{i}{passage if i < 5 else short}{i}{own[i][390:]}" for i in range(8)]
    found = repeats.remove_repeats(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string"))
    removed = {r.doc_id: [(s.start, s.end) for s in r.spans] for r in found.collect()}
    assert removed == {i: [(391, 791)] if i < 5 else [] for i in range(8)}


def test_empty_tables(docs):
    none = docs.where("false")
    assert simhash.near_duplicates(none).count() == 0
    assert repeats.remove_repeats(none).count() == 0


def test_rows_of_a_common_key_stay_in_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(repeats, "OFTEN", 50)
    rows = spark.range(400, numPartitions=4).selectExpr("id", "if(id % 4 < 3, -1, id) as key")
    groups = rows.groupBy("key").agg(F.count("*").alias("times")).where("key % 8 != 3")
    found = repeats.rows_in(rows, groups, repeats.commonest(groups, ["key"]), ["key"])
    placed = found.withColumn("task", F.spark_partition_id()).collect()
    assert sorted(r.id for r in placed) == [i for i in range(400) if i % 8 != 3]
    assert max(Counter(r.task for r in placed if r.key == -1).values()) == 75


@pytest.mark.parametrize("often", [1, 2])
def test_texts_with_many_copies_are_removed_like_others(spark, monkeypatch, often):
    """Copied texts, one that shares a passage with them, one that shares nothing, and short and null copies."""
    monkeypatch.setattr(repeats, "OFTEN", often)
    draw = random.Random(9)
    copy, own, alone = ("".join(draw.choices("abcdefgh ", k=900)) for _ in range(3))
    texts = [copy] * 3 + [own[:300] + copy[200:700] + own[300:], alone, "short", "short", "short", None, None, None]
    found = repeats.remove_repeats(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string"))
    removed = {r.doc_id: [(s.start, s.end) for s in r.spans] for r in found.collect()}
    assert removed == {i: [(0, 900)] if i < 3 else [(300, 800)] if i == 3 else [] for i in range(11)}


@pytest.mark.parametrize("block", [2, 16_384])
def test_removed_bytes_match_brute_force(spark, texts, block, monkeypatch):
    length, find = 100, repeats.repeated_runs
    monkeypatch.setattr(repeats, "repeated_runs", lambda d, t, n: find(d, t, n, block))
    data = [(t or "").encode() for t in texts]
    times = Counter(b[s : s + length] for b in data for s in range(len(b) - length + 1))
    found = repeats.remove_repeats(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string"), length=length)
    for row in found.collect():
        b, cut = data[row.doc_id], set()
        for s in range(len(b) - length + 1):
            if times[b[s : s + length]] > 1:
                cut.update(range(s, s + length))
        assert bytes(row.kept) == bytes(c for k, c in enumerate(b) if k not in cut)
        assert sum(s.end - s.start for s in row.spans) == len(cut)
        assert row.n_bytes == len(b)


def test_long_texts_are_looked_at_in_portions(monkeypatch):
    data = hashlib.sha512(b"1").digest() * 40
    whole = {(int(f) + k) for f, n, *_ in zip(*next(repeats._runs(data, 100)), strict=True) for k in range(n)}
    monkeypatch.setattr(repeats, "PORTION", 700)
    parts = [(int(f) + k) for part in repeats._runs(data, 100) for f, n, *_ in zip(*part, strict=True) for k in range(n)]
    assert sorted(parts) == sorted(whole) == list(range(len(data) - 99))


def test_embeddings_match_all_pairs(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(60, 16))
    rows = [*centres, *(centres[:30] + rng.normal(scale=0.05, size=(30, 16))), *centres[:5] * 2.0, *centres[:4]]
    vectors = [[float(x) for x in r] for r in rows]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0] * 3]
    found = embeddings.link_embeddings(
        spark.createDataFrame([*enumerate(vectors + odd), (None, vectors[0])], "vec_id long, embedding array<double>"), recall=0.9999
    )
    found = {r.vec_id: (r.n_links, r.component_id) for r in found.collect()}
    unit = np.array(rows) / np.linalg.norm(rows, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    root = brute_components(len(rows), lambda i, j: near[i, j])
    assert [found[i] for i in range(len(rows))] == [(int(near[i].sum()) - 1, root[i]) for i in range(len(rows))]
    assert all(found[len(rows) + k] == (0, len(rows) + k) for k in range(len(odd)))


def test_embeddings_of_several_lengths(spark):
    rng = np.random.default_rng(3)
    long, short = rng.normal(size=(40, 16)).tolist(), rng.normal(size=(10, 8)).tolist()
    vectors = [*long, long[0], *short, short[0], [2.0]]
    table = spark.createDataFrame([*enumerate(vectors)], "vec_id long, embedding array<double>")
    found = {r.vec_id: (r.n_links, r.component_id) for r in embeddings.link_embeddings(table, threshold=0.99).collect()}
    assert {i: x for i, x in found.items() if x[0]} == {0: (1, 0), 40: (1, 0), 41: (1, 41), 51: (1, 41)}
    assert len(found) == len(vectors)


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 60).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b"))
    links = links.union(spark.createDataFrame([(100, 101), (102, 101), (5, 5), (None, 3)], "a long, b long"))
    found = {r.node: r.component for r in graph.connected_components(links).collect()}
    assert found == {**{k: 0 for k in range(60)}, 100: 100, 101: 100, 102: 100}


def test_every_pair_of_a_group_meets_once(spark):
    rows = spark.range(50).select(F.lit(1).alias("k"), "id")
    dealt = blocks.pair_blocks(rows, "k", F.col("id"), 10).collect()
    meet = Counter()
    for lo, hi in {(r.lo, r.hi) for r in dealt}:
        held = [r for r in dealt if (r.lo, r.hi) == (lo, hi)]
        meet.update((a.id, b.id) for a in held for b in held if a.id < b.id and (lo == hi or a.part != b.part))
    assert len(meet) == 50 * 49 // 2 and set(meet.values()) == {1}
