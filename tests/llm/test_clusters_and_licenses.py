"""Clusters of vectors against plain k-means, and licences in texts made up for the tests."""

import hashlib
import math

import numpy as np
import pytest

from logtally.llm import licenses
from logtally.llm.centroids import Centroids, cluster_vectors, nearest


def plain(vectors: np.ndarray, points: np.ndarray) -> np.ndarray:
    return ((vectors[:, None] - points[None]) ** 2).sum(axis=2)


def means(vectors: np.ndarray, near: np.ndarray, before: np.ndarray) -> np.ndarray:
    return np.array([vectors[near == k].sum(axis=0) // (near == k).sum() if (near == k).any() else p for k, p in enumerate(before)])


@pytest.mark.parametrize("rows,clusters,size", [(300, 12, 3), (50, 1, 2), (200, 40, 2), (400, 8, 30)])
def test_bounds_never_change_the_nearest_centroid(rows, clusters, size):
    vectors = np.random.default_rng(rows).integers(-4, 5, (rows, size))  # few values, so many ties
    now = Centroids(vectors[:clusters])
    state = np.zeros(rows, int), np.full(rows, min(1, clusters - 1)), np.full(rows, np.inf), np.zeros(rows)
    for _ in range(6):
        state = nearest(vectors, *state, now)
        assert (state[0] == plain(vectors, now.points).argmin(axis=1)).all()
        now = Centroids(means(vectors, state[0], now.points), now.points)


def test_clusters_equal_plain_rounds(spark):
    draw = np.random.default_rng(1)
    good = {i: [float(x) for x in draw.normal(size=4).round(1)] for i in range(200)} | {500: [0.5] * 4, 501: [0.5] * 4}
    bad = [(600, None), (601, []), (602, [1.0] * 3), (603, [1.0, None, 1.0, 1.0]), (604, [math.nan] * 4), (605, [math.inf] * 4), (606, [1e300] * 4)]
    table = spark.createDataFrame([(i, v, 1.5, "x") for i, v in [*good.items(), *bad]], "vec_id long, embedding array<double>, near double, cluster string")
    found, points = cluster_vectors(table, clusters=5, rounds=4, dimensions=4)
    ids = sorted(good, key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())
    vectors = np.array([[math.floor(1024 * x) for x in good[i]] for i in ids])
    expected = vectors[:5]
    for _ in range(4):
        expected = means(vectors, plain(vectors, expected).argmin(axis=1), expected)
    distances = plain(vectors, expected)
    assert points.tolist() == expected.tolist()
    assert {r.vec_id: (r.cluster, r.distance) for r in found.collect()} == {i: (int(d.argmin()), int(d.min())) for i, d in zip(ids, distances, strict=True)}


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(1, [0.0, 1.0]), (1, [0.0, 1.0]), (None, [2.0, 2.0])], "vec_id long, embedding array<float>")
    found, points = cluster_vectors(table, dimensions=2)
    assert found.count() == 3 and len(points) == 3 and found.where("distance > 0").count() == 0
    found, points = cluster_vectors(table.where("false"), dimensions=2)
    assert found.columns == ["vec_id", "cluster", "distance"] and found.count() == len(points) == 0


@pytest.mark.parametrize(
    "text,families,restricts",
    [
        ("MIT", {"mit"}, 0.1),
        ("MIT AND GPL-3.0-only OR Apache-2.0", {"mit", "gpl", "apache"}, 0.2),
        ("MIT and (GPL-3.0-only or Apache-2.0)", {"mit", "gpl", "apache"}, 0.2),
        ("GPL-2.0-only WITH Classpath-exception-2.0 AND MIT", {"gpl", "mit"}, 0.48),
        ("GPL-2.0-only AND MIT */ OR CC0-1.0", {"gpl", "mit"}, 0.6),
        ("(LicenseRef-own", {"other"}, 0.5),
        ("MIT OR", {"mit"}, 0.1),
        ("MIT AND (", {"mit"}, 0.1),
        ("MIT) OR x", {"mit"}, 0.1),
        ("MIT.\nAND GPL-2.0", {"mit"}, 0.1),
    ],
)
def test_license_expressions(text, families, restricts):
    value, names, _ = licenses.evaluate(text)
    assert (names, value) == (families, pytest.approx(restricts))


@pytest.mark.parametrize("text", ["", "OR MIT", ") MIT", "*", "()"])
def test_no_license_expression(text):
    assert licenses.evaluate(text) is None


def test_licenses_in_texts(spark):
    texts = {
        1: "Licensed under CC BY-NC 4.0. All rights reserved! all  rights, RESERVED",
        2: "é # SPDX-License-Identifier: (MIT OR GPL-2.0-only)\nGNU Lesser General Public License",
        3: None,
        4: "",
        5: "all rights are reserved, cc bye",
        6: "word " * 200_000 + "cc by",
    }
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in [*texts.items(), (5, texts[5])]], "doc_id long, text string, found int, licenses string")
    rows = [(r.doc_id, r.licenses) for r in licenses.find_licenses(docs).collect()]
    assert sorted(i for i, _ in rows) == [1, 2, 3, 4, 5, 5, 6]
    found = {i: [(p.label, p.base, p.word) for p in x.found] for i, x in rows}
    assert sorted(found[1]) == [("cc-by", True, 2), ("cc-by-nc", False, 2), ("reserved", True, 7), ("reserved", True, 10)]
    assert sorted(found[2]) == [("gpl", False, 1), ("gpl", True, 12), ("lgpl", False, 11), ("mit", False, 1)]
    assert found[3] == found[4] == found[5] == [] and found[6] == [("cc-by", True, 200_000)]
    tag = next(p for p in dict(rows)[2].found if p.label == "mit")
    assert texts[2][tag.start : tag.end] == "SPDX-License-Identifier: (MIT OR GPL-2.0-only)"
    assert {i: (x.n_words, x.restricts) for i, x in rows if i in (3, 5)} == {3: (0, 0.0), 5: (6, 0.0)}
    assert licenses.find_licenses(docs.where("false")).count() == 0
