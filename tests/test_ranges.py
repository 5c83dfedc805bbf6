"""Range matching: bucket edges, misses, repeats and overlaps, against a brute-force join."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from logtally.operators.ranges import (
    OverlappingRangesError,
    assert_disjoint,
    overlapping_pairs,
    range_join,
    range_lookup,
    register_range_lookup,
)

RULES = [(10, 19, "A"), (20, 20, "B"), (65530, 65540, "C")]  # C crosses a 2**16 boundary
POINTS = [9, 10, 19, 20, 21, 65535, 65536, 65541]


def frames(spark, rules, points):
    r = spark.createDataFrame(rules, "lo bigint, hi bigint, label string")
    p = spark.createDataFrame([(i, v) for i, v in enumerate(points)], "pid int, x bigint")
    return r, p


def counts(rows, key):
    out = {}
    for row in rows:
        out[row[key]] = out.get(row[key], 0) + 1
    return out


def test_lookup_labels_every_point_once(spark):
    r, p = frames(spark, RULES, POINTS)
    got = range_lookup(p, r, "x", "lo", "hi", "label").collect()
    assert len(got) == len(POINTS)
    assert counts(got, "label") == {"A": 2, "B": 1, "C": 2, "未知": 3}


def test_lookup_without_broadcast_gives_same_labels(spark):
    r, p = frames(spark, RULES, POINTS)
    small = sorted((row.pid, row.label) for row in range_lookup(p, r, "x", "lo", "hi", "label").collect())
    shuffled = range_lookup(p, r, "x", "lo", "hi", "label", max_broadcast_rows=0).collect()
    assert sorted((row.pid, row.label) for row in shuffled) == small


def test_join_drops_misses_and_repeats_overlaps(spark):
    r, p = frames(spark, RULES + [(15, 20, "D")], POINTS)
    got = range_join(p, r, "x", "lo", "hi").collect()
    assert counts(got, "label") == {"A": 2, "B": 1, "C": 2, "D": 2}


def test_overlap_fails_the_lookup_check(spark):
    r, _ = frames(spark, RULES + [(15, 20, "D")], [])
    with pytest.raises(OverlappingRangesError):
        assert_disjoint(r, "lo", "hi", ["lo", "hi", "label"])
    pairs = overlapping_pairs(r, "lo", "hi", ["lo", "hi", "label"]).collect()
    assert sorted(tuple(x) for x in pairs) == [(10, 19, "A", 15, 20, "D"), (15, 20, "D", 20, 20, "B")]


def test_identical_and_inverted_rules_are_ignored_by_the_check(spark):
    r, p = frames(spark, RULES + [(10, 19, "A"), (30, 5, "Z")], POINTS)
    assert_disjoint(r, "lo", "hi", ["lo", "hi", "label"])


def test_no_rules_means_unknown(spark):
    r, p = frames(spark, [], POINTS)
    got = range_lookup(p, r, "x", "lo", "hi", "label").collect()
    assert counts(got, "label") == {"未知": len(POINTS)}
    assert range_join(p, r, "x", "lo", "hi").count() == 0


def test_sql_function_agrees_with_lookup(spark):
    r, p = frames(spark, RULES, POINTS + [None])
    register_range_lookup(spark, "label_of", r, "lo", "hi", "label")
    p.createOrReplaceTempView("points")
    by_sql = {row.pid: row.label for row in spark.sql("SELECT pid, label_of(x) AS label FROM points").collect()}
    by_join = {row.pid: row.label for row in range_lookup(p.where("x IS NOT NULL"), r, "x", "lo", "hi", "label").collect()}
    assert by_sql.pop(len(POINTS)) is None
    assert by_sql == by_join


ranges_strategy = st.lists(
    st.tuples(st.integers(0, 5000), st.integers(0, 3000), st.sampled_from("abc")), max_size=12
)


@settings(max_examples=15, deadline=None)
@given(ranges=ranges_strategy, points=st.lists(st.integers(-5, 9000), max_size=30))
def test_join_equals_brute_force(spark, ranges, points):
    rules = [(lo, lo + width, lab) for lo, width, lab in ranges]
    r, p = frames(spark, rules, points)
    got = sorted((row.pid, row.lo, row.hi, row.label) for row in range_join(p, r, "x", "lo", "hi").collect())
    want = sorted(
        (i, lo, hi, lab) for i, x in enumerate(points) for lo, hi, lab in rules if lo <= x <= hi
    )
    assert got == want


@settings(max_examples=8, deadline=None)
@given(ranges=ranges_strategy, points=st.lists(st.integers(-5, 9000), max_size=30))
def test_shuffled_join_equals_brute_force(spark, ranges, points):
    rules = [(lo, lo + width, lab) for lo, width, lab in ranges]
    r, p = frames(spark, rules, points)
    joined = range_join(p, r, "x", "lo", "hi", max_broadcast_rows=0)
    got = sorted((row.pid, row.lo, row.hi, row.label) for row in joined.collect())
    want = sorted((i, lo, hi, lab) for i, x in enumerate(points) for lo, hi, lab in rules if lo <= x <= hi)
    assert got == want


def test_results_do_not_depend_on_partitioning(spark):
    from logtally.operators.aggregates import count_by
    from logtally.operators.ranking import top_n_per_group

    rows = spark.createDataFrame([(f"g{i % 3}", f"k{i % 7}") for i in range(200)], "g string, k string")
    answers = set()
    for parts in (1, 3, 7):
        counts = count_by(rows.repartition(parts), "g", "k")
        answers.add(tuple(sorted(tuple(r) for r in top_n_per_group(counts, ["g"], "cnt", ["k"], 3).collect())))
    assert len(answers) == 1


def test_extreme_bounds_match_brute_force(spark):
    big = 2**62
    rules = [(-10, -1, "neg"), (big, big + 5, "high"), (0, 2**40, "wide")]
    points = [-5, -11, 0, 2**40, 2**40 + 1, big + 3, -(2**63), 2**63 - 1]
    r, p = frames(spark, rules, points)
    got = sorted((row.pid, row.label) for row in range_join(p, r, "x", "lo", "hi").collect())
    want = sorted((i, lab) for i, x in enumerate(points) for lo, hi, lab in rules if lo <= x <= hi)
    assert got == want
    labels = {row.pid: row.label for row in range_lookup(p, r, "x", "lo", "hi", "label").collect()}
    assert labels == {i: next((lab for lo, hi, lab in rules if lo <= x <= hi), "未知") for i, x in enumerate(points)}
    # one range over the whole 64-bit domain: its width overflows a long
    everything = spark.createDataFrame([(-(2**63), 2**63 - 1, "all")], "lo bigint, hi bigint, label string")
    assert range_join(p, everything, "x", "lo", "hi").count() == len(points)


def test_shuffled_lookup_keeps_every_row_of_a_hot_point(spark):
    from pyspark.sql import functions as F

    r, _ = frames(spark, RULES, [])
    # a third of the rows share one point
    points = spark.range(0, 3000).select(
        F.col("id").cast("int").alias("pid"),
        F.when(F.col("id") % 3 == 0, F.lit(15)).otherwise(F.col("id") * 37 % 70000).cast("bigint").alias("x"),
    )
    shuffled = range_lookup(points, r, "x", "lo", "hi", "label", max_broadcast_rows=0)
    broadcast = range_lookup(points, r, "x", "lo", "hi", "label")
    assert shuffled.count() == 3000
    assert sorted(tuple(row) for row in shuffled.collect()) == sorted(tuple(row) for row in broadcast.collect())
    assert shuffled.where("x = 15 AND label = 'A'").count() == 1000


def test_lookup_function_is_exact_next_to_nulls(spark):
    big = 2**60 + 1
    rules = spark.createDataFrame([(big, big, "one"), (1, 5, None)], "lo long, hi long, label string")
    register_range_lookup(spark, "exact_label", rules, "lo", "hi", "label", default="none")
    points = spark.createDataFrame([(big,), (None,), (big - 1,), (3,)], "p long").coalesce(1)
    found = {r.p: r.l for r in points.selectExpr("p", "exact_label(p) AS l").collect()}
    assert found == {big: "one", None: None, big - 1: "none", 3: None}
