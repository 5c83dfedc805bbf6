"""Course-log jobs against their DuckDB statements, on generated and odd-row tables."""

import os

import pytest

from logtally.plans import courses
from logtally.plans.sql import statement
from tests.oracle import assert_same_rows

JOBS = [
    "subject_teacher_counts",
    "top_teachers_per_subject",
    "bottom_teachers_per_subject",
    "distinct_subjects",
    "top_teacher_pairs_overall",
    "teachers_in_several_subjects",
    "daily_top_teachers_per_subject",
    "teacher_popularity",
    "ingest_course_visits",
    "visits_per_subject",
    "nested_top_teachers",
]


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} is absent")
    return path


def test_stored_counts_follow_a_changed_log(spark, tables, scratch):
    store = os.path.join(scratch, "pair_counts")
    log = os.path.join(scratch, "log")
    visits = spark.read.parquet(os.path.join(tables, "course_visits.parquet"))
    visits.write.parquet(log)
    before = courses.top_teachers_in_subject(spark, log=log, subject="datasys", store=store).collect()
    visits.write.mode("append").parquet(log)  # the log doubles
    after = courses.top_teachers_in_subject(spark, log=log, subject="datasys", store=store).collect()
    assert [r.cnt * 2 for r in before] == [r.cnt for r in after]


def test_colocated_bottom_teachers_agree(spark, tables):
    plain = sorted(courses.bottom_teachers_per_subject(spark, tables).collect())
    assert sorted(courses.bottom_teachers_per_subject(spark, tables, colocate=True).collect()) == plain


def test_unknown_subject_gives_no_rows(spark, tables):
    assert courses.top_teachers_in_subject(spark, tables, subject="no-such-subject").count() == 0


def test_teacher_popularity_is_ordered_and_complete(spark, tables):
    rows = courses.teacher_popularity(spark, tables).collect()
    counts = [r.cnt for r in rows]
    assert counts == sorted(counts, reverse=True)
    assert sum(counts) == spark.read.parquet(os.path.join(tables, "course_visits.parquet")).count()


def test_nested_top_teachers_agree_with_flat_ranking(spark, tables):
    flat = {}
    for r in courses.top_teachers_per_subject(spark, tables).collect():
        flat.setdefault(r.subject, []).append((r.rn, r.teacher, r.cnt))
    nested = {r.subject: [(i.teacher, i.cnt) for i in r["items"]] for r in courses.nested_top_teachers(spark, tables).collect()}
    assert nested == {s: [(t, c) for _, t, c in sorted(v)] for s, v in flat.items()}


def test_replicate_multiplies_every_url(spark, tables, scratch):
    out = os.path.join(scratch, "copies")
    copies = courses.replicate_course_log(spark, tables, copies=3, out=out)
    assert_same_rows(copies, tables, statement("replicate_course_log"))
    parts = sorted(p for p in os.listdir(out) if p.startswith("part-"))
    with open(os.path.join(out, parts[0]), "rb") as handle:
        assert handle.read().endswith(b"\r\n")
    lines = spark.read.option("lineSep", "\r\n").text(out)
    assert lines.count() == 3 * spark.read.parquet(os.path.join(tables, "course_visits.parquet")).count()


def test_stored_counts_ignore_an_interrupted_write(spark, scratch):
    import os

    from logtally.sources.tables import version_tag

    log, store = os.path.join(scratch, "log"), os.path.join(scratch, "store")
    rows = [(i, "http://math.example.org/" + "ab"[i % 3 == 0], None) for i in range(9)]
    spark.createDataFrame(rows, "visit_id long, url string, visited_at timestamp").write.parquet(log)
    target = f"{store}/version={version_tag(spark, log)}"
    os.makedirs(f"{target}/_temporary")
    half = spark.createDataFrame([("math", "a", 1)], "subject string, teacher string, cnt long")
    half.write.parquet(f"{target}/epoch=0/attempt=a0")  # counts without a commit record
    for _ in range(2):
        top = courses.top_teachers_in_subject(spark, log=log, subject="math", store=store).collect()
        assert [tuple(r) for r in top] == [("math", "a", 6), ("math", "b", 3)]
    assert len(os.listdir(f"{target}/epoch=0")) == 2
