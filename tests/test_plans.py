"""Physical plans: the shapes that make the jobs scale."""

import contextlib
import io
import os
import re

import pytest

from logtally.plans import access, courses, persons, words


def plan_of(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain("formatted")
    return buffer.getvalue()


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.001")


def read_schema(plan: str, table: str) -> str:
    match = re.search(rf"{table}\.parquet\]\n(?:PushedFilters: [^\n]*\n)?ReadSchema: (struct<[^\n]*>)", plan)
    assert match, f"no scan of {table}"
    return match.group(1)


def test_range_jobs_plan_hash_joins_without_nested_loops(spark, tables):
    for job in (access.hits_by_province, access.ip_range_join, access.matched_hits_by_province, access.hits_per_rule):
        plan = plan_of(job(spark, tables))
        assert "NestedLoop" not in plan
        assert "BroadcastHashJoin" in plan
        assert "Python" not in plan


def test_per_group_top_k_limits_before_the_exchange(spark, tables):
    plan = plan_of(courses.top_teachers_per_subject(spark, tables))
    assert "WindowGroupLimit" in plan and "Partial" in plan
    assert read_schema(plan, "course_visits") == "struct<url:string>"


def test_scans_read_only_needed_columns(spark, tables):
    assert read_schema(plan_of(access.hits_by_province(spark, tables)), "access_records") == "struct<line:string>"
    assert read_schema(plan_of(words.word_count(spark, tables)), "text_lines") == "struct<value:string>"
    report = plan_of(persons.geometric_mean_value_by_age(spark, tables))
    assert read_schema(report, "person_records") == "struct<line:string>"


def test_only_the_sql_function_runs_python(spark, tables):
    assert "ArrowEvalPython" in plan_of(access.hits_by_province_ranked(spark, tables))
    for job in (access.hits_by_province, access.top_teachers_per_province, courses.teacher_popularity, words.top_words_per_file):
        assert "Python" not in plan_of(job(spark, tables))


def test_daily_filter_reaches_the_scan(spark, tables):
    plan = plan_of(courses.daily_top_teachers_per_subject(spark, tables))
    assert re.search(r"PushedFilters: \[IsNotNull\(visited_at\)\]", plan)
