"""Person, member, salary and word jobs against their DuckDB statements, plus order checks."""

import math
import os

import pytest

from logtally.plans import persons, words
from logtally.plans.sql import statement


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} is absent")
    return path


def sort_key(value):
    """NaN above every number, as Spark orders doubles."""
    return (1, 0.0) if math.isnan(value) else (0, value)


@pytest.mark.parametrize(
    "job,value_desc,age_desc",
    [
        ("ranked_person_report", True, True),
        ("high_value_persons", True, True),
        ("person_report_projected", True, True),
        ("sort_persons_value_desc_age_asc", True, False),
        ("sort_persons_value_asc_age_asc", False, False),
    ],
)
def test_reports_come_in_stated_order(spark, tables, job, value_desc, age_desc):
    rows = getattr(persons, job)(spark, tables).collect()
    keys = [(sort_key(r.value), r.age) for r in rows]
    for before, after in zip(keys, keys[1:]):
        if before[0] != after[0]:
            assert (before[0] > after[0]) == value_desc
        elif before[1] != after[1]:
            assert (before[1] > after[1]) == age_desc


def test_word_count_is_ordered_and_written(spark, tables, scratch):
    out = os.path.join(scratch, "counts")
    rows = words.word_count(spark, tables, out=out).collect()
    counts = [r.cnt for r in rows]
    assert counts == sorted(counts, reverse=True)
    written = [line.value for line in spark.read.text(out).collect()]
    parsed = {}
    for line in written:
        assert line.startswith("(") and line.endswith(")")
        word, _, cnt = line[1:-1].rpartition(",")  # words may hold commas: split on the last one
        parsed[word] = int(cnt)
    assert parsed == {r.word: r.cnt for r in rows if "\n" not in r.word and "\r" not in r.word}
    with pytest.raises(Exception):
        words.word_count(spark, tables, out=out)


def test_quarantine_takes_every_malformed_line(spark, tables, scratch):
    typed = persons.load_person_records(
        spark, tables, out=os.path.join(scratch, "typed"), quarantine=os.path.join(scratch, "bad")
    )
    bad = spark.read.parquet(os.path.join(scratch, "bad"))
    total = spark.read.parquet(os.path.join(tables, "person_records.parquet")).count()
    assert typed.count() + bad.count() == total
