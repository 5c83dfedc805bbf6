"""The command line runs jobs from explicit paths and saves their results."""

import os

import pytest

from logtally.__main__ import jobs, main
from logtally.plans import courses


def test_saves_a_job_run_on_explicit_paths(spark, data_root, scratch):
    log = os.path.join(data_root, "sf0.001", "course_visits.parquet")
    out = os.path.join(scratch, "top")
    assert main(["top_teachers_per_subject", "--log", log, "--set", "n=2", "--save", out]) == 0
    saved = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    assert saved == sorted(tuple(r) for r in courses.top_teachers_per_subject(spark, log=log, n=2).collect())
    assert max(r[3] for r in saved) == 2


def test_rejects_an_option_the_job_does_not_take(data_root):
    with pytest.raises(SystemExit):
        main(["word_count", "--tables", os.path.join(data_root, "sf0.001"), "--rules", "x"])
