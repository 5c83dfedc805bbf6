"""Jobs that derive visits, reports, indexes and cleaner tables, against statements and hand-written rows."""

import datetime as dt
import os

import pytest

from logtally.plans import access, clients, courses, logs, words
from logtally.plans.sql import statement

JOBS = [
    courses.first_and_last_visit_per_teacher,
    courses.teacher_trend_by_week,
    courses.subject_reports,
    access.merged_ip_rules,
    access.subject_share_by_province,
    clients.client_sessions,
    clients.teachers_viewed_together,
    logs.deduplicated_access_log,
    words.notes_search_index,
]


def write_log(spark, folder, lines):
    """An access log of made-up lines, received in the order given."""
    rows = [(i, line, dt.datetime(2026, 3, 2)) for i, line in enumerate(lines)]
    spark.createDataFrame(rows, "record_id long, line string, received_at timestamp").write.parquet(folder)
    return folder


def test_sessions_split_after_the_pause_only(spark, scratch):
    times = [1800, 3600, 3600, 5401, 9000, 3599]  # 3600 to 5401 is one second too long
    log = write_log(spark, f"{scratch}/log", [f"{t}|0.0.0.1|h|u{t % 2}" for t in times] + ["x|0.0.0.1", "7|0.0.0.2"])
    found = clients.client_sessions(spark, log=log).selectExpr(
        "ip_num", "unix_seconds(session_start)", "unix_seconds(session_end)", "hits", "urls"
    )
    assert sorted(map(tuple, found.collect())) == [(1, 1800, 3600, 4, 2), (1, 5401, 5401, 1, 1), (1, 9000, 9000, 1, 1), (2, 7, 7, 1, 0)]


def test_pages_viewed_together_count_clients_once(spark, scratch):
    requests = [(1, "http://b.x/t"), (1, "http://a.x/t?q=/z"), (1, "http://a.x/t"), (2, "http://a.x/t#f"), (2, "http://b.x/t"), (3, "http://a.x/"), (3, "b.x/t")]
    log = write_log(spark, f"{scratch}/log", [f"1|0.0.0.{c}|h|{url}" for c, url in requests])
    assert [tuple(r) for r in clients.teachers_viewed_together(spark, log=log).collect()] == [("a", "t", "b", "t", 2)]


def test_merged_rules_join_overlapping_and_adjacent_ranges(spark, scratch):
    top = 2**63 - 1
    rules = [(1, 5, "p"), (6, 9, "p"), (2, 3, "p"), (2, 3, "p"), (11, 12, "p"), (10, 10, "q"), (9, 1, "q"), (20, top, "p"), (30, top, "p")]
    lines = [(i, f"a|b|{s}|{e}|c|d|{p}|r") for i, (s, e, p) in enumerate(rules)]
    spark.createDataFrame(lines, "rule_id long, line string").write.parquet(f"{scratch}/rules")
    found = access.merged_ip_rules(spark, rules=f"{scratch}/rules").collect()
    assert sorted(map(tuple, found)) == [("p", 1, 9, 3), ("p", 11, 12, 1), ("p", 20, top, 2), ("q", 10, 10, 1)]


def test_weekly_trend_ends_one_week_after_the_last_view(spark, scratch):
    days = {"a": [2, 2, 8, 9], "b": [2, 23], "c": [22]}
    visits = [(1, f"http://s.x/{t}", dt.datetime(2026, 3, d, 12)) for t, seen in days.items() for d in seen]
    spark.createDataFrame(visits, "visit_id long, url string, visited_at timestamp").write.parquet(f"{scratch}/log")
    found = courses.teacher_trend_by_week(spark, log=f"{scratch}/log").collect()
    weeks = sorted((r.teacher, r.week.day, r.cnt, r.prev_cnt, r.change) for r in found)
    assert weeks == [("a", 2, 3, 0, 3), ("a", 9, 1, 3, -2), ("a", 16, 0, 1, -1), ("b", 2, 1, 0, 1), ("b", 9, 0, 1, -1), ("b", 23, 1, 0, 1), ("c", 16, 1, 0, 1), ("c", 23, 0, 1, -1)]


def test_each_subject_has_a_report_of_its_own(spark, scratch):
    urls = ["http://007.x/a", "http://007.x/b", "http://007.x/b", "http://Ab.x/a", "http://ab.x/a", "http://.x/a"]
    spark.createDataFrame([(u,) for u in urls], "url string").write.parquet(f"{scratch}/log")
    found = courses.subject_reports(spark, log=f"{scratch}/log", out=f"{scratch}/out")
    assert {r.subject for r in found.collect()} == {"007", "Ab", "ab", ""}
    reports = [p for p in os.listdir(f"{scratch}/out") if p.startswith("report=")]
    assert len(reports) == 4
    (report,) = (p for p in reports if p.startswith("report=007"))
    rows = spark.read.parquet(f"{scratch}/out/{report}").collect()
    assert [(r.rn, r.teacher, r.cnt, round(r.share, 3)) for r in rows] == [(1, "b", 2, 0.667), (2, "a", 1, 0.333)]


def test_deduplicated_log_can_be_read_by_other_jobs(spark, data_root, scratch):
    tables = os.path.join(data_root, "sf0.001")
    once = logs.deduplicated_access_log(spark, tables, out=f"{scratch}/once")
    again = logs.deduplicated_access_log(spark, log=f"{scratch}/once")
    assert sorted(once.collect()) == sorted(again.collect())
    assert access.redelivered_records(spark, log=f"{scratch}/once").count() == 0


def test_text_import_sets_malformed_lines_aside(spark, scratch):
    text = "5|i|h|u|200|7|a|more\r\n86400|-|||404|0|\rx|i|h|u|200|7|a\n1|i|h|u|200|7\n1|i|h|u||7|a\n\n"
    os.mkdir(f"{scratch}/text")
    with open(f"{scratch}/text/log.txt", "w", encoding="utf-8", newline="") as file:
        file.write(text)
    found = logs.import_text_access_log(spark, f"{scratch}/text", out=f"{scratch}/out", quarantine=f"{scratch}/bad")
    rows = sorted(tuple(r) for r in found.selectExpr("unix_seconds(event_time)", "ip", "host", "url", "status", "bytes", "agent").collect())
    assert rows == [(5, "i", "h", "u", 200, 7, "a"), (86400, "-", "", "", 404, 0, "")]
    assert {"day=1970-01-01", "day=1970-01-02"} <= set(os.listdir(f"{scratch}/out"))
    assert spark.read.parquet(f"{scratch}/bad").groupBy("reason").count().count() == 3
