"""Jobs on clients, pages, overlapping rules and searches, against statements, hand-written rows and plain versions."""

import datetime as dt
import ipaddress
import os
import random

import pytest
from pyspark.sql import functions as F

from logtally.operators.previous import latest_before
from logtally.operators.ranges import narrowest_pieces, range_lookup, with_successor
from logtally.plans import access, clients, pages, words
from logtally.plans.sql import statement
from logtally.streaming import access as streams
from logtally.streaming.runner import await_all
from tests.oracle import assert_same_rows

JOBS = [
    access.narrowest_rule_lookup,
    access.province_address_blocks,
    clients.weekly_client_retention,
    clients.busiest_hour_per_client,
    clients.suggested_teachers_per_client,
    pages.last_view_before_request,
    pages.failed_requests_by_page,
]


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_job_matches_statement(spark, data_root, job, tables):
    path = os.path.join(data_root, tables)
    if not os.path.isdir(path):
        pytest.skip(f"{path} is absent")
    assert_same_rows(job(spark, path), path, statement(job.__name__))


NOON = dt.datetime(2026, 3, 2, 12)


def write_log(spark, folder, rows):
    """An access log of made-up ``(record_id, line, received_at)`` rows."""
    spark.createDataFrame(rows, "record_id long, line string, received_at timestamp").coalesce(1).write.parquet(folder)
    return folder


def write_rules(spark, folder, rules):
    lines = [(i, f"a|b|{s}|{e}|c|d|{p}|r") for i, (s, e, p) in enumerate(rules)]
    spark.createDataFrame(lines, "rule_id long, line string").write.parquet(folder)
    return folder


def narrowest(point, rules):
    held = [(e - s, -s, p, s, e) for s, e, p in rules if s <= point <= e]
    return min(held)[2:] if held else None


def test_narrowest_range_equals_trying_all(spark):
    draw = random.Random(3)
    rules = [(s := draw.randrange(300), s + draw.choice([0, 1, 5, 40, 200, -3]), draw.choice("pqr")) for _ in range(80)]
    rules += [(-(2**63), 2**63 - 1, "all"), (2**63 - 2, 2**63 - 1, "end")]
    points = [*range(-3, 520), 2**63 - 1, 2**63 - 3, -(2**63)]
    table = spark.createDataFrame(rules + rules[:9], "snum long, enum long, province string")
    pieces = narrowest_pieces(table, "snum", "enum", "province").cache()
    ordered = sorted((r.snum, r.enum) for r in pieces.collect())
    assert all(before[1] < after[0] for before, after in zip(ordered, ordered[1:]))
    asked = spark.createDataFrame([(p,) for p in points], "point long")
    for most in (2_000_000, 0):  # broadcast, then shuffled
        found = range_lookup(asked, pieces, "point", "snum", "enum", "range", default=None, max_broadcast_rows=most)
        assert {r.point: r.range and tuple(r.range) for r in found.collect()} == {p: narrowest(p, rules) for p in points}


def test_rules_without_ranges_leave_all_rows_unknown(spark, scratch):
    rules = write_rules(spark, f"{scratch}/rules", [(9, 1, "p")])
    log = write_log(spark, f"{scratch}/log", [(1, "1|0.0.0.5", NOON), (1, "1|0.0.0.5", NOON)])
    found = access.narrowest_rule_lookup(spark, rules=rules, log=log)
    assert list(map(tuple, found.collect())) == [(1, 5, "未知", None, None)] * 2


def test_successors(spark):
    numbers = [5, 5, -(2**62), 7, 2**62, 6]
    found = with_successor(spark.createDataFrame([(n,) for n in numbers], "n long"), "n")
    assert sorted(map(tuple, found.collect())) == [(-(2**62), 5), (5, 6), (6, 7), (7, 2**62), (2**62, None)]


def test_address_blocks_are_the_fewest(spark, scratch):
    draw = random.Random(4)
    rules = [(s := draw.randrange(5000), s + draw.randrange(400), draw.choice("pqrstu")) for _ in range(40)]
    rules += [(0, 2**32 - 1, "all"), (2**32 - 3, 2**40, "top"), (-9, 2, "low"), (-9, -1, "none"), (2**32, 2**33, "none"), (7, 6, "none")]
    expected = set()
    for province in {p for _, _, p in rules} - {"none"}:
        parts = []
        for s, e, p in rules:
            if p == province:
                first, last = (ipaddress.IPv4Address(min(max(x, 0), 2**32 - 1)) for x in (s, e))
                parts += ipaddress.summarize_address_range(first, last)
        expected |= {(province, str(block), block.num_addresses) for block in ipaddress.collapse_addresses(parts)}
    found = [tuple(r) for r in access.province_address_blocks(spark, rules=write_rules(spark, f"{scratch}/rules", rules)).collect()]
    assert len(found) == len(expected) and set(found) == expected


def test_latest_value_before(spark):
    rows = [("a", 1, "x"), ("a", 2, None), ("a", 25, None), ("a", 26, "y"), ("a", 57, None), ("a", 58, None), ("b", 3, None), ("b", 40, "z")]
    table = spark.createDataFrame(rows, "key string, at long, value string")
    expected = {("a", 1): None, ("a", 2): "x", ("a", 25): "x", ("a", 26): "x", ("a", 57): "y", ("a", 58): "y", ("b", 3): None, ("b", 40): None}
    for width in (1, 10, 1000):
        found = latest_before(table, ["key"], F.floor(F.col("at") / width), ["at"], "value", "before")
        assert {(r.key, r.at): r.before for r in found.collect()} == expected


def test_views_before_requests(spark, scratch):
    noon = int(NOON.replace(tzinfo=dt.timezone.utc).timestamp())
    log = write_log(spark, f"{scratch}/log", [(i, f"{t}|0.0.0.1|h|http://s.x/{p}", NOON) for i, (t, p) in enumerate([(noon, "t?q=/z"), (noon + 1, "t"), (noon, "u"), (noon, "")])])
    seen = [(1, "t", -7200), (2, "t", 0), (4, "t#top", 0), (3, "t", 0), (9, "u", 5)]
    visits = [(i, f"http://s.y/{p}", NOON + dt.timedelta(seconds=s)) for i, p, s in seen] + [(8, "http://s.y/t", None)]
    spark.createDataFrame(visits, "visit_id long, url string, visited_at timestamp").write.parquet(f"{scratch}/visits")
    found = pages.last_view_before_request(spark, log=log, visits=f"{scratch}/visits")
    assert {r.record_id: r.visit_id for r in found.collect()} == {0: 1, 1: 4, 2: None}


def test_importance_of_a_small_site(spark, scratch):
    """One client goes from a to b, back to a and on to c, where no move leads on; d stands alone."""
    rows = [(i, f"{i}|0.0.0.{c}|h|http://s.x/{p}", NOON) for i, (c, p) in enumerate([(1, "a"), (1, "b"), (1, "a"), (1, "a"), (1, "c")])]
    found = pages.teacher_importance(spark, log=write_log(spark, f"{scratch}/log", [*rows, rows[1]]))
    other = 0.475 / (1 + 0.85 - 0.85 / 3)  # solves b = 0.05 + 0.85 (a / 2 + c / 3) with b = c and a = 1 - 2 b
    assert {r.teacher: r.importance for r in found.collect()} == pytest.approx({"a": 1 - 2 * other, "b": other, "c": other}, rel=1e-4)
    assert pages.teacher_importance(spark, log=write_log(spark, f"{scratch}/none", [(1, "1|0.0.0.1", NOON)])).count() == 0


def test_frequent_urls_among_very_many(spark, scratch):
    """Each thousandth request goes to one of two pages, all others to pages of their own or of a few clients."""
    number = F.col("id")
    url = F.when(number % 500 == 0, "hot").when(number % 500 == 7, "warm").otherwise(F.concat(F.lit("u"), number % 90_001))
    lines = spark.range(200_000).select(number.alias("record_id"), F.concat(F.lit("1|x|h|"), url, F.lit("|200")).alias("line"), F.lit(NOON).alias("received_at"))
    lines.write.parquet(f"{scratch}/log")
    found = {r.url: r.hits_est for r in pages.most_requested_urls(spark, log=f"{scratch}/log").collect()}
    assert found.keys() == {"hot", "warm"} and all(abs(n - 400) <= 20 for n in found.values())


def test_active_clients_of_any_days(spark, scratch):
    days = {0: range(200), 1: range(100, 400), 6: [1], 8: [999], 40: [5]}
    rows = [(1, f"{d * 86400 + 5}|0.0.{c // 256}.{c % 256}", NOON) for d, seen in days.items() for c in seen]
    found = clients.active_clients_by_day(spark, log=write_log(spark, f"{scratch}/log", rows), store=f"{scratch}/days")
    rows = {(r.day - dt.date(1970, 1, 1)).days: (r.clients_1d, r.clients_7d, r.clients_30d) for r in found.collect()}
    assert rows == {0: (200, 200, 200), 1: (300, 400, 400), 6: (1, 400, 400), 8: (1, 2, 401), 40: (1, 1, 1)}
    assert clients.active_clients_between(spark, f"{scratch}/days", "1970-01-02", "1970-01-09") == 302
    assert clients.active_clients_between(spark, f"{scratch}/days", "1980-01-01", "1980-01-02") == 0


def test_delays_are_those_of_rows_near_the_rank(spark, scratch):
    rules = write_rules(spark, f"{scratch}/rules", [(0, 9, "p")])
    rows = [(i, f"{1000}|0.0.0.1", dt.datetime(1970, 1, 1) + dt.timedelta(seconds=1000 + i / 4)) for i in range(-100, 19_900)]
    found = access.delivery_delay_by_province(spark, rules=rules, log=write_log(spark, f"{scratch}/log", rows)).collect()
    assert [(r.province, r.requests) for r in found] == [("p", 20_000)]
    for share, value in ((0.5, found[0].p50), (0.95, found[0].p95), (0.99, found[0].p99)):
        assert abs(value * 4 + 100 - share * 20_000) <= 20 and value * 4 == int(value * 4)


def test_search_prefers_rare_words_and_short_files(spark, scratch):
    files = {"short": "the cat", "long": "the cat " + "and " * 20, "rare": "the zebra", "none": "dog dog", "twice": "cat cat"}
    rows = [(i, name, text) for i, (name, text) in enumerate(files.items())]
    spark.createDataFrame(rows, "line_id long, file_name string, value string").write.parquet(f"{scratch}/lines")
    found = words.ranked_notes_search(spark, search="zebra cat  cat", lines=f"{scratch}/lines").collect()
    assert [(r.file_name, r.matched) for r in found] == [("rare", 1), ("twice", 1), ("short", 1), ("long", 1)]
    assert words.ranked_notes_search(spark, search="Cat", lines=f"{scratch}/lines").count() == 0
    assert words.ranked_notes_search(spark, search=" ", lines=f"{scratch}/lines").count() == 0


def test_late_row_joins_two_visits_after_a_restart(spark, scratch):
    hour = dt.timedelta(hours=1)

    def arrive(slice_, *rows):
        log = [(i, f"{t}|0.0.0.1|h|u{t}", dt.datetime(1970, 1, 1) + late) for i, (t, late) in enumerate(rows)]
        write_log(spark, f"{scratch}/feed/slice={slice_}", log)
        await_all(streams.start_client_sessions(spark, f"{scratch}/feed", f"{scratch}/result", f"{scratch}/ck"))
        found = streams.read_client_sessions(spark, f"{scratch}/result")
        return sorted(tuple(r) for r in found.selectExpr("unix_seconds(session_start)", "unix_seconds(session_end)", "hits", "urls").collect())

    assert arrive(1, (1000, hour), (4000, 2 * hour), (10**9, 3 * hour)) == [(1000, 1000, 1, 1), (4000, 4000, 1, 1), (10**9, 10**9, 1, 1)]
    assert arrive(2, (2500, 70 * hour), (4000, 71 * hour)) == [(1000, 4000, 4, 3), (10**9, 10**9, 1, 1)]
    assert arrive(3, (5000, 80 * hour), (280_000, 81 * hour)) == [(1000, 4000, 4, 3), (280_000, 280_000, 1, 1), (10**9, 10**9, 1, 1)]


def test_redelivered_rows_are_ingested_once(spark, scratch):
    second = dt.timedelta(seconds=1)
    good, bad, other = (1, "5|0.0.0.1", NOON), (2, "broken", NOON + second), (3, "5|0.0.0.1", NOON + 2 * second)
    for number, rows in enumerate([[good, good, bad], [bad, good, other], [other, (4, "6|0.0.0.2", NOON + 86400 * second)], [good, bad]]):
        write_log(spark, f"{scratch}/feed/slice={number}", rows)
        args = (f"{scratch}/{name}" for name in ("feed", "typed", "bad", "ck"))
        await_all(streams.start_deduplicated_ingest(spark, *args))
    assert sorted(r.record_id for r in spark.read.parquet(f"{scratch}/typed").collect()) == [1, 3, 4]
    assert [r.record_id for r in spark.read.parquet(f"{scratch}/bad").collect()] == [2]


def rows_shuffled(df):
    """Rows that all exchanges of the finished query ``df`` wrote."""
    total, plans = 0, [df._jdf.queryExecution().executedPlan()]
    while plans:
        plan = plans.pop()
        if plan.getClass().getSimpleName() == "AdaptiveSparkPlanExec":
            plans.append(plan.executedPlan())
        elif plan.getClass().getSimpleName().endswith("QueryStageExec"):
            plans.append(plan.plan())
        written = plan.metrics().get("shuffleRecordsWritten")
        total += written.get().value() if written.isDefined() else 0
        plans += [plan.children().apply(i) for i in range(plan.children().size())]
    return total


def test_suggestions_do_not_shuffle_a_score_for_every_client_and_page(spark, scratch):
    draw = random.Random(5)
    visits = [(client, page) for client in range(1500) for page in draw.sample(range(120), 4)]
    lines = [(i, f"1|0.0.{c // 256}.{c % 256}|h|http://s.example.org/t{p}|200", NOON) for i, (c, p) in enumerate(visits)]
    found = clients.suggested_teachers_per_client(spark, log=write_log(spark, f"{scratch}/log", lines))
    assert len(found.collect()) == 1500 * 5
    assert rows_shuffled(found) < 1500 * 40  # about 115 pages could be suggested to each client


def test_suggestions_are_the_same_in_small_portions(spark, data_root, monkeypatch):
    for name, size in [("REQUESTS_AT_ONCE", 700), ("PAIRS_AT_ONCE", 900), ("SCORES_AT_ONCE", 500)]:
        monkeypatch.setattr(clients, name, size)
    path = os.path.join(data_root, "sf0.001")
    assert_same_rows(clients.suggested_teachers_per_client(spark, path), path, statement("suggested_teachers_per_client"))
