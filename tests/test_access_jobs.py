"""Access-log jobs against their DuckDB statements."""

import os

import pytest

from logtally.plans import access
from logtally.plans.sql import statement

JOBS = [
    "load_ip_rules",
    "ip_address_numbers",
    "ip_range_lookup",
    "ip_range_join",
    "hits_by_province",
    "matched_hits_by_province",
    "hits_by_province_ranked",
    "province_of_address_function",
    "overlapping_ip_rules",
    "unmatched_client_addresses",
    "hits_per_rule",
    "top_provinces",
    "distinct_clients_by_province",
    "hits_by_province_and_subject",
    "top_teachers_per_province",
    "daily_hits_by_province",
    "ingest_access_log",
    "hourly_hits_by_province",
    "late_arrivals_by_province",
    "redelivered_records",
    "clients_per_teacher",
    "daily_distinct_clients_by_province",
]


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} is absent")
    return path


def test_ranked_hits_come_highest_first(spark, tables):
    counts = [r.counts for r in access.hits_by_province_ranked(spark, tables).collect()]
    assert counts == sorted(counts, reverse=True)


def test_top_provinces_in_rank_order(spark, tables):
    got = access.top_provinces(spark, tables).collect()
    assert [(r.province, r.counts) for r in got] == sorted(
        ((r.province, r.counts) for r in got), key=lambda pc: (-pc[1], pc[0])
    )


def test_estimated_clients_are_close(spark, tables):
    exact = {r.province: r.clients for r in access.distinct_clients_by_province(spark, tables).collect()}
    estimated = {r.province: r.clients_est for r in access.approx_distinct_clients_by_province(spark, tables).collect()}
    assert set(estimated) == set(exact)
    for province, clients in exact.items():
        if clients < 100:
            assert estimated[province] == clients
        else:
            assert abs(estimated[province] - clients) <= 0.05 * clients


def test_quarantine_holds_malformed_lines(spark, tables, scratch):
    quarantine = os.path.join(scratch, "bad")
    counts = access.hits_by_province(spark, tables, quarantine=quarantine)
    total = spark.read.parquet(os.path.join(tables, "access_records.parquet")).count()
    kept = sum(r.counts for r in counts.collect())
    bad = spark.read.parquet(quarantine)
    assert kept + bad.count() == total
    assert bad.where("reason IS NULL").count() == 0


def test_changed_rules_are_checked_again(spark, scratch):
    from logtally.operators.ranges import OverlappingRangesError

    # made-up rule lines: two disjoint ranges, later rewritten so that they overlap
    def write(folder, bounds):
        lines = [(i, f"a|b|{lo}|{hi}|c|x|P{i}|z") for i, (lo, hi) in enumerate(bounds)]
        spark.createDataFrame(lines, "rule_id BIGINT, line STRING").write.parquet(folder)

    first = os.path.join(scratch, "v1")
    write(first, [(0, 9), (10, 19)])
    usable, profile = access.checked_rules(spark, rules=first)
    assert usable.count() == 2 and profile.levels
    second = os.path.join(scratch, "v2")
    write(second, [(0, 15), (10, 19)])
    with pytest.raises(OverlappingRangesError):
        access.checked_rules(spark, rules=second)


def test_an_unreadable_rule_line_fails_the_job(spark, scratch):
    # made-up rule lines: the second has a non-numeric start, the third too few fields
    rules = os.path.join(scratch, "rules.parquet")
    spark.createDataFrame(
        [(1, "a|b|0|9|c|x|P|z"), (2, "a|b|ten|19|c|x|Q|z"), (3, "a|b|20|29")], "rule_id BIGINT, line STRING"
    ).write.parquet(rules)
    with pytest.raises(Exception, match="unreadable range rule line"):
        access.load_ip_rules(spark, rules=rules).collect()
    with pytest.raises(Exception, match="unreadable range rule line"):
        access.checked_rules(spark, rules=rules)
    # the overlap report reads what it can instead
    assert access.overlapping_ip_rules(spark, rules=rules).count() == 0
