"""Address-enrichment jobs over the access log and the IPv4 range rules.

Each well-formed access row gets the province of the rule whose inclusive range holds its
client address number, or ``未知`` ("unknown") when none does. Rules with ``snum > enum`` never
match, identical rules count once, and distinct rules that share a number make the lookup
fail, because a row would otherwise get an arbitrary label. The matching runs as
level-bucketed equi-joins (see :mod:`logtally.operators.ranges`), so no job plans a nested loop.

Each job takes a folder of tables or explicit ``rules`` and ``log`` paths.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtally import UNKNOWN_PROVINCE
from logtally.functions.urls import url_group, url_has_scheme, url_item
from logtally.operators.aggregates import count_by
from logtally.operators.layout import stored
from logtally.operators.ranges import (
    DEFAULT_MAX_BROADCAST_ROWS,
    RangeProfile,
    assert_disjoint,
    narrowest_pieces,
    overlapping_pairs,
    profile_ranges,
    range_join,
    range_lookup,
    register_range_lookup,
)
from logtally.operators.ranking import top_k, top_n_per_group
from logtally.plans.courses import utc_day
from logtally.sources.access_log import parse_access_log, raw_access_fields, type_access_fields, wellformed_rows
from logtally.sources.ip_rules import load_ip_rules as parse_rule_lines
from logtally.sources.ip_rules import valid_rules
from logtally.sources.tables import read_table, table_path, table_version

__all__ = [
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
    "approx_distinct_clients_by_province",
    "hits_by_province_and_subject",
    "top_teachers_per_province",
    "daily_hits_by_province",
    "ingest_access_log",
    "hourly_hits_by_province",
    "late_arrivals_by_province",
    "redelivered_records",
    "clients_per_teacher",
    "daily_distinct_clients_by_province",
    "subject_share_by_province",
    "merged_ip_rules",
    "narrowest_rule_lookup",
    "province_address_blocks",
    "delivery_delay_by_province",
]

RULES = "ip_ranges"
LOG = "access_records"

# Largest number of expanded rule rows broadcast to every executor by the counting jobs.
MAX_BROADCAST_RULE_ROWS = DEFAULT_MAX_BROADCAST_ROWS

# log2 of the number of hashes that each distinct-count sketch keeps: 14 gives about 0.8%
# standard error, so a 5% bound holds with a wide margin, for 128 KB per province.
DISTINCT_ESTIMATE_LG_K = 14


def read_rules(spark: SparkSession, tables: str | None = None, rules: str | None = None) -> DataFrame:
    """Typed rule lines ``rule_id, snum, enum, province``; an unreadable line fails the job."""
    return parse_rule_lines(read_table(spark, RULES, tables, rules))


def read_access(spark: SparkSession, tables: str | None = None, log: str | None = None) -> DataFrame:
    """Well-formed access rows with ``ip, ip_num, event_time, request_url`` (raw line dropped)."""
    scan = read_table(spark, LOG, tables, log).select("record_id", "line", "received_at")
    return wellformed_rows(raw_access_fields(scan).drop("line"))


# Profiles of rule tables already checked in this process, keyed by application and by the
# table's files with their sizes and modification times.
_CHECKED: dict[tuple, RangeProfile] = {}


def checked_rules(
    spark: SparkSession, tables: str | None = None, rules: str | None = None
) -> tuple[DataFrame, RangeProfile]:
    """Distinct valid rules ``snum, enum, province`` and their profile.

    Fails on an unreadable line or on two distinct rules sharing a number. The check runs
    once per version of the rule files in a session: the files' sizes and modification times
    are listed each time, and any change to them checks the table again.
    """
    usable = valid_rules(read_rules(spark, tables, rules))
    path = table_path(RULES, tables, rules)
    key = (spark.sparkContext.applicationId, path, table_version(spark, path))
    profile = _CHECKED.get(key)
    if profile is None:
        profile = profile_ranges(usable, "snum", "enum")
        assert_disjoint(usable, "snum", "enum", ["snum", "enum", "province"], profile=profile)
        _CHECKED[key] = profile
    return usable, profile


def labelled_access(
    spark: SparkSession, tables: str | None = None, *, rules: str | None = None, log: str | None = None
) -> DataFrame:
    """Well-formed access rows with ``province`` and ``matched`` (false for ``未知`` rows)."""
    usable, profile = checked_rules(spark, tables, rules)
    rows = read_access(spark, tables, log)
    found = range_lookup(
        rows, usable, "ip_num", "snum", "enum", "province", out="_province", default=None, profile=profile
    )
    return found.select(
        "*",
        F.coalesce(F.col("_province"), F.lit(UNKNOWN_PROVINCE)).alias("province"),
        F.col("_province").isNotNull().alias("matched"),
    ).drop("_province")


def load_ip_rules(spark: SparkSession, tables: str | None = None, *, rules: str | None = None) -> DataFrame:
    """Every rule line typed as ``rule_id, snum, enum, province``, inverted and repeated ones kept."""
    return read_rules(spark, tables, rules)


def ip_address_numbers(spark: SparkSession, tables: str | None = None, *, log: str | None = None) -> DataFrame:
    """Each distinct raw client address with its number, NULL when it cannot convert."""
    fields = raw_access_fields(read_table(spark, LOG, tables, log).select("line")).drop("line")
    parsed = type_access_fields(fields)
    return parsed.where(F.col("ip").isNotNull()).groupBy("ip").agg(F.first("ip_num").alias("ip_num"))


def ip_range_lookup(
    spark: SparkSession, tables: str | None = None, *, rules: str | None = None, log: str | None = None
) -> DataFrame:
    """``record_id, ip_num, province`` for every well-formed access row, repeats kept."""
    return labelled_access(spark, tables, rules=rules, log=log).select("record_id", "ip_num", "province")


def ip_range_join(
    spark: SparkSession, tables: str | None = None, *, rules: str | None = None, log: str | None = None
) -> DataFrame:
    """One row per (access row, rule line) holding its address: ``record_id, ip_num, rule_id, province``.

    Rule lines are used as they stand: a repeated or overlapping rule gives one row each, and
    rows outside every rule disappear.
    """
    lines = read_rules(spark, tables, rules)
    rows = read_access(spark, tables, log).select("record_id", "ip_num")
    return range_join(rows, lines, "ip_num", "snum", "enum").select("record_id", "ip_num", "rule_id", "province")


def hits_by_province(
    spark: SparkSession,
    tables: str | None = None,
    *,
    rules: str | None = None,
    log: str | None = None,
    quarantine: str | None = None,
    jdbc_url: str | None = None,
    jdbc_table: str | None = None,
    jdbc_properties: dict | None = None,
) -> DataFrame:
    """Hits per province, ``未知`` included: ``province, counts``.

    With ``quarantine`` the malformed access lines are written there with a reason; with
    ``jdbc_url`` and ``jdbc_table`` the counts are appended to that database table, columns
    matched by position.
    """
    counts = count_by(labelled_access(spark, tables, rules=rules, log=log), "province", out="counts")
    if quarantine is not None:
        _, malformed = parse_access_log(read_table(spark, LOG, tables, log))
        malformed.write.mode("errorifexists").parquet(quarantine)
    if jdbc_url is not None:
        from logtally.sources.jdbc import append_by_position

        # one row per province: stored, so that the append and the caller share one computation
        counts = stored(counts)
        append_by_position(counts, jdbc_url, jdbc_table, jdbc_properties or {})
    return counts


def matched_hits_by_province(
    spark: SparkSession, tables: str | None = None, *, rules: str | None = None, log: str | None = None
) -> DataFrame:
    """Hits per province through an inclusive range join: a row inside two rules counts twice,
    a row inside none counts nowhere, and there is no ``未知`` row."""
    lines = read_rules(spark, tables, rules).select("snum", "enum", "province")
    profile = profile_ranges(lines, "snum", "enum")
    rows = read_access(spark, tables, log).select("ip_num")
    hits = _hits_inside(rows, lines, profile)
    return hits.groupBy("province").agg(F.sum("hits").cast("bigint").alias("counts"))


def _hits_inside(rows: DataFrame, rules: DataFrame, profile: RangeProfile) -> DataFrame:
    """Rule columns plus ``hits``: well-formed rows whose ``ip_num`` each rule holds, one per match.

    With broadcastable rules every row probes them in the scan stage and only partial counts
    are shuffled. Otherwise the rows are first counted per address, so the shuffled range
    join sees one row per distinct client and a client sending a large share of the log is
    a single row there.
    """
    limit = MAX_BROADCAST_RULE_ROWS
    if profile.broadcastable(limit):
        matched = range_join(rows.select("ip_num"), rules, "ip_num", "snum", "enum", limit, profile)
        return matched.drop("ip_num").withColumn("hits", F.lit(1).cast("bigint"))
    per_address = count_by(rows.select("ip_num"), "ip_num", out="hits")
    return range_join(per_address, rules, "ip_num", "snum", "enum", limit, profile).drop("ip_num")


LOOKUP_FUNCTION = "province_of_address"

# Hits are counted per address first, so the Python function runs once per distinct client
# rather than once per request.
HITS_BY_PROVINCE_SQL = """
SELECT province_of_address(ip_num) AS province, CAST(sum(hits) AS BIGINT) AS counts
FROM (SELECT ip_num, count(*) AS hits FROM access_rows GROUP BY ip_num)
GROUP BY province_of_address(ip_num)
ORDER BY counts DESC
"""


def register_province_function(
    spark: SparkSession, tables: str | None = None, *, rules: str | None = None, name: str = LOOKUP_FUNCTION
):
    """Register ``name(ip_num BIGINT) -> STRING`` for SQL text; NULL in gives NULL out.

    The rules are checked first (unreadable or overlapping rules fail), then a sorted copy of
    them is shipped to the executors.
    """
    usable, _ = checked_rules(spark, tables, rules)
    return register_range_lookup(
        spark, name, usable, "snum", "enum", "province", validate=False
    )


def hits_by_province_ranked(
    spark: SparkSession, tables: str | None = None, *, rules: str | None = None, log: str | None = None
) -> DataFrame:
    """Hits per province counted in SQL text through ``province_of_address``, highest count first."""
    register_province_function(spark, tables, rules=rules)
    read_access(spark, tables, log).select("ip_num").createOrReplaceTempView("access_rows")
    return spark.sql(HITS_BY_PROVINCE_SQL)


def province_of_address_function(
    spark: SparkSession, tables: str | None = None, *, rules: str | None = None, log: str | None = None
) -> DataFrame:
    """``ip_num, province`` for every distinct address number of the well-formed rows, via SQL."""
    register_province_function(spark, tables, rules=rules)
    read_access(spark, tables, log).select("ip_num").createOrReplaceTempView("access_rows")
    return spark.sql(
        f"SELECT ip_num, {LOOKUP_FUNCTION}(ip_num) AS province FROM (SELECT DISTINCT ip_num FROM access_rows)"
    )


def overlapping_ip_rules(spark: SparkSession, tables: str | None = None, *, rules: str | None = None) -> DataFrame:
    """Every unordered pair of distinct valid rules sharing a number; readable lines only."""
    lines = parse_rule_lines(read_table(spark, RULES, tables, rules), strict=False)
    usable = valid_rules(lines)
    pairs = overlapping_pairs(usable, "snum", "enum", ["snum", "enum", "province"])
    return pairs


def labelled_addresses(
    spark: SparkSession, tables: str | None = None, *, rules: str | None = None, log: str | None = None
) -> DataFrame:
    """One row per distinct address number: ``ip_num, hits, province, matched``.

    The rows are counted per address before the lookup, so each address is looked up once
    and a client sending a large share of the log is a single row after the map side.
    """
    usable, profile = checked_rules(spark, tables, rules)
    per_address = count_by(read_access(spark, tables, log).select("ip_num"), "ip_num", out="hits")
    found = range_lookup(
        per_address, usable, "ip_num", "snum", "enum", "province", out="_province", default=None, profile=profile
    )
    return found.select(
        "ip_num",
        "hits",
        F.coalesce(F.col("_province"), F.lit(UNKNOWN_PROVINCE)).alias("province"),
        F.col("_province").isNotNull().alias("matched"),
    )


def unmatched_client_addresses(
    spark: SparkSession, tables: str | None = None, *, rules: str | None = None, log: str | None = None
) -> DataFrame:
    """Address numbers no rule holds, with their hits: ``ip_num, hits``."""
    addresses = labelled_addresses(spark, tables, rules=rules, log=log)
    return addresses.where(~F.col("matched")).select("ip_num", "hits")


def hits_per_rule(
    spark: SparkSession, tables: str | None = None, *, rules: str | None = None, log: str | None = None
) -> DataFrame:
    """Hits inside every distinct valid rule, 0 for dead rules: ``snum, enum, province, hits``."""
    usable, profile = checked_rules(spark, tables, rules)
    rows = read_access(spark, tables, log).select("ip_num")
    keys = ["snum", "enum", "province"]
    hits = _hits_inside(rows, usable, profile).groupBy(*keys).agg(F.sum("hits").alias("hits"))
    return usable.join(hits, keys, "left").select(
        *keys, F.coalesce(F.col("hits"), F.lit(0)).cast("bigint").alias("hits")
    )


def top_provinces(
    spark: SparkSession, tables: str | None = None, *, rules: str | None = None, log: str | None = None, k: int = 3
) -> DataFrame:
    """The ``k`` known provinces with most hits, ties by province: ``province, counts``."""
    rows = labelled_access(spark, tables, rules=rules, log=log).where(F.col("province") != UNKNOWN_PROVINCE)
    return top_k(count_by(rows, "province", out="counts"), "counts", ["province"], k)


def distinct_clients_by_province(
    spark: SparkSession, tables: str | None = None, *, rules: str | None = None, log: str | None = None
) -> DataFrame:
    """Exact number of distinct address numbers per province: ``province, clients``.

    A province is a function of the address, so the distinct addresses are found first and
    only they are looked up and counted.
    """
    addresses = labelled_addresses(spark, tables, rules=rules, log=log)
    return addresses.groupBy("province").agg(F.count(F.lit(1)).alias("clients"))


def approx_distinct_clients_by_province(
    spark: SparkSession,
    tables: str | None = None,
    *,
    rules: str | None = None,
    log: str | None = None,
    lg_k: int = DISTINCT_ESTIMATE_LG_K,
) -> DataFrame:
    """Estimated distinct address numbers per province: ``province, clients_est``.

    Each province keeps a mergeable theta sketch of ``2**lg_k`` hashes (about 0.8% standard
    error at the default 14), built map-side so no address list is ever shuffled. Provinces
    with fewer addresses than that count exactly.
    """
    rows = labelled_access(spark, tables, rules=rules, log=log)
    sketches = rows.groupBy("province").agg(F.theta_sketch_agg("ip_num", lg_k).alias("sketch"))
    return sketches.select("province", F.theta_sketch_estimate("sketch").cast("bigint").alias("clients_est"))


def hits_by_province_and_subject(
    spark: SparkSession, tables: str | None = None, *, rules: str | None = None, log: str | None = None
) -> DataFrame:
    """Hits per (province, course subject of the requested URL): ``province, subject, counts``."""
    rows = _with_request_keys(labelled_access(spark, tables, rules=rules, log=log))
    return count_by(rows, "province", "subject", out="counts")


def top_teachers_per_province(
    spark: SparkSession, tables: str | None = None, *, rules: str | None = None, log: str | None = None, n: int = 3
) -> DataFrame:
    """Per province, the ``n`` most requested (subject, teacher) pairs: ``province, subject, teacher, cnt, rn``."""
    rows = _with_request_keys(labelled_access(spark, tables, rules=rules, log=log))
    counts = count_by(rows, "province", "subject", "teacher")
    ranked = top_n_per_group(counts, ["province"], "cnt", ["subject", "teacher"], n)
    return ranked.select("province", "subject", "teacher", "cnt", "rn")


def daily_hits_by_province(
    spark: SparkSession, tables: str | None = None, *, rules: str | None = None, log: str | None = None
) -> DataFrame:
    """Hits per (UTC day of the event time, province): ``day, province, counts``."""
    rows = labelled_access(spark, tables, rules=rules, log=log).where(F.col("event_time").isNotNull())
    return count_by(rows.withColumn("day", utc_day(F.col("event_time"))), "day", "province", out="counts")


def ingest_access_log(
    spark: SparkSession,
    tables: str | None = None,
    *,
    log: str | None = None,
    out: str | None = None,
    quarantine: str | None = None,
) -> DataFrame:
    """Typed ``record_id, ip, ip_num, event_time, received_at`` rows of the well-formed lines.

    With ``out`` and ``quarantine`` the typed rows and the malformed lines (with a reason) are
    written as Parquet folders that must not exist yet.
    """
    typed, malformed = parse_access_log(read_table(spark, LOG, tables, log))
    if out is None and quarantine is None:
        return typed
    if out is None or quarantine is None:
        raise ValueError("give both out and quarantine, or neither")
    typed.write.mode("errorifexists").parquet(out)
    malformed.write.mode("errorifexists").parquet(quarantine)
    return spark.read.parquet(out)


def _with_request_keys(rows: DataFrame) -> DataFrame:
    """Rows whose requested URL (field 3) is well formed, with its ``subject`` and ``teacher``."""
    url = F.col("request_url")
    return rows.where(url.isNotNull() & url_has_scheme(url)).select(
        "*", url_group(url).alias("subject"), url_item(url).alias("teacher")
    )


def hourly_hits_by_province(
    spark: SparkSession, tables: str | None = None, *, rules: str | None = None, log: str | None = None
) -> DataFrame:
    """Hits per (UTC event hour, province): ``window_start, province, counts``.

    The batch counterpart of the streamed hourly counts, for reconciling the two. Rows
    without a readable event time are left out.
    """
    rows = labelled_access(spark, tables, rules=rules, log=log).where(F.col("event_time").isNotNull())
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("event_time") / 3600) * 3600).alias("window_start")
    return count_by(rows.select(hour, "province"), "window_start", "province", out="counts")


def late_arrivals_by_province(
    spark: SparkSession,
    tables: str | None = None,
    *,
    rules: str | None = None,
    log: str | None = None,
    late_after_seconds: int = 3600,
) -> DataFrame:
    """Delivery delay per province: ``province, rows, late_rows, max_delay_seconds``.

    A row is late when it was received more than ``late_after_seconds`` after its event
    time. Rows without a readable event time are left out. This sizes the lateness bound a
    streaming job needs so that it drops no rows.
    """
    rows = labelled_access(spark, tables, rules=rules, log=log).where(F.col("event_time").isNotNull())
    delay = F.unix_seconds("received_at") - F.unix_seconds("event_time")
    return rows.select("province", delay.alias("delay")).groupBy("province").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("delay") > late_after_seconds).alias("late_rows"),
        F.max("delay").alias("max_delay_seconds"),
    )


def redelivered_records(spark: SparkSession, tables: str | None = None, *, log: str | None = None) -> DataFrame:
    """Delivery ids that occur more than once in the access log: ``record_id, copies``.

    Repeated deliveries are counted as hits by every other job; this lists them so their
    effect can be judged.
    """
    ids = read_table(spark, LOG, tables, log).select("record_id")
    return count_by(ids, "record_id", out="copies").where(F.col("copies") > 1)


def clients_per_teacher(spark: SparkSession, tables: str | None = None, *, log: str | None = None) -> DataFrame:
    """Per requested (subject, teacher): ``subject, teacher, hits, clients``.

    ``clients`` counts distinct client address numbers, which tells broad popularity from a
    few heavy clients. Rows with a malformed address or requested URL are left out.
    """
    rows = _with_request_keys(read_access(spark, tables, log))
    return rows.groupBy("subject", "teacher").agg(
        F.count(F.lit(1)).alias("hits"), F.count_distinct("ip_num").alias("clients")
    )


def daily_distinct_clients_by_province(
    spark: SparkSession, tables: str | None = None, *, rules: str | None = None, log: str | None = None
) -> DataFrame:
    """Distinct client address numbers per (UTC event day, province): ``day, province, clients``.

    The distinct (day, address) pairs are found first, so each is looked up once.
    """
    usable, profile = checked_rules(spark, tables, rules)
    rows = read_access(spark, tables, log).where(F.col("event_time").isNotNull())
    pairs = rows.select(utc_day(F.col("event_time")).alias("day"), "ip_num").distinct()
    found = range_lookup(pairs, usable, "ip_num", "snum", "enum", "province", profile=profile)
    return found.groupBy("day", "province").agg(F.count(F.lit(1)).alias("clients"))


def subject_share_by_province(
    spark: SparkSession, tables: str | None = None, *, rules: str | None = None, log: str | None = None
) -> DataFrame:
    """Each subject's share of a province's course requests: ``province, subject, hits, share``."""
    counts = hits_by_province_and_subject(spark, tables, rules=rules, log=log).withColumnRenamed("counts", "hits")
    total = F.sum("hits").over(Window.partitionBy("province"))
    return counts.withColumn("share", F.col("hits") / total)


def merged_ip_rules(spark: SparkSession, tables: str | None = None, *, rules: str | None = None) -> DataFrame:
    """The fewest ranges that cover what each province's rules cover: ``province, snum, enum, rules``.

    Ranges of one province that overlap or are adjacent are joined; ``rules`` counts the distinct
    ranges joined. Inverted rules are left out and an unreadable line fails the job.
    """
    return merge_rules(valid_rules(read_rules(spark, tables, rules)))


def merge_rules(usable: DataFrame) -> DataFrame:
    """Join the overlapping and adjacent ranges of each province; see :func:`merged_ip_rules`."""
    ordered = Window.partitionBy("province").orderBy("snum", "enum")
    reach = F.max("enum").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    # try_add gives null at the largest BIGINT, after which no range can start.
    apart = reach.isNull() | F.coalesce(F.col("snum") > F.try_add(reach, F.lit(1)), F.lit(False))
    usable = usable.withColumn("opens", F.when(apart, F.col("snum")))
    usable = usable.withColumn("start", F.last("opens", ignorenulls=True).over(ordered))
    merged = usable.groupBy("province", "start").agg(F.max("enum").alias("enum"), F.count("*").alias("rules"))
    return merged.select("province", F.col("start").alias("snum"), "enum", "rules")


def narrowest_rule_lookup(
    spark: SparkSession, tables: str | None = None, *, rules: str | None = None, log: str | None = None
) -> DataFrame:
    """``record_id, ip_num, province, snum, enum`` for every well-formed access row, repeats kept.

    For rule lists whose ranges nest or overlap: the narrowest rule that holds the client counts,
    then the one that starts later, then the first province in code-point order. ``snum`` and
    ``enum`` are that rule's bounds; clients outside every rule are ``未知`` without bounds. The rules are cut into
    disjoint pieces first, so the log is labelled as fast as with disjoint rules.
    """
    pieces = stored(narrowest_pieces(valid_rules(read_rules(spark, tables, rules)), "snum", "enum", "province", out="rule"))
    rows = read_access(spark, tables, log).select("record_id", "ip_num")
    found = range_lookup(rows, pieces, "ip_num", "snum", "enum", "rule", default=None)
    province = F.coalesce("rule.province", F.lit(UNKNOWN_PROVINCE)).alias("province")
    return found.select("record_id", "ip_num", province, "rule.snum", "rule.enum")


def province_address_blocks(spark: SparkSession, tables: str | None = None, *, rules: str | None = None) -> DataFrame:
    """The fewest address blocks that cover exactly what each province's rules cover: ``province, cidr, addresses``.

    Numbers that are no IPv4 addresses are left out. A merged range is split along the binary tree
    of all blocks: from the smallest blocks to the largest, it takes the block at its start where
    that is the second half of a larger one, and the block at its end where that is a first half.
    """
    usable = valid_rules(read_rules(spark, tables, rules)).where((F.col("enum") >= 0) & (F.col("snum") < 2**32))
    usable = usable.withColumns({"snum": F.greatest("snum", F.lit(0)), "enum": F.least("enum", F.lit(2**32 - 1))})
    merged = merge_rules(usable).select("province", "snum", (F.col("enum") + 1).alias("end"))
    levels = merged.withColumn("bits", F.explode(F.sequence(F.lit(0), F.lit(32))))
    size = F.expr("shiftleft(1L, bits)")
    first, last = F.expr("shiftright(snum + shiftleft(1L, bits) - 1, bits)"), F.expr("shiftright(end, bits)")
    levels = levels.select("province", "bits", size.alias("addresses"), first.alias("first"), last.alias("last")).where("first < last")
    odd = [F.when(F.col("first") % 2 == 1, F.col("first")), F.when(F.col("last") % 2 == 1, F.col("last") - 1)]
    blocks = levels.withColumn("block", F.explode(F.array_distinct(F.array_compact(F.array(*odd)))))
    start = F.col("block") * F.col("addresses")
    dotted = F.concat_ws(".", *(F.shiftright(start, shift).bitwiseAND(F.lit(255)) for shift in (24, 16, 8, 0)))
    return blocks.select("province", F.concat(dotted, F.lit("/"), 32 - F.col("bits")).alias("cidr"), "addresses")


def delivery_delay_by_province(
    spark: SparkSession,
    tables: str | None = None,
    *,
    rules: str | None = None,
    log: str | None = None,
    rank_error: float = 0.0001,
) -> DataFrame:
    """Delivery delays in seconds that half, 95% and 99% of a province's rows keep: ``province, requests, p50, p95, p99``.

    Each is the delay of one of the rows, about ``rank_error`` of the rows away at most from the exact
    rank. Tasks summarise their own rows and the summaries are merged, so no province's delays are
    ever sorted in one place. Rows without an event time are left out; a delay may be negative.
    """
    rows = labelled_access(spark, tables, rules=rules, log=log).where(F.col("event_time").isNotNull())
    delay = (F.unix_micros("received_at") - F.unix_micros("event_time")) / 1e6
    found = rows.select("province", delay.alias("delay")).groupBy("province").agg(
        F.count(F.lit(1)).alias("requests"), F.percentile_approx("delay", [0.5, 0.95, 0.99], round(1 / rank_error)).alias("p")
    )
    return found.select("province", "requests", *(F.get("p", F.lit(i)).alias(name) for i, name in enumerate(("p50", "p95", "p99"))))
