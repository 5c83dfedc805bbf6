"""The access log: raw pipe-separated request lines.

A line is ``epoch_seconds|client_ip|host|url|status|bytes|agent``. Only field 1 (the client
address) decides whether a row is well formed; field 0 is the event time and field 3 the
requested URL, both optional.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtally.functions.ipv4 import fold_fragments, ip_fragments, ip_is_wellformed

# Latest whole second that a timestamp can hold (64 bits of microseconds).
MAX_EPOCH_SECONDS = 9223372036854


def field(line: Column, index: int, sep: str = "|") -> Column:
    """Zero-based field ``index`` of a delimited line, NULL when the line has fewer fields.

    Only the text up to that field is scanned, so a long tail (such as a user agent of
    several KB) is never split.
    """
    head = F.substring_index(line, sep, index + 1)
    value = F.substring_index(head, sep, -1) if index else head
    has_field = F.octet_length(F.substring_index(line, sep, index)) < F.octet_length(line) if index else F.lit(True)
    return F.when(line.isNotNull() & has_field, value)


def epoch_seconds_to_timestamp(text: Column) -> Column:
    """Whole seconds since 1970-01-01 UTC as a timestamp; NULL unless ASCII digits that a timestamp can hold."""
    seconds = F.when(text.rlike(r"^[0-9]{1,19}\z"), text.try_cast("bigint"))
    return F.when(seconds <= MAX_EPOCH_SECONDS, F.timestamp_seconds(seconds))


def raw_access_fields(records: DataFrame, line: str = "line") -> DataFrame:
    """Add the raw text of the fields the jobs use: ``ip`` (1), ``_epoch`` (0), ``request_url`` (3).

    Only the start of each line is scanned; a caller may drop ``line`` afterwards so that
    nothing downstream carries the long tail of the line.
    """
    raw = F.col(line)
    return records.select(
        "*",
        field(raw, 1).alias("ip"),
        field(raw, 0).alias("_epoch"),
        field(raw, 3).alias("request_url"),
    )


def type_access_fields(fields: DataFrame) -> DataFrame:
    """Turn the output of :func:`raw_access_fields` into ``ip_num``, ``event_time`` and ``reason``.

    ``reason`` is NULL for a well-formed row and names the defect otherwise.
    """
    # Two projections: the fragments are split once into their own column, then folded.
    staged = fields.select("*", ip_is_wellformed("ip").alias("_ok"), ip_fragments("ip").alias("_fragments"))
    keep = [c for c in fields.columns if c not in ("ip", "_epoch", "request_url")]
    return staged.select(
        *keep,
        "ip",
        F.when(F.col("_ok"), fold_fragments(F.col("_fragments"))).alias("ip_num"),
        epoch_seconds_to_timestamp(F.col("_epoch")).alias("event_time"),
        "request_url",
        F.when(F.col("ip").isNull(), F.lit("fewer than 2 fields"))
        .when(~F.col("_ok"), F.lit("client address is not numeric dotted text"))
        .alias("reason"),
    )


def with_access_fields(records: DataFrame, line: str = "line") -> DataFrame:
    """Add ``ip`` (raw field 1), ``ip_num``, ``event_time``, ``request_url`` (field 3) and a ``reason``.

    ``reason`` is NULL for a well-formed row and names the defect otherwise.
    """
    return type_access_fields(raw_access_fields(records, line))


def wellformed_rows(fields: DataFrame) -> DataFrame:
    """Well-formed rows only, from the output of :func:`raw_access_fields`, with ``ip_num`` and ``event_time``.

    A malformed address gives no list of fragments to explode, so it is tested once. A filter would
    be moved below the projection, and the test repeated there.
    """
    fragments = F.explode(F.when(ip_is_wellformed("ip"), F.array(ip_fragments("ip")))).alias("_fragments")
    kept = [c for c in fields.columns if c != "_epoch"]
    time = epoch_seconds_to_timestamp(F.col("_epoch")).alias("event_time")
    rows = fields.select(*kept, time, fragments)
    return rows.withColumn("ip_num", fold_fragments(F.col("_fragments"))).drop("_fragments")


def access_rows(records: DataFrame, line: str = "line") -> DataFrame:
    """Well-formed rows only: the input columns plus ``ip``, ``ip_num``, ``event_time``, ``request_url``."""
    return wellformed_rows(raw_access_fields(records, line))


def parse_access_log(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed rows ``record_id, ip, ip_num, event_time, received_at`` and malformed lines with a reason."""
    parsed = with_access_fields(records)
    typed = parsed.where(F.col("reason").isNull()).select(
        "record_id", "ip", "ip_num", "event_time", "received_at"
    )
    malformed = parsed.where(F.col("reason").isNotNull()).select("record_id", "line", "received_at", "reason")
    return typed, malformed
