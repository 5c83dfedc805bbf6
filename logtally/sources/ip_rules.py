"""IPv4 range rules: raw vendor lines ``start_ip|end_ip|snum|enum|continent|country|province|...``.

Zero-based fields 2 and 3 are the inclusive numeric bounds and field 6 is the province label,
kept raw. A line that cannot be read fails the job, because silently dropping a rule would
relabel its addresses as unknown.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.functions.records import INT_PATTERN


def _typed(rules: DataFrame, line: str) -> DataFrame:
    fields = F.split(F.col(line), r"\|", -1)
    snum_text = F.get(fields, 2)
    enum_text = F.get(fields, 3)
    return rules.select(
        "*",
        F.when(snum_text.rlike(INT_PATTERN), snum_text.try_cast("bigint")).alias("snum"),
        F.when(enum_text.rlike(INT_PATTERN), enum_text.try_cast("bigint")).alias("enum"),
        F.when(F.size(fields) >= 7, F.get(fields, 6)).alias("province"),
    )


def load_ip_rules(rules: DataFrame, line: str = "line", strict: bool = True) -> DataFrame:
    """``rule_id, snum, enum, province`` for every rule line, inverted and repeated ones included.

    With ``strict`` an unreadable line raises when the rows are computed. The check sits in a
    filter so the optimiser cannot prune it with an unused column. With ``strict=False``
    unreadable lines are left out instead.
    """
    typed = _typed(rules, line)
    readable = F.col("snum").isNotNull() & F.col("enum").isNotNull() & F.col("province").isNotNull()
    if strict:
        check = F.when(readable, F.lit(True)).otherwise(
            F.raise_error(F.concat(F.lit("unreadable range rule line: "), F.col(line)))
        )
        typed = typed.where(check)
    else:
        typed = typed.where(readable)
    keep = [c for c in ("rule_id",) if c in rules.columns]
    return typed.select(*keep, "snum", "enum", "province")


def valid_rules(rules: DataFrame) -> DataFrame:
    """Distinct ``(snum, enum, province)`` triples with ``snum <= enum``; these can match."""
    return rules.where(F.col("snum") <= F.col("enum")).select("snum", "enum", "province").distinct()
