"""Dotted IPv4 text to a number, the way the address-enrichment jobs fold it.

Trailing dots are stripped, the text is split on '.', and the fragments are folded as
``(acc << 8) | fragment`` from 0 in 64-bit arithmetic. Nothing checks the number of
fragments or their range, so ``1.2.3`` is 66051 and ``1.2.3.256`` is 16909056 (OR, not
addition). A fragment that is not 1 to 10 ASCII digits makes the address malformed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fragments of 1 to 10 ASCII digits separated by single dots; trailing dots are allowed.
ADDRESS_PATTERN = r"^[0-9]{1,10}(?:\.[0-9]{1,10})*\.*\z"

# A fragment shifted left by 64 bits or more leaves nothing in a 64-bit fold, so only the
# last eight fragments can contribute.
_FRAGMENTS_KEPT = 8


def ip_is_wellformed(ip: Column | str) -> Column:
    """True when every fragment is 1 to 10 ASCII digits; false for NULL."""
    ip = F.col(ip) if isinstance(ip, str) else ip
    return F.coalesce(ip.rlike(ADDRESS_PATTERN), F.lit(False))


def ip_fragments(ip: Column | str) -> Column:
    """The dot-separated fragments after trailing dots are stripped."""
    ip = F.col(ip) if isinstance(ip, str) else ip
    return F.split(F.regexp_replace(ip, r"\.+\z", ""), r"\.", -1)


def fold_fragments(fragments: Column) -> Column:
    """``(acc << 8) | fragment`` over the fragments, as ``OR`` of the last eight shifted by 0..56 bits.

    Pass a column that already holds the fragments (see :func:`ip_fragments`) so they are
    split once per row; the unrolled form stays inside generated code.
    """
    last = F.size(fragments) - 1
    folded = F.lit(0).cast("bigint")
    for j in range(_FRAGMENTS_KEPT):
        value = F.coalesce(F.get(fragments, last - j).try_cast("bigint"), F.lit(0).cast("bigint"))
        folded = folded.bitwiseOR(F.shiftleft(value, 8 * j))
    return folded


def ip_number(ip: Column | str) -> Column:
    """The folded 64-bit number, or NULL when the address is malformed."""
    ip = F.col(ip) if isinstance(ip, str) else ip
    return F.when(ip_is_wellformed(ip), fold_fragments(ip_fragments(ip)))
