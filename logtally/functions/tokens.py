"""Space tokenisation of text lines with line-split semantics.

An empty line is one empty token; a line of only U+0020 spaces has no tokens; otherwise
trailing spaces are dropped and the rest is split on every single U+0020, so leading and
doubled spaces give empty tokens. Tabs, no-break and ideographic spaces are ordinary
characters. Case and punctuation are kept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def tokens(line: Column | str) -> Column:
    """Array of tokens of a line; NULL stays NULL."""
    line = F.col(line) if isinstance(line, str) else line
    stripped = F.rtrim(line)  # removes trailing U+0020 only
    return (
        F.when(line == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, " ", -1))
    )
