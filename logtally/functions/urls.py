"""Keys of a course URL shaped ``scheme://<group>.<domain>/<item>``.

The URL is treated as raw text, never normalised: case, spaces, carriage returns, queries and
fragments are kept, because the popularity jobs count exactly what the log shipper delivered.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A scheme is a letter followed by letters, digits, '+', '-' or '.', then '://'.
SCHEME_PATTERN = r"^[A-Za-z][A-Za-z0-9+.\-]*://"

# Group 1 is the first host label: after the scheme and an optional user-info ending in '@',
# up to the first '/', '?', '#', ':' or '.'. The trailing `[^/]*/` demands a '/' after the
# authority, so a URL with no path yields no match and therefore an empty group.
GROUP_PATTERN = r"^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^/?#@]*@)?([^/?#:.]*)[^/]*/"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def url_item(url: Column | str) -> Column:
    """Text after the last '/', or the whole URL when it has none (empty after a trailing '/')."""
    return F.substring_index(_col(url), "/", -1)


def url_has_scheme(url: Column | str) -> Column:
    """True when the URL starts with ``scheme://``; false for NULL."""
    return F.coalesce(_col(url).rlike(SCHEME_PATTERN), F.lit(False))


def url_group(url: Column | str) -> Column:
    """First host label of a URL with a scheme; empty when no '/' follows '://'.

    Rows without a scheme must be set aside by the caller with :func:`url_has_scheme`.
    """
    return F.regexp_extract(_col(url), GROUP_PATTERN, 1)
