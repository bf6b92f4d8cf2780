"""Feed file names: the naming grammar and the fields it carries.

A feed file is named
``<advertiser>-analytics-<audience>-<report>-mom-<format>-<start>-<end>.csv``
with dates written ``yyyyMMdd``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The whole base name must match; dashes are field separators, so no field
# but the report context may hold one, and the advertiser holds no slash.
FEED_NAME_PATTERN = r"^([^-/]+)-analytics-([^-]+)-([^-]+)-mom-([^-]+)-(\d{8})-(\d{8})\.csv$"
# Java's "$" also matches before a final line break; "\z" is the true end.
_JAVA_PATTERN = FEED_NAME_PATTERN[:-1] + r"\z"

# The six captured fields, in group order.
NAME_FIELDS = ("advertiser", "audience", "report", "format", "start_date", "end_date")

# A name is only read when it mentions one of the two report formats.
FORMAT_MARKERS = ("counts", "key_value")

# The advertiser used for placeholder files, which are never reported.
PLACEHOLDER_ADVERTISER = "default"


def relative_name(path: Column, prefix: str) -> Column:
    """``path`` with a leading ``prefix`` removed."""
    return F.when(path.startswith(prefix), F.substring(path, len(prefix) + 1, 1 << 30)).otherwise(path)


def matches_grammar(name: Column) -> Column:
    return name.rlike(_JAVA_PATTERN)


def mentions_format(name: Column) -> Column:
    cond = F.lit(False)
    for marker in FORMAT_MARKERS:
        cond = cond | name.contains(marker)
    return cond


def name_field(name: Column, index: int) -> Column:
    """Field ``index`` (1-based group number) of a grammatical name."""
    return F.regexp_extract(name, _JAVA_PATTERN, index)
