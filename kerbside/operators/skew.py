"""Joining many rows to per-key data when a few keys hold most of the rows.

Unit and person rows meet crash-level data (the current report, a crash's
month) on CRASH_ID, and one crash may hold a third of all rows.  A shuffle
join would send all of that crash's rows to one task.  ``split_hot_join``
finds the hot keys first -- keys with more than ``hot_rows`` rows, counted
with a map-side combined aggregation over the key column only -- and joins
their rows against a broadcast of just their lookup rows, in place, without
a shuffle.  There are at most ``min(10,000, rows / hot_rows)`` hot keys,
which bounds what is broadcast; all other keys take the ordinary shuffle
join.  Adaptive
execution's skew handling still applies to the cold part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_HOT_ROWS = 1_000_000
# Most keys ever treated as hot; further keys take the ordinary join.
MAX_HOT_KEYS = 10_000


def hot_keys(rows: DataFrame, key: str, hot_rows: int = DEFAULT_HOT_ROWS,
             max_keys: int = MAX_HOT_KEYS) -> DataFrame:
    """Keys holding more than ``hot_rows`` rows, the ``max_keys`` largest.

    Counted over the key column only, with map-side combining.  There are
    at most ``min(max_keys, rows / hot_rows)`` of them, so broadcasting
    the list is safe at any data size; keys beyond the cap are only
    moderately hot and are handled by the ordinary shuffle join.
    """
    return (rows.where(F.col(key).isNotNull()).groupBy(key)
            .agg(F.count(F.lit(1)).alias("_rows"))
            .where(F.col("_rows") > hot_rows)
            .orderBy(F.col("_rows").desc(), F.col(key)).limit(max_keys).select(key))


def join_with_hot_keys(rows: DataFrame, lookup: DataFrame, key: str, hot: DataFrame,
                       how: str = "left") -> DataFrame:
    """``rows.join(lookup, key, how)``, with the rows of the ``hot`` keys
    joined in place against a broadcast of their lookup rows.

    ``how`` is 'inner', 'left', 'left_semi' or 'left_anti'.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"unsupported join type {how!r}")
    hot_lookup = lookup.join(F.broadcast(hot), key, "left_semi")
    hot_part = (rows.join(F.broadcast(hot), key, "left_semi")
                .join(F.broadcast(hot_lookup), key, how))
    cold_part = rows.join(F.broadcast(hot), key, "left_anti").join(lookup, key, how)
    return hot_part.unionByName(cold_part)


def split_hot_join(rows: DataFrame, lookup: DataFrame, key: str, how: str = "left",
                   hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """``rows.join(lookup, key, how)`` with hot keys joined by broadcast.

    ``how`` is 'inner', 'left', 'left_semi' or 'left_anti'.  ``lookup``
    should hold one row per key
    (as crash-level tables do), which keeps the broadcast to at most one row
    per hot key.  Rows with a NULL key are never hot and, for a left join,
    are kept with NULL lookup columns.  Output columns: those of
    ``rows.join(lookup, key, how)``.
    """
    return join_with_hot_keys(rows, lookup, key, hot_keys(rows, key, hot_rows), how)
