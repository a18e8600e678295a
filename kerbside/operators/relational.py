"""Relational building blocks shared by the analyses.

Every operator takes and returns lazy DataFrames.  The ones that rank take
explicit tie-breakers so results are deterministic.  The ones that restrict a
table to a top-k list broadcast that list, whose size is bounded by ``k``;
nothing whose size grows with the data is broadcast on purpose.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbside.operators.skew import DEFAULT_HOT_ROWS, split_hot_join

UNIT_KEY = ("CRASH_ID", "UNIT_NBR")
PERSON_KEY = ("CRASH_ID", "UNIT_NBR", "PRSN_NBR")


def join_unit_key(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Equi-join on the unit key (CRASH_ID, UNIT_NBR), compared as text.

    The keys appear once in the result, NULL keys never match, and repeated
    rows on either side multiply.
    """
    return left.join(right, list(UNIT_KEY), how)


def pair_counts(left: DataFrame, right: DataFrame, keys: Sequence[str] = UNIT_KEY,
                left_by: Sequence[str] = (), right_by: Sequence[str] = (),
                name: str = "pairs") -> DataFrame:
    """Number of matching row pairs per (left_by, right_by) group.

    Equivalent to joining the two tables on ``keys`` and counting rows per
    group, but each side is first reduced to one row per key and group, so
    the join moves distinct keys instead of raw rows and a key with many rows
    on both sides does not fan out.
    """
    keys = list(keys)
    lhs = left.groupBy(*keys, *left_by).agg(F.count(F.lit(1)).alias("_l"))
    rhs = right.groupBy(*keys, *right_by).agg(F.count(F.lit(1)).alias("_r"))
    return (
        lhs.join(rhs, keys)
        .groupBy(*left_by, *right_by)
        .agg(F.sum(F.col("_l") * F.col("_r")).alias(name))
    )


def exclude_groups(table: DataFrame, key: str, flagged: DataFrame,
                   hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """Rows of ``table`` whose ``key`` is not among ``flagged``'s keys.

    Written as an anti join, so no key list is collected.  Rows with a NULL
    key are dropped, as ``NOT IN`` would drop them.  Keys holding more than
    ``hot_rows`` rows are excluded in place against a broadcast of the few
    flagged hot keys (``kerbside.operators.skew``).
    """
    rows = table.where(F.col(key).isNotNull())
    kept = split_hot_join(rows, flagged.select(key).distinct(), key, "left_anti", hot_rows)
    return kept.select(*table.columns)


def keep_top_values(table: DataFrame, column: str, top: DataFrame) -> DataFrame:
    """Rows of ``table`` whose non-NULL ``column`` is among ``top[column]``.

    ``top`` is a top-k result with at most k rows, so broadcasting it is
    safe at any data size.
    """
    values = top.select(column).where(F.col(column).isNotNull())
    return table.join(F.broadcast(values), column, "left_semi").select(*table.columns)


def desc_then_asc(metric: str | Column, *keys: str) -> list[Column]:
    """Order by a metric descending (NULL last), then keys ascending (NULL last)."""
    metric_col = F.col(metric) if isinstance(metric, str) else metric
    return [metric_col.desc_nulls_last()] + [F.col(k).asc_nulls_last() for k in keys]


def rank_top_n(table: DataFrame, order: Sequence[Column], n: int,
               rank_col: str = "rnk") -> DataFrame:
    """The first ``n`` rows in ``order``, numbered 1..n in ``rank_col``.

    The limit runs first (a distributed top-k), so the numbering window only
    ever sees ``n`` rows.
    """
    top = table.orderBy(*order).limit(n)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def rank_band(table: DataFrame, order: Sequence[Column], low: int, high: int,
              rank_col: str = "rnk") -> DataFrame:
    """Positions ``low`` to ``high`` (inclusive) in ``order``."""
    return rank_top_n(table, order, high, rank_col).where(F.col(rank_col) >= low)


def top_per_group(table: DataFrame, group: Sequence[str], metric: str,
                  max_rank: int = 1, rank_col: str = "rnk") -> DataFrame:
    """Rows whose dense rank by ``metric`` (descending) in their group is at
    most ``max_rank``; ties share a rank and are all kept."""
    window = Window.partitionBy(*group).orderBy(F.col(metric).desc())
    return (table.withColumn(rank_col, F.dense_rank().over(window))
            .where(F.col(rank_col) <= max_rank))


def column_fill_counts(table: DataFrame, table_name: str) -> DataFrame:
    """Non-NULL count of every column plus the row count, one row per column.

    A single aggregation pass computes all counts; the wide row is then
    unpivoted.
    """
    columns = table.columns
    wide = table.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count(F.col(c)).alias(f"__c{i}") for i, c in enumerate(columns)],
    )
    pairs = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"__c{i}").alias("non_null_count"))
        for i, c in enumerate(columns)
    ])
    return (wide.select(F.col("__rows").alias("row_count"), F.inline(pairs))
            .select(F.lit(table_name).alias("table_name"), "column_name",
                    "non_null_count", "row_count"))
