"""Selecting the current version of each crash report.

A crash can be reported several times: corrections carry a higher
REPORT_VERSION, a delivery can arrive twice, and a VOID version withdraws
the crash.  The current report of a crash is its delivery with the highest
REPORT_VERSION, ties broken by later RECEIVED_TS and then higher
REPORT_SEQ; a crash whose winning delivery is VOID has none.

The winner is found with ``max_by`` in a grouped aggregation, which is
combined map-side before the shuffle, so the cost is one row per crash and
task no matter how many deliveries a crash has.  The choice depends only on
the delivery values, never on arrival order, so merging the same deliveries
again gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VERSION_ORDER = ("REPORT_VERSION", "RECEIVED_TS", "REPORT_SEQ")


def latest_deliveries(reports: DataFrame, columns=None) -> DataFrame:
    """The winning delivery of every crash, VOID ones included.

    ``columns`` limits the carried columns (the key, status and ordering
    columns are always kept); pass it when a caller needs a few fields, so
    long texts such as the narrative are not shuffled.
    """
    if columns is None:
        columns = reports.columns
    else:
        wanted = ["CRASH_ID", "RPT_STATUS", *VERSION_ORDER, *columns]
        columns = [c for c in reports.columns if c in set(wanted)]
    winner = F.max_by(F.struct(*columns), F.struct(*VERSION_ORDER))
    return reports.groupBy("CRASH_ID").agg(winner.alias("_w")).select(
        *[F.col(f"_w.{c}").alias(c) for c in columns])


def current_reports(reports: DataFrame, columns=None) -> DataFrame:
    """One row per crash with a current (non-VOID) report.

    All columns, or the key, status, ordering columns and ``columns``.
    """
    return latest_deliveries(reports, columns).where(F.col("RPT_STATUS") != "VOID")


def distinct_deliveries(reports: DataFrame) -> DataFrame:
    """Deliveries with repeats removed: one row per REPORT_SEQ."""
    return reports.dropDuplicates(["REPORT_SEQ"])
