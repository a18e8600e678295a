"""How busy the emergency services were when a crash happened."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.operators.nearby import nearby_sums
from kerbside.operators.reports import current_reports
from kerbside.plans.sqlparts import sql_current_reports
from kerbside.session import computed_once
from kerbside.sources.extract import Extract

BUSY_HOURS = 2
REACH_KM = 50.0


def responder_load(reports: DataFrame, reach_km: float = REACH_KM, busy_hours: int = BUSY_HOURS) -> DataFrame:
    """For every located crash, the other crashes near it that were still being attended to, and their injured.

    A crash keeps responders busy for ``busy_hours`` and counts for others up to ``reach_km`` away.  Two at the same
    moment count for each other.  Missing locations (out of range, or exactly 0, 0) take no part.
    """
    lat, lon = F.col("LATITUDE"), F.col("LONGITUDE")
    located = computed_once(current_reports(reports, ["CRASH_TS", "LATITUDE", "LONGITUDE", "TOT_INJRY_CNT"]).where(
        lat.between(-90, 90) & lon.between(-180, 180) & ~((lat == 0.0) & (lon == 0.0))).select(
        "CRASH_ID", "LATITUDE", "LONGITUDE", F.unix_micros("CRASH_TS").alias("micros"),
        F.coalesce("TOT_INJRY_CNT", F.lit(0)).cast("long").alias("own_injured")))
    events = located.select("LATITUDE", "LONGITUDE", "micros", F.lit(1).alias("crashes"), F.col("own_injured").alias("injured"))
    loads = nearby_sums(events, "LATITUDE", "LONGITUDE", "micros", reach_km, busy_hours * 3_600_000_000, ["crashes", "injured"])
    return located.join(loads, ["LATITUDE", "LONGITUDE", "micros"]).select(
        "CRASH_ID", (F.col("crashes") - 1).alias("open_crashes"), (F.col("injured") - F.col("own_injured")).alias("open_injured"))


RESPONDER_LOAD_SQL = f"""
WITH c AS (SELECT CRASH_ID, CRASH_TS, radians(LATITUDE) AS la, radians(LONGITUDE) AS lo, coalesce(TOT_INJRY_CNT, 0) AS injured
           FROM {sql_current_reports()} r
           WHERE LATITUDE BETWEEN -90 AND 90 AND LONGITUDE BETWEEN -180 AND 180 AND NOT (LATITUDE = 0 AND LONGITUDE = 0))
SELECT a.CRASH_ID, count(b.CRASH_ID) AS open_crashes, CAST(coalesce(sum(b.injured), 0) AS BIGINT) AS open_injured
FROM c a LEFT JOIN c b ON b.CRASH_TS BETWEEN a.CRASH_TS - INTERVAL 2 HOUR AND a.CRASH_TS AND a.CRASH_ID <> b.CRASH_ID
  AND 2 * 6371 * asin(least(1, sqrt(sin((b.la - a.la) / 2) ** 2 + cos(a.la) * cos(b.la) * sin((b.lo - a.lo) / 2) ** 2))) <= 50
GROUP BY a.CRASH_ID
"""


def responder_load_by_crash_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open crashes near every crash."""
    return responder_load(Extract(spark, data_dir).reports)
