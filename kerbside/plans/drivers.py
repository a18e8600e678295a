"""Drivers followed over several crashes, by the key that stands for their licence."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbside.functions.calendar import utc_date
from kerbside.operators.reports import current_reports
from kerbside.plans.sqlparts import sql_current_reports
from kerbside.session import computed_once
from kerbside.sources.extract import Extract

FOLLOW_UP_HOURS = 8_760


# --- repeat_driver_crashes -----------------------------------------------------------------

def repeat_driver_crashes(driver_keys: DataFrame) -> DataFrame:
    """Drivers in at least two crashes, with those crashes sorted."""
    known = driver_keys.where(F.col("DRVR_KEY").isNotNull())
    return (known.groupBy("DRVR_KEY").agg(F.array_sort(F.collect_set("CRASH_ID")).alias("crash_ids"))
            .select("DRVR_KEY", F.size("crash_ids").cast("long").alias("crashes"), "crash_ids").where("crashes > 1"))


REPEAT_DRIVER_CRASHES_SQL = """
SELECT DRVR_KEY, count(DISTINCT CRASH_ID) AS crashes, list_sort(list(DISTINCT CRASH_ID)) AS crash_ids
FROM driver_keys WHERE DRVR_KEY IS NOT NULL GROUP BY DRVR_KEY HAVING count(DISTINCT CRASH_ID) > 1
"""


# --- driver_recrash_cohorts ----------------------------------------------------------------

def driver_recrash_cohorts(driver_keys: DataFrame, reports: DataFrame, follow_up_hours: int = FOLLOW_UP_HOURS) -> DataFrame:
    """How many drivers crash again within the follow-up time, by the UTC quarter of their first crash.

    Drivers whose follow-up isn't over at the latest crash of all are left out, since they could still crash again.
    """
    span = follow_up_hours * 3_600_000_000
    current = computed_once(current_reports(reports, ["CRASH_TS"]).select("CRASH_ID", "CRASH_TS", F.unix_micros("CRASH_TS").alias("at")))
    latest = current.agg(F.max("at")).head()[0]
    crashes = driver_keys.where(F.col("DRVR_KEY").isNotNull()).select("DRVR_KEY", "CRASH_ID").distinct().join(current, "CRASH_ID")
    # Only the first two crashes of a driver matter; the others are dropped before the shuffle.
    nth = F.row_number().over(Window.partitionBy("DRVR_KEY").orderBy("at", "CRASH_ID"))
    drivers = (crashes.withColumn("nth", nth).where("nth <= 2").groupBy("DRVR_KEY")
               .agg(F.min("at").alias("first"), F.min("CRASH_TS").alias("first_ts"), F.max(F.when(F.col("nth") == 2, F.col("at"))).alias("second"))
               .where(F.col("first") <= F.lit(latest).cast("long") - span))
    day = utc_date("first_ts")
    return (drivers.groupBy(F.concat(F.year(day), F.lit("-Q"), F.quarter(day)).alias("cohort"))
            .agg(F.count("*").alias("drivers"), F.count_if(F.col("second") - F.col("first") <= span).alias("recrashed"))
            .withColumn("recrash_share", F.col("recrashed") / F.col("drivers")))


DRIVER_RECRASH_COHORTS_SQL = f"""
WITH r AS (SELECT CRASH_ID, CRASH_TS FROM {sql_current_reports()}),
c AS (SELECT DISTINCT DRVR_KEY, CRASH_ID, CRASH_TS FROM driver_keys JOIN r USING (CRASH_ID) WHERE DRVR_KEY IS NOT NULL),
d AS (SELECT DRVR_KEY, list_sort(list(CRASH_TS)) AS ts FROM c GROUP BY DRVR_KEY)
SELECT year(ts[1]) || '-Q' || quarter(ts[1]) AS cohort, count(*) AS drivers,
  count(*) FILTER (epoch_us(ts[2]) - epoch_us(ts[1]) <= 8760 * 3600000000) AS recrashed,
  count(*) FILTER (epoch_us(ts[2]) - epoch_us(ts[1]) <= 8760 * 3600000000) / count(*) AS recrash_share
FROM d WHERE epoch_us((SELECT max(CRASH_TS) FROM r)) - epoch_us(ts[1]) >= 8760 * 3600000000 GROUP BY 1
"""


def repeat_driver_crashes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drivers in more than one crash."""
    return repeat_driver_crashes(Extract(spark, data_dir).driver_keys)


def driver_recrash_cohorts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drivers who crash again within a year."""
    e = Extract(spark, data_dir)
    return driver_recrash_cohorts(e.driver_keys, e.reports)
