"""What goes out to others: changes between two releases of the reports, and an open extract of persons."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.operators.reports import VERSION_ORDER
from kerbside.plans.quality import expand_copies
from kerbside.session import computed_once
from kerbside.sources.extract import Extract

PERSON_KEY = ("CRASH_ID", "UNIT_NBR", "PRSN_NBR")

# --- report_release_changes --------------------------------------------------------------

# Columns of a release whose changes its users are told about.
RELEASED_COLUMNS = ("CRASH_TS", "RPT_CNTY_ID", "RPT_CITY_ID", "CRASH_SEV_ID", "TOT_DEATH_CNT", "TOT_INJRY_CNT",
                    "LATITUDE", "LONGITUDE", "NARRATIVE")
EARLIER, LATER = "2021-01-01", "2021-07-01"


def report_release_changes(reports: DataFrame, earlier: str = EARLIER, later: str = LATER) -> DataFrame:
    """Crashes that differ between the releases of two dates, 00:00 UTC, the earlier one first.

    A release holds the current reports by what had been received before its date.  Both come from one
    aggregation over the deliveries, combined before the shuffle.
    """
    def release(date: str) -> Column:
        received = F.unix_micros("RECEIVED_TS") < F.unix_micros(F.lit(f"{date} 00:00:00+00:00").cast("timestamp"))
        # Deliveries without an order aren't looked at.
        return F.max_by(F.struct("RPT_STATUS", *RELEASED_COLUMNS), F.when(received, F.struct(*VERSION_ORDER)))

    both = reports.groupBy("CRASH_ID").agg(release(earlier).alias("old"), release(later).alias("new"))
    listed = {c: F.coalesce(F.col(f"{c}.RPT_STATUS") != "VOID", F.lit(False)) for c in ("old", "new")}
    differing = F.array_compact(F.array(*(
        F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in sorted(RELEASED_COLUMNS))))
    rows = both.select("CRASH_ID", "old", "new", listed["old"].alias("before"), listed["new"].alias("after")).where("before or after")
    change = (F.when(~F.col("before"), "ADDED").when(~F.col("after"), "WITHDRAWN").when(F.size("differing") > 0, "CHANGED"))
    return rows.withColumn("differing", differing).withColumn("change", change).where("change is not null").select(
        "CRASH_ID", "change",
        F.when(F.col("change") == "CHANGED", F.col("differing")).otherwise(F.array().cast("array<string>")).alias("changed_columns"),
        F.when(F.col("before"), F.col("old.TOT_DEATH_CNT")).alias("deaths_before"),
        F.when(F.col("after"), F.col("new.TOT_DEATH_CNT")).alias("deaths_after"))


def _sql_release(date: str) -> str:
    return f"""(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY CRASH_ID
      ORDER BY REPORT_VERSION DESC, RECEIVED_TS DESC, REPORT_SEQ DESC) AS rn FROM crash_reports
      WHERE RECEIVED_TS < TIMESTAMPTZ '{date} 00:00:00+00') WHERE rn = 1 AND RPT_STATUS <> 'VOID')"""


REPORT_RELEASE_CHANGES_SQL = f"""
WITH c AS (SELECT coalesce(a.CRASH_ID, b.CRASH_ID) AS CRASH_ID,
    CASE WHEN a.CRASH_ID IS NULL THEN 'ADDED' WHEN b.CRASH_ID IS NULL THEN 'WITHDRAWN' ELSE 'CHANGED' END AS change,
    CASE WHEN a.CRASH_ID IS NULL OR b.CRASH_ID IS NULL THEN [] ELSE list_filter([
      {", ".join(f"CASE WHEN a.{c} IS DISTINCT FROM b.{c} THEN '{c}' END" for c in sorted(RELEASED_COLUMNS))}
    ], lambda x: x IS NOT NULL) END AS changed_columns, a.TOT_DEATH_CNT AS deaths_before, b.TOT_DEATH_CNT AS deaths_after
  FROM {_sql_release(EARLIER)} a FULL JOIN {_sql_release(LATER)} b ON a.CRASH_ID = b.CRASH_ID)
SELECT * FROM c WHERE change <> 'CHANGED' OR len(changed_columns) > 0
"""


# --- public_release_extract ---------------------------------------------------------------

# What outsiders might recognise a person by.
TRAITS = ("age_band", "zip3", "gender", "ethnicity")
LEAST_ALIKE = 5


def public_persons(persons: DataFrame, least_alike: int = LEAST_ALIKE) -> DataFrame:
    """Persons for open publication: traits in coarse steps, and none where fewer than ``least_alike`` share them.

    Persons are counted by what is released and written out again from the counts, so neither a key nor
    an order made from one can get out.
    """
    age = F.when(F.col("PRSN_AGE").rlike(r"^[0-9]+\z"), F.col("PRSN_AGE").try_cast("decimal(38,0)"))
    low = (F.floor(age / 10) * 10).cast("int")
    one_each = persons.groupBy(*PERSON_KEY).agg(F.min(F.struct(
        F.when(age.between(1, 110), F.concat_ws("-", low, low + 9)).alias("age_band"),
        F.when(F.col("DRVR_ZIP").rlike("^[0-9]{5}"), F.substring("DRVR_ZIP", 1, 3)).alias("zip3"),
        F.col("PRSN_GNDR_ID").alias("gender"), F.col("PRSN_ETHNICITY_ID").alias("ethnicity"),
        F.col("PRSN_INJRY_SEV_ID").alias("severity"))).alias("p"))
    counts = computed_once(one_each.groupBy("p").agg(F.count("*").alias("persons")).select("p.*", "persons"))
    alike = counts.groupBy(*(F.col(t).alias(f"_{t}") for t in TRAITS)).agg(F.sum("persons").alias("alike"))
    same = [F.col(t).eqNullSafe(F.col(f"_{t}")) for t in TRAITS]
    rows = counts.join(alike, same).withColumn("suppressed", F.col("alike") < least_alike)
    released = rows.groupBy(*(F.when(~F.col("suppressed"), F.col(t)).alias(t) for t in TRAITS), "severity", "suppressed").agg(
        F.sum("persons").alias("persons"))
    return expand_copies(released, F.col("persons")).select(*TRAITS, "severity", "suppressed")


PUBLIC_PERSONS_SQL = r"""
WITH p AS (SELECT DISTINCT ON (CRASH_ID, UNIT_NBR, PRSN_NBR)
    CASE WHEN regexp_full_match(PRSN_AGE, '[0-9]+') THEN TRY_CAST(PRSN_AGE AS INTEGER) END AS age,
    CASE WHEN regexp_matches(DRVR_ZIP, '^[0-9]{5}') THEN left(DRVR_ZIP, 3) END AS zip3,
    PRSN_GNDR_ID AS gender, PRSN_ETHNICITY_ID AS ethnicity, PRSN_INJRY_SEV_ID AS severity FROM crash_persons),
b AS (SELECT * EXCLUDE (age), CASE WHEN age BETWEEN 1 AND 110 THEN (age // 10 * 10) || '-' || (age // 10 * 10 + 9) END AS age_band FROM p),
n AS (SELECT *, count(*) OVER (PARTITION BY age_band, zip3, gender, ethnicity) < 5 AS suppressed FROM b)
SELECT CASE WHEN NOT suppressed THEN age_band END AS age_band, CASE WHEN NOT suppressed THEN zip3 END AS zip3,
  CASE WHEN NOT suppressed THEN gender END AS gender, CASE WHEN NOT suppressed THEN ethnicity END AS ethnicity, severity, suppressed
FROM n
"""


def report_release_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes of the crash reports between two releases."""
    return report_release_changes(Extract(spark, data_dir).reports)


def public_release_extract_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Person records that single nobody out."""
    return public_persons(Extract(spark, data_dir).crash_persons)
