"""Analyses over the crash report feed.

The feed is typed and versioned: every delivery of a report version is a
row, corrections raise REPORT_VERSION and VOID withdraws a crash.  Most
analyses here start from the current report of each crash
(``kerbside.operators.reports``) and use UTC calendar fields of its
CRASH_TS.

Where person or unit rows meet the crash-level report, they are first
reduced to one row per crash (or per crash and attribute), so one crash with
an enormous number of rows never lands in a single join task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbside.functions.calendar import iso_weekday, utc_date, utc_hour, utc_month, utc_year
from kerbside.functions.numbers import lenient_int, trimmed
from kerbside.operators.relational import UNIT_KEY, rank_top_n
from kerbside.operators.reports import current_reports, distinct_deliveries
from kerbside.operators.skew import DEFAULT_HOT_ROWS, split_hot_join
from kerbside.plans.profiles import dead_persons
from kerbside.plans.sqlparts import sql_current_reports, sql_death, sql_int
from kerbside.sources.extract import Extract

CURRENT = sql_current_reports()


def _deaths(c: str = "TOT_DEATH_CNT") -> F.Column:
    return F.coalesce(F.col(c), F.lit(0)).cast("bigint")


def _fatal(c: str = "TOT_DEATH_CNT") -> F.Column:
    return F.coalesce(F.col(c) > 0, F.lit(False))


# --- crash_reports_current_upsert -----------------------------------------------

def current_report_table(reports: DataFrame) -> DataFrame:
    """One row per crash with its current report, all delivery columns."""
    return current_reports(reports)


CRASH_REPORTS_CURRENT_UPSERT_SQL = f"""
SELECT * REPLACE (CAST(CRASH_TS AS TIMESTAMP) AS CRASH_TS, CAST(RECEIVED_TS AS TIMESTAMP) AS RECEIVED_TS)
FROM {CURRENT}
"""


# --- crash_reports_history ---------------------------------------------------------

def report_history(reports: DataFrame) -> DataFrame:
    """Every (crash, version) with its validity interval and current flag.

    A version is valid from its receipt until the next higher version of
    the same crash arrives; only the highest version of a crash that is not
    VOID is current.  Windows are per crash, and a crash has few versions.
    """
    per_version = reports.groupBy("CRASH_ID", "REPORT_VERSION").agg(
        F.max_by(F.struct("REPORT_SEQ", "RPT_STATUS", "CRASH_SEV_ID", "TOT_DEATH_CNT",
                          "RECEIVED_TS"), F.col("REPORT_SEQ")).alias("_d"))
    by_crash = Window.partitionBy("CRASH_ID").orderBy("REPORT_VERSION")
    latest = Window.partitionBy("CRASH_ID")
    return per_version.select(
        "CRASH_ID", "REPORT_VERSION",
        F.col("_d.REPORT_SEQ").alias("REPORT_SEQ"),
        F.col("_d.RPT_STATUS").alias("RPT_STATUS"),
        F.col("_d.CRASH_SEV_ID").alias("CRASH_SEV_ID"),
        F.col("_d.TOT_DEATH_CNT").alias("TOT_DEATH_CNT"),
        F.col("_d.RECEIVED_TS").alias("valid_from"),
        F.lead(F.col("_d.RECEIVED_TS")).over(by_crash).alias("valid_to"),
        ((F.col("REPORT_VERSION") == F.max("REPORT_VERSION").over(latest))
         & (F.col("_d.RPT_STATUS") != "VOID")).alias("is_current"),
    )


CRASH_REPORTS_HISTORY_SQL = """
WITH v AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY CRASH_ID, REPORT_VERSION
                                              ORDER BY REPORT_SEQ DESC) AS rn FROM crash_reports)
  WHERE rn = 1)
SELECT CRASH_ID, REPORT_VERSION, REPORT_SEQ, RPT_STATUS, CRASH_SEV_ID, TOT_DEATH_CNT,
       CAST(RECEIVED_TS AS TIMESTAMP) AS valid_from,
       CAST(lead(RECEIVED_TS) OVER (PARTITION BY CRASH_ID ORDER BY REPORT_VERSION) AS TIMESTAMP) AS valid_to,
       (REPORT_VERSION = max(REPORT_VERSION) OVER (PARTITION BY CRASH_ID) AND RPT_STATUS <> 'VOID')
         AS is_current
FROM v
"""


# --- late_report_audit ----------------------------------------------------------------

def late_report_audit(reports: DataFrame, late_hours: float = 720.0) -> DataFrame:
    """First reports received more than ``late_hours`` after the crash, or
    before it; repeated deliveries count once."""
    firsts = distinct_deliveries(reports.where(F.col("REPORT_VERSION") == 1).select(
        "REPORT_SEQ", "CRASH_ID", "CRASH_TS", "RECEIVED_TS"))
    delay = (F.unix_micros("RECEIVED_TS") - F.unix_micros("CRASH_TS")) / F.lit(3_600_000_000.0)
    flagged = firsts.withColumn("delay_hours", delay.cast("double")).withColumn(
        "issue", F.when(F.col("delay_hours") > late_hours, "LATE")
        .when(F.col("delay_hours") < 0, "BEFORE_CRASH"))
    return flagged.where(F.col("issue").isNotNull())


LATE_REPORT_AUDIT_SQL = """
WITH d AS (SELECT DISTINCT REPORT_SEQ, CRASH_ID, CRASH_TS, RECEIVED_TS FROM crash_reports WHERE REPORT_VERSION = 1),
h AS (SELECT *, (epoch_us(RECEIVED_TS) - epoch_us(CRASH_TS)) / 3600000000.0 AS delay_hours FROM d)
SELECT REPORT_SEQ, CRASH_ID, CAST(CRASH_TS AS TIMESTAMP) AS CRASH_TS,
       CAST(RECEIVED_TS AS TIMESTAMP) AS RECEIVED_TS, delay_hours,
       CASE WHEN delay_hours > 720 THEN 'LATE' ELSE 'BEFORE_CRASH' END AS issue
FROM h WHERE delay_hours > 720 OR delay_hours < 0
"""


# --- monthly_fatality_trend -------------------------------------------------------------

def monthly_fatality_trend(reports: DataFrame) -> DataFrame:
    """Crashes and deaths per UTC month of current reports, every month from
    the first to the last (gaps as zeros), with the previous month's deaths
    and the trailing three-month mean.

    The month calendar spans the feed's date range, so it is tiny; the
    unpartitioned trailing windows run over that calendar only.
    """
    current = current_reports(reports, ["CRASH_TS", "TOT_DEATH_CNT"]).select(
        F.trunc(utc_date("CRASH_TS"), "month").alias("m"), _deaths().alias("d"))
    monthly = current.groupBy("m").agg(F.count(F.lit(1)).alias("crashes"),
                                       F.sum("d").alias("deaths"))
    calendar = monthly.agg(F.min("m").alias("lo"), F.max("m").alias("hi")).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("m"))
    filled = calendar.join(monthly, "m", "left").select(
        "m", F.coalesce("crashes", F.lit(0)).cast("bigint").alias("crashes"),
        F.coalesce("deaths", F.lit(0)).cast("bigint").alias("deaths"))
    order = Window.orderBy("m")
    return filled.select(
        F.date_format("m", "yyyy-MM").alias("month"), "crashes", "deaths",
        F.lag("deaths").over(order).alias("deaths_prev_month"),
        F.avg("deaths").over(order.rowsBetween(-2, 0)).alias("deaths_3m_avg"))


MONTHLY_FATALITY_TREND_SQL = f"""
WITH c AS (SELECT date_trunc('month', CAST(CRASH_TS AS DATE)) AS m, coalesce(TOT_DEATH_CNT, 0) AS d FROM {CURRENT}),
g AS (SELECT m, count(*) AS crashes, sum(d) AS deaths FROM c GROUP BY m),
cal AS (SELECT CAST(unnest(generate_series(min(m), max(m), INTERVAL 1 MONTH)) AS DATE) AS m FROM g),
f AS (SELECT cal.m, coalesce(g.crashes, 0) AS crashes, CAST(coalesce(g.deaths, 0) AS BIGINT) AS deaths
      FROM cal LEFT JOIN g ON CAST(g.m AS DATE) = cal.m)
SELECT strftime(m, '%Y-%m') AS month, crashes, deaths,
       lag(deaths) OVER (ORDER BY m) AS deaths_prev_month,
       avg(deaths) OVER (ORDER BY m ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS deaths_3m_avg
FROM f
"""


# --- rolling_7day_fatalities ----------------------------------------------------------

def rolling_7day_fatalities(reports: DataFrame, days: int = 7) -> DataFrame:
    """Deaths per UTC crash date, every date from first to last, with the
    trailing ``days``-day sum."""
    current = current_reports(reports, ["CRASH_TS", "TOT_DEATH_CNT"]).select(
        utc_date("CRASH_TS").alias("crash_date"), _deaths().alias("d"))
    daily = current.groupBy("crash_date").agg(F.sum("d").alias("deaths"))
    calendar = daily.agg(F.min("crash_date").alias("lo"), F.max("crash_date").alias("hi")).select(
        F.explode(F.sequence("lo", "hi")).alias("crash_date"))
    filled = calendar.join(daily, "crash_date", "left").select(
        "crash_date", F.coalesce("deaths", F.lit(0)).cast("bigint").alias("deaths"))
    order = Window.orderBy("crash_date").rowsBetween(-(days - 1), 0)
    return filled.withColumn("deaths_7d", F.sum("deaths").over(order).cast("bigint"))


ROLLING_7DAY_FATALITIES_SQL = f"""
WITH c AS (SELECT CAST(CRASH_TS AS DATE) AS crash_date, coalesce(TOT_DEATH_CNT, 0) AS d FROM {CURRENT}),
g AS (SELECT crash_date, sum(d) AS deaths FROM c GROUP BY crash_date),
cal AS (SELECT CAST(unnest(generate_series(min(crash_date), max(crash_date), INTERVAL 1 DAY)) AS DATE) AS crash_date FROM g),
f AS (SELECT cal.crash_date, CAST(coalesce(g.deaths, 0) AS BIGINT) AS deaths FROM cal LEFT JOIN g USING (crash_date))
SELECT crash_date, deaths,
       CAST(sum(deaths) OVER (ORDER BY crash_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS BIGINT) AS deaths_7d
FROM f
"""


# --- county_crash_ranking ----------------------------------------------------------------

def county_crash_ranking(reports: DataFrame) -> DataFrame:
    """Crashes per county and UTC year of current reports, ranked within the
    year (ties share a rank, the next rank is skipped)."""
    current = current_reports(reports, ["CRASH_TS", "RPT_CNTY_ID"])
    counts = (current.select(utc_year("CRASH_TS").alias("crash_year"), "RPT_CNTY_ID")
              .groupBy("crash_year", "RPT_CNTY_ID").agg(F.count(F.lit(1)).alias("crashes")))
    by_year = Window.partitionBy("crash_year").orderBy(F.col("crashes").desc())
    return counts.withColumn("rnk", F.rank().over(by_year).cast("int"))


COUNTY_CRASH_RANKING_SQL = f"""
WITH g AS (SELECT CAST(year(CRASH_TS) AS INTEGER) AS crash_year, RPT_CNTY_ID, count(*) AS crashes
           FROM {CURRENT} GROUP BY ALL)
SELECT *, CAST(rank() OVER (PARTITION BY crash_year ORDER BY crashes DESC) AS INTEGER) AS rnk FROM g
"""


# --- severity_by_year -----------------------------------------------------------------------

def severity_by_year(reports: DataFrame) -> DataFrame:
    """Current-report crashes per UTC crash year and reported severity, with
    the severity's share of the year and the deaths it accounts for."""
    current = current_reports(reports, ["CRASH_TS", "CRASH_SEV_ID", "TOT_DEATH_CNT"])
    counts = (current.select(utc_year("CRASH_TS").alias("crash_year"), "CRASH_SEV_ID",
                             _deaths().alias("d"))
              .groupBy("crash_year", "CRASH_SEV_ID")
              .agg(F.count(F.lit(1)).alias("crashes"), F.sum("d").cast("bigint").alias("deaths")))
    per_year = Window.partitionBy("crash_year")
    return counts.withColumn(
        "year_share", (F.col("crashes") / F.sum("crashes").over(per_year)).cast("double"))


SEVERITY_BY_YEAR_SQL = f"""
WITH g AS (SELECT CAST(year(CRASH_TS) AS INTEGER) AS crash_year, CRASH_SEV_ID, count(*) AS crashes,
                  CAST(sum(coalesce(TOT_DEATH_CNT, 0)) AS BIGINT) AS deaths
           FROM {CURRENT} GROUP BY ALL)
SELECT *, CAST(crashes AS DOUBLE) / sum(crashes) OVER (PARTITION BY crash_year) AS year_share FROM g
"""


# --- severity_corrections ------------------------------------------------------------------

def severity_corrections(reports: DataFrame) -> DataFrame:
    """How corrections change a crash's reported severity.

    For every crash with a current report, the severity of its first
    report (lowest version, then earliest receipt, then lowest delivery
    number) against the current one: crashes per (first, current) pair,
    and how many of them changed their death count.
    """
    first = reports.groupBy("CRASH_ID").agg(F.min_by(
        F.struct(F.col("CRASH_SEV_ID").alias("first_severity"),
                 F.col("TOT_DEATH_CNT").alias("first_deaths")),
        F.struct("REPORT_VERSION", "RECEIVED_TS", "REPORT_SEQ")).alias("_f"))
    current = current_reports(reports, ["CRASH_SEV_ID", "TOT_DEATH_CNT"]).select(
        "CRASH_ID", F.col("CRASH_SEV_ID").alias("current_severity"),
        F.col("TOT_DEATH_CNT").alias("current_deaths"))
    pairs = current.join(first, "CRASH_ID").select(
        F.col("_f.first_severity").alias("first_severity"), "current_severity",
        (~F.col("_f.first_deaths").eqNullSafe(F.col("current_deaths"))).alias("_moved"))
    return pairs.groupBy("first_severity", "current_severity").agg(
        F.count(F.lit(1)).alias("crashes"), F.count_if("_moved").alias("death_count_changed"))


SEVERITY_CORRECTIONS_SQL = f"""
WITH f AS (SELECT * FROM (SELECT CRASH_ID, CRASH_SEV_ID AS first_severity, TOT_DEATH_CNT AS first_deaths,
             row_number() OVER (PARTITION BY CRASH_ID ORDER BY REPORT_VERSION, RECEIVED_TS, REPORT_SEQ) AS rn
           FROM crash_reports) WHERE rn = 1)
SELECT f.first_severity, c.CRASH_SEV_ID AS current_severity, count(*) AS crashes,
       count(*) FILTER (WHERE f.first_deaths IS DISTINCT FROM c.TOT_DEATH_CNT) AS death_count_changed
FROM {CURRENT} c JOIN f USING (CRASH_ID) GROUP BY 1, 2
"""


# --- crash_hour_weekday_matrix ----------------------------------------------------------

def crash_hour_weekday_matrix(reports: DataFrame) -> DataFrame:
    """Crashes and fatal crashes by ISO weekday and UTC hour of the crash."""
    current = current_reports(reports, ["CRASH_TS", "TOT_DEATH_CNT"])
    cells = current.select(iso_weekday(utc_date("CRASH_TS")).alias("weekday"),
                           utc_hour("CRASH_TS").alias("hour"), _fatal().alias("fatal"))
    return cells.groupBy("weekday", "hour").agg(
        F.count(F.lit(1)).alias("crashes"), F.count_if("fatal").alias("fatal_crashes"))


CRASH_HOUR_WEEKDAY_MATRIX_SQL = f"""
SELECT CAST(isodow(CRASH_TS) AS INTEGER) AS weekday, CAST(hour(CRASH_TS) AS INTEGER) AS hour,
       count(*) AS crashes, count(*) FILTER (WHERE TOT_DEATH_CNT > 0) AS fatal_crashes
FROM {CURRENT} GROUP BY ALL
"""


# --- geo_grid_hotspots -------------------------------------------------------------------

def geo_grid_hotspots(reports: DataFrame, k: int = 20, cells_per_degree: int = 10) -> DataFrame:
    """The ``k`` map cells with the most current-report crashes.

    Locations that are NULL or exactly (0.0, 0.0) are treated as missing.
    """
    current = current_reports(reports, ["LATITUDE", "LONGITUDE", "TOT_DEATH_CNT"]).where(
        F.col("LATITUDE").isNotNull() & F.col("LONGITUDE").isNotNull()
        & ~((F.col("LATITUDE") == 0.0) & (F.col("LONGITUDE") == 0.0)))
    cells = current.select(
        F.floor(F.col("LATITUDE") * float(cells_per_degree)).cast("int").alias("lat_cell"),
        F.floor(F.col("LONGITUDE") * float(cells_per_degree)).cast("int").alias("lon_cell"),
        _fatal().alias("fatal"))
    counts = cells.groupBy("lat_cell", "lon_cell").agg(
        F.count(F.lit(1)).alias("crashes"), F.count_if("fatal").alias("fatal_crashes"))
    order = [F.col("crashes").desc(), F.col("lat_cell").asc(), F.col("lon_cell").asc()]
    return rank_top_n(counts, order, k)


GEO_GRID_HOTSPOTS_SQL = f"""
WITH c AS (SELECT CAST(floor(LATITUDE * 10.0) AS INTEGER) AS lat_cell,
                  CAST(floor(LONGITUDE * 10.0) AS INTEGER) AS lon_cell, TOT_DEATH_CNT
           FROM {CURRENT}
           WHERE LATITUDE IS NOT NULL AND LONGITUDE IS NOT NULL AND NOT (LATITUDE = 0.0 AND LONGITUDE = 0.0)),
g AS (SELECT lat_cell, lon_cell, count(*) AS crashes, count(*) FILTER (WHERE TOT_DEATH_CNT > 0) AS fatal_crashes
      FROM c GROUP BY ALL)
SELECT *, CAST(row_number() OVER (ORDER BY crashes DESC, lat_cell, lon_cell) AS INTEGER) AS rnk
FROM g ORDER BY crashes DESC, lat_cell, lon_cell LIMIT 20
"""


# --- report_severity_mismatch ---------------------------------------------------------

def crash_deaths(persons: DataFrame) -> DataFrame:
    """Per crash with person rows: its number of dead persons."""
    return dead_persons(persons).groupBy("CRASH_ID").agg(
        F.count_if("dead").alias("extract_deaths"))


def report_severity_mismatch(reports: DataFrame, persons: DataFrame) -> DataFrame:
    """Crashes whose current report's death count is missing or differs from
    the dead persons in the extract."""
    current = current_reports(reports, ["TOT_DEATH_CNT", "CRASH_SEV_ID"]).select(
        "CRASH_ID", F.col("TOT_DEATH_CNT").alias("report_deaths"), "CRASH_SEV_ID")
    joined = current.join(crash_deaths(persons), "CRASH_ID")
    return joined.where(F.col("report_deaths").isNull()
                        | (F.col("report_deaths") != F.col("extract_deaths"))).select(
        "CRASH_ID", "report_deaths", "extract_deaths", "CRASH_SEV_ID")


REPORT_SEVERITY_MISMATCH_SQL = f"""
WITH p AS (SELECT CRASH_ID, UNIT_NBR, PRSN_NBR, bool_or({sql_death('DEATH_CNT')}) AS dead FROM crash_persons GROUP BY ALL),
e AS (SELECT CRASH_ID, count(*) FILTER (WHERE dead) AS extract_deaths FROM p GROUP BY CRASH_ID)
SELECT c.CRASH_ID, c.TOT_DEATH_CNT AS report_deaths, e.extract_deaths, c.CRASH_SEV_ID
FROM {CURRENT} c JOIN e USING (CRASH_ID)
WHERE c.TOT_DEATH_CNT IS NULL OR c.TOT_DEATH_CNT <> e.extract_deaths
"""


# --- pedestrian_fatalities_by_county -----------------------------------------------------

def pedestrian_fatalities_by_county(persons: DataFrame, reports: DataFrame) -> DataFrame:
    """Dead pedestrians and their crashes per county of the current report;
    crashes without a current report count under a NULL county."""
    per_crash = (dead_persons(persons.where(F.col("PRSN_TYPE_ID") == "PEDESTRIAN"))
                 .where("dead").groupBy("CRASH_ID").agg(F.count(F.lit(1)).alias("_n")))
    county = current_reports(reports, ["RPT_CNTY_ID"]).select("CRASH_ID", "RPT_CNTY_ID")
    return (per_crash.join(county, "CRASH_ID", "left").groupBy("RPT_CNTY_ID")
            .agg(F.sum("_n").cast("bigint").alias("pedestrian_deaths"),
                 F.count(F.lit(1)).alias("crashes")))


PEDESTRIAN_FATALITIES_BY_COUNTY_SQL = f"""
WITH p AS (SELECT CRASH_ID, UNIT_NBR, PRSN_NBR, bool_or({sql_death('DEATH_CNT')}) AS dead
           FROM crash_persons WHERE PRSN_TYPE_ID = 'PEDESTRIAN' GROUP BY ALL),
d AS (SELECT CRASH_ID, count(*) AS n FROM p WHERE dead GROUP BY CRASH_ID)
SELECT c.RPT_CNTY_ID, CAST(sum(d.n) AS BIGINT) AS pedestrian_deaths, count(*) AS crashes
FROM d LEFT JOIN {CURRENT} c USING (CRASH_ID) GROUP BY c.RPT_CNTY_ID
"""


# --- property_damage_by_county -----------------------------------------------------------

# Damaged-property texts that mean no property was damaged (after trim and upper-case).
NO_PROPERTY_TEXTS = ("NONE", "NONE1", "UNKNOWN")


def property_damage_by_county(damages: DataFrame, reports: DataFrame) -> DataFrame:
    """Crashes with a damaged-property entry, and the entries, per county of
    the current report."""
    text = F.upper(trimmed("DAMAGED_PROPERTY"))
    naming = damages.where(F.col("DAMAGED_PROPERTY").isNotNull() & ~text.isin(*NO_PROPERTY_TEXTS))
    per_crash = naming.groupBy("CRASH_ID").agg(F.count(F.lit(1)).alias("_n"))
    county = current_reports(reports, ["RPT_CNTY_ID"]).select("CRASH_ID", "RPT_CNTY_ID")
    return (per_crash.join(county, "CRASH_ID").groupBy("RPT_CNTY_ID")
            .agg(F.count(F.lit(1)).alias("crashes"), F.sum("_n").cast("bigint").alias("entries")))


PROPERTY_DAMAGE_BY_COUNTY_SQL = f"""
WITH d AS (SELECT CRASH_ID, count(*) AS n FROM crash_damages
           WHERE DAMAGED_PROPERTY IS NOT NULL AND upper(trim(DAMAGED_PROPERTY, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) NOT IN ('NONE', 'NONE1', 'UNKNOWN')
           GROUP BY CRASH_ID)
SELECT c.RPT_CNTY_ID, count(*) AS crashes, CAST(sum(d.n) AS BIGINT) AS entries
FROM d JOIN {CURRENT} c USING (CRASH_ID) GROUP BY c.RPT_CNTY_ID
"""


# --- vehicle_age_severity ----------------------------------------------------------------

def _age_band(age: F.Column) -> F.Column:
    return (F.when(age < 0, "<0").when(age <= 4, "0-4").when(age <= 9, "5-9")
            .when(age <= 14, "10-14").when(age <= 19, "15-19").otherwise("20+"))


def vehicle_age_severity(units: DataFrame, reports: DataFrame) -> DataFrame:
    """Units and fatal-unit share by vehicle age band at the crash.

    Units are first reduced to (crash, model year, fatal) counts, so the
    join with the crash-level report moves a few rows per crash.
    """
    year = F.when(F.col("VEH_MOD_YEAR").rlike(r"^[0-9]{4}\z"), F.col("VEH_MOD_YEAR").try_cast("int"))
    per_unit = units.groupBy(*UNIT_KEY).agg(
        F.min(year).alias("model_year"),
        F.max(F.coalesce(lenient_int("DEATH_CNT") >= 1, F.lit(False))).alias("fatal"))
    per_crash = (per_unit.where(F.col("model_year").isNotNull())
                 .groupBy("CRASH_ID", "model_year", "fatal").agg(F.count(F.lit(1)).alias("_n")))
    crash_year = current_reports(reports, ["CRASH_TS"]).select(
        "CRASH_ID", utc_year("CRASH_TS").alias("crash_year"))
    banded = per_crash.join(crash_year, "CRASH_ID").select(
        _age_band(F.col("crash_year") - F.col("model_year")).alias("age_band"), "fatal", "_n")
    return (banded.groupBy("age_band")
            .agg(F.sum("_n").cast("bigint").alias("units"),
                 F.sum(F.when(F.col("fatal"), F.col("_n")).otherwise(0)).cast("bigint")
                 .alias("fatal_units"))
            .withColumn("fatal_share", (F.col("fatal_units") / F.col("units")).cast("double")))


VEHICLE_AGE_SEVERITY_SQL = f"""
WITH u AS (SELECT CRASH_ID, UNIT_NBR,
             min(CASE WHEN regexp_matches(VEH_MOD_YEAR, '^[0-9]{{4}}$') THEN CAST(VEH_MOD_YEAR AS INTEGER) END) AS model_year,
             bool_or(coalesce({sql_int('DEATH_CNT')} >= 1, false)) AS fatal
           FROM crash_units GROUP BY ALL),
a AS (SELECT year(c.CRASH_TS) - u.model_year AS age, u.fatal
      FROM u JOIN {CURRENT} c USING (CRASH_ID) WHERE u.model_year IS NOT NULL),
b AS (SELECT CASE WHEN age < 0 THEN '<0' WHEN age <= 4 THEN '0-4' WHEN age <= 9 THEN '5-9'
                  WHEN age <= 14 THEN '10-14' WHEN age <= 19 THEN '15-19' ELSE '20+' END AS age_band, fatal FROM a)
SELECT age_band, count(*) AS units, count(*) FILTER (WHERE fatal) AS fatal_units,
       CAST(count(*) FILTER (WHERE fatal) AS DOUBLE) / count(*) AS fatal_share
FROM b GROUP BY age_band
"""


# --- crash_summary_table ---------------------------------------------------------------

def crash_summary(units: DataFrame, persons: DataFrame, charges: DataFrame,
                  reports: DataFrame) -> DataFrame:
    """One row per crash seen in units or persons with its unit, person,
    death and charge counts, hit-and-run flag, and current report's time
    and county.  Every input is reduced to one row per crash before the
    joins."""
    unit_part = (units.groupBy(*UNIT_KEY)
                 .agg(F.max(F.coalesce(F.col("VEH_HNR_FL") == "Y", F.lit(False))).alias("_hnr"))
                 .groupBy("CRASH_ID")
                 .agg(F.count("UNIT_NBR").alias("units"), F.max("_hnr").alias("hit_and_run")))
    person_part = dead_persons(persons).groupBy("CRASH_ID").agg(
        F.count(F.lit(1)).alias("persons"), F.count_if("dead").alias("deaths"))
    charge_part = charges.groupBy("CRASH_ID").agg(F.count(F.lit(1)).alias("charges"))
    report_part = current_reports(reports, ["CRASH_TS", "RPT_CNTY_ID"]).select(
        "CRASH_ID", F.col("CRASH_TS").alias("crash_ts"), F.col("RPT_CNTY_ID").alias("county"))
    crashes = unit_part.join(person_part, "CRASH_ID", "full")
    zero = F.lit(0).cast("bigint")
    return (crashes.join(charge_part, "CRASH_ID", "left").join(report_part, "CRASH_ID", "left")
            .select("CRASH_ID",
                    F.coalesce("units", zero).alias("units"),
                    F.coalesce("persons", zero).alias("persons"),
                    F.coalesce("deaths", zero).alias("deaths"),
                    F.coalesce("hit_and_run", F.lit(False)).alias("hit_and_run"),
                    F.coalesce("charges", zero).alias("charges"),
                    "crash_ts", "county"))


CRASH_SUMMARY_TABLE_SQL = f"""
WITH u AS (SELECT CRASH_ID, count(DISTINCT UNIT_NBR) AS units, bool_or(coalesce(VEH_HNR_FL = 'Y', false)) AS hnr
           FROM crash_units GROUP BY CRASH_ID),
pp AS (SELECT CRASH_ID, UNIT_NBR, PRSN_NBR, bool_or({sql_death('DEATH_CNT')}) AS dead FROM crash_persons GROUP BY ALL),
p AS (SELECT CRASH_ID, count(*) AS persons, count(*) FILTER (WHERE dead) AS deaths FROM pp GROUP BY CRASH_ID),
ch AS (SELECT CRASH_ID, count(*) AS charges FROM unit_charges GROUP BY CRASH_ID),
ids AS (SELECT CRASH_ID FROM u UNION SELECT CRASH_ID FROM p)
SELECT ids.CRASH_ID, coalesce(u.units, 0) AS units, coalesce(p.persons, 0) AS persons,
       coalesce(p.deaths, 0) AS deaths, coalesce(u.hnr, false) AS hit_and_run,
       coalesce(ch.charges, 0) AS charges, CAST(c.CRASH_TS AS TIMESTAMP) AS crash_ts,
       c.RPT_CNTY_ID AS county
FROM ids LEFT JOIN u USING (CRASH_ID) LEFT JOIN p USING (CRASH_ID) LEFT JOIN ch USING (CRASH_ID)
LEFT JOIN {CURRENT} c USING (CRASH_ID)
"""


# --- unit rows by crash month -------------------------------------------------------------

def units_with_crash_month(units: DataFrame, reports: DataFrame,
                           hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """Every unit row with ``crash_month``, the UTC 'YYYY-MM' of its crash's
    current report (NULL without one).

    Every unit row is carried, so the crash-level months are joined with
    ``split_hot_join``: a crash with more than ``hot_rows`` unit rows is
    joined in place against a broadcast of the few hot crashes' months.
    """
    months = current_reports(reports, ["CRASH_TS"]).select(
        "CRASH_ID", utc_month("CRASH_TS").alias("crash_month"))
    return split_hot_join(units, months, "CRASH_ID", "left", hot_rows).select(
        *units.columns, "crash_month")


UNITS_BY_CRASH_MONTH_SQL = f"""
SELECT strftime(c.CRASH_TS, '%Y-%m') AS crash_month, count(*) AS unit_rows
FROM crash_units u LEFT JOIN {CURRENT} c USING (CRASH_ID)
GROUP BY 1
"""


# --- jobs over a data folder -------------------------------------------------------------

def monthly_fatality_trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly crashes and deaths with trailing figures."""
    return monthly_fatality_trend(Extract(spark, data_dir).reports)


def rolling_7day_fatalities_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily deaths with a trailing seven-day sum."""
    return rolling_7day_fatalities(Extract(spark, data_dir).reports)


def county_crash_ranking_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counties ranked by crashes within each year."""
    return county_crash_ranking(Extract(spark, data_dir).reports)


def severity_by_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Severity mix of current reports per year."""
    return severity_by_year(Extract(spark, data_dir).reports)


def severity_corrections_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transitions of reported severity from first to current report."""
    return severity_corrections(Extract(spark, data_dir).reports)


def crash_hour_weekday_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crashes by weekday and hour."""
    return crash_hour_weekday_matrix(Extract(spark, data_dir).reports)


def geo_grid_hotspots_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty busiest tenth-of-a-degree map cells."""
    return geo_grid_hotspots(Extract(spark, data_dir).reports)


def late_report_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late or premature first reports."""
    return late_report_audit(Extract(spark, data_dir).reports)


def report_severity_mismatch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crashes whose report disagrees with the extract on deaths."""
    e = Extract(spark, data_dir)
    return report_severity_mismatch(e.reports, e.crash_persons)


def pedestrian_fatalities_by_county_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pedestrians killed per county."""
    e = Extract(spark, data_dir)
    return pedestrian_fatalities_by_county(e.crash_persons, e.reports)


def property_damage_by_county_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crashes with damaged property per county."""
    e = Extract(spark, data_dir)
    return property_damage_by_county(e.crash_damages, e.reports)


def vehicle_age_severity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fatal-unit rate by vehicle age band."""
    e = Extract(spark, data_dir)
    return vehicle_age_severity(e.crash_units, e.reports)
