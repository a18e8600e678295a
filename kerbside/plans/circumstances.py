"""What crashes had in common: contributing factors, weather, light and road surface."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.functions.numbers import lenient_double, trimmed
from kerbside.operators.patterns import frequent_sets
from kerbside.operators.reports import current_reports
from kerbside.plans.sqlparts import sql_current_reports
from kerbside.session import computed_once
from kerbside.sources.extract import Extract

# Labels that name no circumstance.
NO_CIRCUMSTANCE = ("", "NA", "NONE", "UNKNOWN")
_CONDITIONS = {"weather": "WTHR_COND_ID", "light": "LIGHT_COND_ID", "surface": "SURF_COND_ID"}


def _label(column: str) -> Column:
    return F.upper(trimmed(column))


def _circumstance(kind: str, column: str) -> Column:
    label = _label(column)
    return F.when(~label.isin(*NO_CIRCUMSTANCE), F.concat(F.lit(f"{kind}: "), label))


# --- crash_factor_patterns ---------------------------------------------------------------

def crash_factor_patterns(units: DataFrame, conditions: DataFrame, least_percent: int = 2) -> DataFrame:
    """Sets of circumstances that at least ``least_percent`` of all crashes have together.

    Each comes with its crashes and with the fatal ones among them.  Units and conditions are
    reduced to one set for each crash in a single aggregation, so a crash with very many units is
    combined before the shuffle.
    """
    no_rows = F.lit(False)
    of_units = units.select(
        "CRASH_ID", F.lit(True).alias("has_unit"), F.coalesce(lenient_double("DEATH_CNT") >= 1, no_rows).alias("fatal"),
        F.explode_outer(F.array_compact(F.array(
            _circumstance("factor", "CONTRIB_FACTR_1_ID"), _circumstance("factor", "CONTRIB_FACTR_2_ID")))).alias("item"))
    of_conditions = conditions.select(
        "CRASH_ID", no_rows.alias("has_unit"), no_rows.alias("fatal"),
        F.explode(F.array_compact(F.array(*(_circumstance(k, c) for k, c in _CONDITIONS.items())))).alias("item"))
    crashes = (of_units.unionByName(of_conditions).groupBy("CRASH_ID")
               .agg(F.max("has_unit").alias("has_unit"), F.max("fatal").cast("long").alias("fatal_crashes"),
                    F.array_sort(F.collect_set("item")).alias("circumstances"))
               .where("has_unit"))
    baskets = computed_once(crashes.groupBy("circumstances").agg(
        F.count("*").alias("crashes"), F.sum("fatal_crashes").alias("fatal_crashes")))
    total = baskets.agg(F.coalesce(F.sum("crashes"), F.lit(0))).head()[0]
    return frequent_sets(baskets, "circumstances", ["crashes", "fatal_crashes"],
                         100 * F.col("crashes") >= least_percent * total)


# --- crash_conditions_breakdown -----------------------------------------------------------

def crash_conditions_breakdown(conditions: DataFrame, reports: DataFrame) -> DataFrame:
    """Crashes and deaths by weather, light and surface, and by every subset of the three.

    ``split_by`` adds 4 for weather, 2 for light and 1 for surface, which tells a condition that a row
    isn't split by from one that is NULL.  Crashes are counted by the three conditions first, so the
    subsets are formed from few rows.
    """
    one_each = conditions.groupBy("CRASH_ID").agg(F.min(F.struct(*(_label(c).alias(k) for k, c in _CONDITIONS.items()))).alias("c"))
    deaths = F.coalesce("TOT_DEATH_CNT", F.lit(0))
    finest = (current_reports(reports, ["TOT_DEATH_CNT"]).join(one_each, "CRASH_ID", "left")
              .groupBy(*(F.col(f"c.{k}").alias(k) for k in _CONDITIONS))
              .agg(F.count("*").alias("crashes"), F.count_if(deaths > 0).alias("fatal_crashes"), F.sum(deaths).alias("deaths")))
    return finest.cube(*_CONDITIONS).agg(
        (7 - F.grouping_id()).cast("int").alias("split_by"),
        *(F.sum(c).alias(c) for c in ("crashes", "fatal_crashes", "deaths"))).select(
        "split_by", *_CONDITIONS, "crashes", "fatal_crashes", "deaths")


CRASH_CONDITIONS_BREAKDOWN_SQL = f"""
WITH label AS (SELECT DISTINCT CRASH_ID, upper(trim(WTHR_COND_ID, E' \\t\\n\\r')) AS weather,
                 upper(trim(LIGHT_COND_ID, E' \\t\\n\\r')) AS light, upper(trim(SURF_COND_ID, E' \\t\\n\\r')) AS surface
               FROM crash_conditions),
c AS (SELECT weather, light, surface, coalesce(TOT_DEATH_CNT, 0) AS d
      FROM {sql_current_reports()} r LEFT JOIN label USING (CRASH_ID))
SELECT CAST(7 - grouping(weather, light, surface) AS INTEGER) AS split_by, weather, light, surface, count(*) AS crashes,
       count(*) FILTER (d > 0) AS fatal_crashes, CAST(sum(d) AS BIGINT) AS deaths
FROM c GROUP BY CUBE (weather, light, surface)
"""


def crash_factor_patterns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Circumstances that often occur together."""
    e = Extract(spark, data_dir)
    return crash_factor_patterns(e.crash_units, e.crash_conditions)


def crash_conditions_breakdown_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crashes and deaths by road and weather conditions, with all subtotals."""
    e = Extract(spark, data_dir)
    return crash_conditions_breakdown(e.crash_conditions, e.reports)
