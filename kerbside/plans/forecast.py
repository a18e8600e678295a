"""Monthly crashes of every county, forecast for the months ahead.

A county's forecast is its own recent level times the season's share, which is taken from all
counties together, since a single county has too few crashes a month to show its seasons.  How many months
make up the level, and how far the season is trusted, is settled by a backtest: the choice whose forecasts
were best for the same months in earlier years, each made only from what came before.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.functions.calendar import utc_date
from kerbside.operators.reports import current_reports
from kerbside.session import computed_once
from kerbside.sources.extract import Extract

FIRST_MONTH = "2021-10"
MONTHS = 3
LEVEL_MONTHS = (6, 12, 24, 36)
SEASON_TRUST = (0.0, 0.5, 1.0)


def _month_number(month: str) -> int:
    year, number = map(int, month.split("-"))
    return 12 * year + number - 1


def monthly_crashes(reports: DataFrame) -> DataFrame:
    """(county, month, crashes) of current reports; months are counted from year 0."""
    day = utc_date("CRASH_TS")
    return (current_reports(reports, ["CRASH_TS", "RPT_CNTY_ID"])
            .groupBy(F.col("RPT_CNTY_ID").alias("county"), (12 * F.year(day) + F.month(day) - 1).alias("month"))
            .agg(F.count("*").alias("crashes")))


def forecast(monthly: DataFrame, first: int, months: int, level_months: int, season_trust: float) -> DataFrame:
    """(county, month, forecast) for ``months`` from ``first`` on, from earlier months only.

    Every county with an earlier crash gets one; months without crashes count as zeros.
    """
    past = monthly.where(F.col("month") < first)
    begin = past.agg(F.min("month")).head()[0]
    if begin is None:
        return monthly.select("county", "month", F.lit(0.0).alias("forecast")).where("false")
    span = min(level_months, first - begin)
    # Whole years only, so that every month of the year weighs the same.
    years = (first - begin) // 12
    season = {r.m: r.n for r in past.where(F.col("month") >= first - 12 * years).groupBy((F.col("month") % 12).alias("m"))
              .agg(F.sum("crashes").alias("n")).collect()} if years else {}
    usual = sum(season.values()) / 12

    def share(month: int) -> float:
        return 1 + season_trust * (season.get(month % 12, 0) / usual - 1) if usual else 1.0

    # The level's own months may lie in a busy or quiet season.
    level_share = sum(share(m) for m in range(first - span, first)) / span
    ahead = F.array(*(F.struct(F.lit(m).alias("month"), F.lit(share(m) / (level_share or 1.0)).alias("share"))
                      for m in range(first, first + months)))
    recent = F.sum(F.when(F.col("month") >= first - span, F.col("crashes")).otherwise(0))
    return (past.groupBy("county").agg((recent / span).alias("level")).select("county", "level", F.explode(ahead).alias("a"))
            .select("county", "a.month", (F.col("level") * F.col("a.share")).alias("forecast")))


def _with_actual(forecasts: DataFrame, monthly: DataFrame) -> DataFrame:
    actual = monthly.select(F.col("county").alias("_county"), F.col("month").alias("_month"), "crashes")
    same: Column = F.col("county").eqNullSafe(F.col("_county")) & (F.col("month") == F.col("_month"))
    return forecasts.join(actual, same, "left").select(
        "county", "month", F.coalesce("crashes", F.lit(0)).cast("long").alias("crashes"), "forecast")


def best_choice(monthly: DataFrame, first: int, months: int) -> tuple[int, float]:
    """Months of the level and trust in the season that did best one and two years before ``first``."""
    past = monthly.where(F.col("month") < first)
    tried = None
    for (level, trust), back in product(product(LEVEL_MONTHS, SEASON_TRUST), (12, 24)):
        one = _with_actual(forecast(past, first - back, months, level, trust), past).select(
            F.lit(level).alias("level"), F.lit(trust).alias("trust"), ((F.col("forecast") - F.col("crashes")) ** 2).alias("error"))
        tried = one if tried is None else tried.unionByName(one)
    best = tried.groupBy("level", "trust").agg(F.sum("error").alias("error")).orderBy("error", "level", "trust").head()
    return (best.level, best.trust) if best else (12, 1.0)


def county_crash_forecast(reports: DataFrame, first_month: str = FIRST_MONTH, months: int = MONTHS) -> DataFrame:
    """Forecast and actual crashes of every county for ``months`` from ``first_month`` on."""
    monthly, first = computed_once(monthly_crashes(reports)), _month_number(first_month)
    forecasts = forecast(monthly, first, months, *best_choice(monthly, first, months))
    month = F.format_string("%04d-%02d", F.floor(F.col("month") / 12), F.col("month") % 12 + 1)
    return _with_actual(forecasts, monthly).select(month.alias("month"), F.col("county").alias("RPT_CNTY_ID"), "crashes", "forecast")


def county_crash_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crashes of every county in the coming quarter."""
    return county_crash_forecast(Extract(spark, data_dir).reports)
