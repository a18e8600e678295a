"""Approximate answers and samples.

* Distinct crash counts per state use HyperLogLog++ sketches
  (``approx_count_distinct``), which merge map-side and never hold a
  state's crash ids in one place.
* Heavy-hitter makes come from an exact grouped count: the make vocabulary
  is small and the count combines map-side, so exact costs no more than a
  sketch; the reporting threshold sits between the must-report and
  must-not-report shares.
* Age quantiles are exact: ages are integers from 1 to 110, so each body
  style reduces to at most 110 weighted age counts before the quantile is
  read off a running sum.
* The stratified person sample has an exact size per stratum
  (``kerbside.operators.sampling``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbside.functions.numbers import is_digits
from kerbside.operators.relational import UNIT_KEY
from kerbside.operators.sampling import stratified_sample
from kerbside.sources.extract import Extract


def approx_distinct_crashes_by_state(persons: DataFrame, relative_error: float = 0.02) -> DataFrame:
    """Estimated distinct crashes per driver-licence state (HyperLogLog++)."""
    return persons.groupBy("DRVR_LIC_STATE_ID").agg(
        F.approx_count_distinct("CRASH_ID", relative_error).alias("approx_crashes"))


def heavy_hitter_makes(units: DataFrame, share: float = 0.025) -> DataFrame:
    """Makes holding at least ``share`` of the unit rows with a make.

    The total is a window over the per-make counts, one row per make.
    """
    counts = units.where(F.col("VEH_MAKE_ID").isNotNull()).groupBy("VEH_MAKE_ID").agg(
        F.count(F.lit(1)).alias("est_rows"))
    total = F.sum("est_rows").over(Window.partitionBy())
    return (counts.withColumn("_n", total)
            .where(F.col("est_rows") >= F.col("_n") * F.lit(share))
            .select("VEH_MAKE_ID", "est_rows"))


def age_quantiles_by_body_style(persons: DataFrame, units: DataFrame,
                                quantiles=(0.5, 0.9)) -> DataFrame:
    """Person-unit pairs with a valid age, and age quantiles, per body style.

    The q-quantile is the age at rank ceil(q * n) of the sorted ages of the
    pairs.  Pairs are weighted counts per (body style, age), built from
    per-unit-key counts on each side, so no pair is ever materialised.
    """
    valid = persons.where(is_digits("PRSN_AGE")).select(
        *UNIT_KEY, F.col("PRSN_AGE").try_cast("int").alias("age")).where(F.col("age").between(1, 110))
    ages = valid.groupBy(*UNIT_KEY, "age").agg(F.count(F.lit(1)).alias("_p"))
    styles = units.groupBy(*UNIT_KEY, "VEH_BODY_STYL_ID").agg(F.count(F.lit(1)).alias("_u"))
    weights = (ages.join(styles, list(UNIT_KEY))
               .groupBy("VEH_BODY_STYL_ID", "age")
               .agg(F.sum(F.col("_p") * F.col("_u")).alias("_w")))
    running = Window.partitionBy("VEH_BODY_STYL_ID").orderBy("age").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy("VEH_BODY_STYL_ID")
    cumulative = weights.select("VEH_BODY_STYL_ID", "age",
                                F.sum("_w").over(running).alias("_cum"),
                                F.sum("_w").over(whole).alias("ages"))
    picks = [F.min(F.when(F.col("_cum") >= F.ceil(F.col("ages") * F.lit(q)), F.col("age")))
             .alias(f"age_p{int(round(q * 100))}") for q in quantiles]
    return cumulative.groupBy("VEH_BODY_STYL_ID").agg(
        F.first("ages").cast("bigint").alias("ages"), *picks)


AGE_QUANTILES_SQL = """
WITH pairs AS (
  SELECT u.VEH_BODY_STYL_ID, CAST(p.PRSN_AGE AS INTEGER) AS age
  FROM crash_persons p JOIN crash_units u USING (CRASH_ID, UNIT_NBR)
  WHERE regexp_matches(p.PRSN_AGE, '^[0-9]+$') AND CAST(p.PRSN_AGE AS INTEGER) BETWEEN 1 AND 110),
ranked AS (
  SELECT VEH_BODY_STYL_ID, age, row_number() OVER (PARTITION BY VEH_BODY_STYL_ID ORDER BY age) AS r,
         count(*) OVER (PARTITION BY VEH_BODY_STYL_ID) AS n FROM pairs)
SELECT VEH_BODY_STYL_ID, max(n) AS ages,
       CAST(min(age) FILTER (WHERE r >= ceil(n * 0.5)) AS INTEGER) AS age_p50,
       CAST(min(age) FILTER (WHERE r >= ceil(n * 0.9)) AS INTEGER) AS age_p90
FROM ranked GROUP BY VEH_BODY_STYL_ID
"""


def stratified_person_sample(persons: DataFrame, fraction: float = 0.01,
                             seed: int = 20240101) -> DataFrame:
    """A reproducible sample of person rows drawn separately per licence state."""
    return stratified_sample(persons, "DRVR_LIC_STATE_ID", fraction, seed)


# --- jobs over a data folder ----------------------------------------------------------

def approx_distinct_crashes_by_state_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct crashes per licence state."""
    return approx_distinct_crashes_by_state(Extract(spark, data_dir).crash_persons)


def approx_heavy_hitter_makes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Makes with a large share of unit rows."""
    return heavy_hitter_makes(Extract(spark, data_dir).crash_units)


def approx_age_quantiles_by_body_style_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 90th percentile of age per body style."""
    e = Extract(spark, data_dir)
    return age_quantiles_by_body_style(e.crash_persons, e.crash_units)


def stratified_person_sample_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-percent sample of persons per licence state."""
    return stratified_person_sample(Extract(spark, data_dir).crash_persons)
