"""Answers the crash report describes in prose.

The batch analyses return row-level tables; the report states headline
numbers and rankings derived from them.  These functions compute those
answers directly, reusing the analyses in ``kerbside.plans.core``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.functions.labels import damage_level
from kerbside.operators.relational import UNIT_KEY, desc_then_asc
from kerbside.plans import core
from kerbside.sources.extract import Extract


def headline_counts(persons: DataFrame, units: DataFrame) -> DataFrame:
    """One row with the row counts of four analyses.

    Each count is a global aggregate of one analysis; the four one-row
    results are stacked and folded into a single row without a cross join.
    """
    parts = [
        ("male_fatality_crashes", core.male_fatality_crashes(persons)),
        ("motorcycle_units", core.motorcycle_units(units)),
        ("licensed_hit_and_run", core.licensed_hit_and_run(persons, units)),
        ("undamaged_or_insured_crashes", core.undamaged_or_insured_severe(units)),
    ]
    stacked = None
    for name, df in parts:
        one = df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("k"), "n")
        stacked = one if stacked is None else stacked.unionByName(one)
    return stacked.agg(*[
        F.max(F.when(F.col("k") == name, F.col("n"))).alias(name) for name, _ in parts
    ])


HEADLINE_COUNTS_SQL = f"""
SELECT (SELECT count(*) FROM ({core.MULTI_MALE_FATALITY_CRASHES_SQL})) AS male_fatality_crashes,
       (SELECT count(*) FROM ({core.MOTORCYCLE_UNITS_SQL})) AS motorcycle_units,
       (SELECT count(*) FROM ({core.LICENSED_HIT_AND_RUN_SQL})) AS licensed_hit_and_run,
       (SELECT count(*) FROM ({core.UNDAMAGED_OR_INSURED_SEVERE_SQL})) AS undamaged_or_insured_crashes
"""


def hit_and_run_vehicle_count(persons: DataFrame, units: DataFrame) -> DataFrame:
    """Distinct vehicles (unit keys) with a licensed driver in a hit-and-run.

    Both sides are reduced to distinct unit keys before the join, so
    repeated persons or unit rows never multiply.
    """
    drivers = core.licensed_drivers(persons).select(*UNIT_KEY).distinct()
    flagged = core.hit_and_run_units(units).select(*UNIT_KEY).distinct()
    return drivers.join(flagged, list(UNIT_KEY)).agg(F.count(F.lit(1)).alias("vehicles"))


HIT_AND_RUN_VEHICLE_COUNT_SQL = f"""
SELECT count(*) AS vehicles FROM (
  SELECT DISTINCT CRASH_ID, UNIT_NBR FROM ({core.LICENSED_HIT_AND_RUN_SQL}))
"""


def top_no_female_state(persons: DataFrame) -> DataFrame:
    """The licence state with the most crashes without a female person."""
    ranked = core.no_female_crashes_by_state(persons)
    return ranked.orderBy(
        *desc_then_asc("NO_OF_CRASH_WITHOUT_FEMALE", "DRVR_LIC_STATE_ID")).limit(1)


TOP_NO_FEMALE_STATE_SQL = f"""
SELECT * FROM ({core.NO_FEMALE_CRASHES_BY_STATE_SQL})
ORDER BY NO_OF_CRASH_WITHOUT_FEMALE DESC, DRVR_LIC_STATE_ID ASC NULLS LAST
LIMIT 1
"""


def alcohol_crash_zips(persons: DataFrame, units: DataFrame, k: int = 5,
                       result: str = "Positive",
                       body_styles=core.CAR_BODY_STYLES) -> DataFrame:
    """Top ``k`` driver ZIPs by distinct crashes with an alcohol-positive
    person in a car; NULL ZIPs are left out."""
    positive = (core.alcohol_positive_persons(persons, result)
                .where(F.col("DRVR_ZIP").isNotNull())
                .select(*UNIT_KEY, "DRVR_ZIP"))
    cars = core.car_units(units, body_styles).select(*UNIT_KEY).distinct()
    pairs = positive.join(cars, list(UNIT_KEY), "left_semi").select("DRVR_ZIP", "CRASH_ID")
    counts = pairs.distinct().groupBy("DRVR_ZIP").agg(F.count(F.lit(1)).alias("crash_count"))
    return counts.orderBy(*desc_then_asc("crash_count", "DRVR_ZIP")).limit(k)


ALCOHOL_CRASH_ZIPS_SQL = """
SELECT p.DRVR_ZIP, count(DISTINCT p.CRASH_ID) AS crash_count
FROM crash_persons p JOIN crash_units u USING (CRASH_ID, UNIT_NBR)
WHERE u.VEH_BODY_STYL_ID IN ('PASSENGER CAR, 4-DOOR', 'PASSENGER CAR, 2-DOOR', 'SPORT UTILITY VEHICLE')
  AND p.PRSN_ALC_RSLT_ID = 'Positive' AND p.DRVR_ZIP IS NOT NULL
GROUP BY p.DRVR_ZIP
ORDER BY crash_count DESC, p.DRVR_ZIP ASC
LIMIT 5
"""


def insured_severe_no_property_damage(units: DataFrame, damages: DataFrame,
                                      above: int = 4) -> DataFrame:
    """Crashes with an insured unit damaged above ``above`` on either scale
    and no damaged-property record at all; one row with their number."""
    severe = units.where(
        F.col("FIN_RESP_TYPE_ID").contains("INSURANCE")
        & ((damage_level("VEH_DMAG_SCL_1_ID") > above)
           | (damage_level("VEH_DMAG_SCL_2_ID") > above))
    ).select("CRASH_ID").distinct()
    recorded = damages.select("CRASH_ID").distinct()
    return (severe.join(recorded, "CRASH_ID", "left_anti")
            .agg(F.count(F.lit(1)).alias("crash_count")))


INSURED_SEVERE_NO_PROPERTY_DAMAGE_SQL = """
WITH lvl AS (
  SELECT CRASH_ID, FIN_RESP_TYPE_ID,
    CASE WHEN regexp_extract(VEH_DMAG_SCL_1_ID, '([0-9]+)', 1) <> ''
         THEN TRY_CAST(regexp_extract(VEH_DMAG_SCL_1_ID, '([0-9]+)', 1) AS INTEGER) END AS l1,
    CASE WHEN regexp_extract(VEH_DMAG_SCL_2_ID, '([0-9]+)', 1) <> ''
         THEN TRY_CAST(regexp_extract(VEH_DMAG_SCL_2_ID, '([0-9]+)', 1) AS INTEGER) END AS l2
  FROM crash_units)
SELECT count(DISTINCT CRASH_ID) AS crash_count FROM lvl
WHERE contains(FIN_RESP_TYPE_ID, 'INSURANCE') AND (l1 > 4 OR l2 > 4)
  AND CRASH_ID NOT IN (SELECT CRASH_ID FROM crash_damages)
"""


def top_speeding_makes(charges: DataFrame, persons: DataFrame, units: DataFrame,
                       k: int = 5) -> DataFrame:
    """Top ``k`` non-NULL makes by speeding matches (see ``speeding_makes``)."""
    counts = core.speeding_make_counts(charges, persons, units).where(F.col("VEH_MAKE_ID").isNotNull())
    return counts.orderBy(*desc_then_asc("speeding_count", "VEH_MAKE_ID")).limit(k)


TOP_SPEEDING_MAKES_SQL = f"""
SELECT VEH_MAKE_ID, count(*) AS speeding_count
FROM ({core.SPEEDING_MAKES_SQL})
WHERE VEH_MAKE_ID IS NOT NULL
GROUP BY VEH_MAKE_ID
ORDER BY speeding_count DESC, VEH_MAKE_ID ASC
LIMIT 5
"""


# --- jobs over a data folder ---------------------------------------------------

def headline_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four headline numbers in one row."""
    e = Extract(spark, data_dir)
    return headline_counts(e.crash_persons, e.crash_units)


def hit_and_run_vehicle_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct vehicles with a licensed driver in a hit-and-run."""
    e = Extract(spark, data_dir)
    return hit_and_run_vehicle_count(e.crash_persons, e.crash_units)


def top_no_female_state_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The state with the most crashes without a female person."""
    return top_no_female_state(Extract(spark, data_dir).crash_persons)


def alcohol_crash_zips_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five ZIPs by distinct alcohol-positive car crashes."""
    e = Extract(spark, data_dir)
    return alcohol_crash_zips(e.crash_persons, e.crash_units)


def insured_severe_no_property_damage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insured severely damaged crashes without a property-damage record."""
    e = Extract(spark, data_dir)
    return insured_severe_no_property_damage(e.crash_units, e.crash_damages)


def top_speeding_makes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five makes by licensed speeding matches."""
    e = Extract(spark, data_dir)
    return top_speeding_makes(e.unit_charges, e.crash_persons, e.crash_units)
