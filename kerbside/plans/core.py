"""The ten crash analyses of the batch report.

Each analysis is a pure function from extract DataFrames to a lazy result
DataFrame, with thresholds, label sets and k as keyword arguments.  Ties in
every ranking are broken by the group value ascending with NULL last, so
results are deterministic.  Joins that only feed counts are computed on
per-key counts (see ``pair_counts``) so that a crash with very many persons
and units does not fan out inside one task.

``*_job(spark, data_dir)`` functions load the tables from ``data_dir``, run
the analysis once, publish it as CSV under the session's output folder, and
return the result DataFrame (read from the stored copy, not recomputed).

Each ``*_SQL`` constant restates the analysis in DuckDB SQL over the tables
registered under their own names; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.functions.labels import damage_level
from kerbside.functions.numbers import lenient_double, lenient_int
from kerbside.operators.relational import (
    UNIT_KEY,
    desc_then_asc,
    keep_top_values,
    pair_counts,
    rank_band,
    rank_top_n,
    top_per_group,
)
from kerbside.plans.sqlparts import sql_double, sql_int, sql_level
from kerbside.session import computed_once, output_root
from kerbside.sources.results import publish_csv
from kerbside.sources.extract import Extract

# Licence types that count as a valid licence for the hit-and-run analysis.
VALID_LICENSE_TYPES = ("DRIVER LICENSE", "COMMERCIAL DRIVER LIC.")
# Body styles that count as cars for the alcohol analysis.
CAR_BODY_STYLES = ("PASSENGER CAR, 4-DOOR", "PASSENGER CAR, 2-DOOR", "SPORT UTILITY VEHICLE")


# --- multi_male_fatality_crashes -------------------------------------------

def male_fatality_crashes(persons: DataFrame, more_than: int = 2) -> DataFrame:
    """Crashes in which more than ``more_than`` male persons were killed.

    A person row counts when PRSN_GNDR_ID is exactly 'MALE' and DEATH_CNT
    reads as integer value 1.  Filtering before grouping gives the same
    groups for any threshold above zero and shuffles only matching rows;
    the count is combined map-side, so one huge crash costs one partial row
    per task.
    """
    killed_males = persons.where(
        (F.col("PRSN_GNDR_ID") == "MALE") & (lenient_int("DEATH_CNT") == 1))
    return (killed_males.groupBy("CRASH_ID")
            .agg(F.count(F.lit(1)).alias("male_death_cnt"))
            .where(F.col("male_death_cnt") > more_than))


MULTI_MALE_FATALITY_CRASHES_SQL = f"""
SELECT CRASH_ID, count(*) AS male_death_cnt
FROM crash_persons
WHERE PRSN_GNDR_ID = 'MALE' AND {sql_int('DEATH_CNT')} = 1
GROUP BY CRASH_ID
HAVING count(*) > 2
"""


# --- motorcycle_units ---------------------------------------------------------

def motorcycle_units(units: DataFrame, body_style: str = "MOTORCYCLE") -> DataFrame:
    """Unit rows whose body style is exactly ``body_style``, all columns."""
    return units.where(F.col("VEH_BODY_STYL_ID") == body_style)


MOTORCYCLE_UNITS_SQL = """
SELECT * FROM crash_units WHERE VEH_BODY_STYL_ID = 'MOTORCYCLE'
"""


# --- fatal_no_airbag_makes ------------------------------------------------------

def fatal_no_airbag_makes(persons: DataFrame, units: DataFrame, k: int = 5) -> DataFrame:
    """Top ``k`` makes by killed drivers whose airbag did not deploy.

    Person rows (DRIVER, NOT DEPLOYED, death) are paired with unit rows of
    the same unit key; total_dead counts pairs with a non-NULL make, so the
    NULL make ranks with 0.
    """
    dead_drivers = persons.where(
        (F.col("PRSN_TYPE_ID") == "DRIVER")
        & (F.col("PRSN_AIRBAG_ID") == "NOT DEPLOYED")
        & (lenient_int("DEATH_CNT") == 1)
    ).select(*UNIT_KEY)
    per_make = pair_counts(dead_drivers, units.select(*UNIT_KEY, "VEH_MAKE_ID"),
                           right_by=["VEH_MAKE_ID"])
    counted = per_make.select(
        "VEH_MAKE_ID",
        F.when(F.col("VEH_MAKE_ID").isNotNull(), F.col("pairs"))
        .otherwise(F.lit(0)).cast("bigint").alias("total_dead"))
    return rank_top_n(counted, desc_then_asc("total_dead", "VEH_MAKE_ID"), k)


FATAL_NO_AIRBAG_MAKES_SQL = f"""
WITH pairs AS (
  SELECT u.VEH_MAKE_ID
  FROM crash_persons p JOIN crash_units u USING (CRASH_ID, UNIT_NBR)
  WHERE p.PRSN_TYPE_ID = 'DRIVER' AND p.PRSN_AIRBAG_ID = 'NOT DEPLOYED'
    AND {sql_int('p.DEATH_CNT')} = 1),
per_make AS (SELECT VEH_MAKE_ID, count(VEH_MAKE_ID) AS total_dead FROM pairs GROUP BY VEH_MAKE_ID)
SELECT VEH_MAKE_ID, total_dead,
       CAST(row_number() OVER (ORDER BY total_dead DESC, VEH_MAKE_ID ASC NULLS LAST) AS INTEGER) AS rnk
FROM per_make
ORDER BY total_dead DESC, VEH_MAKE_ID ASC NULLS LAST
LIMIT 5
"""


# --- licensed_hit_and_run -------------------------------------------------------

def licensed_drivers(persons: DataFrame) -> DataFrame:
    return persons.where((F.col("PRSN_TYPE_ID") == "DRIVER")
                         & F.col("DRVR_LIC_TYPE_ID").isin(*VALID_LICENSE_TYPES))


def hit_and_run_units(units: DataFrame) -> DataFrame:
    return units.where(F.col("VEH_HNR_FL") == "Y").select(*UNIT_KEY, "VEH_HNR_FL")


def licensed_hit_and_run(persons: DataFrame, units: DataFrame) -> DataFrame:
    """Licensed drivers paired with units flagged hit-and-run.

    One row per person-unit pair; repeats on either side multiply, so this
    is an inner join and not a semi join.  Columns: the person's, then
    VEH_HNR_FL.
    """
    drivers = licensed_drivers(persons)
    joined = drivers.join(hit_and_run_units(units), list(UNIT_KEY))
    return joined.select(*persons.columns, "VEH_HNR_FL")


LICENSED_HIT_AND_RUN_SQL = """
SELECT p.*, u.VEH_HNR_FL
FROM crash_persons p JOIN crash_units u USING (CRASH_ID, UNIT_NBR)
WHERE p.PRSN_TYPE_ID = 'DRIVER'
  AND p.DRVR_LIC_TYPE_ID IN ('DRIVER LICENSE', 'COMMERCIAL DRIVER LIC.')
  AND u.VEH_HNR_FL = 'Y'
"""


# --- no_female_crashes_by_state ------------------------------------------------

def no_female_crashes_by_state(persons: DataFrame, excluded_gender: str = "FEMALE") -> DataFrame:
    """Per driver-licence state, distinct crashes with no female person.

    A crash with any row whose gender is exactly ``excluded_gender`` is
    dropped; a crash counts once in each state its persons hold licences in.
    Both sides are reduced before they meet: one flag row per crash and one
    row per distinct (crash, state), so a very large crash joins as a
    handful of rows.
    """
    flags = persons.groupBy("CRASH_ID").agg(
        F.max((F.col("PRSN_GNDR_ID") == excluded_gender).cast("int")).alias("_f"))
    clean = flags.where(F.coalesce(F.col("_f"), F.lit(0)) == 0).select("CRASH_ID")
    crash_states = persons.select("CRASH_ID", "DRVR_LIC_STATE_ID").distinct()
    return (crash_states.join(clean, "CRASH_ID")
            .groupBy("DRVR_LIC_STATE_ID")
            .agg(F.count(F.lit(1)).alias("NO_OF_CRASH_WITHOUT_FEMALE"))
            .orderBy(*desc_then_asc("NO_OF_CRASH_WITHOUT_FEMALE", "DRVR_LIC_STATE_ID")))


NO_FEMALE_CRASHES_BY_STATE_SQL = """
SELECT DRVR_LIC_STATE_ID, count(DISTINCT CRASH_ID) AS NO_OF_CRASH_WITHOUT_FEMALE
FROM crash_persons
WHERE CRASH_ID NOT IN (SELECT CRASH_ID FROM crash_persons WHERE PRSN_GNDR_ID = 'FEMALE')
GROUP BY DRVR_LIC_STATE_ID
"""


# --- casualty_makes_rank_3_to_5 --------------------------------------------------

def casualty_makes_ranked(units: DataFrame, low: int = 3, high: int = 5) -> DataFrame:
    """Makes at positions ``low``..``high`` by injuries plus deaths.

    Each unit row contributes TOT_INJRY_CNT + DEATH_CNT read as doubles; a
    row where either is unreadable contributes nothing (this is not the sum
    of the two column sums).  A make with no readable row totals NULL and
    sorts last.
    """
    value = lenient_double("TOT_INJRY_CNT") + lenient_double("DEATH_CNT")
    totals = units.groupBy("VEH_MAKE_ID").agg(F.sum(value).alias("total_injury_with_death"))
    return rank_band(totals, desc_then_asc("total_injury_with_death", "VEH_MAKE_ID"),
                     low, high)


CASUALTY_MAKES_RANK_3_TO_5_SQL = f"""
WITH totals AS (
  SELECT VEH_MAKE_ID,
         sum({sql_double('TOT_INJRY_CNT')} + {sql_double('DEATH_CNT')}) AS total_injury_with_death
  FROM crash_units GROUP BY VEH_MAKE_ID),
ranked AS (
  SELECT *, CAST(row_number() OVER (ORDER BY total_injury_with_death DESC NULLS LAST,
                                    VEH_MAKE_ID ASC NULLS LAST) AS INTEGER) AS rnk
  FROM totals)
SELECT * FROM ranked WHERE rnk BETWEEN 3 AND 5
"""


# --- top_ethnicity_by_body_style --------------------------------------------------

def top_ethnicity_by_body_style(persons: DataFrame, units: DataFrame) -> DataFrame:
    """Per body style, the ethnicities with the most person-unit pairs.

    All tied winners are kept and NULL is an ordinary group on both sides.
    """
    counts = pair_counts(persons.select(*UNIT_KEY, "PRSN_ETHNICITY_ID"),
                         units.select(*UNIT_KEY, "VEH_BODY_STYL_ID"),
                         left_by=["PRSN_ETHNICITY_ID"], right_by=["VEH_BODY_STYL_ID"],
                         name="COUNT_of_ETHNICITY")
    counts = counts.withColumn("COUNT_of_ETHNICITY", F.col("COUNT_of_ETHNICITY").cast("bigint"))
    return (top_per_group(counts, ["VEH_BODY_STYL_ID"], "COUNT_of_ETHNICITY")
            .select("VEH_BODY_STYL_ID", "PRSN_ETHNICITY_ID", "COUNT_of_ETHNICITY",
                    F.col("rnk").cast("int").alias("rnk")))


TOP_ETHNICITY_BY_BODY_STYLE_SQL = """
WITH counts AS (
  SELECT u.VEH_BODY_STYL_ID, p.PRSN_ETHNICITY_ID, count(*) AS COUNT_of_ETHNICITY
  FROM crash_persons p JOIN crash_units u USING (CRASH_ID, UNIT_NBR)
  GROUP BY u.VEH_BODY_STYL_ID, p.PRSN_ETHNICITY_ID),
ranked AS (
  SELECT *, CAST(dense_rank() OVER (PARTITION BY VEH_BODY_STYL_ID
                                    ORDER BY COUNT_of_ETHNICITY DESC) AS INTEGER) AS rnk
  FROM counts)
SELECT * FROM ranked WHERE rnk = 1
"""


# --- alcohol_positive_zips ----------------------------------------------------------

def alcohol_positive_persons(persons: DataFrame, result: str) -> DataFrame:
    return persons.where(F.col("PRSN_ALC_RSLT_ID") == result)


def car_units(units: DataFrame, body_styles) -> DataFrame:
    return units.where(F.col("VEH_BODY_STYL_ID").isin(*body_styles))


def alcohol_positive_zips(persons: DataFrame, units: DataFrame, k: int = 5,
                          result: str = "Positive",
                          body_styles=CAR_BODY_STYLES) -> DataFrame:
    """Top ``k`` driver ZIP codes by alcohol-positive person-car pairs.

    Counts joined pairs, not crashes; a NULL ZIP is a group counting 0.
    ZIPs stay text, so leading zeros survive.
    """
    counts = pair_counts(alcohol_positive_persons(persons, result).select(*UNIT_KEY, "DRVR_ZIP"),
                         car_units(units, body_styles).select(*UNIT_KEY),
                         left_by=["DRVR_ZIP"])
    counted = counts.select(
        "DRVR_ZIP",
        F.when(F.col("DRVR_ZIP").isNotNull(), F.col("pairs"))
        .otherwise(F.lit(0)).cast("bigint").alias("count_zip"))
    return counted.orderBy(*desc_then_asc("count_zip", "DRVR_ZIP")).limit(k)


ALCOHOL_POSITIVE_ZIPS_SQL = """
SELECT p.DRVR_ZIP, count(p.DRVR_ZIP) AS count_zip
FROM crash_persons p JOIN crash_units u USING (CRASH_ID, UNIT_NBR)
WHERE u.VEH_BODY_STYL_ID IN ('PASSENGER CAR, 4-DOOR', 'PASSENGER CAR, 2-DOOR', 'SPORT UTILITY VEHICLE')
  AND p.PRSN_ALC_RSLT_ID = 'Positive'
GROUP BY p.DRVR_ZIP
ORDER BY count_zip DESC, p.DRVR_ZIP ASC NULLS LAST
LIMIT 5
"""


# --- undamaged_or_insured_severe ---------------------------------------------------------

def undamaged_or_insured_severe(units: DataFrame, above: int = 4) -> DataFrame:
    """Crashes with a unit undamaged on both scales, or an insured unit whose
    two damage levels are both above ``above``.

    Insurance applies to the second branch only.
    """
    undamaged = ((F.col("VEH_DMAG_SCL_1_ID") == "NO DAMAGE")
                 & (F.col("VEH_DMAG_SCL_2_ID") == "NO DAMAGE"))
    severe = ((damage_level("VEH_DMAG_SCL_1_ID") > above)
              & (damage_level("VEH_DMAG_SCL_2_ID") > above)
              & F.col("FIN_RESP_TYPE_ID").contains("INSURANCE"))
    return units.where(undamaged | severe).select("CRASH_ID").distinct()


UNDAMAGED_OR_INSURED_SEVERE_SQL = f"""
SELECT DISTINCT CRASH_ID FROM crash_units
WHERE (VEH_DMAG_SCL_1_ID = 'NO DAMAGE' AND VEH_DMAG_SCL_2_ID = 'NO DAMAGE')
   OR ({sql_level('VEH_DMAG_SCL_1_ID')} > 4 AND {sql_level('VEH_DMAG_SCL_2_ID')} > 4
       AND contains(FIN_RESP_TYPE_ID, 'INSURANCE'))
"""


# --- speeding_makes ---------------------------------------------------------------------

def top_license_states(persons: DataFrame, k: int = 25) -> DataFrame:
    """The ``k`` driver-licence states with the most person rows (NULL competes)."""
    counts = persons.groupBy("DRVR_LIC_STATE_ID").agg(F.count(F.lit(1)).alias("person_rows"))
    return rank_top_n(counts, desc_then_asc("person_rows", "DRVR_LIC_STATE_ID"), k)


TOP_LICENSE_STATES_SQL = """
SELECT DRVR_LIC_STATE_ID, count(*) AS person_rows,
       CAST(row_number() OVER (ORDER BY count(*) DESC, DRVR_LIC_STATE_ID ASC NULLS LAST) AS INTEGER) AS rnk
FROM crash_persons GROUP BY DRVR_LIC_STATE_ID
ORDER BY person_rows DESC, DRVR_LIC_STATE_ID ASC NULLS LAST
LIMIT 25
"""


def top_licensed_colors(persons: DataFrame, units: DataFrame, k: int = 10,
                        license_type: str = "DRIVER LICENSE",
                        class_prefix: str = "CLASS C") -> DataFrame:
    """The ``k`` vehicle colours with the most unit-person pairs whose person
    holds ``license_type`` with a class starting ``class_prefix``."""
    holders = persons.where((F.col("DRVR_LIC_TYPE_ID") == license_type)
                            & F.col("DRVR_LIC_CLS_ID").startswith(class_prefix))
    counts = pair_counts(holders.select(*UNIT_KEY), units.select(*UNIT_KEY, "VEH_COLOR_ID"),
                         right_by=["VEH_COLOR_ID"], name="pair_count")
    counts = counts.withColumn("pair_count", F.col("pair_count").cast("bigint"))
    return rank_top_n(counts, desc_then_asc("pair_count", "VEH_COLOR_ID"), k)


TOP_LICENSED_COLORS_SQL = """
SELECT u.VEH_COLOR_ID, count(*) AS pair_count,
       CAST(row_number() OVER (ORDER BY count(*) DESC, u.VEH_COLOR_ID ASC NULLS LAST) AS INTEGER) AS rnk
FROM crash_units u JOIN crash_persons p USING (CRASH_ID, UNIT_NBR)
WHERE p.DRVR_LIC_TYPE_ID = 'DRIVER LICENSE' AND starts_with(p.DRVR_LIC_CLS_ID, 'CLASS C')
GROUP BY u.VEH_COLOR_ID
ORDER BY pair_count DESC, u.VEH_COLOR_ID ASC NULLS LAST
LIMIT 10
"""


def _speeding_sides(charges: DataFrame, persons: DataFrame, units: DataFrame,
                    states_k: int, colors_k: int, charge_text: str,
                    license_type: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The charges, persons and units that can meet in a speeding match.

    Both lists are top-k results and are broadcast, and they are applied to each
    side before the joins so the fan-out happens on already restricted rows.
    """
    states = top_license_states(persons, states_k)
    colors = top_licensed_colors(persons, units, colors_k)
    speeding = charges.where(F.col("CHARGE").contains(charge_text)).select(*UNIT_KEY)
    licensed = keep_top_values(
        persons.where(F.col("DRVR_LIC_TYPE_ID") == license_type)
        .select(*UNIT_KEY, "DRVR_LIC_STATE_ID"),
        "DRVR_LIC_STATE_ID", states).select(*UNIT_KEY)
    coloured = keep_top_values(units.select(*UNIT_KEY, "VEH_COLOR_ID", "VEH_MAKE_ID"),
                               "VEH_COLOR_ID", colors).select(*UNIT_KEY, "VEH_MAKE_ID")
    return speeding, licensed, coloured


def speeding_makes(charges: DataFrame, persons: DataFrame, units: DataFrame,
                   states_k: int = 25, colors_k: int = 10,
                   charge_text: str = "SPEED",
                   license_type: str = "DRIVER LICENSE") -> DataFrame:
    """Makes of speeding-charge matches, one row per charge-person-unit triple.

    Charges containing ``charge_text`` meet persons holding exactly
    ``license_type`` and then units, all on the unit key.  Only persons
    licensed in one of the top ``states_k`` states and units of one of the
    top ``colors_k`` colours qualify.
    """
    speeding, licensed, coloured = _speeding_sides(
        charges, persons, units, states_k, colors_k, charge_text, license_type)
    return (speeding.join(licensed, list(UNIT_KEY))
            .join(coloured, list(UNIT_KEY))
            .select("VEH_MAKE_ID"))


def speeding_make_counts(charges: DataFrame, persons: DataFrame, units: DataFrame,
                         states_k: int = 25, colors_k: int = 10,
                         charge_text: str = "SPEED",
                         license_type: str = "DRIVER LICENSE") -> DataFrame:
    """(VEH_MAKE_ID, speeding_count): how often ``speeding_makes`` gives each make.

    Every side is counted by unit key first and the counts are multiplied, so
    no match is ever built.
    """
    speeding, licensed, coloured = _speeding_sides(
        charges, persons, units, states_k, colors_k, charge_text, license_type)
    matches = (speeding.groupBy(*UNIT_KEY).agg(F.count("*").alias("_charges"))
               .join(licensed.groupBy(*UNIT_KEY).agg(F.count("*").alias("_persons")), list(UNIT_KEY))
               .join(coloured.groupBy(*UNIT_KEY, "VEH_MAKE_ID").agg(F.count("*").alias("_units")), list(UNIT_KEY)))
    return matches.groupBy("VEH_MAKE_ID").agg(
        F.sum(F.col("_charges") * F.col("_persons") * F.col("_units")).alias("speeding_count"))


SPEEDING_MAKES_SQL = f"""
WITH states AS ({TOP_LICENSE_STATES_SQL}),
colors AS ({TOP_LICENSED_COLORS_SQL})
SELECT u.VEH_MAKE_ID
FROM unit_charges c
JOIN crash_persons p USING (CRASH_ID, UNIT_NBR)
JOIN crash_units u USING (CRASH_ID, UNIT_NBR)
WHERE contains(c.CHARGE, 'SPEED') AND p.DRVR_LIC_TYPE_ID = 'DRIVER LICENSE'
  AND p.DRVR_LIC_STATE_ID IN (SELECT DRVR_LIC_STATE_ID FROM states WHERE DRVR_LIC_STATE_ID IS NOT NULL)
  AND u.VEH_COLOR_ID IN (SELECT VEH_COLOR_ID FROM colors WHERE VEH_COLOR_ID IS NOT NULL)
"""


# --- the batch run ------------------------------------------------------------------------

def analyses(extract: Extract) -> list[tuple[str, DataFrame]]:
    """The ten analyses over one extract, in report order, with output names."""
    p, u, c = extract.crash_persons, extract.crash_units, extract.unit_charges
    return [
        ("sol1", male_fatality_crashes(p)),
        ("sol2", motorcycle_units(u)),
        ("sol3", fatal_no_airbag_makes(p, u)),
        ("sol4", licensed_hit_and_run(p, u)),
        ("sol5", no_female_crashes_by_state(p)),
        ("sol6", casualty_makes_ranked(u)),
        ("sol7", top_ethnicity_by_body_style(p, u)),
        ("sol8", alcohol_positive_zips(p, u)),
        ("sol9", undamaged_or_insured_severe(u)),
        ("sol10", speeding_makes(c, p, u)),
    ]


# --- jobs over a data folder --------------------------------------------------------------

def _published(spark: SparkSession, name: str, df: DataFrame,
               single_file: bool = False) -> DataFrame:
    """Publish ``df`` as CSV under the output folder and return it, computed once."""
    stored = computed_once(df)
    publish_csv(stored, f"{output_root(spark)}/{name}", single_file=single_file)
    return stored


def male_fatality_crashes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crashes with more than two males killed, written as CSV."""
    df = male_fatality_crashes(Extract(spark, data_dir).crash_persons)
    return _published(spark, "multi_male_fatality_crashes", df)


def motorcycle_units_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Motorcycle unit rows, written as CSV."""
    df = motorcycle_units(Extract(spark, data_dir).crash_units)
    return _published(spark, "motorcycle_units", df)


def fatal_no_airbag_makes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five makes by killed drivers without airbag deployment, as CSV."""
    e = Extract(spark, data_dir)
    return _published(spark, "fatal_no_airbag_makes",
                      fatal_no_airbag_makes(e.crash_persons, e.crash_units), True)


def licensed_hit_and_run_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licensed drivers of hit-and-run units, written as CSV."""
    e = Extract(spark, data_dir)
    return _published(spark, "licensed_hit_and_run",
                      licensed_hit_and_run(e.crash_persons, e.crash_units))


def no_female_crashes_by_state_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crashes without a female person per licence state, written as CSV."""
    e = Extract(spark, data_dir)
    return _published(spark, "no_female_crashes_by_state",
                      no_female_crashes_by_state(e.crash_persons), True)


def casualty_makes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Makes ranked third to fifth by injuries plus deaths, written as CSV."""
    e = Extract(spark, data_dir)
    return _published(spark, "casualty_makes_rank_3_to_5",
                      casualty_makes_ranked(e.crash_units), True)


def top_ethnicity_by_body_style_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent ethnicity per body style, written as CSV."""
    e = Extract(spark, data_dir)
    return _published(spark, "top_ethnicity_by_body_style",
                      top_ethnicity_by_body_style(e.crash_persons, e.crash_units), True)


def alcohol_positive_zips_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five ZIPs by alcohol-positive persons in cars, written as CSV."""
    e = Extract(spark, data_dir)
    return _published(spark, "alcohol_positive_zips",
                      alcohol_positive_zips(e.crash_persons, e.crash_units), True)


def undamaged_or_insured_severe_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crashes with an undamaged or insured badly damaged unit, as CSV."""
    e = Extract(spark, data_dir)
    return _published(spark, "undamaged_or_insured_severe",
                      undamaged_or_insured_severe(e.crash_units))


def speeding_makes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Makes of licensed speeding matches in top states and colours, as CSV."""
    e = Extract(spark, data_dir)
    return _published(spark, "speeding_makes",
                      speeding_makes(e.unit_charges, e.crash_persons, e.crash_units))


def top_license_states_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 25 licence states with most person rows."""
    return top_license_states(Extract(spark, data_dir).crash_persons)


def top_licensed_colors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten colours most used by class C licence holders."""
    e = Extract(spark, data_dir)
    return top_licensed_colors(e.crash_persons, e.crash_units)
