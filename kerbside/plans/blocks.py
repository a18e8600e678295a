"""The building blocks of the analyses, each run on its own over the extract.

Every analysis is made of a handful of relational steps: projections,
filters, unit-key joins, group exclusion, top-k membership, grouped counts
and sums, rankings and lenient scalar readings.  The functions here run one
such step over the whole extract tables so that it can be executed, timed
and checked in isolation; each uses the same library code the analyses use,
and each has a DuckDB restatement beside it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.functions.labels import damage_level
from kerbside.functions.numbers import is_death, lenient_double, lenient_int
from kerbside.operators.relational import (
    UNIT_KEY,
    column_fill_counts,
    desc_then_asc,
    exclude_groups,
    join_unit_key,
    keep_top_values,
    rank_band,
    rank_top_n,
    top_per_group,
)
from kerbside.plans import core
from kerbside.plans.sqlparts import sql_death, sql_double, sql_int, sql_level
from kerbside.session import output_root
from kerbside.sources.extract import EXTRACT_TABLES, Extract
from kerbside.sources.results import publish_csv, read_result_csv


def _e(spark: SparkSession, data_dir: str) -> Extract:
    return Extract(spark, data_dir)


# --- sources and sinks ----------------------------------------------------------------

def load_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the six extract tables by name, checked; one row per table with
    its rows and columns."""
    extract = _e(spark, data_dir)
    parts = [extract.table(t).agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(t).alias("table_name"), "row_count",
        F.lit(len(extract.table(t).columns)).alias("column_count")) for t in EXTRACT_TABLES]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the licensed hit-and-run rows as CSV and read them back as text."""
    e = _e(spark, data_dir)
    path = f"{output_root(spark)}/csv_sink/licensed_hit_and_run"
    publish_csv(core.licensed_hit_and_run(e.crash_persons, e.crash_units), path)
    return read_result_csv(spark, path)


CSV_SINK_SQL = f"SELECT nullif(COLUMNS(*), '') FROM ({core.LICENSED_HIT_AND_RUN_SQL})"


# --- projections and filters -------------------------------------------------------------

def project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep a few person columns; repeated rows stay repeated."""
    return _e(spark, data_dir).crash_persons.select(
        *UNIT_KEY, "PRSN_TYPE_ID", "PRSN_AIRBAG_ID", "DEATH_CNT")


PROJECT_SQL = "SELECT CRASH_ID, UNIT_NBR, PRSN_TYPE_ID, PRSN_AIRBAG_ID, DEATH_CNT FROM crash_persons"


def derive_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add injuries plus deaths as a double to every unit row."""
    units = _e(spark, data_dir).crash_units
    return units.select(*UNIT_KEY, "VEH_MAKE_ID", (lenient_double("TOT_INJRY_CNT")
                                                   + lenient_double("DEATH_CNT")).alias("injury_with_death"))


DERIVE_COLUMN_SQL = f"""
SELECT CRASH_ID, UNIT_NBR, VEH_MAKE_ID,
       {sql_double('TOT_INJRY_CNT')} + {sql_double('DEATH_CNT')} AS injury_with_death
FROM crash_units
"""


def filter_equals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Person rows whose gender is exactly 'FEMALE'."""
    persons = _e(spark, data_dir).crash_persons
    return persons.where(F.col("PRSN_GNDR_ID") == "FEMALE").select(*UNIT_KEY, "PRSN_NBR")


FILTER_EQUALS_SQL = "SELECT CRASH_ID, UNIT_NBR, PRSN_NBR FROM crash_persons WHERE PRSN_GNDR_ID = 'FEMALE'"


def filter_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit rows whose first damage level lies between 5 and 7."""
    level = damage_level("VEH_DMAG_SCL_1_ID")
    units = _e(spark, data_dir).crash_units
    return units.where(level.between(5, 7)).select(*UNIT_KEY, level.alias("level_1"))


FILTER_RANGE_SQL = f"""
SELECT CRASH_ID, UNIT_NBR, {sql_level('VEH_DMAG_SCL_1_ID')} AS level_1 FROM crash_units
WHERE {sql_level('VEH_DMAG_SCL_1_ID')} BETWEEN 5 AND 7
"""


def filter_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Person rows holding one of the valid licence types."""
    persons = _e(spark, data_dir).crash_persons
    return persons.where(F.col("DRVR_LIC_TYPE_ID").isin(*core.VALID_LICENSE_TYPES)).select(
        *UNIT_KEY, "PRSN_NBR", "DRVR_LIC_TYPE_ID")


FILTER_IN_SQL = """
SELECT CRASH_ID, UNIT_NBR, PRSN_NBR, DRVR_LIC_TYPE_ID FROM crash_persons
WHERE DRVR_LIC_TYPE_ID IN ('DRIVER LICENSE', 'COMMERCIAL DRIVER LIC.')
"""


def filter_boolean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit rows passing the undamaged-or-insured-severe predicate
    (AND binds tighter than OR; NULL comparisons are not true)."""
    units = _e(spark, data_dir).crash_units
    undamaged = ((F.col("VEH_DMAG_SCL_1_ID") == "NO DAMAGE")
                 & (F.col("VEH_DMAG_SCL_2_ID") == "NO DAMAGE"))
    severe = ((damage_level("VEH_DMAG_SCL_1_ID") > 4) & (damage_level("VEH_DMAG_SCL_2_ID") > 4)
              & F.col("FIN_RESP_TYPE_ID").contains("INSURANCE"))
    return units.where(undamaged | severe).select(*UNIT_KEY, "VEH_DMAG_SCL_1_ID",
                                                 "VEH_DMAG_SCL_2_ID", "FIN_RESP_TYPE_ID")


FILTER_BOOLEAN_SQL = f"""
SELECT CRASH_ID, UNIT_NBR, VEH_DMAG_SCL_1_ID, VEH_DMAG_SCL_2_ID, FIN_RESP_TYPE_ID FROM crash_units
WHERE (VEH_DMAG_SCL_1_ID = 'NO DAMAGE' AND VEH_DMAG_SCL_2_ID = 'NO DAMAGE')
   OR ({sql_level('VEH_DMAG_SCL_1_ID')} > 4 AND {sql_level('VEH_DMAG_SCL_2_ID')} > 4
       AND contains(FIN_RESP_TYPE_ID, 'INSURANCE'))
"""


def having(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crashes with more than two person rows (a filter on an aggregate)."""
    persons = _e(spark, data_dir).crash_persons
    return (persons.groupBy("CRASH_ID").agg(F.count(F.lit(1)).alias("person_rows"))
            .where(F.col("person_rows") > 2))


HAVING_SQL = "SELECT CRASH_ID, count(*) AS person_rows FROM crash_persons GROUP BY CRASH_ID HAVING count(*) > 2"


# --- joins ----------------------------------------------------------------------------

def join_unit_key_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persons paired with unit rows of the same unit key."""
    e = _e(spark, data_dir)
    return join_unit_key(e.crash_persons.select(*UNIT_KEY, "PRSN_NBR"),
                         e.crash_units.select(*UNIT_KEY, "VEH_MAKE_ID"))


JOIN_UNIT_KEY_SQL = """
SELECT CRASH_ID, UNIT_NBR, p.PRSN_NBR, u.VEH_MAKE_ID
FROM crash_persons p JOIN crash_units u USING (CRASH_ID, UNIT_NBR)
"""


def join_three_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """Charges, persons and units chained on the unit key; repeats multiply."""
    e = _e(spark, data_dir)
    charges = e.unit_charges.select(*UNIT_KEY, "CHARGE")
    persons = e.crash_persons.select(*UNIT_KEY, "DRVR_LIC_STATE_ID")
    units = e.crash_units.select(*UNIT_KEY, "VEH_COLOR_ID", "VEH_MAKE_ID")
    return join_unit_key(join_unit_key(charges, persons), units)


JOIN_THREE_WAY_SQL = """
SELECT CRASH_ID, UNIT_NBR, c.CHARGE, p.DRVR_LIC_STATE_ID, u.VEH_COLOR_ID, u.VEH_MAKE_ID
FROM unit_charges c JOIN crash_persons p USING (CRASH_ID, UNIT_NBR)
JOIN crash_units u USING (CRASH_ID, UNIT_NBR)
"""


def exclude_groups_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Person rows of crashes in which no person is 'FEMALE'."""
    persons = _e(spark, data_dir).crash_persons
    female = persons.where(F.col("PRSN_GNDR_ID") == "FEMALE")
    return exclude_groups(persons, "CRASH_ID", female).select(
        "CRASH_ID", "UNIT_NBR", "PRSN_NBR", "DRVR_LIC_STATE_ID")


EXCLUDE_GROUPS_SQL = """
SELECT CRASH_ID, UNIT_NBR, PRSN_NBR, DRVR_LIC_STATE_ID FROM crash_persons
WHERE CRASH_ID NOT IN (SELECT CRASH_ID FROM crash_persons WHERE PRSN_GNDR_ID = 'FEMALE')
"""


def keep_top_values_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Person rows licensed in one of the 25 states with most person rows."""
    persons = _e(spark, data_dir).crash_persons
    return keep_top_values(persons.select(*UNIT_KEY, "PRSN_NBR", "DRVR_LIC_STATE_ID"),
                           "DRVR_LIC_STATE_ID", core.top_license_states(persons))


KEEP_TOP_VALUES_SQL = f"""
SELECT CRASH_ID, UNIT_NBR, PRSN_NBR, DRVR_LIC_STATE_ID FROM crash_persons
WHERE DRVR_LIC_STATE_ID IN (SELECT DRVR_LIC_STATE_ID FROM ({core.TOP_LICENSE_STATES_SQL})
                            WHERE DRVR_LIC_STATE_ID IS NOT NULL)
"""


# --- aggregations ----------------------------------------------------------------------

def group_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Person rows per licence state."""
    return _e(spark, data_dir).crash_persons.groupBy("DRVR_LIC_STATE_ID").agg(
        F.count(F.lit(1)).alias("person_rows"))


GROUP_COUNT_SQL = "SELECT DRVR_LIC_STATE_ID, count(*) AS person_rows FROM crash_persons GROUP BY 1"


def group_count_non_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-NULL makes per make (the NULL group counts 0)."""
    return _e(spark, data_dir).crash_units.groupBy("VEH_MAKE_ID").agg(
        F.count("VEH_MAKE_ID").alias("make_rows"))


GROUP_COUNT_NON_NULL_SQL = "SELECT VEH_MAKE_ID, count(VEH_MAKE_ID) AS make_rows FROM crash_units GROUP BY 1"


def group_count_if(spark: SparkSession, data_dir: str) -> DataFrame:
    """Killed males per crash, every crash kept (zero counts included)."""
    persons = _e(spark, data_dir).crash_persons
    killed_male = (F.col("PRSN_GNDR_ID") == "MALE") & (lenient_int("DEATH_CNT") == 1)
    return persons.groupBy("CRASH_ID").agg(F.count_if(killed_male).alias("male_death_cnt"))


GROUP_COUNT_IF_SQL = f"""
SELECT CRASH_ID, count(*) FILTER (WHERE PRSN_GNDR_ID = 'MALE' AND {sql_int('DEATH_CNT')} = 1)
  AS male_death_cnt
FROM crash_persons GROUP BY CRASH_ID
"""


def group_count_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct crashes per licence state."""
    return _e(spark, data_dir).crash_persons.groupBy("DRVR_LIC_STATE_ID").agg(
        F.count_distinct("CRASH_ID").alias("crashes"))


GROUP_COUNT_DISTINCT_SQL = """
SELECT DRVR_LIC_STATE_ID, count(DISTINCT CRASH_ID) AS crashes FROM crash_persons GROUP BY 1
"""


def group_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Injuries plus deaths summed per make; a make with no readable row is NULL."""
    units = _e(spark, data_dir).crash_units
    value = lenient_double("TOT_INJRY_CNT") + lenient_double("DEATH_CNT")
    return units.groupBy("VEH_MAKE_ID").agg(F.sum(value).alias("total_injury_with_death"))


GROUP_SUM_SQL = f"""
SELECT VEH_MAKE_ID, sum({sql_double('TOT_INJRY_CNT')} + {sql_double('DEATH_CNT')})
  AS total_injury_with_death
FROM crash_units GROUP BY 1
"""


def collect_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per unit key, the sorted person types of its rows, repeats kept.

    A unit has few person rows, so each list stays small.
    """
    persons = _e(spark, data_dir).crash_persons
    return persons.groupBy(*UNIT_KEY).agg(
        F.sort_array(F.collect_list("PRSN_TYPE_ID")).alias("person_types"))


COLLECT_VALUES_SQL = """
SELECT CRASH_ID, UNIT_NBR,
       coalesce(list_sort(list(PRSN_TYPE_ID) FILTER (WHERE PRSN_TYPE_ID IS NOT NULL)), []) AS person_types
FROM crash_persons GROUP BY CRASH_ID, UNIT_NBR
"""


def count_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-NULL count of every person column, in one pass."""
    return column_fill_counts(_e(spark, data_dir).crash_persons, "crash_persons")


COUNT_COLUMNS_SQL = """
SELECT 'crash_persons' AS table_name, column_name, non_null_count,
       (SELECT count(*) FROM crash_persons) AS row_count
FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM crash_persons) ON COLUMNS(*)
      INTO NAME column_name VALUE non_null_count)
"""


def distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct crash ids that have charges."""
    return _e(spark, data_dir).unit_charges.select("CRASH_ID").distinct()


DISTINCT_KEYS_SQL = "SELECT DISTINCT CRASH_ID FROM unit_charges"


# --- rankings and top-k ---------------------------------------------------------------

def _make_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return _e(spark, data_dir).crash_units.groupBy("VEH_MAKE_ID").agg(
        F.count(F.lit(1)).alias("unit_rows"))


def rank_top_n_makes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five makes with most unit rows, numbered 1..5."""
    return rank_top_n(_make_rows(spark, data_dir), desc_then_asc("unit_rows", "VEH_MAKE_ID"), 5)


RANK_TOP_N_SQL = """
SELECT VEH_MAKE_ID, count(*) AS unit_rows,
       CAST(row_number() OVER (ORDER BY count(*) DESC, VEH_MAKE_ID ASC NULLS LAST) AS INTEGER) AS rnk
FROM crash_units GROUP BY 1 ORDER BY unit_rows DESC, VEH_MAKE_ID ASC NULLS LAST LIMIT 5
"""


def rank_band_makes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Makes at positions 3 to 5 by unit rows."""
    return rank_band(_make_rows(spark, data_dir), desc_then_asc("unit_rows", "VEH_MAKE_ID"), 3, 5)


RANK_BAND_SQL = f"SELECT * FROM ({RANK_TOP_N_SQL}) WHERE rnk >= 3"


def top_per_group_makes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per body style, the make(s) with most unit rows, ties kept."""
    counts = _e(spark, data_dir).crash_units.groupBy("VEH_BODY_STYL_ID", "VEH_MAKE_ID").agg(
        F.count(F.lit(1)).alias("unit_rows"))
    ranked = top_per_group(counts, ["VEH_BODY_STYL_ID"], "unit_rows")
    return ranked.withColumn("rnk", F.col("rnk").cast("int"))


TOP_PER_GROUP_SQL = """
WITH c AS (SELECT VEH_BODY_STYL_ID, VEH_MAKE_ID, count(*) AS unit_rows FROM crash_units GROUP BY ALL)
SELECT * FROM (SELECT *, CAST(dense_rank() OVER (PARTITION BY VEH_BODY_STYL_ID ORDER BY unit_rows DESC)
                              AS INTEGER) AS rnk FROM c) WHERE rnk = 1
"""


def sort_desc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence states by person rows, descending, NULL last on ties."""
    return group_count(spark, data_dir).orderBy(*desc_then_asc("person_rows", "DRVR_LIC_STATE_ID"))


SORT_DESC_SQL = GROUP_COUNT_SQL


def top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten colours with most unit rows."""
    counts = _e(spark, data_dir).crash_units.groupBy("VEH_COLOR_ID").agg(
        F.count(F.lit(1)).alias("unit_rows"))
    return counts.orderBy(*desc_then_asc("unit_rows", "VEH_COLOR_ID")).limit(10)


TOP_K_SQL = """
SELECT VEH_COLOR_ID, count(*) AS unit_rows FROM crash_units GROUP BY 1
ORDER BY unit_rows DESC, VEH_COLOR_ID ASC NULLS LAST LIMIT 10
"""


def first_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence state with the most person rows."""
    return sort_desc(spark, data_dir).limit(1)


FIRST_ROW_SQL = f"{GROUP_COUNT_SQL} ORDER BY person_rows DESC, DRVR_LIC_STATE_ID ASC NULLS LAST LIMIT 1"


# --- scalar functions ------------------------------------------------------------------

def case_when(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per person row: 1 when a male was killed, else NULL."""
    persons = _e(spark, data_dir).crash_persons
    flag = F.when((F.col("PRSN_GNDR_ID") == "MALE") & (lenient_int("DEATH_CNT") == 1), F.lit(1))
    return persons.select(*UNIT_KEY, "PRSN_NBR", flag.alias("male_death"))


CASE_WHEN_SQL = f"""
SELECT CRASH_ID, UNIT_NBR, PRSN_NBR,
       CASE WHEN PRSN_GNDR_ID = 'MALE' AND {sql_int('DEATH_CNT')} = 1 THEN 1 END AS male_death
FROM crash_persons
"""


def add_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per unit row: injuries plus deaths as a double, NULL if either is unreadable."""
    return derive_column(spark, data_dir)


ADD_COLUMNS_SQL = DERIVE_COLUMN_SQL


def extract_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per unit row: the first digit run of each damage label as an int."""
    units = _e(spark, data_dir).crash_units
    return units.select(*UNIT_KEY, damage_level("VEH_DMAG_SCL_1_ID").alias("level_1"),
                        damage_level("VEH_DMAG_SCL_2_ID").alias("level_2"))


EXTRACT_LEVEL_SQL = f"""
SELECT CRASH_ID, UNIT_NBR, {sql_level('VEH_DMAG_SCL_1_ID')} AS level_1,
       {sql_level('VEH_DMAG_SCL_2_ID')} AS level_2 FROM crash_units
"""


def contains_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Charge rows whose text contains 'SPEED' (case-sensitive), all columns."""
    return _e(spark, data_dir).unit_charges.where(F.col("CHARGE").contains("SPEED"))


CONTAINS_TEXT_SQL = "SELECT * FROM unit_charges WHERE contains(CHARGE, 'SPEED')"


def like_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Person rows whose licence class matches 'CLASS C%'."""
    persons = _e(spark, data_dir).crash_persons
    return persons.where(F.col("DRVR_LIC_CLS_ID").like("CLASS C%")).select(
        *UNIT_KEY, "PRSN_NBR", "DRVR_LIC_CLS_ID")


LIKE_PATTERN_SQL = """
SELECT CRASH_ID, UNIT_NBR, PRSN_NBR, DRVR_LIC_CLS_ID FROM crash_persons
WHERE DRVR_LIC_CLS_ID LIKE 'CLASS C%'
"""


def lenient_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per person row: DEATH_CNT as text, its lenient integer and double
    readings, and the death flag."""
    persons = _e(spark, data_dir).crash_persons
    return persons.select(*UNIT_KEY, "PRSN_NBR", "DEATH_CNT",
                          lenient_int("DEATH_CNT").alias("death_int"),
                          lenient_double("DEATH_CNT").alias("death_double"),
                          is_death("DEATH_CNT").alias("dead"))


LENIENT_NUMBER_SQL = f"""
SELECT CRASH_ID, UNIT_NBR, PRSN_NBR, DEATH_CNT, {sql_int('DEATH_CNT')} AS death_int,
       {sql_double('DEATH_CNT')} AS death_double, {sql_death('DEATH_CNT')} AS dead
FROM crash_persons
"""

LOAD_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count, "
    f"(SELECT count(*) FROM information_schema.columns WHERE table_name = '{t}') AS column_count "
    f"FROM {t}" for t in EXTRACT_TABLES)
