"""Breakdowns of persons, units, charges and licences.

These analyses count *entities* rather than raw rows: a person is a
distinct (CRASH_ID, UNIT_NBR, PRSN_NBR) and a unit a distinct
(CRASH_ID, UNIT_NBR), so exact repeats in the extract count once.  Each
entity is first reduced to one row of flags with a grouped aggregation
(combined map-side), and only those compact rows are joined or regrouped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.functions.labels import age_band, normalized_charge, normalized_vin, test_result
from kerbside.functions.numbers import is_death, lenient_int, trimmed
from kerbside.operators.relational import PERSON_KEY, UNIT_KEY, top_per_group
from kerbside.plans.sqlparts import sql_age_band, sql_death, sql_int
from kerbside.sources.extract import Extract

# Injury severity labels with their own column in the restraint table.
SEVERITY_COLUMNS = (
    ("killed", "KILLED"),
    ("incapacitating", "INCAPACITATING INJURY"),
    ("non_incapacitating", "NON-INCAPACITATING INJURY"),
    ("possible", "POSSIBLE INJURY"),
    ("not_injured", "NOT INJURED"),
)
# Body styles that count as motorcycles for rider outcomes.
MOTORCYCLE_STYLES = ("MOTORCYCLE", "POLICE MOTORCYCLE")


def _ratio(num: str, den: str) -> F.Column:
    return (F.col(num) / F.col(den)).cast("double")


def dead_persons(persons: DataFrame, *attributes: str) -> DataFrame:
    """One row per person key (plus ``attributes``) with a ``dead`` flag that
    is true when any of the person's rows reads DEATH_CNT as 1."""
    return persons.groupBy(*PERSON_KEY, *attributes).agg(
        F.max(is_death("DEATH_CNT")).alias("dead"))


# --- fatalities_by_license_state ----------------------------------------------

def fatalities_by_license_state(persons: DataFrame) -> DataFrame:
    """Dead persons and fatal crashes per driver-licence state.

    Deaths are first counted per (state, crash); the state totals then sum
    them and count the crashes, so no distinct-count expansion is needed.
    """
    people = dead_persons(persons, "DRVR_LIC_STATE_ID").where("dead")
    per_crash = people.groupBy("DRVR_LIC_STATE_ID", "CRASH_ID").agg(
        F.count(F.lit(1)).alias("_d"))
    return per_crash.groupBy("DRVR_LIC_STATE_ID").agg(
        F.sum("_d").cast("bigint").alias("deaths"),
        F.count(F.lit(1)).alias("fatal_crashes"))


FATALITIES_BY_LICENSE_STATE_SQL = f"""
WITH p AS (
  SELECT CRASH_ID, UNIT_NBR, PRSN_NBR, DRVR_LIC_STATE_ID, bool_or({sql_death('DEATH_CNT')}) AS dead
  FROM crash_persons GROUP BY ALL)
SELECT DRVR_LIC_STATE_ID, count(*) AS deaths, count(DISTINCT CRASH_ID) AS fatal_crashes
FROM p WHERE dead GROUP BY DRVR_LIC_STATE_ID
"""


# --- injury_severity_by_restraint ----------------------------------------------

def injury_severity_by_restraint(persons: DataFrame) -> DataFrame:
    """Persons per restraint use and injury severity, as a cross-table."""
    people = persons.select(*PERSON_KEY, "PRSN_REST_ID", "PRSN_INJRY_SEV_ID").distinct()
    sev = F.col("PRSN_INJRY_SEV_ID")
    known = [label for _, label in SEVERITY_COLUMNS]
    return people.groupBy("PRSN_REST_ID").agg(
        *[F.count_if(sev == label).alias(name) for name, label in SEVERITY_COLUMNS],
        F.count_if(sev.isNull() | ~sev.isin(*known)).alias("other_or_unknown"))


INJURY_SEVERITY_BY_RESTRAINT_SQL = """
WITH p AS (SELECT DISTINCT CRASH_ID, UNIT_NBR, PRSN_NBR, PRSN_REST_ID, PRSN_INJRY_SEV_ID FROM crash_persons)
SELECT PRSN_REST_ID,
  count(*) FILTER (WHERE PRSN_INJRY_SEV_ID = 'KILLED') AS killed,
  count(*) FILTER (WHERE PRSN_INJRY_SEV_ID = 'INCAPACITATING INJURY') AS incapacitating,
  count(*) FILTER (WHERE PRSN_INJRY_SEV_ID = 'NON-INCAPACITATING INJURY') AS non_incapacitating,
  count(*) FILTER (WHERE PRSN_INJRY_SEV_ID = 'POSSIBLE INJURY') AS possible,
  count(*) FILTER (WHERE PRSN_INJRY_SEV_ID = 'NOT INJURED') AS not_injured,
  count(*) FILTER (WHERE PRSN_INJRY_SEV_ID IS NULL OR PRSN_INJRY_SEV_ID NOT IN
    ('KILLED', 'INCAPACITATING INJURY', 'NON-INCAPACITATING INJURY', 'POSSIBLE INJURY', 'NOT INJURED'))
    AS other_or_unknown
FROM p GROUP BY PRSN_REST_ID
"""


# --- helmet_use_motorcycle_outcomes --------------------------------------------------

def helmet_use_motorcycle_outcomes(persons: DataFrame, units: DataFrame,
                                   body_styles=MOTORCYCLE_STYLES) -> DataFrame:
    """Riders, deaths and death rate of motorcycle riders by helmet use."""
    bikes = units.where(F.col("VEH_BODY_STYL_ID").isin(*body_styles)).select(*UNIT_KEY).distinct()
    riders = dead_persons(persons.join(bikes, list(UNIT_KEY), "left_semi"), "PRSN_HELMET_ID")
    return (riders.groupBy("PRSN_HELMET_ID")
            .agg(F.count(F.lit(1)).alias("riders"), F.count_if("dead").alias("deaths"))
            .withColumn("death_rate", _ratio("deaths", "riders")))


HELMET_USE_MOTORCYCLE_OUTCOMES_SQL = f"""
WITH bikes AS (SELECT DISTINCT CRASH_ID, UNIT_NBR FROM crash_units
               WHERE VEH_BODY_STYL_ID IN ('MOTORCYCLE', 'POLICE MOTORCYCLE')),
r AS (SELECT p.CRASH_ID, p.UNIT_NBR, p.PRSN_NBR, p.PRSN_HELMET_ID, bool_or({sql_death('p.DEATH_CNT')}) AS dead
      FROM crash_persons p SEMI JOIN bikes b ON p.CRASH_ID = b.CRASH_ID AND p.UNIT_NBR = b.UNIT_NBR
      GROUP BY ALL)
SELECT PRSN_HELMET_ID, count(*) AS riders, count(*) FILTER (WHERE dead) AS deaths,
       CAST(count(*) FILTER (WHERE dead) AS DOUBLE) / count(*) AS death_rate
FROM r GROUP BY PRSN_HELMET_ID
"""


# --- unit-level flags --------------------------------------------------------------

def _unit_flag_share(units: DataFrame, group: str, flag: F.Column,
                     count_name: str, share_name: str) -> DataFrame:
    """Units per value of ``group`` that any of their rows holds, how many of
    them have ``flag`` on some row, and the share."""
    flags = units.groupBy(*UNIT_KEY).agg(F.max(flag).alias("_flag"))
    memberships = units.select(*UNIT_KEY, group).distinct()
    return (memberships.join(flags, list(UNIT_KEY))
            .groupBy(group)
            .agg(F.count(F.lit(1)).alias("units"), F.count_if("_flag").alias(count_name))
            .withColumn(share_name, _ratio(count_name, "units")))


def hit_and_run_rate_by_body_style(units: DataFrame) -> DataFrame:
    """Units and the share flagged hit-and-run, per body style."""
    return _unit_flag_share(units, "VEH_BODY_STYL_ID",
                            F.coalesce(F.col("VEH_HNR_FL") == "Y", F.lit(False)),
                            "hnr_units", "hnr_share")


HIT_AND_RUN_RATE_BY_BODY_STYLE_SQL = """
WITH f AS (SELECT CRASH_ID, UNIT_NBR, bool_or(coalesce(VEH_HNR_FL = 'Y', false)) AS flag
           FROM crash_units GROUP BY ALL),
m AS (SELECT DISTINCT CRASH_ID, UNIT_NBR, VEH_BODY_STYL_ID FROM crash_units)
SELECT VEH_BODY_STYL_ID, count(*) AS units, count(*) FILTER (WHERE flag) AS hnr_units,
       CAST(count(*) FILTER (WHERE flag) AS DOUBLE) / count(*) AS hnr_share
FROM m JOIN f USING (CRASH_ID, UNIT_NBR) GROUP BY VEH_BODY_STYL_ID
"""


def insured_share_by_make(units: DataFrame) -> DataFrame:
    """Units and the share with insurance as financial responsibility, per make."""
    return _unit_flag_share(units, "VEH_MAKE_ID",
                            F.coalesce(F.col("FIN_RESP_TYPE_ID").contains("INSURANCE"),
                                       F.lit(False)),
                            "insured_units", "insured_share")


INSURED_SHARE_BY_MAKE_SQL = """
WITH f AS (SELECT CRASH_ID, UNIT_NBR, bool_or(coalesce(contains(FIN_RESP_TYPE_ID, 'INSURANCE'), false)) AS flag
           FROM crash_units GROUP BY ALL),
m AS (SELECT DISTINCT CRASH_ID, UNIT_NBR, VEH_MAKE_ID FROM crash_units)
SELECT VEH_MAKE_ID, count(*) AS units, count(*) FILTER (WHERE flag) AS insured_units,
       CAST(count(*) FILTER (WHERE flag) AS DOUBLE) / count(*) AS insured_share
FROM m JOIN f USING (CRASH_ID, UNIT_NBR) GROUP BY VEH_MAKE_ID
"""


# --- contributing_factor_counts ---------------------------------------------------------

def contributing_factor_counts(units: DataFrame) -> DataFrame:
    """Units, and fatal units, listing each contributing factor in either column."""
    fatal = units.groupBy(*UNIT_KEY).agg(
        F.max(F.coalesce(lenient_int("DEATH_CNT") >= 1, F.lit(False))).alias("_fatal"))
    listed = (units.select(*UNIT_KEY, F.explode(F.array("CONTRIB_FACTR_1_ID",
                                                         "CONTRIB_FACTR_2_ID")).alias("factor"))
              .where(F.col("factor").isNotNull()).distinct())
    return (listed.join(fatal, list(UNIT_KEY)).groupBy("factor")
            .agg(F.count(F.lit(1)).alias("units"), F.count_if("_fatal").alias("fatal_units")))


CONTRIBUTING_FACTOR_COUNTS_SQL = f"""
WITH f AS (SELECT CRASH_ID, UNIT_NBR, bool_or(coalesce({sql_int('DEATH_CNT')} >= 1, false)) AS fatal
           FROM crash_units GROUP BY ALL),
l AS (SELECT DISTINCT CRASH_ID, UNIT_NBR, factor FROM (
        SELECT CRASH_ID, UNIT_NBR, CONTRIB_FACTR_1_ID AS factor FROM crash_units
        UNION ALL SELECT CRASH_ID, UNIT_NBR, CONTRIB_FACTR_2_ID FROM crash_units)
      WHERE factor IS NOT NULL)
SELECT factor, count(*) AS units, count(*) FILTER (WHERE fatal) AS fatal_units
FROM l JOIN f USING (CRASH_ID, UNIT_NBR) GROUP BY factor
"""


# --- units_per_crash_histogram ------------------------------------------------------------

def units_per_crash_histogram(units: DataFrame) -> DataFrame:
    """How many crashes involve 1, 2, 3, ... distinct units."""
    per_crash = (units.select(*UNIT_KEY).distinct().groupBy("CRASH_ID")
                 .agg(F.count(F.lit(1)).alias("units_in_crash")))
    return per_crash.groupBy("units_in_crash").agg(F.count(F.lit(1)).alias("crashes"))


UNITS_PER_CRASH_HISTOGRAM_SQL = """
SELECT units_in_crash, count(*) AS crashes FROM (
  SELECT CRASH_ID, count(DISTINCT UNIT_NBR) AS units_in_crash FROM crash_units GROUP BY CRASH_ID)
GROUP BY units_in_crash
"""


# --- charge_text_frequency ---------------------------------------------------------------

def charge_text_frequency(charges: DataFrame) -> DataFrame:
    """Charge rows and distinct crashes per normalised charge text."""
    normalized = charges.where(F.col("CHARGE").isNotNull()).select(
        normalized_charge("CHARGE").alias("charge"), "CRASH_ID")
    per_crash = normalized.groupBy("charge", "CRASH_ID").agg(F.count(F.lit(1)).alias("_n"))
    return per_crash.groupBy("charge").agg(
        F.sum("_n").cast("bigint").alias("charge_rows"),
        F.count("CRASH_ID").alias("crashes"))


CHARGE_TEXT_FREQUENCY_SQL = r"""
SELECT upper(regexp_replace(trim(CHARGE), '\s+', ' ', 'g')) AS charge,
       count(*) AS charge_rows, count(DISTINCT CRASH_ID) AS crashes
FROM unit_charges WHERE CHARGE IS NOT NULL GROUP BY 1
"""


# --- charge_citation_rate ---------------------------------------------------------------

def charge_citation_rate(charges: DataFrame) -> DataFrame:
    """Per normalised charge text: charge rows, rows with a citation number,
    and the cited share -- how often a charge is followed up by a citation."""
    cited = F.col("CITATION_NBR").isNotNull() & (trimmed("CITATION_NBR") != "")
    return (charges.where(F.col("CHARGE").isNotNull())
            .select(normalized_charge("CHARGE").alias("charge"), cited.alias("_cited"))
            .groupBy("charge")
            .agg(F.count(F.lit(1)).alias("charge_rows"), F.count_if("_cited").alias("cited_rows"))
            .withColumn("cited_share", _ratio("cited_rows", "charge_rows")))


CHARGE_CITATION_RATE_SQL = r"""
SELECT upper(regexp_replace(trim(CHARGE), '\s+', ' ', 'g')) AS charge, count(*) AS charge_rows,
       count(*) FILTER (WHERE CITATION_NBR IS NOT NULL AND trim(CITATION_NBR, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '') AS cited_rows,
       CAST(count(*) FILTER (WHERE CITATION_NBR IS NOT NULL AND trim(CITATION_NBR, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '') AS DOUBLE)
         / count(*) AS cited_share
FROM unit_charges WHERE CHARGE IS NOT NULL GROUP BY 1
"""


# --- licence restrictions and endorsements ---------------------------------------------------

def restricted_drivers_in_fatal_crashes(restrictions: DataFrame, persons: DataFrame) -> DataFrame:
    """Per licence restriction: units, fatal units and their share."""
    memberships = restrictions.select(*UNIT_KEY, "DRVR_LIC_RESTRIC_ID").distinct()
    fatal_units = (persons.where(is_death("DEATH_CNT")).select(*UNIT_KEY).distinct()
                   .withColumn("_fatal", F.lit(True)))
    return (memberships.join(fatal_units, list(UNIT_KEY), "left")
            .groupBy("DRVR_LIC_RESTRIC_ID")
            .agg(F.count(F.lit(1)).alias("units"),
                 F.count_if(F.coalesce("_fatal", F.lit(False))).alias("fatal_units"))
            .withColumn("fatal_share", _ratio("fatal_units", "units")))


RESTRICTED_DRIVERS_IN_FATAL_CRASHES_SQL = f"""
WITH m AS (SELECT DISTINCT CRASH_ID, UNIT_NBR, DRVR_LIC_RESTRIC_ID FROM license_restrictions),
f AS (SELECT DISTINCT CRASH_ID, UNIT_NBR FROM crash_persons WHERE {sql_death('DEATH_CNT')})
SELECT m.DRVR_LIC_RESTRIC_ID, count(*) AS units, count(f.CRASH_ID) AS fatal_units,
       CAST(count(f.CRASH_ID) AS DOUBLE) / count(*) AS fatal_share
FROM m LEFT JOIN f ON m.CRASH_ID = f.CRASH_ID AND m.UNIT_NBR = f.UNIT_NBR
GROUP BY m.DRVR_LIC_RESTRIC_ID
"""


def endorsement_mix_by_license_class(persons: DataFrame, endorsements: DataFrame) -> DataFrame:
    """Driver units per (licence class of the driver, endorsement)."""
    classes = (persons.where(F.col("PRSN_TYPE_ID") == "DRIVER")
               .select(*UNIT_KEY, "DRVR_LIC_CLS_ID").distinct())
    endorsed = endorsements.select(*UNIT_KEY, "DRVR_LIC_ENDORS_ID").distinct()
    return (classes.join(endorsed, list(UNIT_KEY))
            .groupBy("DRVR_LIC_CLS_ID", "DRVR_LIC_ENDORS_ID")
            .agg(F.count(F.lit(1)).alias("units")))


ENDORSEMENT_MIX_BY_LICENSE_CLASS_SQL = """
WITH c AS (SELECT DISTINCT CRASH_ID, UNIT_NBR, DRVR_LIC_CLS_ID FROM crash_persons WHERE PRSN_TYPE_ID = 'DRIVER'),
e AS (SELECT DISTINCT CRASH_ID, UNIT_NBR, DRVR_LIC_ENDORS_ID FROM license_endorsements)
SELECT DRVR_LIC_CLS_ID, DRVR_LIC_ENDORS_ID, count(DISTINCT (CRASH_ID, UNIT_NBR)) AS units
FROM c JOIN e USING (CRASH_ID, UNIT_NBR) GROUP BY DRVR_LIC_CLS_ID, DRVR_LIC_ENDORS_ID
"""


def driver_license_profile(persons: DataFrame, endorsements: DataFrame,
                           restrictions: DataFrame) -> DataFrame:
    """Per driver unit: sorted licence classes, endorsements and restrictions.

    Each list is the unit's distinct non-NULL values; a unit's rows are few,
    so the per-unit sets stay small.
    """
    def listed(df: DataFrame, column: str, name: str) -> DataFrame:
        return df.groupBy(*UNIT_KEY).agg(F.sort_array(F.collect_set(column)).alias(name))

    drivers = persons.where(F.col("PRSN_TYPE_ID") == "DRIVER")
    empty = F.array().cast("array<string>")
    return (listed(drivers, "DRVR_LIC_CLS_ID", "license_classes")
            .join(listed(endorsements, "DRVR_LIC_ENDORS_ID", "endorsements"), list(UNIT_KEY), "left")
            .join(listed(restrictions, "DRVR_LIC_RESTRIC_ID", "restrictions"), list(UNIT_KEY), "left")
            .select(*UNIT_KEY, "license_classes",
                    F.coalesce("endorsements", empty).alias("endorsements"),
                    F.coalesce("restrictions", empty).alias("restrictions")))


DRIVER_LICENSE_PROFILE_SQL = """
WITH d AS (SELECT CRASH_ID, UNIT_NBR,
             list_sort(list_distinct(list(DRVR_LIC_CLS_ID) FILTER (WHERE DRVR_LIC_CLS_ID IS NOT NULL))) AS license_classes
           FROM crash_persons WHERE PRSN_TYPE_ID = 'DRIVER' GROUP BY ALL),
e AS (SELECT CRASH_ID, UNIT_NBR, list_sort(list_distinct(list(DRVR_LIC_ENDORS_ID) FILTER (WHERE DRVR_LIC_ENDORS_ID IS NOT NULL))) AS endorsements
      FROM license_endorsements GROUP BY ALL),
r AS (SELECT CRASH_ID, UNIT_NBR, list_sort(list_distinct(list(DRVR_LIC_RESTRIC_ID) FILTER (WHERE DRVR_LIC_RESTRIC_ID IS NOT NULL))) AS restrictions
      FROM license_restrictions GROUP BY ALL)
SELECT d.CRASH_ID, d.UNIT_NBR, coalesce(d.license_classes, []) AS license_classes,
       coalesce(e.endorsements, []) AS endorsements, coalesce(r.restrictions, []) AS restrictions
FROM d LEFT JOIN e USING (CRASH_ID, UNIT_NBR) LEFT JOIN r USING (CRASH_ID, UNIT_NBR)
"""


# --- top_makes_per_state ------------------------------------------------------------

def top_makes_per_state(persons: DataFrame, units: DataFrame, max_rank: int = 3) -> DataFrame:
    """Per licence state, the makes of driven units with dense rank <= ``max_rank``."""
    drivers = (persons.where(F.col("PRSN_TYPE_ID") == "DRIVER")
               .select(*UNIT_KEY, "DRVR_LIC_STATE_ID").distinct())
    makes = units.where(F.col("VEH_MAKE_ID").isNotNull()).select(*UNIT_KEY, "VEH_MAKE_ID").distinct()
    counts = (drivers.join(makes, list(UNIT_KEY))
              .groupBy("DRVR_LIC_STATE_ID", "VEH_MAKE_ID").agg(F.count(F.lit(1)).alias("units")))
    ranked = top_per_group(counts, ["DRVR_LIC_STATE_ID"], "units", max_rank)
    return ranked.withColumn("rnk", F.col("rnk").cast("int"))


TOP_MAKES_PER_STATE_SQL = """
WITH d AS (SELECT DISTINCT p.CRASH_ID, p.UNIT_NBR, p.DRVR_LIC_STATE_ID, u.VEH_MAKE_ID
           FROM crash_persons p JOIN crash_units u USING (CRASH_ID, UNIT_NBR)
           WHERE p.PRSN_TYPE_ID = 'DRIVER' AND u.VEH_MAKE_ID IS NOT NULL),
c AS (SELECT DRVR_LIC_STATE_ID, VEH_MAKE_ID, count(*) AS units FROM d GROUP BY ALL),
r AS (SELECT *, CAST(dense_rank() OVER (PARTITION BY DRVR_LIC_STATE_ID ORDER BY units DESC) AS INTEGER) AS rnk FROM c)
SELECT * FROM r WHERE rnk <= 3
"""


# --- repeat_vehicle_crashes ------------------------------------------------------------

def repeat_vehicle_crashes(units: DataFrame) -> DataFrame:
    """Valid VINs seen in at least two crashes, with the makes recorded.

    The make list is the VIN's distinct makes, bounded by the make
    vocabulary rather than by the VIN's row count.
    """
    vins = units.select(normalized_vin("VIN").alias("VIN"), "CRASH_ID", "VEH_MAKE_ID").where(
        F.col("VIN").isNotNull())
    makes = vins.select("VIN", "VEH_MAKE_ID").distinct().groupBy("VIN").agg(
        F.sort_array(F.collect_list("VEH_MAKE_ID")).alias("makes"))
    crashes = (vins.select("VIN", "CRASH_ID").distinct().groupBy("VIN")
               .agg(F.count(F.lit(1)).alias("crashes"), F.min("CRASH_ID").alias("first_crash_id")))
    return crashes.where(F.col("crashes") >= 2).join(makes, "VIN").select(
        "VIN", "crashes", "first_crash_id", "makes")


REPEAT_VEHICLE_CRASHES_SQL = """
WITH v AS (SELECT upper(trim(VIN)) AS VIN, CRASH_ID, VEH_MAKE_ID FROM crash_units
           WHERE regexp_matches(upper(trim(VIN)), '^[A-Z0-9]{17}$'))
SELECT VIN, count(DISTINCT CRASH_ID) AS crashes, min(CRASH_ID) AS first_crash_id,
       coalesce(list_sort(list_distinct(list(VEH_MAKE_ID) FILTER (WHERE VEH_MAKE_ID IS NOT NULL))), [])
         AS makes
FROM v GROUP BY VIN HAVING count(DISTINCT CRASH_ID) >= 2
"""


# --- severity_rollup -------------------------------------------------------------------

def severity_rollup(persons: DataFrame, units: DataFrame) -> DataFrame:
    """Persons and deaths by licence state and body style, with state
    subtotals (level 1) and a grand total (level 2).

    Each level is a plain count at its own grain instead of a distinct
    count inside a rollup (which would expand every row once per grouping
    set and distinct aggregate): person-unit pairs are already one row per
    (person, state, body style), and the subtotals count the matched
    persons themselves, so a person in two body styles counts once.
    """
    people = dead_persons(persons, "DRVR_LIC_STATE_ID")
    styles = units.select(*UNIT_KEY, "VEH_BODY_STYL_ID").distinct()
    pairs = people.join(styles, list(UNIT_KEY))
    matched = people.join(styles.select(*UNIT_KEY).distinct(), list(UNIT_KEY), "left_semi")

    def counted(df: DataFrame, keys, level: int) -> DataFrame:
        grouped = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("persons"),
                                        F.count_if("dead").alias("deaths"))
        return grouped.select(
            F.col("DRVR_LIC_STATE_ID") if "DRVR_LIC_STATE_ID" in keys
            else F.lit(None).cast("string").alias("DRVR_LIC_STATE_ID"),
            F.col("VEH_BODY_STYL_ID") if "VEH_BODY_STYL_ID" in keys
            else F.lit(None).cast("string").alias("VEH_BODY_STYL_ID"),
            F.lit(level).alias("grouping_level"), "persons", "deaths")

    everyone = matched.groupBy(*PERSON_KEY).agg(F.max("dead").alias("dead"))
    return (counted(pairs, ["DRVR_LIC_STATE_ID", "VEH_BODY_STYL_ID"], 0)
            .unionByName(counted(matched, ["DRVR_LIC_STATE_ID"], 1))
            .unionByName(counted(everyone, [], 2)))


SEVERITY_ROLLUP_SQL = f"""
WITH p AS (SELECT CRASH_ID, UNIT_NBR, PRSN_NBR, DRVR_LIC_STATE_ID, bool_or({sql_death('DEATH_CNT')}) AS dead
           FROM crash_persons GROUP BY ALL),
s AS (SELECT DISTINCT CRASH_ID, UNIT_NBR, VEH_BODY_STYL_ID FROM crash_units),
x AS (SELECT * FROM p JOIN s USING (CRASH_ID, UNIT_NBR))
SELECT DRVR_LIC_STATE_ID, VEH_BODY_STYL_ID,
       CAST(CASE grouping(DRVR_LIC_STATE_ID, VEH_BODY_STYL_ID) WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END AS INTEGER)
         AS grouping_level,
       count(DISTINCT (CRASH_ID, UNIT_NBR, PRSN_NBR)) AS persons,
       count(DISTINCT (CRASH_ID, UNIT_NBR, PRSN_NBR)) FILTER (WHERE dead) AS deaths
FROM x GROUP BY ROLLUP (DRVR_LIC_STATE_ID, VEH_BODY_STYL_ID)
"""


# --- alcohol_drug_overlap -----------------------------------------------------------

def alcohol_drug_overlap(persons: DataFrame) -> DataFrame:
    """Drivers and deaths per (alcohol result, drug result) pair."""
    drivers = persons.where(F.col("PRSN_TYPE_ID").startswith("DRIVER")).groupBy(*PERSON_KEY).agg(
        F.min(test_result("PRSN_ALC_RSLT_ID")).alias("alcohol"),
        F.min(test_result("PRSN_DRG_RSLT_ID")).alias("drug"),
        F.max(is_death("DEATH_CNT")).alias("dead"))
    return drivers.groupBy("alcohol", "drug").agg(
        F.count(F.lit(1)).alias("drivers"), F.count_if("dead").alias("deaths"))


def _sql_result(column: str) -> str:
    return (f"(CASE upper(trim({column})) WHEN 'POSITIVE' THEN 'POSITIVE' "
            f"WHEN 'NEGATIVE' THEN 'NEGATIVE' ELSE 'OTHER' END)")


ALCOHOL_DRUG_OVERLAP_SQL = f"""
WITH d AS (SELECT CRASH_ID, UNIT_NBR, PRSN_NBR,
             min({_sql_result('PRSN_ALC_RSLT_ID')}) AS alcohol,
             min({_sql_result('PRSN_DRG_RSLT_ID')}) AS drug,
             bool_or({sql_death('DEATH_CNT')}) AS dead
           FROM crash_persons WHERE starts_with(PRSN_TYPE_ID, 'DRIVER') GROUP BY ALL)
SELECT alcohol, drug, count(*) AS drivers, count(*) FILTER (WHERE dead) AS deaths
FROM d GROUP BY alcohol, drug
"""


# --- age_band_fatality_rate ------------------------------------------------------------

def age_band_fatality_rate(persons: DataFrame) -> DataFrame:
    """Persons, deaths and death rate per ten-year age band."""
    people = persons.groupBy(*PERSON_KEY).agg(
        F.min(age_band("PRSN_AGE")).alias("age_band"),
        F.max(is_death("DEATH_CNT")).alias("dead"))
    return (people.groupBy("age_band")
            .agg(F.count(F.lit(1)).alias("persons"), F.count_if("dead").alias("deaths"))
            .withColumn("death_rate", _ratio("deaths", "persons")))


AGE_BAND_FATALITY_RATE_SQL = f"""
WITH p AS (SELECT CRASH_ID, UNIT_NBR, PRSN_NBR, min({sql_age_band('PRSN_AGE')}) AS age_band,
                  bool_or({sql_death('DEATH_CNT')}) AS dead
           FROM crash_persons GROUP BY ALL)
SELECT age_band, count(*) AS persons, count(*) FILTER (WHERE dead) AS deaths,
       CAST(count(*) FILTER (WHERE dead) AS DOUBLE) / count(*) AS death_rate
FROM p GROUP BY age_band
"""


# --- speeding_charges_by_age_band ---------------------------------------------------------

def speeding_charges_by_age_band(charges: DataFrame, persons: DataFrame,
                                 charge_text: str = "SPEED") -> DataFrame:
    """Speeding charge rows and charged persons per age band of the person."""
    bands = persons.groupBy(*PERSON_KEY).agg(F.min(age_band("PRSN_AGE")).alias("age_band"))
    speeding = charges.where(F.col("CHARGE").contains(charge_text)).select(*PERSON_KEY)
    matched = speeding.join(bands, list(PERSON_KEY), "left").select(
        *PERSON_KEY, F.coalesce("age_band", F.lit("NO_PERSON")).alias("age_band"))
    per_person = matched.groupBy("age_band", *PERSON_KEY).agg(F.count(F.lit(1)).alias("_n"))
    return per_person.groupBy("age_band").agg(
        F.sum("_n").cast("bigint").alias("speeding_charges"),
        F.count(F.lit(1)).alias("charged_persons"))


SPEEDING_CHARGES_BY_AGE_BAND_SQL = f"""
WITH b AS (SELECT CRASH_ID, UNIT_NBR, PRSN_NBR, min({sql_age_band('PRSN_AGE')}) AS age_band
           FROM crash_persons GROUP BY ALL),
c AS (SELECT c.CRASH_ID, c.UNIT_NBR, c.PRSN_NBR, coalesce(b.age_band, 'NO_PERSON') AS age_band
      FROM unit_charges c LEFT JOIN b ON c.CRASH_ID = b.CRASH_ID AND c.UNIT_NBR = b.UNIT_NBR
        AND c.PRSN_NBR = b.PRSN_NBR
      WHERE contains(c.CHARGE, 'SPEED'))
SELECT age_band, count(*) AS speeding_charges,
       count(DISTINCT (CRASH_ID, UNIT_NBR, PRSN_NBR)) AS charged_persons
FROM c GROUP BY age_band
"""


# --- crashes_with_female --------------------------------------------------------------

def crashes_with_female(persons: DataFrame, gender: str = "FEMALE") -> DataFrame:
    """Crashes with at least one female person row, and how many such rows."""
    return (persons.where(F.col("PRSN_GNDR_ID") == gender).groupBy("CRASH_ID")
            .agg(F.count(F.lit(1)).alias("female_persons")))


CRASHES_WITH_FEMALE_SQL = """
SELECT CRASH_ID, count(*) AS female_persons FROM crash_persons
WHERE PRSN_GNDR_ID = 'FEMALE' GROUP BY CRASH_ID
"""


# --- unit_death_reconciliation ------------------------------------------------------------

def unit_death_reconciliation(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Units whose own death count disagrees with their dead persons."""
    unit_deaths = units.groupBy(*UNIT_KEY).agg(F.max(lenient_int("DEATH_CNT")).alias("unit_deaths"))
    person_deaths = (dead_persons(persons).where("dead").groupBy(*UNIT_KEY)
                     .agg(F.count(F.lit(1)).alias("person_deaths")))
    joined = unit_deaths.join(person_deaths, list(UNIT_KEY), "left").select(
        *UNIT_KEY, "unit_deaths",
        F.coalesce("person_deaths", F.lit(0)).cast("bigint").alias("person_deaths"))
    return joined.where(F.col("unit_deaths").isNull()
                        | (F.col("unit_deaths") != F.col("person_deaths")))


UNIT_DEATH_RECONCILIATION_SQL = f"""
WITH u AS (SELECT CRASH_ID, UNIT_NBR, max({sql_int('DEATH_CNT')}) AS unit_deaths FROM crash_units GROUP BY ALL),
p AS (SELECT CRASH_ID, UNIT_NBR, PRSN_NBR, bool_or({sql_death('DEATH_CNT')}) AS dead FROM crash_persons GROUP BY ALL),
d AS (SELECT CRASH_ID, UNIT_NBR, count(*) AS person_deaths FROM p WHERE dead GROUP BY ALL)
SELECT u.CRASH_ID, u.UNIT_NBR, u.unit_deaths, coalesce(d.person_deaths, 0) AS person_deaths
FROM u LEFT JOIN d USING (CRASH_ID, UNIT_NBR)
WHERE u.unit_deaths IS NULL OR u.unit_deaths <> coalesce(d.person_deaths, 0)
"""


# --- jobs over a data folder -----------------------------------------------------------

def fatalities_by_license_state_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deaths and fatal crashes per licence state."""
    return fatalities_by_license_state(Extract(spark, data_dir).crash_persons)


def injury_severity_by_restraint_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Injury severity by restraint use."""
    return injury_severity_by_restraint(Extract(spark, data_dir).crash_persons)


def helmet_use_motorcycle_outcomes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Motorcycle rider deaths by helmet use."""
    e = Extract(spark, data_dir)
    return helmet_use_motorcycle_outcomes(e.crash_persons, e.crash_units)


def contributing_factor_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units and fatal units per contributing factor."""
    return contributing_factor_counts(Extract(spark, data_dir).crash_units)


def hit_and_run_rate_by_body_style_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hit-and-run share per body style."""
    return hit_and_run_rate_by_body_style(Extract(spark, data_dir).crash_units)


def units_per_crash_histogram_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crashes by number of units involved."""
    return units_per_crash_histogram(Extract(spark, data_dir).crash_units)


def charge_text_frequency_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Charges by normalised text."""
    return charge_text_frequency(Extract(spark, data_dir).unit_charges)


def charge_citation_rate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cited share of charges per normalised charge text."""
    return charge_citation_rate(Extract(spark, data_dir).unit_charges)


def restricted_drivers_in_fatal_crashes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fatal share of driver units per licence restriction."""
    e = Extract(spark, data_dir)
    return restricted_drivers_in_fatal_crashes(e.license_restrictions, e.crash_persons)


def endorsement_mix_by_license_class_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Driver units per licence class and endorsement."""
    e = Extract(spark, data_dir)
    return endorsement_mix_by_license_class(e.crash_persons, e.license_endorsements)


def driver_license_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence classes, endorsements and restrictions per driver unit."""
    e = Extract(spark, data_dir)
    return driver_license_profile(e.crash_persons, e.license_endorsements,
                                  e.license_restrictions)


def top_makes_per_state_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three most frequent makes per licence state, ties kept."""
    e = Extract(spark, data_dir)
    return top_makes_per_state(e.crash_persons, e.crash_units)


def repeat_vehicle_crashes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """VINs seen in more than one crash."""
    return repeat_vehicle_crashes(Extract(spark, data_dir).crash_units)


def severity_rollup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persons and deaths by state and body style with subtotals."""
    e = Extract(spark, data_dir)
    return severity_rollup(e.crash_persons, e.crash_units)


def alcohol_drug_overlap_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drivers and deaths by alcohol and drug test result."""
    return alcohol_drug_overlap(Extract(spark, data_dir).crash_persons)


def age_band_fatality_rate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Death rate per age band."""
    return age_band_fatality_rate(Extract(spark, data_dir).crash_persons)


def insured_share_by_make_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insured share of units per make."""
    return insured_share_by_make(Extract(spark, data_dir).crash_units)


def speeding_charges_by_age_band_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Speeding charges per age band of the charged person."""
    e = Extract(spark, data_dir)
    return speeding_charges_by_age_band(e.unit_charges, e.crash_persons)


def crashes_with_female_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crashes involving a female person."""
    return crashes_with_female(Extract(spark, data_dir).crash_persons)


def unit_death_reconciliation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units whose death count disagrees with their persons."""
    e = Extract(spark, data_dir)
    return unit_death_reconciliation(e.crash_units, e.crash_persons)
