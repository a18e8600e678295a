"""The person table in typed form."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.functions.numbers import trimmed
from kerbside.session import output_root
from kerbside.sources.extract import Extract
from kerbside.sources.results import publish

# Unlike the readings that the analyses share, this one takes numerals without digits before the point.
NUMERAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"
CODES = {"person_type": "PRSN_TYPE_ID", "gender": "PRSN_GNDR_ID", "severity": "PRSN_INJRY_SEV_ID",
         "alcohol_result": "PRSN_ALC_RSLT_ID", "drug_result": "PRSN_DRG_RSLT_ID", "license_state": "DRVR_LIC_STATE_ID"}
NO_CODE = ("", "NA", "UNKNOWN")


def numeral(column: str) -> Column:
    """Value of a trimmed numeral such as '1', '+2', '3.' or '.08'; else NULL."""
    return F.when(trimmed(column).rlike(NUMERAL), trimmed(column).try_cast("double"))


def _flag(column: str) -> Column:
    return F.when(numeral(column) == 1, True).when(numeral(column) == 0, False)


def _code(column: str) -> Column:
    label = F.upper(trimmed(column))
    return F.when(~label.isin(*NO_CODE), label)


def typed_persons(persons: DataFrame) -> DataFrame:
    """One row for each person with typed values; what can't be read is NULL, and nobody is dropped.

    Rows of one person are copies.  Should they differ after all, the smallest combination of values counts.
    """
    age = numeral("PRSN_AGE")
    values = {"person_type": _code(CODES["person_type"]),
              "age": F.when(age.between(1, 110) & (age == F.floor(age)), age.cast("int")),
              "gender": _code(CODES["gender"]), "severity": _code(CODES["severity"]),
              "died": _flag("DEATH_CNT"), "injured": _flag("TOT_INJRY_CNT"), "bac": numeral("PRSN_BAC_TEST_RSLT"),
              **{k: _code(CODES[k]) for k in ("alcohol_result", "drug_result", "license_state")}}
    return (persons.groupBy("CRASH_ID", "UNIT_NBR", "PRSN_NBR")
            .agg(F.min(F.struct(*(v.alias(k) for k, v in values.items()))).alias("v"))
            .select("CRASH_ID", "UNIT_NBR", "PRSN_NBR", "v.*"))


def _sql_code(column: str) -> str:
    label = f"upper(trim({column}, E' \\t\\n\\r'))"
    return f"CASE WHEN {label} NOT IN ('', 'NA', 'UNKNOWN') THEN {label} END"


def _sql_numeral(column: str) -> str:
    value = f"trim({column}, E' \\t\\n\\r')"
    return rf"CASE WHEN regexp_full_match({value}, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST({value} AS DOUBLE) END"


TYPED_PERSONS_SQL = f"""
WITH n AS (SELECT DISTINCT ON (CRASH_ID, UNIT_NBR, PRSN_NBR) *, {_sql_numeral("PRSN_AGE")} AS a, {_sql_numeral("DEATH_CNT")} AS d,
             {_sql_numeral("TOT_INJRY_CNT")} AS i, {_sql_numeral("PRSN_BAC_TEST_RSLT")} AS bac FROM crash_persons)
SELECT CRASH_ID, UNIT_NBR, PRSN_NBR, {_sql_code("PRSN_TYPE_ID")} AS person_type,
  CASE WHEN a BETWEEN 1 AND 110 AND a = floor(a) THEN CAST(a AS INTEGER) END AS age, {_sql_code("PRSN_GNDR_ID")} AS gender,
  {_sql_code("PRSN_INJRY_SEV_ID")} AS severity, CASE d WHEN 1 THEN true WHEN 0 THEN false END AS died,
  CASE i WHEN 1 THEN true WHEN 0 THEN false END AS injured, bac, {_sql_code("PRSN_ALC_RSLT_ID")} AS alcohol_result,
  {_sql_code("PRSN_DRG_RSLT_ID")} AS drug_result, {_sql_code("DRVR_LIC_STATE_ID")} AS license_state
FROM n
"""


def typed_person_store_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the typed persons in place of an earlier table, and return what is stored."""
    path = f"{output_root(spark)}/typed_persons"
    publish(typed_persons(Extract(spark, data_dir).crash_persons), path)
    return spark.read.parquet(path)
