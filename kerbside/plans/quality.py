"""Data-quality checks on the raw extract.

Repeats are found by grouping on every column (NULL equal to NULL), which
Spark combines map-side, so even a row repeated millions of times shrinks to
one group row before the shuffle.  Where a check must return one row per
input row, the repeat count is expanded back with ``expand_copies``, which
spreads the copies of a very large group over many tasks.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from kerbside.functions.labels import damage_level
from kerbside.functions.numbers import DIGITS_ONLY, is_decimal_numeral, lenient_double, lenient_int
from kerbside.operators.relational import UNIT_KEY, column_fill_counts
from kerbside.plans.sqlparts import sql_level
from kerbside.session import output_root
from kerbside.sources.configured import configured_extract
from kerbside.sources.extract import EXTRACT_TABLES, REPORTS_TABLE, Extract
from kerbside.sources.results import publish

COPIES = "_copies"


def group_copies(df: DataFrame) -> DataFrame:
    """One row per distinct row of ``df`` with its number of copies."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(COPIES))


def expand_copies(df: DataFrame, count: F.Column, chunk: int = 100_000) -> DataFrame:
    """Repeat each row ``count`` times.

    Rows with at most ``chunk`` copies are expanded where they are.  Larger
    counts are first split into chunks that are spread over the cluster by
    a shuffle of the (few) chunk rows, so no single task emits a huge group.
    """
    counted = df.withColumn("_k", count)
    small = counted.where(F.col("_k") <= chunk).select(
        "*", F.explode(F.sequence(F.lit(1), F.col("_k"))).alias("_i")).drop("_i")
    large = counted.where(F.col("_k") > chunk)
    chunks = large.select(
        "*", F.explode(F.sequence(F.lit(0), F.floor((F.col("_k") - 1) / chunk))).alias("_c"))
    spread = chunks.repartition(F.xxhash64(*df.columns, F.col("_c"))).select(
        "*", F.explode(F.sequence(
            F.lit(1), F.least(F.lit(chunk), F.col("_k") - F.col("_c") * chunk))).alias("_i"))
    return small.drop("_k").unionByName(spread.drop("_k", "_c", "_i"))


# --- validation with quarantine -------------------------------------------------------

def _judged(survivors: DataFrame, reason: F.Column, helper: str) -> DataFrame:
    """Every row with all its columns and the reason against it, copies as REPEATED_ROW."""
    judged = survivors.withColumn("reason", reason).drop(helper)
    repeats = expand_copies(judged.where(F.col(COPIES) > 1), F.col(COPIES) - 1).withColumn(
        "reason", F.lit("REPEATED_ROW"))
    return judged.unionByName(repeats).drop(COPIES)


def _status() -> F.Column:
    return F.when(F.col("reason").isNull(), "valid").otherwise("quarantined")


def _statuses(rows: DataFrame, key) -> DataFrame:
    return rows.select(*key, _status().alias("status"), "reason")


def validate_persons(persons: DataFrame, units: DataFrame) -> DataFrame:
    """Every person row with status and the first failing rule.

    REPEATED_ROW for each extra copy of an identical row; UNIT_MISSING when
    no unit row has the person's unit key; DEATH_CNT_INVALID when DEATH_CNT
    is present but not a numeral of integer value 0 or 1.
    """
    return _statuses(judged_persons(persons, units), ["CRASH_ID", "UNIT_NBR", "PRSN_NBR"])


def judged_persons(persons: DataFrame, units: DataFrame) -> DataFrame:
    """Every person row, all columns, with the ``reason`` of ``validate_persons``."""
    unit_keys = units.select(*UNIT_KEY).distinct().withColumn("_unit", F.lit(True))
    survivors = group_copies(persons).join(unit_keys, list(UNIT_KEY), "left")
    death = lenient_int("DEATH_CNT")
    reason = (F.when(F.col("_unit").isNull(), "UNIT_MISSING")
              .when(F.col("DEATH_CNT").isNotNull()
                    & ~F.coalesce(death.isin(0, 1), F.lit(False)), "DEATH_CNT_INVALID"))
    return _judged(survivors, reason, "_unit")


def validate_units(units: DataFrame) -> DataFrame:
    """Every unit row with status and the first failing rule.

    REPEATED_ROW for each extra copy; CONFLICTING_KEY for rows whose unit
    key also appears on a differing row; COUNT_INVALID when TOT_INJRY_CNT or
    DEATH_CNT is present but not a non-negative numeral.
    """
    return _statuses(judged_units(units), list(UNIT_KEY))


def judged_units(units: DataFrame) -> DataFrame:
    """Every unit row, all columns, with the ``reason`` of ``validate_units``."""
    versions = F.count(F.lit(1)).over(Window.partitionBy(*UNIT_KEY))
    survivors = group_copies(units).withColumn("_versions", versions)

    def bad_count(c: str) -> F.Column:
        return F.col(c).isNotNull() & ~F.coalesce(lenient_double(c) >= 0, F.lit(False))

    reason = (F.when(F.col("_versions") > 1, "CONFLICTING_KEY")
              .when(bad_count("TOT_INJRY_CNT") | bad_count("DEATH_CNT"), "COUNT_INVALID"))
    return _judged(survivors, reason, "_versions")


def store_checked(rows: DataFrame, path: str, key: list[str]) -> DataFrame:
    """Publish judged rows (all columns and ``reason``) at ``path`` and return every row's status.

    They are written once, into two tables: ``status=valid`` holds the clean rows, in which ``reason`` is
    NULL, and ``status=quarantined`` the others.  The statuses are read back from there.
    """
    judged = rows.withColumn("status", _status())
    publish(judged, path, partition_by=("status",))
    return rows.sparkSession.read.schema(judged.schema).parquet(path).select(*key, "status", "reason")


def charges_orphan_check(charges: DataFrame, units: DataFrame) -> DataFrame:
    """Charge rows whose unit key has no unit row; repeats kept."""
    return charges.join(units.select(*UNIT_KEY).distinct(), list(UNIT_KEY), "left_anti")


CHARGES_ORPHAN_CHECK_SQL = """
SELECT c.* FROM unit_charges c
WHERE NOT EXISTS (SELECT 1 FROM crash_units u WHERE u.CRASH_ID = c.CRASH_ID AND u.UNIT_NBR = c.UNIT_NBR)
"""

PERSONS_VALIDATION_QUARANTINE_SQL = """
WITH g AS (SELECT *, count(*) AS n FROM crash_persons GROUP BY ALL),
k AS (SELECT DISTINCT CRASH_ID, UNIT_NBR FROM crash_units),
j AS (SELECT g.*, k.CRASH_ID IS NOT NULL AS has_unit FROM g LEFT JOIN k
        ON g.CRASH_ID = k.CRASH_ID AND g.UNIT_NBR = k.UNIT_NBR),
s AS (SELECT CRASH_ID, UNIT_NBR, PRSN_NBR,
        CASE WHEN NOT has_unit THEN 'UNIT_MISSING'
             WHEN DEATH_CNT IS NOT NULL AND NOT coalesce(
               CASE WHEN regexp_matches(DEATH_CNT, '^\\s*[+-]?[0-9]+(\\.[0-9]*)?\\s*$')
                    THEN TRY_CAST(regexp_extract(DEATH_CNT, '^\\s*([+-]?[0-9]+)', 1) AS BIGINT) END IN (0, 1),
               false) THEN 'DEATH_CNT_INVALID' END AS reason, n FROM j),
r AS (SELECT CRASH_ID, UNIT_NBR, PRSN_NBR, reason FROM s
      UNION ALL SELECT CRASH_ID, UNIT_NBR, PRSN_NBR, 'REPEATED_ROW'
      FROM (SELECT *, unnest(range(1, n)) AS copy FROM s))
SELECT CRASH_ID, UNIT_NBR, PRSN_NBR, CASE WHEN reason IS NULL THEN 'valid' ELSE 'quarantined' END AS status, reason
FROM r
"""

UNITS_VALIDATION_QUARANTINE_SQL = """
WITH g AS (SELECT *, count(*) AS n FROM crash_units GROUP BY ALL),
v AS (SELECT *, count(*) OVER (PARTITION BY CRASH_ID, UNIT_NBR) AS versions FROM g),
s AS (SELECT CRASH_ID, UNIT_NBR, n,
        CASE WHEN versions > 1 THEN 'CONFLICTING_KEY'
             WHEN (TOT_INJRY_CNT IS NOT NULL AND NOT coalesce(
                     CASE WHEN regexp_matches(TOT_INJRY_CNT, '^\\s*[+-]?[0-9]+(\\.[0-9]*)?\\s*$')
                          THEN TRY_CAST(trim(TOT_INJRY_CNT) AS DOUBLE) END >= 0, false))
               OR (DEATH_CNT IS NOT NULL AND NOT coalesce(
                     CASE WHEN regexp_matches(DEATH_CNT, '^\\s*[+-]?[0-9]+(\\.[0-9]*)?\\s*$')
                          THEN TRY_CAST(trim(DEATH_CNT) AS DOUBLE) END >= 0, false))
             THEN 'COUNT_INVALID' END AS reason FROM v),
r AS (SELECT CRASH_ID, UNIT_NBR, reason FROM s
      UNION ALL SELECT CRASH_ID, UNIT_NBR, 'REPEATED_ROW'
      FROM (SELECT *, unnest(range(1, n)) AS copy FROM s))
SELECT CRASH_ID, UNIT_NBR, CASE WHEN reason IS NULL THEN 'valid' ELSE 'quarantined' END AS status, reason
FROM r
"""


# --- duplicates ------------------------------------------------------------------------

def unit_key_duplicates(units: DataFrame) -> DataFrame:
    """Unit keys on more than one row, with their number of distinct versions."""
    return (group_copies(units).groupBy(*UNIT_KEY)
            .agg(F.sum(COPIES).cast("bigint").alias("row_count"),
                 F.count(F.lit(1)).alias("distinct_versions"))
            .where(F.col("row_count") > 1))


UNIT_KEY_DUPLICATES_SQL = """
WITH g AS (SELECT *, count(*) AS n FROM crash_units GROUP BY ALL)
SELECT CRASH_ID, UNIT_NBR, CAST(sum(n) AS BIGINT) AS row_count, count(*) AS distinct_versions
FROM g GROUP BY CRASH_ID, UNIT_NBR HAVING sum(n) > 1
"""


def duplicate_counts(df: DataFrame, table_name: str) -> DataFrame:
    """One row: the table's rows, distinct rows and exact repeats."""
    return (group_copies(df)
            .agg(F.sum(COPIES).cast("bigint").alias("row_count"),
                 F.count(F.lit(1)).alias("distinct_rows"))
            .select(F.lit(table_name).alias("table_name"),
                    F.coalesce("row_count", F.lit(0).cast("bigint")).alias("row_count"),
                    "distinct_rows",
                    (F.coalesce("row_count", F.lit(0).cast("bigint")) - F.col("distinct_rows"))
                    .alias("repeated_rows")))


def exact_duplicate_counts(extract: Extract) -> DataFrame:
    """``duplicate_counts`` of the six extract tables and the report feed."""
    result = None
    for name in (*EXTRACT_TABLES, REPORTS_TABLE):
        one = duplicate_counts(extract.table(name), name)
        result = one if result is None else result.unionByName(one)
    return result


EXACT_DUPLICATE_ROWS_SQL = " UNION ALL ".join(
    f"(SELECT '{t}' AS table_name, count(*) AS row_count, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows, "
    f"count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS repeated_rows FROM {t})"
    for t in (*EXTRACT_TABLES, REPORTS_TABLE))


def exact_duplicate_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each table without exact repeats and report the counts.

    Each deduplicated table is the grouped-copies table without its count;
    the row and distinct counts are observed during that single write.
    """
    extract = Extract(spark, data_dir)
    root = output_root(spark)
    rows = []
    for name in (*EXTRACT_TABLES, REPORTS_TABLE):
        grouped = group_copies(extract.table(name))
        seen = Observation(f"dups_{name}_{uuid.uuid4().hex}")
        observed = grouped.observe(seen, F.sum(COPIES).alias("rows"))
        distinct_rows = publish(observed.drop(COPIES), f"{root}/deduplicated/{name}")
        total = int(seen.get["rows"] or 0)
        rows.append((name, total, distinct_rows, total - distinct_rows))
    return spark.createDataFrame(
        rows, "table_name string, row_count bigint, distinct_rows bigint, repeated_rows bigint")


# --- column and value audits -------------------------------------------------------------

def extract_column_fill_counts(extract: Extract) -> DataFrame:
    """Non-NULL count of every column of every extract table."""
    result = None
    for name in EXTRACT_TABLES:
        one = column_fill_counts(extract.table(name), name)
        result = one if result is None else result.unionByName(one)
    return result


def text_counts(df: DataFrame, table_name: str, file_name: str) -> DataFrame:
    """Rows, filled values and characters of every column of a text table, in one pass over it."""
    def of_column(c: str) -> F.Column:
        return F.struct(F.lit(c).alias("column_name"), F.count_if(F.col(f"`{c}`") != "").alias("filled_count"),
                        F.coalesce(F.sum(F.char_length(f"`{c}`")), F.lit(0)).cast("long").alias("char_count"))

    counts = df.agg(F.count("*").alias("row_count"), F.array(*(of_column(c) for c in df.columns)).alias("c"))
    return counts.select(F.lit(table_name).alias("table_name"), F.lit(file_name).alias("file_name"), "row_count", F.inline("c")).select(
        "table_name", "column_name", "file_name", "row_count", "filled_count", "char_count")


def configured_text_counts(spark: SparkSession, settings: str) -> DataFrame:
    """``text_counts`` of the six tables that a configuration file describes, to compare with the sender's figures."""
    extract, result = configured_extract(spark, settings), None
    for name in EXTRACT_TABLES:
        one = text_counts(extract.table(name), name, extract.files[name])
        result = one if result is None else result.unionByName(one)
    return result


COLUMN_FILL_COUNTS_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, column_name, non_null_count,
          (SELECT count(*) FROM {t}) AS row_count
        FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM {t}) ON COLUMNS(*)
              INTO NAME column_name VALUE non_null_count)"""
    for t in EXTRACT_TABLES)


# Numeric text columns audited per table; the BAC result may carry a fraction.
AUDITED_NUMERIC_COLUMNS = {
    "crash_persons": ("PRSN_AGE", "TOT_INJRY_CNT", "DEATH_CNT", "PRSN_BAC_TEST_RSLT"),
    "crash_units": ("VEH_MOD_YEAR", "TOT_INJRY_CNT", "DEATH_CNT"),
}
DECIMAL_COLUMNS = ("PRSN_BAC_TEST_RSLT",)


def lenient_number_audit(table: DataFrame, table_name: str, columns) -> DataFrame:
    """Distinct non-clean raw values of numeric text columns, classified.

    'lenient' values read as numbers only after trimming or with a sign or
    fraction; 'invalid' values do not read at all.  The table is unpivoted
    in one pass and counted per value with map-side combining.
    """
    cells = table.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")) for c in columns
    ])).alias("_c")).select("_c.*").where(F.col("raw_value").isNotNull())
    raw = F.col("raw_value")
    clean = F.when(F.col("column_name").isin(*DECIMAL_COLUMNS),
                   raw.rlike(r"^[0-9]+(\.[0-9]+)?\z")).otherwise(raw.rlike(DIGITS_ONLY))
    value_class = (F.when(clean, "clean").when(is_decimal_numeral(raw), "lenient")
                   .otherwise("invalid"))
    return (cells.withColumn("value_class", value_class).where(F.col("value_class") != "clean")
            .groupBy("column_name", "raw_value", "value_class")
            .agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(table_name).alias("table_name"), "column_name", "raw_value",
                    "value_class", "row_count"))


def extract_lenient_number_audit(extract: Extract) -> DataFrame:
    """``lenient_number_audit`` over the audited person and unit columns."""
    parts = [lenient_number_audit(extract.table(t), t, cols)
             for t, cols in AUDITED_NUMERIC_COLUMNS.items()]
    return parts[0].unionByName(parts[1])


def _sql_audit(table: str, column: str) -> str:
    clean = ("regexp_matches(v, '^[0-9]+(\\.[0-9]+)?$')" if column in DECIMAL_COLUMNS
             else "regexp_matches(v, '^[0-9]+$')")
    return f"""SELECT '{table}' AS table_name, '{column}' AS column_name, v AS raw_value,
      CASE WHEN regexp_matches(v, '^\\s*[+-]?[0-9]+(\\.[0-9]*)?\\s*$') THEN 'lenient' ELSE 'invalid' END AS value_class,
      count(*) AS row_count
    FROM (SELECT {column} AS v FROM {table}) WHERE v IS NOT NULL AND NOT {clean} GROUP BY v"""


LENIENT_NUMBER_AUDIT_SQL = " UNION ALL ".join(
    _sql_audit(t, c) for t, cols in AUDITED_NUMERIC_COLUMNS.items() for c in cols)


def damage_level_parse(units: DataFrame) -> DataFrame:
    """Each unit row's two damage-scale labels parsed to integer levels."""
    return units.select(*UNIT_KEY, damage_level("VEH_DMAG_SCL_1_ID").alias("level_1"),
                        damage_level("VEH_DMAG_SCL_2_ID").alias("level_2"))


DAMAGE_LEVEL_PARSE_SQL = f"""
SELECT CRASH_ID, UNIT_NBR, {sql_level('VEH_DMAG_SCL_1_ID')} AS level_1,
       {sql_level('VEH_DMAG_SCL_2_ID')} AS level_2 FROM crash_units
"""


def person_unit_join(persons: DataFrame, units: DataFrame) -> DataFrame:
    """Every person row with every unit row of its unit, as one wide row.

    The unit's own counts are renamed VEH_TOT_INJRY_CNT and VEH_DEATH_CNT.
    """
    unit_side = units.select(
        *UNIT_KEY,
        *[F.col(c).alias(f"VEH_{c}") if c in ("TOT_INJRY_CNT", "DEATH_CNT") else F.col(c)
          for c in units.columns if c not in UNIT_KEY])
    return persons.join(unit_side, list(UNIT_KEY))


PERSON_UNIT_JOIN_SQL = """
SELECT p.*, u.* EXCLUDE (CRASH_ID, UNIT_NBR, TOT_INJRY_CNT, DEATH_CNT),
       u.TOT_INJRY_CNT AS VEH_TOT_INJRY_CNT, u.DEATH_CNT AS VEH_DEATH_CNT
FROM crash_persons p JOIN crash_units u USING (CRASH_ID, UNIT_NBR)
"""


# --- jobs over a data folder -----------------------------------------------------------

def persons_validation_quarantine_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate person rows once; store clean and quarantined rows separately
    and return every row's status."""
    e = Extract(spark, data_dir)
    rows = judged_persons(e.crash_persons, e.crash_units)
    return store_checked(rows, f"{output_root(spark)}/crash_persons_checked", ["CRASH_ID", "UNIT_NBR", "PRSN_NBR"])


def units_validation_quarantine_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate unit rows once; store clean and quarantined rows separately
    and return every row's status."""
    rows = judged_units(Extract(spark, data_dir).crash_units)
    return store_checked(rows, f"{output_root(spark)}/crash_units_checked", list(UNIT_KEY))


def charges_orphan_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Charges that refer to no unit."""
    e = Extract(spark, data_dir)
    return charges_orphan_check(e.unit_charges, e.crash_units)


def unit_key_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit keys on several rows."""
    return unit_key_duplicates(Extract(spark, data_dir).crash_units)


def column_fill_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-NULL counts of every extract column."""
    return extract_column_fill_counts(Extract(spark, data_dir))


def lenient_number_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit of numbers held as text."""
    return extract_lenient_number_audit(Extract(spark, data_dir))


def damage_level_parse_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed damage levels of every unit row."""
    return damage_level_parse(Extract(spark, data_dir).crash_units)


def person_unit_join_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persons paired with their unit rows."""
    e = Extract(spark, data_dir)
    return person_unit_join(e.crash_persons, e.crash_units)
