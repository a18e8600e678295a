"""Batch jobs that load, store and publish.

* ``ingest_extract``   -- read the six raw tables by name, check them and
  store each as a table.
* ``run_report``       -- the whole batch run: the ten analyses written as
  ``sol1`` .. ``sol10``, optionally resuming a run that stopped part way.
* ``export_csv``       -- write a result in the project's CSV dialect and
  read it back.
* ``write_units_by_month`` -- unit rows stored in one folder per crash month.
* ``upsert_current_reports`` / ``update_report_history`` -- the stored
  current-report and version-history tables, merged with new deliveries.

Results are published atomically (see ``kerbside.sources.results``); the stored report tables
take in new deliveries folder by folder (see ``kerbside.sources.merged``).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.operators.reports import latest_deliveries
from kerbside.plans import core
from kerbside.plans.timeline import crash_summary, report_history, units_with_crash_month
from kerbside.session import checkpoint_dir, output_root
from kerbside.sources.extract import EXTRACT_TABLES, Extract
from kerbside.sources.merged import MergedTable
from kerbside.sources.results import (
    HadoopFiles,
    publish,
    publish_csv,
    published_row_count,
    published_source,
    read_result_csv,
)

REPORT_SCHEMA = "output_name string, row_count bigint"


# --- raw_extract_ingest ------------------------------------------------------------

def ingest_extract(spark: SparkSession, data_dir: str, target: str, fmt: str = "parquet",
                   files: dict[str, str] | None = None, **csv_options) -> DataFrame:
    """Store each raw extract table unchanged under ``target/<table>``.

    Tables are read by column name with every column as text; a missing
    required column fails the job naming table and column before anything
    is written.  Returns one row per table with its rows and columns; the
    row count is observed during the write.
    """
    extract = Extract(spark, data_dir, fmt, files, **csv_options)
    tables = [(name, extract.table(name)) for name in EXTRACT_TABLES]
    rows = []
    for name, df in tables:
        count = publish(df, f"{target.rstrip('/')}/{name}")
        rows.append((name, count, len(df.columns)))
    return spark.createDataFrame(rows, "table_name string, row_count bigint, column_count int")


def raw_extract_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw extract into the session's output folder."""
    return ingest_extract(spark, data_dir, f"{output_root(spark)}/extract")


# --- crash_batch_report -------------------------------------------------------------

def report_source(extract: Extract) -> str:
    """What a report over ``extract`` is computed from: a digest of its files."""
    return HadoopFiles(extract.spark).fingerprint(extract.paths())


def run_report(spark: SparkSession, data_dir: str, target: str, resume: bool = False,
               fmt: str = "parquet", files: dict[str, str] | None = None, **csv_options) -> DataFrame:
    """Write the ten analyses as ``target/sol1`` .. ``target/sol10``.

    All six tables are checked before anything is written.  Each analysis scans only
    the columns that it needs.  CSV files can't be read by column, so the three tables
    that the analyses read are first stored as Parquet in the shared checkpoint folder.

    Each output is published only when complete, together with a digest of the
    input files.  With ``resume=True`` a restarted run keeps the outputs that
    were made from these very files and produces the others again, so what an
    earlier run left from other data is never taken for a result.  The
    first failing analysis raises, leaving earlier outputs in place.
    """
    extract = Extract(spark, data_dir, fmt, files, **csv_options)
    for name in EXTRACT_TABLES:
        extract.table(name)
    source = report_source(extract)
    if fmt == "csv":
        base = f"{checkpoint_dir(spark)}/extract-{uuid.uuid4().hex}"
        for name in ("crash_persons", "crash_units", "unit_charges"):
            extract.table(name).write.parquet(f"{base}/{name}")
            setattr(extract, name, spark.read.parquet(f"{base}/{name}"))
    rows = []
    for name, df in core.analyses(extract):
        path = f"{target.rstrip('/')}/{name}"
        same = resume and published_source(spark, path) == source
        done = published_row_count(spark, path) if same else None
        rows.append((name, done if done is not None else publish_csv(df, path, source=source)))
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def crash_batch_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The batch run into ``report`` under the session's output folder."""
    return run_report(spark, data_dir, f"{output_root(spark)}/report")


def completed_outputs(spark: SparkSession, target: str) -> list[str]:
    """Names of report outputs already published under ``target``."""
    names = [f"sol{i}" for i in range(1, 11)]
    return [n for n in names if published_row_count(spark, f"{target.rstrip('/')}/{n}") is not None]


# --- result_csv_export ----------------------------------------------------------------

def export_csv(df: DataFrame, path: str) -> DataFrame:
    """Publish ``df`` as CSV at ``path`` and return what reading it back gives:
    the same rows, every column as text, NULL as NULL."""
    publish_csv(df, path, single_file=True)
    return read_result_csv(df.sparkSession, path)


def result_csv_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round trip of the ethnicity-by-body-style result through CSV."""
    e = Extract(spark, data_dir)
    result = core.top_ethnicity_by_body_style(e.crash_persons, e.crash_units)
    return export_csv(result, f"{output_root(spark)}/csv_export/top_ethnicity_by_body_style")


# --- units_by_crash_month_write -----------------------------------------------------------

def write_units_by_month(units: DataFrame, reports: DataFrame, path: str) -> DataFrame:
    """Store unit rows in one folder per crash month and count them per month.

    Only the months present in this input are replaced (dynamic partition
    overwrite), so re-running on a correction batch leaves other months
    untouched.  The counts are read back from what is stored.
    """
    # Rebalancing gives a month few files, and a very full one several tasks.
    rows = units_with_crash_month(units, reports).hint("rebalance", F.col("crash_month"))
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("crash_month").parquet(path))
    schema = units.schema.add("crash_month", "string")
    stored = units.sparkSession.read.schema(schema).parquet(path)
    return stored.groupBy("crash_month").agg(F.count(F.lit(1)).alias("unit_rows")).select(
        F.col("crash_month").cast("string").alias("crash_month"), "unit_rows")


def units_by_crash_month_write_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit rows stored by crash month in the session's output folder."""
    e = Extract(spark, data_dir)
    return write_units_by_month(e.crash_units, e.reports,
                                f"{output_root(spark)}/units_by_crash_month")


# --- stored crash tables ---------------------------------------------------------------

def crash_summary_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the per-crash summary as a stored table and return it."""
    e = Extract(spark, data_dir)
    summary = crash_summary(e.crash_units, e.crash_persons, e.unit_charges, e.reports)
    path = f"{output_root(spark)}/crash_summary"
    publish(summary, path)
    return spark.read.parquet(path)


def upsert_current_reports(spark: SparkSession, deliveries: DataFrame, target: str) -> DataFrame:
    """Merge deliveries into the stored report tables under ``target``.

    ``target/latest_reports`` keeps the winning delivery of every crash, VOID ones
    included, so a late-arriving older version can never bring a withdrawn
    crash back; ``target/current_reports`` is the same without VOID crashes.  The
    winner depends only on the delivery values, so applying deliveries
    again, or in another order, leaves the rows of both tables unchanged.  Only
    the folders that hold a delivered crash are read and written.
    """
    latest = MergedTable(spark, f"{target}/latest_reports", deliveries.schema, "CRASH_ID")
    current = MergedTable(spark, f"{target}/current_reports", deliveries.schema, "CRASH_ID", latest.folders)
    folders = latest.merge(deliveries, latest_deliveries)
    if folders:
        current.replace(latest.rows_in(folders).where(F.col("RPT_STATUS") != "VOID"), folders)
    return current.read()


def crash_reports_current_upsert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into the stored current-report table."""
    return upsert_current_reports(spark, Extract(spark, data_dir).reports,
                                  f"{output_root(spark)}/crash_reports")


def update_report_history(spark: SparkSession, deliveries: DataFrame, path: str) -> DataFrame:
    """Merge deliveries into the stored version history at ``path``.

    Stored versions are turned back into deliveries and combined with the
    new ones, so a newly arrived version closes the validity interval of the
    previous one and re-applied deliveries change nothing.  Only the folders that
    hold a delivered crash are read and written.
    """
    columns = ["CRASH_ID", "REPORT_VERSION", "REPORT_SEQ", "RPT_STATUS", "CRASH_SEV_ID",
               "TOT_DEATH_CNT", "RECEIVED_TS"]
    new = deliveries.select(*columns)
    history = MergedTable(spark, path, report_history(new).schema, "CRASH_ID")
    folders = history.folders_of(new)
    if folders:
        known = history.rows_in(folders).withColumnRenamed("valid_from", "RECEIVED_TS").select(*columns)
        history.replace(report_history(known.unionByName(new)), folders)
    return history.read()


def crash_reports_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the stored report version history."""
    return update_report_history(spark, Extract(spark, data_dir).reports,
                                 f"{output_root(spark)}/crash_reports/report_history")
