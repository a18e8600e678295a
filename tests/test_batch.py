"""Batch jobs: ingest, the ten-output report with restart, CSV round trip,
stored report tables and the month-partitioned unit store."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from kerbside.plans import batch, core, documented, timeline
from kerbside.sources.extract import Extract, MissingColumnError
from kerbside.sources.results import publish_csv, published_row_count, read_result_csv
from tests.conftest import assert_same_rows, duck, normalized


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="kerbside-batch-")


def test_ingest_counts_rows_and_columns(spark, sf001):
    target = _scratch()
    got = {r["table_name"]: (r["row_count"], r["column_count"])
           for r in batch.ingest_extract(spark, sf001, target).collect()}
    con = duck(sf001)
    for table, (rows, columns) in got.items():
        assert rows == con.execute(f"SELECT count(*) FROM {table}").fetchall()[0][0]
        assert columns == len(con.execute(f"SELECT * FROM {table} LIMIT 0").description)
        stored = spark.read.parquet(f"{target}/{table}")
        assert stored.count() == rows


def test_missing_required_column_names_table_and_column(spark):
    folder = _scratch()
    with open(os.path.join(folder, "crash_damages.csv"), "w") as fh:
        fh.write("DAMAGED_PROPERTY\nFENCE\n")
    with pytest.raises(MissingColumnError) as err:
        Extract(spark, folder, "csv").crash_damages
    assert err.value.table == "crash_damages" and err.value.column == "CRASH_ID"


def test_report_writes_ten_outputs_and_resumes(spark, sf001):
    target = _scratch()
    full = {r["output_name"]: r["row_count"]
            for r in batch.run_report(spark, sf001, target).collect()}
    assert list(full) == [f"sol{i}" for i in range(1, 11)]
    expected_sql = {
        "sol1": core.MULTI_MALE_FATALITY_CRASHES_SQL, "sol2": core.MOTORCYCLE_UNITS_SQL,
        "sol3": core.FATAL_NO_AIRBAG_MAKES_SQL, "sol4": core.LICENSED_HIT_AND_RUN_SQL,
        "sol5": core.NO_FEMALE_CRASHES_BY_STATE_SQL, "sol6": core.CASUALTY_MAKES_RANK_3_TO_5_SQL,
        "sol7": core.TOP_ETHNICITY_BY_BODY_STYLE_SQL, "sol8": core.ALCOHOL_POSITIVE_ZIPS_SQL,
        "sol9": core.UNDAMAGED_OR_INSURED_SEVERE_SQL, "sol10": core.SPEEDING_MAKES_SQL,
    }
    con = duck(sf001)
    for name, sql in expected_sql.items():
        assert full[name] == len(con.execute(sql).fetchall())
        assert read_result_csv(spark, f"{target}/{name}").count() == full[name]

    # A stopped run: four outputs published, one partial write left in staging.
    stopped = _scratch()
    extract = Extract(spark, sf001)
    for name, df in core.analyses(extract)[:4]:
        publish_csv(df, f"{stopped}/{name}", source=batch.report_source(extract))
    os.makedirs(f"{stopped}/_staging/sol5-partial")
    with open(f"{stopped}/_staging/sol5-partial/part-00000.csv", "w") as fh:
        fh.write("DRVR_LIC_STATE_ID,NO_OF_CRASH_WITHOUT_FEMALE\nTexas,1\n")
    assert batch.completed_outputs(spark, stopped) == ["sol1", "sol2", "sol3", "sol4"]
    resumed = {r["output_name"]: r["row_count"]
               for r in batch.run_report(spark, sf001, stopped, resume=True).collect()}
    assert resumed == full
    for name in full:
        assert normalized(read_result_csv(spark, f"{stopped}/{name}").collect()) == \
            normalized(read_result_csv(spark, f"{target}/{name}").collect())


def test_csv_round_trip_keeps_commas_quotes_spaces_and_nulls(spark):
    # Made-up values chosen to exercise quoting, padding and NULL handling.
    rows = [(" p ", 'q"r', None, "5.0", "a, b", "line\nbreak")]
    df = spark.createDataFrame(rows, "a string, b string, c string, d string, e string, f string")
    back = batch.export_csv(df, f"{_scratch()}/out")
    assert back.collect() == df.collect()
    empty = batch.export_csv(df.limit(0), f"{_scratch()}/empty")
    assert empty.columns == df.columns and empty.count() == 0


def test_export_of_ethnicity_result(spark, sf001):
    e = Extract(spark, sf001)
    result = core.top_ethnicity_by_body_style(e.crash_persons, e.crash_units)
    back = batch.export_csv(result, f"{_scratch()}/eth")
    as_text = result.select([F.col(c).cast("string") for c in result.columns])
    assert normalized(back.collect()) == normalized(as_text.collect())


def test_publish_refuses_foreign_folder(spark):
    folder = _scratch()
    os.makedirs(f"{folder}/mine")
    with open(f"{folder}/mine/notes.txt", "w") as fh:
        fh.write("keep")
    with pytest.raises(FileExistsError):
        publish_csv(spark.range(3).toDF("x"), f"{folder}/mine")
    assert published_row_count(spark, f"{folder}/mine") is None


def test_units_by_month_replaces_only_present_months(spark, sf001):
    e = Extract(spark, sf001)
    path = f"{_scratch()}/units"
    counts = batch.write_units_by_month(e.crash_units, e.reports, path)
    assert_same_rows(counts, timeline.UNITS_BY_CRASH_MONTH_SQL, sf001)
    some = counts.where(F.col("crash_month").isNotNull()).orderBy("crash_month").first()
    month = some["crash_month"]
    subset_units = timeline.units_with_crash_month(e.crash_units, e.reports).where(
        F.col("crash_month") == month).drop("crash_month").limit(3)
    again = {r["crash_month"]: r["unit_rows"]
             for r in batch.write_units_by_month(subset_units, e.reports, path).collect()}
    before = {r["crash_month"]: r["unit_rows"] for r in counts.collect()}
    assert again[month] == 3
    assert {k: v for k, v in again.items() if k != month} == \
        {k: v for k, v in before.items() if k != month}


def test_upsert_is_idempotent_and_order_free(spark, sf001):
    reports = Extract(spark, sf001).reports
    target = _scratch()
    first = batch.upsert_current_reports(spark, reports, target)
    assert_same_rows(first, timeline.CRASH_REPORTS_CURRENT_UPSERT_SQL, sf001)
    first_rows = normalized(first.collect())
    again = batch.upsert_current_reports(spark, reports, target)
    assert normalized(again.collect()) == first_rows
    # Deliver in two halves, later versions first: the result must not change.
    halves = _scratch()
    batch.upsert_current_reports(spark, reports.where("REPORT_VERSION > 1"), halves)
    split = batch.upsert_current_reports(spark, reports.where("REPORT_VERSION = 1"), halves)
    assert normalized(split.collect()) == first_rows


def test_history_merges_new_versions(spark, sf001):
    reports = Extract(spark, sf001).reports
    path = f"{_scratch()}/history"
    batch.update_report_history(spark, reports.where("REPORT_VERSION = 1"), path)
    merged = batch.update_report_history(spark, reports, path)
    assert_same_rows(merged, timeline.CRASH_REPORTS_HISTORY_SQL, sf001)


def test_summary_table_is_stored(spark, sf001):
    from kerbside.session import output_root
    got = batch.crash_summary_table_job(spark, sf001)
    assert_same_rows(got, timeline.CRASH_SUMMARY_TABLE_SQL, sf001)
    assert published_row_count(spark, f"{output_root(spark)}/crash_summary") == got.count()


def test_documented_headline_matches_report(spark, sf001):
    e = Extract(spark, sf001)
    row = documented.headline_counts(e.crash_persons, e.crash_units).first()
    assert row["motorcycle_units"] == core.motorcycle_units(e.crash_units).count()


def test_republishing_keeps_the_earlier_result(spark):
    import glob
    folder = _scratch()
    publish_csv(spark.range(3).toDF("x"), f"{folder}/out")
    publish_csv(spark.range(5).toDF("x"), f"{folder}/out")
    assert published_row_count(spark, f"{folder}/out") == 5
    kept = glob.glob(f"{folder}/_replaced/out-*")
    assert len(kept) == 1 and read_result_csv(spark, kept[0]).count() == 3
    assert not glob.glob(f"{folder}/_staging/*")


def test_resume_keeps_nothing_from_other_data(spark, sf001, odd):
    target, fresh = _scratch(), _scratch()
    batch.run_report(spark, sf001, target)
    extract = Extract(spark, odd)
    for name, df in core.analyses(extract)[:3]:
        publish_csv(df, f"{target}/{name}", source=batch.report_source(extract))
    resumed = batch.run_report(spark, odd, target, resume=True).collect()
    assert resumed == batch.run_report(spark, odd, fresh).collect()
    for row in resumed:
        name = row["output_name"]
        assert normalized(read_result_csv(spark, f"{target}/{name}").collect()) == \
            normalized(read_result_csv(spark, f"{fresh}/{name}").collect())
