"""Stored tables that take in deliveries folder by folder."""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from kerbside.plans import batch, core
from kerbside.sources.extract import Extract
from kerbside.sources.merged import MergedTable
from tests.conftest import normalized


def _files(path: str) -> dict[str, int]:
    return {str(p.relative_to(path)): p.stat().st_mtime_ns for p in Path(path).rglob("part-*")}


def _newest(rows):
    return rows.groupBy("k").agg(F.max("v").alias("v"))


def test_a_small_delivery_leaves_other_folders_as_they_were(spark, sf001):
    reports = Extract(spark, sf001).reports
    target = tempfile.mkdtemp(prefix="kerbside-merged-")
    before_rows = normalized(batch.upsert_current_reports(spark, reports, target).collect())
    batch.update_report_history(spark, reports, f"{target}/report_history")
    tables = ("latest_reports", "current_reports", "report_history")
    before = {t: _files(f"{target}/{t}") for t in tables}
    crash = reports.where("RPT_STATUS != 'VOID'").orderBy("CRASH_ID").first()["CRASH_ID"]
    withdrawal = (reports.where(F.col("CRASH_ID") == crash).limit(1)
                  .withColumns({"REPORT_VERSION": F.lit(99), "RPT_STATUS": F.lit("VOID")}))
    after_rows = normalized(batch.upsert_current_reports(spark, withdrawal, target).collect())
    history = batch.update_report_history(spark, withdrawal, f"{target}/report_history")
    at = reports.columns.index("CRASH_ID")
    assert after_rows == [r for r in before_rows if r[at] != crash]
    assert [r["REPORT_VERSION"] for r in history.where((F.col("CRASH_ID") == crash) & F.col("valid_to").isNull()).collect()] == [99]
    for table in tables:
        after = _files(f"{target}/{table}")
        gone = {os.path.dirname(f) for f in before[table] if f not in after}
        assert len(gone) == 1
        assert {f: t for f, t in after.items() if os.path.dirname(f) not in gone} == \
            {f: t for f, t in before[table].items() if os.path.dirname(f) not in gone}


def test_merging_again_mends_a_merge_that_stopped(spark):
    table = MergedTable(spark, f"{tempfile.mkdtemp(prefix='kerbside-merged-')}/t", spark.createDataFrame([], "k string, v int").schema, "k", 4)
    first = spark.createDataFrame([("a", 1), ("b", 1), (None, 1)], "k string, v int")
    second = spark.createDataFrame([("a", 2), (None, 3)], "k string, v int")
    table.merge(first, _newest)
    # The new files were added, but the old ones not yet moved.
    stopped = second.withColumn("key_hash", F.pmod(F.xxhash64("k"), F.lit(4)).cast("int"))
    stopped.write.mode("append").partitionBy("key_hash").parquet(table.path)
    assert table.read().count() == 5
    for _ in range(2):
        table.merge(second, _newest)
        assert normalized(table.read().collect()) == normalized([("a", 2), ("b", 1), (None, 3)])
    again = MergedTable(spark, table.path, first.schema, "k", 8)
    assert again.folders == 4 and again.merge(first.limit(0), _newest) == []
    assert again.read().count() == 3


def test_a_folder_with_other_content_is_left_alone(spark):
    folder = tempfile.mkdtemp(prefix="kerbside-merged-")
    with pytest.raises(FileExistsError):
        MergedTable(spark, folder, spark.range(1).schema, "id")


def test_speeding_counts_multiply_repeated_rows(spark):
    # Unit (1, 1): 2 speeding charges x 2 licensed persons x (2 HONDA rows + 1 FORD row); unit (2, 1) has no charge.
    charges = spark.createDataFrame(
        [("1", "1", "SPEEDING"), ("1", "1", "SPEED 80"), ("1", "1", "NO BELT"), (None, "1", "SPEEDING")],
        "CRASH_ID string, UNIT_NBR string, CHARGE string")
    persons = spark.createDataFrame(
        [("1", "1", "DRIVER LICENSE", "CLASS C", "TEXAS")] * 2 + [("1", "1", "ID CARD", "CLASS C", "TEXAS"),
         ("2", "1", "DRIVER LICENSE", "CLASS C", "TEXAS")],
        "CRASH_ID string, UNIT_NBR string, DRVR_LIC_TYPE_ID string, DRVR_LIC_CLS_ID string, DRVR_LIC_STATE_ID string")
    units = spark.createDataFrame(
        [("1", "1", "RED", "HONDA")] * 2 + [("1", "1", "RED", "FORD"), ("1", "1", "RED", None), ("2", "1", "RED", "FORD")],
        "CRASH_ID string, UNIT_NBR string, VEH_COLOR_ID string, VEH_MAKE_ID string")
    counts = {r[0]: r[1] for r in core.speeding_make_counts(charges, persons, units).collect()}
    assert counts == {"HONDA": 8, "FORD": 4, None: 4}
    assert core.speeding_makes(charges, persons, units).count() == 16


def test_report_over_csv_equals_that_over_parquet(spark, sf001):
    folder = tempfile.mkdtemp(prefix="kerbside-merged-")
    extract = Extract(spark, sf001)
    for path in extract.paths():
        name = os.path.basename(path).removesuffix(".parquet")
        extract.table(name).write.option("header", True).option("escape", '"').csv(f"{folder}/{name}.csv")
    from_csv = batch.run_report(spark, folder, f"{folder}/report", fmt="csv").collect()
    assert from_csv == batch.run_report(spark, sf001, f"{folder}/report-parquet").collect()
