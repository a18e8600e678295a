"""Typed persons, words of narratives, the county forecast, and loading by configuration."""

from __future__ import annotations

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from kerbside.plans import forecast, narratives, persons
from kerbside.plans.quality import configured_text_counts
from kerbside.sources.configured import ConfigurationError, configured_extract
from kerbside.sources.extract import EXTRACT_TABLES, REQUIRED_COLUMNS, Extract
from tests.conftest import assert_same_rows

REPORTS = ("REPORT_SEQ long, CRASH_ID string, REPORT_VERSION int, RPT_STATUS string, CRASH_TS timestamp, RECEIVED_TS timestamp, "
           "RPT_CNTY_ID string, TOT_DEATH_CNT int, NARRATIVE string")


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_over_the_tables(spark, which, request):
    folder = request.getfixturevalue(which)
    e = Extract(spark, folder)
    assert assert_same_rows(persons.typed_persons(e.crash_persons), persons.TYPED_PERSONS_SQL, folder) > 0
    assert assert_same_rows(narratives.narrative_fatal_words(e.reports), narratives.NARRATIVE_FATAL_WORDS_SQL, folder) > 0


def test_typed_persons_by_hand(spark):
    columns = ["CRASH_ID", "UNIT_NBR", "PRSN_NBR", "PRSN_AGE", "DEATH_CNT", "TOT_INJRY_CNT", "PRSN_BAC_TEST_RSLT", *persons.CODES.values()]
    rows = [("1", "1", "1", " 42.0\t", "1.", "2", ".08", " driver", "na", "Unknown ", "", None, "\ntexas"),
            ("1", "1", "1", " 42.0\t", "1.", "2", ".08", " driver", "na", "Unknown ", "", None, "\ntexas"),
            ("1", "1", "2", "0", "+0", "-0.0", "1e3", None, "X Y", "NA NA", "a", "B", "c"),
            ("1", "01", "2", "30.5", "", ".", "+.5", None, None, None, None, None, None)]
    frame = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns))
    found = persons.typed_persons(frame).orderBy("UNIT_NBR", "PRSN_NBR").collect()
    assert [tuple(r)[3:] for r in found] == [
        (None, None, None, None, None, None, 0.5, None, None, None), ("DRIVER", 42, None, None, True, None, 0.08, None, None, "TEXAS"),
        (None, None, "X Y", "NA NA", False, False, None, "A", "B", "C")]


def made_reports(spark, rows):
    at = datetime(2021, 1, 1)
    return spark.createDataFrame([(k, str(k), 1, "SUBMITTED", ts or at, at, county, deaths, text)
                                  for k, (ts, county, deaths, text) in enumerate(rows)], REPORTS)


def test_words_by_hand(spark):
    rows = [(None, "", 1, "Car hit CAR. café3bar"), (None, "", 0, "car Café"), (None, "", None, ""), (None, "", 2, None)]
    found = {r.word: tuple(r)[1:] for r in narratives.narrative_fatal_words(made_reports(spark, rows)).collect()}
    assert found == {"car": (2, 1, 1.5), "café": (2, 1, 1.5), "hit": (1, 1, 3.0), "bar": (1, 1, 3.0)}
    rows = [(None, "", 0, "car")]
    assert [tuple(r) for r in narratives.narrative_fatal_words(made_reports(spark, rows)).collect()] == [("car", 1, 0, None)]


def test_forecast_finds_level_and_season(spark):
    # Three years in which county A has twice the crashes from October to December, B half of A's, and C one crash only.
    rows = [(datetime(year, month, 5), county, 0, None) for year in (2018, 2019, 2020, 2021) for month in range(1, 13) if (year, month) < (2021, 11)
            for county, n in (("A", 8), (None, 4)) for _ in range(n * (2 if month > 9 else 1))]
    rows.append((datetime(2019, 3, 1), "C", 0, None))
    found = {(r.month, r.RPT_CNTY_ID): (r.crashes, r.forecast) for r in forecast.county_crash_forecast(made_reports(spark, rows)).collect()}
    assert len(found) == 9
    assert found["2021-10", "A"] == (16, pytest.approx(16, rel=0.05)) and found["2021-12", None] == (0, pytest.approx(8, rel=0.05))
    assert 0 <= found["2021-11", "C"][1] < 0.5


def test_later_crashes_change_no_forecast_and_last_year_is_beaten(spark, sf001):
    reports = Extract(spark, sf001).reports
    rows = forecast.county_crash_forecast(reports).collect()
    known = reports.where(F.col("CRASH_TS") < "2021-10-01")
    assert {(r.month, r.RPT_CNTY_ID): r.forecast for r in forecast.county_crash_forecast(known).collect()} == pytest.approx(
        {(r.month, r.RPT_CNTY_ID): r.forecast for r in rows})
    actual = {(r.county, r.month): r.crashes for r in forecast.monthly_crashes(reports).collect()}
    last_year = [actual.get((r.RPT_CNTY_ID, 12 * 2020 + int(r.month[5:]) - 1), 0) for r in rows]
    assert sum((r.forecast - r.crashes) ** 2 for r in rows) <= sum((n - r.crashes) ** 2 for n, r in zip(last_year, rows, strict=True))
    assert forecast.county_crash_forecast(reports.where("false")).collect() == []


def test_configured_extract(spark, tmp_path):
    files = {t: f"{t}_use.csv" for t in EXTRACT_TABLES}
    for table, name in files.items():
        header = list(REQUIRED_COLUMNS[table]) or ["CRASH_ID"]
        text = ",".join(header) + "\n" + ",".join(['" a ""b"",\nç"', *[""] * (len(header) - 1)]) + "\n"
        (tmp_path / name).write_text(text, encoding="utf-8")
    settings = tmp_path / "settings.json"

    def write(**changes):
        settings.write_text(json.dumps({"folder": str(tmp_path), "files": files} | changes))
        return str(settings)

    rows = {(r.table_name, r.column_name): tuple(r)[2:] for r in configured_text_counts(spark, write()).collect()}
    assert rows["unit_charges", "CRASH_ID"] == ("unit_charges_use.csv", 1, 1, 9)
    assert rows["unit_charges", "CHARGE"] == ("unit_charges_use.csv", 1, 0, 0)
    for broken in ({**files, "crash_damages": "other.csv"}, {t: f for t, f in files.items() if t != "crash_damages"}):
        with pytest.raises(ConfigurationError, match="crash_damages"):
            configured_extract(spark, write(files=broken))
    with pytest.raises(ConfigurationError, match="names no folder"):
        configured_extract(spark, write(folder=""))
