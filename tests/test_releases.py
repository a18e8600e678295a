"""Release changes, the open extract of persons, and drivers over several crashes."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta

import pytest

from kerbside.plans import drivers, releases
from kerbside.sources.extract import Extract
from tests.conftest import assert_same_rows

REPORTS = ("REPORT_SEQ long, CRASH_ID string, REPORT_VERSION int, RPT_STATUS string, RECEIVED_TS timestamp, CRASH_TS timestamp, "
           "RPT_CNTY_ID string, RPT_CITY_ID string, CRASH_SEV_ID string, TOT_DEATH_CNT int, TOT_INJRY_CNT int, "
           "LATITUDE double, LONGITUDE double, NARRATIVE string")
START = datetime(2020, 1, 1)


def delivery(seq, crash, version, received, deaths=0, status="SUBMITTED", at=START, **more):
    return (seq, crash, version, status, datetime.fromisoformat(received), at, more.get("county"), None, None, deaths, None,
            more.get("lat"), None, more.get("text"))


CASES = [
    ("release changes", lambda e: releases.report_release_changes(e.reports), releases.REPORT_RELEASE_CHANGES_SQL),
    ("public persons", lambda e: releases.public_persons(e.crash_persons), releases.PUBLIC_PERSONS_SQL),
    ("repeat drivers", lambda e: drivers.repeat_driver_crashes(e.driver_keys), drivers.REPEAT_DRIVER_CRASHES_SQL),
    ("recrash cohorts", lambda e: drivers.driver_recrash_cohorts(e.driver_keys, e.reports), drivers.DRIVER_RECRASH_COHORTS_SQL),
]


@pytest.mark.parametrize("build,sql", [c[1:] for c in CASES], ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_over_the_tables(spark, which, build, sql, request):
    folder = request.getfixturevalue(which)
    assert assert_same_rows(build(Extract(spark, folder)), sql, folder) > 0


def test_release_changes_by_hand(spark):
    rows = [
        delivery(1, "same", 1, "2020-05-01", 1, text=None), delivery(1, "same", 1, "2020-05-01", 1, text=None),
        delivery(2, "same", 2, "2021-02-01", 1), delivery(3, "new", 1, "2021-01-01", 2),
        delivery(4, "late", 1, "2021-07-01"), delivery(5, "gone", 1, "2020-12-31T23:59:59", 4), delivery(6, "gone", 2, "2021-03-01", status="VOID"),
        delivery(7, "edited", 1, "2020-02-01", None, lat=1.5), delivery(8, "edited", 2, "2021-06-30", 3, county="Ñ", text="x"),
        delivery(9, "back", 1, "2020-02-01", status="VOID"), delivery(10, "back", 2, "2021-02-01", 1),
        delivery(11, "never", 1, "2020-02-01", status="VOID")]
    found = {r.CRASH_ID: tuple(r)[1:] for r in releases.report_release_changes(spark.createDataFrame(rows, REPORTS)).collect()}
    assert found == {
        "new": ("ADDED", [], None, 2), "back": ("ADDED", [], None, 1), "gone": ("WITHDRAWN", [], 4, None),
        "edited": ("CHANGED", ["LATITUDE", "NARRATIVE", "RPT_CNTY_ID", "TOT_DEATH_CNT"], None, 3)}


def test_public_persons_by_hand(spark):
    columns = "CRASH_ID string, UNIT_NBR string, PRSN_NBR string, PRSN_AGE string, DRVR_ZIP string, PRSN_GNDR_ID string, PRSN_ETHNICITY_ID string, PRSN_INJRY_SEV_ID string"
    rows = [("1", "1", str(k), str(30 + k), "75001-22", "MALE", None, "KILLED" if k else None) for k in range(5)]
    rows += [rows[0], ("2", "1", "1", "9", "7500", "MALE", "X", "KILLED")]
    rows += [("3", "1", str(k), age, "750", "FEMALE", "X", "KILLED") for k, age in enumerate(["0", "111", " 20", "NA", None])]
    found = Counter(map(tuple, releases.public_persons(spark.createDataFrame(rows, columns)).collect()))
    assert found == {("30-39", "750", "MALE", None, "KILLED", False): 4, ("30-39", "750", "MALE", None, None, False): 1,
                     (None, None, None, None, "KILLED", True): 1, (None, None, "FEMALE", "X", "KILLED", False): 5}


def test_alike_rows_are_published_next_to_each_other(spark, sf001):
    """An order by keys would scatter rows that look the same."""
    rows = [tuple(r) for r in releases.public_persons(Extract(spark, sf001).crash_persons).collect()]
    assert 1 + sum(a != b for a, b in zip(rows, rows[1:])) == len(set(rows))


def test_cohorts_by_hand(spark):
    year = timedelta(hours=8760)
    at = {"a": START, "b": START + year, "c": START + year + timedelta(microseconds=1), "d": START, "e": START + 2 * year, "f": START + year * 1.5}
    reports = [delivery(k, crash, 1, "2023-01-01", at=ts) for k, (crash, ts) in enumerate(at.items())] + [
        delivery(99, "void", 1, "2023-01-01", at=START + timedelta(days=1), status="VOID")]
    keys = [(1, "a"), (1, "b"), (2, "a"), (2, "c"), (3, "a"), (3, "d"), (4, "a"), (4, "a"), (4, "void"), (5, "f"), (5, "e"), (6, "b"), (6, "e"), (None, "a"), (None, "b"), (7, "gone")]
    frame = spark.createDataFrame(keys, "DRVR_KEY long, CRASH_ID string")
    found = drivers.driver_recrash_cohorts(frame, spark.createDataFrame(reports, REPORTS)).collect()
    # Driver 6 has a full year up to the latest crash, driver 5 hasn't.
    assert {tuple(r) for r in found} == {("2020-Q1", 4, 2, 0.5), ("2020-Q4", 1, 1, 1.0)}
    assert [tuple(r) for r in drivers.repeat_driver_crashes(frame).where("DRVR_KEY < 5").orderBy("DRVR_KEY").collect()] == [
        (1, 2, ["a", "b"]), (2, 2, ["a", "c"]), (3, 2, ["a", "d"]), (4, 2, ["a", "void"])]
