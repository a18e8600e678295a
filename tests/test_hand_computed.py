"""Analyses of small tables whose results were worked out by hand.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from kerbside.plans import profiles, quality
from tests.conftest import normalized

UTC = dt.timezone.utc


def _table(spark, columns: str, *rows):
    return spark.createDataFrame(list(rows), ", ".join(f"{c} string" for c in columns.split()))


def test_severity_rollup(spark):
    persons = _table(
        spark, "CRASH_ID UNIT_NBR PRSN_NBR DRVR_LIC_STATE_ID DEATH_CNT",
        ("1", "1", "1", "TEXAS", " 1.0 "), ("1", "1", "1", "TEXAS", "0"),  # one person in two rows, dead in one
        ("1", "1", "2", "TEXAS", "2"),  # no numeral of value 1
        ("1", "2", "1", None, "1"),
        ("2", "1", "1", "TEXAS", None),
        ("3", "1", "1", "TEXAS", "1"))  # has no unit
    units = _table(spark, "CRASH_ID UNIT_NBR VEH_BODY_STYL_ID",
                   ("1", "1", "VAN"), ("1", "1", "VAN"), ("1", "2", None), ("2", "1", "TRUCK"), ("2", "1", "VAN"))
    got = profiles.severity_rollup(persons, units).select(
        "DRVR_LIC_STATE_ID", "VEH_BODY_STYL_ID", "grouping_level", "persons", "deaths")
    assert normalized(got.collect()) == normalized([
        ("TEXAS", "VAN", 0, 3, 1), ("TEXAS", "TRUCK", 0, 1, 0), (None, None, 0, 1, 1),
        ("TEXAS", None, 1, 3, 1), (None, None, 1, 1, 1), (None, None, 2, 4, 2)])


PERSONS = [("1", "1", "1", "0"), ("1", "1", "1", "0"), ("1", "1", "1", "0"), ("1", "1", "2", None),
           ("1", "1", "3", "2"), ("1", "1", "4", " 1.9 "), ("1", "2", "1", "bad"), (None, "1", "1", "0")]
PERSON_STATUSES = [
    ("1", "1", "1", "valid", None), ("1", "1", "1", "quarantined", "REPEATED_ROW"), ("1", "1", "1", "quarantined", "REPEATED_ROW"),
    ("1", "1", "2", "valid", None), ("1", "1", "3", "quarantined", "DEATH_CNT_INVALID"), ("1", "1", "4", "valid", None),
    ("1", "2", "1", "quarantined", "UNIT_MISSING"), (None, "1", "1", "quarantined", "UNIT_MISSING")]


def test_person_validation_is_stored_as_two_tables(spark):
    persons = _table(spark, "CRASH_ID UNIT_NBR PRSN_NBR DEATH_CNT", *PERSONS)
    units = _table(spark, "CRASH_ID UNIT_NBR", ("1", "1"), ("1", "1"), (None, "1"))
    assert normalized(quality.validate_persons(persons, units).collect()) == normalized(PERSON_STATUSES)
    path = f"{tempfile.mkdtemp(prefix='kerbside-checked-')}/persons"
    key = ["CRASH_ID", "UNIT_NBR", "PRSN_NBR"]
    stored = quality.store_checked(quality.judged_persons(persons, units), path, key)
    assert stored.columns == [*key, "status", "reason"]
    assert normalized(stored.collect()) == normalized(PERSON_STATUSES)
    clean = spark.read.parquet(f"{path}/status=valid")
    assert normalized(clean.select(*persons.columns).collect()) == normalized([PERSONS[0], PERSONS[3], PERSONS[5]])
    assert spark.read.parquet(f"{path}/status=quarantined").where("reason is null").isEmpty()


@pytest.mark.parametrize("rows, expected", [
    ([], []),
    ([("1", "1", "0", "0"), ("1", "1", "0", "0"), ("2", "1", "1", "0"), ("2", "1", "2", "0"), ("3", "1", "-1", "0"),
      ("4", "1", None, "1.5"), ("5", "1", "0", "")],
     [("1", "1", "valid", None), ("1", "1", "quarantined", "REPEATED_ROW"), ("2", "1", "quarantined", "CONFLICTING_KEY"),
      ("2", "1", "quarantined", "CONFLICTING_KEY"), ("3", "1", "quarantined", "COUNT_INVALID"), ("4", "1", "valid", None),
      ("5", "1", "quarantined", "COUNT_INVALID")])])
def test_unit_validation(spark, rows, expected):
    units = _table(spark, "CRASH_ID UNIT_NBR TOT_INJRY_CNT DEATH_CNT", *rows)
    path = f"{tempfile.mkdtemp(prefix='kerbside-checked-')}/units"
    stored = quality.store_checked(quality.judged_units(units), path, ["CRASH_ID", "UNIT_NBR"])
    assert normalized(stored.collect()) == normalized(expected) == normalized(quality.validate_units(units).collect())
