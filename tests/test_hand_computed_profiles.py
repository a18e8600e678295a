"""Profiles of people and vehicles, with results worked out by hand.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from kerbside.plans import profiles
from tests.conftest import normalized
from tests.test_hand_computed import UTC, _table

NOON = dt.datetime(2020, 5, 1, 12, tzinfo=UTC)


def _same(df, *rows):
    assert normalized(df.collect()) == normalized(rows)


def test_age_bands(spark):
    persons = _table(spark, "CRASH_ID UNIT_NBR PRSN_NBR PRSN_AGE DEATH_CNT",
                     ("1", "1", "1", "9", "1"), ("1", "1", "1", "10", "0"),  # copies disagree: the smaller band
                     ("1", "1", "2", "110", "0"), ("1", "1", "3", "111", "1"), ("1", "1", "4", "0", None),
                     ("1", "1", "5", " 12", "0"), ("1", "1", "6", None, "0"), ("1", "1", "7", "19", "1"))
    _same(profiles.age_band_fatality_rate(persons),
          ("0-9", 1, 1, 1.0), ("10-19", 1, 1, 1.0), ("110-119", 1, 0, 0.0), ("UNKNOWN", 4, 1, 0.25))


def test_unit_shares(spark):
    units = _table(spark, "CRASH_ID UNIT_NBR VEH_MAKE_ID FIN_RESP_TYPE_ID VEH_BODY_STYL_ID VEH_HNR_FL",
                   ("1", "1", "FORD", "LIABILITY INSURANCE POLICY", "VAN", "N"), ("1", "1", "KIA", None, "VAN", "Y"),
                   ("1", "2", "FORD", "insurance", None, "y"), ("2", "1", None, "INSURANCE BINDER", "VAN", None))
    # The unit in two rows belongs to both makes and is insured in both.
    _same(profiles.insured_share_by_make(units), ("FORD", 2, 1, 0.5), ("KIA", 1, 1, 1.0), (None, 1, 1, 1.0))
    _same(profiles.hit_and_run_rate_by_body_style(units), ("VAN", 2, 1, 0.5), (None, 1, 0, 0.0))


def test_factors_count_once_a_unit(spark):
    units = _table(spark, "CRASH_ID UNIT_NBR CONTRIB_FACTR_1_ID CONTRIB_FACTR_2_ID DEATH_CNT",
                   ("1", "1", "SPEEDING", "SPEEDING", "0"), ("1", "1", None, "FATIGUED", " 2.0 "), ("1", "2", "SPEEDING", None, "x"))
    _same(profiles.contributing_factor_counts(units), ("SPEEDING", 2, 1), ("FATIGUED", 1, 1))


def test_repeat_vehicles(spark):
    vin = "1HGCM82633A004352"
    units = _table(spark, "CRASH_ID UNIT_NBR VIN VEH_MAKE_ID",
                   ("20", "1", f" {vin.lower()} ", "HONDA"), ("3", "1", vin, None), ("3", "2", vin, "ACURA"),
                   ("4", "1", "UNKNOWN", "KIA"), ("5", "1", "UNKNOWN", "KIA"), ("6", "1", vin[::-1], "KIA"), ("6", "2", vin[::-1], "KIA"))
    _same(profiles.repeat_vehicle_crashes(units), (vin, 2, "20", ["ACURA", "HONDA"]))


def test_license_profile(spark):
    persons = _table(spark, "CRASH_ID UNIT_NBR PRSN_TYPE_ID DRVR_LIC_CLS_ID",
                     ("1", "1", "DRIVER", "CLASS C"), ("1", "1", "DRIVER", "CLASS A"), ("1", "1", "PASSENGER", "CLASS M"),
                     ("1", "2", "DRIVER", None), ("2", "1", "DRIVER OF MOTORCYCLE TYPE VEHICLE", "CLASS M"))
    endorsements = _table(spark, "CRASH_ID UNIT_NBR DRVR_LIC_ENDORS_ID", ("1", "1", "NONE"), ("1", "1", "NONE"), ("2", "1", "X"))
    restrictions = _table(spark, "CRASH_ID UNIT_NBR DRVR_LIC_RESTRIC_ID", ("1", "1", None), ("1", "2", "B"), ("1", "2", "A"))
    _same(profiles.driver_license_profile(persons, endorsements, restrictions),
          ("1", "1", ["CLASS A", "CLASS C"], ["NONE"], []), ("1", "2", [], [], ["A", "B"]))


def test_death_reconciliation(spark):
    units = _table(spark, "CRASH_ID UNIT_NBR DEATH_CNT", ("1", "1", "1"), ("1", "1", "2"), ("1", "2", "0"), ("1", "3", "x"), ("1", "4", "1"))
    persons = _table(spark, "CRASH_ID UNIT_NBR PRSN_NBR DEATH_CNT",
                     ("1", "1", "1", "1"), ("1", "1", "1", "1"), ("1", "4", "1", "1.0"), ("1", "2", "1", "2"))
    _same(profiles.unit_death_reconciliation(units, persons), ("1", "1", 2, 1), ("1", "3", None, 0))


def test_top_makes_keep_ties(spark):
    made = [("1", "A"), ("2", "A"), ("3", "A"), ("4", "B"), ("5", "B"), ("6", "C"), ("7", "C"), ("8", "D"), ("9", None)]
    persons = _table(spark, "CRASH_ID UNIT_NBR PRSN_TYPE_ID DRVR_LIC_STATE_ID",
                     *((c, "1", "DRIVER", "TEXAS") for c, _ in made), ("1", "1", "DRIVER", None), ("8", "1", "PASSENGER", None))
    units = _table(spark, "CRASH_ID UNIT_NBR VEH_MAKE_ID", *((c, "1", m) for c, m in made), ("4", "1", "B"))
    _same(profiles.top_makes_per_state(persons, units),
          ("TEXAS", "A", 3, 1), ("TEXAS", "B", 2, 2), ("TEXAS", "C", 2, 2), ("TEXAS", "D", 1, 3), (None, "A", 1, 1))


def test_alcohol_and_drugs(spark):
    persons = _table(spark, "CRASH_ID UNIT_NBR PRSN_NBR PRSN_TYPE_ID PRSN_ALC_RSLT_ID PRSN_DRG_RSLT_ID DEATH_CNT",
                     ("1", "1", "1", "DRIVER", " positive ", None, "0"), ("1", "1", "1", "DRIVER", "Negative", "NA", "1"),
                     ("1", "2", "1", "DRIVER OF MOTORCYCLE TYPE VEHICLE", "POSITIVE", "NEGATIVE", "0"),
                     ("1", "1", "2", "PASSENGER", "POSITIVE", "POSITIVE", "1"))
    _same(profiles.alcohol_drug_overlap(persons), ("NEGATIVE", "OTHER", 1, 1), ("POSITIVE", "NEGATIVE", 1, 0))
