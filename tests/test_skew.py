"""Results stay exact when one crash holds a third of all rows.

The tables are made up for the test: a hot crash with many units and many
persons per unit, plus ordinary crashes, repeated rows, NULL labels and
unreadable counts.
"""

from __future__ import annotations

import random

import pandas as pd
from pyspark.sql import functions as F
import pytest

from kerbside.plans import core, profiles, quality, timeline
from kerbside.sources.extract import Extract
from tests.conftest import assert_same_rows

PERSON_COLUMNS = [
    "CRASH_ID", "UNIT_NBR", "PRSN_NBR", "PRSN_TYPE_ID", "PRSN_OCCPNT_POS_ID", "PRSN_INJRY_SEV_ID",
    "PRSN_AGE", "PRSN_ETHNICITY_ID", "PRSN_GNDR_ID", "PRSN_EJCT_ID", "PRSN_REST_ID",
    "PRSN_AIRBAG_ID", "PRSN_HELMET_ID", "PRSN_ALC_RSLT_ID", "PRSN_BAC_TEST_RSLT",
    "PRSN_DRG_RSLT_ID", "PRSN_DEATH_TIME", "TOT_INJRY_CNT", "DEATH_CNT", "DRVR_LIC_TYPE_ID",
    "DRVR_LIC_STATE_ID", "DRVR_LIC_CLS_ID", "DRVR_ZIP"]
UNIT_COLUMNS = [
    "CRASH_ID", "UNIT_NBR", "UNIT_DESC_ID", "VEH_PARKED_FL", "VEH_HNR_FL", "VEH_LIC_STATE_ID", "VIN",
    "VEH_MOD_YEAR", "VEH_COLOR_ID", "VEH_MAKE_ID", "VEH_MOD_ID", "VEH_BODY_STYL_ID", "OWNR_ZIP",
    "FIN_RESP_PROOF_ID", "FIN_RESP_TYPE_ID", "VEH_DMAG_AREA_1_ID", "VEH_DMAG_SCL_1_ID",
    "VEH_DMAG_AREA_2_ID", "VEH_DMAG_SCL_2_ID", "CONTRIB_FACTR_1_ID", "CONTRIB_FACTR_2_ID",
    "TOT_INJRY_CNT", "DEATH_CNT"]


def _pick(rng, values):
    return values[rng.randrange(len(values))]


@pytest.fixture(scope="module")
def skewed(tmp_path_factory):
    rng = random.Random(11)
    folder = tmp_path_factory.mktemp("skewed")
    units, persons = [], []
    crashes = [("HOT", 400)] + [(f"C{i:05d}", rng.randint(1, 3)) for i in range(3000)]
    for crash, unit_count in crashes:
        for u in range(1, unit_count + 1):
            unit = {c: None for c in UNIT_COLUMNS}
            unit.update(CRASH_ID=crash, UNIT_NBR=str(u),
                        VEH_BODY_STYL_ID=_pick(rng, ["PASSENGER CAR, 4-DOOR", "PICKUP", "MOTORCYCLE",
                                                      "SPORT UTILITY VEHICLE", None]),
                        VEH_MAKE_ID=_pick(rng, ["FORD", "KIA", "AUDI", None]),
                        VEH_COLOR_ID=_pick(rng, ["RED", "BLU", "BLK", None]),
                        VEH_HNR_FL=_pick(rng, ["Y", "N", "N", None]),
                        TOT_INJRY_CNT=_pick(rng, ["0", "1", " 2", "NA", ""]),
                        DEATH_CNT=_pick(rng, ["0", "1", "1.0", "NA"]),
                        VEH_DMAG_SCL_1_ID=_pick(rng, ["NO DAMAGE", "DAMAGED 5", "DAMAGED 7 HIGHEST", None]),
                        VEH_DMAG_SCL_2_ID=_pick(rng, ["NO DAMAGE", "DAMAGED 6", "NA"]),
                        FIN_RESP_TYPE_ID=_pick(rng, ["LIABILITY INSURANCE POLICY", "SURETY BOND", None]))
            units.append(unit)
            if rng.random() < 0.02:
                units.append(dict(unit))
            people = 25 if crash == "HOT" else rng.randint(1, 3)
            for p in range(1, people + 1):
                person = {c: None for c in PERSON_COLUMNS}
                person.update(CRASH_ID=crash, UNIT_NBR=str(u), PRSN_NBR=str(p),
                              PRSN_TYPE_ID="DRIVER" if p == 1 else _pick(rng, ["PASSENGER/OCCUPANT", "PEDESTRIAN"]),
                              PRSN_GNDR_ID=_pick(rng, ["MALE", "FEMALE", "UNKNOWN", None]),
                              DEATH_CNT=_pick(rng, ["0", "0", "1", "1.0", "NA", None]),
                              PRSN_AIRBAG_ID=_pick(rng, ["NOT DEPLOYED", "DEPLOYED"]),
                              DRVR_LIC_TYPE_ID=_pick(rng, ["DRIVER LICENSE", "COMMERCIAL DRIVER LIC.", "NA"]),
                              DRVR_LIC_CLS_ID=_pick(rng, ["CLASS C", "CLASS A", None]),
                              DRVR_LIC_STATE_ID=_pick(rng, ["Texas", "Ohio", None]),
                              PRSN_ETHNICITY_ID=_pick(rng, ["G1", "G2", None]),
                              PRSN_ALC_RSLT_ID=_pick(rng, ["Positive", "Negative", "POSITIVE"]),
                              PRSN_AGE=_pick(rng, ["25", "61", "NA", "0"]),
                              DRVR_ZIP=_pick(rng, ["07001", "07002", None]))
                persons.append(person)
                if rng.random() < 0.01:
                    persons.append(dict(person))
    charges = [{"CRASH_ID": p["CRASH_ID"], "UNIT_NBR": p["UNIT_NBR"], "PRSN_NBR": p["PRSN_NBR"],
                "CHARGE": _pick(rng, ["SPEEDING", "UNSAFE SPEED", "DWI"]), "CITATION_NBR": None}
               for p in persons if rng.random() < 0.3]
    tables = {
        "crash_persons": pd.DataFrame(persons, columns=PERSON_COLUMNS),
        "crash_units": pd.DataFrame(units, columns=UNIT_COLUMNS),
        "unit_charges": pd.DataFrame(charges, columns=["CRASH_ID", "UNIT_NBR", "PRSN_NBR", "CHARGE",
                                                       "CITATION_NBR"]),
        "crash_damages": pd.DataFrame({"CRASH_ID": ["HOT", "C00001"], "DAMAGED_PROPERTY": ["FENCE", None]}),
        "license_endorsements": pd.DataFrame({"CRASH_ID": ["HOT"], "UNIT_NBR": ["1"],
                                              "DRVR_LIC_ENDORS_ID": ["NONE"]}),
        "license_restrictions": pd.DataFrame({"CRASH_ID": ["HOT"], "UNIT_NBR": ["1"],
                                              "DRVR_LIC_RESTRIC_ID": ["NONE"]}),
        "crash_reports": pd.DataFrame({
            "REPORT_SEQ": pd.Series([1, 2], dtype="int64"), "CRASH_ID": ["HOT", "C00001"],
            "REPORT_VERSION": pd.Series([1, 1], dtype="int32"), "RPT_STATUS": ["SUBMITTED", "SUBMITTED"],
            "CRASH_TS": pd.to_datetime(["2020-01-01", "2020-02-01"], utc=True),
            "RECEIVED_TS": pd.to_datetime(["2020-01-02", "2020-02-02"], utc=True),
            "RPT_CNTY_ID": ["A", "B"], "RPT_CITY_ID": ["a", "b"], "CRASH_SEV_ID": ["FATAL", "NOT INJURED"],
            "TOT_DEATH_CNT": pd.Series([3, 0], dtype="int32"), "TOT_INJRY_CNT": pd.Series([9, 0], dtype="int32"),
            "LATITUDE": [30.1, 31.2], "LONGITUDE": [-97.1, -96.2], "NARRATIVE": [None, "x"]}),
    }
    for name, frame in tables.items():
        frame.to_parquet(folder / f"{name}.parquet", index=False, coerce_timestamps="us")
    hot_share = sum(p["CRASH_ID"] == "HOT" for p in persons) / len(persons)
    assert hot_share > 0.33
    return str(folder)


CASES = [
    ("male_fatalities", lambda e: core.male_fatality_crashes(e.crash_persons),
     core.MULTI_MALE_FATALITY_CRASHES_SQL),
    ("airbag_makes", lambda e: core.fatal_no_airbag_makes(e.crash_persons, e.crash_units),
     core.FATAL_NO_AIRBAG_MAKES_SQL),
    ("hit_and_run", lambda e: core.licensed_hit_and_run(e.crash_persons, e.crash_units),
     core.LICENSED_HIT_AND_RUN_SQL),
    ("no_female", lambda e: core.no_female_crashes_by_state(e.crash_persons),
     core.NO_FEMALE_CRASHES_BY_STATE_SQL),
    ("ethnicity", lambda e: core.top_ethnicity_by_body_style(e.crash_persons, e.crash_units),
     core.TOP_ETHNICITY_BY_BODY_STYLE_SQL),
    ("alcohol_zips", lambda e: core.alcohol_positive_zips(e.crash_persons, e.crash_units),
     core.ALCOHOL_POSITIVE_ZIPS_SQL),
    ("speeding", lambda e: core.speeding_makes(e.unit_charges, e.crash_persons, e.crash_units),
     core.SPEEDING_MAKES_SQL),
    ("rollup", lambda e: profiles.severity_rollup(e.crash_persons, e.crash_units),
     profiles.SEVERITY_ROLLUP_SQL),
    ("reconciliation", lambda e: profiles.unit_death_reconciliation(e.crash_units, e.crash_persons),
     profiles.UNIT_DEATH_RECONCILIATION_SQL),
    ("summary", lambda e: timeline.crash_summary(e.crash_units, e.crash_persons, e.unit_charges,
                                                 e.reports), timeline.CRASH_SUMMARY_TABLE_SQL),
    ("validation", lambda e: quality.validate_persons(e.crash_persons, e.crash_units),
     quality.PERSONS_VALIDATION_QUARANTINE_SQL),
    ("person_unit_join", lambda e: quality.person_unit_join(e.crash_persons, e.crash_units),
     quality.PERSON_UNIT_JOIN_SQL),
]


@pytest.mark.parametrize("name,build,sql", CASES, ids=[c[0] for c in CASES])
def test_exact_under_skew(spark, skewed, name, build, sql):
    assert assert_same_rows(build(Extract(spark, skewed)), sql, skewed) > 0


def test_split_hot_join_matches_plain_join(spark):
    # Made-up rows: key "hot" holds most rows, one row has a NULL key, "gone"
    # has no lookup row.
    from kerbside.operators.skew import split_hot_join
    rows = spark.createDataFrame(
        [("hot", i) for i in range(50)] + [("cold", 1), ("cold", 2), (None, 3), ("gone", 4)],
        "k string, v int")
    lookup = spark.createDataFrame([("hot", "H"), ("cold", "C"), ("spare", "S")], "k string, tag string")
    from kerbside.operators.skew import hot_keys, join_with_hot_keys
    for how in ("left", "inner", "left_semi", "left_anti"):
        split = split_hot_join(rows, lookup, "k", how, hot_rows=10)
        plain = rows.join(lookup, "k", how)
        assert sorted(split.collect(), key=str) == sorted(plain.collect(), key=str)
        assert split.columns == plain.columns
        # with the hot list capped at one key, the others take the plain join
        capped = join_with_hot_keys(rows, lookup, "k", hot_keys(rows, "k", 0, max_keys=1), how)
        assert sorted(capped.collect(), key=str) == sorted(plain.collect(), key=str)
    assert [r["k"] for r in hot_keys(rows, "k", 0, max_keys=1).collect()] == ["hot"]


def test_units_by_month_with_a_hot_crash(spark, skewed):
    e = Extract(spark, skewed)
    tagged = timeline.units_with_crash_month(e.crash_units, e.reports, hot_rows=100)
    counts = tagged.groupBy("crash_month").count().collect()
    assert_same_rows(tagged.groupBy("crash_month").agg(F.count(F.lit(1)).alias("unit_rows")),
                     timeline.UNITS_BY_CRASH_MONTH_SQL, skewed)
    assert sum(r["count"] for r in counts) == e.crash_units.count()
