"""Hand-computed answers on a tiny extract built here.

The rows are made up for the test.  They hit the traps of the extract:
'NA' and '2' in death counts, a NULL crash id, a NULL make and colour,
repeated persons, commercial licences, NULL genders and ZIPs with leading
zeros.
"""

from __future__ import annotations

import pytest

from kerbside.plans import batch, core, documented
from kerbside.sources.extract import Extract

PERSONS = """CRASH_ID,UNIT_NBR,PRSN_NBR,PRSN_TYPE_ID,PRSN_GNDR_ID,DEATH_CNT,PRSN_AIRBAG_ID,DRVR_LIC_TYPE_ID,DRVR_LIC_CLS_ID,DRVR_LIC_STATE_ID,PRSN_ETHNICITY_ID,PRSN_ALC_RSLT_ID,DRVR_ZIP
1,1,1,DRIVER,MALE,1,NOT DEPLOYED,DRIVER LICENSE,CLASS C,Texas,G1,Positive,07001
1,2,1,DRIVER,MALE,1,NOT DEPLOYED,DRIVER LICENSE,CLASS C AND M,Texas,G2,Positive,07001
1,3,1,DRIVER,MALE,1,NOT DEPLOYED,COMMERCIAL DRIVER LIC.,CLASS A,Ohio,G1,Positive,
2,1,1,DRIVER,MALE,1,DEPLOYED,DRIVER LICENSE,CLASS C,Texas,G1,Negative,07002
2,1,2,PASSENGER,FEMALE,1,NOT DEPLOYED,DRIVER LICENSE,CLASS C,Texas,G1,,07002
2,2,1,DRIVER,MALE,2,NOT DEPLOYED,UNLICENSED,,Ohio,G2,Positive,07003
2,3,1,DRIVER,MALE,1,,DRIVER LICENSE,CLASS A,Ohio,G2,,07003
3,1,1,DRIVER,,NA,,DRIVER LICENSE,CLASS C,,,Positive,07004
4,1,1,DRIVER,MALE,0,,DRIVER LICENSE,CLASS C,Texas,G1,,07005
4,1,1,DRIVER,MALE,0,,DRIVER LICENSE,CLASS C,Texas,G1,,07005
,1,1,DRIVER,MALE,0,,DRIVER LICENSE,CLASS C,Utah,G1,,07006
"""

UNITS = """CRASH_ID,UNIT_NBR,VEH_BODY_STYL_ID,VEH_MAKE_ID,VEH_COLOR_ID,VEH_HNR_FL,TOT_INJRY_CNT,DEATH_CNT,VEH_DMAG_SCL_1_ID,VEH_DMAG_SCL_2_ID,FIN_RESP_TYPE_ID
1,1,"PASSENGER CAR, 4-DOOR",FORD,RED,Y,5,1,DAMAGED 5,DAMAGED 7 HIGHEST,LIABILITY INSURANCE
1,2,"PASSENGER CAR, 4-DOOR",FORD,BLU,N,2,1,DAMAGED 6,DAMAGED 6,LIABILITY INSURANCE
1,3,SPORT UTILITY VEHICLE,,RED,Y,0,1,NA,NA,NA
2,1,PICKUP,DODGE,RED,N,5,2,DAMAGED 5,DAMAGED 4,LIABILITY INSURANCE
2,2,MOTORCYCLE,HONDA,BLK,Y,3,2,DAMAGED 5,DAMAGED 5,NA
2,3,POLICE MOTORCYCLE,BMW,GRN,N,4,1,NO DAMAGE,NA,LIABILITY INSURANCE
3,1,"PASSENGER CAR, 2-DOOR",KIA,RED,N,,9,NO DAMAGE,NO DAMAGE,
4,1,PICKUP,AUDI,,Y,2,0,DAMAGED 4,DAMAGED 4,LIABILITY INSURANCE
"""

CHARGES = """CRASH_ID,UNIT_NBR,PRSN_NBR,CHARGE
1,1,1,SPEEDING
1,1,1,UNSAFE SPEED
1,2,1,speeding
1,3,1,SPEEDING
2,1,1,SPEEDING
2,3,1,SPEEDING
3,1,1,SPEEDING
4,1,1,SPEEDING
9,1,1,SPEEDING
"""

DAMAGES = """CRASH_ID,DAMAGED_PROPERTY
1,FENCE
"""


FILES = {"crash_persons": PERSONS, "crash_units": UNITS, "unit_charges": CHARGES,
         "crash_damages": DAMAGES, "license_endorsements": "CRASH_ID,UNIT_NBR\n",
         "license_restrictions": "CRASH_ID,UNIT_NBR\n"}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    path = tmp_path_factory.mktemp("golden")
    for name, text in FILES.items():
        (path / f"{name}.csv").write_text(text)
    return str(path)


@pytest.fixture(scope="module")
def tables(spark, folder):
    extract = Extract(spark, folder, "csv")
    return {"persons": extract.crash_persons, "units": extract.crash_units,
            "charges": extract.unit_charges, "damages": extract.crash_damages}


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((v is None, str(v)) for v in r))


def test_male_fatalities(tables):
    assert _rows(core.male_fatality_crashes(tables["persons"])) == [("1", 3)]


def test_motorcycles(tables):
    assert _rows(core.motorcycle_units(tables["units"]).select("CRASH_ID", "UNIT_NBR")) == [("2", "2")]


def test_airbag_makes_rank_null_make(tables):
    assert _rows(core.fatal_no_airbag_makes(tables["persons"], tables["units"])) == \
        [("FORD", 2, 1), (None, 0, 2)]


def test_hit_and_run_keeps_duplicate_persons(tables):
    got = core.licensed_hit_and_run(tables["persons"], tables["units"]).select("CRASH_ID", "UNIT_NBR")
    assert _rows(got) == [("1", "1"), ("1", "3"), ("4", "1"), ("4", "1")]


def test_no_female_states(tables):
    assert _rows(core.no_female_crashes_by_state(tables["persons"])) == \
        [("Ohio", 1), ("Texas", 2), (None, 1)]


def test_casualty_band(tables):
    assert _rows(core.casualty_makes_ranked(tables["units"])) == \
        [("AUDI", 2.0, 5), ("BMW", 5.0, 3), ("HONDA", 5.0, 4)]


def test_ethnicity_ties_kept(tables):
    assert _rows(core.top_ethnicity_by_body_style(tables["persons"], tables["units"])) == [
        ("MOTORCYCLE", "G2", 1, 1), ("PASSENGER CAR, 2-DOOR", None, 1, 1),
        ("PASSENGER CAR, 4-DOOR", "G1", 1, 1), ("PASSENGER CAR, 4-DOOR", "G2", 1, 1),
        ("PICKUP", "G1", 4, 1), ("POLICE MOTORCYCLE", "G2", 1, 1),
        ("SPORT UTILITY VEHICLE", "G1", 1, 1)]


def test_alcohol_zips(tables):
    assert _rows(core.alcohol_positive_zips(tables["persons"], tables["units"])) == \
        [("07001", 2), ("07004", 1), (None, 0)]


def test_undamaged_or_insured(tables):
    assert _rows(core.undamaged_or_insured_severe(tables["units"])) == [("1",), ("3",)]


def test_speeding_makes(tables):
    got = core.speeding_makes(tables["charges"], tables["persons"], tables["units"])
    assert _rows(got) == [("DODGE",), ("DODGE",), ("FORD",), ("FORD",)]


def test_documented_answers(tables):
    p, u, c, d = tables["persons"], tables["units"], tables["charges"], tables["damages"]
    assert _rows(documented.headline_counts(p, u)) == [(1, 1, 4, 2)]
    assert _rows(documented.hit_and_run_vehicle_count(p, u)) == [(3,)]
    assert _rows(documented.top_no_female_state(p)) == [("Texas", 2)]
    assert _rows(documented.alcohol_crash_zips(p, u)) == [("07001", 1), ("07004", 1)]
    assert _rows(documented.insured_severe_no_property_damage(u, d)) == [(1,)]
    assert _rows(documented.top_speeding_makes(c, p, u)) == [("DODGE", 2), ("FORD", 2)]


def test_report_over_csv_extract(spark, folder, tmp_path):
    counts = {r["output_name"]: r["row_count"]
              for r in batch.run_report(spark, folder, str(tmp_path / "report"), fmt="csv").collect()}
    assert counts == {"sol1": 1, "sol2": 1, "sol3": 2, "sol4": 4, "sol5": 3, "sol6": 3,
                      "sol7": 7, "sol8": 3, "sol9": 2, "sol10": 4}


def test_command_line_exit_status(spark, folder, tmp_path, capsys):
    from kerbside.report import main
    assert main(["--data", folder, "--out", str(tmp_path / "ok"), "--format", "csv"]) == 0
    assert "sol10\t4" in capsys.readouterr().out
    broken = tmp_path / "broken"
    broken.mkdir()
    for name, text in FILES.items():
        (broken / f"{name}.csv").write_text(text.replace("VEH_HNR_FL", "HNR"))
    assert main(["--data", str(broken), "--out", str(tmp_path / "bad"), "--format", "csv"]) == 1
    assert "crash_units lacks required column VEH_HNR_FL" in capsys.readouterr().err
