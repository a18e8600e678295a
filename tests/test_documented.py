"""Documented answers against their DuckDB restatements."""

from __future__ import annotations

import pytest

from kerbside.plans import documented as d
from kerbside.sources.extract import Extract
from tests.conftest import assert_same_rows

CASES = [
    ("headline_counts", lambda e: d.headline_counts(e.crash_persons, e.crash_units),
     d.HEADLINE_COUNTS_SQL),
    ("hit_and_run_vehicle_count",
     lambda e: d.hit_and_run_vehicle_count(e.crash_persons, e.crash_units),
     d.HIT_AND_RUN_VEHICLE_COUNT_SQL),
    ("top_no_female_state", lambda e: d.top_no_female_state(e.crash_persons),
     d.TOP_NO_FEMALE_STATE_SQL),
    ("alcohol_crash_zips", lambda e: d.alcohol_crash_zips(e.crash_persons, e.crash_units),
     d.ALCOHOL_CRASH_ZIPS_SQL),
    ("insured_severe_no_property_damage",
     lambda e: d.insured_severe_no_property_damage(e.crash_units, e.crash_damages),
     d.INSURED_SEVERE_NO_PROPERTY_DAMAGE_SQL),
    ("top_speeding_makes",
     lambda e: d.top_speeding_makes(e.unit_charges, e.crash_persons, e.crash_units),
     d.TOP_SPEEDING_MAKES_SQL),
]


@pytest.mark.parametrize("name,build,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, name, build, sql):
    data_dir = request.getfixturevalue(which)
    assert assert_same_rows(build(Extract(spark, data_dir)), sql, data_dir) > 0
