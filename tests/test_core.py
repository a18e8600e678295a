"""The ten analyses against their DuckDB restatements, on clean and odd data."""

from __future__ import annotations

import pytest

from kerbside.plans import core
from kerbside.sources.extract import Extract
from tests.conftest import assert_same_rows

CASES = [
    ("multi_male_fatality_crashes", lambda e: core.male_fatality_crashes(e.crash_persons),
     core.MULTI_MALE_FATALITY_CRASHES_SQL),
    ("motorcycle_units", lambda e: core.motorcycle_units(e.crash_units),
     core.MOTORCYCLE_UNITS_SQL),
    ("fatal_no_airbag_makes",
     lambda e: core.fatal_no_airbag_makes(e.crash_persons, e.crash_units),
     core.FATAL_NO_AIRBAG_MAKES_SQL),
    ("licensed_hit_and_run",
     lambda e: core.licensed_hit_and_run(e.crash_persons, e.crash_units),
     core.LICENSED_HIT_AND_RUN_SQL),
    ("no_female_crashes_by_state",
     lambda e: core.no_female_crashes_by_state(e.crash_persons),
     core.NO_FEMALE_CRASHES_BY_STATE_SQL),
    ("casualty_makes_rank_3_to_5", lambda e: core.casualty_makes_ranked(e.crash_units),
     core.CASUALTY_MAKES_RANK_3_TO_5_SQL),
    ("top_ethnicity_by_body_style",
     lambda e: core.top_ethnicity_by_body_style(e.crash_persons, e.crash_units),
     core.TOP_ETHNICITY_BY_BODY_STYLE_SQL),
    ("alcohol_positive_zips",
     lambda e: core.alcohol_positive_zips(e.crash_persons, e.crash_units),
     core.ALCOHOL_POSITIVE_ZIPS_SQL),
    ("undamaged_or_insured_severe",
     lambda e: core.undamaged_or_insured_severe(e.crash_units),
     core.UNDAMAGED_OR_INSURED_SEVERE_SQL),
    ("top_license_states", lambda e: core.top_license_states(e.crash_persons),
     core.TOP_LICENSE_STATES_SQL),
    ("top_licensed_colors",
     lambda e: core.top_licensed_colors(e.crash_persons, e.crash_units),
     core.TOP_LICENSED_COLORS_SQL),
    ("speeding_makes",
     lambda e: core.speeding_makes(e.unit_charges, e.crash_persons, e.crash_units),
     core.SPEEDING_MAKES_SQL),
]


@pytest.mark.parametrize("name,build,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, name, build, sql):
    data_dir = request.getfixturevalue(which)
    rows = assert_same_rows(build(Extract(spark, data_dir)), sql, data_dir)
    assert rows > 0
