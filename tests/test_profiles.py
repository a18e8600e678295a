"""Entity breakdowns against their DuckDB restatements."""

from __future__ import annotations

import pytest

from kerbside.plans import profiles as p
from kerbside.sources.extract import Extract
from tests.conftest import assert_same_rows

CASES = [
    ("fatalities_by_license_state", lambda e: p.fatalities_by_license_state(e.crash_persons),
     p.FATALITIES_BY_LICENSE_STATE_SQL),
    ("injury_severity_by_restraint", lambda e: p.injury_severity_by_restraint(e.crash_persons),
     p.INJURY_SEVERITY_BY_RESTRAINT_SQL),
    ("helmet_use_motorcycle_outcomes",
     lambda e: p.helmet_use_motorcycle_outcomes(e.crash_persons, e.crash_units),
     p.HELMET_USE_MOTORCYCLE_OUTCOMES_SQL),
    ("contributing_factor_counts", lambda e: p.contributing_factor_counts(e.crash_units),
     p.CONTRIBUTING_FACTOR_COUNTS_SQL),
    ("hit_and_run_rate_by_body_style", lambda e: p.hit_and_run_rate_by_body_style(e.crash_units),
     p.HIT_AND_RUN_RATE_BY_BODY_STYLE_SQL),
    ("insured_share_by_make", lambda e: p.insured_share_by_make(e.crash_units),
     p.INSURED_SHARE_BY_MAKE_SQL),
    ("units_per_crash_histogram", lambda e: p.units_per_crash_histogram(e.crash_units),
     p.UNITS_PER_CRASH_HISTOGRAM_SQL),
    ("charge_text_frequency", lambda e: p.charge_text_frequency(e.unit_charges),
     p.CHARGE_TEXT_FREQUENCY_SQL),
    ("restricted_drivers_in_fatal_crashes",
     lambda e: p.restricted_drivers_in_fatal_crashes(e.license_restrictions, e.crash_persons),
     p.RESTRICTED_DRIVERS_IN_FATAL_CRASHES_SQL),
    ("endorsement_mix_by_license_class",
     lambda e: p.endorsement_mix_by_license_class(e.crash_persons, e.license_endorsements),
     p.ENDORSEMENT_MIX_BY_LICENSE_CLASS_SQL),
    ("driver_license_profile",
     lambda e: p.driver_license_profile(e.crash_persons, e.license_endorsements,
                                        e.license_restrictions),
     p.DRIVER_LICENSE_PROFILE_SQL),
    ("top_makes_per_state", lambda e: p.top_makes_per_state(e.crash_persons, e.crash_units),
     p.TOP_MAKES_PER_STATE_SQL),
    ("repeat_vehicle_crashes", lambda e: p.repeat_vehicle_crashes(e.crash_units),
     p.REPEAT_VEHICLE_CRASHES_SQL),
    ("severity_rollup", lambda e: p.severity_rollup(e.crash_persons, e.crash_units),
     p.SEVERITY_ROLLUP_SQL),
    ("alcohol_drug_overlap", lambda e: p.alcohol_drug_overlap(e.crash_persons),
     p.ALCOHOL_DRUG_OVERLAP_SQL),
    ("age_band_fatality_rate", lambda e: p.age_band_fatality_rate(e.crash_persons),
     p.AGE_BAND_FATALITY_RATE_SQL),
    ("speeding_charges_by_age_band",
     lambda e: p.speeding_charges_by_age_band(e.unit_charges, e.crash_persons),
     p.SPEEDING_CHARGES_BY_AGE_BAND_SQL),
    ("charge_citation_rate", lambda e: p.charge_citation_rate(e.unit_charges),
     p.CHARGE_CITATION_RATE_SQL),
    ("crashes_with_female", lambda e: p.crashes_with_female(e.crash_persons),
     p.CRASHES_WITH_FEMALE_SQL),
    ("unit_death_reconciliation",
     lambda e: p.unit_death_reconciliation(e.crash_units, e.crash_persons),
     p.UNIT_DEATH_RECONCILIATION_SQL),
]


@pytest.mark.parametrize("name,build,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, name, build, sql):
    data_dir = request.getfixturevalue(which)
    assert assert_same_rows(build(Extract(spark, data_dir)), sql, data_dir) > 0
