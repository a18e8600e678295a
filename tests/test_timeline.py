"""Report-feed analyses against their DuckDB restatements."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from kerbside.plans import timeline as t
from kerbside.sources.extract import Extract
from tests.conftest import assert_same_rows

CASES = [
    ("crash_reports_current_upsert", lambda e: t.current_report_table(e.reports),
     t.CRASH_REPORTS_CURRENT_UPSERT_SQL),
    ("crash_reports_history", lambda e: t.report_history(e.reports), t.CRASH_REPORTS_HISTORY_SQL),
    ("late_report_audit", lambda e: t.late_report_audit(e.reports), t.LATE_REPORT_AUDIT_SQL),
    ("monthly_fatality_trend", lambda e: t.monthly_fatality_trend(e.reports),
     t.MONTHLY_FATALITY_TREND_SQL),
    ("rolling_7day_fatalities", lambda e: t.rolling_7day_fatalities(e.reports),
     t.ROLLING_7DAY_FATALITIES_SQL),
    ("county_crash_ranking", lambda e: t.county_crash_ranking(e.reports),
     t.COUNTY_CRASH_RANKING_SQL),
    ("severity_corrections", lambda e: t.severity_corrections(e.reports),
     t.SEVERITY_CORRECTIONS_SQL),
    ("severity_by_year", lambda e: t.severity_by_year(e.reports), t.SEVERITY_BY_YEAR_SQL),
    ("crash_hour_weekday_matrix", lambda e: t.crash_hour_weekday_matrix(e.reports),
     t.CRASH_HOUR_WEEKDAY_MATRIX_SQL),
    ("geo_grid_hotspots", lambda e: t.geo_grid_hotspots(e.reports), t.GEO_GRID_HOTSPOTS_SQL),
    ("report_severity_mismatch", lambda e: t.report_severity_mismatch(e.reports, e.crash_persons),
     t.REPORT_SEVERITY_MISMATCH_SQL),
    ("pedestrian_fatalities_by_county",
     lambda e: t.pedestrian_fatalities_by_county(e.crash_persons, e.reports),
     t.PEDESTRIAN_FATALITIES_BY_COUNTY_SQL),
    ("property_damage_by_county",
     lambda e: t.property_damage_by_county(e.crash_damages, e.reports),
     t.PROPERTY_DAMAGE_BY_COUNTY_SQL),
    ("vehicle_age_severity", lambda e: t.vehicle_age_severity(e.crash_units, e.reports),
     t.VEHICLE_AGE_SEVERITY_SQL),
    ("crash_summary_table",
     lambda e: t.crash_summary(e.crash_units, e.crash_persons, e.unit_charges, e.reports),
     t.CRASH_SUMMARY_TABLE_SQL),
    ("units_by_crash_month",
     lambda e: t.units_with_crash_month(e.crash_units, e.reports)
     .groupBy("crash_month").agg(F.count(F.lit(1)).alias("unit_rows")),
     t.UNITS_BY_CRASH_MONTH_SQL),
]


@pytest.mark.parametrize("name,build,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, name, build, sql):
    data_dir = request.getfixturevalue(which)
    assert assert_same_rows(build(Extract(spark, data_dir)), sql, data_dir) > 0
