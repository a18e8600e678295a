"""Physical plans: filters and column pruning reach the Parquet scan, the
relational analyses stay in the JVM, nothing builds a cartesian product,
and top-k is a distributed limit rather than a global sort."""

from __future__ import annotations

import contextlib
import io

import pytest

from kerbside.operators import reports as report_ops
from kerbside.operators.nearby import nearby_sums
from kerbside.operators.skew import hot_keys, join_with_hot_keys
from kerbside.plans import core, documented, estimates, profiles, quality, timeline
from kerbside.sources.extract import Extract


def plan(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode="formatted")
    return buffer.getvalue()


ANALYSES = {
    "male_fatality_crashes": lambda e: core.male_fatality_crashes(e.crash_persons),
    "fatal_no_airbag_makes": lambda e: core.fatal_no_airbag_makes(e.crash_persons, e.crash_units),
    "no_female_crashes_by_state": lambda e: core.no_female_crashes_by_state(e.crash_persons),
    "top_ethnicity_by_body_style":
        lambda e: core.top_ethnicity_by_body_style(e.crash_persons, e.crash_units),
    "speeding_makes": lambda e: core.speeding_makes(e.unit_charges, e.crash_persons, e.crash_units),
    "headline_counts": lambda e: documented.headline_counts(e.crash_persons, e.crash_units),
    "severity_rollup": lambda e: profiles.severity_rollup(e.crash_persons, e.crash_units),
    "crash_summary": lambda e: timeline.crash_summary(
        e.crash_units, e.crash_persons, e.unit_charges, e.reports),
    "monthly_fatality_trend": lambda e: timeline.monthly_fatality_trend(e.reports),
    "validate_persons": lambda e: quality.validate_persons(e.crash_persons, e.crash_units),
    "age_quantiles": lambda e: estimates.age_quantiles_by_body_style(e.crash_persons, e.crash_units),
    "stratified_sample": lambda e: estimates.stratified_person_sample(e.crash_persons),
}


@pytest.mark.parametrize("name", sorted(ANALYSES))
def test_no_python_and_no_cartesian(spark, sf001, name):
    text = plan(ANALYSES[name](Extract(spark, sf001)))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                   "BroadcastNestedLoopJoin"):
        assert marker not in text, f"{name} plan holds {marker}"


def test_filter_pushed_into_scan(spark, sf001):
    text = plan(core.motorcycle_units(Extract(spark, sf001).crash_units))
    assert "PushedFilters: [IsNotNull(VEH_BODY_STYL_ID), EqualTo(VEH_BODY_STYL_ID,MOTORCYCLE)]" in text


def test_only_needed_columns_read(spark, sf001):
    text = plan(core.male_fatality_crashes(Extract(spark, sf001).crash_persons))
    assert "ReadSchema: struct<CRASH_ID:string,PRSN_GNDR_ID:string,DEATH_CNT:string>" in text


def test_top_k_is_a_limit(spark, sf001):
    e = Extract(spark, sf001)
    text = plan(core.alcohol_positive_zips(e.crash_persons, e.crash_units))
    assert "TakeOrderedAndProject" in text


def test_current_report_prunes_narrative(spark, sf001):
    text = plan(timeline.monthly_fatality_trend(Extract(spark, sf001).reports))
    assert "NARRATIVE" not in text.split("ReadSchema:")[1].split("\n")[0]


def test_hot_keys_join_by_broadcast(spark, sf001):
    e = Extract(spark, sf001)
    units = e.crash_units.select("CRASH_ID", "UNIT_NBR")
    months = report_ops.current_reports(e.reports, ["CRASH_TS"]).select("CRASH_ID", "CRASH_TS")
    hot = hot_keys(units, "CRASH_ID", 0)
    text = plan(join_with_hot_keys(units, months, "CRASH_ID", hot, "left"))
    hot_branch = text.split("Union")[1] if "Union" in text else text
    assert "BroadcastHashJoin" in hot_branch
    assert "LeftSemi" in text and "LeftAnti" in text


def test_events_seeking_others_are_not_broadcast(spark):
    """Each event becomes many rows, one for each cell in reach, so the table may be far larger than estimated."""
    events = spark.range(1000).selectExpr("id / 100.0D AS lat", "-97.0D AS lon", "id AS t", "1 AS n")
    assert "BroadcastExchange" not in plan(nearby_sums(events, "lat", "lon", "t", 50.0, 20, ["n"]))
