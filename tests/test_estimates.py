"""Approximate answers against exact ones, and the stratified sample's
size, reproducibility and membership."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from kerbside.operators.sampling import stratified_sample
from kerbside.plans import estimates
from kerbside.sources.extract import Extract
from tests.conftest import assert_same_rows, duck


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_distinct_crash_estimates_within_error(spark, request, which):
    data_dir = request.getfixturevalue(which)
    got = {r[0]: r[1] for r in estimates.approx_distinct_crashes_by_state(
        Extract(spark, data_dir).crash_persons).collect()}
    exact = dict(duck(data_dir).execute(
        "SELECT DRVR_LIC_STATE_ID, count(DISTINCT CRASH_ID) FROM crash_persons GROUP BY 1").fetchall())
    assert set(got) == set(exact)
    for state, n in exact.items():
        assert abs(got[state] - n) <= 0.1 * n + 2


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_heavy_hitters_meet_share_bounds(spark, request, which):
    data_dir = request.getfixturevalue(which)
    got = {r[0]: r[1] for r in estimates.heavy_hitter_makes(Extract(spark, data_dir).crash_units).collect()}
    rows = duck(data_dir).execute(
        "SELECT VEH_MAKE_ID, count(*) FROM crash_units WHERE VEH_MAKE_ID IS NOT NULL GROUP BY 1").fetchall()
    n = sum(c for _, c in rows)
    for make, c in rows:
        if c / n >= 0.03:
            assert make in got
        if c / n < 0.02:
            assert make not in got
        if make in got:
            assert abs(got[make] - c) <= 0.005 * n


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_age_quantiles_exact(spark, request, which):
    data_dir = request.getfixturevalue(which)
    e = Extract(spark, data_dir)
    assert_same_rows(estimates.age_quantiles_by_body_style(e.crash_persons, e.crash_units),
                     estimates.AGE_QUANTILES_SQL, data_dir)


def test_stratified_sample_size_membership_and_reproducibility(spark, sf001):
    persons = Extract(spark, sf001).crash_persons
    sample = estimates.stratified_person_sample(persons, 0.01, seed=7)
    rows = sample.collect()
    again = estimates.stratified_person_sample(persons, 0.01, seed=7).collect()
    assert Counter(rows) == Counter(again)
    population = Counter(persons.collect())
    taken = Counter(rows)
    assert all(population[r] >= c for r, c in taken.items())
    strata = Counter(r["DRVR_LIC_STATE_ID"] for r in population.elements())
    picked = Counter(r["DRVR_LIC_STATE_ID"] for r in rows)
    for stratum, n in strata.items():
        k = picked.get(stratum, 0)
        assert abs(k - 0.01 * n) <= 3 * math.sqrt(0.01 * n) + 2
        assert k == round(0.01 * n)
    other = estimates.stratified_person_sample(persons, 0.01, seed=8).collect()
    assert Counter(other) != taken


def test_sample_of_a_dominant_stratum(spark):
    # Made-up rows: one stratum holds most of the data, one is NULL, one is tiny.
    rows = [("big", i) for i in range(20000)] + [(None, i) for i in range(3000)] + [("tiny", 1)]
    df = spark.createDataFrame(rows, "s string, v int")
    got = Counter(r["s"] for r in stratified_sample(df, "s", 0.05, seed=3).collect())
    assert got == {"big": 1000, None: 150}
    hot = Counter(r["s"] for r in stratified_sample(df, "s", 0.05, seed=3, hot_rows=100,
                                                      broadcast_strata=0).collect())
    assert hot == got
    assert stratified_sample(df, "s", 0.05, 3).where(F.col("s") == "tiny").count() == 0
