"""Circumstances of crashes and the load on responders."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from kerbside.operators.nearby import nearby_sums
from kerbside.operators.patterns import frequent_sets
from kerbside.plans import circumstances as c
from kerbside.plans import response
from kerbside.sources.extract import Extract
from tests.conftest import assert_same_rows, duck

UNITS = "CRASH_ID string, CONTRIB_FACTR_1_ID string, CONTRIB_FACTR_2_ID string, DEATH_CNT string"
CONDITIONS = "CRASH_ID string, WTHR_COND_ID string, LIGHT_COND_ID string, SURF_COND_ID string"
REPORTS = ("REPORT_SEQ long, CRASH_ID string, REPORT_VERSION int, RPT_STATUS string, CRASH_TS timestamp, "
           "RECEIVED_TS timestamp, TOT_DEATH_CNT int, TOT_INJRY_CNT int, LATITUDE double, LONGITUDE double")
NOON = datetime(2020, 3, 1, 12)


def report(crash, hours=0.0, lat=None, lon=None, injured=None, deaths=None, version=1, status="SUBMITTED"):
    at = NOON + timedelta(hours=hours)
    return (hash((crash, version)) % 10**9, crash, version, status, at, at, deaths, injured, lat, lon)


def counted(baskets, least):
    """Every subset of every basket, counted one by one."""
    found = {}
    for items, n in baskets:
        for size in range(1, len(items) + 1):
            for some in combinations(sorted(items), size):
                found[some] = found.get(some, 0) + n
    return {k: n for k, n in found.items() if n >= least}


def test_frequent_sets_equal_a_count_of_all_subsets(spark):
    pick = random.Random(1)
    baskets = [(pick.sample("abcdefgh", pick.randint(0, 7)), pick.randint(1, 3)) for _ in range(150)]
    frame = spark.createDataFrame(baskets, "items array<string>, n long")
    for least in (1, 25, 10_000):
        rows = frequent_sets(frame, "items", ["n"], F.col("n") >= least).collect()
        assert {tuple(r[0]): r.n for r in rows} == counted(baskets, least)
        assert len({tuple(r[0]) for r in rows}) == len(rows)


def test_patterns_by_hand(spark):
    # 50 crashes, so that one crash is exactly two percent.
    units = [("1", " speeding ", "NONE", "1.0"), ("1", "FOG", None, "0"), ("2", "Speeding", "SPEEDING", "NA")]
    units += [(str(k), "NA", "", None) for k in range(3, 51)]
    conditions = [("1", "rain", "UNKNOWN", None), ("1", "rain", "UNKNOWN", None), ("999", "SNOW", "DARK", "ICE")]
    rows = c.crash_factor_patterns(spark.createDataFrame(units, UNITS), spark.createDataFrame(conditions, CONDITIONS)).collect()
    fog, speed, rain = "factor: FOG", "factor: SPEEDING", "weather: RAIN"
    assert {tuple(r.circumstances): (r.crashes, r.fatal_crashes) for r in rows} == {
        (fog,): (1, 1), (speed,): (2, 1), (rain,): (1, 1), (fog, speed): (1, 1), (fog, rain): (1, 1),
        (speed, rain): (1, 1), (fog, speed, rain): (1, 1)}
    more = spark.createDataFrame([*units, ("51", None, None, None)], UNITS)
    rows = c.crash_factor_patterns(more, spark.createDataFrame(conditions, CONDITIONS)).collect()
    assert [tuple(r.circumstances) for r in rows] == [(speed,)]
    assert c.crash_factor_patterns(more.where("false"), spark.createDataFrame([], CONDITIONS)).collect() == []


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_patterns_over_the_tables(spark, which, request):
    folder = request.getfixturevalue(which)
    e = Extract(spark, folder)
    rows = c.crash_factor_patterns(e.crash_units, e.crash_conditions).collect()
    label = lambda kind, column: (f"SELECT CRASH_ID, '{kind}: ' || upper(trim({column}, E' \\t\\n\\r')) AS item FROM "
                                  f"{'crash_units' if kind == 'factor' else 'crash_conditions'} "
                                  f"WHERE upper(trim({column}, E' \\t\\n\\r')) NOT IN ('', 'NA', 'NONE', 'UNKNOWN')")
    parts = [("factor", "CONTRIB_FACTR_1_ID"), ("factor", "CONTRIB_FACTR_2_ID"), ("weather", "WTHR_COND_ID"),
             ("light", "LIGHT_COND_ID"), ("surface", "SURF_COND_ID")]
    items = duck(folder).execute(
        f"WITH i AS ({' UNION '.join(label(*p) for p in parts)}) SELECT CRASH_ID, list(item) FILTER (item IS NOT NULL) "
        "FROM (SELECT DISTINCT CRASH_ID FROM crash_units) LEFT JOIN i USING (CRASH_ID) GROUP BY CRASH_ID").fetchall()
    often = {k[0] for k, n in counted([([i], 1) for _, own in items for i in own or []], 1).items() if 100 * n >= 2 * len(items)}
    expected = counted([([i for i in own or [] if i in often], 1) for _, own in items], len(items) / 50)
    assert {tuple(r.circumstances): r.crashes for r in rows} == expected and len(rows) > 20


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_breakdown_and_load_over_the_tables(spark, which, request):
    folder = request.getfixturevalue(which)
    e = Extract(spark, folder)
    assert_same_rows(c.crash_conditions_breakdown(e.crash_conditions, e.reports), c.CRASH_CONDITIONS_BREAKDOWN_SQL, folder)
    assert_same_rows(response.responder_load(e.reports), response.RESPONDER_LOAD_SQL, folder)


def test_breakdown_by_hand(spark):
    reports = [report("1", deaths=2), report("2"), report("3", deaths=1), report("4", deaths=9), report("4", version=2, status="VOID")]
    conditions = [("1", " rain", "DAWN", "WET"), ("1", " rain", "DAWN", "WET"), ("2", None, "DAWN", "WET")]
    rows = c.crash_conditions_breakdown(spark.createDataFrame(conditions, CONDITIONS), spark.createDataFrame(reports, REPORTS)).collect()
    found = {tuple(r)[:4]: tuple(r)[4:] for r in rows}
    assert found[0, None, None, None] == (3, 2, 3)
    # Split by weather: one crash in rain, two whose weather is NULL.
    assert {k: v for k, v in found.items() if k[0] == 4} == {(4, "RAIN", None, None): (1, 1, 2), (4, None, None, None): (2, 1, 1)}
    assert {k: v for k, v in found.items() if k[0] == 3} == {(3, None, "DAWN", "WET"): (2, 1, 2), (3, None, None, None): (1, 1, 1)}
    assert all(sum(v[0] for k, v in found.items() if k[0] == s) == 3 for s in range(8))


def test_load_by_hand(spark):
    north = math.degrees(50 / 6371)
    rows = [report("a", 0, 10.0, 179.9, 2), report("b", 2, 10.0, -179.9, None), report("c", 2.001, 10.0, -179.9, 4),
            report("same", 2.001, 10.0, -179.9, 5), report("far", 2, 11.0, 179.9, 7), report("edge", 2, 10 + north * 0.999999, 179.9, 1),
            report("zero", 0, 0.0, 0.0), report("out", 0, 91.0, 5.0), report("none"),
            report("pole", 0, 89.9, 0.0, 3), report("across", 1, 89.9, 180.0, 1)]
    found = {r.CRASH_ID: (r.open_crashes, r.open_injured) for r in response.responder_load(spark.createDataFrame(rows, REPORTS)).collect()}
    assert found == {"a": (0, 0), "b": (1, 2), "c": (2, 5), "same": (2, 4), "far": (0, 0), "edge": (1, 2),
                     "pole": (0, 0), "across": (1, 3)}


def test_nearby_sums_equal_a_look_at_all_pairs(spark):
    pick = random.Random(2)
    rows = [(pick.choice([pick.uniform(-90, 90), pick.uniform(85, 90), pick.uniform(-3, 3), -90.0, 90.0]),
             pick.choice([pick.uniform(-180, 180), 180.0, -180.0, pick.uniform(179, 180), pick.uniform(-180, -179)]),
             pick.randint(0, 60), pick.randint(0, 9)) for _ in range(400)]

    def km(a, b):
        la, lb = math.radians(a[0]), math.radians(b[0])
        h = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin(math.radians(b[1] - a[1]) / 2) ** 2
        return 2 * 6371 * math.asin(min(1, math.sqrt(h)))

    frame = spark.createDataFrame(rows, "lat double, lon double, t long, n long")
    for reach in (120.0, 900.0, 15_000.0):
        found = {tuple(r)[:3]: r.n for r in nearby_sums(frame, "lat", "lon", "t", reach, 20, ["n"]).collect()}
        assert found == {a[:3]: sum(b[3] for b in rows if a[2] - 20 <= b[2] <= a[2] and km(a, b) <= reach) for a in rows}
