"""Crash components against a brute-force union-find, and crash hotspots."""

from __future__ import annotations

import re
from collections import defaultdict
from datetime import datetime

import pytest

from kerbside.operators.components import min_label_components
from kerbside.plans import linkage
from kerbside.sources.extract import Extract


def _union_find_components(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_attr = defaultdict(list)
    for item, attr in pairs:
        find(item)
        by_attr[attr].append(item)
    for items in by_attr.values():
        for other in items[1:]:
            a, b = find(items[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for item in parent:
        groups[find(item)].append(item)
    return {i: (min(g), len(g)) for g in groups.values() for i in g}


def test_chain_and_star_components(spark):
    # Made-up links: a chain a-b-c-d through shared attributes, a star, a loner.
    edges = [("d", "x1"), ("c", "x1"), ("c", "x2"), ("b", "x2"), ("b", "x3"), ("a", "x3"),
             ("s1", "hub"), ("s2", "hub"), ("s3", "hub"), ("s3", "hub"), ("z", "alone")]
    df = spark.createDataFrame(edges, "item string, attr string")
    expected = {"a": "a", "b": "a", "c": "a", "d": "a", "s1": "s1", "s2": "s1", "s3": "s1", "z": "z"}
    got = {r["item"]: r["component"] for r in min_label_components(df, "item", "attr").collect()}
    assert got == expected
    # the same with every key treated as hot, so the broadcast path is used
    hot = {r["item"]: r["component"]
           for r in min_label_components(df, "item", "attr", hot_rows=0).collect()}
    assert hot == expected


def test_long_chain_settles_to_its_smallest_item(spark):
    # Made-up chain n000 - n001 - ... - n199 linked through attributes, in
    # shuffled order, plus a reversed-order chain.
    import random
    items = [f"n{i:03d}" for i in range(200)]
    edges = [(items[i], f"a{i}") for i in range(199)] + [(items[i + 1], f"a{i}") for i in range(199)]
    edges += [(f"r{i:03d}", f"b{i}") for i in range(50)] + [(f"r{i - 1:03d}", f"b{i}") for i in range(1, 50)]
    random.Random(5).shuffle(edges)
    df = spark.createDataFrame(edges, "item string, attr string")
    got = {r["item"]: r["component"] for r in min_label_components(df, "item", "attr").collect()}
    assert all(got[i] == "n000" for i in items)
    assert all(got[f"r{i:03d}"] == "r000" for i in range(50))


def test_rounds_do_not_grow_with_the_length_of_a_chain(spark):
    # Made-up chain 0 - 80 - 79 - ... - 1, whose smallest item is farthest from the next one.
    items = [0, *range(80, 0, -1)]
    edges = [(i, k) for k, pair in enumerate(zip(items, items[1:])) for i in pair]
    df = spark.createDataFrame(edges, "item long, attr long")
    got = {tuple(r) for r in min_label_components(df, "item", "attr", max_rounds=16).collect()}
    assert got == {(i, 0) for i in items}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_vin_components_match_union_find(spark, request, which):
    data_dir = request.getfixturevalue(which)
    units = Extract(spark, data_dir).crash_units
    got, hot = ({r["CRASH_ID"]: (r["component_id"], r["component_size"])
                 for r in linkage.vin_crash_components(units, n).collect()} for n in (1_000_000, 2))
    # The same with nearly every component treated as hot.
    assert hot == got
    pairs = []
    for r in units.select("CRASH_ID", "VIN").collect():
        vin = (r["VIN"] or "").strip().upper()
        if re.fullmatch(r"[A-Z0-9]{17}", vin):
            pairs.append((r["CRASH_ID"], vin))
    assert got == _union_find_components(pairs)


def _reports(spark, places):
    """Made-up reports: one crash for each (lat, lon, deaths)."""
    rows = [(f"c{i}", i, 1, datetime(2020, 1, 1), "SUBMITTED", lat and float(lat), lon and float(lon), int(deaths))
            for i, (lat, lon, deaths) in enumerate(places)]
    return spark.createDataFrame(rows, "CRASH_ID string, REPORT_SEQ long, REPORT_VERSION int, RECEIVED_TS timestamp,"
                                 " RPT_STATUS string, LATITUDE double, LONGITUDE double, TOT_DEATH_CNT int")


def test_location_clusters_find_spots_and_whole_corridors(spark):
    scattered = [(-40 + i, -100 + 2.0 * j, 0) for i in range(20) for j in range(20)]
    town = [(10.0 + k % 5 * 0.01, 20.0, k % 4 == 0) for k in range(40)]
    # A road of about 110 km along the 180th meridian's crossing.
    road = [(30.0, (179.5 + k * 0.01 + 180) % 360 - 180, 0) for k in range(115)]
    missing = [(None, None, 1), (0.0, 0.0, 1), (95.0, 10.0, 1)] * 50
    rows = linkage.crash_location_clusters(_reports(spark, scattered + town + road + missing)).collect()
    assert [(r.crashes, r.fatal_crashes) for r in rows] == [(115, 0), (40, 10)]
    assert abs(abs(rows[0].center_lon) - 180) < 0.2 and 40 < rows[0].reach_km < 65 and rows[0].cells >= 8
    assert abs(rows[1].center_lat - 10.02) < 0.001 and rows[1].reach_km < 15 and rows[1].fatal_share == 0.25


def test_even_scatter_and_empty_tables_have_no_clusters(spark):
    even = [(-40 + i, -100 + 2.0 * j, 0) for i in range(20) for j in range(20)]
    assert linkage.crash_location_clusters(_reports(spark, even)).collect() == []
    assert linkage.crash_location_clusters(_reports(spark, even).where("false")).collect() == []


def test_location_clusters_of_the_register(spark, sf001):
    rows = linkage.crash_location_clusters(Extract(spark, sf001).reports).collect()
    print("hotspots", len(rows), rows[:3])
    assert all(r.crashes >= r.fatal_crashes and r.cells >= 1 for r in rows)
