"""Properties: lenient readings agree with a plain-Python reading on many
generated strings, and results do not depend on row order or partitioning."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kerbside.functions.labels import age_band, damage_level, normalized_vin
from kerbside.functions.numbers import lenient_double, lenient_int
from kerbside.operators.relational import exclude_groups
from kerbside.plans import core
from kerbside.sources.extract import Extract

NUMERAL = re.compile(r"^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$")

# Text pieces that make up generated cells: digits, signs, points, spaces,
# tabs and letters.
PIECES = st.lists(st.sampled_from(["0", "1", "7", "12", "+", "-", ".", " ", "\t", "NA", "x", ""]),
                  max_size=5).map("".join)


def python_int(text):
    if text is None:
        return None
    m = NUMERAL.match(text)
    return int(m.group(1)) if m else None


def python_double(text):
    if text is None or not NUMERAL.match(text):
        return None
    return float(text.strip())


def python_level(text):
    if text is None:
        return None
    m = re.search(r"[0-9]+", text)
    return int(m.group(0)) if m else None


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(st.none(), PIECES), min_size=1, max_size=40))
def test_lenient_readings_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = df.select("v", lenient_int("v").alias("i"), lenient_double("v").alias("d"),
                    damage_level("v").alias("l")).collect()
    for row in got:
        assert row["i"] == python_int(row["v"])
        assert row["d"] == python_double(row["v"])
        assert row["l"] == python_level(row["v"])


def test_age_band_and_vin_rules(spark):
    # Made-up ages and VINs covering the edges of each rule.
    ages = ["0", "1", "9", "10", "110", "111", " 30", "30.0", "NA", None, "999"]
    bands = [r[0] for r in spark.createDataFrame([(a,) for a in ages], "a string")
             .select(age_band("a")).collect()]
    assert bands == ["UNKNOWN", "0-9", "0-9", "10-19", "110-119", "UNKNOWN", "UNKNOWN",
                     "UNKNOWN", "UNKNOWN", "UNKNOWN", "UNKNOWN"]
    vins = [" 1hgcm82633a004352 ", "1HGCM82633A00435", "UNKNOWN", None, "1HGCM82633A00435!"]
    got = [r[0] for r in spark.createDataFrame([(v,) for v in vins], "v string")
           .select(normalized_vin("v")).collect()]
    assert got == ["1HGCM82633A004352", None, None, None, None]


def test_results_do_not_depend_on_partitioning(spark, odd):
    e = Extract(spark, odd)
    baseline = sorted(core.speeding_makes(e.unit_charges, e.crash_persons, e.crash_units)
                      .collect(), key=str)
    for partitions in (1, 3, 17):
        shuffled_p = e.crash_persons.repartition(partitions).orderBy(F.rand(partitions))
        shuffled_u = e.crash_units.repartition(partitions)
        shuffled_c = e.unit_charges.repartition(partitions)
        again = core.speeding_makes(shuffled_c, shuffled_p, shuffled_u).collect()
        assert sorted(again, key=str) == baseline
    ranked = core.fatal_no_airbag_makes(e.crash_persons, e.crash_units).collect()
    for partitions in (1, 5):
        assert core.fatal_no_airbag_makes(e.crash_persons.repartition(partitions),
                                          e.crash_units.repartition(partitions)).collect() == ranked


def test_exclude_groups_equals_not_in(spark, odd):
    persons = Extract(spark, odd).crash_persons
    female = persons.where(F.col("PRSN_GNDR_ID") == "FEMALE")
    flagged = {r[0] for r in female.select("CRASH_ID").collect()}
    expected = [r for r in persons.collect() if r["CRASH_ID"] is not None
                and r["CRASH_ID"] not in flagged]
    for hot_rows in (1_000_000, 20):
        kept = exclude_groups(persons, "CRASH_ID", female, hot_rows=hot_rows).collect()
        assert sorted(kept, key=str) == sorted(expected, key=str)
