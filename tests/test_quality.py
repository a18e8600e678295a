"""Data-quality checks against their DuckDB restatements."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from kerbside.plans import quality as q
from kerbside.sources.extract import Extract
from tests.conftest import assert_same_rows

CASES = [
    ("persons_validation_quarantine",
     lambda e: q.validate_persons(e.crash_persons, e.crash_units),
     q.PERSONS_VALIDATION_QUARANTINE_SQL),
    ("units_validation_quarantine", lambda e: q.validate_units(e.crash_units),
     q.UNITS_VALIDATION_QUARANTINE_SQL),
    ("charges_orphan_check", lambda e: q.charges_orphan_check(e.unit_charges, e.crash_units),
     q.CHARGES_ORPHAN_CHECK_SQL),
    ("unit_key_duplicates", lambda e: q.unit_key_duplicates(e.crash_units),
     q.UNIT_KEY_DUPLICATES_SQL),
    ("exact_duplicate_rows", q.exact_duplicate_counts, q.EXACT_DUPLICATE_ROWS_SQL),
    ("column_fill_counts", q.extract_column_fill_counts, q.COLUMN_FILL_COUNTS_SQL),
    ("lenient_number_audit", q.extract_lenient_number_audit, q.LENIENT_NUMBER_AUDIT_SQL),
    ("damage_level_parse", lambda e: q.damage_level_parse(e.crash_units),
     q.DAMAGE_LEVEL_PARSE_SQL),
    ("person_unit_join", lambda e: q.person_unit_join(e.crash_persons, e.crash_units),
     q.PERSON_UNIT_JOIN_SQL),
]


@pytest.mark.parametrize("name,build,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, name, build, sql):
    data_dir = request.getfixturevalue(which)
    assert assert_same_rows(build(Extract(spark, data_dir)), sql, data_dir) > 0


def test_expand_copies_spreads_large_groups(spark):
    df = spark.createDataFrame([("a", 7), ("b", 1), ("c", 25)], "k string, n int")
    out = q.expand_copies(df, F.col("n"), chunk=4)
    counts = {r["k"]: r["count"] for r in out.groupBy("k").count().collect()}
    assert counts == {"a": 7, "b": 1, "c": 25}
