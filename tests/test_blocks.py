"""Each building block on its own against its DuckDB restatement."""

from __future__ import annotations

import pytest

from kerbside.plans import blocks as b
from tests.conftest import assert_same_rows

CASES = [
    (b.load_tables, b.LOAD_TABLES_SQL), (b.csv_sink, b.CSV_SINK_SQL), (b.project, b.PROJECT_SQL),
    (b.derive_column, b.DERIVE_COLUMN_SQL), (b.filter_equals, b.FILTER_EQUALS_SQL),
    (b.filter_range, b.FILTER_RANGE_SQL), (b.filter_in, b.FILTER_IN_SQL),
    (b.filter_boolean, b.FILTER_BOOLEAN_SQL), (b.having, b.HAVING_SQL),
    (b.join_unit_key_rows, b.JOIN_UNIT_KEY_SQL), (b.join_three_way, b.JOIN_THREE_WAY_SQL),
    (b.exclude_groups_rows, b.EXCLUDE_GROUPS_SQL), (b.keep_top_values_rows, b.KEEP_TOP_VALUES_SQL),
    (b.group_count, b.GROUP_COUNT_SQL), (b.group_count_non_null, b.GROUP_COUNT_NON_NULL_SQL),
    (b.group_count_if, b.GROUP_COUNT_IF_SQL), (b.group_count_distinct, b.GROUP_COUNT_DISTINCT_SQL),
    (b.group_sum, b.GROUP_SUM_SQL), (b.collect_values, b.COLLECT_VALUES_SQL),
    (b.count_columns, b.COUNT_COLUMNS_SQL), (b.distinct_keys, b.DISTINCT_KEYS_SQL),
    (b.rank_top_n_makes, b.RANK_TOP_N_SQL), (b.rank_band_makes, b.RANK_BAND_SQL),
    (b.top_per_group_makes, b.TOP_PER_GROUP_SQL), (b.sort_desc, b.SORT_DESC_SQL),
    (b.top_k, b.TOP_K_SQL), (b.first_row, b.FIRST_ROW_SQL), (b.case_when, b.CASE_WHEN_SQL),
    (b.add_columns, b.ADD_COLUMNS_SQL), (b.extract_level, b.EXTRACT_LEVEL_SQL),
    (b.contains_text, b.CONTAINS_TEXT_SQL), (b.like_pattern, b.LIKE_PATTERN_SQL),
    (b.lenient_number, b.LENIENT_NUMBER_SQL),
]


@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_block_matches_sql(spark, request, which, run, sql):
    data_dir = request.getfixturevalue(which)
    assert assert_same_rows(run(spark, data_dir), sql, data_dir) > 0


def test_sort_desc_orders_rows(spark, sf001):
    counts = [r["person_rows"] for r in b.sort_desc(spark, sf001).collect()]
    assert counts == sorted(counts, reverse=True)
