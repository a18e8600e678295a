"""DuckDB spellings of the lenient readings, for the SQL restatements.

The SQL constant next to each analysis restates its result in DuckDB over
tables registered under their own names.  These helpers keep the lenient
number rules identical to ``kerbside.functions`` in that SQL.
"""

from __future__ import annotations

DECIMAL_NUMERAL = r"'^\s*[+-]?[0-9]+(\.[0-9]*)?\s*$'"


def sql_int(column: str) -> str:
    """Integer value of a trimmed decimal numeral, else NULL."""
    return (f"(CASE WHEN regexp_matches({column}, {DECIMAL_NUMERAL}) THEN "
            f"TRY_CAST(regexp_extract({column}, '^\\s*([+-]?[0-9]+)', 1) AS BIGINT) END)")


def sql_double(column: str) -> str:
    """Value of a trimmed decimal numeral as a double, else NULL."""
    return (f"(CASE WHEN regexp_matches({column}, {DECIMAL_NUMERAL}) THEN "
            f"TRY_CAST(trim({column}) AS DOUBLE) END)")


def sql_death(column: str) -> str:
    """Death flag: the text reads as integer value 1 (never NULL)."""
    return f"coalesce({sql_int(column)} = 1, false)"


def sql_level(column: str) -> str:
    """First run of digits of a damage label as an integer, else NULL."""
    return (f"(CASE WHEN regexp_extract({column}, '([0-9]+)', 1) <> '' THEN "
            f"TRY_CAST(regexp_extract({column}, '([0-9]+)', 1) AS INTEGER) END)")


def sql_age_band(column: str) -> str:
    """Ten-year age band of a digits-only age from 1 to 110, else UNKNOWN."""
    value = (f"(CASE WHEN regexp_matches({column}, '^[0-9]+$') "
             f"THEN TRY_CAST({column} AS INTEGER) END)")
    low = f"(CAST(floor({value} / 10) AS INTEGER) * 10)"
    return (f"(CASE WHEN {value} BETWEEN 1 AND 110 THEN "
            f"CAST({low} AS VARCHAR) || '-' || CAST({low} + 9 AS VARCHAR) "
            f"ELSE 'UNKNOWN' END)")


def sql_current_reports(table: str = "crash_reports") -> str:
    """Current report per crash: latest version, then latest receipt, then
    highest sequence; crashes whose latest delivery is VOID drop out."""
    return f"""(SELECT * EXCLUDE (_rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY CRASH_ID
            ORDER BY REPORT_VERSION DESC, RECEIVED_TS DESC, REPORT_SEQ DESC) AS _rn
        FROM {table}) WHERE _rn = 1 AND RPT_STATUS <> 'VOID')"""
