"""Numbers held as text.

The extract stores counts, ages and flags as strings such as ``'1'``,
``' 1'``, ``'1.0'``, ``'NA'`` or ``''``.  A value reads as a number when,
trimmed of white space, it is a decimal numeral: an optional sign, digits and
an optional fraction.  Anything else reads as NULL instead of failing the
query, which is what ANSI casts would do.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A trimmed decimal numeral: optional sign, digits, optional fraction.
DECIMAL_NUMERAL = r"^\s*[+-]?[0-9]+(\.[0-9]*)?\s*$"
# Its integer part, with the sign.
INTEGER_PART = r"^\s*([+-]?[0-9]+)"
# Only digits, nothing else (no space, sign or point).
DIGITS_ONLY = r"^[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c: Column | str) -> Column:
    """Text without white space around it: spaces, tabs and line breaks."""
    return F.btrim(_col(c), F.lit(" \t\n\x0b\f\r"))


def is_decimal_numeral(c: Column | str) -> Column:
    """True when the text reads as a decimal numeral; NULL for NULL input."""
    return _col(c).rlike(DECIMAL_NUMERAL)


def lenient_int(c: Column | str) -> Column:
    """Integer value of a decimal numeral, fraction dropped; else NULL."""
    c = _col(c)
    return F.when(
        is_decimal_numeral(c),
        F.regexp_extract(c, INTEGER_PART, 1).try_cast("bigint"),
    )


def lenient_double(c: Column | str) -> Column:
    """Value of a decimal numeral as a double; else NULL."""
    c = _col(c)
    return F.when(is_decimal_numeral(c), trimmed(c).try_cast("double"))


def is_death(c: Column | str) -> Column:
    """Person-level death flag: the count reads as integer value 1.

    NULL and unreadable text give false, never NULL, so the flag can be
    summed or maxed safely.
    """
    return F.coalesce(lenient_int(c) == 1, F.lit(False))


def is_digits(c: Column | str) -> Column:
    """True when the text is only digits."""
    return _col(c).rlike(DIGITS_ONLY)
