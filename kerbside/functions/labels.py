"""Parsing the coded labels of the extract."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbside.functions.numbers import is_digits, trimmed


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def damage_level(c: Column | str) -> Column:
    """First run of digits in a damage-scale label as an int.

    ``'DAMAGED 7 HIGHEST'`` gives 7; ``'NO DAMAGE'``, ``'NA'`` and NULL give NULL.
    """
    digits = F.regexp_extract(_col(c), r"([0-9]+)", 1)
    return F.when(digits != "", digits.try_cast("int"))


def normalized_vin(c: Column | str) -> Column:
    """VIN trimmed and upper-cased, or NULL when it is not 17 letters/digits."""
    vin = F.upper(trimmed(c))
    return F.when(vin.rlike(r"^[A-Z0-9]{17}\z"), vin)


def age_band(age: Column | str) -> Column:
    """Ten-year band of an age held as text: ``'30-39'``, or ``'UNKNOWN'``.

    Only digit-only ages from 1 to 110 have a band; 0, 999, ``'NA'`` and
    NULL are unknown.
    """
    age = _col(age)
    value = F.when(is_digits(age), age.try_cast("int"))
    low = F.floor(value / 10) * 10
    return F.when(
        value.between(1, 110),
        F.concat(low.cast("string"), F.lit("-"), (low + 9).cast("string")),
    ).otherwise(F.lit("UNKNOWN"))


def normalized_charge(c: Column | str) -> Column:
    """Charge text trimmed, inner white space runs collapsed, upper-cased."""
    return F.upper(F.regexp_replace(trimmed(c), r"\s+", " "))


def test_result(c: Column | str) -> Column:
    """Alcohol or drug test result folded to POSITIVE, NEGATIVE or OTHER."""
    folded = F.upper(trimmed(c))
    return (F.when(folded == "POSITIVE", "POSITIVE")
            .when(folded == "NEGATIVE", "NEGATIVE")
            .otherwise("OTHER"))
