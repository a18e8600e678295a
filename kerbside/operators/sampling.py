"""Reproducible stratified sampling with an exact sample size per stratum.

Every row gets a pseudo-random number ``u`` in [0, 1) from a hash of its
values and the seed, so the same input and seed give the same sample on any
cluster layout.  A stratum of ``n`` rows gets ``k = round(fraction * n)``
rows: the ``k`` with the smallest ``u``.

Finding the k smallest of a stratum does not need the stratum in one task
(a stratum may hold a third of all rows).  Following the scalable
simple-random-sampling scheme of Meng (ICML 2013), two thresholds
``q1 < fraction < q2`` are derived from ``n``: rows with ``u < q1`` are
taken at once, rows with ``u >= q2`` are dropped at once, and only the few
rows in between -- O(sqrt(n)) per stratum -- are ranked to fill the sample
up to exactly ``k``.  In the rare case the thresholds miss (probability
below ``1e-9`` per stratum), that stratum alone is ranked in full, so the
size is always exact.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbside.operators.skew import DEFAULT_HOT_ROWS, split_hot_join
from kerbside.session import computed_once

# Most strata whose thresholds are broadcast: a few short columns each.
BROADCAST_STRATA = 100_000
_TWO_63 = float(2 ** 63)


def uniform_hash(columns, seed: int) -> F.Column:
    """A number in [0, 1) that is a fixed function of the row and the seed."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in columns])
    return (F.abs(h.cast("double")) / F.lit(_TWO_63)).cast("double")


def _thresholds(fraction: float, failure: float = 1e-9):
    """Functions of n giving the accept and reject thresholds q1 and q2."""
    log_term = -math.log(failure)

    def q1(n: F.Column) -> F.Column:
        g = F.lit(log_term) / n
        return F.greatest(F.lit(0.0), F.lit(fraction) + g - F.sqrt(g * g + F.lit(3.0 * fraction) * g))

    def q2(n: F.Column) -> F.Column:
        g = F.lit(2.0 * log_term / 3.0) / n
        return F.least(F.lit(1.0), F.lit(fraction) + g + F.sqrt(g * g + F.lit(2.0 * fraction) * g))

    return q1, q2


def stratified_sample(df: DataFrame, stratum: str, fraction: float, seed: int,
                      hot_rows: int = DEFAULT_HOT_ROWS,
                      broadcast_strata: int = BROADCAST_STRATA) -> DataFrame:
    """Exactly ``round(fraction * n)`` rows of each stratum of ``n`` rows.

    The full table is scanned once to size the strata and once to keep the
    rows below the reject threshold, which are stored; ranking touches only the
    waitlist.  NULL is a stratum of its own.  Up to ``broadcast_strata`` strata
    have their thresholds sent to every task, so that no full row is shuffled.
    Beyond that they are joined, those of more than ``hot_rows`` rows in place
    (``kerbside.operators.skew``).
    """
    columns = df.columns
    q1, q2 = _thresholds(fraction)
    # A NULL-safe key for the stratum: a NULL marker followed by the value.
    key = F.concat(F.when(F.col(stratum).isNull(), F.lit("0")).otherwise(F.lit("1")),
                   F.coalesce(F.col(stratum).cast("string"), F.lit("")))
    scored = df.select("*", key.alias("_s"), uniform_hash(columns, seed).alias("_u"))
    sizes = computed_once(
        scored.groupBy("_s").agg(F.count(F.lit(1)).alias("_n"))
        .select("_s", q1(F.col("_n")).alias("_q1"), q2(F.col("_n")).alias("_q2"),
                F.round(F.col("_n") * F.lit(fraction)).cast("bigint").alias("_k")))
    if sizes.count() <= broadcast_strata:
        matched = scored.join(F.broadcast(sizes), "_s")
    else:
        matched = split_hot_join(scored, sizes, "_s", "inner", hot_rows)
    candidates = computed_once(matched.where(F.col("_u") < F.col("_q2")))
    tally = candidates.groupBy("_s", "_k").agg(
        F.count_if(F.col("_u") < F.col("_q1")).alias("_a"),
        F.count(F.lit(1)).alias("_c"))
    fits = (F.col("_a") <= F.col("_k")) & (F.col("_c") >= F.col("_k"))
    good = tally.where(fits).select("_s", "_a")
    graded = candidates.join(good, "_s")
    accepted = graded.where(F.col("_u") < F.col("_q1"))
    by_u = Window.partitionBy("_s").orderBy("_u", *columns)
    filled = (graded.where(F.col("_u") >= F.col("_q1"))
              .withColumn("_r", F.row_number().over(by_u))
              .where(F.col("_r") <= F.col("_k") - F.col("_a")))
    # Strata where the thresholds missed (or that had no candidate): rank in full.
    missed = sizes.join(good, "_s", "left_anti").where(F.col("_k") > 0)
    sample = accepted.select(*columns).unionByName(filled.select(*columns))
    if missed.isEmpty():
        return sample
    redone = (scored.join(missed.select("_s", "_k"), "_s")
              .withColumn("_r", F.row_number().over(by_u)).where(F.col("_r") <= F.col("_k")))
    return sample.unionByName(redone.select(*columns))
