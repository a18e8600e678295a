"""Sets of items that occur together in many baskets, of any size and exact.

Baskets with the same items are first merged into one counted row, so the work follows
the distinct baskets, not all of them.  Sets then grow one item at a time, in the items'
order: a row holds a frequent set and the items that its baskets have after it, with the
number of those baskets.  Rows that agree in both are merged again after every step.  Only
frequent sets are extended, and each set is reached in one way, so none is counted twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.session import computed_once


def _merged(rows: DataFrame, keys: list[str], counts: list[str]) -> DataFrame:
    return rows.groupBy(*keys).agg(*(F.sum(c).alias(c) for c in counts))


def frequent_sets(baskets: DataFrame, items: str, counts: list[str], frequent: Column) -> DataFrame:
    """(items, *counts) of every non-empty set of items for which ``frequent`` holds.

    ``baskets`` has an array of distinct, non-null ``items`` for each basket, and whole numbers
    ``counts`` that are summed over the baskets having all items of a set.  ``frequent`` is a
    condition on those sums that can't hold for a set without holding for all its subsets,
    such as a least count.  The arrays of the result are sorted.
    """
    merged = _merged(baskets.withColumn("_rest", F.array_sort(items)), ["_rest"], counts)
    single = _merged(merged.select(F.explode("_rest").alias("item"), *counts), ["item"], counts).where(frequent).select("item")
    # Rare items can't be part of any result, and without them many more baskets are alike.
    numbered = computed_once(merged.withColumn("_basket", F.monotonically_increasing_id()))
    kept = (numbered.select("_basket", F.explode("_rest").alias("item")).join(F.broadcast(single), "item", "left_semi")
            .groupBy("_basket").agg(F.array_sort(F.collect_list("item")).alias("_rest")))
    rows = kept.join(numbered.drop("_rest"), "_basket").withColumn("_set", F.array().cast("array<string>"))
    rows = _merged(rows, ["_set", "_rest"], counts)
    found = None
    while True:
        grown = rows.select("_set", "_rest", *counts, F.posexplode("_rest").alias("_at", "_item")).select(
            F.concat("_set", F.array("_item")).alias("_set"),
            F.slice("_rest", F.col("_at") + 2, F.size("_rest")).alias("_rest"), *counts)
        grown = computed_once(_merged(grown, ["_set", "_rest"], counts))
        level = computed_once(_merged(grown, ["_set"], counts).where(frequent))
        found = level if found is None else found.unionByName(level)
        if level.isEmpty():
            return found.withColumnRenamed("_set", items).select(items, *counts)
        rows = grown.where(F.size("_rest") > 0).join(level.select("_set"), "_set", "left_semi")
