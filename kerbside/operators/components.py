"""Connected components of a bipartite graph, as iterated DataFrame joins.

Items (for example crashes) are linked through shared attributes (for
example a vehicle).  Instead of materialising every item-item pair inside an
attribute group -- which is quadratic in the group size -- the graph is
contracted over its item-attribute links.  In each round every item joins the
one that comes first, in an order drawn anew for the round, among itself and all
items it shares an attribute with.  Items that joined the same one go on as one, and
attributes left with a single item drop out.  A fixed share of the linked items is
expected to go in each round whatever the graph's shape, long chains included, so all
rounds together move little more than the first two.  Afterwards the steps are followed back
to name each item's component by its smallest item.

An attribute shared by very many items, or an item with very many
attributes, is a hot key: its links are joined in place against broadcast rows
(``kerbside.operators.skew``).  Every round is written as
tables in the session's checkpoint folder and read back, so the lineage and
the optimizer's size estimates stay those of one round, and a lost executor
costs at most one round.  Tables of earlier rounds are removed once
they are no longer needed; only the final one is kept.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.operators.skew import DEFAULT_HOT_ROWS, MAX_HOT_KEYS, hot_keys, join_with_hot_keys
from kerbside.session import checkpoint_dir
from kerbside.sources.results import HadoopFiles


def min_label_components(edges: DataFrame, item: str, attribute: str,
                         max_rounds: int = 1000, hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """(item, component) where component is the smallest item linked to it.

    ``edges`` holds one row per (item, attribute) link; duplicates are
    allowed, and links with a NULL are left out.  Raises if links are left after ``max_rounds``
    rounds rather than returning a partial answer.
    """
    spark = edges.sparkSession
    base = f"{checkpoint_dir(spark)}/components-{uuid.uuid4().hex}"
    files = HadoopFiles(spark)

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{base}/{name}")
        return spark.read.parquet(f"{base}/{name}")

    def joined(rows: DataFrame, lookup: DataFrame, key: str, hot: DataFrame, how: str = "inner") -> DataFrame:
        return rows.join(lookup, key, how) if hot.isEmpty() else join_with_hot_keys(rows, lookup, key, hot, how)

    def busiest(counted: DataFrame, key: str) -> DataFrame:
        return counted.where(F.col("_n") > hot_rows).orderBy(F.desc("_n"), key).limit(MAX_HOT_KEYS).select(key)

    links = stored(edges.select(F.col(item).alias("_i"), F.col(attribute).alias("_a"))
                   .dropna().distinct(), "links-0")
    everything = links.select("_i").distinct()
    rounds = 0
    while True:
        place = F.struct(F.xxhash64("_i", F.lit(rounds)).alias("place"), F.col("_i").alias("to"))
        shared = stored(links.groupBy("_a").agg(F.min(place).alias("_first"), F.max(place).alias("_last"), F.count(F.lit(1)).alias("_n"))
                        .where(F.col("_first") != F.col("_last")).drop("_last"), f"shared-{rounds}")
        if shared.isEmpty():
            break
        if rounds == max_rounds:
            raise RuntimeError(f"components did not settle within {max_rounds} rounds")
        near = stored(joined(links, shared.drop("_n"), "_a", busiest(shared, "_a")), f"near-{rounds}")
        # Where an item goes, and its number of links.
        steps = stored(near.groupBy("_i").agg(F.min("_first")["to"].alias("_to"), F.count(F.lit(1)).alias("_n")), f"steps-{rounds}")
        links = stored(joined(near.select("_i", "_a"), steps.drop("_n"), "_i", busiest(steps, "_i"))
                       .select(F.col("_to").alias("_i"), "_a").distinct(), f"links-{rounds + 1}")
        files.delete(f"{base}/near-{rounds}")
        files.delete(f"{base}/shared-{rounds}")
        if rounds:
            files.delete(f"{base}/links-{rounds}")
        rounds += 1

    ends = None
    for number in reversed(range(rounds)):
        steps = spark.read.parquet(f"{base}/steps-{number}").select("_i", "_to")
        if ends is not None:
            onward = ends.select(F.col("_i").alias("_to"), F.col("_end"))
            steps = joined(steps, onward, "_to", hot_keys(steps, "_to", hot_rows), "left")
        end = F.col("_to") if ends is None else F.coalesce("_end", "_to")
        ends = stored(steps.select("_i", end.alias("_end")), f"ends-{number}")
        files.delete(f"{base}/steps-{number}")
        if number + 1 < rounds:
            files.delete(f"{base}/ends-{number + 1}")
    if ends is None:
        named = everything.withColumn("_l", F.col("_i"))
    else:
        smallest = ends.groupBy("_end").agg(F.min("_i").alias("_l"), F.count(F.lit(1)).alias("_n"))
        smallest = stored(smallest, "smallest")
        linked = joined(ends, smallest.drop("_n"), "_end", busiest(smallest, "_end")).select("_i", "_l")
        named = everything.join(linked, "_i", "left").select("_i", F.coalesce("_l", "_i").alias("_l"))
    return stored(named, "components").select(F.col("_i").alias(item), F.col("_l").alias("component"))
