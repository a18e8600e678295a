"""Shards of bounded size by extendible hashing.

A document's address is a hash of its id.  A directory lists the first bits of
addresses; at first all share one shard, and only a shard over the byte limit is
split, on the next bit.  So shards have prefixes of different lengths, each within the limit,
and a document's shard follows from its address alone.

The directory is worked out from bytes summed by address prefix, a few bits beyond the
expected depth at once; only prefixes still too large then are looked at more closely.
Documents are then read once more, looked up in the directory, and written shard by shard.
Rows of one id share an address.  Where they are over the limit together, they
are told apart by further bits that count the rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.session import checkpoint_dir, computed_once

SHARD_BYTES = 16 << 20
# Bits resolved at once beyond those that shards of equal size would need.
SPARE_BITS = 2
_MOST_BITS = 60
# Directories of up to this many entries of 12 bytes are sent to all tasks.
SENT_ENTRIES = 4_000_000
# The folder column of stored shards.
SHARD = "shard_prefix"


def _prefix(bits: int) -> Column:
    return F.shiftrightunsigned("address", 64 - bits) if bits else F.lit(0).cast("long")


def _level(sized: DataFrame, done: int, bits: int, limit: int) -> DataFrame:
    """(slot, depth) for each prefix of ``bits`` bits that occurs.

    ``depth`` is the length of the shortest prefix, longer than ``done``, that is within the limit, and null if none is;
    a single address always is.
    """
    slots = sized.groupBy(_prefix(bits).alias("slot")).agg(
        F.sum("bytes").alias("bytes"), F.min("address").alias("low"), F.max("address").alias("high"))
    first = done + 1 if done else 0
    levels = slots.select("slot", "bytes", "low", "high", F.explode(F.sequence(F.lit(first), F.lit(bits))).alias("depth"))
    shared = F.expr(f"shiftrightunsigned(slot, {bits} - depth)")
    fitting = (levels.groupBy("depth", shared.alias("prefix"))
               .agg(F.sum("bytes").alias("bytes"), F.min("low").alias("low"), F.max("high").alias("high"))
               .where((F.col("bytes") <= limit) | (F.col("low") == F.col("high"))).select("depth", "prefix"))
    found = (levels.select("slot", "depth", shared.alias("prefix")).join(fitting, ["depth", "prefix"])
             .groupBy("slot").agg(F.min("depth").alias("depth")))
    return slots.select("slot").join(found, "slot", "left")


def _looked_up(rows: DataFrame, level: DataFrame, bits: int) -> DataFrame:
    """``rows`` with the ``depth`` that a level of the directory has for their address."""
    return rows.withColumn("slot", _prefix(bits)).join(level, "slot", "left").drop("slot")


def place_in_shards(docs: DataFrame, id_col: str = "doc_id", shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """(document, bytes, shard) for every row of ``docs``; ``document`` holds all its columns.

    ``bytes`` is the row's length as JSON, so that all columns count.  ``shard`` is the address prefix as binary
    digits, empty if one shard holds everything.  A null id is an id like others.  A single row over the limit
    has a shard for itself.  An empty table gives an empty result.  ``docs`` is read more than
    once and must hold the same rows in the same order each time, as stored tables do.
    """
    rows = docs.select(F.struct("*").alias("document"), F.col(id_col).alias("id"),
                       F.monotonically_increasing_id().alias("row"))
    rows = rows.withColumn("bytes", F.octet_length(F.to_json("document")).cast("long"))
    sizes = computed_once(rows.select("id", "row", "bytes"))
    total = sizes.agg(F.sum("bytes")).head()[0] or 0
    # At most total / shard_bytes ids can be over the limit.
    spread = computed_once(sizes.groupBy("id").agg(F.sum("bytes").alias("all"), F.count("*").alias("n"))
                           .where((F.col("all") > shard_bytes) & (F.col("n") > 1)).select(F.col("id").alias("wide"), F.lit(True).alias("split")))
    few = spread.count() <= SENT_ENTRIES

    def addressed(some: DataFrame) -> DataFrame:
        wide = F.broadcast(spread) if few else spread
        return (some.join(wide, F.col("id").eqNullSafe(F.col("wide")), "left")
                .withColumn("address", F.when(F.col("split"), F.xxhash64("id", "row")).otherwise(F.xxhash64("id")))
                .drop("wide", "split", "row", "id"))

    rest, placed = addressed(sizes), addressed(rows).withColumn("found", F.lit(None).cast("int"))
    done, bits = 0, min(_MOST_BITS, max(0, (total // shard_bytes).bit_length()) + SPARE_BITS)
    while True:
        level = computed_once(_level(rest, done, bits, shard_bytes))
        known = level.where("depth is not null")
        known = F.broadcast(known) if known.count() <= SENT_ENTRIES else known
        placed = _looked_up(placed, known, bits).withColumn("found", F.coalesce("found", "depth")).drop("depth")
        if bits == _MOST_BITS or level.where("depth is null").isEmpty():
            break
        rest = rest.withColumn("slot", _prefix(bits)).join(level.where("depth is null").select("slot"), "slot", "left_semi").drop("slot")
        done, bits = bits, min(_MOST_BITS, bits + 3 * SPARE_BITS)
    digits = F.lpad(F.bin("address"), 64, "0")
    return placed.select("document", "bytes", F.substring(digits, F.lit(1), F.coalesce("found", F.lit(_MOST_BITS))).alias("shard"))


def write_shards(docs: DataFrame, path: str, id_col: str = "doc_id", shard_bytes: int = SHARD_BYTES) -> None:
    """Store ``docs`` as Parquet under ``path``, one folder with one file for each shard.

    Texts are shuffled once.  A column of ``docs`` called ``shard_prefix`` is replaced by the shard's.
    """
    placed = place_in_shards(docs, id_col, shard_bytes).repartition("shard")
    kept = [c for c in docs.columns if c.lower() != SHARD]
    placed.select(*(F.col("document")[c].alias(c) for c in kept), F.col("shard").alias(SHARD)).write.partitionBy(SHARD).parquet(path)


def read_shards(spark: SparkSession, path: str, schema) -> DataFrame:
    """The stored documents, with ``schema`` as that of the documents written, and their ``shard_prefix``."""
    fields = [f for f in schema if f.name.lower() != SHARD]
    stored = spark.read.schema(type(schema)(fields).add(SHARD, "string")).parquet(path)
    return stored.withColumn(SHARD, F.coalesce(SHARD, F.lit("")))


def document_shards_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents in shards; the shard and size of each, read back."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    path = f"{checkpoint_dir(spark)}/shards-{uuid.uuid4().hex}"
    write_shards(docs, path)
    return read_shards(spark, path, docs.schema).select(
        "doc_id", F.octet_length(F.to_json(F.struct(*docs.columns))).cast("long").alias("bytes"),
        F.col(SHARD).alias("shard"), F.length(SHARD).alias("depth"))
