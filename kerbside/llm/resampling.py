"""Importance resampling: draw documents so that the sample resembles a target collection.

A document's features are its runs of one to ``longest`` consecutive words, hashed to buckets.
Smoothed bucket shares of the target against those of all documents give each feature a
gain, and the gains of a document's features add up to its weight.  Weights with Gumbel noise, made
from a seed and the document's id, order the documents; the first ones are the sample.

Texts repeat many lines.  A line break separates words, so a text is cut into lines, and the
features inside a line are worked out once for each distinct line.  For bucket counts they are
multiplied by the line's occurrences, and documents look up the weights of their
lines.  Runs that go on from one line to the next are added separately, text by text.

Weights and noise are whole thousandths, so sums don't depend on their order.
"""

from __future__ import annotations

import math
import uuid
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbside.operators.skew import DEFAULT_HOT_ROWS, MAX_HOT_KEYS, join_with_hot_keys
from kerbside.session import checkpoint_dir

BUCKETS = 10_000
LONGEST = 1
LEAST_WORDS = 20
PERCENT = 10
SEED = 2024
# Every ASCII character but digits and letters ends a word.
_WORD_CHARACTER = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
_PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or chr(c).isalnum() else 32 for c in range(256))


def plain_words(text: bytes) -> list[bytes]:
    """Words of UTF-8 text, with A-Z as a-z."""
    return text.translate(_PLAIN).split()


def line_features(text: bytes, longest: int, buckets: int) -> tuple[int, np.ndarray]:
    """The number of words in one line, and the bucket of each of its runs of words."""
    words = plain_words(text)
    runs = [zlib.crc32(w) for w in words]
    for n in range(2, longest + 1):
        runs += [zlib.crc32(b" ".join(words[k:k + n])) for k in range(len(words) - n + 1)]
    return len(words), np.array(runs, np.int64) % buckets


def crossing_features(text: bytes, longest: int, buckets: int) -> tuple[int, np.ndarray]:
    """The bucket of every run of words that begins in one line and ends in a later one; it adds no words."""
    lines = [plain_words(line) for line in text.split(b"\n")]
    words = [w for line in lines for w in line]
    line_of = [k for k, line in enumerate(lines) for _ in line]
    runs = [zlib.crc32(b" ".join(words[k:k + n])) for n in range(2, longest + 1)
            for k in range(len(words) - n + 1) if line_of[k] != line_of[k + n - 1]]
    return 0, np.array(runs, np.int64) % buckets


def _with_features(rows: DataFrame, features_of: Callable[[bytes, int, int], tuple[int, np.ndarray]], longest: int,
                   buckets: int) -> DataFrame:
    """``rows`` (key, times, text) as (key, times, n_words, features), features as little-endian 32-bit numbers."""
    key = rows.schema["key"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                found = [features_of(t.as_py(), longest, buckets) for t in part.column(2)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array([n for n, _ in found], pa.int64()),
                     pa.array([f.astype("<u4").tobytes() for _, f in found], pa.binary())], ["key", "times", "n_words", "features"])

    return rows.select("key", "times", F.col("text").cast("binary")).mapInArrow(
        run, f"key {key}, times long, n_words long, features binary")


def _weighed(stored: DataFrame, gain: np.ndarray) -> DataFrame:
    """(key, n_words, n_features, weight): each row's features summed up."""
    shared = stored.sparkSession.sparkContext.broadcast(gain)
    key = stored.schema["key"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = [np.frombuffer(f.as_buffer(), "<u4") for f in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([len(f) for f in features], pa.int64()),
                 pa.array([int(shared.value[f].sum()) for f in features], pa.int64())], ["key", "n_words", "n_features", "weight"])

    return stored.select("key", "n_words", "features").mapInArrow(run, f"key {key}, n_words long, n_features long, weight long")


def _counted(stored: DataFrame, buckets: int) -> np.ndarray:
    """Features by bucket over (times, features), each row counted ``times`` times."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for times, features in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                counts += times * np.bincount(np.frombuffer(features.as_buffer(), "<u4"), minlength=buckets)
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts[found])], ["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    for row in (stored.select("times", "features").mapInArrow(run, "bucket long, n long")
                .groupBy("bucket").agg(F.sum("n").alias("n")).collect()):
        counts[row.bucket] = row.n
    return counts


def _lines(text: Column) -> Column:
    """Lines that hold a word."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: line.rlike(_WORD_CHARACTER))


class Featured:
    """The distinct lines of a table's texts and the runs across its lines, stored with their features."""

    def __init__(self, docs: DataFrame, id_col: str, text_col: str, longest: int, buckets: int, path: str):
        spark = docs.sparkSession
        lines = (docs.select(F.explode(_lines(F.col(text_col))).alias("text")).groupBy("text")
                 .agg(F.count("*").alias("times")).withColumn("key", F.unhex(F.md5(F.col("text").cast("binary")))))
        _with_features(lines, line_features, longest, buckets).write.parquet(f"{path}/lines")
        self.lines = spark.read.parquet(f"{path}/lines")
        self.crossing = None
        if longest > 1:
            texts = docs.where(F.col(text_col).isNotNull()).select(
                F.col(id_col).alias("key"), F.lit(1).cast("long").alias("times"), F.col(text_col).alias("text"))
            _with_features(texts, crossing_features, longest, buckets).write.parquet(f"{path}/crossing")
            self.crossing = spark.read.parquet(f"{path}/crossing")
        self.counts = _counted(self.lines, buckets)
        if self.crossing is not None:
            self.counts += _counted(self.crossing, buckets)


def gains(raw: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of each bucket's share in the target against that in all texts."""
    s, t, buckets = int(raw.sum()), int(target.sum()), len(raw)
    return np.array([math.floor(1000 * math.log(float((b + 1) * (s + buckets)) / float((a + 1) * (t + buckets))))
                     for a, b in zip(raw.tolist(), target.tolist(), strict=True)], np.int64)


def noise(key: Column, seed: int) -> Column:
    """Thousandths of a Gumbel-distributed number that follows from the seed and a key."""
    h = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), key.cast("string")).cast("binary"), 256), 1, 8), 16, 10)
    return F.floor(-1000 * F.log(-F.log((h.cast("double") + 0.5) / 4294967296.0)))


def first_ranks(rows: DataFrame, most: int, path: str) -> DataFrame:
    """(key, rank) of the ``most`` rows with the highest scores, ties to smaller keys.

    Rows are dealt to tasks by ranges of scores; a rank is a row's place in its range after all
    rows of the ranges before, so no task sorts more than its share.
    """
    order = [F.desc("score"), F.asc("key")]
    (rows.select("key", "score").repartitionByRange(*order).withColumn("range", F.spark_partition_id())
     .write.parquet(path))
    dealt = rows.sparkSession.read.parquet(path)
    # One short row for each range.
    before = F.sum("n").over(Window.orderBy("range").rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("n")
    ranges = dealt.groupBy("range").agg(F.count("*").alias("n")).select("range", before.alias("before")).where(
        F.col("before") < most)
    return (dealt.join(F.broadcast(ranges), "range")
            .select("key", (F.col("before") + F.row_number().over(Window.partitionBy("range").orderBy(*order))).alias("rank"))
            .where(F.col("rank") <= most))


def resampled(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text",
              target_id_col: str = "item_id", target_text_col: str = "text", longest: int = LONGEST, buckets: int = BUCKETS,
              percent: int = PERCENT, least_words: int = LEAST_WORDS, seed: int = SEED,
              hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """(id, n_words, n_features, weight, score, rank) for every document; those not drawn have no rank.

    ``percent`` of the documents with at least ``least_words`` words are drawn.  Null, empty and blank texts have
    no features and weigh nothing.  Rows that share an id, a null one too, are parts of one
    document.  Without target texts the target's shares are all alike.  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    work = f"{checkpoint_dir(spark)}/resampling-{uuid.uuid4().hex}"
    own = Featured(docs, id_col, text_col, longest, buckets, f"{work}/documents")
    wanted = Featured(target, target_id_col, target_text_col, longest, buckets, f"{work}/target")
    gain = gains(own.counts, wanted.counts)

    placed = docs.select(F.col(id_col).alias("id"), F.explode_outer(_lines(F.col(text_col))).alias("line")).select(
        "id", F.unhex(F.md5(F.col("line").cast("binary"))).alias("key"))
    # At most (all lines / hot_rows) lines are hot, and the limit keeps their list short in any case.
    hot = own.lines.where(F.col("times") > hot_rows).orderBy(F.desc("times"), "key").limit(MAX_HOT_KEYS).select("key")
    parts = join_with_hot_keys(placed, _weighed(own.lines, gain), "key", hot, "left").drop("key")
    if own.crossing is not None:
        parts = parts.unionByName(_weighed(own.crossing, gain).withColumnRenamed("key", "id"))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("long")
    scored = parts.groupBy("id").agg(*(total(c).alias(c) for c in ("n_words", "n_features", "weight")))
    key = F.coalesce(F.col("id").cast("string"), F.lit(""))
    scored.withColumn("score", F.col("weight") + noise(key, seed)).write.parquet(f"{work}/scores")
    scored = spark.read.parquet(f"{work}/scores")

    long_enough = scored.where(F.col("n_words") >= least_words)
    ranks = first_ranks(long_enough.withColumnRenamed("id", "key"), percent * long_enough.count() // 100, f"{work}/ranges")
    return scored.join(ranks, F.col("id").eqNullSafe(F.col("key")), "left").select(
        "id", "n_words", "n_features", "weight", "score", F.col("rank").cast("long").alias("rank"))


def resampled_documents_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A tenth of the documents, drawn to resemble the benchmark."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return resampled(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")).select(
        F.col("id").alias("doc_id"), "n_features", "weight", "score", "rank")
