"""Benchmark passages inside documents, by a prefix-filtered join.

An item of a benchmark is cut into windows of consecutive words (an item shorter than
that is one window), and a document is contaminated if it holds a window's words in
order.  A document that contains a window contains each of its words, so it is enough to
join documents on one word of each window: the rarest, by word counts over
all documents.  A match fixes where the window would have to lie, and the document's words
there are compared with it at once, while the document is being read.  So texts are never
shuffled, however many windows are found.

Word counts are kept in a fixed number of hash buckets.  Two words sharing a bucket
only make the choice of a word less sharp; they can't change the result.

The windows are broadcast in blocks of at most ``BLOCK_WINDOWS``; a larger benchmark
takes a pass over the documents for each block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.session import computed_once

WINDOW_WORDS = 10
COUNT_BUCKETS = 1 << 16
BLOCK_WINDOWS = 200_000
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Every ASCII character but digits and letters ends a word.
_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def plain_words(text: Column) -> Column:
    """Words of a text with A-Z as a-z; null and blank texts have none."""
    text = F.coalesce(text, F.lit(""))
    # lower() also changes letters beyond ASCII, so it only serves texts without any.
    small = F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, _CAPITALS, _CAPITALS.lower()))
    return F.array_remove(F.split(small, _BETWEEN), "")


def word_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """(bucket, n): words of all documents by hash bucket."""
    return (docs.select(F.explode(plain_words(F.col(text_col))).alias("word"))
            .groupBy(F.pmod(F.xxhash64("word"), F.lit(COUNT_BUCKETS)).alias("bucket")).agg(F.count("*").alias("n")))


def benchmark_windows(items: DataFrame, counts: DataFrame, item_col: str = "item_id", text_col: str = "text",
                      window: int = WINDOW_WORDS) -> tuple[DataFrame, DataFrame]:
    """Distinct windows as (window, words, word, at), with their rarest word and its place, and (window, item).

    Items without words give no window, and rows with a null id none either.
    """
    words = items.where(F.col(item_col).isNotNull()).select(
        F.col(item_col).cast("string").alias("item"), plain_words(F.col(text_col)).alias("words")).where("size(words) > 0")
    cut = F.expr(f"transform(sequence(1, greatest(size(words) - {window} + 1, 1)), i -> slice(words, i, {window}))")
    cuts = computed_once(words.select("item", F.explode(cut).alias("words")).distinct())
    windows = computed_once(cuts.select("words").distinct().withColumn("window", F.monotonically_increasing_id()))
    # The last of several words is left out, so that every place has a word after it.
    places = (windows.select("window", F.posexplode("words").alias("at", "word"), F.size("words").alias("n"))
              .where((F.col("at") < F.col("n") - 1) | (F.col("n") == 1))
              .withColumn("bucket", F.pmod(F.xxhash64("word"), F.lit(COUNT_BUCKETS))))
    ranked = places.join(counts, "bucket", "left").groupBy("window").agg(
        F.min(F.struct(F.coalesce(counts["n"], F.lit(0)).alias("n"), "word", "at")).alias("rarest"))
    ranked = ranked.join(windows, "window").select("window", "words", "rarest.word", "rarest.at")
    return computed_once(ranked), cuts.join(windows, "words").select("window", "item")


def _hits(docs: DataFrame, windows: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, n_words, start, n, window): where a broadcast window lies in a document, and one row without one.

    A document's words are compared in place, next to the word that a window was looked up by.
    Only occurrences leave the scan, and the first place of each document, which tells its length.
    """
    placed = (docs.select(F.col(id_col).alias("id"), plain_words(F.col(text_col)).alias("words"))
              .select("id", "words", F.posexplode_outer("words").alias("pos", "word")))
    keyed = windows.select(F.col("word").alias("key"), "at", F.col("words").alias("wanted"), "window",
                           F.get("words", F.col("at") + 1).alias("after"))
    start, n = F.col("pos") - F.col("at"), F.size("wanted")
    # The next word is compared first, which settles nearly all places without cutting out a run.
    fits = ((F.col("word") == F.col("key")) & (F.col("after").isNull() | (F.col("after") == F.get("words", F.col("pos") + 1)))
            & (start >= 0) & (start + n <= F.size("words"))
            & (F.slice("words", F.greatest(start, F.lit(0)) + 1, n) == F.col("wanted")))
    return (placed.join(F.broadcast(keyed), fits, "left")
            .where(F.col("window").isNotNull() | (F.coalesce("pos", F.lit(0)) == 0))
            .select("id", F.size("words").alias("n_words"), start.alias("start"), n.alias("n"), "window"))


def benchmark_overlap(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      item_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW_WORDS,
                      block_windows: int = BLOCK_WINDOWS) -> DataFrame:
    """(id, n_words, n_hit, items, contaminated), one row for each id in ``docs``.

    ``n_hit`` counts the words inside any occurrence, ``items`` are the ids of the items with
    one, as sorted text.  Rows that share an id, a null one too, must share the text and count once.
    Null, empty and blank texts have no words.
    Other columns are ignored; without documents the result is empty, without items nothing is hit.
    """
    windows, owners = benchmark_windows(items, word_counts(docs, text_col), item_col, item_text_col, window)
    blocks = max(1, -(-windows.count() // block_windows))
    found = None
    for k in range(blocks):
        one = _hits(docs, windows.where(F.pmod("window", F.lit(blocks)) == k), id_col, text_col)
        found = one if found is None else found.unionByName(one)
    place = F.when(F.col("window").isNotNull(), F.struct("start", (F.col("start") + F.col("n")).alias("end"), "window"))
    found = computed_once(found.groupBy("id").agg(F.max("n_words").cast("long").alias("n_words"), F.collect_set(place).alias("hits")))
    covered = F.expr(
        "aggregate(sort_array(hits), struct(0 as n, 0 as upto), (a, s) -> struct("
        "a.n + greatest(s.end - greatest(s.start, a.upto), 0) as n, greatest(a.upto, s.end) as upto), a -> a.n)")
    named = (found.select("id", F.explode(F.array_distinct("hits.window")).alias("window")).join(owners, "window")
             .groupBy(F.col("id").alias("hit_id")).agg(F.sort_array(F.collect_set("item")).alias("items")))
    return found.join(named, F.col("id").eqNullSafe(F.col("hit_id")), "left").select(
        "id", "n_words", covered.cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"), (F.size("hits") > 0).alias("contaminated"))


def benchmark_overlap_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words of every document that repeat ten words of a benchmark item."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return benchmark_overlap(docs, items).select(
        F.col("id").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), "contaminated")
