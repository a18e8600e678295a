"""Quality rules: a likelihood ratio between trusted and raw text, and plain counts.

Words and pairs of neighbouring words are hashed to buckets.  Their counts over all documents and
over trusted ones give two multinomials.  A document's verdict is the mean, over its words and pairs,
of the logarithm of trusted against raw probability: it is kept if that mean reaches
``LEAST_RATIO``, which is the same for every document and every run.  Two plain rules come
before it: a least number of words and a largest share of words in repeated runs of five.

Texts are read once.  What they leave is a row of counts and a two-byte number for each word, from
which the pairs follow.  These rows, never texts, are joined to the labels.

The trusted documents are all that are labelled as good; the raw counts cover every document.
"""

from __future__ import annotations

import math
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.session import checkpoint_dir

# Buckets for words, and as many again for pairs.
BUCKETS = 1 << 13
LEAST_RATIO = -0.15
LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20
RUN_WORDS = 5
_WHITE_SPACE = " \t\n\x0b\x0c\r"


def _words(text: Column) -> Column:
    """Runs of characters other than ASCII white space; null and blank texts have none."""
    bare = F.btrim(F.coalesce(text, F.lit("")), F.lit(_WHITE_SPACE))
    return F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, r"[\x20\x09-\x0D]+"))


def _hashed(docs: DataFrame) -> DataFrame:
    """``docs`` with (words, singles, pairs): words, their hashes and those of neighbours."""
    return (docs.withColumn("words", _words(F.col("text")))
            .withColumn("singles", F.expr("transform(words, w -> xxhash64(w))"))
            .withColumn("pairs", F.expr(
                "zip_with(slice(singles, 1, greatest(size(singles) - 1, 0)), slice(singles, 2, size(singles)), "
                "(a, b) -> xxhash64(a, b))")))


# Buckets of a document's words and pairs, from those of its words.
_FEATURES = (f"concat(words, zip_with(slice(words, 1, greatest(size(words) - 1, 0)), slice(words, 2, size(words)), "
             f"(a, b) -> cast({BUCKETS} + pmod(xxhash64(a, b), {BUCKETS}) as smallint)))")


def log_ratios(counted: DataFrame, trusted_ids: DataFrame) -> list[float]:
    """Logarithm of trusted against raw probability, for each bucket.

    ``counted`` comes from ``rule_counts``.  Counts are smoothed by one, so without trusted
    documents every bucket still has a value.
    """
    def by_bucket(rows: DataFrame) -> dict[int, int]:
        features = rows.select(F.explode(F.expr(_FEATURES)).alias("bucket"))
        return {r.bucket: r.n for r in features.groupBy("bucket").agg(F.count("*").alias("n")).collect()}

    # Joined in the same way at every size.
    trusted = counted.select("doc_id", "words").join(trusted_ids.hint("merge"), "doc_id", "left_semi")
    raw, good = by_bucket(counted), by_bucket(trusted)
    totals = [sum(found.values()) + 2 * BUCKETS for found in (raw, good)]
    return [math.log((good.get(k, 0) + 1) / totals[1]) - math.log((raw.get(k, 0) + 1) / totals[0]) for k in range(2 * BUCKETS)]


def trusted_documents(labels: DataFrame) -> DataFrame:
    """Ids of documents labelled as good, and never as bad."""
    return (labels.where("doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
            .where("quality = 1").select("doc_id"))


def rule_counts(docs: DataFrame) -> DataFrame:
    """(doc_id, row, words) and the counts that the rules use, for each row of ``docs``.

    ``row`` holds all columns of ``docs`` and ``words`` the bucket of each word.
    """
    fours = "zip_with(slice(pairs, 1, greatest(size(pairs) - 2, 0)), slice(pairs, 3, size(pairs)), (a, b) -> xxhash64(a, b))"
    # A repeated run of five repeats its first four words, which few texts do.
    runs = ("if(size(array_distinct(fours)) = size(fours), null, zip_with(slice(fours, 1, size(fours) - 1), "
            "slice(singles, 5, size(singles)), (a, b) -> xxhash64(a, b)))")
    # Runs in order of their hash, so that equal ones are neighbours; then the places of those, in order.
    ordered = "if(runs is null or size(array_distinct(runs)) = size(runs), null, sort_array(transform(runs, (r, i) -> struct(r as r, i as i))))"
    twice = ("sort_array(filter(transform(ordered, (x, k) -> if("
             "(k > 0 and ordered[greatest(k - 1, 0)].r = x.r) or (k + 1 < size(ordered) "
             "and ordered[least(k + 1, size(ordered) - 1)].r = x.r), x.i, null)), i -> i is not null))")
    covered = (f"coalesce(aggregate(twice, struct(0L as n, 0 as upto), (a, i) -> struct("
               f"a.n + i + {RUN_WORDS} - greatest(i, a.upto) as n, i + {RUN_WORDS} as upto), a -> a.n), 0L)")
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(_WHITE_SPACE)) != "")
    return (_hashed(docs.select("doc_id", "text", F.struct("*").alias("row"))).withColumn("fours", F.expr(fours)).withColumn("runs", F.expr(runs))
            .withColumn("ordered", F.expr(ordered)).withColumn("twice", F.expr(twice)).withColumn("lines", lines)
            .select("doc_id", "row", F.expr(f"transform(singles, w -> cast(pmod(w, {BUCKETS}) as smallint))").alias("buckets"),
                    F.size("words").cast("long").alias("n_words"),
                    F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
                    F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
                    (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
                    F.expr(covered).alias("n_repeat_words"))
            .withColumnRenamed("buckets", "words"))


def _judged(counted: DataFrame, ratios: list[float], least_ratio: float) -> DataFrame:
    """``counted`` with ``base_failed``, ``ratio`` and ``kept`` in place of the words."""
    table = F.expr("cast(split('" + ",".join(f"{r:.5f}" for r in ratios) + "', ',') as array<double>)")
    summed = F.aggregate(F.expr(_FEATURES), F.lit(0.0), lambda total, f: total + F.get(table, f))
    failed = (F.col("n_words") < LEAST_WORDS) | (
        100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    return (counted.withColumn("base_failed", failed)
            .withColumn("ratio", summed / F.greatest(2 * F.col("n_words") - 1, F.lit(1)))
            .withColumn("kept", ~F.col("base_failed") & (F.col("ratio") >= least_ratio)).drop("words"))


def _stored(counted: DataFrame) -> DataFrame:
    path = f"{checkpoint_dir(counted.sparkSession)}/quality-rules-{uuid.uuid4().hex}"
    counted.write.parquet(path)
    return counted.sparkSession.read.parquet(path)


def quality_rules(docs: DataFrame, labels: DataFrame, least_ratio: float = LEAST_RATIO) -> DataFrame:
    """One row for each row of ``docs``: the counts, ``ratio``, ``base_failed`` and ``kept``.

    Null, empty and blank texts have no words, a ratio of 0, and fail the plain rules.
    """
    counted = _stored(rule_counts(docs).drop("row"))
    return _judged(counted, log_ratios(counted, trusted_documents(labels)), least_ratio)


def rows_within_rules(docs: DataFrame, labels: DataFrame, least_ratio: float = LEAST_RATIO) -> DataFrame:
    """The rows of ``docs`` that ``quality_rules`` keeps, unchanged.

    Texts are judged while they are read, so that none is stored or joined.
    """
    ratios = log_ratios(_stored(rule_counts(docs).select("doc_id", "words")), trusted_documents(labels))
    judged = _judged(rule_counts(docs), ratios, least_ratio)
    # A filter doesn't move below a column like this one, where it would repeat the counting.
    return judged.withColumn("place", F.monotonically_increasing_id()).where("kept and place >= 0").select("row.*")


def quality_rules_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return quality_rules(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                         spark.read.parquet(f"{sf_dir}/labels.parquet"))
