"""From raw documents to packed training windows.

``STAGES`` lists the stages in order.  Each takes (spark, docs, sf_dir) and returns the
documents it keeps, unchanged; the last returns where each document goes in the
training windows.  Rows with a null id go through like others, and a row delivered twice
stays once after the near duplicates.  ``run`` stores every stage's result and reads it back for the next.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbside.llm.decontaminate import benchmark_overlap
from kerbside.llm.neardup import near_duplicates
from kerbside.llm.packing import packed_documents
from kerbside.llm.quality_model import good_rows, learn_quality
from kerbside.llm.quality_rules import rows_within_rules
from kerbside.session import checkpoint_dir, computed_once

ROW = "_row"


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model, learnt from the labels, rates one half or more."""
    return good_rows(docs, learn_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))


def within_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that keep to the quality rules."""
    return rows_within_rules(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs``, as read from files, with a number for each row, since ids may be null or repeat.

    It is made of the file's number and the row's place there, so it is the same whenever the files are read.
    """
    placed = docs.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_index"))
    # One short row for each file.
    files = computed_once(placed.select("_file").distinct().withColumn(
        "_number", F.row_number().over(Window.orderBy("_file")).cast("long")))
    number = F.shiftleft("_number", 40) + F.col("_index")
    return placed.join(F.broadcast(files), "_file").select(*docs.columns, number.alias(ROW))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles."""
    rows = _numbered(docs)
    kept = near_duplicates(rows, id_col=ROW).where("kept").select(F.col("id").alias(ROW))
    return rows.join(kept, ROW, "left_semi").select(*docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that repeat no ten words of a benchmark item."""
    rows = _numbered(docs)
    found = benchmark_overlap(rows, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), id_col=ROW)
    return rows.join(found.where("contaminated").select(F.col("id").alias(ROW)), ROW, "left_anti").select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training window of every part of every document."""
    return packed_documents(docs)


STAGES = [
    ("quality model", good_quality),
    ("quality rules", within_rules),
    ("near duplicates", without_near_duplicates),
    ("benchmark passages", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    base = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{base}/{number}")
        docs = spark.read.parquet(f"{base}/{number}")
    return docs
