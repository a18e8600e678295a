"""Token ids of a corpus in compressed binary segments, in order of document id.

A segment holds the ids of consecutive documents, as ``kerbside.llm.idcoder`` writes them,
after an index of document ids and lengths with a checksum of its own.  Segments are
rows of a Parquet table, so that Spark commits each task's segments whole, also when an
executor is lost, and any store that Spark reads will do.  Segments are numbered by
task and place, in the order of their documents.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbside.llm.idcoder import decode, encode
from kerbside.llm.wordtokens import caseless_words, text_slices, word_tokens
from kerbside.session import checkpoint_dir

END_ID = 1
SEGMENT_IDS = 2_000_000
VOCABULARY = "word_bpe_49k.json"
# Stands for a null id in a segment's index, and sorts first as null does.
NO_ID = -(1 << 63)


def pack_segment(doc_ids: list[int], sizes: list[int], ids: np.ndarray) -> bytes:
    """Index and ids of consecutive documents."""
    index = np.array(doc_ids, "<i8").tobytes() + np.array(sizes, "<u4").tobytes()
    return struct.pack("<II", len(doc_ids), zlib.crc32(index)) + index + encode(ids)


def unpack_segment(segment: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document ids, their numbers of ids, and all ids in a row."""
    count, checksum = struct.unpack_from("<II", segment)
    index = segment[8:8 + 12 * count]
    if zlib.crc32(index) != checksum:
        raise ValueError("the segment's index is damaged")
    return (np.frombuffer(index, "<i8", count), np.frombuffer(index, "<u4", count, 8 * count),
            decode(segment[8 + 12 * count:]))


def write_token_files(docs: DataFrame, path: str, vocabulary: str, end_id: int = END_ID,
                      segment_ids: int = SEGMENT_IDS) -> None:
    """Tokenize every whole text of ``docs`` and store the ids under ``path``.

    ``vocabulary`` is a tokenizer file that ignores case and drops white space.  Null and empty
    texts have just the end id.  Repeated ids stay repeated documents, next to each other; null ids come first.
    """
    def run(batches):
        words = word_tokens(vocabulary)
        doc_ids, sizes, parts, held = [], [], [], 0
        number = TaskContext.get().partitionId() << 32

        def segment():
            data = pack_segment(doc_ids, sizes, np.concatenate(parts))
            return pa.RecordBatch.from_arrays(
                [pa.array([number], pa.int64()), pa.array([held], pa.int64()), pa.array([data], pa.large_binary())],
                ["number", "n_ids", "segment"])

        for batch in batches:
            for part in text_slices(batch, 1):
                text_of, found = caseless_words(part.column(1))
                ids, n_ids = words.look_up(found)
                n_ids = np.bincount(text_of, n_ids, len(part)).astype(np.int64)
                doc_ids += part.column(0).fill_null(NO_ID).to_pylist()
                sizes += (n_ids + 1).tolist()
                parts.append(np.insert(ids, np.cumsum(n_ids), end_id))
                held += len(parts[-1])
                if held >= segment_ids:
                    yield segment()
                    number += 1
                    doc_ids, sizes, parts, held = [], [], [], 0
        if doc_ids:
            yield segment()

    (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(run, "number long, n_ids long, segment binary").write.parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of every document; ``ids`` are little-endian 32-bit numbers.

    ``start`` counts the ids of all documents before it.
    """
    segments = spark.read.parquet(path)
    # One short row for each segment of millions of ids.
    before = segments.select("number", "n_ids").withColumn(
        "start", F.sum("n_ids").over(Window.orderBy("number").rowsBetween(Window.unboundedPreceding, -1)))
    placed = segments.join(before.select("number", F.coalesce("start", F.lit(0)).alias("start")), "number")

    def run(batches):
        for batch in batches:
            for start, segment in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                doc_ids, sizes, ids = unpack_segment(segment.as_py())
                ends = np.cumsum(sizes, dtype=np.int64)
                data = ids.astype("<u4").tobytes()
                for at in range(0, len(doc_ids), 1000):
                    part = slice(at, at + 1000)
                    texts = [data[4 * (e - n):4 * e] for e, n in zip(ends[part].tolist(), sizes[part].tolist(), strict=True)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(doc_ids[part], mask=doc_ids[part] == NO_ID), pa.array(start + ends[part] - sizes[part]),
                         pa.array(sizes[part].astype(np.int64)), pa.array(texts, pa.binary())],
                        ["doc_id", "start", "n_tokens", "ids"])

    return placed.select("start", "segment").mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary")


def token_files_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the ids of all documents, read them back, and say what each holds."""
    path = f"{checkpoint_dir(spark)}/token-files-{uuid.uuid4().hex}"
    write_token_files(spark.read.parquet(f"{sf_dir}/documents.parquet"), path,
                      os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
