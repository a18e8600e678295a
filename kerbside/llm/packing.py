"""Documents packed into training windows, best fit first, without conflicts.

A window holds ``capacity`` tokens, which are ids of the vocabulary that token files use.
A document longer than that fills whole windows, and its rest is packed with others.  Rests are placed from long to short, each into the
window with the least room that still takes it and that has neither a copy of it nor
``per_source`` texts of its source already.  Open windows are kept in order of the
room left; the search starts at the tightest fit and moves on to the next successor until
one is compatible.  What a window holds is kept as bitmaps over sources and over groups
of copies.

Documents are dealt to groups by a hash of their id, and each group is packed by
itself, so a group's memory is bounded and any number of executors can take part.
"""

from __future__ import annotations

import os
import uuid
from bisect import bisect_left, insort
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.llm.neardup import near_duplicates
from kerbside.llm.tokenfiles import NO_ID, VOCABULARY
from kerbside.llm.wordtokens import caseless_words, text_slices, word_tokens
from kerbside.session import checkpoint_dir

CAPACITY = 2048
PER_SOURCE = 2
GROUP_DOCUMENTS = 8_192


def best_fit(sizes: list[int], sources: list, copies: list, capacity: int, per_source: int) -> list[int]:
    """The window number of every item; no size may exceed ``capacity``.

    A null source isn't limited.  Items of one group of ``copies`` never share a window.
    """
    source_bit = {s: 1 << k for k, s in enumerate(sorted({s for s in sources if s is not None}))}
    repeated = sorted(c for c, n in Counter(copies).items() if n > 1 and c is not None)
    copy_bit = {c: 1 << k for k, c in enumerate(repeated)}
    # Sources seen at least once, twice, ... in each window, and the copies it holds.
    seen: list[list[int]] = []
    held: list[int] = []
    room: list[tuple[int, int]] = []
    window = [0] * len(sizes)
    for k in sorted(range(len(sizes)), key=lambda k: -sizes[k]):
        source, copy = source_bit.get(sources[k], 0), copy_bit.get(copies[k], 0)
        at = bisect_left(room, (sizes[k], -1))
        while at < len(room) and (held[room[at][1]] & copy or seen[room[at][1]][-1] & source):
            at += 1
        if at < len(room):
            left, chosen = room.pop(at)
        else:
            left, chosen = capacity, len(seen)
            seen.append([0] * per_source)
            held.append(0)
        for level in range(per_source):
            if not seen[chosen][level] & source:
                seen[chosen][level] |= source
                break
        held[chosen] |= copy
        if left > sizes[k]:
            insort(room, (left - sizes[k], chosen))
        window[k] = chosen
    return window


def token_counts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """(doc_id, source, copies, n_tokens): ids of each whole text and one end id.

    ``copies`` is a hash of the text, equal for equal texts; null counts as an empty text.
    """
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)

    def run(batches):
        words = word_tokens(vocabulary)
        for batch in batches:
            for part in text_slices(batch, 3):
                text_of, found = caseless_words(part.column(3))
                counts = np.bincount(text_of, words.look_up(found)[1], len(part)).astype(np.int64) + 1
                yield pa.RecordBatch.from_arrays([*part.columns[:3], pa.array(counts)], ["doc_id", "source", "copies", "n_tokens"])

    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(source_col).cast("string").alias("source"),
                       F.xxhash64(text).alias("copies"), text.cast("binary").alias("text")).mapInArrow(
        run, "doc_id long, source string, copies long, n_tokens long")


def pack(items: DataFrame, capacity: int = CAPACITY, per_source: int = PER_SOURCE,
         group_documents: int = GROUP_DOCUMENTS) -> DataFrame:
    """(doc_id, part_start, part_tokens, window_id, window_start) for every part of a document.

    ``items``: (doc_id, source, copies, n_tokens) with at least one token each.  Repeated rows are
    packed as copies, and a null id stays one.  An empty table gives an empty result.
    """
    groups = max(1, -(-items.count() // group_documents))

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        group = int(rows["group"].iloc[0])
        rows = rows.sort_values(["doc_id", "n_tokens"], kind="stable")
        ids, sizes = rows["doc_id"].to_numpy(), rows["n_tokens"].to_numpy()
        full, rest = sizes // capacity, sizes % capacity
        left = np.flatnonzero(rest)
        sources = [s if isinstance(s, str) else None for s in rows["source"].to_numpy()[left]]
        window = np.array(best_fit(rest[left].tolist(), sources, rows["copies"].to_numpy()[left].tolist(),
                                   capacity, per_source), dtype=np.int64)
        whole = np.repeat(np.arange(len(ids)), full)
        number = np.arange(len(whole)) - np.repeat(np.cumsum(full) - full, full)
        out = pd.DataFrame({
            "doc_id": np.concatenate([ids[whole], ids[left]]),
            "part_start": np.concatenate([number * capacity, full[left] * capacity]),
            "part_tokens": np.concatenate([np.full(len(whole), capacity), rest[left]]),
            "window_id": np.concatenate([np.arange(len(whole)) + window.max(initial=-1) + 1, window])})
        out["window_start"] = out.groupby("window_id")["part_tokens"].cumsum() - out["part_tokens"]
        out["window_id"] += group << 32
        return out

    # pandas would turn whole numbers next to a null into floating-point ones.
    return (items.withColumn("doc_id", F.coalesce("doc_id", F.lit(NO_ID)))
            .withColumn("group", F.pmod(F.xxhash64("doc_id", "copies"), F.lit(groups)).cast("int"))
            .groupBy("group").applyInPandas(
                run, "doc_id long, part_start long, part_tokens long, window_id long, window_start long")
            .withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID))))


def with_near_copies(items: DataFrame, groups: DataFrame) -> DataFrame:
    """``items`` with the group of near duplicates as ``copies``.

    ``groups`` comes from ``near_duplicates``.  Documents without shingles keep the hash of their text.
    """
    groups = (groups.where("n_shingles > 0").groupBy(F.col("id").alias("doc_id"))
              .agg(F.min("component_id").alias("component_id")))
    return items.join(groups, "doc_id", "left").select(
        "doc_id", "source", F.coalesce("component_id", "copies").alias("copies"), "n_tokens")


def packed_documents(docs: DataFrame, groups: DataFrame | None = None) -> DataFrame:
    """Where every document goes in windows of ``CAPACITY`` tokens.

    Equal texts never share a window.  Near copies don't either if their ``groups`` are given, which
    documents that ``near_duplicates`` has already thinned out don't need.
    """
    items = token_counts(docs)
    # Stored, since packing counts the items before it deals them out.
    path = f"{checkpoint_dir(docs.sparkSession)}/packed-items-{uuid.uuid4().hex}"
    (items if groups is None else with_near_copies(items, groups)).write.parquet(path)
    return pack(docs.sparkSession.read.parquet(path))


def packed_documents_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Training windows over all documents, near copies apart."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return packed_documents(docs, near_duplicates(docs))
