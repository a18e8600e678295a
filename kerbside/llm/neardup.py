"""Near-duplicate documents: fast similarity sketches, banding, exact checks.

A document is the set of its distinct word shingles.  Two documents are
linked if the Jaccard similarity of their sets reaches a threshold, and the
connected documents form one group, of which the smallest id is kept.

*Sketch.*  Every shingle is thrown into one of ``coordinates`` bins, in
rounds with fresh hashes; a bin keeps the smallest value of the earliest round
that reached it.  Large sets fill all bins in the first round or two, and the
last rounds throw into each bin in turn, so every coordinate is filled for
any set that isn't empty.  Two sketches agree in a coordinate with a
probability equal to the similarity, with variance as for independent hashes.

*Candidates.*  Documents with equal sets are one class, known by a digest, and
only one of each class goes on.  Sketches are cut into bands; classes that
agree on a whole band share a bucket.  With 32 bands of 5, a pair at
similarity 0.8 shares none with a chance of 3 in a million.

*Verification.*  No bucket is expanded into its pairs.  The member that meets the
most others leads, and every other member is compared with it on full sets.
Jaccard distance obeys the triangle inequality: if x and y are within 0.2 of
each other and x is within 0.4 of the leader, y is within 0.6 of it.  So
members at distance 0.4 or less are done with the bucket once the leader's
neighbourhood (0.6 or less) has been searched.  The rest choose a new leader
once more, and what is left of a bucket then is a neighbourhood of its own.
Neighbourhoods whose members aren't already connected are searched with an
inverted index, in blocks of bounded size, and give one link per member and
component.  That keeps rows in proportion to members, also where a third of the
corpus is one family of near copies.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.llm.textwords import mixed, slices, word_hashes
from kerbside.operators.components import min_label_components
from kerbside.session import checkpoint_dir

BANDS = 32
BAND_ROWS = 5
# Times that a bucket's members choose a leader before the rest is searched as a whole.
LEADER_ROUNDS = 2
# Shingles that one block of a neighbourhood search holds at most, unless one document has more.
BLOCK_SHINGLES = 4_000_000


def shingle_set(words: np.ndarray, width: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``width`` words.

    Fewer words than that, but not none, are one shingle.
    """
    if len(words) == 0:
        return words
    width = min(width, len(words))
    runs = np.full(len(words) - width + 1, width, dtype=np.uint64)
    for k in range(width):
        runs = mixed(runs * np.uint64(3) + words[k:len(words) - width + 1 + k])
    return np.unique(runs)


def sketch(shingles: np.ndarray, coordinates: int) -> np.ndarray:
    """One value for each coordinate; ``shingles`` must not be empty."""
    t = np.uint64(coordinates)
    bins = np.full(coordinates, np.iinfo(np.uint64).max, dtype=np.uint64)
    done, enough = 0, int(2 * coordinates * np.log(coordinates))
    while done < coordinates:
        rounds = np.arange(done, min(coordinates, done + max(1, enough // len(shingles))),
                           dtype=np.uint64)
        thrown = mixed(shingles[None, :] + (rounds[:, None] + np.uint64(1)) * np.uint64(0xD1342543DE82EF95))
        value = (rounds[:, None] << np.uint64(48)) | (thrown >> np.uint64(16))
        np.minimum.at(bins, (mixed(thrown) % t).ravel(), value.ravel())
        done += len(rounds)
        if (bins >> np.uint64(48)).max() < done:
            return bins
    for k in np.flatnonzero(bins == np.iinfo(np.uint64).max):
        own = mixed(shingles + np.array([coordinates + k + 1], np.uint64) * np.uint64(0xD1342543DE82EF95))
        bins[k] = (np.uint64(coordinates + int(k)) << np.uint64(48)) | (own.min() >> np.uint64(16))
    return bins


def band_keys(bins: np.ndarray, bands: int) -> np.ndarray:
    """One key for each band of equally many coordinates."""
    key = np.arange(bands, dtype=np.uint64)
    for column in bins.reshape(bands, -1).T:
        key = mixed(key * np.uint64(5) + column)
    return key.view(np.int64)


def _sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    for _, data, offsets in slices(texts):
        words, first = word_hashes(data, offsets)
        for a, b in zip(first[:-1], first[1:], strict=True):
            yield shingle_set(words[a:b], width)


def _sketched(docs: DataFrame, id_col: str, text_col: str, width: int,
              bands: int, band_rows: int) -> DataFrame:
    def run(batches):
        for batch in batches:
            sizes, digests, keys = [], [], []
            for s in _sets(batch.column(1), width):
                sizes.append(len(s))
                digests.append(hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None)
                keys.append(band_keys(sketch(s, bands * band_rows), bands) if len(s) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(keys, pa.list_(pa.int64()))], ["id", "n_shingles", "digest", "keys"])

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(
        run, "id long, n_shingles long, digest binary, keys array<long>")


def _full_sets(docs: DataFrame, id_col: str, text_col: str, width: int, wanted: DataFrame) -> DataFrame:
    """(id, shingles) of the documents in ``wanted``, computed anew from their texts."""
    def run(batches):
        for batch in batches:
            found = [s.view(np.int64) for s in _sets(batch.column(1), width)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(found, pa.list_(pa.int64()))], ["id", "shingles"])

    return (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
            .join(wanted, "id", "left_semi").mapInArrow(run, "id long, shingles array<long>"))


def _similar(common, size_a, size_b, percent):
    """100 * intersection >= percent * union, in whole numbers."""
    return common * 100 >= (size_a + size_b - common) * percent


def search_block(docs: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Links of open documents to the others of a block, one for each component.

    ``docs``: id, shingles, component, role.  Rows of role 0 look for partners among
    those of role 1; documents of one component are known to be connected.
    """
    base = docs[docs["role"] == 1].reset_index(drop=True)
    seekers = docs[docs["role"] == 0]
    found: list[tuple[int, int]] = []
    if len(base) and len(seekers):
        sizes = base["shingles"].map(len).to_numpy()
        flat = np.concatenate(base["shingles"].to_numpy())
        owner = np.repeat(np.arange(len(base)), sizes)
        order = np.argsort(flat, kind="stable")
        flat, owner = flat[order], owner[order]
        component = base["component"].to_numpy()
        ids = base["id"].to_numpy()
        for doc, own, shingles in zip(seekers["id"], seekers["component"], seekers["shingles"], strict=True):
            low = np.searchsorted(flat, shingles, "left")
            count = np.searchsorted(flat, shingles, "right") - low
            total = int(count.sum())
            at = np.repeat(low - np.cumsum(count) + count, count) + np.arange(total)
            common = np.bincount(owner[at], minlength=len(base))
            hit = np.flatnonzero(_similar(common, sizes, len(shingles), percent) & (component != own))
            for k in hit[np.unique(component[hit], return_index=True)[1]]:
                found.append((doc, ids[k]))
    return pd.DataFrame(found, columns=["a", "b"], dtype="int64")


def _components(links: DataFrame) -> DataFrame:
    """(id, component) of the documents that links (a, b) touch."""
    both = links.select(F.col("a").alias("id"), "b").union(links.select(F.col("b"), "b"))
    return min_label_components(both, "id", "b")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    width: int = 5, percent: int = 80, bands: int = BANDS,
                    band_rows: int = BAND_ROWS, block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """(id, n_shingles, component_id, kept) for every row of ``docs``.

    Ids are whole numbers, unique in ``docs``; repeated rows of an id are one document
    and give as many equal rows.  A null, empty or blank text has no shingles and is linked
    with nothing.  Other columns are ignored, and an empty table gives an empty result.
    ``percent`` is the least similarity, 60 at least.
    """
    if not 60 <= percent <= 100:
        raise ValueError("percent must lie between 60 and 100")
    spark = docs.sparkSession
    base = f"{checkpoint_dir(spark)}/near-duplicates-{uuid.uuid4().hex}"

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{base}/{name}")
        return spark.read.parquet(f"{base}/{name}")

    sketched = stored(_sketched(docs, id_col, text_col, width, bands, band_rows), "sketches")
    classes = (sketched.where("digest is not null").groupBy("digest")
               .agg(F.min("id").alias("first"), F.max("n_shingles").alias("n"), F.first("keys").alias("keys")))
    classes = stored(classes, "classes")
    members = classes.select(F.col("first").alias("id"), F.explode("keys").alias("bucket"))
    shared = members.join(members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1"), "bucket")
    shared = stored(shared, "buckets")
    met = shared.groupBy("id").agg(F.sum("n").alias("met"))
    open_members = stored(_led(shared.join(met, "id").select("id", "bucket", "met")), "members-0")
    sets = stored(_full_sets(docs, id_col, text_col, width, open_members.select("id").distinct())
                  .dropDuplicates(["id"]), "sets")

    # Within this distance of a leader, a member has all its partners in the neighbourhood.
    near, around = 2 * (100 - percent), 3 * (100 - percent)
    compared = None
    for round_no in range(LEADER_ROUNDS):
        pairs = open_members.where("id != leader").select("id", "leader").distinct()
        with_own = pairs.join(sets, "id").withColumnRenamed("shingles", "own")
        measured = (with_own.join(sets.select(F.col("id").alias("leader"), "shingles"), "leader")
                    .select("id", "leader", F.size("own").alias("n"), F.size("shingles").alias("m"),
                            F.size(F.array_intersect("own", "shingles")).alias("common")))
        measured = stored(measured, f"compared-{round_no}")
        compared = measured if compared is None else compared.union(measured)
        far = measured.where(~_similar(F.col("common"), F.col("n"), F.col("m"), 100 - near)).select("id", "leader")
        rest = open_members.join(far, ["id", "leader"], "left_semi").select("id", "bucket", "met")
        open_members = stored(_led(rest), f"members-{round_no + 1}")

    linked = (compared.where(_similar(F.col("common"), F.col("n"), F.col("m"), percent))
              .select(F.col("id").alias("a"), F.col("leader").alias("b")))
    known = _components(linked)
    around = compared.where(_similar(F.col("common"), F.col("n"), F.col("m"), 100 - around))
    groups = (around.select(F.col("leader").alias("place"), "id").distinct()
              .union(around.select("leader", "leader").distinct())
              .union(open_members.select("bucket", "id")))
    more = stored(_neighbourhood_links(groups, sets, known, percent, block_shingles), "links")
    if not more.isEmpty():
        known = _components(linked.union(more))
    labels = (classes.join(known, classes["first"] == known["id"], "left")
              .select("digest", F.coalesce("component", "first").alias("component_id")))
    return (sketched.select("id", "digest", "n_shingles").join(labels, "digest", "left")
            .select("id", "n_shingles", F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.col("id") == F.col("component_id")))


def _led(members: DataFrame) -> DataFrame:
    """Members of buckets that hold more than one, each with its bucket's leader."""
    leaders = (members.groupBy("bucket")
               .agg(F.count("*").alias("n"), F.max(F.struct("met", (-F.col("id")).alias("id"))).alias("top"))
               .where("n > 1").select("bucket", (-F.col("top.id")).alias("leader")))
    return members.join(leaders, "bucket")


def _neighbourhood_links(groups: DataFrame, sets: DataFrame, known: DataFrame,
                         percent: int, block_shingles: int) -> DataFrame:
    """Links (a, b) inside the ``groups`` (place, id) that ``known`` doesn't connect yet.

    Members outside a place's largest component are open.  They are compared with all
    members, in blocks of open members by blocks of all members.
    """
    rows = (groups.join(sets.select("id", F.size("shingles").alias("n")), "id")
            .join(known.select("id", "component"), "id", "left")
            .withColumn("component", F.coalesce("component", "id")))
    top = (rows.groupBy("place", "component").agg(F.count("*").alias("size"))
           .groupBy("place").agg(F.max(F.struct("size", "component")).alias("top"), F.count("*").alias("parts"))
           .where("parts > 1").select("place", F.col("top.component").alias("top")))
    rows = rows.join(top, "place").withColumn("open", F.col("component") != F.col("top"))
    blocks = (rows.groupBy("place")
              .agg(F.ceil(F.sum("n") / block_shingles).cast("int").alias("all_blocks"),
                   F.ceil(F.sum(F.when(F.col("open"), F.col("n")).otherwise(0)) / block_shingles).cast("int")
                   .alias("open_blocks")))
    rows = rows.join(blocks, "place")
    block = F.pmod(F.xxhash64("id"), F.lit(1 << 30)).cast("int")
    seekers = rows.where("open").select(
        "place", "id", "component", F.lit(0).alias("role"), (block % F.col("open_blocks")).alias("i"),
        F.explode(F.sequence(F.lit(0), F.col("all_blocks") - 1)).alias("j"))
    others = rows.select(
        "place", "id", "component", F.lit(1).alias("role"),
        F.explode(F.sequence(F.lit(0), F.col("open_blocks") - 1)).alias("i"), (block % F.col("all_blocks")).alias("j"))
    return (seekers.unionByName(others).join(sets, "id").groupBy("place", "i", "j")
            .applyInPandas(lambda block_rows: search_block(block_rows, percent), "a long, b long").distinct())


def near_duplicates_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents whose sets of two-word shingles are at least 80 % alike."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return near_duplicates(docs, width=2).withColumnRenamed("id", "doc_id")
