"""Document quality by a factorisation machine, trained in numpy.

Every occurrence of a word is a feature, hashed to one of ``BUCKETS`` and weighted by
one over the text's words; shares of character classes, lengths and the
recorded character count are dense features.  The score is the sigmoid of

    bias + sum_i w_i x_i + sum_{i<j} <v_i, v_j> x_i x_j

with short factor vectors v.  The pairs are never formed: their sum is half of the
square of the summed vectors less the sum of their squares, which takes one pass over
the words.  Labels are learnt from a bounded sample of labelled rows
(``SAMPLE_ROWS``, those with the smallest hash of their id); every text is scored whole.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.llm.textwords import slices, word_hashes

BUCKETS = 1 << 15
FACTORS = 4
SAMPLE_ROWS = 12_000
# Character classes: white space, line break, small letter, capital, digit, stop, exclamation, symbol, beyond ASCII.
_CLASSES = 9
_DENSE = _CLASSES + 3


def _class_of_bytes() -> np.ndarray:
    kinds = np.full(256, 7)
    kinds[128:] = 8
    kinds[0:33] = 0
    kinds[10] = 1
    kinds[97:123], kinds[65:91], kinds[48:58] = 2, 3, 4
    kinds[[ord(c) for c in ".,;:?'\"-()"]] = 5
    kinds[ord("!")] = 6
    return kinds


_KINDS = _class_of_bytes()


def dense_features(data: np.ndarray, offsets: np.ndarray, n_words: np.ndarray, recorded: np.ndarray) -> np.ndarray:
    """Shares of character classes and logarithms of lengths, one row for each text."""
    rows = len(offsets) - 1
    sizes = np.diff(offsets)
    row = np.repeat(np.arange(rows) * _CLASSES, sizes)
    shares = np.bincount(row + _KINDS[data], minlength=rows * _CLASSES).reshape(rows, _CLASSES)
    out = np.zeros((rows, _DENSE), dtype=np.float32)
    out[:, :_CLASSES] = 4 * np.sqrt(shares / np.maximum(sizes, 1)[:, None])
    out[:, _CLASSES] = np.log1p(n_words) / 5
    out[:, _CLASSES + 1] = sizes / np.maximum(n_words, 1) / 20
    out[:, _CLASSES + 2] = np.log1p(recorded) / 8
    return np.minimum(out, 10)


def _featured(batch: pa.RecordBatch):
    """(word buckets, first word of every row, dense features) for runs of rows of (id, text, n_chars)."""
    recorded = np.maximum(batch.column(2).cast(pa.float64()).fill_null(0).to_numpy(zero_copy_only=False), 0)
    for row, data, offsets in slices(batch.column(1)):
        words, first = word_hashes(data, offsets, lower=False)
        yield ((words % np.uint64(BUCKETS)).astype(np.int32), first,
               dense_features(data, offsets, np.diff(first), recorded[row:row + len(offsets) - 1]))


def _row_sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of the values of each row; rows may be empty."""
    sums = np.zeros((len(first) - 1, *values.shape[1:]), dtype=np.float32)
    full = np.flatnonzero(np.diff(first))
    if len(full):
        sums[full] = np.add.reduceat(values, first[:-1][full], axis=0)
    return sums


@dataclass
class FactorisationMachine:
    """Weights: column 0 is the linear weight of a feature, the others its factors."""

    bias: np.ndarray
    words: np.ndarray
    dense: np.ndarray

    def sums(self, buckets, counts, first, dense):
        """Summed and squared-summed weights of every row, with features scaled to shares."""
        total = np.maximum(_row_sums(counts, first), 1)
        share = counts / np.repeat(total, np.diff(first))
        own = self.words[buckets]
        plain = _row_sums(own * share[:, None], first) + dense @ self.dense
        square = own[:, 1:] ** 2 * (share / np.repeat(total, np.diff(first)))[:, None]
        squares = _row_sums(square, first) + dense ** 2 @ self.dense[:, 1:] ** 2
        return plain, squares, share

    def score(self, buckets, counts, first, dense) -> np.ndarray:
        plain, squares, _ = self.sums(buckets, counts, first, dense)
        raw = self.bias[0] + plain[:, 0] + (plain[:, 1:] ** 2 - squares).sum(1) / 2
        return 1 / (1 + np.exp(-np.clip(raw, -30, 30)))


def fit(rows: list[tuple[np.ndarray, np.ndarray, np.ndarray, int]], epochs: int = 12,
        batch: int = 64, rate: float = 0.02, seed: int = 7) -> FactorisationMachine:
    """Logistic loss by Adam over (buckets, counts, dense features, label) rows.

    Without rows every text scores one half; with one label only, towards that label.
    """
    rng = np.random.default_rng(seed)
    model = FactorisationMachine(
        np.zeros(1, np.float32),
        np.concatenate([np.zeros((BUCKETS, 1)), rng.normal(0, 0.05, (BUCKETS, FACTORS))], 1).astype(np.float32),
        np.concatenate([np.zeros((_DENSE, 1)), rng.normal(0, 0.05, (_DENSE, FACTORS))], 1).astype(np.float32))
    parts = [model.bias, model.words, model.dense]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in parts]
    step = 0
    for epoch in range(epochs):
        order = rng.permutation(len(rows))
        for at in range(0, len(order), batch):
            chosen = [rows[k] for k in order[at:at + batch]]
            buckets, counts = (np.concatenate([r[k] for r in chosen]) for k in (0, 1))
            first = np.cumsum([0, *(len(r[0]) for r in chosen)])
            dense = np.stack([r[2] for r in chosen])
            label = np.array([r[3] for r in chosen], dtype=np.float32)
            plain, _, share = model.sums(buckets, counts, first, dense)
            error = ((model.score(buckets, counts, first, dense) - label) / len(chosen)).astype(np.float32)
            wide = np.repeat(np.arange(len(chosen)), np.diff(first))
            slope = np.concatenate([np.ones((len(chosen), 1), np.float32), plain[:, 1:]], 1) * error[:, None]
            touched, place = np.unique(buckets, return_inverse=True)
            word_slope = np.stack([np.bincount(place, share * slope[wide, k]) for k in range(1 + FACTORS)], 1)
            dense_slope = dense.T @ slope
            dense_slope[:, 1:] -= (dense ** 2).T @ error[:, None] * model.dense[:, 1:]
            step += 1
            now = rate * 0.5 * (1 + np.cos(np.pi * epoch / epochs)) * np.sqrt(1 - 0.999 ** step) / (1 - 0.9 ** step)
            for part, (m, v), g, rows_of in zip(parts, moments, (error.sum(keepdims=True), word_slope, dense_slope),
                                                (slice(None), touched, slice(None)), strict=True):
                g = g + 1e-5 * part[rows_of]
                m[rows_of] = 0.9 * m[rows_of] + 0.1 * g
                v[rows_of] = 0.999 * v[rows_of] + 0.001 * g * g
                part[rows_of] -= now * m[rows_of] / (np.sqrt(v[rows_of]) + 1e-8)
    return model


def learn_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> FactorisationMachine:
    """A model of ``labels`` (doc_id, quality) from the texts of ``docs``.

    Rows with a null id or label teach nothing.  An id labelled twice counts once,
    with its larger label.
    """
    chosen = (labels.where("doc_id is not null and quality is not null").groupBy("doc_id")
              .agg(F.max("quality").cast("int").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))
    sample = (docs.select("doc_id", "text", "n_chars")
              .join(F.broadcast(chosen), "doc_id").select("quality", "text", "n_chars"))

    def features(batches):
        for batch in batches:
            buckets, counts, dense = [], [], []
            for words, first, stats in _featured(batch):
                for a, b, own in zip(first[:-1], first[1:], stats, strict=True):
                    found, count = np.unique(words[a:b], return_counts=True)
                    buckets.append(found)
                    counts.append(count.astype(np.float32))
                    dense.append(own)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(buckets, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.float32())),
                 pa.array(dense, pa.list_(pa.float32()))], ["quality", "buckets", "counts", "dense"])

    found = sample.mapInArrow(features, "quality int, buckets array<int>, counts array<float>, dense array<float>")
    table = found.toArrow()
    rows = [tuple(table.column(c)[k].values.to_numpy() for c in (1, 2, 3)) + (table.column(0)[k].as_py(),)
            for k in range(len(table))]
    rows.sort(key=lambda r: (len(r[0]), r[2].tobytes(), r[0].tobytes(), r[3]))
    return fit(rows)


def good_rows(docs: DataFrame, model: FactorisationMachine, least_score: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score at least ``least_score``, unchanged."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        machine = shared.value
        for batch in batches:
            texts = batch.select(["doc_id", "text", "n_chars"])
            scores = [machine.score(words, np.ones(len(words), np.float32), first, dense)
                      for words, first, dense in _featured(texts)]
            if scores:
                yield batch.filter(pa.array(np.concatenate(scores) >= least_score))

    return docs.mapInArrow(run, docs.schema)


def quality_scores(docs: DataFrame, model: FactorisationMachine) -> DataFrame:
    """(doc_id, score) of every row; null and empty texts are scored by their dense features."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        machine = shared.value
        for batch in batches:
            scores = [machine.score(words, np.ones(len(words), np.float32), first, dense)
                      for words, first, dense in _featured(batch)]
            scores = np.concatenate(scores) if scores else np.empty(0)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return docs.select("doc_id", "text", F.col("n_chars").cast("long")).mapInArrow(run, "doc_id long, score double")


def held_out(doc_id: str, parts: int, part: int):
    """True where the checksum of the id, written as text, leaves ``part``."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % parts == part, F.lit(False))


def document_quality_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document, learnt from two thirds of the labels."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    model = learn_quality(docs, labels.where(~held_out("doc_id", 3, 1)))
    return (quality_scores(docs, model)
            .select("doc_id", held_out("doc_id", 3, 1).alias("held_out"), "score",
                    (F.col("score") >= 0.5).cast("int").alias("predicted")))
