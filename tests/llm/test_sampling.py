"""Importance resampling, hard negatives and stored token counts against plain versions."""

from __future__ import annotations

import hashlib
import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kerbside.llm import negatives, resampling, tokencounts
from tests.llm.conftest import words

ODD = [None, "", " \n ", "One", "one TWO\nÉté two\n\nTwo one.two", "x\n" * 40, "one two\n" * 12, words(1, 3000)]


def plain_features(text, longest):
    small = (text or "").translate({c: c + 32 for c in range(65, 91)})
    own = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", small)
    return len(own), [zlib.crc32(" ".join(own[k:k + n]).encode()) % 500
                      for n in range(1, longest + 1) for k in range(len(own) - n + 1)]


@pytest.mark.parametrize(("longest", "hot_rows"), [(1, 10**6), (3, 5)])
def test_resampling_equals_a_plain_version(spark, documents, longest, hot_rows):
    texts = [*ODD, *(words(k, 15 + k % 20) + "\none two\n" + words(k + 1, 3) for k in range(60))]
    targets = ["one two three", None, words(5, 40)]
    target = documents(*targets)
    rows = resampling.resampled(documents(*texts), target, target_id_col="doc_id", longest=longest, buckets=500,
                                percent=30, hot_rows=hot_rows).collect()
    own = [plain_features(t, longest) for t in texts]
    raw, wanted = Counter(f for _, fs in own for f in fs), Counter(f for t in targets for f in plain_features(t, longest)[1])
    s, t = raw.total(), wanted.total()
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * (s + 500) / ((raw[b] + 1) * (t + 500)))) for b in range(500)]
    expected = {}
    for k, (n, features) in enumerate(own):
        h = int(hashlib.sha256(f"2024:{k}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[f] for f in features)
        expected[k] = n, len(features), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
    assert {r.id: tuple(r)[1:5] for r in rows} == expected
    order = sorted((k for k in expected if expected[k][0] >= 20), key=lambda k: (-expected[k][3], k))
    drawn = {k: n for n, k in enumerate(order[:30 * len(order) // 100], 1)}
    assert {r.id: r.rank for r in rows if r.rank} == drawn


def test_resampling_of_parts_and_of_nothing(spark, documents):
    parts = spark.createDataFrame([(1, "a b"), (1, "a\nb"), (None, "c"), (None, None)], "doc_id long, text string")
    found = {r.id: r.n_words for r in resampling.resampled(parts, documents("a"), target_id_col="doc_id").collect()}
    assert found == {1: 4, None: 1}
    assert resampling.resampled(parts.where("false"), documents("a"), target_id_col="doc_id").collect() == []
    assert len(resampling.resampled(parts, documents("a").where("false"), target_id_col="doc_id").collect()) == 2


def test_ranks_over_many_ranges_with_ties(spark, tmp_path):
    rows = spark.range(1000).select(F.col("id").alias("key"), (F.col("id") % 7).alias("score")).repartition(5)
    found = {r.key: r.rank for r in resampling.first_ranks(rows, 400, str(tmp_path / "ranges")).collect()}
    order = sorted(range(1000), key=lambda k: (-(k % 7), k))
    assert found == {k: n for n, k in enumerate(order[:400], 1)}


def plain_negatives(rows, every):
    """(anchor, positive, rank, negative, scores) by looking at every pair."""
    found = []
    scaled = {i: (label, np.floor(256 * np.array(v, dtype="f4").astype(float))) for i, label, v in rows}
    for a, (label, vector) in scaled.items():
        if a % every:
            continue
        scores = {i: int(v @ vector) for i, (_, v) in scaled.items()}
        order = sorted(scores, key=lambda i: (-scores[i], i))
        for p in [i for i in order if scaled[i][0] == label and i != a][:5]:
            fits = [i for i in order if scaled[i][0] != label and 50 * scores[p] <= 100 * scores[i] <= 95 * scores[p]]
            found += [(a, p, k, i, scores[p], scores[i]) for k, i in enumerate(fits[:3], 1)]
    return sorted(found)


@pytest.mark.parametrize("block_anchors", [4096, 7])
@pytest.mark.parametrize("spread", [0.02, 1.0])
def test_hard_negatives_equal_a_look_at_all_pairs(spark, block_anchors, spread):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(6, 8))
    rows = [(k, int(rng.integers(4)), (centres[k % 6] + spread * rng.normal(size=8)).tolist()) for k in range(300)]
    rows[13:16] = [(k, 1, rows[12][2]) for k in (13, 14, 15)]
    more = [(None, 1, [0.0] * 8), (900, None, [0.0] * 8), (905, 1, None), (910, 1, [None] + [0.0] * 7),
            (915, 1, [float("nan")] + [0.0] * 7), (920, 1, [float("inf")] * 8), (925, 1, [1.0]), rows[5]]
    frame = spark.createDataFrame(rows + more, "vec_id long, label int, embedding array<float>").withColumn("rank", F.lit("x"))
    found = negatives.hard_negatives(frame, F.col("id") % 5 == 0, block_anchors=block_anchors)
    assert sorted(map(tuple, found.collect())) == plain_negatives(rows, 5)
    assert negatives.hard_negatives(frame.where("false"), F.col("id") % 5 == 0).collect() == []


def test_bounds_spare_rows_when_anchors_are_near_each_other():
    rng = np.random.default_rng(8)
    vectors = np.floor(256 * (rng.normal(size=(5, 16))[np.arange(200) % 5] + 0.01 * rng.normal(size=(200, 16))))
    ids, labels = np.arange(200), np.zeros(200, np.int64)
    every = np.arange(0, 200, 2)
    targets = negatives.Targets(np.arange(100), every, np.full(100, -np.inf), np.full(100, np.inf), 5, same_label=True)
    search = negatives.Search(every, labels[every], vectors[every], negatives.spanning_tree(vectors[every]), targets)
    for _ in range(2):
        search.read(ids, labels, vectors)
    assert search.scored < search.possible * 0.7


def test_token_counts_are_the_tokenizers_and_stored_once(spark, documents, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], tokencounts.VOCABULARY)
    texts = [*ODD, "a  b", "a   b\n\n\n c", "end  ", "end\n\n", "tab\t\tx \n y", "a   b", "a <|endoftext|> b", "don't\x00stop",
             "y" * 5000, "Été 123 été", *["copy of a text"] * 5]
    plain = Tokenizer.from_file(path)
    expected = {k: (len((t or "").encode()), len(plain.encode(t or "", add_special_tokens=False).ids)) for k, t in enumerate(texts)}
    cache = str(tmp_path / "counts")

    def count(docs):
        return {r.id: (r.n_bytes, r.n_tokens) for r in tokencounts.token_counts(docs, cache, path, hot_rows=3).collect()}

    assert count(documents(*texts)) == expected
    stored = spark.read.parquet(cache)
    assert stored.count() == len({t or "" for t in texts})
    assert count(documents(*texts[3:], "new")) == {k - 3: v for k, v in expected.items() if k > 2} | {len(texts) - 3: (3, 1)}
    assert spark.read.parquet(cache).count() == stored.count() + 1
    assert count(documents("a").where("false")) == {}
    repeated = spark.createDataFrame([(None, "a b"), (None, "a b"), (None, "c"), (1, None)], "doc_id long, text string")
    assert sorted(r.n_tokens for r in tokencounts.token_counts(repeated, cache, path).collect()) == [0, 1, 2, 2]


def test_a_full_table_of_pieces_starts_afresh():
    path = os.path.join(os.environ["TOKENIZER_DIR"], tokencounts.VOCABULARY)
    small, large = tokencounts.TokenCounter(path, known_pieces=10), tokencounts.TokenCounter(path)
    texts = pa.array([words(k, 60).encode() for k in range(30)])
    for _ in range(2):
        assert (small(texts) == large(texts)).all()
