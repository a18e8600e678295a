"""Held-out accuracy and odd rows of the trained models."""

from __future__ import annotations

import os
import random

import numpy as np
from tokenizers import Tokenizer

from kerbside.llm import language, quality_model
from tests.llm.conftest import words

ODD = [None, "", " \n ", "?! 12", "x" * 50_000]


def test_quality_model_separates_and_scores_odd_rows(spark, documents):
    good = [words(k, 80) for k in range(120)]
    bad = [" | ".join(w + "$$%" for w in words(k, 60).split()) for k in range(500, 620)]
    docs = documents(*good, *bad, *ODD)
    labels = spark.createDataFrame([(k, int(k < 120)) for k in range(0, 240, 2)] + [(None, 1), (7, None), (0, 1)],
                                   "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in quality_model.quality_scores(docs, quality_model.learn_quality(docs, labels)).collect()}
    assert len(scores) == 245 and all(0 <= s <= 1 for s in scores.values())
    assert np.mean([(scores[k] >= 0.5) == (k < 120) for k in range(1, 240, 2)]) > 0.95


def test_quality_model_without_labels_or_documents(spark, documents):
    none = spark.createDataFrame([], "doc_id long, quality int")
    model = quality_model.learn_quality(documents("a b"), none)
    assert [r.score > 0 for r in quality_model.quality_scores(documents("a b"), model).collect()] == [True]
    assert quality_model.quality_scores(documents("a").where("doc_id < 0"), model).collect() == []


def test_pair_sum_identity():
    rng = np.random.default_rng(0)
    model = quality_model.FactorisationMachine(
        np.zeros(1, np.float32), rng.normal(size=(quality_model.BUCKETS, 5)).astype(np.float32), np.zeros((12, 5), np.float32))
    buckets = rng.integers(0, 1000, 20)
    score = model.score(buckets, np.ones(20, np.float32), np.array([0, 20]), np.zeros((1, 12), np.float32))[0]
    own = model.words[buckets]
    raw = own[:, 0].sum() / 20 + sum(own[a, 1:] @ own[b, 1:] for a in range(20) for b in range(a)) / 400
    assert abs(score - 1 / (1 + np.exp(-raw))) < 1e-4


def test_languages(spark):
    # Made-up languages: words from two alphabets that overlap.
    pick = random.Random(3)
    text = lambda letters: " ".join("".join(pick.choice(letters) for _ in range(5)) for _ in range(60))
    rows = [(k, text("abcdeé") if k % 2 else text("cdefgh"), "aa" if k % 2 else "bb") for k in range(200)]
    docs = spark.createDataFrame(rows + [(200 + k, t, None) for k, t in enumerate(ODD)], "doc_id long, text string, lang string")
    model = language.learn_languages(docs.where("doc_id < 150"))
    found = {r.doc_id: r for r in language.predict_languages(docs, model).collect()}
    assert np.mean([found[k].lang_pred == rows[k][2] for k in range(150, 200)]) > 0.95
    assert [found[200 + k].lang_pred == "und" for k in range(5)] == [True] * 4 + [False]
    nothing = language.learn_languages(docs.where("doc_id < 0"))
    assert {r.lang_pred for r in language.predict_languages(docs, nothing).collect()} == {"und"}


def test_language_score_ignores_neighbours(spark):
    rows = [(k, words(k, 200), "aa" if k % 2 else "bb") for k in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.learn_languages(docs)
    alone = language.predict_languages(docs.where("doc_id = 7"), model).head().score
    assert abs(alone - language.predict_languages(docs, model).where("doc_id = 7").head().score) < 1e-5
