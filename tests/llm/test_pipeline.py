"""The chain from raw documents to training windows, stage by stage and as a whole."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from tests.llm.conftest import DOCUMENT, words

VOCABULARY = words(1, 150).split()


def prose(seed: int, n: int) -> str:
    """Words from one small vocabulary, as texts of one language have them."""
    pick = random.Random(seed)
    return " ".join(pick.choice(VOCABULARY) for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up documents: clean ones, rubbish, near copies, a benchmark passage, rows without an id and repeated rows."""
    path = str(tmp_path_factory.mktemp("corpus"))
    clean = [prose(k, 140) for k in range(60)]
    rubbish = ["!!! $$$ ### " * 40 + words(k, 3) for k in range(100, 130)]
    passage = prose(900, 30)
    near = prose(500, 200)
    texts = [*clean, *rubbish, near, near + " end", clean[3][:200] + " " + passage + " " + prose(901, 60), None, ""]
    rows = [(k, t, "en", "web", len(t or "")) for k, t in enumerate(texts)]
    rows += [(None, clean[8][:300] + clean[9][:300], "en", "web", 600), rows[5], rows[5]]
    spark.createDataFrame(rows, DOCUMENT).write.parquet(f"{path}/documents.parquet")
    labels = [(k, int(k < 60)) for k in range(90)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([("a", passage)], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_stages(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, folder)
        assert found.columns == docs.columns
        kept[name] = [r.doc_id for r in found.collect()]
    assert {k for k in kept["quality model"] if k is not None and 60 <= k < 90} == set()
    assert set(range(60)) <= set(kept["quality model"])
    assert not set(range(60, 90)) & set(kept["quality rules"]) and 93 not in kept["quality rules"]
    one = kept["near duplicates"]
    assert len({90, 91} & set(one)) == 1 and one.count(5) == 1 and None in one
    assert set(range(95)) - set(kept["benchmark passages"]) == {92} and None in kept["benchmark passages"]


def test_run_packs_what_is_left(spark, folder):
    packed = {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()}
    assert set(range(60)) <= packed
    assert not packed & {*range(60, 90), 92, 93, 94}
