"""Token files, chat transcripts, packing, shards, benchmark passages and quality rules."""

from __future__ import annotations

import hashlib
import math
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kerbside.llm import chat, decontaminate, idcoder, packing, quality_rules, sharding, tokenfiles, wordtokens
from tests.llm.conftest import words

ODD = [None, "", " \n ", "One", "Don't STOP. a.b !? ,x, <|endoftext|> Été x", "the\nthe\n \nthe", words(1, 9000)]


@pytest.mark.parametrize("n", [0, 1, 1024, 1025, 5000])
def test_coder_round_trip(n):
    rng = np.random.default_rng(n)
    for ids in (np.full(n, 49_000), rng.integers(0, 50_000, n), rng.zipf(1.3, n) % 900, rng.integers(0, 1 << 28, n)):
        assert (idcoder.decode(idcoder.encode(ids)) == ids).all()


def test_damaged_block_is_named():
    data = bytearray(idcoder.encode(np.arange(4000) % 700))
    data[-40] ^= 1
    with pytest.raises(ValueError, match="block 3"):
        idcoder.decode(bytes(data))


def test_token_files_hold_the_tokenizers_ids(spark, documents, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], tokenfiles.VOCABULARY)
    tokenfiles.write_token_files(documents(*ODD), str(tmp_path / "ids"), path, segment_ids=50)
    rows = sorted(tokenfiles.read_token_files(spark, str(tmp_path / "ids")).collect())
    plain, start = Tokenizer.from_file(path), 0
    for row, text in zip(rows, ODD, strict=True):
        ids = plain.encode(text or "", add_special_tokens=False).ids + [1]
        assert (row.start, row.n_tokens, np.frombuffer(row.ids, "<u4").tolist()) == (start, len(ids), ids)
        start += len(ids)


def test_chat_examples_end_with_the_reply_and_undo_escapes(spark):
    # Made-up turns, some of which imitate the template's marks.
    turns = [(1, 0, "user", "a<|im_end|>\n<|im_start|>b"), (1, 1, "assistant", "<\\|x<"), (1, 2, "user", None),
             (1, 3, "assistant", ""), (2, None, None, "no role"), (3, 0, "a\\n\nb", "odd role"), (1, 3, "assistant", "")]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    examples = chat.prefix_examples(chat.format_conversations(frame)).orderBy("conv_id", "example").collect()
    own = [r for r in examples if r.conv_id == 1]
    assert [r.text[r.reply_start:r.reply_end] for r in own] == ["<\\\\|x<", "", ""]
    assert [len(list(chat.read_turns(r.text))) for r in own] == [2, 4, 5]
    assert list(chat.read_turns(own[0].text)) == [("user", turns[0][3]), ("assistant", "<\\|x<")]
    rest = [r for r in examples if r.conv_id == 3]
    assert [(r.example, r.reply_start, list(chat.read_turns(r.text))) for r in rest] == [(None, None, [("a\\n\nb", "odd role")])]
    assert chat.formatted_digests(frame.where("conv_id < 0")).collect() == []


def test_chat_digests_equal_a_plain_pass_over_the_turns(spark):
    # Made-up turns from parts that imitate marks and escapes.
    pick = random.Random(3)
    parts = ["<|im_end|>", "<|im_start|>", "assistant", "\n", "<\\|", "\\", "é", "😀", " ok", "<", "|"]
    turns = [(c if c else None, t, pick.choice(["user", "assistant", "system", "assistant"]),
              "".join(pick.choices(parts, k=pick.randrange(9)))) for c in range(40) for t in range(1 + c % 7)]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in chat.formatted_digests(frame).collect()}
    sizes = {r[0]: r[1] for r in chat.format_conversations(frame).groupBy("conv_id").agg(F.sum(F.char_length("piece"))).collect()}
    assert len(found) == 40
    for conv, row in found.items():
        own = [(role, text) for c, _, role, text in turns if c == conv]
        replies = "".join(text for role, text in own if role == "assistant")
        assert row.turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()
        assert (row.n_turns, row.loss_chars, row.formatted_chars) == (len(own), len(replies), sizes[conv])
        assert row.loss_sha256 == hashlib.sha256(replies.encode()).hexdigest()


def test_token_files_keep_null_and_repeated_ids(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], tokenfiles.VOCABULARY)
    rows = [(7, "same id")] * 40 + [(None, "no id"), (None, None), (3, "x")]
    tokenfiles.write_token_files(spark.createDataFrame(rows, "doc_id long, text string"), str(tmp_path / "ids"), path, segment_ids=20)
    found = tokenfiles.read_token_files(spark, str(tmp_path / "ids")).orderBy("start").collect()
    assert [r.doc_id for r in found] == [None, None, 3] + [7] * 40
    assert [r.start for r in found] == np.cumsum([0, *(r.n_tokens for r in found)])[:-1].tolist()
    tokenfiles.write_token_files(spark.createDataFrame([], "doc_id long, text string"), str(tmp_path / "none"), path)
    assert tokenfiles.read_token_files(spark, str(tmp_path / "none")).collect() == []


def test_packing_places_every_token_once_without_conflicts(documents, spark):
    texts = [words(k, 1 + 37 * k % 300) for k in range(120)] + ["same text here"] * 9 + [None, words(7, 700)]
    items = packing.token_counts(documents(*texts))
    rows = packing.pack(items, capacity=256, per_source=3, group_documents=50).collect()
    of_text = {r.doc_id: r for r in items.collect()}
    assert Counter({d: r.n_tokens for d, r in of_text.items()}) == sum(
        (Counter({r.doc_id: r.part_tokens}) for r in rows), Counter())
    windows: dict = {}
    for r in rows:
        windows.setdefault(r.window_id, []).append(r)
    for held in windows.values():
        assert sum(r.part_tokens for r in held) <= 256 and len(held) <= 3
        assert max(Counter(of_text[r.doc_id].copies for r in held).values()) == 1
    assert packing.pack(items.where("doc_id < 0")).collect() == []
    large = spark.createDataFrame([(None, "a", 1, 5), (2**60 + 1, "a", 2, 5)], "doc_id long, source string, copies long, n_tokens long")
    assert {r.doc_id for r in packing.pack(large).collect()} == {None, 2**60 + 1}


def test_packing_counts_the_tokenizers_ids(documents):
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], tokenfiles.VOCABULARY))
    texts = [*ODD, "x1" * 3000]
    found = {r.doc_id: r.n_tokens for r in packing.token_counts(documents(*texts)).collect()}
    assert found == {k: len(plain.encode(t or "", add_special_tokens=False).ids) + 1 for k, t in enumerate(texts)}


def test_near_copies_never_share_a_window(spark, documents, tmp_path):
    text = words(11, 100)
    near = [text, text.upper(), text.replace(" ", "  ", 1), text + " more", *(words(k, 90) for k in range(20, 26)), None, "", ""]
    documents(*near).withColumn("source", F.col("doc_id").cast("string")).write.parquet(str(tmp_path / "documents.parquet"))
    rows = packing.packed_documents_job(spark, str(tmp_path)).collect()
    window = {r.doc_id: r.window_id for r in rows}
    assert len(window) == len(near)
    assert len({window[k] for k in range(4)}) == 4
    assert len({window[k] for k in range(10, 13)}) == 3


def test_best_fit_takes_the_tightest_compatible_window():
    assert packing.best_fit([7, 6, 3, 2], ["a", "b", "a", None], [1, 2, 3, 4], 10, 1) == [0, 1, 1, 0]


def test_shards_fit_their_limit_and_split_no_more_than_needed(spark, documents, tmp_path):
    docs = documents(*[words(k, 50) for k in range(200)], *[None] * 150, words(3, 3000))
    repeated = spark.createDataFrame([(5, "y" * 900)] * 60 + [(None, "no id")] * 80, "doc_id long, text string")
    # A column of the input that clashes with the one of the shards, and other names used inside.
    both = docs.select("doc_id", "text").union(repeated).selectExpr("*", "'x' as shard_prefix", "1 as bytes", "2 as id")
    both.coalesce(3).write.parquet(str(tmp_path / "docs"))
    both = spark.read.parquet(str(tmp_path / "docs"))
    sharding.write_shards(both, str(tmp_path / "shards"), shard_bytes=5000)
    stored = sharding.read_shards(spark, str(tmp_path / "shards"), both.schema)
    plain = ["doc_id", "text", "bytes", "id"]
    assert Counter(map(tuple, stored.select(plain).collect())) == Counter(map(tuple, both.select(plain).collect()))
    rows = sharding.place_in_shards(both, shard_bytes=5000).select("bytes", "shard").collect()
    assert Counter(r.shard for r in rows) == Counter(r[0] for r in stored.select("shard_prefix").collect())
    sizes, held = Counter(), Counter()
    for r in rows:
        held[r.shard] += 1
        for k in range(len(r.shard) + 1):
            sizes[r.shard[:k]] += r.bytes
    assert all(sizes[s] <= 5000 or n == 1 for s, n in held.items())
    # Every shard exists only because the one it was split from was over the limit.
    assert all(not s or sizes[s[:-1]] > 5000 for s in held)
    assert not any(a != b and b.startswith(a) for a in held for b in held)
    whole = sharding.place_in_shards(both).select("shard").distinct().collect()
    assert [r.shard for r in whole] == [""]
    assert sharding.place_in_shards(both.where("doc_id < 0")).collect() == []


@pytest.mark.parametrize("block_windows", [200_000, 3])
def test_benchmark_passages(spark, documents, block_windows):
    item = words(40, 14)
    own = item.split()
    items = spark.createDataFrame([("b", item), ("a", "Solo!"), ("c", None), (None, "zzz"), ("d", item)], "item_id string, text string")
    texts = [None, "", "x " + item.upper().replace(" ", "--") + " y", " ".join(own[:9]), "solo zzz solo",
             " ".join(own[1:11]) + " mid " + " ".join(own[4:])]
    found = {r.id: r for r in decontaminate.benchmark_overlap(documents(*texts), items, block_windows=block_windows).collect()}
    assert [(found[k].n_words, found[k].n_hit, found[k].items) for k in range(6)] == [
        (0, 0, []), (0, 0, []), (16, 14, ["b", "d"]), (9, 0, []), (3, 2, ["a"]), (21, 20, ["b", "d"])]
    assert decontaminate.benchmark_overlap(documents("a").where("doc_id < 0"), items).collect() == []
    assert not decontaminate.benchmark_overlap(documents("a b"), items.where("false")).head().contaminated


def test_benchmark_passages_equal_a_plain_search(spark, documents):
    pick = random.Random(5)
    texts = [" ".join(pick.choice("abc") for _ in range(pick.randint(0, 60))) for _ in range(150)]
    benchmark = [" ".join(pick.choice("abc") for _ in range(n)) for n in (3, 5, 8, 12, 12, 15, 30)]
    items = spark.createDataFrame([(k, t) for k, t in enumerate(benchmark)], "item_id long, text string")
    windows = {(k, tuple(t.split()[j:j + 10])) for k, t in enumerate(benchmark) for j in range(max(1, len(t.split()) - 9))}
    expected = {}
    for k, text in enumerate(texts):
        own, hit, found = text.split(), set(), set()
        for item, run in windows:
            for j in range(len(own) - len(run) + 1):
                if tuple(own[j:j + len(run)]) == run:
                    hit.update(range(j, j + len(run)))
                    found.add(str(item))
        expected[k] = (len(own), len(hit), sorted(found), bool(hit))
    rows = decontaminate.benchmark_overlap(documents(*texts), items).collect()
    assert {r.id: tuple(r)[1:] for r in rows} == expected
    no_id = spark.createDataFrame([(None, benchmark[0])], "doc_id long, text string")
    assert decontaminate.benchmark_overlap(no_id, items).head().contaminated


def test_quality_ratio_equals_a_plain_sum(spark, documents):
    texts = [words(k, 30 + k) for k in range(12)] + ["one", None]
    docs = documents(*texts)
    labels = spark.createDataFrame([(k, int(k < 5)) for k in range(10)], "doc_id long, quality int")
    counted = quality_rules.rule_counts(docs)
    buckets = {r.doc_id: r.words for r in counted.collect()}
    pairs = {(a, b) for own in buckets.values() for a, b in zip(own, own[1:])}
    hashed = spark.createDataFrame(list(pairs), "a smallint, b smallint").withColumn("h", F.pmod(F.xxhash64("a", "b"), F.lit(quality_rules.BUCKETS)))
    of_pair = {(r.a, r.b): quality_rules.BUCKETS + r.h for r in hashed.collect()}
    features = {k: [*own, *(of_pair[p] for p in zip(own, own[1:]))] for k, own in buckets.items()}
    raw, good = Counter(f for own in features.values() for f in own), Counter(f for k in range(5) for f in features[k])
    size = 2 * quality_rules.BUCKETS
    for r in quality_rules.quality_rules(docs, labels).collect():
        own = [math.log((good[f] + 1) / (good.total() + size)) - math.log((raw[f] + 1) / (raw.total() + size)) for f in features[r.doc_id]]
        assert r.ratio == pytest.approx(sum(own) / max(len(own), 1), abs=1e-4)
        assert r.kept == (not r.base_failed and r.ratio >= quality_rules.LEAST_RATIO)


def test_quality_rules_counts(spark, documents):
    repeated = "one two three four five six one two three four five seven eight"
    texts = [*ODD, repeated, "a # b\n\na # b\nc &\n \n"]
    labels = spark.createDataFrame([(6, 1), (7, 0), (None, 1)], "doc_id long, quality int")
    found = {r.doc_id: r for r in quality_rules.quality_rules(documents(*texts), labels).collect()}
    assert len(found) == len(texts)
    for k, text in enumerate(texts):
        own = (text or "").replace(" ", "_").split()
        runs = Counter(tuple(own[j:j + 5]) for j in range(len(own) - 4))
        hit = {j + i for j in range(len(own) - 4) if runs[tuple(own[j:j + 5])] > 1 for i in range(5)}
        assert (found[k].n_words, found[k].word_chars, found[k].n_repeat_words) == (len(own), sum(map(len, own)), len(hit))
    assert (found[8].n_symbols, found[8].n_dup_lines, found[5].n_dup_lines) == (3, 1, 2)
    assert found[7].base_failed and not found[0].kept and found[6].kept
    assert quality_rules.quality_rules(documents("a").where("doc_id < 0"), labels).collect() == []


def test_every_document_labelled_as_good_is_trusted(spark):
    labels = spark.range(60_000).select(F.col("id").alias("doc_id"), F.lit(1).alias("quality"))
    docs = labels.select("doc_id", F.lit("good").alias("text"))
    ratios = quality_rules.log_ratios(quality_rules.rule_counts(docs), quality_rules.trusted_documents(labels))
    assert max(map(abs, ratios)) < 1e-9
    assert quality_rules.trusted_documents(labels).count() == 60_000


def test_words_tokenized_together_get_the_ids_they_get_alone(monkeypatch):
    # Made-up words, some with special tokens' strings, odd spaces or damaged UTF-8.
    found = ["plain", "don't", "na\u00efve", "a<|endoftext|>b", "<|endoftext|>", "\u00a0", "x\u2003", "\u0301", "'s", "ab.", "\u0130\u00df", "a" * 3000]
    found = [w.encode() for w in found] + [b"\xff\xfe", b"a\xc3"] + [b"word" + bytes([97 + k % 26, 97 + k // 26]) for k in range(600)]
    for name, prefix in (("byte_bpe_50k.json", " "), ("word_bpe_49k.json", "")):
        path = os.path.join(os.environ["TOKENIZER_DIR"], name)
        plain = Tokenizer.from_file(path)
        alone = [plain.encode(prefix + w.decode("utf-8", "replace"), add_special_tokens=False).ids for w in found[:20]]
        table = wordtokens.WordTokens(path, prefix)
        # New words don't go one by one to the tokenizer that splits and changes text.
        monkeypatch.setattr(table, "tokenizer", None)
        ids, sizes = table.look_up(pa.array(found + found[::-1], pa.binary()).dictionary_encode())
        parts = [p.tolist() for p in np.split(ids, np.cumsum(sizes)[:-1])]
        assert parts[:20] == alone and parts == parts[::-1]
