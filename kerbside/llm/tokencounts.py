"""Token counts of whole texts, kept in a table by digest so that no text is encoded twice.

A text's key is the SHA-256 of its content, null counting as empty, and a digest of the
tokenizer: its file and the library's version.  Counting joins these keys to the stored
counts, encodes one text for each key that is missing, appends the new counts, and reads
every row's count from the table.  Copies are thus encoded once, later runs encode only what
is new, and a changed tokenizer starts afresh without touching older counts.

Within a task, a byte-level vocabulary lets a text be counted in pieces that start at white
space, since its tokens never cross from a word into the space after it.  Each distinct
piece is encoded once and remembered in a table of bounded size.  Texts for which that
would not be exact (long runs of white space, strings of special tokens) are encoded whole.
"""

from __future__ import annotations

import hashlib
import json
import os
import uuid
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.operators.skew import DEFAULT_HOT_ROWS, split_hot_join
from kerbside.session import checkpoint_dir

VOCABULARY = "byte_bpe_50k.json"
LIMIT = 1024
#: Where counts are kept from run to run, if the session names such a folder.
CACHE_KEY = "kerbside.token_counts.dir"
KNOWN_PIECES = 500_000
# Longer pieces hardly ever repeat and aren't remembered.
_PIECE_BYTES = 64
_SLICE_BYTES = 4 << 20
_STORED = "digest binary, n_tokens long, tokenizer string"
_SPACE = r"[\s\x0B\x1C-\x1F\x{85}\pZ]"
# White space of three or more, or of two at the end, may be one token across pieces.
_UNEVEN = rf"{_SPACE}{{3}}|{_SPACE}{{2}}\z|\x00"


def tokenizer_version(vocabulary: str) -> str:
    """Digest of a tokenizer file and of the library that reads it."""
    with open(vocabulary, "rb") as file:
        return hashlib.sha256(tokenizers.__version__.encode() + b"\n" + file.read()).hexdigest()


class TokenCounter:
    """Counts the tokens of texts as the tokenizer gives them, without begin, end or added tokens."""

    def __init__(self, vocabulary: str, known_pieces: int = KNOWN_PIECES):
        # A task has one core; the tokenizer's own threads would only get in each other's way.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = tokenizers.Tokenizer.from_file(vocabulary)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        with open(vocabulary, encoding="utf-8") as file:
            parts = json.load(file)
        before = parts.get("pre_tokenizer") or {}
        self.in_pieces = (parts.get("normalizer") is None and before.get("type") == "ByteLevel"
                          and before.get("use_regex", True) and not before.get("add_prefix_space"))
        self.special = [t["content"] for t in parts.get("added_tokens", [])]
        self.known: dict[bytes, int] = {}
        self.known_pieces = known_pieces

    def _encoded(self, texts: list[bytes]) -> list[int]:
        strings = [t.decode("utf-8", "replace") for t in texts]
        return [len(e) for e in self.tokenizer.encode_batch_fast(strings, add_special_tokens=False)]

    def _piece_counts(self, pieces: list[bytes]) -> np.ndarray:
        if len(self.known) > self.known_pieces:
            self.known.clear()
        new = [p for p in pieces if p not in self.known]
        fresh = dict(zip(new, self._encoded(new), strict=True))
        counts = np.array([fresh[p] if p in fresh else self.known[p] for p in pieces], np.int64)
        self.known.update((p, n) for p, n in fresh.items() if len(p) <= _PIECE_BYTES)
        return counts

    def __call__(self, texts: pa.Array) -> np.ndarray:
        """The number of tokens of each text; ``texts`` are binary and not null."""
        counts = np.zeros(len(texts), np.int64)
        ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)
        row = 0
        while row < len(texts):
            upto = (ends[row - 1] if row else 0) + _SLICE_BYTES
            stop = max(row + 1, int(np.searchsorted(ends, upto, "right")))
            counts[row:stop] = self._slice_counts(texts.slice(row, stop - row))
            row = stop
        return counts

    def _slice_counts(self, texts: pa.Array) -> np.ndarray:
        strings = texts.view(pa.string())
        whole = pc.match_substring_regex(strings, _UNEVEN) if self.in_pieces else pa.array([True] * len(texts))
        for token in self.special:
            whole = pc.or_(whole, pc.match_substring(strings, token))
        whole = whole.to_numpy(zero_copy_only=False)
        counts = np.zeros(len(texts), np.int64)
        apart = np.flatnonzero(whole)
        counts[apart] = self._encoded(texts.take(pa.array(apart)).to_pylist())
        rest = np.flatnonzero(~whole)
        if len(rest):
            marked = strings.take(pa.array(rest))
            for space in (" ", "\n"):
                marked = pc.replace_substring(marked, space, "\0" + space)
            pieces = pc.split_pattern(marked, "\0")
            flat = pieces.flatten().view(pa.binary()).dictionary_encode()
            of_piece = self._piece_counts(flat.dictionary.to_pylist())[flat.indices.to_numpy()]
            counts[rest] = np.bincount(pc.list_parent_indices(pieces).to_numpy(), of_piece, len(rest)).astype(np.int64)
        return counts


@lru_cache(maxsize=2)
def _counter(vocabulary: str) -> TokenCounter:
    """One table of pieces for all tasks that a Python worker runs."""
    return TokenCounter(vocabulary)


def _content(text_col: str) -> Column:
    return F.coalesce(F.col(text_col), F.lit(""))


def _digest(content: Column) -> Column:
    return F.unhex(F.sha2(content.cast("binary"), 256))


def stored_counts(spark: SparkSession, cache: str, version: str) -> DataFrame:
    """(digest, n_tokens) that the table at ``cache`` holds for a tokenizer.

    Runs at the same time may have stored a count twice; it is given once.
    """
    return (spark.read.schema(_STORED).parquet(cache).where(F.col("tokenizer") == version)
            .groupBy("digest").agg(F.max("n_tokens").alias("n_tokens")))


def token_counts(docs: DataFrame, cache: str, vocabulary: str, id_col: str = "doc_id", text_col: str = "text",
                 hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """(id, n_bytes, n_tokens) for every row of ``docs``, adding missing counts to the table at ``cache``.

    ``vocabulary`` is a file of the tokenizers library, at the same path on all machines.  Null texts
    count as empty ones: no bytes, no tokens.  Ids may be null or repeat, other columns are
    ignored, and an empty table gives an empty result.
    """
    spark = docs.sparkSession
    version = tokenizer_version(vocabulary)
    work = f"{checkpoint_dir(spark)}/token-counts-{uuid.uuid4().hex}"
    keyed = docs.select(F.col(id_col).alias("id"), _content(text_col).alias("content")).select(
        "id", F.octet_length("content").cast("long").alias("n_bytes"), _digest(F.col("content")).alias("digest"))
    keyed.write.parquet(f"{work}/keys")
    keyed = spark.read.parquet(f"{work}/keys")
    # So that the table can be read even before its first count.
    spark.createDataFrame([], _STORED).write.partitionBy("tokenizer").mode("append").parquet(cache)

    # One row speaks for all copies.  The list is stored, so that a short one is seen to be short and broadcast.
    missing = (keyed.groupBy("digest").agg(F.min(F.xxhash64("id")).alias("holder"))
               .join(stored_counts(spark, cache, version), "digest", "left_anti"))
    missing.write.parquet(f"{work}/missing")

    def run(batches):
        count = _counter(vocabulary)
        for batch in batches:
            # Rows that repeat with their id are encoded once a batch.
            first = np.unique(batch.column(0).dictionary_encode().indices.to_numpy(), return_index=True)[1]
            batch = batch.take(pa.array(np.sort(first)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(count(batch.column(1)))], ["digest", "n_tokens"])

    texts = docs.select(_content(text_col).alias("content"), F.xxhash64(id_col).alias("holder")).select(
        _digest(F.col("content")).alias("digest"), "holder", F.col("content").cast("binary").alias("content"))
    (texts.join(spark.read.parquet(f"{work}/missing"), ["digest", "holder"], "left_semi").select("digest", "content")
     .mapInArrow(run, "digest binary, n_tokens long").withColumn("tokenizer", F.lit(version))
     .write.partitionBy("tokenizer").mode("append").parquet(cache))
    return split_hot_join(keyed, stored_counts(spark, cache, version), "digest", "left", hot_rows).select(
        "id", "n_bytes", "n_tokens")


def token_counts_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokens of every document, and whether they exceed ``LIMIT``.

    Counts are kept in the folder that ``kerbside.token_counts.dir`` names; without one, the run starts with none.
    """
    cache = spark.conf.get(CACHE_KEY, None) or f"{checkpoint_dir(spark)}/token-counts-{uuid.uuid4().hex}/counts"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    counts = token_counts(docs, cache, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    return counts.select(F.col("id").alias("doc_id"), "n_bytes", "n_tokens", (F.col("n_tokens") > LIMIT).alias("over_limit"))
