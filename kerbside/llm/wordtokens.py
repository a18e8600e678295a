"""Token ids of whole texts, with every distinct word tokenized once.

For tokenizers that never join characters across white space, a text's ids are those of
its words in a row.  Words repeat so much that looking them up is many times faster than
tokenizing the text.  The table of known words is bounded and starts afresh when full, and
texts are taken a megabyte at a time, so that a task's memory doesn't grow with its rows.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

KNOWN_WORDS = 400_000
# Together, known words are no longer than this.
KNOWN_BYTES = 16 << 20
SLICE_BYTES = 1 << 20
BREAK = "\n"


def text_slices(batch: pa.RecordBatch, column: int) -> Iterator[pa.RecordBatch]:
    """``batch`` in runs of rows whose texts in ``column`` are about a megabyte; one text is never cut."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    row = 0
    while row < len(batch):
        before = ends[row - 1] if row else 0
        stop = max(row + 1, int(np.searchsorted(ends, before + SLICE_BYTES, "right")))
        yield batch.slice(row, stop - row)
        row = stop


def python_bytes(words: pa.Array) -> list[bytes]:
    """The same as ``to_pylist``, which is many times slower."""
    return words.to_numpy(zero_copy_only=False).tolist()


class WordTokens(dict):
    """Maps a word to its number; ids and lengths are kept by number.

    ``prefix`` goes before every word, for vocabularies that mark a word's start with a space.
    New words are tokenized many at a time, with line breaks between them, which no word holds.
    A special token of its own, a line break keeps its neighbours apart.
    """

    def __init__(self, path: str, prefix: str = ""):
        super().__init__()
        # A task has one core; the tokenizer's own threads would only get in each other's way.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.prefix = prefix
        # Words of a-z alone are neither changed nor split before the vocabulary applies, if a sample isn't.
        letters = f"{prefix}abcdefghijklmnopqrstuvwxyz"
        normal = self.tokenizer.normalizer.normalize_str(letters) if self.tokenizer.normalizer else letters
        pieces = self.tokenizer.pre_tokenizer.pre_tokenize_str(normal) if self.tokenizer.pre_tokenizer else [(normal, None)]
        self.one_piece = len(pieces) == 1 and pieces[0][0].endswith(letters[len(prefix):])
        self.ways = [(Tokenizer.from_file(path), prefix)]
        if self.one_piece:
            self.ways.append((Tokenizer(self.tokenizer.model), pieces[0][0][:-26]))
        for way, _ in self.ways:
            way.add_special_tokens([BREAK])
        self._restart()

    def _restart(self) -> None:
        self.clear()
        self.new: list[bytes] = []
        self.held = self.n_ids = 0
        self.ids = np.empty(1 << 16, np.uint32)
        self.starts = self.sizes = np.zeros(0, np.int64)

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        self.new.append(word)
        return number

    def _add(self, words: list[str]) -> None:
        """Tokenize words and keep their ids under the next numbers."""
        plain = np.fromiter((self.one_piece and w.isascii() and w.isalpha() and w.islower() for w in words), bool, len(words))
        starts, sizes = np.empty(len(words), np.int64), np.empty(len(words), np.int64)
        for (way, prefix), own in zip(self.ways, (np.flatnonzero(~plain), np.flatnonzero(plain)), strict=False):
            texts = ["".join([f"{prefix}{words[k]}{BREAK}" for k in own[at:at + 256].tolist()]) for at in range(0, len(own), 256)]
            ids = np.fromiter(chain.from_iterable(
                e.ids for e in way.encode_batch_fast(texts, add_special_tokens=False)), np.uint32)
            ends = np.flatnonzero(ids == way.token_to_id(BREAK))
            sizes[own] = np.diff(ends, prepend=-1) - 1
            starts[own] = self.n_ids + ends - sizes[own]
            if self.n_ids + len(ids) > len(self.ids):
                self.ids = np.concatenate([self.ids, np.empty(max(len(self.ids), len(ids)), np.uint32)])
            self.ids[self.n_ids:self.n_ids + len(ids)] = ids
            self.n_ids += len(ids)
        self.starts, self.sizes = np.concatenate([self.starts, starts]), np.concatenate([self.sizes, sizes])

    def numbers(self, words: pa.Array) -> np.ndarray:
        """The number of every word, adding those not seen before."""
        if len(self) > KNOWN_WORDS or self.held > KNOWN_BYTES:
            self._restart()
        found = np.fromiter(map(self.__getitem__, python_bytes(words)), np.int64, len(words))
        if self.new:
            self._add([w.decode("utf-8", "replace") for w in self.new])
            self.held += sum(map(len, self.new))
            self.new = []
        return found

    def tokens(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words in a row, and how many each word has."""
        sizes = self.sizes[numbers]
        at = np.repeat(self.starts[numbers] - np.cumsum(sizes) + sizes, sizes) + np.arange(int(sizes.sum()))
        return self.ids[at], sizes

    def look_up(self, words: pa.DictionaryArray) -> tuple[np.ndarray, np.ndarray]:
        """The same for words that repeat: each distinct one is looked up once."""
        return self.tokens(self.numbers(words.dictionary)[words.indices.to_numpy()])


@lru_cache(maxsize=4)
def word_tokens(path: str, prefix: str = "") -> WordTokens:
    """One table for all tasks that a Python worker runs."""
    return WordTokens(path, prefix)


def _split(texts: pa.Array) -> tuple[np.ndarray, pa.DictionaryArray]:
    words = pc.ascii_split_whitespace(texts)
    text_of, flat = pc.list_parent_indices(words), words.flatten()
    full = pc.not_equal(flat, "")
    return text_of.filter(full).to_numpy(), flat.filter(full).view(pa.binary()).dictionary_encode()


def small_words(texts: pa.Array) -> tuple[np.ndarray, pa.DictionaryArray]:
    """Words between ASCII white space, with A-Z as a-z, and the place of the text that each is from.

    ``texts`` are binary, so that damaged UTF-8 does no harm; null ones have no words.
    """
    return _split(pc.ascii_lower(pc.fill_null(texts.view(pa.string()), "")))


def caseless_words(texts: pa.Array) -> tuple[np.ndarray, pa.DictionaryArray]:
    """The same for a tokenizer that ignores case and splits off punctuation, which leaves fewer distinct words.

    Texts that may hold a special token's string keep their case, since that string counts as written.
    """
    texts = pc.fill_null(texts.view(pa.string()), "")
    apart = pc.replace_substring_regex(pc.ascii_lower(texts), r"([a-z0-9])([.,])([ \t-\r]|$)", r"\1 \2\3")
    return _split(pc.if_else(pc.match_substring(texts, "<|"), texts, apart))
