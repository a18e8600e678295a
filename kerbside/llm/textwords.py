"""Words of whole texts as 64-bit hashes, computed for many texts at once.

The functions work on the character buffers that Arrow hands to a task: a
word is a maximal run of bytes outside a set of separators, and its hash is
taken from prefix sums over the buffer, so no text is split into Python
strings.  Texts are handled in slices of about a megabyte, which bounds the
temporary arrays whatever the batch holds; one text is never cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
_ODD = 0x9E3779B97F4A7C15


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _byte_values(lower: bool) -> np.ndarray:
    codes = np.arange(256, dtype=np.uint64)
    if lower:
        codes[65:91] += 32
    values = mixed(codes + np.uint64(_ODD))
    values[list(WHITE_SPACE)] = 0
    return values


_VALUES = {lower: _byte_values(lower) for lower in (False, True)}
_SPACE = np.zeros(256, dtype=bool)
_SPACE[list(WHITE_SPACE)] = True


class _Powers:
    """Powers of an odd number and of its inverse, modulo 2**64."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def reach(self, n: int) -> None:
        if len(self.up) < n:
            size = max(n, 2 * SLICE_BYTES)
            for name, base in (("up", _ODD), ("down", pow(_ODD, -1, 1 << 64))):
                steps = np.full(size, base, dtype=np.uint64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))


_POWERS = _Powers()


def slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, row offsets) for runs of rows; null texts are empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if len(texts) == 0:
        return
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data_buffer, dtype=np.uint8) if data_buffer else np.empty(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, "right")) - 1)
        end = min(end, len(texts))
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the first word's number of every row."""
    inside = ~_SPACE[data]
    edge = np.empty(len(data) + 1, dtype=bool)
    edge[:1] = True
    edge[-1] = True
    if len(data):
        edge[1:-1] = ~inside[:-1]
    edge[offsets] = True
    starts = np.flatnonzero(inside & edge[:-1])
    after = np.empty(len(data), dtype=bool)
    if len(data):
        after[:-1] = ~inside[1:]
        after[-1] = True
        cuts = offsets[(offsets > 0) & (offsets <= len(data))] - 1
        after[cuts] = True
    ends = np.flatnonzero(inside & after) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, offsets: np.ndarray,
                lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and the first word's number of every row.

    With ``lower``, A-Z count as a-z; other letters keep their case.
    """
    starts, ends, first = word_spans(data, offsets)
    _POWERS.reach(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_VALUES[lower][data] * _POWERS.up[:len(data)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * _POWERS.down[starts]), first
