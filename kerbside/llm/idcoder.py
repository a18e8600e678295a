"""A range coder for token ids, driven by mixed predictions of three orders.

Ids are coded in blocks that know nothing of each other, each with a checksum, so a
block can be read or found damaged alone.  For the next id, the last one and the last two
ids each recall what followed them most recently in the block (orders 1 and 2), and a
table of frequencies over the whole segment gives a chance to every id (order 0).
How much of the code range each prediction gets adapts with its success so far, kept
apart by how often in a row its memory was right.

All blocks of a segment advance together, an id at a time, as arrays.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

BLOCK_IDS = 1024
_SLOTS = 1 << 10
_WHOLE = 24
_TABLE = 17
# Ids below this are counted and looked up by their number instead of by sorting and searching.
_FEW = 1 << 20
_LEAST_TRUST = 1 << (_WHOLE - 9)
_DIGIT = np.uint64(31)
_LOW = np.uint64((1 << 31) - 1)
_MAGIC = b"IDR1"


def _frequencies(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ids with frequencies of at least one that sum to ``2**_TABLE``."""
    if ids.max(initial=0) < _FEW:
        counts = np.bincount(ids)
        found = np.flatnonzero(counts)
        counts = counts[found]
    else:
        found, counts = np.unique(ids, return_counts=True)
    if len(found) >= 1 << _TABLE:
        raise ValueError("too many distinct ids for one segment")
    if len(found) == 0:
        return found.astype(np.uint32), counts.astype(np.uint32)
    share = 1 + (counts * (((1 << _TABLE) - len(found)) / max(1, counts.sum()))).astype(np.int64)
    share[np.argmax(share)] += (1 << _TABLE) - share.sum()
    return found.astype(np.uint32), share.astype(np.uint32)


class _Mixer:
    """Predictions and their shares of the range, for all blocks at once; the first row is of order 2, the other of order 1."""

    def __init__(self, blocks: int):
        self.row = np.arange(blocks)
        lanes = np.arange(2 * blocks).reshape(2, blocks)
        self.slots, self.levels = lanes * _SLOTS, lanes * 4
        self.memory = np.zeros(2 * blocks * _SLOTS, np.int32)
        self.trust = np.full(2 * blocks * 4, 1 << (_WHOLE - 2), np.int64)
        self.last = np.zeros(blocks, np.int64)
        self.before = np.zeros(blocks, np.int64)

    def predict(self):
        """Shares of orders 2 and 1, at most 63/64 together; 0 means no prediction."""
        place = np.empty_like(self.slots)
        np.multiply(self.last, 40503, out=place[1])
        np.add(place[1], self.before * 30011 + 7, out=place[0])
        place >>= 3
        place &= _SLOTS - 1
        place += self.slots
        entry = self.memory.take(place)
        self.place, self.guess, self.streak = place, (entry >> 2) - 1, entry & 3
        self.level = self.levels + self.streak
        self.known = entry > 0
        self.known[1] &= self.guess[1] != self.guess[0]
        self.share = self.trust.take(self.level)
        second, first = self.share * self.known
        return second, first * ((1 << _WHOLE) - second) >> _WHOLE

    def learn(self, ids: np.ndarray) -> None:
        hit = self.guess == ids
        change = hit * ((1 << _WHOLE) * 7 // 8 - _LEAST_TRUST)
        change += _LEAST_TRUST
        change -= self.share
        change >>= 4
        change *= self.known
        change += self.share
        self.trust[self.level] = change
        self.streak += 1
        np.minimum(self.streak, 3, out=self.streak)
        self.streak *= hit
        self.streak += ((ids + 1) << 2).astype(np.int32)
        self.memory[self.place] = self.streak
        self.before, self.last = self.last, ids


def encode(ids: np.ndarray, block_ids: int = BLOCK_IDS) -> bytes:
    """``ids`` as a segment; at most ``2**_TABLE - 1`` distinct ones."""
    blocks = -(-len(ids) // block_ids)
    padded = np.full(blocks * block_ids, ids[-1] if len(ids) else 0, np.int64)
    padded[:len(ids)] = ids
    table = padded.reshape(blocks, block_ids)
    found, share = _frequencies(padded)
    start_of = np.concatenate([[0], np.cumsum(share, dtype=np.int64)])
    columns = table.T.copy()
    if len(found) and found[-1] < _FEW:
        rank_of = np.zeros(int(found[-1]) + 1, np.int64)
        rank_of[found] = np.arange(len(found))
        rank = rank_of.take(columns)
    else:
        rank = np.searchsorted(found, columns)
    mixer = _Mixer(blocks)
    low, size = np.zeros(blocks, np.uint64), np.full(blocks, (1 << 62) - 1, np.uint64)
    digits = np.zeros((block_ids + 3, blocks), np.uint64)
    used = np.zeros(blocks, np.int64)
    for now, at in zip(columns, rank, strict=True):
        second, first = mixer.predict()
        unit = ((1 << _WHOLE) - second - first) >> _TABLE
        start, width = second + first + start_of.take(at) * unit, share.take(at) * unit
        # At most one of the orders is right, since equal guesses count as one.
        by_second, by_first = map(np.flatnonzero, (mixer.guess == now) & mixer.known)
        start[by_first], width[by_first] = second[by_first], first[by_first]
        start[by_second], width[by_second] = 0, second[by_second]
        step = size >> np.uint64(_WHOLE)
        low += start.astype(np.uint64) * step
        size = width.astype(np.uint64) * step
        short = np.flatnonzero(size <= _LOW)
        digits[used[short], short] = low[short] >> _DIGIT
        used[short] += 1
        low[short] = (low[short] & _LOW) << _DIGIT
        size[short] <<= _DIGIT
        mixer.learn(now)
    for _ in range(2):
        digits[used, mixer.row] = low >> _DIGIT
        used += 1
        low = (low & _LOW) << _DIGIT
    for k in range(len(digits) - 1, 0, -1):
        digits[k - 1] += digits[k] >> _DIGIT
        digits[k] &= _LOW
    inside = np.arange(len(digits))[:, None] < used
    body = digits.T[inside.T].astype("<u4").tobytes()
    sums = np.array([zlib.crc32(ids[k * block_ids:(k + 1) * block_ids].astype("<u4").tobytes())
                     for k in range(blocks)], "<u4")
    head = struct.pack("<4sQII", _MAGIC, len(ids), block_ids, len(found))
    return b"".join([head, found.astype("<u4").tobytes(), share.astype("<u4").tobytes(),
                     used.astype("<u4").tobytes(), sums.tobytes(), body])


def decode(segment: bytes) -> np.ndarray:
    """The ids of a segment; raises ValueError if it is damaged, naming the block."""
    magic, count, block_ids, distinct = struct.unpack_from("<4sQII", segment)
    if magic != _MAGIC:
        raise ValueError("not a segment of token ids")
    blocks = -(-count // block_ids)
    at = struct.calcsize("<4sQII")

    def take(n: int) -> np.ndarray:
        nonlocal at
        at += 4 * n
        return np.frombuffer(segment, "<u4", n, at - 4 * n)

    found, share, used, sums = take(distinct).astype(np.int64), take(distinct).astype(np.int64), take(blocks).astype(np.int64), take(blocks)
    body = np.concatenate([take(int(used.sum())), np.zeros(2, "<u4")]).astype(np.uint64)
    start_of = np.concatenate([[0], np.cumsum(share, dtype=np.int64)])
    rank_at = np.repeat(np.arange(distinct), share)
    place = np.cumsum(used) - used
    end = place + used
    mixer = _Mixer(blocks)
    size = np.full(blocks, (1 << 62) - 1, np.uint64)
    rest = (body[place] << _DIGIT) + body[place + 1] if blocks else size
    place = place + 2
    out = np.empty((block_ids, blocks), np.int64)
    for t in range(block_ids):
        second, first = mixer.predict()
        unit = ((1 << _WHOLE) - second - first) >> _TABLE
        step = size >> np.uint64(_WHOLE)
        target = np.minimum(rest // step, np.uint64((1 << _WHOLE) - 1)).astype(np.int64)
        both = second + first
        # Both numbers have 24 bits at most, so that the quotient's whole part is exact.
        rank = rank_at.take(((target - both) / unit).astype(np.int64), mode="clip")
        start, width = both + start_of.take(rank) * unit, share.take(rank) * unit
        now = found.take(rank)
        by_first, by_second = np.flatnonzero((target < both) & (target >= second)), np.flatnonzero(target < second)
        start[by_first], width[by_first], now[by_first] = second[by_first], first[by_first], mixer.guess[1][by_first]
        start[by_second], width[by_second], now[by_second] = 0, second[by_second], mixer.guess[0][by_second]
        rest -= start.astype(np.uint64) * step
        size = width.astype(np.uint64) * step
        short = np.flatnonzero(size <= _LOW)
        more = np.where(place[short] < end[short], body[np.minimum(place[short], len(body) - 1)], np.uint64(0))
        rest[short] = (rest[short] << _DIGIT) + more
        place[short] += 1
        size[short] <<= _DIGIT
        out[t] = now
        mixer.learn(now)
    ids = out.T.reshape(-1)[:count].astype(np.uint32)
    for k in range(blocks):
        if zlib.crc32(ids[k * block_ids:(k + 1) * block_ids].astype("<u4").tobytes()) != sums[k]:
            raise ValueError(f"block {k} of the segment is damaged")
    return ids
