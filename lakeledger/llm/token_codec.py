"""A compact byte format for token ids: a range coder driven by mixed predictions.

Ids are cut into blocks that are reset and checked on their own. Inside a block
three orders each predict the next id: order 2 the one that followed the last two
ids, order 1 the one that followed the last, order 0 the block's most frequent. Their
weights follow their hits so far; the rest of the probability goes to the id
counts in the header. All blocks of a chunk advance side by side as numpy lanes.

Layout of a chunk (little-endian): magic, counts of ids, of blocks and of header
bytes; the zlib-packed distinct ids and their frequencies; for each block its
bytes and the CRC-32 of its ids; then the coded blocks.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

MAGIC = b"IDS1"
BLOCK_IDS = 4096
#: Ids coded at once, which bounds the memory: some 60 bytes each.
CHUNK_IDS = BLOCK_IDS * 1024

#: Shares of the probability: in all, and at most for each order.
SHARES, MOST = 256, 80
PAIR_SLOTS, COUNT_SLOTS = 1024, 1024
#: The coder holds 64 bits and gives out 16 at a time.
TOP, BOTTOM = np.uint64(1 << 48), np.uint64((1 << 32) - 1)
WORD = np.uint64(16)


class Model:
    """What the lanes expect next. Encoder and decoder step through the same states."""

    def __init__(self, lanes: int, frequencies: np.ndarray):
        self.sums = np.append(0, np.cumsum(frequencies)).astype(np.uint64)
        self.frequencies = frequencies.astype(np.uint64)
        self.unit = self.sums[-1]
        self.lane = np.arange(lanes) * PAIR_SLOTS  # where its slots begin in each table
        self.pairs = np.zeros(lanes * PAIR_SLOTS, np.int64)
        self.singles = np.zeros(lanes * PAIR_SLOTS, np.int64)
        self.counts = np.zeros(lanes * COUNT_SLOTS, np.int16)
        self.most = np.zeros(lanes, np.int16)
        self.expected = np.zeros((3, lanes), np.int64)
        self.hits = np.full((3, lanes), 512, np.int64)  # of 4096, lately
        self.last = self.lane.copy()
        self.pair = self.lane.copy()
        self.weigh()

    def weigh(self) -> None:
        shares = self.hits * MOST >> 12
        self.weights = shares.astype(np.uint64) * self.unit
        self.rest = (SHARES - shares.sum(axis=0)).astype(np.uint64)

    def interval(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each id's probability starts, and its size."""
        start, size = self.sums.take(ids) * self.rest, self.frequencies.take(ids) * self.rest
        for expected, weights in zip(self.expected, self.weights, strict=True):
            start += weights * (expected < ids)
            size += weights * (expected == ids)
        return start, size

    def ids_at(self, points: np.ndarray, lookup: np.ndarray) -> np.ndarray:
        """The id whose interval holds each point."""
        below = np.zeros(len(points), np.uint64)
        exact = np.full(len(points), -1)
        for expected, weights in zip(self.expected, self.weights, strict=True):
            start, size = self.interval(expected)
            below += np.where(start + size <= points, weights, 0).astype(np.uint64)
            exact = np.where((start <= points) & (points < start + size), expected, exact)
        plain = lookup[np.where(exact < 0, (points - np.where(exact < 0, below, 0)) // self.rest, 0).astype(np.int64)]
        return np.where(exact < 0, plain, exact)

    def learn(self, ids: np.ndarray) -> None:
        self.hits += ((self.expected == ids) * 4096 - self.hits) >> 4
        self.pairs[self.pair] = ids
        self.singles[self.last] = ids
        slot = self.lane + (ids & (COUNT_SLOTS - 1))
        seen = self.counts.take(slot) + np.int16(1)
        self.counts[slot] = seen
        leads = seen >= self.most
        np.copyto(self.most, seen, where=leads)
        self.pair = self.lane + ((self.last * 1297 + ids) & (PAIR_SLOTS - 1))
        self.last = self.lane + (ids & (PAIR_SLOTS - 1))
        self.pairs.take(self.pair, out=self.expected[0], mode="clip")
        self.singles.take(self.last, out=self.expected[1], mode="clip")
        np.copyto(self.expected[2], ids, where=leads)
        self.weigh()

    def shorten(self, lanes: int) -> None:
        """Go on with the first lanes only."""
        for name in ("lane", "most", "last", "pair", "rest"):
            setattr(self, name, getattr(self, name)[:lanes])
        for name in ("expected", "hits", "weights"):
            setattr(self, name, getattr(self, name)[:, :lanes])


def encode_chunk(ids: np.ndarray) -> bytes:
    """Pack up to CHUNK_IDS ids of up to 32 bits."""
    distinct, places, counts = np.unique(ids, return_inverse=True, return_counts=True)
    frequencies = scaled(counts)
    blocks = -(-len(ids) // BLOCK_IDS)
    table = zlib.compress(np.diff(distinct.astype("<u4"), prepend=np.uint32(0)).astype("<u4").tobytes() + frequencies.astype("<u4").tobytes())
    if not blocks:
        return MAGIC + struct.pack("<III", 0, 0, len(table)) + table
    grid = np.zeros(blocks * BLOCK_IDS, np.int64)
    grid[: len(ids)] = places
    steps = np.ascontiguousarray(grid.reshape(blocks, BLOCK_IDS).T)
    tail = len(ids) - (blocks - 1) * BLOCK_IDS

    model = Model(blocks, frequencies)
    total = np.uint64(SHARES) * model.unit
    low, size = np.zeros(blocks, np.uint64), np.full(blocks, 2**64 - 1, np.uint64)
    words = np.zeros((blocks, 2 * BLOCK_IDS + 8), np.uint16)
    flat, firsts = words.reshape(-1), np.arange(blocks) * words.shape[1]
    filled = firsts.copy()
    lanes = blocks
    for step, now in enumerate(steps):
        if step == tail and lanes == blocks:
            lanes -= 1
            if not lanes:
                break
            model.shorten(lanes)
        now = now[:lanes]
        start, share = model.interval(now)
        unit = size[:lanes] // total
        low[:lanes] += start * unit
        size[:lanes] = share * unit
        settle(low[:lanes], size[:lanes], flat, filled)
        model.learn(now)
    for _ in range(4):
        flat[filled] = low >> np.uint64(48)
        low <<= WORD
        filled += 1
    coded = [words[i, :n].astype("<u2").tobytes() for i, n in enumerate((filled - firsts).tolist())]
    sums = [zlib.crc32(ids[i : i + BLOCK_IDS].astype("<u4").tobytes()) for i in range(0, len(ids), BLOCK_IDS)]
    index = np.array([list(map(len, coded)), sums], "<u4").T.tobytes()
    return b"".join([MAGIC, struct.pack("<III", len(ids), blocks, len(table)), table, index, *coded])


def settle(low: np.ndarray, size: np.ndarray, words: np.ndarray, filled: np.ndarray, read: np.ndarray | None = None) -> None:
    """Shift out the bits that are certain; when decoding, shift as many into ``read``.

    ``filled`` holds each lane's place in ``words``, which is flat.
    """
    left = None
    while True:
        a, b = (low, size) if left is None else (low.take(left), size.take(left))
        certain = (a ^ (a + b)) < TOP
        more = np.flatnonzero(certain | (b <= BOTTOM))
        if not len(more):
            return
        left = more if left is None else left.take(more)
        a, b, at = a.take(more), b.take(more), filled.take(left)
        b = np.where(certain.take(more), b, (~a + np.uint64(1)) & BOTTOM)
        if read is None:
            words[at] = a >> np.uint64(48)
        else:
            read[left] = (read.take(left) << WORD) | words.take(at)
        filled[left] = at + 1
        low[left], size[left] = a << WORD, b << WORD


def scaled(counts: np.ndarray) -> np.ndarray:
    """Frequencies of at least 1 whose sum is a power of two, 2**16 or as much as the ids need."""
    if not len(counts):
        return counts
    total = 1 << max(16, int(4 * len(counts) - 1).bit_length())
    out = 1 + counts * (total - len(counts)) // counts.sum()
    out[counts.argmax()] += total - out.sum()
    return out


def decode_chunk(data: bytes) -> np.ndarray:
    """The ids of a chunk; ValueError if it is damaged."""
    if data[:4] != MAGIC:
        raise ValueError("not a chunk of token ids")
    n, blocks, size = struct.unpack_from("<III", data, 4)
    if not n:
        return np.zeros(0, np.uint32)
    table = np.frombuffer(zlib.decompress(data[16 : 16 + size]), "<u4").reshape(2, -1)
    distinct, frequencies = np.cumsum(table[0], dtype=np.uint32), table[1].astype(np.int64)
    index = np.frombuffer(data, "<u4", 2 * blocks, 16 + size).reshape(-1, 2)
    place = 16 + size + 8 * blocks
    words = np.zeros((blocks, int(index[:, 0].max()) // 2 + 8), np.uint16)
    for i, length in enumerate(index[:, 0].tolist()):
        words[i, : length // 2] = np.frombuffer(data, "<u2", length // 2, place)
        place += length

    model = Model(blocks, frequencies)
    lookup = np.repeat(np.arange(len(distinct)), frequencies)
    total = np.uint64(SHARES) * model.unit
    low, span = np.zeros(blocks, np.uint64), np.full(blocks, 2**64 - 1, np.uint64)
    read, filled = np.zeros(blocks, np.uint64), np.arange(blocks) * words.shape[1] + 4
    for i in range(4):
        read = (read << WORD) | words[:, i]
    flat = words.reshape(-1)
    steps = np.zeros((BLOCK_IDS, blocks), np.int64)
    tail, lanes = n - (blocks - 1) * BLOCK_IDS, blocks
    for step in range(BLOCK_IDS):
        if step == tail and lanes == blocks:
            lanes -= 1
            if not lanes:
                break
            model.shorten(lanes)
        unit = span[:lanes] // total
        points = np.minimum((read[:lanes] - low[:lanes]) // unit, total - np.uint64(1))
        now = model.ids_at(points, lookup)
        start, share = model.interval(now)
        low[:lanes] += start * unit
        span[:lanes] = share * unit
        settle(low[:lanes], span[:lanes], flat, filled, read)
        model.learn(now)
        steps[step, :lanes] = now
    ids = distinct[steps.T.reshape(-1)[:n]]
    for i, expected in enumerate(index[:, 1].tolist()):
        if zlib.crc32(ids[i * BLOCK_IDS : (i + 1) * BLOCK_IDS].astype("<u4").tobytes()) != expected:
            raise ValueError(f"block {i} of a chunk of token ids is damaged")
    return ids
