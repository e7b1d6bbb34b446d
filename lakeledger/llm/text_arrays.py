"""Whole Arrow text columns as numpy arrays: bytes, words and word shingles.

Hashes are 64-bit polynomials modulo 2**64, so any stretch of bytes or words is
hashed from two prefix sums, without a Python loop over the text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text handled at once in one Python worker; temporary arrays take some 100 times this.
SLICE_BYTES = 200_000
SHINGLE_WORDS = 5
#: Bytes from which different words can be made up that share a polynomial hash.
LONG_WORD = 256

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
STEP = np.uint64(0xD6E8FEB86659FD93)

BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER_CASE = np.arange(256, dtype=np.uint8)
LOWER_CASE[65:91] += 32

_powers: dict[int, np.ndarray] = {}


def powers(base: int, size: int) -> np.ndarray:
    """base**0 .. base**(size-1) modulo 2**64, kept for the next call."""
    have = _powers.get(base)
    if have is None or len(have) < size:
        steps = np.full(max(size, SLICE_BYTES + 4096), base, np.uint64)
        steps[0] = 1
        have = np.multiply.accumulate(steps)
        if size <= SLICE_BYTES + 4096:
            _powers[base] = have
    return have[:size]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values so that their order looks random."""
    values = (values ^ (values >> np.uint64(32))) * STEP
    return values ^ (values >> np.uint64(29))


def text_slices(batches: Iterable[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows of at most ``limit`` text bytes (one row at least)."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends, start = np.cumsum(lengths, dtype=np.int64), 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts of a column as one byte array, and where each begins (one more at the end)."""
    column = pc.fill_null(column, "")
    wide = pa.types.is_large_string(column.type)
    offsets = np.frombuffer(column.buffers()[1], np.int64 if wide else np.int32)
    offsets = offsets[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Prefix sums from which ``span_hashes`` hashes any stretch of ``data``."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * powers(BASE, len(data)), out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return (sums[ends] - sums[starts]) * powers(INVERSE, len(sums))[starts]


def word_spans(part_of_word: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where words begin and end, given which bytes are part of one and where texts begin."""
    inside = np.zeros(len(part_of_word) + 2, bool)
    inside[1:-1] = part_of_word
    first = np.zeros(len(part_of_word) + 1, bool)
    first[offsets] = True
    return np.flatnonzero(inside[1:] & (~inside[:-1] | first)), np.flatnonzero(inside[:-1] & (~inside[1:] | first))


def exact_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of words as they are. Long words, which could be made to share one, are hashed in another way."""
    hashes = mixed(span_hashes(prefix_hashes(data), starts, ends))
    for i in np.flatnonzero(ends - starts > LONG_WORD).tolist():
        hashes[i] = int.from_bytes(blake2b(data[starts[i] : ends[i]].tobytes(), digest_size=8).digest(), "little")
    return hashes


def word_hashes(data: np.ndarray, offsets: np.ndarray, blank: np.ndarray = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every lower-cased word, and the number of words before each text."""
    starts, ends = word_spans(~blank[data], offsets)
    return exact_hashes(LOWER_CASE[data], starts, ends), np.searchsorted(starts, offsets)


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, size: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its runs of ``size`` words.

    A text of fewer words has its whole sequence as the only one; a text
    without words has none.
    """
    runs = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for i in range(size):
        runs = runs * STEP + words[i : i + len(runs)]
    runs = mixed(runs)
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        if end - start >= size:
            yield np.unique(runs[start : end - size + 1])
        elif end > start:
            whole = np.full(1, end - start, np.uint64)
            for i in range(start, end):
                whole = whole * STEP + words[i]
            yield mixed(whole)
        else:
            yield np.zeros(0, np.uint64)


def list_array(parts: list[np.ndarray], kind: pa.DataType) -> pa.ListArray:
    """One list for each array of ``parts``."""
    ends = np.cumsum([0, *map(len, parts)]).astype(np.int32)
    values = np.concatenate(parts) if parts else np.zeros(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values).cast(kind))
