"""Token ids of whole texts, exactly as the tokenizers library gives them.

Byte-pair tokenizers of the kinds used here never join a letter to the white
space or punctuation that follows it. So a text falls into pieces, mostly a run of
white space and the word after it, whose ids can be looked up once and used again,
by a 64-bit hash. A text is cut only where this is certain, and each distinct piece
is encoded by a library: tiktoken where the vocabulary is one of bytes, which it
runs several times faster with the same ids, and tokenizers for all others.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa

from lakeledger.llm.text_arrays import LOWER_CASE, WHITE_SPACE, prefix_hashes, span_hashes, text_bytes

#: Distinct pieces whose ids one Python worker remembers, and slots of their table.
REMEMBERED, SLOTS = 1_500_000, 1 << 22

#: How byte-level vocabularies split texts before merging bytes.
BYTE_LEVEL_SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to the variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def library_encoder(path: str) -> tuple[Callable[[list[str]], list[list[int]]], bool]:
    """Encodes lists of texts; and whether white space and the case of letters are dropped.

    A text that spells a control token is ordinary text.
    """
    with open(path, encoding="utf-8") as file:
        settings = json.load(file)
    added = {token["content"] for token in settings["added_tokens"]}
    splitter = settings["pre_tokenizer"]
    if settings["normalizer"] is None and splitter["type"] == "ByteLevel" and splitter["use_regex"] and not splitter["add_prefix_space"]:
        import tiktoken

        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes written as themselves; the others follow from 256
        letters = {chr(byte): byte for byte in plain}
        letters |= {chr(256 + i): byte for i, byte in enumerate(sorted({*range(256)} - {*plain}))}
        ranks = {bytes(map(letters.__getitem__, word)): i for word, i in settings["model"]["vocab"].items() if word not in added}
        encoding = tiktoken.Encoding(os.path.basename(path), pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens={})
        return lambda texts: [encoding.encode_ordinary(text) for text in texts], False

    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    steps = {step["type"] for step in (settings["normalizer"] or {}).get("normalizers", [])}
    return lambda texts: [done.ids for done in tokenizer.encode_batch_fast(texts, add_special_tokens=False)], {"Replace", "Lowercase"} <= steps


class TextEncoder:
    """Encodes Arrow text columns with the tokenizer of one vocabulary file."""

    def __init__(self, path: str):
        self.encode_texts, self.folded = library_encoder(path)
        self.clear()

    def clear(self) -> None:
        self.count = 0
        self.keys = np.zeros(SLOTS, np.uint64)
        self.places = np.zeros(SLOTS, np.int32)
        self.ids = np.zeros(1 << 20, np.uint32)
        self.starts = np.zeros(REMEMBERED + 1, np.int64)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Slot of each hash, or of the free place where it belongs."""
        slots = (hashes >> np.uint64(20)).astype(np.int64) & (SLOTS - 1)
        left = np.arange(len(hashes))
        while len(left):
            kept = self.keys[slots[left]]
            left = left[(kept != hashes[left]) & (kept != 0)]
            slots[left] = (slots[left] + 1) & (SLOTS - 1)
        return slots

    def remember(self, hashes: np.ndarray, texts: list[str]) -> None:
        encoded = self.encode_texts(texts)
        lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
        start, end = self.starts[self.count], self.starts[self.count] + lengths.sum()
        while end > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        self.ids[start:end] = np.fromiter((i for ids in encoded for i in ids), np.uint32, end - start)
        places = np.arange(self.count, self.count + len(texts))
        self.starts[places + 1] = start + np.cumsum(lengths)
        self.count += len(texts)
        while len(hashes):  # of hashes that meet in a free slot, one stays and the others go on
            slots = self.find(hashes)
            self.keys[slots] = hashes
            self.places[slots] = places
            lost = self.keys[slots] != hashes
            hashes, places = hashes[lost], places[lost]

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each text begins (one more at the end). Null is empty."""
        data, offsets = text_bytes(column)
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        cuts = piece_starts(data, offsets)
        starts, ends = cuts, np.append(cuts[1:], len(data))
        if self.folded:
            data = LOWER_CASE[data]
            starts = np.where(data[starts] == 32, starts + 1, starts)
        hashes = np.maximum(span_hashes(prefix_hashes(data), starts, ends), np.uint64(1))
        step, parts, counts = REMEMBERED // 4, [], []
        for i in range(0, len(hashes), step):
            ids, lengths = self.piece_ids(data, hashes[i : i + step], starts[i : i + step], ends[i : i + step])
            parts.append(ids)
            counts.append(lengths)
        return np.concatenate(parts), np.append(0, np.cumsum(np.concatenate(counts)))[np.searchsorted(cuts, offsets)]

    def piece_ids(self, data: np.ndarray, hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the pieces in a row, and how many each has."""
        slots = self.find(hashes)
        new = np.flatnonzero(self.keys[slots] == 0)
        if len(new):
            if self.count + len(new) > REMEMBERED:
                self.clear()
                new = np.arange(len(hashes))
            distinct, first = np.unique(hashes[new], return_index=True)
            spans = zip(starts[new[first]].tolist(), ends[new[first]].tolist(), strict=True)
            self.remember(distinct, [data[a:b].tobytes().decode() for a, b in spans])
            slots = self.find(hashes)
        places = self.places[slots]
        first, lengths = self.starts[places], self.starts[places + 1] - self.starts[places]
        ends = np.cumsum(lengths)
        return self.ids[np.arange(ends[-1]) + np.repeat(first - ends + lengths, lengths)], lengths


LETTERS = np.zeros(256, bool)
LETTERS[[*range(48, 58), *range(65, 91), *range(97, 123)]] = True
MARKS = ~LETTERS & ~WHITE_SPACE
MARKS[128:] = False


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where a text, a run of white space or a punctuation mark after a letter begins.

    Wide white space of Unicode belongs to the run after it; since its last byte
    does not tell, no cut is made after bytes that may end one.
    """
    blank = WHITE_SPACE[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-1] = blank[1:] & ~blank[:-1]
    wide = np.flatnonzero(cut[:-1])
    before, second, third = data[wide - 1], data[np.maximum(wide - 2, 0)], data[np.maximum(wide - 3, 0)]
    unsure = (second == 0xC2) & ((before == 0x85) | (before == 0xA0)) | (third >= 0xE1) & (third <= 0xE3)
    cut[wide[unsure]] = False
    accented = np.zeros(len(data), bool)  # the second byte of a Latin letter such as é; \xd7 and \xf7 are signs
    accented[1:] = (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)
    cut[1:-1] |= MARKS[data[1:]] & (LETTERS[data[:-1]] | accented[:-1])
    cut[offsets] = True
    return np.flatnonzero(cut[:-1])


@lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """One encoder for each vocabulary file and Python worker."""
    return TextEncoder(path)
