"""Benchmark items found inside documents.

An item may be far shorter than a document that holds it, so likeness of the whole
texts says nothing; what counts is the share of the item's word shingles that the
document has. Items are partitioned by size. Each partition keeps as many of the
lowest shingle hashes of its items, a MinHash sketch, as make it certain that a
document with the wanted share has at least one of them. Documents too short for a
partition skip it. Hits are verified with the shingles themselves.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeledger.llm.text_arrays import SHINGLE_WORDS, shingle_hashes, text_bytes, text_slices, word_hashes

#: Words of items searched for in one pass over the documents; more items take more passes.
PASS_WORDS = 2_000_000
#: The same for items too short for shingles, in items.
PASS_SHORT_ITEMS = 200_000

#: Words are runs of letters and digits; all that is not ASCII counts as letters.
NOT_WORD = np.ones(256, bool)
NOT_WORD[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False
WORD = re.compile(r"[0-9A-Za-z\x80-\U0010ffff]+")


def case_folded(texts: pa.Array) -> pa.Array:
    """The texts without differences of case, in any script."""
    return pa.array([text and text.casefold() for text in texts.to_pylist()], pa.string())


def word_shingles(text: str) -> set[str]:
    words = WORD.findall(text)
    return {" ".join(words[i : i + SHINGLE_WORDS]) for i in range(len(words) - SHINGLE_WORDS + 1)}


class ItemSketches:
    """Sketches of items, partitioned by size: for each partition its least size, hashes and their items."""

    def __init__(self, items: list[tuple[int, str]], least: float):
        self.least = least
        texts = case_folded(pa.array([text for _, text in items], pa.string()))
        self.shingles = [(item, word_shingles(text)) for (item, _), text in zip(items, texts.to_pylist(), strict=True)]
        data, offsets = text_bytes(texts)
        sizes: dict[int, list[tuple[np.ndarray, int]]] = defaultdict(list)
        for i, hashes in enumerate(shingle_hashes(*word_hashes(data, offsets, NOT_WORD))):
            if self.shingles[i][1]:
                sizes[len(hashes).bit_length()].append((hashes[: len(hashes) - int(np.ceil(least * len(hashes) - 1e-9)) + 1], i))
        self.partitions = []
        for bits, sketches in sorted(sizes.items()):
            hashes = np.concatenate([hashes for hashes, _ in sketches])
            owners = np.repeat([i for _, i in sketches], [len(hashes) for hashes, _ in sketches])
            order = np.argsort(hashes)
            self.partitions.append((least * 2 ** (bits - 1), hashes[order], owners[order]))

    def matches(self, column: pa.Array) -> list[list[dict]]:
        """For each text the items it holds, with the share of their shingles."""
        column = case_folded(column)
        found: list[set[int]] = [set() for _ in range(len(column))]
        for row, hashes in enumerate(shingle_hashes(*word_hashes(*text_bytes(column), NOT_WORD))):
            for size, sketch, owners in self.partitions:
                if len(hashes) < size:
                    break
                near = np.searchsorted(hashes, sketch) if len(sketch) < len(hashes) else None
                if near is None:
                    hit = np.isin(sketch, hashes)
                else:
                    hit = hashes[np.minimum(near, len(hashes) - 1)] == sketch
                found[row].update(owners[hit].tolist())
        return [self.verified(column[row].as_py(), items) if items else [] for row, items in enumerate(found)]

    def verified(self, text: str, items: set[int]) -> list[dict]:
        shingles = word_shingles(text)
        shares = [(self.shingles[i][0], len(self.shingles[i][1] & shingles) / len(self.shingles[i][1])) for i in sorted(items)]
        return [{"item_id": item, "containment": share} for item, share in shares if share >= self.least]


def searcher(items: list[tuple[int, str]], least: float) -> Callable[[pd.Series], pd.Series]:
    sketches: list[ItemSketches] = []

    def search(texts: pd.Series) -> pd.Series:
        if not sketches:
            sketches.append(ItemSketches(items, least))
        batch = pa.record_batch([pa.array(texts, pa.string())], ["text"])
        return pd.Series([found for part in text_slices([batch], "text") for found in sketches[0].matches(part.column(0))], dtype=object)

    return search


def find_items(docs: DataFrame, items: DataFrame, least: float = 0.8, pass_words: int = PASS_WORDS) -> DataFrame:
    """Add ``matches``: each item (item_id, containment) with at least the share ``least`` of its shingles in ``text``.

    ``items`` has item_id and text. Case and punctuation do not matter. Items of fewer
    than five words are left to ``find_short_items``; null texts take no part.
    Other columns stay, but for an earlier one of that name. Documents are not
    shuffled. Items go to the tasks in passes of a bounded number of words.
    """
    items = items.where("text is not null").select("item_id", "text")
    words = items.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = -(-words // (6 * pass_words))
    found = F.array().cast("array<struct<item_id: long, containment: double>>")
    for number in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == number).collect()
        search = F.pandas_udf(searcher([tuple(row) for row in part], least), "array<struct<item_id: long, containment: double>>")
        found = F.concat(found, search("text"))
    return docs.withColumn("matches", found)


def short_sequences(texts: pd.Series) -> pd.Series:
    """The words of each text that has fewer than a shingle; null for others."""
    words = [WORD.findall((text or "").casefold()) for text in texts]
    return pd.Series([" ".join(own) if 0 < len(own) < SHINGLE_WORDS else None for own in words], dtype=object)


def sequence_searcher(items: list[tuple[int, str]]) -> Callable[[pd.Series], pd.Series]:
    owners: dict[str, set[int]] = {}
    for item, sequence in items:
        owners.setdefault(sequence, set()).add(item)
    lengths = {sequence.count(" ") + 1 for sequence in owners}

    def search(texts: pd.Series) -> pd.Series:
        found = []
        for text in texts:
            words = WORD.findall((text or "").casefold())
            runs = {" ".join(words[i : i + n]) for n in lengths for i in range(len(words) - n + 1)}
            found.append(list(set().union(*(owners[run] for run in runs & owners.keys()))))
        return pd.Series(found, dtype=object)

    return search


def find_short_items(docs: DataFrame, items: DataFrame, pass_items: int = PASS_SHORT_ITEMS) -> DataFrame:
    """Add ``short_matches``: the item_id of each item of one to four words that ``text`` holds as a whole.

    Documents often hold such items by chance, so they are apart from those of ``find_items``.
    """
    short = items.select("item_id", F.pandas_udf(short_sequences, "string")("text").alias("sequence")).where("sequence is not null")
    passes = -(-short.count() // pass_items)
    found = F.array().cast("array<long>")
    for number in range(passes):
        part = short.where(F.pmod(F.xxhash64("item_id", "sequence"), F.lit(passes)) == number).collect()
        found = F.concat(found, F.pandas_udf(sequence_searcher([tuple(row) for row in part]), "array<long>")("text"))
    return docs.withColumn("short_matches", found)
