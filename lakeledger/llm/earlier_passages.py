"""Removal of passages that a document with a smaller id holds already.

A passage is a run of at least ``min_words`` words. Every window of that length has an
anchor, its run of few words with the smallest hash, so equal windows have equal
anchors. Only text around anchors that several documents have can repeat. It is dealt
by anchor into shards of bounded size, each different stretch once, with the first
document that has it. For every shard a suffix automaton is built, and the stretches
stream through it: where the longest match is long enough, the state of the automaton
tells the first document with the window. Each automaton thus goes to the task that holds
the text which can match it, not to all tasks, since the text that repeats grows with the
corpus.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import blake2b
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeledger.llm.storage import stored
from lakeledger.llm.text_arrays import (
    BASE, INVERSE, SLICE_BYTES, STEP, WHITE_SPACE, exact_hashes, mixed, powers, text_bytes, text_slices, word_spans,
)

#: Windows in one stretch at most, in multiples of their length.
LONGEST_STRETCH = 4
#: Words for which one automaton is built; a state takes some hundred bytes.
SHARD_WORDS = 100_000
#: Different stretches of one anchor that fit into one automaton.
SHARD_STRETCHES = 2000
#: Stands for a null doc_id, which comes after all others.
NO_ID = 2**63 - 1


def text_parts(batches: Iterable[pa.RecordBatch], overlap: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, int]]:
    """Rows with their texts as bytes, where each begins, and the words before.

    A very long text is cut between words into several parts, each with the next
    ``overlap`` words of the following one.
    """
    for batch in text_slices(batches, "text"):
        data, offsets = text_bytes(batch.column("text"))
        if len(data) <= 2 * SLICE_BYTES:
            yield batch, data, offsets, 0
            continue
        starts, ends = word_spans(~WHITE_SPACE[data], offsets)
        cuts = [*np.unique(np.searchsorted(starts, np.arange(0, len(data), SLICE_BYTES))).tolist(), len(starts)]
        for first, stop in zip(cuts[:-1], cuts[1:], strict=True):
            if first < stop:
                part = data[starts[first] : ends[min(stop + overlap, len(starts)) - 1]]
                yield batch, part, np.array([0, len(part)]), first


def anchored_stretches(words: np.ndarray, bounds: np.ndarray, min_words: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with the same anchor: text, first window, windows, anchor and a hash of all their words."""
    gram = max(1, min_words // 4)
    windows, span = len(words) - min_words + 1, min_words - gram + 1
    if windows <= 0:
        return tuple(np.zeros(0, kind) for kind in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    grams = np.zeros(len(words) - gram + 1, np.uint64)
    for i in range(gram):
        grams = grams * STEP + words[i : i + len(grams)]
    least, width = mixed(grams), 1
    while 2 * width <= span:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    anchors = np.minimum(least[:windows], least[span - width : span - width + windows])

    at = np.arange(windows)
    text = np.searchsorted(bounds, at, "right") - 1
    whole = at + min_words <= bounds[text + 1]
    new = np.append(True, (anchors[1:] != anchors[:-1]) | (text[1:] != text[:-1]))
    new |= (at - np.maximum.accumulate(np.where(new, at, 0))) % (LONGEST_STRETCH * min_words) == 0
    starts = np.flatnonzero(new & whole)  # windows that cross the end of a text follow the whole ones
    stops = np.flatnonzero(np.append(new | ~whole, True))
    stops = stops[np.searchsorted(stops, starts, "right")]
    sums = np.append(np.uint64(0), np.cumsum(words * powers(BASE, len(words))))
    stretch = (sums[stops + min_words - 1] - sums[starts]) * powers(INVERSE, len(sums))[starts]
    return text[starts], starts, stops - starts, anchors[starts], mixed(stretch)


def stretches(docs: DataFrame, min_words: int) -> DataFrame:
    """All stretches of all documents: id, copy, start (in words), windows, anchor, stretch."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets, before in text_parts(batches, min_words - 1):
            starts, ends = word_spans(~WHITE_SPACE[data], offsets)
            bounds = np.searchsorted(starts, offsets)
            text, start, windows, anchor, stretch = anchored_stretches(exact_hashes(data, starts, ends), bounds, min_words)
            rows = batch.select(["id", "copy"]).take(pa.array(text))
            columns = [start - bounds[text] + before, windows, anchor.view(np.int64), stretch.view(np.int64)]
            yield pa.record_batch([*rows.columns, *map(pa.array, columns)], ["id", "copy", "start", "windows", "anchor", "stretch"])

    return docs.mapInArrow(find, "id long, copy long, start long, windows long, anchor long, stretch long")


def cut_stretches(docs: DataFrame, wanted: DataFrame, min_words: int) -> DataFrame:
    """The words of the wanted stretches, one row for each: anchor, stretch, common, id, words."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            data, offsets = text_bytes(batch.column("text"))
            starts, ends = word_spans(~WHITE_SPACE[data], offsets)
            lists = batch.column("wanted")
            text = np.repeat(np.arange(batch.num_rows), lists.value_lengths().to_numpy())
            rows = pa.RecordBatch.from_struct_array(lists.flatten())
            first = np.searchsorted(starts, offsets)[text] + rows.column("start").to_numpy()
            last = first + rows.column("windows").to_numpy() + min_words - 2
            words = [data[a:b].tobytes() for a, b in zip(starts[first].tolist(), ends[last].tolist(), strict=True)]
            yield pa.record_batch(
                [rows.column("anchor"), rows.column("stretch"), rows.column("common"), batch.column("id").take(pa.array(text)), pa.array(words, pa.binary())],
                ["anchor", "stretch", "common", "id", "words"],
            )

    asked = wanted.groupBy("id", "copy").agg(F.collect_list(F.struct("anchor", "stretch", "common", "start", "windows")).alias("wanted"))
    return docs.join(asked, ["id", "copy"]).mapInArrow(cut, "anchor long, stretch long, common boolean, id long, words binary")


class SuffixAutomaton:
    """All runs of words in a shard, with the smallest id of a document that has each."""

    def __init__(self, texts: list[list[bytes]], ids: list[int]):
        self.steps: list[dict] = [{}]
        self.links, self.lengths, self.first = [-1], [0], [NO_ID]
        steps, links, lengths, first = self.steps, self.links, self.lengths, self.first
        last = 0
        for number, (text, doc_id) in enumerate(zip(texts, ids, strict=True)):
            for word in [number, *text]:  # a number is no word, so that no match crosses from one text into the next
                state, at = len(steps), last
                steps.append({})
                lengths.append(lengths[last] + 1)
                first.append(doc_id)
                while at >= 0 and word not in steps[at]:
                    steps[at][word] = state
                    at = links[at]
                if at < 0:
                    links.append(0)
                else:
                    target = steps[at][word]
                    if lengths[target] == lengths[at] + 1:
                        links.append(target)
                    else:
                        twin = state + 1
                        links.append(twin)
                        steps.append(steps[target].copy())
                        lengths.append(lengths[at] + 1)
                        links.append(links[target])
                        first.append(first[target])
                        links[target] = twin
                        while at >= 0 and steps[at].get(word) == target:
                            steps[at][word] = twin
                            at = links[at]
                last = state
        for state in np.argsort(-np.array(lengths), kind="stable").tolist()[:-1]:
            if first[state] < first[links[state]]:
                first[links[state]] = first[state]

    def first_ids(self, text: list[bytes], length: int) -> list[int]:
        """For each window of ``length`` words the smallest id of a document that has it, or NO_ID."""
        steps, links, lengths, first = self.steps, self.links, self.lengths, self.first
        state = matched = 0
        found = []
        for word in text:
            while state and word not in steps[state]:
                state = links[state]
                matched = lengths[state]
            if word in steps[state]:
                state, matched = steps[state][word], matched + 1
            if matched >= length:  # longer matches tell no more
                matched = length
                while lengths[links[state]] >= length:
                    state = links[state]
            found.append(first[state] if matched == length else NO_ID)
        return found[length - 1 :]


def first_holders(texts: DataFrame, min_words: int) -> DataFrame:
    """For runs of windows in each stretch the first document that has them: anchor, stretch, begin, end, first."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in shards(row for batch in batches for row in zip(*(batch.column(name).to_pylist() for name in ("anchor", "stretch", "id", "words")), strict=True)):
            split = [words.split() for *_, words in shard]
            automaton = SuffixAutomaton(split, [row[2] for row in shard])
            found = []
            for (anchor, stretch, *_), text in zip(shard, split, strict=True):
                at = 0
                for first, run in groupby(automaton.first_ids(text, min_words)):
                    end = at + sum(1 for _ in run)
                    found.append((anchor, stretch, at, end, first))
                    at = end
            yield pa.record_batch([pa.array(column, pa.int64()) for column in zip(*found, strict=True)], ["anchor", "stretch", "begin", "end", "first"])

    kind = "anchor long, stretch long, begin long, end long, first long"
    return texts.select("anchor", "stretch", "id", "words").repartition("anchor").sortWithinPartitions("anchor").mapInArrow(search, kind)


def shards(rows: Iterable[tuple]) -> Iterator[list[tuple]]:
    """Rows sorted by anchor, all rows of one together, in lists of some SHARD_WORDS words."""
    shard, size = [], 0
    for _, same in groupby(rows, key=lambda row: row[0]):
        if size >= SHARD_WORDS:
            yield shard
            shard, size = [], 0
        for row in same:
            shard.append(row)
            size += row[3].count(b" ") + 1
    if shard:
        yield shard


def common_holders(texts: DataFrame, min_words: int) -> DataFrame:
    """As ``first_holders``, for anchors with more stretches than one automaton can hold: their windows are compared one by one."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for anchor, stretch, doc_id, text in zip(*(batch.column(name).to_pylist() for name in ("anchor", "stretch", "id", "words")), strict=True):
                words = text.split()
                found += [
                    (anchor, stretch, doc_id, at, blake2b(b" ".join(words[at : at + min_words]), digest_size=16).digest())
                    for at in range(len(words) - min_words + 1)
                ]
            if found:
                *numbers, windows = zip(*found, strict=True)
                yield pa.record_batch([*(pa.array(column, pa.int64()) for column in numbers), pa.array(windows, pa.binary())], ["anchor", "stretch", "id", "begin", "window"])

    windows = texts.select("anchor", "stretch", "id", "words").mapInArrow(cut, "anchor long, stretch long, id long, begin long, window binary")
    windows = stored(windows, "common-windows")
    first = windows.groupBy("window").agg(F.min("id").alias("first"))
    return windows.join(first, "window").select("anchor", "stretch", "begin", (F.col("begin") + 1).alias("end"), "first")


def repeated_spans(docs: DataFrame, min_words: int) -> DataFrame:
    """The words that earlier documents have, for each document with any: id, copy, spans (begin, end)."""
    places = stored(stretches(docs, min_words), "stretches")
    several = places.groupBy("anchor").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    places = stored(places.join(several.select("anchor"), "anchor", "left_semi"), "shared-stretches")
    different = places.groupBy("anchor", "stretch").agg(F.min(F.struct("id", "copy", "start", "windows")).alias("one")).select("anchor", "stretch", "one.*")
    different = stored(different, "different-stretches")
    common = different.groupBy("anchor").agg(F.count("*").alias("n")).where(F.col("n") > SHARD_STRETCHES).select("anchor", F.lit(True).alias("common"))
    wanted = different.join(common, "anchor", "left").withColumn("common", F.coalesce("common", F.lit(False)))
    texts = stored(cut_stretches(docs, wanted, min_words), "stretch-words")
    holders = first_holders(texts.where("not common"), min_words).unionByName(common_holders(texts.where("common"), min_words))
    spans = places.join(stored(holders, "first-holders"), ["anchor", "stretch"]).where("first < id")
    begin, end = F.col("start") + F.col("begin"), F.col("start") + F.col("end") + min_words - 1
    return spans.groupBy("id", "copy").agg(F.collect_set(F.struct(begin.alias("begin"), end.alias("end"))).alias("spans"))


def without_earlier_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Documents without the words of passages that also start in a document with a smaller doc_id.

    Returns doc_id, text (the words kept, joined by one space), n_words and n_removed. A
    passage has ``min_words`` words or more, between spaces, tabs and line ends; case and
    accents count. Passages are looked for in the texts as given, not in what is left of
    them. A null text has no words. A null doc_id comes after all others; rows that share
    a doc_id take nothing from each other. Other columns take no part.
    """

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            data, offsets = text_bytes(batch.column("text"))
            starts, ends = word_spans(~WHITE_SPACE[data], offsets)
            bounds = np.searchsorted(starts, offsets)
            lists = batch.column("spans")
            text = np.repeat(np.arange(batch.num_rows), lists.value_lengths().fill_null(0).to_numpy())
            spans = lists.flatten()
            depth = np.zeros(len(starts) + 1, np.int64)
            np.add.at(depth, bounds[text] + spans.field("begin").to_numpy(), 1)
            np.subtract.at(depth, bounds[text] + spans.field("end").to_numpy(), 1)
            kept = np.cumsum(depth[:-1]) == 0
            after = np.minimum(ends + 1, offsets[1:][np.repeat(np.arange(batch.num_rows), np.diff(bounds))])
            edges = np.zeros(len(data) + 1, np.int8)
            edges[starts[kept]] = 1
            edges[after[kept]] -= 1  # a word keeps the byte after it, which becomes its space
            joined = np.where(WHITE_SPACE[data], np.uint8(32), data)
            taken = np.cumsum(edges[:-1], dtype=np.int8) > 0
            texts = [joined[a:b][taken[a:b]].tobytes().rstrip(b" ").decode() for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)]
            total = np.diff(bounds)
            removed = total - np.diff(np.append(0, np.cumsum(kept))[bounds])
            yield pa.record_batch([batch.column("doc_id"), pa.array(texts, pa.string()), pa.array(total), pa.array(removed)], ["doc_id", "text", "n_words", "n_removed"])

    keyed = docs.select("doc_id", "text", F.coalesce("doc_id", F.lit(NO_ID)).cast("long").alias("id"), F.xxhash64("text").alias("copy"))
    spans = repeated_spans(keyed.select("id", "copy", "text").where(F.octet_length("text") >= 2 * min_words - 1), min_words)
    kind = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text string, n_words long, n_removed long"
    return keyed.join(spans, ["id", "copy"], "left").select("doc_id", "text", "spans").mapInArrow(remove, kind)
