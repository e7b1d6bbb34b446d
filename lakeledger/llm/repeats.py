"""Repeated stretches of text, found and removed byte by byte.

A string of the minimum length is assigned to an anchor, the lowest hash of a short
stretch inside it. Equal strings have equal anchors, so only texts around anchors that
occur again need to meet, in one task for each anchor. There the Burrows-Wheeler
transform of these texts is searched breadth first: intervals of rows that share a
prefix are extended backward, a byte at a time, which gives the common prefixes of
neighbouring rows by increasing length. At the minimum length the search stops: rows
that it has not parted begin with the same string.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeledger.llm.storage import stored
from lakeledger.llm.text_arrays import INVERSE, mixed, powers, prefix_hashes, span_hashes, text_bytes, text_slices
from lakeledger.session import small_batches

#: Text searched at once in a task, unless one anchor has more. Its arrays take some 100 times this.
SEARCH_BYTES = 300_000
#: An anchor with more different texts around it is split: its strings are counted by their hashes.
COMMON = 10_000
#: Bytes of text whose runs are looked through together for anchors that occur again; there is a run for about 60 of them.
PART_BYTES = 16_000_000
#: Runs that are handed on, or looked through, at once.
PACKED_RUNS = 100_000
#: Ends a text in the transform; it does not occur in UTF-8.
SEPARATOR = 0xFF
#: Stands for a null doc_id in joins.
NO_ID = -(2**63)

KEY = ["id", "copy"]
RANGE = "id long, copy long, start long, windows long"


def anchor_bytes(minimum: int) -> int:
    """Length of an anchor. Short ones are phrases that any text may have, and the more text there is, the more of them meet by chance."""
    return max(1, minimum * 2 // 5)


def anchored_ranges(data: np.ndarray, offsets: np.ndarray, minimum: int) -> dict[str, np.ndarray]:
    """Runs of strings of the minimum length that share an anchor.

    For each run: row of its text, start in it, number of strings (``windows``), and
    hashes of the anchor and of all text in the run.
    """
    size = anchor_bytes(minimum)
    sums = prefix_hashes(data)
    hashes = mixed((sums[size:] - sums[:-size]) * powers(INVERSE, max(0, len(sums) - size)))
    lowest = (hashes >> np.uint64(31) << np.uint64(31)) | np.arange(len(hashes), dtype=np.uint64)
    width, places = 1, minimum - size + 1
    while width < places:
        step = min(width, places - width)
        lowest, width = np.minimum(lowest[:-step], lowest[step:]), width + step
    new = np.zeros(len(lowest), bool)
    new[1:] = lowest[1:] != lowest[:-1]
    cuts = np.concatenate([offsets[:-1], np.maximum(offsets[:-1], offsets[1:] - minimum + 1)])  # where texts and their last strings end
    new[cuts[cuts < len(new)]] = True
    begin = np.flatnonzero(new)
    windows = np.diff(np.append(begin, len(new)))
    row = np.searchsorted(offsets, begin, "right") - 1
    whole = begin + minimum <= offsets[row + 1]
    begin, windows, row = begin[whole], windows[whole], row[whole]
    anchor = hashes[(lowest[begin] & np.uint64((1 << 31) - 1)).astype(np.int64)]
    return {
        "row": row, "start": begin - offsets[row], "windows": windows,
        "anchor": anchor.view(np.int64), "segment": span_hashes(sums, begin, begin + windows - 1 + minimum).view(np.int64),
    }


def sorted_rotations(data: np.ndarray, minimum: int) -> np.ndarray:
    """Places of ``data``, read as a ring, in the order of their first bytes, ``minimum`` of them or more."""
    n = len(data)
    ring = np.resize(data, n + 8).astype(np.uint64)
    keys = np.zeros(n, np.uint64)
    for i in range(8):
        keys = keys << np.uint64(8) | ring[i : n + i]
    order = np.argsort(keys, kind="stable")
    new = np.append(True, keys[order][1:] != keys[order][:-1])
    ranks = np.empty(n, np.int64)
    ranks[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    known = 8
    while known < minimum:
        tied = np.flatnonzero(~(new & np.append(new[1:], True)))  # only rows that are still equal to a neighbour
        if not len(tied):
            break
        rows = order[tied]
        group, rest = ranks[rows], ranks[(rows + known) % n]
        again = np.argsort(group * n + rest, kind="stable")
        rows, group, rest = rows[again], group[again], rest[again]
        order[tied] = rows
        new[tied] = np.append(True, (group[1:] != group[:-1]) | (rest[1:] != rest[:-1]))
        ranks[rows] = np.maximum.accumulate(np.where(new[tied], tied, 0))
        known *= 2
    return order


def repeated_strings(data: np.ndarray, minimum: int) -> np.ndarray:
    """Whether the string of ``minimum`` bytes at each place of the ring ``data`` is there more than once."""
    n = len(data)
    order = sorted_rotations(data, minimum)
    transform = data[order - 1]
    by_byte = np.argsort(transform, kind="stable")
    extended = np.empty(n, np.int64)  # the row of each row's text with the byte before it
    extended[by_byte] = np.arange(n)
    after, before = np.full(n, n), np.full(n, -1)
    same = transform[by_byte][1:] == transform[by_byte][:-1]
    after[by_byte[:-1][same]] = by_byte[1:][same]
    before[by_byte[1:][same]] = by_byte[:-1][same]

    parted = np.zeros(n + 1, bool)  # whether a row differs from the one above within the length searched
    low, high = np.zeros(1, np.int64), np.full(1, n)
    for _ in range(minimum):
        sizes = high - low
        ends = np.cumsum(sizes)
        rows = np.arange(ends[-1]) + np.repeat(low - ends + sizes, sizes)
        first, last = before[rows] < np.repeat(low, sizes), after[rows] >= np.repeat(high, sizes)
        interval = np.repeat(np.arange(len(low)), sizes)
        first, last = np.flatnonzero(first), np.flatnonzero(last)
        first = first[np.argsort(interval[first] * 256 + transform[rows[first]], kind="stable")]
        last = last[np.argsort(interval[last] * 256 + transform[rows[last]], kind="stable")]
        low, high = extended[rows[first]], extended[rows[last]] + 1
        new = ~parted[high]
        low, high = low[new], high[new]
        parted[high] = True
        if not len(low):
            break
    parted[0] = parted[n] = True
    repeated = np.zeros(n, bool)
    repeated[order] = ~(parted[:-1] & parted[1:])
    return repeated


def runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each run of true flags."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], flags.astype(np.int8), [0]])))
    return edges[::2], edges[1::2]


def again_found(packed: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    """Of runs, a column each with its anchor in the first row, all whose anchor occurs again.

    Of each anchor one run is held, so memory does not grow with the runs of a common one.
    """
    held, told, waiting, size = None, np.zeros(0, bool), [], 0

    def sifted() -> np.ndarray:
        nonlocal held, told, size
        runs = np.concatenate([*([] if held is None else [held]), *waiting], axis=1)
        known = np.append(told, np.zeros(runs.shape[1] - len(told), bool))
        waiting.clear()
        order = np.argsort(runs[0], kind="stable")  # the run held comes first
        runs, known = runs[:, order], known[order]
        new = np.append(True, runs[0, 1:] != runs[0, :-1])[: len(order)]
        several = ~(new & np.append(new[1:], True)[: len(order)])
        held, told, size = runs[:, new], several[new] | known[new], 0
        return runs[:, several & ~known]

    for runs in packed:
        waiting.append(runs)
        size += runs.shape[1]
        if size >= max(PACKED_RUNS, len(told)):
            yield sifted()
    if waiting:
        yield sifted()


def shared_anchors(docs: DataFrame, minimum: int) -> DataFrame:
    """The runs of strings whose anchor occurs more than once: anchor, segment, id, copy, start, windows.

    Most anchors occur once, so runs travel packed, a binary row for each part and some of the text.
    """
    names = ["anchor", "segment", *KEY, "start", "windows"]
    parts = -(-(docs.agg(F.sum(F.octet_length("text"))).first()[0] or 1) // PART_BYTES)

    def dealt(some: list[np.ndarray]) -> pa.RecordBatch:
        runs = np.concatenate(some, axis=1)
        part = runs[0] % parts
        order = np.argsort(part, kind="stable")
        found, cuts = np.unique(part[order], return_index=True)
        return pa.record_batch([pa.array(found), pa.array([piece.tobytes() for piece in np.split(runs[:, order], cuts[1:], axis=1)][: len(found)], pa.binary())], ["part", "runs"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        some: list[np.ndarray] = []
        for batch in text_slices(batches, "text"):
            found = anchored_ranges(*text_bytes(batch.column("text")), minimum)
            found |= {name: batch.column(name).to_numpy()[found["row"]] for name in KEY}
            some.append(np.stack([found[name] for name in names]))
            if sum(runs.shape[1] for runs in some) >= PACKED_RUNS:
                yield dealt(some)
                some.clear()
        if some:
            yield dealt(some)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packed = (np.frombuffer(runs.as_buffer(), np.int64).reshape(len(names), -1) for batch in batches for runs in batch.column("runs"))
        for runs in again_found(packed):
            yield pa.record_batch([pa.array(row) for row in runs], names)

    packed = docs.select(*KEY, "text").mapInArrow(pack, "part long, runs binary")
    return packed.repartition(parts, "part").mapInArrow(search, ", ".join(f"{name} long" for name in names))


def search_segments(segments: DataFrame, minimum: int) -> DataFrame:
    """Of segments (anchor, id, copy, start, text), the ranges of strings that also start elsewhere in them."""

    def found(table: pa.Table) -> pa.RecordBatch:
        texts = pa.concat_arrays(table.column("text").chunks)
        offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
        data = np.insert(np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]], offsets[1:] - offsets[0], SEPARATOR)
        bounds = offsets - offsets[0] + np.arange(len(offsets))
        flags = repeated_strings(data, minimum)
        row = np.repeat(np.arange(len(texts)), np.diff(bounds))
        flags &= np.arange(len(data)) + minimum < bounds[row + 1]
        start, end = runs(flags)
        rows = table.take(pa.array(row[start])).combine_chunks()
        return pa.record_batch([
            *(pa.array(rows.column(name).to_numpy(), pa.int64()) for name in KEY), rows.column("start").to_numpy() + start - bounds[row[start]], end - start,
        ], ["id", "copy", "start", "windows"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Collect whole anchors up to the size of one search."""
        waiting: list[pa.Table] = []
        for batch in batches:
            table = pa.Table.from_batches([batch])
            anchors = table.column("anchor").to_numpy()
            cuts = [*(np.flatnonzero(anchors[1:] != anchors[:-1]) + 1).tolist()]
            sizes = np.cumsum(np.diff(np.frombuffer(batch.column("text").buffers()[1], np.int32)[batch.column("text").offset :][: len(anchors) + 1]))
            held, start = sum(part.column("text").nbytes for part in waiting), 0
            if waiting and len(anchors) and waiting[-1].column("anchor")[-1].as_py() != anchors[0]:
                cuts.insert(0, 0)
            for cut in cuts:
                if held + (sizes[cut - 1] if cut else 0) - (sizes[start - 1] if start else 0) >= SEARCH_BYTES:
                    yield found(pa.concat_tables([*waiting, table.slice(start, cut - start)]))
                    waiting, held, start = [], 0, cut
            waiting.append(table.slice(start))
        if sum(map(len, waiting)):
            yield found(pa.concat_tables(waiting))

    return segments.repartition("anchor").sortWithinPartitions("anchor", *KEY, "start").mapInArrow(search, RANGE)


def cut_segments(minimum: int):
    """The stretches asked for of each text, as rows of their own."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            data, offsets = text_bytes(batch.column("text"))
            asked = batch.column("asked")
            row = np.repeat(np.arange(len(asked)), asked.value_lengths().to_numpy())
            asked = asked.flatten()
            start = offsets[row] + asked.field("start").to_numpy()
            end = start + asked.field("windows").to_numpy() + minimum - 1
            texts = pa.array([data[a:b].tobytes() for a, b in zip(start.tolist(), end.tolist(), strict=True)], pa.binary())
            keys = [batch.column(name).take(pa.array(row)) for name in KEY]
            yield pa.record_batch(
                [asked.field("anchor"), asked.field("kinds"), *keys, asked.field("start"), asked.field("windows"), texts],
                ["anchor", "kinds", *KEY, "start", "windows", "text"],
            )

    return cut


def find_repeats(docs: DataFrame, minimum: int = 200) -> DataFrame:
    """Add ``removed``: the stretches of ``text``, as UTF-8 bytes, that are covered by repeated strings.

    A string of ``minimum`` bytes is repeated if it also starts at another place, in the
    same text or any other. ``removed`` is an array of (start, end), in order and
    without overlaps; null where there is none. ``docs`` has doc_id and text; a null text
    is empty; rows of one doc_id are texts of their own. Other columns stay, but for
    those named removed, id and copy.
    """
    small_batches(docs.sparkSession)
    docs = docs.drop("removed", *KEY).withColumns({"id": F.coalesce("doc_id", F.lit(NO_ID)), "copy": F.xxhash64("text")})

    shared = stored(shared_anchors(docs, minimum), "shared-anchors")
    segments = shared.groupBy("anchor", "segment").agg(F.count("*").alias("n"), F.min(F.struct(*KEY, "start", "windows")).alias("one"))
    segments = stored(segments, "segments")
    copied = shared.join(segments.where("n > 1").select("anchor", "segment"), ["anchor", "segment"], "left_semi")
    kinds = segments.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1")
    asked = segments.join(kinds, "anchor").select("anchor", "kinds", "n", "one.*")
    requests = asked.groupBy(*KEY).agg(F.collect_list(F.struct("anchor", "kinds", "start", "windows")).alias("asked"))
    texts = docs.select(*KEY, "text").join(requests, KEY).dropDuplicates(KEY)
    cut = texts.mapInArrow(cut_segments(minimum), "anchor long, kinds long, id long, copy long, start long, windows long, text binary")
    cut = stored(cut, "segment-texts")
    searched = search_segments(cut.where(F.col("kinds") <= COMMON).select("anchor", *KEY, "start", "text"), minimum)

    strings = cut.where(F.col("kinds") > COMMON).select("anchor", *KEY, F.posexplode(F.sequence(F.col("start"), F.col("start") + F.col("windows") - 1)).alias("i", "start"), "text")
    strings = strings.select("anchor", *KEY, "start", F.xxhash64(F.expr(f"substring(text, i + 1, {minimum})")).alias("string"))
    counted = strings.groupBy("anchor", "string").agg(F.count("*").alias("n")).where("n > 1").select("anchor", "string")
    common = strings.join(counted, ["anchor", "string"], "left_semi").select(*KEY, "start", F.lit(1).cast("long").alias("windows"))

    columns = [*KEY, "start", "windows"]
    covered = copied.select(columns).unionByName(searched.select(columns)).unionByName(common)
    covered = covered.groupBy(*KEY).agg(F.sort_array(F.collect_set(F.struct("start", (F.col("start") + F.col("windows") - 1 + minimum).alias("end")))).alias("ranges"))

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = []
            for ranges in batch.column("ranges"):
                start, end = ranges.values.field("start").to_numpy(), np.maximum.accumulate(ranges.values.field("end").to_numpy())
                apart = start[1:] > end[:-1]
                spans.append([{"start": a, "end": b} for a, b in zip(start[np.append(True, apart)].tolist(), end[np.append(apart, True)].tolist(), strict=True)])
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.record_batch([*map(batch.column, KEY), pa.array(spans, kind)], [*KEY, "removed"])

    spans = stored(covered.mapInArrow(merged, "id long, copy long, removed array<struct<start: long, end: long>>"), "removed-spans")
    return docs.join(spans, KEY, "left").drop(*KEY)


def kept_bytes(text: str | None, removed: list[dict] | None) -> bytes:
    """The bytes of a text outside its removed stretches."""
    data, place, parts = (text or "").encode(), 0, []
    for span in removed if removed is not None else ():
        parts.append(data[place : span["start"]])
        place = span["end"]
    return b"".join([*parts, data[place:]])


def without_repeats(docs: DataFrame, minimum: int = 200) -> DataFrame:
    """The documents with ``text`` less its repeated stretches. A letter that a stretch cuts goes too."""

    def kept(texts: pd.Series, removed: pd.Series) -> pd.Series:
        return pd.Series([text if spans is None else kept_bytes(text, spans).decode(errors="ignore") for text, spans in zip(texts, removed, strict=True)], dtype=object)

    return find_repeats(docs, minimum).withColumn("text", F.pandas_udf(kept, "string")("text", "removed")).drop("removed")


def removal_digests(docs: DataFrame) -> DataFrame:
    """Of documents with their ``removed`` stretches: doc_id, n_bytes, n_removed, n_spans and the SHA-256 of what is kept."""

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
        for batch in batches:
            rows = []
            for text, removed in zip(batch.column("text").to_pylist(), batch.column("removed").to_pylist(), strict=True):
                size, spans = len((text or "").encode()), removed or []
                rows.append((size, sum(span["end"] - span["start"] for span in spans), len(spans), sha256(kept_bytes(text, spans)).hexdigest()))
            columns = list(zip(*rows, strict=True)) or [()] * 4
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string()]
            yield pa.record_batch([batch.column("doc_id"), *map(pa.array, columns, kinds)], names)

    return docs.select("doc_id", "text", "removed").mapInArrow(
        digests, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    )
