"""Documents packed into sequences of fixed length with little waste.

Each document becomes pieces that fit a sequence. Packing is hierarchical: every
partition packs its own pieces by best fit and gives out the sequences that are
nearly full; what is left underfull becomes the items of the next round, in which
groups of partitions are merged and packed again.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeledger.llm.storage import stored
from lakeledger.llm.text_arrays import text_slices
from lakeledger.llm.tokens import encoder

#: Partitions merged into one in each round; pieces for each task of the first round, and of all pieces for each of the last.
FAN_IN, FIRST_PIECES, LAST_PIECES = 8, 20_000, 2_000_000
#: Share of a sequence that may stay free when it is given out before the last round.
NEARLY_FULL = 0.002

PIECE = "doc_id: long, copy: long, piece: int, start: long, length: long, ids_crc32: long"


def document_pieces(docs: DataFrame, vocabulary: str, end_id: int, capacity: int, keep_ids: bool = False) -> DataFrame:
    """The token ids of each document, cut to ``capacity``: doc_id, copy, piece, start, length, ids_crc32.

    ``end_id`` ends every document; a null text is empty. Of a document longer than a
    sequence the first piece takes the remainder. ``copy`` is a hash of the text that
    tells rows of one doc_id apart. ``keep_ids`` adds the ids themselves.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary).encode
        for batch in text_slices(batches, "text"):
            ids, starts = encode(batch.column("text"))
            ids = np.insert(ids, starts[1:], np.uint32(end_id)).astype("<u4")
            sizes = np.diff(starts) + 1
            firsts = np.cumsum(sizes) - sizes
            counts = -(-sizes // capacity)
            row = np.repeat(np.arange(len(sizes)), counts)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
            head = sizes - (counts - 1) * capacity
            start = np.where(piece == 0, 0, head[row] + (piece - 1) * capacity)
            length = np.where(piece == 0, head[row], capacity)
            raw, begin = memoryview(ids.tobytes()), firsts[row] + start
            sums = [crc32(raw[4 * a : 4 * b]) for a, b in zip(begin.tolist(), (begin + length).tolist(), strict=True)]
            columns = [batch.column("doc_id").take(pa.array(row)), batch.column("copy").take(pa.array(row)), pa.array(piece, pa.int32()), start, length, pa.array(sums, pa.int64())]
            names = ["doc_id", "copy", "piece", "start", "length", "ids_crc32"]
            if keep_ids:
                columns.append(pa.ListArray.from_arrays(pa.array(np.append(begin, len(ids)), pa.int32()), pa.array(ids.astype(np.int32))))
                names.append("ids")
            yield pa.record_batch([pa.array(column) for column in columns], names)

    return docs.select("doc_id", "text", F.xxhash64("text").alias("copy")).mapInArrow(pieces, PIECE.replace(":", "") + ", ids array<int>" * keep_ids)


def best_fit(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """The bin of each item, longest first, each into the open bin with the least room that holds it."""
    bins = np.zeros(len(lengths), np.int64)
    rooms: list[list[int]] = [[] for _ in range(capacity + 1)]
    open_rooms, used = 0, 0  # bit r is set while a bin has room r
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        fitting = open_rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            target = rooms[room].pop()
            if not rooms[room]:
                open_rooms ^= 1 << room
        else:
            room, target, used = capacity, used, used + 1
        bins[item] = target
        if room > length:
            rooms[room - length].append(target)
            open_rooms |= 1 << (room - length)
    return bins


def merge_lists(lists: pa.ListArray, bins: np.ndarray) -> pa.ListArray:
    """One list for each bin, of all members of its items."""
    lists = lists.take(pa.array(np.argsort(bins, kind="stable")))
    sizes = np.zeros(int(bins.max(initial=-1)) + 1, np.int64)
    np.add.at(sizes, np.sort(bins), lists.value_lengths().to_numpy())
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), lists.flatten())


def pack_round(items: DataFrame, number: int, tasks: int, capacity: int, room: float) -> DataFrame:
    """Best fit in each of ``tasks`` partitions: members, length, sequence_id, and ``done`` if no more than ``room`` is free.

    The order inside a partition is fixed, so a repeated task gives the same sequences.
    """

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (batches := list(batches)):
            return
        table = pa.Table.from_batches(batches)
        lengths = table.column("length").to_numpy()
        bins = best_fit(lengths, capacity)
        fill = np.bincount(bins, lengths).astype(np.int64)
        first = (number << 56) + (TaskContext.get().partitionId() << 32)
        members = merge_lists(pa.concat_arrays(table.column("members").chunks), bins)
        yield pa.record_batch([members, fill, first + np.arange(len(fill)), pa.array(fill >= capacity - room)], ["members", "length", "sequence_id", "done"])

    first = F.col("members")[0]
    dealt = items.repartition(tasks, F.xxhash64(F.lit(number), first["doc_id"], first["copy"], first["piece"]))
    ordered = dealt.sortWithinPartitions(F.desc("length"), "members")
    return ordered.mapInArrow(packed, f"members array<struct<{PIECE}>>, length long, sequence_id long, done boolean")


def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The members of packed sequences as rows, each with its offset."""
    for batch in batches:
        members = batch.column("members")
        rows, sizes = members.flatten(), members.value_lengths().to_numpy(zero_copy_only=False)
        lengths = rows.field("length").to_numpy()
        before = np.cumsum(lengths) - lengths
        firsts = np.cumsum(sizes) - sizes
        columns = {rows.type.field(i).name: rows.field(i) for i in range(rows.type.num_fields)}
        columns["sequence_id"] = np.repeat(batch.column("sequence_id").to_numpy(), sizes)
        columns["offset"] = before - np.repeat(before[firsts], sizes) if len(rows) else before
        yield pa.record_batch([pa.array(column) for column in columns.values()], list(columns))


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset``, the place of every piece in as few sequences as best fit finds.

    ``pieces`` has the columns of ``document_pieces``, lengths between 1 and
    ``capacity``. All are kept, and a sequence has no gaps.
    """
    items = stored(pieces, "pieces").select(F.array(F.struct("*")).alias("members"), "length")
    count = items.count()
    tasks, fewest = max(1, -(-count // FIRST_PIECES)), max(1, -(-count // LAST_PIECES))
    done, number = [], 0
    while True:
        last = tasks <= fewest
        bins = stored(pack_round(items, number, tasks, capacity, capacity if last else capacity * NEARLY_FULL), "packed")
        done.append(bins.where("done"))
        if last:
            break
        items, number, tasks = bins.where("not done"), number + 1, max(fewest, -(-tasks // FAN_IN))
    packed = reduce(DataFrame.unionByName, done)
    return packed.mapInArrow(placed, PIECE.replace(":", "") + ", sequence_id long, offset long")
