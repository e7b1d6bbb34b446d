"""Token files: documents as compact coded ids, or as flat ids without an index.

Files are written and read by Spark itself, so they may lie in any store that it
reaches. Spark's text sink stores the bytes of each row as they are and adds the
line separator, which here is a single byte after each record of a coded file, and
the end-of-document id itself in a flat file.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lakeledger.llm.storage import stored
from lakeledger.llm.text_arrays import text_slices
from lakeledger.llm.token_codec import CHUNK_IDS, decode_chunk, encode_chunk
from lakeledger.llm.tokens import encoder

#: Ids of a flat file searched at once.
BLOCK_IDS = 1 << 20

#: End-of-document ids of flat files by the bytes of an id, which are written high byte first.
#: They lie beyond vocabularies, and their bytes are text in UTF-8, as a line separator must be.
FLAT_ENDS = {2: 0xDFBF, 4: 0x7FDFBF}

#: Coded records in a file at most. A record holds about a chunk of ids, a longer one
#: only for a longer text, so files stay far below the 2 GB that can be read in one piece.
FILE_RECORDS = (1 << 28) // CHUNK_IDS


def coded_record(doc_ids: pa.Array, lengths: np.ndarray, ids: np.ndarray) -> bytes:
    """Documents and their ids: counts, doc ids, which of them are null, lengths, coded chunks."""
    chunks = [encode_chunk(ids[i : i + CHUNK_IDS]) for i in range(0, len(ids), CHUNK_IDS)]
    body = b"".join([
        struct.pack("<II", len(lengths), len(chunks)),
        doc_ids.fill_null(0).to_numpy().astype("<i8").tobytes(),
        doc_ids.is_null().to_numpy(zero_copy_only=False).astype("u1").tobytes(),
        lengths.astype("<i8").tobytes(),
        *(struct.pack("<I", len(chunk)) + chunk for chunk in chunks),
    ])
    return struct.pack("<Q", len(body)) + body


def read_record(body: memoryview) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Doc ids, which of them are null, lengths and all ids of a record."""
    docs, chunks = struct.unpack_from("<II", body)
    doc_ids, nulls = np.frombuffer(body, "<i8", docs, 8), np.frombuffer(body, "u1", docs, 8 + 8 * docs)
    lengths, place, parts = np.frombuffer(body, "<i8", docs, 8 + 9 * docs), 8 + 17 * docs, []
    for _ in range(chunks):
        (size,) = struct.unpack_from("<I", body, place)
        parts.append(decode_chunk(bytes(body[place + 4 : place + 4 + size])))
        place += 4 + size
    return doc_ids, nulls, lengths, np.concatenate(parts) if parts else np.zeros(0, np.uint32)


def write_coded(docs: DataFrame, path: str, vocabulary: str, end_id: int) -> None:
    """Write the ids of all documents to coded files under ``path``, in ascending order of doc_id.

    ``docs`` has doc_id and text; null ids come first, a null text is empty, and
    ``end_id`` follows each document. Files follow each other by name.
    """

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary).encode
        waiting: list[tuple[pa.Array, np.ndarray, np.ndarray]] = []

        def record() -> pa.RecordBatch:
            doc_ids, lengths, ids = zip(*waiting, strict=True)
            waiting.clear()
            return pa.record_batch([pa.array([coded_record(pa.concat_arrays(doc_ids), np.concatenate(lengths), np.concatenate(ids))])], ["record"])

        for batch in text_slices(batches, "text"):
            ids, starts = encode(batch.column("text"))
            waiting.append((batch.column("doc_id"), np.diff(starts) + 1, np.insert(ids, starts[1:], np.uint32(end_id))))
            if sum(len(ids) for _, _, ids in waiting) >= CHUNK_IDS * 3 // 4:
                yield record()
        if waiting:
            yield record()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(records, "record binary").select(F.col("record").cast("string")).write.option("maxRecordsPerFile", FILE_RECORDS).text(path)


def read_coded(spark: SparkSession, path: str) -> DataFrame:
    """Each document of coded files: doc_id, start, n_tokens and the CRC-32 of its ids.

    ``start`` counts the ids of all documents before it, over all files.
    """

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, content in zip(batch["path"], batch["content"], strict=True):
                data, place, start = memoryview(content), 0, 0
                while place < len(data):
                    (size,) = struct.unpack_from("<Q", data, place)
                    doc_ids, nulls, lengths, ids = read_record(data[place + 8 : place + 8 + size])
                    place += 8 + size + 1
                    ends = np.cumsum(lengths)
                    raw = memoryview(ids.astype("<u4").tobytes())
                    sums = [crc32(raw[4 * (end - n) : 4 * end]) for end, n in zip(ends.tolist(), lengths.tolist(), strict=True)]
                    yield pd.DataFrame({
                        "file": name, "doc_id": pd.Series(doc_ids, dtype="Int64").mask(nulls.astype(bool)),
                        "place": start + ends - lengths, "n_tokens": lengths, "ids_crc32": sums,
                    })
                    start += int(ends[-1])

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    read = stored(files.mapInPandas(documents, "file string, doc_id long, place long, n_tokens long, ids_crc32 long"), "coded-documents")
    sizes = read.groupBy("file").agg(F.sum("n_tokens").alias("ids"))
    before = F.coalesce(F.sum("ids").over(Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return read.join(sizes.select("file", before.alias("before")), "file").select(
        "doc_id", (F.col("before") + F.col("place")).alias("start"), "n_tokens", "ids_crc32"
    )


def flat_width(vocabulary: str) -> int:
    """Bytes that an id of this vocabulary takes in a flat file: 2 if all its ids fit, else 4."""
    return 2 if Tokenizer.from_file(vocabulary).get_vocab_size() <= FLAT_ENDS[2] else 4


def write_flat(docs: DataFrame, path: str, vocabulary: str, width: int | None = None) -> None:
    """Write the ids of all documents as flat numbers, an end id after each, and nothing else.

    An id takes ``width`` bytes, 2 or 4, high byte first; by default as many as the
    vocabulary needs. The end id is that of ``FLAT_ENDS``. A null text is an empty document.
    """
    width = width or flat_width(vocabulary)
    end_id, kind = FLAT_ENDS[width], f">u{width}"

    def flat(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary).encode
        for batch in text_slices(batches, "text"):
            ids, starts = encode(batch.column("text"))
            if ids.max(initial=0) >= end_id:
                raise ValueError("the vocabulary reaches the end-of-document id")
            offsets, flat = (width * starts).astype(np.int32), ids.astype(kind)
            yield pa.record_batch([pa.Array.from_buffers(pa.binary(), len(starts) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(flat)])], ["ids"])

    separator = end_id.to_bytes(width, "big").decode()
    docs.select("text").mapInArrow(flat, "ids binary").select(F.col("ids").cast("string")).write.option("lineSep", separator).text(path)


def count_tokens(spark: SparkSession, path: str, end_id: int, id_type: str, block_ids: int = BLOCK_IDS) -> DataFrame:
    """Token counts of the documents in flat files: file, document (from 0), start, n_tokens.

    ``id_type`` is the numpy type of an id, such as ">u2" for files of ``write_flat`` with
    ids of 2 bytes, or "<u4" for ordinary 32-bit files. Files have no index, so blocks are
    searched for ``end_id`` all at once, and a scan over the blocks of each file carries the
    last end found before each. Ids after a file's last end form a document too, if there
    are any. Counts leave out the end id. A file of 2 GB or more cannot be read.
    """

    def ends(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, content in zip(batch["path"], batch["content"], strict=True):
                ids = np.frombuffer(content, id_type)
                for start in range(0, len(ids), block_ids):
                    found = start + np.flatnonzero(ids[start : start + block_ids] == end_id)
                    if start + block_ids >= len(ids) and ids[-1] != end_id:
                        found = np.append(found, len(ids))
                    yield pd.DataFrame({"file": [name], "block": [start // block_ids], "ends": [found]})

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    blocks = files.mapInPandas(ends, "file string, block long, ends array<long>")
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    scanned = blocks.withColumns({
        "last": F.coalesce(F.max(F.element_at(F.when(F.size("ends") > 0, F.col("ends")), -1)).over(earlier), F.lit(-1)),
        "documents": F.coalesce(F.sum(F.size("ends")).over(earlier), F.lit(0)),
    })
    starts = F.transform(F.concat(F.array("last"), F.slice("ends", 1, F.greatest(F.size("ends") - 1, F.lit(0)))), lambda end: end + 1)
    each = scanned.where(F.size("ends") > 0).select("file", "documents", F.posexplode(F.arrays_zip(starts.alias("start"), F.col("ends").alias("end"))))
    return each.select("file", (F.col("documents") + F.col("pos")).alias("document"), "col.start", (F.col("col.end") - F.col("col.start")).alias("n_tokens"))
