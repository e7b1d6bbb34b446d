"""The corpus operators over stored tables.

Each job takes ``(spark, tables_dir)``, where the folder holds ``documents``,
``embeddings``, ``pages``, ``benchmark``, ``labels`` and ``conversations`` as
``<name>.parquet``, and covers its whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeledger.llm import decontaminate, earlier_passages, main_text, near_copies, packing, quality, repeats, token_files, top_k
from lakeledger.llm.tokens import tokenizer_path
from lakeledger.session import new_workspace
from lakeledger.sources import read_table

SEQUENCE_TOKENS = 2048


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best inner products for every 50th embedding, components as floor(256 x)."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", top_k.quantized("embedding").alias("vector"))
    return top_k.top_inner_products(vectors, vectors.where(F.col("vec_id") % 50 == 0), k=5)


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return main_text.extract_main_text(pages).select("page_id", "url", "text", "n_chars")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every document's tokens in sequences of 2048."""
    docs = read_table(spark, tables_dir, "documents")
    pieces = packing.document_pieces(docs, tokenizer_path("byte_bpe_50k.json"), 0, SEQUENCE_TOKENS)
    packed = packing.pack(pieces, SEQUENCE_TOKENS)
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents to compact token files, and read every document back from them."""
    path = new_workspace(spark, "coded-files")
    token_files.write_coded(read_table(spark, tables_dir, "documents"), path, tokenizer_path("word_bpe_49k.json"), end_id=1)
    return token_files.read_coded(spark, path)


def good_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that the quality classifier keeps, with their probabilities."""
    docs = read_table(spark, tables_dir, "documents")
    model = quality.fit(docs, read_table(spark, tables_dir, "labels"))
    return quality.classify(docs, model).where("kept").select("doc_id", "source", "lang", *quality.TARGETS)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the share of the item's shingles in it.

    Items too short for shingles are held as a whole, with a share of 1.
    """
    docs, items = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")
    found = decontaminate.find_items(docs, items).select("doc_id", F.explode("matches").alias("match")).select("doc_id", "match.item_id", "match.containment")
    short = decontaminate.find_short_items(docs, items).select("doc_id", F.explode("short_matches").alias("item_id"), F.lit(1.0).alias("containment"))
    return found.unionByName(short)


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the group of near copies that it belongs to."""
    return near_copies.similar_documents(read_table(spark, tables_dir, "documents")).select("doc_id", "n_shingles", "component_id")


def repeated_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without strings of 200 bytes that occur more than once."""
    return repeats.removal_digests(repeats.find_repeats(read_table(spark, tables_dir, "documents").select("doc_id", "text"), 200))


def documents_without_earlier_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages of 50 words that an earlier one has."""
    kept = earlier_passages.without_earlier_passages(read_table(spark, tables_dir, "documents"), min_words=50)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
