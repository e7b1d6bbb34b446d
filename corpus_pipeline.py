"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame, which is
written and read again as the next one's ``docs``. All but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeledger.llm import decontaminate, near_copies, packing, quality, repeats
from lakeledger.llm.queries import SEQUENCE_TOKENS
from lakeledger.llm.storage import stored
from lakeledger.llm.tokens import tokenizer_path
from lakeledger.sources import read_table


#: Columns that the stages read; the others are set aside, so that none clashes with a name used inside a stage.
READ = ["doc_id", "text", "source", "lang"]


def set_aside(docs: DataFrame) -> DataFrame:
    """The columns that stages read, and all others in one."""
    others = F.struct(F.lit(1).alias("_"), *(F.col(f"`{name}`") for name in docs.columns if name not in READ))
    return docs.select(*READ, others.alias("other_columns"))


def brought_back(docs: DataFrame, columns: list[str]) -> DataFrame:
    return docs.select(*(F.col(name) if name in READ else F.col("other_columns").getField(name).alias(name) for name in columns))


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the classifier finds low in quality or toxic."""
    model = quality.fit(docs, read_table(spark, tables_dir, "labels"))
    return brought_back(quality.classify(set_aside(docs), model).where("kept"), docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return brought_back(near_copies.one_of_each(set_aside(docs)), docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that occur more than once out of the texts."""
    cut = brought_back(repeats.without_repeats(set_aside(docs)), docs.columns)
    return cut.withColumn("n_chars", F.length("text").cast("long"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold benchmark items."""
    found = decontaminate.find_items(set_aside(docs), read_table(spark, tables_dir, "benchmark"))
    return brought_back(found.where(F.size("matches") == 0), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The place of every document's tokens in sequences of fixed length."""
    pieces = packing.document_pieces(docs, tokenizer_path("byte_bpe_50k.json"), 0, SEQUENCE_TOKENS)
    return packing.pack(pieces, SEQUENCE_TOKENS)


STAGES = [
    ("quality classifier", keep_good),
    ("n-gram Jaccard join", drop_near_copies),
    ("suffix-array dedup", cut_repeats),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
