"""What the stages from documents to packed sequences keep and drop. The planted texts are made up."""

from pyspark.sql import functions as F

import corpus_pipeline
from lakeledger.llm.storage import stored
from lakeledger.sources import read_table
from tests.conftest import tables

CLASHES = ["id", "copy", "removed", "kept", "matches", "toxic", "low_quality", "component"]


def test_each_stage_takes_effect(spark):
    """Columns named like those inside the stages come back as they were."""
    folder = tables("sf0.01")
    docs = read_table(spark, folder, "documents").withColumns({name: F.concat(F.lit(name), F.col("doc_id")) for name in CLASHES})
    good = read_table(spark, folder, "labels").where("quality = 1 and toxic = 0").select("doc_id").join(docs, "doc_id").where("n_chars > 2000 and lang = 'en'").orderBy("doc_id").select(docs.columns)
    first, second = good.limit(2).collect()
    item = read_table(spark, folder, "benchmark").orderBy("item_id").first()
    planted = {
        -1: first.text, -2: first.text + " end", -3: second.text[:1000] + " " + item.text + " " + second.text[1000:2000],
    }
    rows = [{**first.asDict(), "doc_id": number, "text": text} for number, text in planted.items()]
    docs = stored(docs.unionByName(spark.createDataFrame(rows, docs.schema)), "documents")
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, stored(stage(spark, docs, folder), "stage")
        kept[name] = {row.doc_id for row in docs.select("doc_id").distinct().collect()}
        assert kept[name] <= {row.doc_id for row in before.select("doc_id").collect()}
        if name != "best-fit packing":
            assert docs.columns == before.columns
            assert docs.where(" or ".join(f"{clash} is null or not startswith({clash}, '{clash}')" for clash in CLASHES)).isEmpty()
    assert {-1, -2, -3} <= kept["quality classifier"]
    assert kept["n-gram Jaccard join"] & {-1, -2, first.doc_id} == {-2}
    assert -3 in kept["suffix-array dedup"] - kept["benchmark decontamination"]
    assert kept["best-fit packing"] == kept["benchmark decontamination"]


def test_no_documents(spark):
    folder = tables("sf0.001")
    docs = read_table(spark, folder, "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, folder), "stage")
    assert docs.count() == 0
