"""Quality and toxicity of documents, from their texts and from where they come.

A logistic classifier weighs the words and the shape of each text. Its evidence is
combined with hierarchical empirical Bayes estimates: the share of bad documents
of a site is shrunk toward the global share, that of a section of the site toward
its site, the more so the fewer documents there are. Both come from sums over
groups of all documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeledger.llm.storage import stored
from lakeledger.llm.text_arrays import WHITE_SPACE, text_bytes, text_slices, word_hashes
from lakeledger.session import small_batches

#: Labelled documents that a classifier is fitted on, at most about as many, and words that it weighs.
FIT_DOCUMENTS, FIT_WORDS = 20_000, 600
#: A word is weighed if its likelihood ratio statistic reaches this.
LEAST_EVIDENCE = 25.0
RIDGE = 0.1
#: Documents that a group must have to count as much as the level above it.
PRIOR_DOCUMENTS = 50.0
#: Words among which distinct ones are counted; longer texts repeat more words anyway.
WINDOW_WORDS = 2000

ASCII = np.arange(256)
LETTER = ((ASCII >= 65) & (ASCII <= 90)) | ((ASCII >= 97) & (ASCII <= 122)) | (ASCII >= 128)
UPPER = (ASCII >= 65) & (ASCII <= 90)
DIGIT = (ASCII >= 48) & (ASCII <= 57)
SYMBOL = ~LETTER & ~DIGIT & ~WHITE_SPACE & ~np.isin(ASCII, [*b".,'-"])
NOT_LETTER = ~LETTER

TARGETS = ("low_quality", "toxic")


def distinct_share(words: np.ndarray, window: int = WINDOW_WORDS) -> float:
    """Share of distinct words in windows over the whole text, on average over its words.

    The last window reaches back into the one before it, so that all have one length.
    """
    if not len(words):
        return 1.0
    size, starts = min(window, len(words)), np.arange(0, len(words), window)
    shares = [len(np.unique(words[start : start + size])) / size for start in np.minimum(starts, len(words) - size).tolist()]
    return float(np.average(shares, weights=np.diff(starts, append=len(words))))


def text_features(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Shape of each text (a row each); hashes of all words; words before each text."""
    data, offsets = text_bytes(column)
    words, bounds = word_hashes(data, offsets, NOT_LETTER)
    size = np.maximum(np.diff(offsets), 1)
    shares = [(np.diff(np.append(0, np.cumsum(kind[data]))[offsets]) / size) for kind in (SYMBOL, UPPER, DIGIT)]
    counts = np.diff(bounds)
    distinct = np.array([distinct_share(words[a:b]) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)])
    short = counts < 5
    shape = [np.minimum(10 * shares[0], 2), np.minimum(5 * shares[1], 2), np.minimum(5 * shares[2], 2), np.where(short, 0.0, 1 - distinct) ** 2, short.astype(float)]
    return np.stack([np.ones(len(size)), *shape], axis=1), words, bounds


@dataclass(frozen=True)
class Classifier:
    """Words by hash, and the weights of the shape and of each word for both targets."""

    words: np.ndarray
    weights: np.ndarray

    def logits(self, column: pa.Array) -> np.ndarray:
        shape, words, bounds = text_features(column)
        return shape @ self.weights[: shape.shape[1]] + self.present(words, bounds) @ self.weights[shape.shape[1] :]

    def present(self, words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Which of the weighed words each text has."""
        found = np.zeros((len(bounds) - 1, len(self.words)), np.float32)
        if len(self.words) and len(words):
            place = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
            hit = np.flatnonzero(self.words[place] == words)
            found[np.searchsorted(bounds, hit, "right") - 1, place[hit]] = 1
        return found


def fit(docs: DataFrame, labels: DataFrame, documents: int = FIT_DOCUMENTS, words: int = FIT_WORDS) -> Classifier:
    """Fit on about ``documents`` of the labelled documents at most, chosen by a hash of doc_id.

    The classifier weighs the ``words`` words that tell most about the labels.

    ``docs`` has doc_id and text; ``labels`` has doc_id, quality (0 is low) and toxic
    (1 is toxic). Null labels count as good. Without labels all documents are good.
    """
    small_batches(docs.sparkSession)
    labels = labels.where("doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"), F.max("toxic").alias("toxic"))
    one_in = max(1, -(-labels.count() // documents))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(one_in)) == 0)  # a bounded number of rows
    targets = [(F.coalesce("quality", F.lit(1)) == 0).alias(TARGETS[0]), (F.coalesce("toxic", F.lit(0)) == 1).alias(TARGETS[1])]
    sample = stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", *targets), "labelled-documents")

    def word_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            _, words, bounds = text_features(batch.column("text"))
            each = [np.unique(words[a:b]) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]
            row = pa.array(np.repeat(np.arange(len(each)), list(map(len, each))))
            yield pa.record_batch([pa.array(np.concatenate(each).view(np.int64)), *(batch.column(name).take(row) for name in TARGETS)], ["word", *TARGETS])

    totals = sample.agg(F.count("*").alias("n"), *(F.count_if(name).alias(name) for name in TARGETS)).first()
    counts = sample.mapInArrow(word_rows, "word long, low_quality boolean, toxic boolean").groupBy("word").agg(
        F.count("*").alias("n"), *(F.count_if(name).alias(name) for name in TARGETS)
    )

    def evidence(name: str) -> Column:
        """Likelihood ratio statistic of a word for a target; 0 for a word that speaks against it."""
        cells = [(F.col(name), totals[name]), (F.col("n") - F.col(name), totals["n"] - totals[name])]
        ratio = sum((2 * seen * F.log(F.greatest(seen, F.lit(0.5)) * totals["n"] / (F.col("n") * max(total, 1))) for seen, total in cells), F.lit(0.0))
        return F.when(F.col(name) * totals["n"] > F.col("n") * totals[name], ratio).otherwise(0.0)

    best = counts.where(F.col("n") >= 3).select("word", *(evidence(name).alias(name) for name in TARGETS))
    best = best.where(F.greatest(*TARGETS) >= LEAST_EVIDENCE).orderBy(F.desc(F.greatest(*TARGETS)), "word").limit(words).toPandas()
    weighed = best["word"].to_numpy(np.int64).view(np.uint64)
    best, weighed = best.iloc[np.argsort(weighed)], np.sort(weighed)

    model = Classifier(weighed, np.zeros((0, 2)))
    rows = {"shape": "array<double>", "words": "array<int>"}

    def feature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
        for batch in text_slices(batches, "text"):
            shape, hashes, bounds = text_features(batch.column("text"))
            found = [np.flatnonzero(row) for row in model.present(hashes, bounds)]
            yield pa.record_batch([pa.array(list(shape)), pa.array(found, pa.list_(pa.int32())), *map(batch.column, TARGETS)], [*rows, *TARGETS])

    data = sample.mapInArrow(feature_rows, ", ".join(f"{k} {v}" for k, v in rows.items()) + ", low_quality boolean, toxic boolean").toPandas()
    width = 6
    matrix = np.zeros((len(data), width + len(weighed)))
    for i, (shape, found) in enumerate(zip(data["shape"], data["words"], strict=True)):
        matrix[i, :width] = shape
        matrix[i, width + np.asarray(found, np.int64)] = 1
    weights = np.zeros((matrix.shape[1], len(TARGETS)))
    for i, name in enumerate(TARGETS):  # each from the words that speak for it
        used = np.append(np.arange(width), width + np.flatnonzero(best[name] >= LEAST_EVIDENCE))
        weights[used, i] = logistic_weights(matrix[:, used], data[name].to_numpy(float))
    return Classifier(weighed, weights)


def logistic_weights(x: np.ndarray, y: np.ndarray, steps: int = 15) -> np.ndarray:
    """Ridge logistic regression by Newton's method; the first column is the constant."""
    weights = np.zeros(x.shape[1])
    ridge = np.full(x.shape[1], RIDGE)
    ridge[0] = 0.01
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (y - p) - ridge * weights
        weights = weights + np.linalg.solve((x.T * (p * (1 - p))) @ x + np.diag(ridge), slope)
    return weights if len(y) else np.append(-10.0, weights[1:])


def logit(share: Column) -> Column:
    return F.log(share / (1 - share))


def classify(docs: DataFrame, model: Classifier, site: str = "source", section: str = "lang", prior: float = PRIOR_DOCUMENTS) -> DataFrame:
    """Add ``low_quality``, ``toxic`` (probabilities) and ``kept``: neither reaches one half.

    A null text is an empty one; null sites and sections are groups of their own. Other
    columns stay, but for earlier ones of these names. The sums over sites combine on
    the map side, so a site may hold any share of the documents.
    """
    from pyspark.sql.types import DoubleType, StructField, StructType

    def scores(texts: pd.Series) -> pd.DataFrame:
        parts = [model.logits(batch.column(0)) for batch in text_slices([pa.record_batch([pa.array(texts, pa.string())], ["text"])], "text")]
        return pd.DataFrame(np.clip(np.concatenate([*parts, np.zeros((0, 2))]), -20, 20), columns=list(TARGETS))

    kind = StructType([StructField(name, DoubleType()) for name in TARGETS])
    own = docs.drop("_own", "_site", "_section", *TARGETS, "kept").withColumns({
        "_own": F.pandas_udf(scores, kind)("text"), "_site": F.coalesce(F.col(site).cast("string"), F.lit("")), "_section": F.coalesce(F.col(section).cast("string"), F.lit("")),
    })
    sums = {name: F.sum(1 / (1 + F.exp(-F.col(f"_own.{name}")))) for name in TARGETS}
    sections = stored(own.groupBy("_site", "_section").agg(F.count("*").alias("n"), *(total.alias(name) for name, total in sums.items())), "site-sections")
    everything = sections.agg(F.sum("n").alias("n"), *(F.sum(name).alias(name) for name in TARGETS)).first()
    sites = sections.groupBy("_site").agg(F.sum("n").alias("site_n"), *(F.sum(name).alias(f"site_{name}") for name in TARGETS))
    levels = sections.join(sites, "_site")
    shift = {}
    for name in TARGETS:
        overall = ((everything[name] or 0.0) + 0.5) / ((everything["n"] or 0) + 1)
        of_site = (F.col(f"site_{name}") + prior * overall) / (F.col("site_n") + prior)
        shift[name] = logit((F.col(name) + prior * of_site) / (F.col("n") + prior)) - float(np.log(overall / (1 - overall)))
    levels = levels.select("_site", "_section", F.struct(*(value.alias(name) for name, value in shift.items())).alias("_shift"))
    both = own.join(levels, ["_site", "_section"]).withColumns({name: 1 / (1 + F.exp(-F.col(f"_own.{name}") - F.col(f"_shift.{name}"))) for name in TARGETS})
    return both.withColumn("kept", F.greatest(*TARGETS) < 0.5).drop("_own", "_site", "_section", "_shift")
