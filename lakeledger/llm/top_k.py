"""Exact search for the vectors with the highest inner products.

Vectors are dealt into shards, each a ball tree, which is built once; then all queries
stream through it in blocks. A block descends the tree best bound first: for query q and a ball with centre c and radius r, no inner
product exceeds q.c + |q| r. Balls that cannot beat a query's current k-th score
are never opened. One shard is searched first, and its k-th scores go along to all
others, so that most of their balls fall at once.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeledger.llm.storage import stored

#: Vectors in a shard, queries in a block, vectors in a leaf.
SHARD_ROWS, BLOCK_ROWS, LEAF_ROWS = 20_000, 2_000, 128

LOWEST = int(np.iinfo(np.int64).min)
FOUND = "query_id long, query_key long, vec_id long, score long"


def quantized(vector: str | Column, scale: float = 256.0) -> Column:
    """floor(scale * x) of every component as long; null if a component is null or not finite."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~bad, F.transform(vector, lambda x: F.floor(F.lit(scale) * x.cast("double")).cast("long")))


class BallTree:
    """A ball tree over the rows of one shard.

    ``order`` puts the rows of each node side by side; a node is (start, end) in
    it, with children at 2i+1 and 2i+2.
    """

    def __init__(self, vectors: np.ndarray, ids: np.ndarray):
        order = np.arange(len(ids))
        self.nodes: dict[int, tuple[int, int]] = {}
        self.balls: dict[int, tuple[np.ndarray, float, int]] = {}
        todo = [(0, 0, len(ids))]
        while todo:
            node, start, end = todo.pop()
            rows = order[start:end]
            centre = vectors[rows].mean(axis=0)
            away = np.sqrt(((vectors[rows] - centre) ** 2).sum(axis=1))
            self.nodes[node] = (start, end)
            self.balls[node] = (centre, float(away.max()), int(ids[rows].min()))
            if end - start > LEAF_ROWS:
                pole = vectors[rows[away.argmax()]]
                other = vectors[rows[((vectors[rows] - pole) ** 2).sum(axis=1).argmax()]]
                half = (end - start) // 2
                order[start:end] = rows[np.argpartition(vectors[rows] @ (other - pole), half)]
                todo += [(2 * node + 1, start, start + half), (2 * node + 2, start + half, end)]
        self.vectors, self.ids = vectors[order], ids[order]

    def search(self, queries: np.ndarray, query_ids: np.ndarray, floors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of up to k best rows per query; score is the lowest long where there is none.

        ``floors`` are scores that the k-th best overall is known to reach.
        """
        scores = np.full((len(queries), k), LOWEST)
        found = np.full((len(queries), k), np.iinfo(np.int64).max)
        sizes = np.sqrt((queries**2).sum(axis=1))

        def open_ball(node: int, rows: np.ndarray) -> None:
            """Queue a ball for the queries that may find something in it."""
            centre, radius, first = self.balls[node]
            bounds = queries[rows] @ centre + sizes[rows] * radius
            bounds += 1e-9 * (np.abs(bounds) + sizes[rows] * (np.abs(centre).sum() + radius)) + 1e-6  # rounding
            worst = np.maximum(scores[rows, -1], floors[rows])
            ties = (np.floor(bounds) == worst) & (scores[rows, -1] == worst) & (first > found[rows, -1])
            keep = (bounds >= worst) & ~ties
            if keep.any():
                heapq.heappush(queue, (-float(bounds[keep].max()), node, rows[keep]))

        queue: list = []
        open_ball(0, np.arange(len(queries)))
        while queue:
            _, node, rows = heapq.heappop(queue)
            if 2 * node + 1 in self.nodes:
                open_ball(2 * node + 1, rows)
                open_ball(2 * node + 2, rows)
                continue
            start, end = self.nodes[node]
            ids = np.broadcast_to(self.ids[start:end], (len(rows), end - start))
            new = inner_products(queries[rows], self.vectors[start:end])
            new = np.where(ids == query_ids[rows, None], LOWEST, new)
            both, ids = np.hstack([scores[rows], new]), np.hstack([found[rows], ids])
            best = np.lexsort((ids, -np.maximum(both, LOWEST + 1)))[:, :k]
            scores[rows], found[rows] = np.take_along_axis(both, best, 1), np.take_along_axis(ids, best, 1)
        return found, scores


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Integer inner products of whole-number vectors held as doubles, exact within 64 bits."""
    if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * max(1, a.shape[1]) < 2**53:
        return (a @ b.T).astype(np.int64)
    return a.astype(np.int64) @ b.astype(np.int64).T


def matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(np.float64)


def search_shards(rows: DataFrame, asked: DataFrame, k: int, block_rows: int) -> DataFrame:
    """Search each shard for the queries sent to it.

    ``rows`` has (width, shard, vec_id, vector), ``asked`` (width, shard, query_id,
    query_key, vector, floor). A task holds one shard and one block of its queries at a time.
    """

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shard, waiting, tree = None, [], None
        for batch in batches:
            for (width, number, asks), part in batch.groupby(["width", "shard", "asks"]):
                if shard != (width, number):
                    shard, waiting, tree = (width, number), [], None
                if not asks:  # these come first
                    waiting.append((matrix(part["vector"]), part["id"].to_numpy(np.int64)))
                    continue
                if waiting:
                    vectors, ids = zip(*waiting, strict=True)
                    waiting, tree = [], BallTree(np.concatenate(vectors), np.concatenate(ids))
                for start in range(0, len(part) if tree else 0, block_rows):
                    block = part.iloc[start : start + block_rows]
                    ids = block["id"].to_numpy(np.int64)
                    found, scores = tree.search(matrix(block["vector"]), ids, block["floor"].to_numpy(np.int64), k)
                    out = pd.DataFrame({
                        "query_id": np.repeat(ids, k), "query_key": np.repeat(block["query_key"].to_numpy(np.int64), k),
                        "vec_id": found.ravel(), "score": scores.ravel(),
                    })
                    yield out[out["score"] > LOWEST]

    place = ["width", "shard"]
    held = rows.select(*place, F.lit(False).alias("asks"), F.col("vec_id").alias("id"), F.lit(0).cast("long").alias("query_key"), "vector", F.lit(LOWEST).alias("floor"))
    sent = asked.select(*place, F.lit(True).alias("asks"), F.col("query_id").alias("id"), "query_key", "vector", "floor")
    return held.unionByName(sent).repartition(*place).sortWithinPartitions(*place, "asks").mapInPandas(search, FOUND)


def top_inner_products(
    vectors: DataFrame, queries: DataFrame, k: int = 5, shard_rows: int = SHARD_ROWS, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """The k rows of ``vectors`` with the highest inner product for each row of ``queries``.

    Both have ``vec_id`` long and ``vector`` array<long>. Rows with a null id or
    vector take no part, nor do rows with the query's own id; vectors of different
    lengths do not meet; equal scores go by the smaller vec_id. Repeated rows of
    ``vectors`` are all found; repeated queries are answered once. Returns
    query_id, rank (from 1), vec_id, score.

    Every shard meets every query, but a task holds only a shard, its tree and one block
    of queries at a time, at any scale. Vectors travel twice: for the first search of each
    query, in one shard, and for that in all others.
    """
    whole = "vec_id is not null and vector is not null"
    rows = vectors.where(whole).select("vec_id", "vector", F.size("vector").alias("width"))
    asked = queries.where(whole).select(
        F.col("vec_id").alias("query_id"), F.xxhash64("vector").alias("query_key"), "vector", F.size("vector").alias("width")
    ).dropDuplicates()
    shards = max(1, -(-rows.count() // shard_rows))

    deal = F.xxhash64("vec_id", "vector", F.lit(1))
    rows = rows.withColumn("shard", F.pmod(deal, F.lit(shards)).cast("int"))
    asked = stored(asked, "top-k-queries")

    home = F.pmod("query_key", F.lit(shards)).cast("int")
    first = stored(search_shards(rows, asked.withColumns({"shard": home, "floor": F.lit(LOWEST)}), k, block_rows), "top-k-first")
    if shards == 1:
        found = first
    else:
        reached = first.groupBy("query_id", "query_key").agg(F.when(F.count("*") == k, F.min("score")).alias("floor"))
        others = F.filter(F.sequence(F.lit(0), F.lit(shards - 1)), lambda shard: shard != home)
        rest = asked.join(reached, ["query_id", "query_key"], "left").withColumns({
            "shard": F.explode(others), "floor": F.coalesce("floor", F.lit(LOWEST)),
        })
        found = first.unionByName(search_shards(rows, rest, k, block_rows))
    order = Window.partitionBy("query_id", "query_key").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
