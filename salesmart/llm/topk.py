"""Exact nearest neighbours by inner product, with a KD-tree in each shard.

The vectors are dealt into shards and each shard builds a KD-tree: the widest
dimension is split at its median until a leaf is small, and every node keeps
the tight box around its vectors.  A query visits nodes best first, by the greatest inner
product that a node's box allows, and stops when that falls below its kth
score.  Each query is answered in its own shard first; the kth score found there
goes with it to the others, where most boxes can then be passed over.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.storage import stored

SHARD_ROWS = 4_000
QUERY_ROWS = 10_000
LEAF_ROWS = 128
FOUND = "query_id long, vec_id long, score long"


class KdTree:
    """A KD-tree over rows of whole numbers, held as doubles."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self._rows: list[np.ndarray | None] = []
        self._children: list[tuple[int, int] | None] = []
        low, high = [], []
        waiting = [(np.arange(len(ids)), -1)]
        while waiting:
            rows, parent = waiting.pop()
            node, part = len(low), vectors[rows]
            low.append(part.min(axis=0))
            high.append(part.max(axis=0))
            if parent >= 0:
                self._children[parent] = (*(self._children[parent] or ()), node)
            leaf = len(rows) <= LEAF_ROWS or not (high[-1] > low[-1]).any()
            self._rows.append(rows if leaf else None)
            self._children.append(None)
            if not leaf:
                order = rows[np.argsort(part[:, np.argmax(high[-1] - low[-1])], kind="stable")]
                waiting += [(order[: len(rows) // 2], node), (order[len(rows) // 2 :], node)]
        self._low, self._high = np.array(low), np.array(high)

    def search(self, query_id: int, query: np.ndarray, k: int, least: float) -> list[tuple[float, int]]:
        """Score and id of the ``k`` best ids that score ``least`` or more; ties go to the smaller id."""
        most = self._high @ np.maximum(query, 0) + self._low @ np.minimum(query, 0)
        waiting, best = [(-most[0], 0)], []
        while waiting and -waiting[0][0] >= least:
            node = heapq.heappop(waiting)[1]
            rows = self._rows[node]
            if rows is None:
                for child in self._children[node]:
                    heapq.heappush(waiting, (-most[child], child))
                continue
            scores = self.vectors[rows] @ query
            near = np.flatnonzero(scores >= least)
            found = zip(scores[near].tolist(), self.ids[rows[near]].tolist(), strict=True)
            nearest = {i: -s for s, i in sorted(found) if i != query_id}  # of rows with one id, the best
            nearest |= {i: min(s, nearest.get(i, s)) for s, i in best}
            best = heapq.nsmallest(k, [(s, i) for i, s in nearest.items()])
            if len(best) == k:
                least = max(least, -best[-1][0])
        return [(-s, i) for s, i in best]


def _search_shard(k: int):
    def search(key: tuple, rows: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found: list[tuple[int, int, int]] = []
        if len(rows) and len(queries):
            tree = KdTree(rows["vec_id"].to_numpy(), np.stack(rows["v"]).astype(float))
            for query_id, v, least in zip(queries["vec_id"], queries["v"], queries["least"], strict=True):
                found += [(query_id, i, int(s)) for s, i in tree.search(query_id, v.astype(float), k, least)]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    return search


def quantised(vector: Column, scale: int = 256) -> Column:
    """``floor(scale * x)`` of each component; null for a vector that is null or has null or non-finite components."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def top_k(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the greatest inner product for each row of ``queries``.

    Both have ``vec_id`` and ``v``, an array of whole numbers; rows with a null in either
    take no part.  A query is not compared with the row of its own id, nor with vectors of another length.
    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; equal scores rank by ``vec_id``.
    Where several rows have one id, each neighbour is listed once, with the best score of any of them.
    """
    usable = "vec_id is not null and v is not null and size(v) > 0"
    n_rows, n_queries = vectors.where(usable).count(), queries.where(usable).count()
    shards, blocks = -(-n_rows // SHARD_ROWS) or 1, -(-n_queries // QUERY_ROWS) or 1
    home = F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int")
    columns = ["size(v) as width", "shard", "block", "vec_id", "v"]
    every_block = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    rows = vectors.where(usable).select("vec_id", "v", home.alias("shard"), every_block.alias("block")).selectExpr(*columns)
    block = F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(blocks)).cast("int").alias("block")
    asked = queries.where(usable).select(F.col("vec_id").alias("vec_id"), F.col("v").alias("v"), home.alias("home"), block)
    groups = ["width", "shard", "block"]

    def search(at: DataFrame) -> DataFrame:
        return rows.groupBy(*groups).cogroup(at.groupBy(*groups)).applyInPandas(_search_shard(k), FOUND)

    first = asked.withColumnRenamed("home", "shard").selectExpr(*columns, "double('-infinity') as least")
    found = stored(search(first), "home_matches")
    if shards > 1:
        kth = found.groupBy(F.col("query_id").alias("vec_id")).agg(F.when(F.size(F.collect_set("vec_id")) >= k, F.min("score")).cast("double").alias("least"))
        rest = (
            asked.join(kth, "vec_id", "left")
            .withColumn("least", F.coalesce("least", F.lit(float("-inf"))))
            .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
            .where("shard != home")
        )
        found = found.union(search(rest.selectExpr(*columns, "least")))
    found = found.repartition("query_id").groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
