"""Exact search for the vectors with the highest inner products.

Vectors are dealt over shards, and each shard keeps its own in a KD-tree:
every node has the tight bounding box of its points and is split at the median
of its widest side. The box bounds the inner product that any point in it can
reach with a query, so a search opens the most promising node first and stops
once no box can beat the k-th best score so far.

A query first searches the shard it lies in. The k-th score found there goes
with it to all other shards, where most boxes then need no visit. Each of the
two searches builds a shard's tree once and lets its queries pass by in batches,
so a task holds one shard and one batch however many queries there are.

Defined cases: vectors that are null or hold null or non-finite components
take no part; vectors of different length are never compared; rows with the
query's own id are no candidates; an id that occurs twice asks once, with its
smaller vector; other columns are ignored.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.shards import ask_shards, long_batch, matrix, shard_number
from marketlens.llm.tables import read_landed, stage

SHARD = 16_384   # vectors in a shard, about
LEAF = 128
FOUND = "query_id long, vec_id long, score long"


class KDTree:
    """A KD-tree over integer vectors for inner-product search."""

    def __init__(self, ids: np.ndarray, points: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.points = ids[order], points[order]
        self.nodes: list[tuple] = []
        self._build(np.arange(len(ids)))

    def _build(self, rows: np.ndarray) -> int:
        box = self.points[rows]
        low, high = box.min(axis=0), box.max(axis=0)
        node = len(self.nodes)
        self.nodes.append(())
        side = int((high - low).argmax())
        if len(rows) <= LEAF or high[side] == low[side]:
            self.nodes[node] = (low, high, np.sort(rows), None)
        else:
            by_side = rows[np.argsort(box[:, side], kind="stable")]
            middle = len(rows) // 2
            children = (self._build(by_side[:middle]), self._build(by_side[middle:]))
            self.nodes[node] = (low, high, None, children)
        return node

    def _bound(self, node: int, query: np.ndarray) -> int:
        low, high = self.nodes[node][:2]
        return int(np.maximum(query * low, query * high).sum())

    def search(self, query_id: int, query: np.ndarray, k: int,
               bound: int | None) -> list[tuple[int, int]]:
        """The ``k`` best ``(score, -id)`` that reach ``bound``, in no order."""
        best: list[tuple[int, int]] = []
        waiting = [(-self._bound(0, query), 0)]
        while waiting:
            reach, node = heapq.heappop(waiting)
            least = best[0][0] if len(best) == k else bound
            if least is not None and -reach < least:
                break
            _, _, rows, children = self.nodes[node]
            if children:
                for child in children:
                    heapq.heappush(waiting, (-self._bound(child, query), child))
                continue
            scores = self.points[rows] @ query
            keep = self.ids[rows] != query_id
            if least is not None:
                keep &= scores >= least
            scores, ids = scores[keep], self.ids[rows][keep]
            for at in np.lexsort((ids, -scores))[:k]:
                found = (int(scores[at]), -int(ids[at]))
                if len(best) < k:
                    heapq.heappush(best, found)
                else:
                    heapq.heappushpop(best, found)
        return best


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """``query_id, rank, vec_id, score``: the best ``k`` vectors per query.

    Both inputs have ``vec_id long, vector array<long>``. Ranks start at 1;
    of equal scores the smaller ``vec_id`` comes first.
    """
    points = stage(vectors.where("vec_id is not null and size(vector) > 0")
                   .select("vec_id", "vector"), "vectors")
    asked = stage(queries.where("vec_id is not null and size(vector) > 0")
                  .groupBy("vec_id").agg(F.min("vector").alias("vector")), "queries")
    shards = 1 + points.count() // SHARD
    part = F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int")
    dealt = points.withColumn("shard", shard_number("vector", part))

    def search(index: KDTree, batch: pa.RecordBatch) -> pa.RecordBatch:
        found = []
        for query_id, query, bound in zip(batch.column("vec_id").to_pylist(),
                                          matrix(batch.column("vector")),
                                          batch.column("bound").to_pylist(), strict=True):
            found += [(query_id, -minus_id, score)
                      for score, minus_id in index.search(query_id, query, k, bound)]
        return long_batch(found, FOUND)

    home = asked.withColumns({"shard": shard_number("vector", part),
                              "bound": F.lit(None).cast("long")})
    near = stage(ask_shards(dealt, home, _index, search, FOUND), "home_results")
    kth = near.groupBy(F.col("query_id").alias("vec_id")).agg(
        F.count("*").alias("found"), F.min("score").alias("least"))
    others = F.filter(F.sequence(F.lit(0), F.lit(shards - 1)), lambda other: other != part)
    away = asked.join(kth, "vec_id", "left").select(
        "vec_id", "vector", F.when(F.col("found") >= k, F.col("least")).alias("bound"),
        F.explode(F.transform(others, lambda other: shard_number("vector", other))).alias("shard"))
    far = ask_shards(dealt, away, _index, search, FOUND)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (near.union(far).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _index(rows: pa.Table) -> KDTree:
    return KDTree(rows["vec_id"].to_numpy(), matrix(rows["vector"]))


def scaled_vectors(embeddings: DataFrame, scale: int = 256, keep: Sequence[str] = ()) -> DataFrame:
    """``vec_id, vector`` with each component times ``scale``, rounded down.

    Columns named in ``keep`` come along.
    """
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x)
                     & (F.abs(x) != float("inf")))
    return embeddings.where(F.col("embedding").isNotNull() & sound).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector"),
        *keep)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches for every fiftieth landed embedding, among all others."""
    vectors = scaled_vectors(read_landed(spark, data_dir, "embeddings"))
    return top_inner_products(vectors, vectors.where("vec_id % 50 = 0"), k=5)
