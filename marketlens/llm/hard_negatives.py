"""Hard negatives: vectors of another label that are close to an anchor, not too close.

An anchor's positives are its best matches of the same label. For each positive,
the negatives are the best matches of other labels whose inner product with the
anchor lies in a range relative to the positive's.

Angular triangle filtering spares most inner products. Every shard picks a few of
its vectors as reference directions and stores each vector's angles to them. From
an anchor's angles to the same references, the triangle inequality gives an
interval for the angle between anchor and vector, hence for its cosine, and times
both norms for the score. Vectors with similar angles share a window. Only windows
whose interval, widened for rounding, reaches the wanted range are scored, with
integers, the most promising first.

Defined cases: rows with a null id, label or vector, or with a null or non-finite
component take no part; an id that occurs more than once counts once, with its
smallest label and vector; vectors of different length are never compared; a
positive with a negative score has no negatives; an empty table gives an empty
result; other columns are ignored. Equal scores are ordered by id.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.shards import ask_shards, long_batch, matrix, shard_number
from marketlens.llm.tables import read_landed, stage
from marketlens.llm.vector_search import scaled_vectors

SHARD = 8192        # vectors in a shard, about
WINDOW = 64         # vectors in a window
REFERENCES = 12     # reference directions of a shard
SLACK = 1e-6        # radians; angles near 0 and 180 degrees are computed this closely at worst
ANY = (-(1 << 62), 1 << 62)
POSITIVES = "anchor_id long, positive_id long, positive_score long"
NEGATIVES = POSITIVES + ", negative_id long, negative_score long"


class AngleWindows:
    """The vectors of a shard in windows of similar angles to reference directions."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, points: np.ndarray):
        norms = np.linalg.norm(points.astype(float), axis=1)
        self.references = _spread_directions(points, norms)
        angles = self._angles(points, norms)
        nearest = angles.argmin(axis=1)
        order = np.lexsort((angles[np.arange(len(ids)), nearest], nearest))
        self.ids, self.labels, self.points = ids[order], labels[order], points[order]
        starts = np.arange(0, len(ids), WINDOW)
        self.near, self.far = (f.reduceat(angles[order], starts) for f in (np.minimum, np.maximum))
        self.short, self.long = (f.reduceat(norms[order], starts)
                                 for f in (np.minimum, np.maximum))

    def _angles(self, points: np.ndarray, norms: np.ndarray) -> np.ndarray:
        cosines = points @ self.references.T / np.maximum(norms, 1e-300)[:, None]
        return np.arccos(np.clip(cosines, -1, 1))

    def score_bounds(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The least and the highest score that each window may hold."""
        norm = np.linalg.norm(query.astype(float))
        angle = self._angles(query[None], norm[None])[0]
        least = np.maximum(np.maximum(self.near - angle, angle - self.far).max(axis=1), 0)
        # Both angles together bound the one between, counted the other way round from pi on.
        low, high = self.near + angle, self.far + angle
        most = np.where((low <= np.pi) & (high >= np.pi), np.pi,
                        np.maximum(np.minimum(low, 2 * np.pi - low),
                                   np.minimum(high, 2 * np.pi - high))).min(axis=1)
        best = norm * np.cos(np.maximum(least - SLACK, 0))
        worst = norm * np.cos(np.minimum(most + SLACK, np.pi))
        rounding = 1 + 1e-9 * norm * self.long
        return (np.where(worst > 0, self.short, self.long) * worst - rounding,
                np.where(best > 0, self.long, self.short) * best + rounding)

    def best(self, query: np.ndarray, bounds: tuple[np.ndarray, np.ndarray], allowed: np.ndarray,
             k: int, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
        """Scores and ids of the ``k`` best allowed vectors that score from ``low`` to ``high``."""
        reach = np.minimum(bounds[1], high)
        overlapping = np.flatnonzero((bounds[1] >= low) & (bounds[0] <= high))
        order = overlapping[np.argsort(-reach[overlapping], kind="stable")]
        scores, ids, at, step = np.empty(0, np.int64), np.empty(0, np.int64), 0, 4
        while at < len(order) and (len(ids) < k or reach[order[at]] >= scores[-1]):
            rows = (order[at:at + step, None] * WINDOW + np.arange(WINDOW)).ravel()
            rows = rows[rows < len(self.ids)]
            rows = rows[allowed[rows]]
            found = self.points[rows] @ query
            keep = (found >= low) & (found <= high)
            scores = np.concatenate([scores, found[keep]])
            ids = np.concatenate([ids, self.ids[rows[keep]]])
            first = np.lexsort((ids, -scores))[:k]
            scores, ids = scores[first], ids[first]
            at, step = at + step, 2 * step
        return scores, ids


def _spread_directions(points: np.ndarray, norms: np.ndarray) -> np.ndarray:
    """Unit vectors of a few points, each far from those before it."""
    units = points[norms > 0][:4096] / norms[norms > 0][:4096, None]
    if not len(units):
        return np.eye(1, points.shape[1])
    chosen, closest = [0], units @ units[0]
    while len(chosen) < min(REFERENCES, len(units)):
        chosen.append(int(closest.argmin()))
        closest = np.maximum(closest, units @ units[chosen[-1]])
    return units[chosen]


def _index(rows: pa.Table) -> AngleWindows:
    return AngleWindows(rows["vec_id"].to_numpy(), rows["label"].to_numpy(), matrix(rows["vector"]))


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10,
                   low: int = 30, high: int = 90) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Both inputs have ``vec_id long, label long, vector array<long>``; anchors are
    compared with all ``vectors``. A negative scores from ``low`` to ``high`` percent
    of its positive.
    """
    points, asked = (stage(_sound(df), name) for df, name in
                     ((vectors, "vectors"), (anchors, "anchors")))
    shards = 1 + points.count() // SHARD
    dealt = points.withColumn("shard", shard_number("vector", F.pmod(F.xxhash64("vec_id"), F.lit(shards))))
    everywhere = F.explode(F.transform(F.sequence(F.lit(0), F.lit(shards - 1)),
                                       lambda part: shard_number("vector", part)))

    def find_positives(index: AngleWindows, batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for anchor, label, query in zip(batch.column("vec_id").to_pylist(),
                                        batch.column("label").to_pylist(),
                                        matrix(batch.column("vector")), strict=True):
            allowed = (index.labels == label) & (index.ids != anchor)
            found = index.best(query, index.score_bounds(query), allowed, positives, *ANY)
            rows += [(anchor, i, s) for s, i in zip(*found, strict=True)]
        return long_batch(rows, POSITIVES)

    first = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    pairs = stage(ask_shards(dealt, asked.withColumn("shard", everywhere), _index, find_positives,
                             POSITIVES)
                  .withColumn("place", F.row_number().over(first))
                  .where(F.col("place") <= positives).drop("place"), "positives")

    def find_negatives(index: AngleWindows, batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for anchor, label, query, found in zip(
                batch.column("vec_id").to_pylist(), batch.column("label").to_pylist(),
                matrix(batch.column("vector")), batch.column("positives").to_pylist(),
                strict=True):
            bounds, allowed = index.score_bounds(query), index.labels != label
            for positive in found:
                score = positive["positive_score"]
                best = index.best(query, bounds, allowed, negatives, -(-low * score // 100),
                                  high * score // 100)
                rows += [(anchor, positive["positive_id"], score, i, s)
                         for s, i in zip(*best, strict=True)]
        return long_batch(rows, NEGATIVES)

    matched = pairs.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    found = ask_shards(dealt, asked.join(matched, "vec_id").withColumn("shard", everywhere),
                       _index, find_negatives, NEGATIVES)
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(
        F.desc("negative_score"), "negative_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score",
                    "negative_score"))


def _sound(vectors: DataFrame) -> DataFrame:
    return (vectors.where("vec_id is not null and label is not null and size(vector) > 0")
            .groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row"))
            .select("vec_id", F.col("row.label").cast("long").alias("label"), "row.vector"))


def label_hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives for every hundredth landed embedding.

    Every seventh label is moved on by one first, as labels with errors would be.
    """
    embeddings = read_landed(spark, data_dir, "embeddings").where("label is not null")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = scaled_vectors(embeddings.withColumn("label", label), keep=["label"])
    return hard_negatives(vectors, vectors.where("vec_id % 100 = 0"))
