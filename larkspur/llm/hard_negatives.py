"""Hard negatives: for an anchor and one of its nearest vectors of the same label, the
vectors of other labels that are almost as near.

Both searches use Fagin's threshold algorithm. Vectors are sorted once per dimension;
an anchor reads all these lists from its own side (largest components first where its
own is positive, smallest first where it is negative), scores each vector that it meets,
and stops when not even a vector at the head of everything unread could still enter a result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larkspur.llm.ordering import deal_by_range
from larkspur.llm.workers import map_batches, shuffle_partitions
from larkspur.operators.layout import checkpoint

# Steps of a component: vectors are compared by whole numbers, so that scores are exact.
SCALE = 256.0
# Anchors that a task holds, vectors that it sorts at a time, and vectors that it reads in all.
ANCHORS, BLOCK, SHARD = 4096, 8192, 1 << 20
LOWEST, HIGHEST = -(1 << 63), (1 << 63) - 1

POSITIVES_TYPE = "anchor_id long, positive_id long, positive_score long"
NEGATIVES_TYPE = f"{POSITIVES_TYPE}, negative_id long, negative_score long"


def whole_numbers(values: np.ndarray) -> np.ndarray:
    """floor(256 x) of each component: as doubles, or as Python integers where
    products of such components could exceed what a double holds exactly."""
    scaled = np.floor(SCALE * values) if np.abs(values).max(initial=0) < 1e300 else None
    if scaled is not None and np.abs(scaled).max(initial=0) <= 1 << 20:
        return scaled
    return np.array([int(x * SCALE // 1) if abs(x) < 1e300 else int(x) * int(SCALE) for x in values.ravel()],
                    object).reshape(values.shape)


def scores(x: np.ndarray, anchor: np.ndarray) -> np.ndarray:
    """Inner products; those beyond the range of a long count as its limits."""
    out = x @ anchor
    return out if out.dtype != object else np.clip(out, LOWEST, HIGHEST)


def threshold_scan(x: np.ndarray, order: np.ndarray, anchor: np.ndarray,
                   enough: Callable[[np.ndarray, np.ndarray, float], bool]) -> None:
    """Read the sorted lists of ``x`` (``order``: its argsort by column) from the anchor's side.

    After each step, ``enough(rows, scores, bound)`` gets the rows met for the first time,
    their scores, and the bound that no unmet row's score exceeds; it says when to stop.
    """
    n, seen = len(x), np.zeros(len(x), bool)
    down, dims = anchor > 0, np.arange(len(anchor))
    depth, upto = 0, 64
    while depth < n:
        upto = min(n, upto)
        met = np.zeros(n, bool)
        met[order[n - upto:n - depth, down]] = True
        met[order[depth:upto, ~down]] = True
        rows = np.flatnonzero(met & ~seen)
        seen |= met
        last = np.where(down, order[n - upto], order[upto - 1])
        bound = scores(x[last, dims][None], anchor)[0]
        if enough(rows, scores(x[rows], anchor), bound):
            return
        depth, upto = upto, 2 * upto


class Best:
    """The ``k`` highest scores so far among those from ``low`` to ``high``; of equal
    ones, those of the smallest ids."""

    def __init__(self, k: int, low: float | None = None, high: float | None = None):
        self.k, self.low, self.high = k, low, high
        self.ids, self.scores = np.zeros(0, np.int64), np.zeros(0)

    def add(self, ids: np.ndarray, found: np.ndarray) -> None:
        if self.high is not None:
            fits = (100 * found >= self.low) & (100 * found <= self.high)
            ids, found = ids[fits], found[fits]
        if len(self.ids) == self.k:
            fits = found >= self.scores[-1]
            ids, found = ids[fits], found[fits]
        if len(ids):
            ids, found = np.concatenate([self.ids, ids]), np.concatenate([self.scores, found])
            by_id = np.argsort(ids, kind="stable")
            first = by_id[np.argsort(-found[by_id], kind="stable")][:self.k]
            self.ids, self.scores = ids[first], found[first]

    def closed_to(self, bound: float) -> bool:
        """Whether a score of ``bound`` or less can no longer enter."""
        full = len(self.ids) == self.k and bound < self.scores[-1]
        return bool(full or self.low is not None and 100 * bound < self.low)


def _vectors(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, labels and whole-number vectors, for each length of vector."""
    column = batch.column("vector")
    offsets, values = column.offsets.to_numpy(), column.values.to_numpy(zero_copy_only=False)
    lengths = np.diff(offsets)
    ids, labels = batch.column("id").to_numpy(), batch.column("label").to_numpy()
    for length in np.unique(lengths).tolist():
        at = np.flatnonzero(lengths == length)
        yield ids[at], labels[at], whole_numbers(values[offsets[at][:, None] + np.arange(length)])


def _search(batches: Iterator[pa.RecordBatch], k: int, share: int) -> Iterator[pa.RecordBatch]:
    """Anchors come first, then the vectors. Without ``targets``, the anchors' nearest
    vectors of the same label; with them, those of other labels in each target's window."""
    anchors: list[tuple] = []
    for batch in batches:
        flags = batch.column("is_anchor").to_numpy(zero_copy_only=False)
        n = int(flags.sum())
        if n:
            head = batch.slice(0, n)
            targets = dict(zip(head.column("id").to_pylist(), head.column("targets").to_pylist()))
            for ids, labels, vectors in _vectors(head):
                for i, label, vector in zip(ids.tolist(), labels.tolist(), vectors):
                    windows = [(t["positive_id"], t["positive_score"]) for t in targets[i] or ()]
                    results = [Best(k, share * s, 100 * s) for _, s in windows] if windows else [Best(k)]
                    anchors.append((i, label, vector, windows, results))
        for begin in range(n, batch.num_rows, BLOCK):
            for ids, labels, x in _vectors(batch.slice(begin, BLOCK)):
                order = np.argsort(x, axis=0, kind="stable")
                for i, label, vector, windows, results in anchors:
                    if len(vector) != x.shape[1]:
                        continue
                    partners = (labels != label) if windows else (labels == label) & (ids != i)

                    def enough(rows, found, bound):
                        fits = partners[rows]
                        for best in results:
                            best.add(ids[rows[fits]], found[fits])
                        return all(best.closed_to(bound) for best in results)

                    threshold_scan(x, order, vector, enough)
    rows = []
    for i, _, _, windows, results in anchors:
        for best, window in zip(results, windows or [()]):
            rows += [(i, *window, int(j), int(s)) for j, s in zip(best.ids.tolist(), best.scores.tolist())]
    if rows:
        names = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"][:len(rows[0])]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names)


def _searched(anchors: DataFrame, vectors: DataFrame, schema: str, k: int, share: int) -> DataFrame:
    """Every anchor against every vector, in blocks of anchors and shards of vectors."""
    n_anchors, n = anchors.count(), vectors.count()
    blocks, shards = -(-n_anchors // ANCHORS) or 1, max(shuffle_partitions(vectors.sparkSession), -(-n // SHARD))
    block = F.pmod(F.xxhash64("id"), F.lit(blocks))
    shard = F.pmod(F.xxhash64("id", "vector"), F.lit(shards))
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    sides = (anchors.withColumn("is_anchor", F.lit(True)).withColumn("shard", every(shards))
             .withColumn("tile", (block * shards + F.col("shard")).cast("int")).drop("shard"))
    others = (vectors.withColumn("targets", F.lit(None).cast(anchors.schema["targets"].dataType))
              .withColumn("is_anchor", F.lit(False)).withColumn("block", every(blocks))
              .withColumn("tile", (F.col("block") * shards + shard).cast("int")).drop("block"))
    dealt = deal_by_range(sides.unionByName(others), "tile", blocks * shards, F.desc("is_anchor"))
    return map_batches(dealt, _search, schema, k, share)


def _first(df: DataFrame, group: list[str], score: str, other: str, k: int) -> DataFrame:
    order = Window.partitionBy(*group).orderBy(F.desc(score), other)
    return df.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5,
                   share: int = 80, id_col: str = "vec_id", label_col: str = "label",
                   vector_col: str = "embedding") -> DataFrame:
    """Per anchor and positive, up to ``negatives`` hard negatives by rank.

    Anchors are the rows of ``vectors`` where ``is_anchor`` holds. Components count as
    floor(256 x), scores are inner products with the anchor, and of equal scores
    the smaller id comes first. Positives are the anchor's first rows of the same
    label, its own id left out; negatives are the first rows of other labels
    that score at least ``share`` percent of the positive and not more than it.
    Rows with a null id, label or vector, an empty vector, or a null or non-finite
    component take no part; only vectors of equal length have a score. Without
    partners an anchor has no rows. Other columns are ignored.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
                           F.col(vector_col).cast("array<double>").alias("vector"), is_anchor.alias("asks"))
            .filter(F.col("id").isNotNull() & F.col("label").isNotNull() & (F.size("vector") > 0) & finite))
    asking = rows.filter("asks").drop("asks").dropDuplicates(["id"])
    rows = rows.drop("asks")
    no_targets = F.lit(None).cast("array<struct<positive_id: long, positive_score: long>>")
    near = _searched(asking.withColumn("targets", no_targets), rows, POSITIVES_TYPE, positives, 0)
    near = checkpoint(_first(near, ["anchor_id"], "positive_score", "positive_id", positives).drop("rank"))
    targets = near.groupBy(F.col("anchor_id").alias("id")).agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("targets"))
    found = _searched(asking.join(targets, "id"), rows, NEGATIVES_TYPE, negatives, share)
    return _first(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
