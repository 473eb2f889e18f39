"""Nearest vectors by cosine, through a vantage-point tree for each shard.

On unit vectors the straight-line distance orders like the cosine and obeys the
triangle inequality, so a tree can skip every ball that lies farther away than
the nearest vectors found so far. ``relax`` above 1 shrinks the distance that a
ball must beat, which skips more and may miss some; 1 is exact.

Vectors are dealt evenly over shards of a bounded size, and equal vectors of a
shard are one point of its tree with their smallest ids, so many copies of one
vector neither grow a tree nor hide each other. Queries travel in blocks to
every shard, and only their best few of each shard are merged.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leafline.llm.storage import stored

SHARD_ROWS = 8192
BLOCK_QUERIES = 1024
LEAF_ROWS = 128
#: Queries and points of a leaf are compared in blocks of at most this many pairs, or one query.
LEAF_PAIRS = 1 << 17
#: Covers rounding near distance zero, where a square root is least exact.
MARGIN = 1e-6


def _unit(vectors: np.ndarray) -> np.ndarray:
    # Scaled by the largest component first, so that no square overflows or vanishes.
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Row-wise cosines in double precision, the same for equal rows wherever they stand."""
    return (a * b).sum(axis=1) / (np.sqrt((a * a).sum(axis=1)) * np.sqrt((b * b).sum(axis=1)))


class VantagePointTree:
    """Distinct points, split again and again by their distance from a vantage point into a ball and the rest."""

    def __init__(self, points: np.ndarray, ids: np.ndarray):
        self.originals, self.ids = points, ids
        self.points = _unit(points)
        self.root = self._grow(np.arange(len(points)), np.random.default_rng(len(points)))

    def _grow(self, members: np.ndarray, rng: np.random.Generator):
        if len(members) <= LEAF_ROWS:
            return members
        vantage = int(rng.choice(members))
        far = self._distances(self.points[[vantage]], members)[0]
        radius = float(np.median(far))
        inside = far <= radius
        if inside.all():
            return members
        return vantage, radius, self._grow(members[inside], rng), self._grow(members[~inside], rng)

    def _distances(self, queries: np.ndarray, members: np.ndarray | list[int]) -> np.ndarray:
        return np.sqrt(np.maximum(2 - 2 * (queries @ self.points[members].T), 0))

    def search(self, queries: np.ndarray, k: int, relax: float = 1.0) -> np.ndarray:
        """For each query the places of its ``k`` nearest points, -1 where there are fewer.

        Distances only tell which points to look at. Cosines of the vectors as they were given decide, and then the smaller id.
        """
        originals, queries = queries, _unit(queries)
        worst = np.full(len(queries), np.inf)
        scores = np.full((len(queries), k), -np.inf)
        places = np.full((len(queries), k), -1)

        def look(asked: np.ndarray, node: np.ndarray) -> None:
            far = self._distances(queries[asked], node)
            bound = worst[asked]
            if len(node) >= k:
                bound = np.minimum(bound, np.partition(far, k - 1, axis=1)[:, k - 1])
            query, new = np.nonzero(far <= bound[:, None] + MARGIN)
            new = node[new]
            held, at = np.nonzero(places[asked] >= 0)
            known = places[asked][held, at]
            query, place = np.concatenate([held, query]), np.concatenate([known, new])
            score = np.concatenate([scores[asked][held, at], cosines(originals[asked[query[len(held) :]]], self.originals[new])])
            order = np.lexsort((self.ids[place], -score, query))
            query, place, score = query[order], place[order], score[order]
            rank = np.arange(len(query)) - np.searchsorted(query, query)
            top = rank < k
            query, place, score, rank = asked[query[top]], place[top], score[top], rank[top]
            scores[query, rank], places[query, rank] = score, place
            full = query[rank == k - 1]
            worst[full] = np.sqrt(np.maximum(2 - 2 * scores[full, k - 1], 0))

        def visit(node, asked: np.ndarray) -> None:
            if not len(asked):
                return
            if isinstance(node, np.ndarray):
                step = max(1, LEAF_PAIRS // len(node))
                for i in range(0, len(asked), step):
                    look(asked[i : i + step], node)
                return
            vantage, radius, ball, rest = node
            gap = self._distances(queries[asked], [vantage])[:, 0] - radius
            inner, outer = asked[gap <= 0], asked[gap > 0]
            visit(ball, inner)
            visit(rest, outer)
            near = np.abs(gap) <= worst[asked] / relax + MARGIN
            visit(rest, asked[(gap <= 0) & near])
            visit(ball, asked[(gap > 0) & near])

        visit(self.root, np.arange(len(queries)))
        return places


def _table(column: pa.Array) -> np.ndarray:
    return column.values.to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _plant(k: int):
    """A shard's vectors as one row: the tree, and the smallest ids of each distinct vector."""

    def plant(rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks().sort_by("vec_id")
        vectors, ids = _table(rows["embedding"].combine_chunks()), rows["vec_id"].to_numpy()
        vectors += 0.0  # minus zero equals zero
        points, which = np.unique(vectors, axis=0, return_inverse=True)
        order = np.argsort(which.ravel(), kind="stable")
        own = [part[: k + 1] for part in np.split(ids[order], np.cumsum(np.bincount(which.ravel()))[:-1])]
        packed = pickle.dumps((VantagePointTree(points, np.array([part[0] for part in own])), own))
        return pa.table({"dim": rows["dim"][:1], "shard": rows["shard"][:1], "tree": pa.array([packed], pa.binary())})

    return plant


def _bundle(rows: pa.Table) -> pa.Table:
    rows = rows.combine_chunks()
    packed = pickle.dumps((rows["vec_id"].to_numpy(), _table(rows["embedding"].combine_chunks())))
    return pa.table({"dim": rows["dim"][:1], "block": rows["block"][:1], "queries": pa.array([packed], pa.binary())})


def _search(k: int, relax: float):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for packed_tree, packed_queries in zip(batch["tree"], batch["queries"]):
                tree, owners = pickle.loads(packed_tree.as_py())
                ids, vectors = pickle.loads(packed_queries.as_py())
                # One more than asked for, as the query itself may be a point.
                places = tree.search(vectors, min(k + 1, len(tree.ids)), relax)
                query, at = np.nonzero(places >= 0)
                place = places[query, at]
                scores = cosines(vectors[query], tree.originals[place])
                sizes = np.array([len(owners[p]) for p in place])
                found = np.concatenate([owners[p] for p in place])
                query, scores = np.repeat(query, sizes), np.repeat(scores, sizes)
                other = found != ids[query]
                query, found, scores = query[other], found[other], scores[other]
                order = np.lexsort((found, -scores, query))
                query, found, scores = query[order], found[order], scores[order]
                rank = np.arange(len(query)) - np.searchsorted(query, query)
                top = rank < k
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[query[top]]), pa.array(found[top]), pa.array(scores[top])], ["query_id", "vec_id", "score"])

    return search


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 5, relax: float = 1.0) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` (the cosine) of each query's ``k`` nearest vectors.

    Both tables have ``vec_id`` and ``embedding``. A row is never its own
    neighbour. Ties go to the smaller id. Vectors that are null, empty or zero,
    or that hold a null, a NaN or an infinity, take no part, and vectors of
    different lengths are not compared. Fewer candidates than ``k`` give fewer
    rows. Rows that share an id count once, with one of their vectors.
    """
    usable = ("embedding is not null and vec_id is not null and exists(embedding, x -> x <> 0) and "
              "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")

    def prepared(rows: DataFrame) -> DataFrame:
        rows = rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
        return rows.where(usable).withColumn("dim", F.size("embedding"))

    def dealt(rows: DataFrame, most: int, name: str) -> DataFrame:
        parts = rows.count() // most + 1
        return rows.withColumn(name, F.expr(f"pmod(xxhash64(vec_id), {parts})").cast("int")).dropDuplicates(["vec_id"])

    trees = dealt(prepared(vectors), SHARD_ROWS, "shard").groupBy("dim", "shard").applyInArrow(_plant(k), "dim int, shard int, tree binary")
    trees = stored(trees, "vantage-trees")
    blocks = dealt(prepared(queries), BLOCK_QUERIES, "block").groupBy("dim", "block").applyInArrow(_bundle, "dim int, block int, queries binary")
    shards = trees.groupBy("dim").agg(F.collect_list("shard").alias("shards"))
    asked = blocks.join(shards, "dim").select("dim", F.explode("shards").alias("shard"), "queries")
    found = asked.join(trees, ["dim", "shard"]).select("tree", "queries").mapInArrow(_search(k, relax), "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
