"""Nearest vectors by largest inner product, from a forest of random-projection trees.

Each tree halves space again and again: an inner node takes two random vectors
of a sample, projects on their difference and splits at the sample's median.
Every vector is filed under its leaf in each tree.  A query opens the leaves of
all trees in one order, by how far it is on the wrong side of the splits above
them.  Its candidates in those leaves are scored exactly.  How many leaves it
takes depends on the vectors and grows with the table, so it is measured: a
sample of queries is compared with all vectors first.

Queries and vectors meet by leaf, so the work is spread over all leaves.
Equal vectors cannot be told apart by any tree: they are filed once, with the
smallest ids among them, which are all that a result can name.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketworth.session import stored



class Forest:
    """Splits of all trees as arrays; node k has the children 2k + 1 and 2k + 2, the last level are leaves."""

    def __init__(self, sample: np.ndarray, trees: int, depth: int, seed: int):
        random = np.random.default_rng(seed)
        self.depth, self.trees = depth, trees
        self.normals = np.zeros((trees, 2**depth - 1, sample.shape[1]), np.float32)
        self.medians = np.zeros((trees, 2**depth - 1), np.float32)
        for tree in range(trees):
            groups = {0: np.arange(len(sample))}
            for node in range(2**depth - 1):
                own = groups.pop(node)
                a, b = sample[random.choice(own if len(own) > 1 else len(sample), 2)]
                normal = a - b
                size = np.linalg.norm(normal)
                normal = normal / size if size else random.standard_normal(len(normal)) / np.sqrt(len(normal))
                side = sample[own] @ normal
                self.normals[tree, node], self.medians[tree, node] = normal, np.median(side) if len(own) else 0.0
                right = side > self.medians[tree, node]
                groups[2 * node + 1], groups[2 * node + 2] = own[~right], own[right]

    def leaves(self, rows: np.ndarray) -> np.ndarray:
        """The leaf of each row in each tree; leaves are numbered through all trees."""
        found = np.zeros((len(rows), self.trees), np.int64)
        for tree in range(self.trees):
            node = np.zeros(len(rows), np.int64)
            for _ in range(self.depth):
                right = np.einsum("ij,ij->i", rows, self.normals[tree, node]) > self.medians[tree, node]
                node = 2 * node + 1 + right
            found[:, tree] = node - (2**self.depth - 1) + tree * 2**self.depth
        return found

    def order(self, rows: np.ndarray) -> np.ndarray:
        """For each query all leaves of all trees, nearest first."""
        sides = (rows @ self.normals.reshape(-1, rows.shape[1]).T - self.medians.ravel()).reshape(len(rows), self.trees, -1)
        far = np.zeros((len(rows), self.trees, 1))
        for level in range(self.depth):
            side = sides[:, :, 2**level - 1:2**(level + 1) - 1]
            far = np.stack([np.maximum(far, side), np.maximum(far, -side)], axis=-1).reshape(len(rows), self.trees, -1)
        return far.reshape(len(rows), -1).argsort(axis=1, kind="stable")


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.float64)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, trees: int = 12, leaf_rows: int = 250, leaves: int = 120,
            sample_rows: int = 20_000, seed: int = 7, recall: float = 0.95, tried_queries: int = 200) -> DataFrame:
    """For each query its ``k`` nearest ``vectors``: query_id, rank, vec_id, score.

    Both tables have vec_id and embedding.  The score is the inner product in
    double precision; ties go to the smaller vec_id.  A query never finds its
    own vec_id.  Rows whose embedding is null, zero, of another length than
    most, or holds null or non-finite numbers take no part.

    ``sample_rows``: how many vectors the splits are learned from; raise it
    with the table so that it holds many vectors for each leaf.  ``leaves``:
    least number of leaves searched for each query, over all trees; more are
    searched if ``tried_queries`` of the queries need them to find the share
    ``recall`` of their true neighbours.

    Inner products rank vectors of unequal length, so each vector gets one
    more component that makes all lengths equal; queries have 0 there.
    """
    numbers = F.col("embedding").cast("array<double>")
    usable = (F.size(numbers) > 0) & F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(numbers, lambda x: x != 0)

    def clean(rows: DataFrame) -> DataFrame:
        rows = rows.filter(F.coalesce(usable, F.lit(False)))
        return rows.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.transform(numbers, lambda x: x + F.lit(0.0)).alias("vector"))

    none = vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    rows = clean(vectors).withColumn("key", F.xxhash64("vector"))
    sizes = rows.groupBy(F.size("vector").alias("size")).agg(
        F.count("*").alias("n"), F.max(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)).alias("longest")).orderBy(F.desc("n"), "size").first()
    if sizes is None:
        return none
    same_size = F.size("vector") == sizes["size"]
    place = F.row_number().over(Window.partitionBy("key", "vector").orderBy("vec_id"))
    rows = rows.filter(same_size).withColumn("place", place).filter(F.col("place") <= k + 1)
    distinct = stored(rows.groupBy("key", "vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")), "vectors")
    asked = clean(queries).filter(same_size).select(F.col("vec_id").alias("query_id"), F.xxhash64("vector").alias("query"), "vector")
    sample = distinct.orderBy(F.xxhash64("key")).limit(sample_rows).select("vector").toPandas()
    longest = sizes["longest"]

    def extended(matrix: np.ndarray) -> np.ndarray:
        return np.column_stack([matrix, np.sqrt(np.maximum(longest - (matrix**2).sum(axis=1), 0))])

    depth = max(0, int(np.ceil(np.log2(max(1, distinct.count() / leaf_rows)))))
    depth = min(depth, max(0, int(np.log2(max(1, len(sample) / 8)))))
    forest = vectors.sparkSession.sparkContext.broadcast(Forest(extended(_matrix(sample["vector"])), trees, depth, seed))

    def file(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                yield frame.assign(leaf=list(forest.value.leaves(extended(_matrix(frame["vector"])))))

    def order(matrix: np.ndarray) -> Iterator[np.ndarray]:
        for begin in range(0, len(matrix), 64):
            part = matrix[begin:begin + 64]
            yield from forest.value.order(np.column_stack([part, np.zeros(len(part))]))

    distinct_queries = asked.select("query", "vector").dropDuplicates(["query"])
    tried = distinct_queries.orderBy(F.xxhash64("query")).limit(tried_queries).toPandas()
    if tried.empty:
        return none
    # For each tried query the place of every leaf in its order.
    places = np.stack([row.argsort().astype(np.int32) for row in order(_matrix(tried["vector"]))])
    trial = vectors.sparkSession.sparkContext.broadcast((tried["query"].to_numpy(), _matrix(tried["vector"]), places))

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys, matrix, places = trial.value
        number = np.arange(len(keys))[:, None]
        for frame in frames:
            if len(frame):
                table = _matrix(frame["vector"])
                scores = matrix @ table.T
                scores[keys[:, None] == frame["key"].to_numpy()] = -np.inf  # no query needs a search to find itself
                near = np.argpartition(-scores, k - 1, axis=1)[:, :k] if len(table) > k else np.tile(np.arange(len(table)), (len(keys), 1))
                place = places[number[:, :, None], forest.value.leaves(extended(table))[near]].min(axis=2)
                found = pd.DataFrame({"query": np.repeat(keys, near.shape[1]), "score": scores[number, near].ravel(), "place": place.ravel()})
                yield found[found["score"] > -np.inf]

    nearest_first = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score")))
    true = (distinct.select("key", "vector").mapInPandas(compare, "query bigint, score double, place int")
            .withColumn("rank", nearest_first).filter(F.col("rank") <= k).select("place").toPandas()["place"])
    if len(true):
        leaves = max(leaves, int(np.quantile(true, recall, method="higher")) + 1)

    def ask(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                yield frame.assign(leaf=[row[:leaves].copy() for row in order(_matrix(frame["vector"]))])

    def score(own: pd.DataFrame, filed: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(own) and len(filed):
            table, ids = _matrix(filed["vector"]), filed["ids"].to_numpy()
            first = np.array([own_ids[0] for own_ids in ids])
            rounding = 4 * table.shape[1] * np.finfo(float).eps * np.sqrt(longest)
            for begin in range(0, len(own), 256):
                part = own.iloc[begin:begin + 256]
                matrix = _matrix(part["vector"])
                scores = matrix @ table.T
                least = np.partition(scores, -k - 1, axis=1)[:, -k - 1] if len(table) > k + 1 else np.full(len(part), -np.inf)
                least = least - rounding * np.linalg.norm(matrix, axis=1)
                for query, vector, row, limit in zip(part["query"], matrix, scores, least, strict=True):
                    near = np.flatnonzero(row >= limit)
                    # Row by row, so that a pair has the same score whichever leaf it meets in.
                    exact = (table[near] * vector).sum(axis=1)
                    best = np.lexsort((first[near], -exact))[:k + 1]
                    found += [(query, float(s), ids[j]) for s, j in zip(exact[best], near[best], strict=True)]
        return pd.DataFrame(found, columns=["query", "score", "ids"])

    filed = distinct.mapInPandas(file, "key bigint, vector array<double>, ids array<bigint>, leaf array<bigint>").withColumn("leaf", F.explode("leaf"))
    sought = distinct_queries.mapInPandas(ask, "query bigint, vector array<double>, leaf array<bigint>").withColumn("leaf", F.explode("leaf"))
    met = sought.groupBy("leaf").cogroup(filed.groupBy("leaf")).applyInPandas(score, "query bigint, score double, ids array<bigint>")
    # A pair may meet in several trees; k + 1 are kept because a query may find itself.
    pairs = met.select("query", "score", F.explode("ids").alias("vec_id")).distinct()
    best = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    pairs = pairs.withColumn("place", F.row_number().over(best)).filter(F.col("place") <= k + 1).drop("place")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (asked.select("query_id", "query").distinct().join(pairs, "query").filter("vec_id != query_id")
            .withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))
