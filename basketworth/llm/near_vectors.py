"""Near-duplicate vectors, by the sides of random planes they lie on.

Each of several tables draws some random planes through the origin.  Vectors on
the same side of all of them share a bucket of that table; the smaller the
angle between two vectors, the likelier they meet.  Those that meet are
compared exactly, and what is near enough is joined into groups.

Equal vectors are compared once for all of them.  Buckets of any size are
compared block against block, so no task holds a whole bucket, and pairs are
counted where they are found instead of being written out.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import acos, ceil, log, log2, pi

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketworth.llm.components import components
from basketworth.session import stored

#: Vectors that are compared with one another at a time.
BLOCK = 2048


class Planes:
    """The planes of all tables.

    Vectors and planes are rounded to whole numbers, whose sums of products are
    exact, so a vector gets the same sides wherever they are worked out.
    """

    def __init__(self, dimensions: int, tables: int, bits: int, seed: int):
        random = np.random.default_rng(seed)
        self.tables, self.bits = tables, bits
        self.normals = np.rint(random.standard_normal((dimensions, tables * bits)) * 256)

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """The bucket of each vector (of length 1) in each table."""
        sides = np.rint(vectors * 2**30) @ self.normals > 0
        return sides.reshape(len(vectors), self.tables, self.bits) @ (1 << np.arange(self.bits, dtype=np.int64))


def _units(vectors: pa.Array) -> np.ndarray:
    rows = vectors.flatten().to_numpy().reshape(len(vectors), -1).astype(np.float64)
    # Scaled first, so that squares of very large or small numbers stay in range.
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _groups(near: np.ndarray) -> np.ndarray:
    """For each row of a symmetric table of links the first row it is connected with."""
    group = np.arange(len(near))
    while True:
        least = np.where(near, group, len(near)).min(axis=1)
        least = np.minimum(group, least)
        least = least[least]
        if np.array_equal(least, group):
            return group
        group = least


def _compared(planes: Planes, cosine: float):
    schema = pa.schema([("node", pa.int64()), ("links", pa.int64()), ("root", pa.int64())])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            rows = pa.Table.from_batches(held).combine_chunks()
            if not len(rows):
                continue
            keys = np.stack([rows[c].to_numpy() for c in ("table", "bucket", "one", "other")], axis=1)
            # The last bucket of a batch may go on in the next one.
            whole = int(np.argmax((keys == keys[-1]).all(axis=1)))
            if whole:
                yield from near(rows.slice(0, whole), keys[:whole])
                held = rows.slice(whole).to_batches()
        if held:
            rows = pa.Table.from_batches(held).combine_chunks()
            if len(rows):
                yield from near(rows, np.stack([rows[c].to_numpy() for c in ("table", "bucket", "one", "other")], axis=1))

    def near(rows: pa.Table, keys: np.ndarray) -> Iterator[pa.RecordBatch]:
        vectors = _units(rows["vector"].combine_chunks())
        nodes, copies, block = (rows[c].to_numpy() for c in ("node", "copies", "block"))
        bounds = np.flatnonzero(np.concatenate([[True], (keys[1:] != keys[:-1]).any(axis=1), [True]]))
        found: list[np.ndarray] = []
        for begin, end in zip(bounds[:-1], bounds[1:], strict=True):
            table, _, one, other = keys[begin]
            own = vectors[begin:end]
            linked = own @ own.T >= cosine
            np.fill_diagonal(linked, False)
            if one != other:
                # Within each block, pairs are compared elsewhere.
                linked &= block[begin:end, None] != block[None, begin:end]
            some = np.flatnonzero(linked.any(axis=1))
            if not len(some):
                continue
            linked = linked[np.ix_(some, some)]
            at = begin + some
            root = nodes[at][_groups(linked)]
            # A pair counts in the first table in which it meets.
            buckets = planes.buckets(vectors[at])
            for earlier in range(table):
                linked &= buckets[:, earlier, None] != buckets[None, :, earlier]
            found.append(np.stack([nodes[at], linked @ copies[at], root], axis=1))
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in np.concatenate(found).T.astype(np.int64)], schema=schema)

    return compare


def near_vectors(vectors: DataFrame, cosine: float = 0.9, recall: float = 0.999, bucket_rows: int = 64, seed: int = 5) -> DataFrame:
    """vec_id, n_links and component_id for every row of ``vectors`` (vec_id, embedding).

    Rows are linked if their cosine is ``cosine`` (above 0) or more, in double
    precision.  ``n_links`` counts the other rows that a row is linked with;
    ``component_id`` is the smallest vec_id that links lead to, its own included.

    A pair at exactly that cosine is found with probability ``recall``, nearer
    ones almost surely.  Buckets get smaller with more planes, about one for
    each ``bucket_rows`` vectors, and the number of tables follows from both.

    Rows whose embedding is null, zero, of another length than most, or holds
    null or non-finite numbers have no links.  Repeated rows are linked with
    each other; a null vec_id names no component.
    """
    numbers = F.col("embedding")
    usable = (F.size(numbers) > 0) & F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(numbers, lambda x: x != 0)
    clean = F.transform(numbers, lambda x: F.when(x == 0, F.abs(x)).otherwise(x))  # -0.0 is 0.0
    rows = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.when(usable, clean).alias("vector"))
    common = rows.filter("vector is not null").groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    dimensions = common["size"] if common else 0
    rows = rows.withColumn("vector", F.when(F.size("vector") == dimensions, F.col("vector")))
    keys = [F.when(F.col("vector").isNotNull(), F.xxhash64(F.lit(k), "vector")).alias(f"key{k}") for k in (1, 2)]
    rows = rows.select("vec_id", "vector", *keys)
    both = ["key1", "key2"]
    distinct = rows.filter("vector is not null").groupBy(*both).agg(F.count("*").alias("copies"), F.min("vec_id").alias("vec_id"), F.first("vector").alias("vector"))
    distinct = stored(distinct.withColumn("node", F.monotonically_increasing_id()), "distinct-vectors")

    bits = min(40, max(4, ceil(log2(max(1, distinct.count() / bucket_rows)))))
    alike = (1 - acos(cosine) / pi)**bits
    planes = vectors.sparkSession.sparkContext.broadcast(Planes(dimensions, ceil(log(1 - recall) / log(1 - alike)), bits, seed))

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                buckets = planes.value.buckets(_units(batch.column("vector")))
                yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array(list(buckets), pa.list_(pa.int64()))], names=["node", "buckets"])

    filed = stored(distinct.select("node", "vector").mapInArrow(file, "node bigint, buckets array<bigint>"), "buckets")
    places = filed.select("node", F.posexplode("buckets").alias("table", "bucket"))
    # Buckets of more than a block are dealt into blocks, and each two blocks meet.
    large = stored(places.groupBy("table", "bucket").agg(F.ceil(F.count("*") / BLOCK).alias("blocks")).filter("blocks > 1"), "large-buckets")
    blocks = F.coalesce("blocks", F.lit(1))
    placed = (places.join(large, ["table", "bucket"], "left").withColumn("block", F.pmod(F.xxhash64("node"), blocks))
              .withColumn("partner", F.explode(F.sequence(F.lit(0).cast("bigint"), blocks - 1))))
    met = (placed.join(distinct.select("node", "copies", "vector"), "node")
           .select(F.col("table").cast("bigint").alias("table"), "bucket", F.least("block", "partner").alias("one"), F.greatest("block", "partner").alias("other"),
                   "block", "node", "copies", "vector"))
    compare = _compared(planes.value, cosine)
    found = stored(met.repartition("table", "bucket", "one", "other").sortWithinPartitions("table", "bucket", "one", "other")
                   .mapInArrow(compare, "node bigint, links bigint, root bigint"), "near-vectors")

    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    joined = components(found.filter("node <> root").select(F.greatest("node", "root").alias("high"), F.least("node", "root").alias("low")))
    grouped = (distinct.select(*both, "node", "copies", "vec_id").join(links, "node", "left").join(joined, "node", "left")
               .withColumn("component", F.coalesce("component", "node")))
    least = grouped.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    named = grouped.join(least, "component").select(*both, (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    return (rows.select("vec_id", *both).join(named, both, "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
                    F.when(F.col("key1").isNull(), F.col("vec_id")).otherwise(F.col("component_id")).alias("component_id")))
