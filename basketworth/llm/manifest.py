"""A Merkle manifest of a dataset: one digest for all documents, and a proof for each.

Every document is a leaf.  The leaves of a group, in the order of their ids,
form a tree in which each node is the digest of up to eight nodes below it; the
roots of all groups form one more tree, whose root stands for the dataset.
Whoever knows that root can check a single document with its proof, the
digests beside its path, without reading any other document.

Builders take 512 leaves each, at places that are whole multiples of 512, and
append the nodes to a log in the order in which they are complete: each node
right after all nodes below it.  Where a node stands in its log follows from
the sizes of the trees before it, so proofs pick their digests by place.  The
nodes on top of the builders are the leaves of the next, 512 times smaller log.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketworth.operators.ranking import global_rank
from basketworth.session import stored

FAN = 8
#: Levels above the leaves of one log, and leaves of one builder.
HEIGHT = 3
LEAVES = FAN**HEIGHT
PROOF = "array<struct<before: string, after: string>>"


@dataclass
class Manifest:
    """``leaves``: doc_id, leaf, tree and place of every document.  ``logs``: the logs from the leaves up, first
    those of the groups, then those of all groups.  ``roots``: the root of each tree.  ``root``: that of the
    dataset; None if it is empty."""

    fields: tuple[str, ...]
    leaves: DataFrame
    logs: list[DataFrame]
    tops: list[DataFrame]
    roots: DataFrame
    root: str | None


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(fields: Sequence[str]) -> Column:
    """The digest of a row: each field as its number of bytes, a colon and its value, or ``-`` for null."""
    values = [F.col(f"`{c}`").cast("string") for c in fields]
    marked = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]
    return F.sha2(F.concat(*marked).cast("binary"), 256)


def place_in_log(level: int, index: int, leaves: int, height: int) -> int:
    """Where node ``index`` of ``level`` stands: after all nodes of earlier leaves and those below it."""
    last = min((index + 1) * FAN**level, leaves) - 1
    return level + sum(last // FAN**k for k in range(height + 1))


def append_all(leaves: list[str], height: int) -> list[str]:
    """All nodes over ``leaves`` up to ``height``, in the order in which they are complete."""
    log: list[str] = []
    runs: list[list[str]] = [[] for _ in range(height)]
    for k, node in enumerate(leaves):
        log.append(node)
        for run in runs:
            run.append(node)
            if len(run) < FAN and k + 1 < len(leaves):
                break
            node = digest("".join(run))
            log.append(node)
            run.clear()
    return log


def _height(size: int) -> int:
    """Levels of one builder in a tree of ``size`` leaves: all that the tree has, at most ``HEIGHT``."""
    height = 0
    while height < HEIGHT and size > FAN**height:
        height += 1
    return height


def _build(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("place")
    size = rows["size"][0].as_py()
    nodes = append_all(rows["digest"].to_pylist(), _height(size))
    return pa.table({"tree": rows["tree"][:1], "block": pa.array([rows["place"][0].as_py() // LEAVES]), "size": rows["size"][:1],
                     "nodes": pa.array([nodes], pa.list_(pa.string()))})


def _logs(leaves: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """All logs over ``leaves`` (tree, place, size: leaves of the tree, digest), and the root of each tree."""
    logs = []
    while True:
        blocks = leaves.withColumn("block", F.shiftright("place", 9)).groupBy("tree", "block").applyInArrow(
            _build, "tree bigint, block bigint, size bigint, nodes array<string>")
        logs.append(stored(blocks, "manifest-log"))
        top = F.element_at("nodes", -1)
        if logs[-1].filter(F.col("size") > LEAVES).isEmpty():
            return logs, logs[-1].select("tree", top.alias("root"))
        leaves = logs[-1].select("tree", F.col("block").alias("place"), F.ceil(F.col("size") / LEAVES).alias("size"), top.alias("digest"))


def build(docs: DataFrame, fields: Sequence[str] | None = None, group: str = "lang") -> Manifest:
    """The manifest of ``docs`` (doc_id and ``fields``, all columns unless named).

    Groups follow in the order of their names, null first.  Null doc_ids come
    first in their group, and rows that repeat a doc_id follow each other by
    their digests.
    """
    fields = tuple(fields or docs.columns)
    rows = stored(docs.select(F.col(f"`{group}`").cast("string").alias("name"), F.col("doc_id").cast("bigint").alias("doc_id"), leaf(fields).alias("leaf")), "leaves")
    ranked = global_rank(rows, ["name", "doc_id", "leaf"])
    groups = global_rank(ranked.groupBy("name").agg(F.min("rank").alias("start"), F.count("*").alias("size")), ["start"], "tree")
    groups = stored(groups.withColumn("tree", F.col("tree") - 1), "groups")
    same = ranked["name"].eqNullSafe(groups["name"])
    leaves = stored(ranked.join(groups, same).select("doc_id", "leaf", "tree", (F.col("rank") - F.col("start")).alias("place"), "size"), "leaves")
    logs, roots = _logs(leaves.withColumnRenamed("leaf", "digest"))
    trees = F.lit(groups.count()).cast("bigint")
    tops, root = _logs(roots.select(F.lit(0).cast("bigint").alias("tree"), F.col("tree").alias("place"), trees.alias("size"), F.col("root").alias("digest")))
    found = root.first()
    return Manifest(fields, leaves, logs, tops, roots, found and found["root"])


class Siblings:
    """The proofs of the leaves of one builder, read from its log."""

    def __init__(self, nodes: list[str], block: int, size: int):
        self.levels, height = [], _height(size)
        leaves = min(LEAVES, size - block * LEAVES)
        for level in range(height):
            width = -(-leaves // FAN**level)
            self.levels.append([nodes[place_in_log(level, k, leaves, height)] for k in range(width)])

    def of(self, index: int) -> list[dict]:
        found = []
        for level in self.levels:
            first = index // FAN * FAN
            found.append({"before": "".join(level[first:index]), "after": "".join(level[index + 1:first + FAN])})
            index //= FAN
        return found


def _paths(rows: pa.Table) -> pa.Table:
    """For each node that a builder began with, the proof from there to the root."""
    found = []
    for row in rows.to_pylist():
        beside = Siblings(row["nodes"], row["block"], row["size"])
        for k in range(min(LEAVES, row["size"] - row["block"] * LEAVES)):
            found.append({"tree": row["tree"], "block": row["block"] * LEAVES + k, "above": beside.of(k) + (row["above"] or [])})
    return pa.Table.from_pylist(found, pa.schema([("tree", pa.int64()), ("block", pa.int64()), ("above", _proof_type())]))


def _proof_type() -> pa.DataType:
    return pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))


def _above(logs: list[DataFrame], above: DataFrame | None) -> DataFrame:
    """Each row of the lowest log with ``above``, the proof of its top node."""
    for log in reversed(logs):
        rows = log.withColumn("above", F.lit(None).cast(PROOF)) if above is None else log.join(above, ["tree", "block"])
        above = rows.groupBy("tree", "block").applyInArrow(_paths, f"tree bigint, block bigint, above {PROOF}")
    return rows


def _checked(now: pa.Table, log: pa.Table) -> pa.Table:
    """The proof of each document, and the root that follows from it and the document as it is now."""
    ids, found, places = now["doc_id"], now["found"].to_pylist(), now["place"].to_pylist()
    proofs, folded = [], []
    if len(now):
        row = log.to_pylist()[0]
        beside = Siblings(row["nodes"], row["block"], row["size"])
        for node, place in zip(found, places, strict=True):
            proof = beside.of(place % LEAVES) + (row["above"] or [])
            for step in proof:
                node = digest(step["before"] + node + step["after"])
            proofs.append(proof)
            folded.append(node)
    return pa.table({"doc_id": ids, "leaf": now["leaf"], "tree": now["tree"], "proof": pa.array(proofs, _proof_type()), "folded_root": pa.array(folded, pa.string())})


def verify(manifest: Manifest, docs: DataFrame) -> DataFrame:
    """Check ``docs`` as they are now against the manifest.

    One row for each of their rows: doc_id, leaf and subroot (as recorded),
    proof (the digests before and after the path on each level, from the leaf
    up), folded_root (what document and proof add up to), root, and verified,
    whether the two are equal.

    Documents are found by doc_id.  Where the manifest has several rows with
    that id, an unchanged document is checked as one that it equals, a changed
    one as the first.  For an id that it does not have, all but doc_id and
    root is null and verified is false.
    """
    now = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), leaf(manifest.fields).alias("found"))
    recorded = F.struct("tree", "place", "leaf")
    equal = manifest.leaves.groupBy("doc_id", F.col("leaf").alias("found")).agg(F.min(recorded).alias("equal"))
    first = manifest.leaves.groupBy("doc_id").agg(F.min(recorded).alias("first"))
    now = now.withColumn("id", F.col("doc_id"))
    located = (now.join(equal.withColumnRenamed("doc_id", "own"), F.col("id").eqNullSafe(F.col("own")) & (now["found"] == equal["found"]), "left")
               .select("id", now["found"], "equal")
               .join(first.withColumnRenamed("doc_id", "own"), F.col("id").eqNullSafe(F.col("own")), "left")
               .select(F.col("id").alias("doc_id"), "found", F.coalesce("equal", "first").alias("recorded")))
    located = stored(located.select("doc_id", "found", "recorded.*").withColumn("block", F.shiftright("place", 9)), "located")
    tops = _above(manifest.tops, None).groupBy("tree", "block").applyInArrow(_paths, f"tree bigint, block bigint, above {PROOF}")
    log = _above(manifest.logs, tops.select(F.col("block").alias("tree"), F.lit(0).cast("bigint").alias("block"), "above"))
    checked = (located.filter("tree is not null").groupBy("tree", "block").cogroup(log.groupBy("tree", "block"))
               .applyInArrow(_checked, f"doc_id bigint, leaf string, tree bigint, proof {PROOF}, folded_root string"))
    missing = located.filter("tree is null").select("doc_id", "leaf", "tree", F.lit(None).cast(PROOF).alias("proof"), F.lit(None).cast("string").alias("folded_root"))
    root = F.lit(manifest.root).cast("string")
    return (checked.unionByName(missing).join(manifest.roots.withColumnRenamed("root", "subroot"), "tree", "left")
            .select("doc_id", "leaf", "subroot", "proof", "folded_root", root.alias("root"), F.coalesce(F.col("folded_root") == root, F.lit(False)).alias("verified")))


def verified_digests(docs: DataFrame, now: DataFrame, fields: Sequence[str]) -> DataFrame:
    """``verify`` of ``now`` against the manifest of ``docs``, with the digest of each proof in its place."""
    proof = F.array_join(F.transform("proof", lambda step: F.concat(step["before"], step["after"])), "")
    return verify(build(docs, fields), now).select("doc_id", "leaf", "subroot", "root", F.sha2(proof.cast("binary"), 256).alias("proof_sha256"), "folded_root", "verified")
