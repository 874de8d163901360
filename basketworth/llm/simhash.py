"""Near-duplicate documents by the bits of their SimHash fingerprints.

Fingerprints within ``distance`` bits are linked.  Equal fingerprints count
once, so copies cost nothing.  Of five blocks of bits, three differing bits
leave two untouched, so linked fingerprints meet under at least one of ten
keys of two blocks.  Under a key, a table of Hamming distances to reference
fingerprints rules out most pairs: distances of two fingerprints to any
reference differ by no more than the fingerprints themselves.  Only pairs
whose largest difference passes are compared.  Each key yields a spanning
forest, never all pairs, and the components of all forests are the groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketworth.llm.batches import own_columns, slices
from basketworth.llm.components import components
from basketworth.session import stored

SEED = 42
REFERENCES = np.random.default_rng(SEED).integers(0, 1 << 64, 16, np.uint64)
#: For each byte a number whose bytes are its bits, so that up to 255 of them add up without a carry.
SPREAD = np.packbits(np.zeros((256, 64), np.uint8), axis=1, bitorder="little").view(np.uint64).ravel().copy()
for _bit in range(8):
    SPREAD |= ((np.arange(256, dtype=np.uint64) >> np.uint64(_bit)) & np.uint64(1)) << np.uint64(8 * _bit)


def shingle_hashes(text: str | None, words: int) -> list[int]:
    """XXH64 of all runs of ``words`` words, A-Z in lower case and joined by single spaces."""
    data = b" ".join((text or "").encode().lower().split())
    if not data:
        return []
    spaces = [*np.flatnonzero(np.frombuffer(data, np.uint8) == 32).tolist(), len(data)]
    if len(spaces) <= words:
        return [xxhash.xxh64_intdigest(data, SEED)]
    begins = [0, *(s + 1 for s in spaces[:-words])]
    digest = xxhash.xxh64_intdigest
    return [digest(data[a:b], SEED) for a, b in zip(begins, spaces[words - 1:], strict=True)]


def majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each group of hashes the bits that more than half of them have; 0 for an empty group."""
    result = np.zeros(len(counts), np.uint64)
    full = np.flatnonzero(counts)
    if not len(full):
        return result
    ends = np.cumsum(counts[full])
    begins = ends - counts[full]
    parts = -(-counts[full] // 255)
    of = np.cumsum(parts) - parts
    starts = np.repeat(begins - 255 * of, parts) + 255 * np.arange(parts.sum())
    sums = np.add.reduceat(SPREAD[hashes.view(np.uint8).reshape(-1, 8)], starts, axis=0).view(np.uint8).reshape(-1, 64)
    totals = np.add.reduceat(sums.astype(np.int64), of, axis=0)
    bits = (2 * totals > counts[full][:, None]).astype(np.uint8)
    result[full] = np.packbits(bits, axis=1, bitorder="little").view(np.uint64).ravel()
    return result


def _prints(words: int):
    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            hashes = [np.array(shingle_hashes(t, words), np.uint64) for t in batch.column("text").to_pylist()]
            found = majority_bits(np.concatenate([*hashes, np.zeros(0, np.uint64)]), np.array([len(h) for h in hashes], np.int64))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view(np.int64))], names=["doc_id", "fingerprint"])

    return prints


def fingerprints(docs: DataFrame, words: int = 3) -> DataFrame:
    """doc_id and the 64-bit SimHash of its word shingles; 0 for a text without words."""
    return own_columns(docs).mapInArrow(_prints(words), "doc_id bigint, fingerprint bigint")


def forest(prints: np.ndarray, distance: int) -> Iterator[tuple[int, np.ndarray]]:
    """Links that join all fingerprints which steps of up to ``distance`` bits connect."""
    table = np.bitwise_count(prints[:, None] ^ REFERENCES).astype(np.int8)
    while len(prints) > 1:
        queue, prints, table = [(prints[0], table[0])], prints[1:], table[1:]
        while queue and len(prints):
            own, row = queue.pop()
            near = np.flatnonzero(np.abs(table - row).max(axis=1) <= distance)
            near = near[np.bitwise_count(prints[near] ^ own) <= distance]
            if len(near):
                yield own, prints[near]
                queue += zip(prints[near], table[near], strict=True)
                left = np.ones(len(prints), bool)
                left[near] = False
                prints, table = prints[left], table[left]


def _links(distance: int):
    schema = pa.schema([("high", pa.int64()), ("low", pa.int64())])

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def joined(rows: np.ndarray) -> pa.RecordBatch:
            bounds = np.flatnonzero(np.concatenate([[True], (rows[1:, :2] != rows[:-1, :2]).any(axis=1), [True]]))
            found = [np.zeros((0, 2), np.int64)]
            for begin, end in zip(bounds[:-1], bounds[1:], strict=True):
                if end - begin > 1:
                    for own, near in forest(rows[begin:end, 2].view(np.uint64), distance):
                        pair = np.stack([np.full(len(near), own), near], axis=1).view(np.int64)
                        found.append(np.sort(pair, axis=1))
            found = np.concatenate(found)
            return pa.RecordBatch.from_arrays([pa.array(found[:, 1]), pa.array(found[:, 0])], schema=schema)

        for batch in batches:
            rows = np.stack([batch.column(k).to_numpy(zero_copy_only=False) for k in range(3)], axis=1)
            if not len(rows):
                continue
            # The last key of a batch may go on in the next one.
            begin = int(np.argmax((rows[:, :2] == rows[-1, :2]).all(axis=1)))
            if begin or (held and (held[-1][-1, :2] != rows[0, :2]).any()):
                yield joined(np.concatenate([*held, rows[:begin]]))
                held = []
            held.append(rows[begin:])
        if held:
            yield joined(np.concatenate(held))

    return links


def near_duplicates(docs: DataFrame, words: int = 3, distance: int = 3) -> DataFrame:
    """doc_id, fingerprint (BIGINT) and component_id, the smallest doc_id reached by links.

    ``distance``: bits in which linked fingerprints may differ, 0 to 3.  Texts
    without words have fingerprint 0 and are linked like all others.  Repeated
    rows return as often as they occur.  A null doc_id stays null and never
    names a component.
    """
    if not 0 <= distance <= 3:
        raise ValueError("distance must be 0 to 3: the keys find no more")
    prints = stored(fingerprints(docs, words), "fingerprints")
    blocks = [sum(1 << b for b in range(64) if b * 5 // 64 == k) for k in range(5)]
    masks = [a | b for a, b in combinations(blocks, 2)]
    keys = F.array(*[F.struct(F.lit(k).cast("bigint").alias("table"),
                              F.col("fingerprint").bitwiseAND(F.lit(m - (1 << 64) if m >> 63 else m)).alias("key"))
                     for k, m in enumerate(masks)])
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))
    keyed = distinct.select(F.explode(keys).alias("k"), "fingerprint").select("k.table", "k.key", "fingerprint")
    links = keyed.repartition("table", "key").sortWithinPartitions("table", "key").mapInArrow(_links(distance), "high bigint, low bigint")
    found = components(links).withColumnRenamed("node", "fingerprint")
    grouped = (distinct.join(found, "fingerprint", "left")
               .select("fingerprint", "doc_id", F.coalesce("component", "fingerprint").alias("component")))
    least = grouped.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = grouped.join(least, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
