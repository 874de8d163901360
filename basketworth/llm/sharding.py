"""Contiguous shards whose largest one is as small as possible.

Rows are ordered by a 64-bit key, and rows with the same key form a group
that no cut may divide.  The smallest capacity that ``shards`` contiguous
runs of groups can keep to is found by binary search; a capacity is checked
by filling one shard after the other as far as it allows.

The check needs prefix sums over all groups, which may be billions.  So the
search starts on coarse blocks of the key range (their sizes come from one
aggregate) and narrows the capacity from both sides: a cut inside a block
lies somewhere between the block's ends.  Only blocks that may hold a cut are
split further, until the two bounds meet.  The driver never holds more than
``MAX_BLOCKS`` blocks.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FIRST_BITS = 12
MAX_BLOCKS = 1 << 16
ROWS_PER_CELL = 20_000


class Blocks:
    """Ordered blocks of the key range with their sizes; ``whole`` blocks cannot be cut."""

    def __init__(self, low: np.ndarray, size: np.ndarray, whole: np.ndarray, bits: np.ndarray):
        order = np.argsort(low, kind="stable")
        self.low, self.size, self.whole, self.bits = low[order], size[order], whole[order], bits[order]
        self.end = np.cumsum(self.size)
        self.start = self.end - self.size
        self.total = int(self.end[-1]) if len(self.end) else 0

    def cut(self, begin: int, capacity: int, inside: bool) -> int:
        """How far a shard that begins at size ``begin`` reaches; ``inside`` lets it end within a block."""
        target = begin + capacity
        if target >= self.total:
            return self.total
        i = int(np.searchsorted(self.end, target, side="right"))
        return target if inside and not self.whole[i] else int(self.start[i])

    def fits(self, capacity: int, shards: int, inside: bool, begin: int = 0) -> bool:
        for _ in range(shards):
            end = self.cut(begin, capacity, inside)
            if end >= self.total:
                return True
            if end <= begin:
                return False
            begin = end
        return False

    def least(self, shards: int, inside: bool) -> int:
        """The smallest capacity that fits, by binary search."""
        low, high = -(-self.total // shards), self.total
        while low < high:
            middle = (low + high) // 2
            if self.fits(middle, shards, inside):
                high = middle
            else:
                low = middle + 1
        return low

    def undecided(self, shards: int, low: int, high: int) -> np.ndarray:
        """Blocks that may hold a cut for some capacity from ``low`` to ``high``."""
        found = np.zeros(len(self.low), bool)
        first = last = 0
        for _ in range(shards - 1):
            first, last = self.cut(first, low, False), min(last + high, self.total)
            found |= (self.end > first) & (self.start <= last)
        return found & ~self.whole


def _level(rows: DataFrame, bits: int) -> tuple[np.ndarray, ...]:
    block = F.shiftright("key", 64 - bits) if bits < 64 else F.col("key")
    got = (rows.groupBy(block.alias("block"))
           .agg(F.min("key").alias("low"), F.max("key").alias("high"), F.sum("size").alias("size"))
           .select("low", "high", "size").toPandas())
    low, high = got["low"].to_numpy(np.int64), got["high"].to_numpy(np.int64)
    return low, got["size"].to_numpy(np.int64), low == high, np.full(len(got), bits)


def minimax_cuts(rows: DataFrame, shards: int) -> tuple[list[int], int]:
    """Keys at which the second and later shards begin, and the capacity found.

    ``rows`` has ``key`` (BIGINT, never null) and ``size`` (BIGINT, 0 or more).
    Below the capacity, shards are kept near an equal share where the groups
    allow it.  With fewer groups than shards, or an empty table, there are
    fewer cuts and the last shards stay empty.
    """
    if shards < 1:
        raise ValueError("shards must be 1 or more")
    blocks = Blocks(*_level(rows, FIRST_BITS))
    if not blocks.total:
        return [], 0
    while True:
        low, high = blocks.least(shards, True), blocks.least(shards, False)
        split = blocks.undecided(shards, low, high)
        if low == high or not split.any():
            break
        bits = int(blocks.bits[split].min())
        split &= blocks.bits == bits
        finer = min(64, bits + max(1, int(np.log2(max(2, MAX_BLOCKS // int(split.sum()))))))
        within = F.shiftright("key", 64 - bits).isin([int(k) >> (64 - bits) for k in blocks.low[split]])
        new = _level(rows.filter(within), finer)
        old = (blocks.low, blocks.size, blocks.whole, blocks.bits)
        blocks = Blocks(*(np.concatenate([a[~split], b]) for a, b in zip(old, new, strict=True)))
    return _place(blocks, shards, high), high


def _place(blocks: Blocks, shards: int, capacity: int) -> list[int]:
    """Cut near equal shares of what is left, as long as the rest still keeps to the capacity."""
    cuts, begin = [], 0
    for left in range(shards - 1, 0, -1):
        share = begin + (blocks.total - begin) / (left + 1)
        i = int(np.searchsorted(blocks.end, share))
        near = sorted({int(blocks.start[i]), int(blocks.end[i])}, key=lambda at: abs(at - share))
        good = (at for at in near if begin < at <= begin + capacity and blocks.fits(capacity, left, False, at))
        begin = next(good, blocks.cut(begin, capacity, False))
        if begin >= blocks.total:
            break
        cuts.append(int(blocks.low[np.searchsorted(blocks.start, begin, side="right") - 1]))
    return cuts


def shard_of(key: Column, cuts: list[int]) -> Column:
    """The shard of a key: how many cuts lie at or below it."""
    starts = F.array(*[F.lit(c).cast("bigint") for c in cuts]) if cuts else F.array().cast("array<bigint>")
    return F.size(F.filter(starts, lambda start: start <= key)).cast("int")


def numbered(rows: DataFrame, order: str) -> DataFrame:
    """Append ``slot``: a gapless number from 0 within each ``shard``.

    Rows are numbered within small cells that a hash of ``order`` spreads
    evenly, and each cell starts where the cells before it end.  So a shard of
    any size is numbered by many tasks.
    """
    cells = max(1, -(-rows.count() // ROWS_PER_CELL))
    rows = rows.withColumn("cell", F.pmod(F.xxhash64(order), F.lit(cells)))
    earlier = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy("shard", "cell").count()
              .select("shard", "cell", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before")))
    place = F.row_number().over(Window.partitionBy("shard", "cell").orderBy(order)) - 1
    return (rows.withColumn("place", place).join(starts, ["shard", "cell"])
            .withColumn("slot", (F.col("before") + F.col("place")).cast("bigint")).drop("cell", "place", "before"))


def minimax_shards(rows: DataFrame, shards: int, order: str) -> DataFrame:
    """Append ``shard`` (from 0) and ``slot`` to rows with ``key`` and ``size``.

    Read ``rows`` from a stored table: the search reads its two columns a few
    times.  Rows with equal keys share a shard; repeated rows get a slot each.
    A null key or size raises no error: null keys count as the smallest key, null sizes as 0.
    """
    rows = rows.withColumns({"key": F.coalesce("key", F.lit(-(1 << 63))), "size": F.coalesce("size", F.lit(0))})
    cuts, _ = minimax_cuts(rows, shards)
    return numbered(rows.withColumn("shard", shard_of(F.col("key"), cuts)), order)
