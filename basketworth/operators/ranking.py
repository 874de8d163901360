"""Distributed global ranking.

A window ordered over a whole table (``row_number() OVER (ORDER BY ...)``)
moves every row into one task.  ``global_rank`` numbers rows 1..n in a total
order without that: the table is range-partitioned and sorted by the order
keys, Spark's row ids number the rows of each partition, and per-partition
offsets (one row per partition) turn local numbers into global ones.
``group_rank`` ranks within groups the same way, with offsets for each group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketworth.session import stored

_PART = "_rank_partition"
_LOCAL = "_rank_local"


def _order_columns(order: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def _placed(df: DataFrame, order: Sequence[Column | str], partitions: int | None) -> DataFrame:
    """The rows in range partitions of ``order``, each with its partition and its place."""
    cols = _order_columns(order)
    n_parts = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "8"))
    ranged = df.repartitionByRange(n_parts, *cols).sortWithinPartitions(*cols)
    # Spark's row ids hold the partition in the upper bits and the position within it below.
    return stored(ranged.withColumn(_LOCAL, F.monotonically_increasing_id()), "ranked").withColumn(_PART, F.shiftright(_LOCAL, 33))


def running_totals(df: DataFrame, order: Sequence[Column | str], values: dict[str, str],
                   partitions: int | None = None) -> DataFrame:
    """Append inclusive running sums of ``values`` ({output: input column}) in ``order``.

    ``order`` must be a total order.  Each range partition computes its local
    cumulative sums; a table with one row per partition supplies
    the totals of all earlier partitions.
    """
    placed = _placed(df, order, partitions)
    so_far = Window.partitionBy(_PART).orderBy(_LOCAL)
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)

    def nothing_added(sums: Column) -> Column:
        return F.coalesce(sums, F.lit(0))

    offsets = placed.groupBy(_PART).agg(*[F.sum(src).alias(f"_tot_{out}") for out, src in values.items()])
    offsets = offsets.select(_PART, *[nothing_added(F.sum(f"_tot_{out}").over(before)).alias(f"_off_{out}") for out in values])
    sums = {out: F.col(f"_off_{out}") + nothing_added(F.sum(src).over(so_far)) for out, src in values.items()}
    return placed.join(offsets, _PART).withColumns(sums).drop(_PART, _LOCAL, *[f"_off_{out}" for out in values])


def global_rank(df: DataFrame, order: Sequence[Column | str], name: str = "rank",
                partitions: int | None = None) -> DataFrame:
    """Append ``name``: the 1-based position of each row in ``order``.

    ``order`` must be a total order (end it with a unique key).
    """
    placed = _placed(df, order, partitions)
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy(_PART).count().select(_PART, F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    position = F.col(_LOCAL).bitwiseAND(F.lit((1 << 33) - 1))
    return (placed.join(offsets, _PART).withColumn(name, (F.col("_before") + position + 1).cast("bigint"))
            .drop(_PART, _LOCAL, "_before"))


def group_rank(df: DataFrame, group: str, order: Sequence[Column | str], name: str = "rank",
               size: str | None = None) -> DataFrame:
    """1-based position within each ``group`` value, ordered by ``order``; ``size`` names a column for the group's rows.

    A group may hold most of the table: its rows stay dealt over their range
    partitions, each of which learns how many rows of the group come before.
    """
    placed = _placed(df, [F.col(group), *_order_columns(order)], None)
    whole = Window.partitionBy(group)
    before = whole.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    # One row for each group in each partition, where the group's rows lie side by side.
    runs = placed.groupBy(_PART, group).agg(F.count(F.lit(1)).alias("_n"), F.min(_LOCAL).alias("_first")).select(
        _PART, group, "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"), F.sum("_n").over(whole).alias("_all"))
    ranked = placed.join(runs, [_PART, group]).withColumn(name, (F.col("_before") + F.col(_LOCAL) - F.col("_first") + 1).cast("bigint"))
    if size:
        ranked = ranked.withColumn(size, F.col("_all"))
    return ranked.drop(_PART, _LOCAL, "_first", "_before", "_all")
