"""What households buy together, after one another, and could be offered next, by catalog category.

All three start from the categories that the catalog gives the products of a
line, so the spelling at the till does not matter, and duplicate lines change
nothing.  The line table is shuffled once, to baskets or to households.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketworth.session import stored
from basketworth.sources.lines import valid_rows

BASKET = ["household_key", "basket_id"]
HOUSEHOLDS_AT_ONCE = 2_000


def categorised(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Valid lines whose product is in the catalog: household_key, basket_id, timestamp, category."""
    catalog = products.select("product_id", F.col("commodity_desc").alias("category")).where(F.col("category").isNotNull()).distinct()
    return valid_rows(lines).select(*BASKET, "timestamp", "product_id").join(catalog, "product_id").drop("product_id")


def category_bundles(lines: DataFrame, products: DataFrame, least_size: int = 3, one_in: int = 200) -> DataFrame:
    """Sets of ``least_size`` and more categories that at least one in ``one_in`` baskets holds.

    The baskets go into frequent-pattern trees, one for each share of the
    categories, so no task sees all combinations.  ``lift`` compares with how
    often the set would meet if categories were bought independently.
    """
    held = stored(categorised(lines, products).groupBy(*BASKET).agg(F.collect_set("category").alias("items")).select("items"), "basket-categories")
    total = held.count()
    if not total:
        return held.sparkSession.createDataFrame([], "categories array<string>, baskets bigint, lift double")
    # A little below the limit, since the share is rounded; the exact limit follows.
    found = stored(FPGrowth(itemsCol="items", minSupport=(1 - 1e-9) / one_in).fit(held).freqItemsets.where(F.col("freq") * one_in >= total), "frequent-sets")
    single = found.where(F.size("items") == 1).select(F.col("items")[0].alias("category"), (F.col("freq") / total).alias("share"))
    sets = found.where(F.size("items") >= least_size).select(F.array_sort("items").alias("categories"), F.col("freq").alias("baskets"))
    chance = (sets.select("categories", F.explode("categories").alias("category")).join(single, "category")
              .groupBy("categories").agg(F.product("share").alias("chance")))
    return sets.join(chance, "categories").select("categories", "baskets", (F.col("baskets") / total / F.col("chance")).alias("lift"))


def purchase_sequences(lines: DataFrame, products: DataFrame, least_share: tuple[int, int] = (1, 10)) -> DataFrame:
    """Categories that many households buy one after the other, each in a later basket than the one before.

    Sequences grow by one category at a time, and only from those that enough
    households show.  The purchases are stored once, one row for each household;
    each level passes over them and shuffles nothing but counts.
    """
    share, of = least_share
    baskets = categorised(lines, products).groupBy(*BASKET).agg(F.collect_set("category").alias("held"))
    # Timed by the latest valid line, in the catalog or not.
    timed = valid_rows(lines).groupBy(*BASKET).agg(F.max("timestamp").alias("time"))
    bought = stored(baskets.join(timed, BASKET).select("household_key", "time", F.explode("held").alias("category"))
                    .groupBy("household_key").agg(F.collect_set(F.struct("time", "category")).alias("bought")), "household-purchases")
    households = bought.count()
    single = bought.select(F.explode(F.array_distinct("bought.category")).alias("category")).groupBy("category").count()
    counts = {(r["category"],): r["count"] for r in single.where(F.col("count") * of >= households * share).collect()}
    names = sorted(c for c, in counts)
    level = [*counts]
    while level:
        # What is left after dropping the first or the last category must be frequent as well.
        follow = defaultdict(list)
        for sequence in level:
            follow[sequence[:-1]].append(sequence[-1])
        longer = [(*sequence, c) for sequence in level for c in follow[sequence[1:]]]
        shown = bought.mapInArrow(_count_shown(names, longer), "place bigint, households bigint").groupBy("place").agg(F.sum("households").alias("households"))
        found = {longer[r.place]: r.households for r in shown.where(F.col("households") * of >= households * share).collect()}
        counts |= found
        level = [*found]
    rows = [([*s], n, n / counts[s[:-1]]) for s, n in counts.items() if len(s) > 1]
    return lines.sparkSession.createDataFrame(rows, "sequence array<string>, households bigint, follow_rate double")


def _count_shown(names: list[str], sequences: list[tuple[str, ...]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """How many households of a task show each sequence, by its place in the list.

    For each household and sequence it is enough to know the earliest purchase
    time at which it can end: whatever follows must be later.
    """
    place = {name: k for k, name in enumerate(names)}
    order = sorted(range(len(sequences)), key=sequences.__getitem__)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(sequences), dtype=np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, HOUSEHOLDS_AT_ONCE):
                held = batch.column("bought").slice(start, HOUSEHOLDS_AT_ONCE)
                pairs, owner = held.flatten(), np.repeat(np.arange(len(held)), held.value_lengths().to_numpy())
                category = pc.fill_null(pc.index_in(pairs.field("category"), pa.array(names, pa.string())), -1).to_numpy(zero_copy_only=False)
                time = pairs.field("time").to_numpy(zero_copy_only=False)
                by_time = np.lexsort((time, owner))
                owner, time, category = owner[by_time], time[by_time], category[by_time]
                # Purchase times of all households in one row of numbers, from 0.
                new = np.r_[True, (owner[1:] != owner[:-1]) | (time[1:] != time[:-1])]
                point, times = np.cumsum(new) - 1, int(new.sum())
                ends = np.cumsum(np.bincount(owner[new], minlength=len(held)))
                # The first purchase of each category at a time or later, by whomever; ``times`` if there is none.
                first = np.full((len(names), times + 2), times, dtype=np.int64)
                first[category[category >= 0], point[category >= 0]] = point[category >= 0]
                first = np.minimum.accumulate(first[:, ::-1], axis=1)[:, ::-1]
                path, ended = (), [np.r_[0, ends[:-1]] - 1]
                for k in order:
                    sequence = sequences[k]
                    # Sorted sequences share the beginning with the one before.
                    same = next((i for i, (x, y) in enumerate(zip(path, sequence, strict=False)) if x != y), min(len(path), len(sequence)))
                    del ended[same + 1:]
                    for c in sequence[same:]:
                        then = first[place[c], ended[-1] + 1]
                        ended.append(np.where(then < ends, then, times))
                    path = sequence
                    total[k] += np.count_nonzero(ended[-1] < times)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], names=["place", "households"])

    return count


def household_categories(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Which categories each household has bought: household_key, category."""
    return categorised(lines, products).select("household_key", "category").distinct()


def fit_companions(owned: DataFrame) -> DataFrame:
    """For each two categories the share of buyers of the first who also buy the second.

    Households with the same categories are counted together first, so pairs
    are formed once for each different set.
    """
    sets = owned.groupBy("household_key").agg(F.array_sort(F.collect_set("category")).alias("held")).groupBy("held").agg(F.count("*").alias("n"))
    one = sets.select("n", "held", F.explode("held").alias("owned"))
    buyers = one.groupBy("owned").agg(F.sum("n").alias("buyers"))
    both = one.select("n", "owned", F.explode("held").alias("category")).where("owned <> category").groupBy("owned", "category").agg(F.sum("n").alias("both"))
    return both.join(buyers, "owned").select("owned", "category", (F.col("both") / F.col("buyers")).alias("share"))


def recommend(owned: DataFrame, companions: DataFrame, offers: int = 5) -> DataFrame:
    """The ``offers`` categories that each household is likeliest to take up, among those it never bought.

    The score is the mean share of buyers of its own categories who also buy
    the offered one; 0 if nobody combines them.  Only the categories that a
    household bought are shuffled: the shares, at most one for each two
    categories of the catalog, go to every task, which scores its households there.
    """
    names = np.array(sorted(r[0] for r in owned.select("category").distinct().collect()), dtype=object)
    place = {name: k for k, name in enumerate(names)}
    # Whole multiples of 10^-12, so that sums are exact in any order.
    shares = np.zeros((len(names), len(names)))
    for own, category, share in companions.select("owned", "category", F.expr("bigint(cast(share AS decimal(20, 12)) * 1000000000000)")).collect():
        if own in place and category in place:
            shares[place[own], place[category]] = share
    step = max(1, 2_000_000 // max(1, len(names)))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), step):
                rows = batch.iloc[start:start + step]
                sizes = rows["held"].map(len).to_numpy()
                has = np.zeros((len(rows), len(names)))
                has[np.repeat(np.arange(len(rows)), sizes), [place[c] for held in rows["held"] for c in held]] = 1
                scores = np.where(has > 0, -1.0, has @ shares)
                # Names are sorted, and a stable order keeps them so among equal scores.
                best = np.argsort(-scores, axis=1, kind="stable")[:, :offers]
                top = np.take_along_axis(scores, best, axis=1)
                row, rank = np.nonzero(top >= 0)
                yield pd.DataFrame({"household_key": rows["household_key"].to_numpy()[row], "category": names[best[row, rank]],
                                    "score": top[row, rank] / 1e12 / sizes[row], "rank": (rank + 1).astype("int32")})

    held = owned.groupBy("household_key").agg(F.collect_set("category").alias("held"))
    return held.mapInPandas(score, "household_key bigint, category string, score double, rank int")
