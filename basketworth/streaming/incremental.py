"""Incremental maintenance of per-household summaries from arriving line batches.

A store folder holds:

* ``seen/line_month=<yyyy-MM>/batch=<tag>``: the new distinct valid lines of
  each batch, by the line's own month (the union over committed batches is
  every line ever counted);
* ``units/line_month=<yyyy-MM>/batch=<tag>``: the unit state (baskets, or
  household-days) of one month as rewritten by batch ``tag``;
* ``summary/n=<tag>``: the full household summary after the batch;
* ``_commits/<n>``: the commit marker, written last: attempt, label and the
  unit months the batch rewrote.

Merging a batch touches only what the batch can change:

1. its valid lines are de-duplicated and anti-joined against the seen lines
   of the same months only (a re-sent copy carries the original time);
2. the new lines are rolled up to unit deltas and merged with the current
   unit state of the months they fall in (plus the month before, for a
   basket spanning midnight at a month end); only those months get a new
   version, the others stay as they are;
3. the household summary is updated from the deltas alone -- counts and
   sums add, the latest time takes the maximum, the earliest takes the
   minimum -- except for a household whose earliest basket time moved later
   (a late line for that basket), which is recomputed from its units.

Only the commit marker makes a batch visible: a batch that failed half way
is redone under a new attempt id, nothing is double counted and nothing
committed is touched.  The summary is the one structure rewritten per batch;
it has one row per household, not per line.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketworth.functions.money import TOTAL_TYPE, exact, or_nothing, total
from basketworth.functions.timeparts import elapsed_days
from basketworth.session import _join
from basketworth.sources.lines import IDENTITY_COLUMNS, valid_lines

SUMMARY_COLUMNS = ["household_key", "time_days", "frequency", "total_sales", "avg_sales"]


def _month(col: Column) -> Column:
    return F.date_format(col, "yyyy-MM")


def _next_month(month: str) -> str:
    year, number = map(int, month.split("-"))
    return f"{year + number // 12:04d}-{number % 12 + 1:02d}"


def _previous_month(month: str) -> str:
    first = dt.date(int(month[:4]), int(month[5:7]), 1)
    return (first - dt.timedelta(days=1)).strftime("%Y-%m")


class HouseholdStore:
    """Stored per-household summary kept current by merging line batches.

    Subclasses define the unit state and the summary update:
    ``UNIT_KEYS``, ``UNIT_TIME`` (the unit column whose month partitions the
    units), ``SPANS_MONTHS`` (whether a unit can move into the next month),
    ``_unit_deltas``, ``_merge_units``, ``_summary_update``, ``_summarize``
    and ``_public``.
    """

    UNIT_KEYS: tuple[str, ...] = ()
    UNIT_TIME = ""
    SPANS_MONTHS = False

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    # -- commit log ---------------------------------------------------
    def _commit_dir(self):
        return self._Path(_join(self.root, "_commits"))

    def _read_lines(self, path) -> list[str]:
        stream = self._fs.open(path)
        try:
            reader = self._jvm.java.io.BufferedReader(self._jvm.java.io.InputStreamReader(stream))
            lines = []
            while True:
                line = reader.readLine()
                if line is None:
                    return lines
                lines.append(line)
        finally:
            stream.close()

    def commits(self) -> dict[int, tuple[str, str, list[str]]]:
        """Committed batch number -> (attempt, label, unit months rewritten)."""
        d = self._commit_dir()
        if not self._fs.exists(d):
            return {}
        out = {}
        for st in self._fs.listStatus(d):
            name = st.getPath().getName()
            if name.isdigit():
                attempt, label, months = (self._read_lines(st.getPath()) + ["", "", ""])[:3]
                out[int(name)] = (attempt, label, [m for m in months.split(",") if m])
        return out

    def _commit(self, n: int, attempt: str, label: str, months: list[str]) -> None:
        self._fs.mkdirs(self._commit_dir())
        out = self._fs.create(self._Path(self._commit_dir(), str(n)), False)
        try:
            out.write(bytearray(f"{attempt}\n{label}\n{','.join(sorted(months))}\n".encode()))
        finally:
            out.close()

    def labels(self) -> list[str]:
        """Labels (for example load dates) of the committed batches, in order."""
        c = self.commits()
        return [c[n][1] for n in sorted(c)]

    def last_batch(self) -> int | None:
        c = self.commits()
        return max(c) if c else None

    @staticmethod
    def _tag(n: int, attempt: str) -> str:
        return f"{n:09d}-{attempt}"

    def _exists(self, path: str) -> bool:
        return self._fs.exists(self._Path(path))

    # -- summary ------------------------------------------------------
    def _summary_path(self, tag: str) -> str:
        return _join(_join(self.root, "summary"), f"n={tag}")

    def summary_state(self) -> DataFrame | None:
        n = self.last_batch()
        if n is None:
            return None
        return self.spark.read.parquet(self._summary_path(self._tag(n, self.commits()[n][0])))

    def summary(self) -> DataFrame | None:
        state = self.summary_state()
        return None if state is None else self._public(state)

    # -- units --------------------------------------------------------
    def _units_root(self) -> str:
        return _join(self.root, "units")

    def _unit_paths(self, months: set[str] | None = None, pending: tuple[str, set[str]] | None = None) -> list[str]:
        current: dict[str, str] = {}
        c = self.commits()
        for n in sorted(c):
            for m in c[n][2]:
                current[m] = self._tag(n, c[n][0])
        if pending is not None:
            tag, pending_months = pending
            for m in pending_months:
                current[m] = tag
        paths = []
        for m, tag in sorted(current.items()):
            if months is not None and m not in months:
                continue
            path = _join(_join(self._units_root(), f"line_month={m}"), f"batch={tag}")
            if self._exists(path):
                paths.append(path)
        return paths

    def units(self, months: set[str] | None = None, pending=None) -> DataFrame | None:
        """Current unit state (of ``months`` only, when given)."""
        paths = self._unit_paths(months, pending)
        return self.spark.read.parquet(*paths) if paths else None

    # -- seen lines ---------------------------------------------------
    def _seen_root(self) -> str:
        return _join(self.root, "seen")

    def seen_lines(self, months: list | None = None) -> DataFrame | None:
        """Committed seen lines, optionally only those timed in ``months`` (yyyy-MM)."""
        batches = [self._tag(n, v[0]) for n, v in self.commits().items()]
        if not batches or not self._exists(self._seen_root()):
            return None
        folders = [self._seen_root()]
        if months is not None:
            folders = [f for f in (_join(self._seen_root(), f"line_month={m}") for m in months) if self._exists(f)]
            if not folders:
                return None
        seen = self.spark.read.option("basePath", self._seen_root()).parquet(*folders)
        return seen.where(F.col("batch").cast("string").isin(batches)).select(*IDENTITY_COLUMNS)

    # -- merge --------------------------------------------------------
    def merge(self, batch_lines: DataFrame, label: str = "", batch_number: int | None = None) -> int:
        """Merge one batch of raw line rows; returns the committed batch number.

        ``batch_number`` makes the call idempotent for a caller that numbers
        its batches (a stream's batch id): an already committed number is
        skipped.
        """
        committed = self.commits()
        n = (max(committed) + 1 if committed else 0) if batch_number is None else batch_number
        if n in committed:
            return n
        attempt = uuid.uuid4().hex[:8]
        tag = self._tag(n, attempt)

        fresh = valid_lines(batch_lines).select(*IDENTITY_COLUMNS)
        # distinct line months of the batch: bounded by the calendar, not by rows
        months = sorted(r[0] for r in fresh.select(_month(F.col("timestamp"))).distinct().collect())
        seen = self.seen_lines(months)
        if seen is not None:
            cond = [fresh[c].eqNullSafe(seen[c]) for c in IDENTITY_COLUMNS]
            fresh = fresh.join(seen, cond, "left_anti")
        if months:
            (fresh.withColumn("line_month", _month(F.col("timestamp"))).withColumn("batch", F.lit(tag))
             .write.mode("append").partitionBy("line_month", "batch").parquet(self._seen_root()))
        written = [_join(_join(self._seen_root(), f"line_month={m}"), f"batch={tag}") for m in months]
        written = [f for f in written if self._exists(f)]
        new_lines = self.spark.read.parquet(*written).select(*IDENTITY_COLUMNS) if written else fresh.limit(0)

        deltas = self._unit_deltas(new_lines)
        read_months = set(months)
        if self.SPANS_MONTHS:
            read_months |= {near for m in months for near in (_previous_month(m), _next_month(m))}
        merged = self._merge_units(self.units(read_months), deltas).cache()
        unit_cols = [c for c in merged.columns if not c.startswith("_")]
        if read_months:
            (merged.select(*unit_cols).withColumn("line_month", _month(F.col(self.UNIT_TIME)))
             .withColumn("batch", F.lit(tag))
             .write.mode("append").partitionBy("line_month", "batch").parquet(self._units_root()))

        old_summary = self.summary_state()
        touched_rows = merged.where(F.col("_touched"))
        updated = changed = self._summary_update(old_summary, touched_rows).cache()
        state_cols = [c for c in updated.columns if not c.startswith("_")]
        flagged = updated.where(F.col("_recompute")).select("household_key")
        if flagged.limit(1).count() > 0:
            units_now = self.units(pending=(tag, read_months))
            redo = self._summarize(units_now.join(flagged, "household_key", "left_semi"))
            updated = updated.where(~F.col("_recompute")).select(*state_cols).unionByName(redo.select(*state_cols))
        else:
            updated = updated.select(*state_cols)
        if old_summary is None:
            summary = updated
        else:
            touched = touched_rows.select("household_key").distinct()
            summary = old_summary.join(touched, "household_key", "left_anti").unionByName(updated)
        summary.write.parquet(self._summary_path(tag))
        self._commit(n, attempt, label, sorted(read_months))
        merged.unpersist()
        changed.unpersist()
        return n


class CustomerSummaryStore(HouseholdStore):
    """Customer summary (span, basket count, total and mean basket value) over basket units."""

    UNIT_KEYS = ("household_key", "basket_id")
    UNIT_TIME = "timestamp"
    SPANS_MONTHS = True

    def _unit_deltas(self, new_lines: DataFrame) -> DataFrame:
        return new_lines.groupBy(*self.UNIT_KEYS).agg(
            total(F.sum(exact("sales_value"))).alias("d_total"), F.max("timestamp").alias("d_ts"))

    def _merge_units(self, old: DataFrame | None, deltas: DataFrame) -> DataFrame:
        if old is None:
            return deltas.select(*self.UNIT_KEYS, F.col("d_total").alias("total_sales_basket"),
                                 F.col("d_ts").alias("timestamp"), F.lit(True).alias("_touched"),
                                 F.lit(True).alias("_new"), F.lit(None).cast("timestamp_ntz").alias("_old_ts"),
                                 F.col("d_total").alias("_delta"))
        o = old.select(*self.UNIT_KEYS, F.col("total_sales_basket").alias("o_total"),
                       F.col("timestamp").alias("o_ts"))
        m = o.join(deltas, list(self.UNIT_KEYS), "full")
        return m.select(
            *self.UNIT_KEYS,
            total(or_nothing("o_total") + or_nothing("d_total")).alias("total_sales_basket"),
            F.greatest("o_ts", "d_ts").alias("timestamp"),
            F.col("d_ts").isNotNull().alias("_touched"),
            F.col("o_ts").isNull().alias("_new"),
            F.col("o_ts").alias("_old_ts"),
            or_nothing("d_total").alias("_delta"))

    def _summary_update(self, old_summary: DataFrame | None, touched: DataFrame) -> DataFrame:
        moved = (~F.col("_new")) & (F.col("timestamp") > F.col("_old_ts"))
        per = touched.groupBy("household_key").agg(
            F.count(F.when(F.col("_new"), F.lit(1))).alias("d_freq"),
            total(F.sum("_delta")).alias("d_total"),
            F.min(F.when(F.col("_new"), F.col("timestamp"))).alias("new_min"),
            F.max("timestamp").alias("new_max"),
            F.min(F.when(moved, F.col("_old_ts"))).alias("moved_min"))
        if old_summary is None:
            old_summary = self.spark.createDataFrame(
                [], "household_key bigint, first_ts timestamp_ntz, last_ts timestamp_ntz, frequency bigint, "
                    f"total_sales {TOTAL_TYPE}")
        j = per.join(old_summary, "household_key", "left")
        return j.select(
            "household_key",
            F.least("first_ts", "new_min").alias("first_ts"),
            F.greatest("last_ts", "new_max").alias("last_ts"),
            (F.coalesce("frequency", F.lit(0)) + F.col("d_freq")).cast("bigint").alias("frequency"),
            total(or_nothing("total_sales") + F.col("d_total")).alias("total_sales"),
            (F.col("moved_min").isNotNull() & F.col("first_ts").isNotNull()
             & (F.col("moved_min") <= F.col("first_ts"))).alias("_recompute"))

    def _summarize(self, units: DataFrame) -> DataFrame:
        return units.groupBy("household_key").agg(
            F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"),
            F.count(F.lit(1)).alias("frequency"), total(F.sum("total_sales_basket")).alias("total_sales"))

    def _public(self, state: DataFrame) -> DataFrame:
        return state.select(
            "household_key", elapsed_days(F.col("first_ts"), F.col("last_ts")).alias("time_days"),
            "frequency", F.col("total_sales").cast("double").alias("total_sales"), (F.col("total_sales").cast("double") / F.col("frequency")).alias("avg_sales"))


class RfmStore(HouseholdStore):
    """RFM inputs over household-day units; T is derived at read time from the latest date."""

    UNIT_KEYS = ("household_key", "day")
    UNIT_TIME = "day"
    SPANS_MONTHS = False

    def _unit_deltas(self, new_lines: DataFrame) -> DataFrame:
        return new_lines.groupBy("household_key", F.to_date("timestamp").alias("day")).agg(
            total(F.sum(exact("sales_value"))).alias("d_total"))

    def _merge_units(self, old: DataFrame | None, deltas: DataFrame) -> DataFrame:
        if old is None:
            return deltas.select(*self.UNIT_KEYS, F.col("d_total").alias("day_total"),
                                 F.lit(True).alias("_touched"), F.lit(True).alias("_new"),
                                 F.col("d_total").alias("_delta"))
        o = old.select(*self.UNIT_KEYS, F.col("day_total").alias("o_total"))
        m = o.join(deltas, list(self.UNIT_KEYS), "full")
        return m.select(
            *self.UNIT_KEYS,
            total(or_nothing("o_total") + or_nothing("d_total")).alias("day_total"),
            F.col("d_total").isNotNull().alias("_touched"),
            F.col("o_total").isNull().alias("_new"),
            or_nothing("d_total").alias("_delta"))

    def _summary_update(self, old_summary: DataFrame | None, touched: DataFrame) -> DataFrame:
        if old_summary is None:
            old_summary = self.spark.createDataFrame(
                [], "household_key bigint, days bigint, first_day date, latest_day date, "
                    f"total {TOTAL_TYPE}, first_total {TOTAL_TYPE}")
        rows = touched.join(old_summary.select("household_key", F.col("first_day").alias("o_first")),
                            "household_key", "left")
        per = rows.groupBy("household_key").agg(
            F.count(F.when(F.col("_new"), F.lit(1))).alias("d_days"),
            total(F.sum("_delta")).alias("d_total"),
            F.min(F.when(F.col("_new"), F.col("day"))).alias("new_min_day"),
            F.min_by("day_total", F.when(F.col("_new"), F.col("day"))).alias("new_min_total"),
            F.max("day").alias("new_max_day"),
            total(F.sum(F.when(F.col("day") == F.col("o_first"), F.col("_delta")))).alias("d_first"))
        j = per.join(old_summary, "household_key", "left")
        earlier = F.col("first_day").isNull() | (F.col("new_min_day") < F.col("first_day"))
        return j.select(
            "household_key",
            (F.coalesce("days", F.lit(0)) + F.col("d_days")).cast("bigint").alias("days"),
            F.least("first_day", "new_min_day").alias("first_day"),
            F.greatest("latest_day", "new_max_day").alias("latest_day"),
            total(or_nothing("total") + F.col("d_total")).alias("total"),
            F.when(earlier, F.col("new_min_total"))
            .otherwise(total(F.col("first_total") + or_nothing("d_first"))).alias("first_total"),
            F.lit(False).alias("_recompute"))

    def _summarize(self, units: DataFrame) -> DataFrame:
        return units.groupBy("household_key").agg(
            F.count(F.lit(1)).alias("days"), F.min("day").alias("first_day"), F.max("day").alias("latest_day"),
            total(F.sum("day_total")).alias("total"), F.min_by("day_total", "day").alias("first_total"))

    def _public(self, state: DataFrame) -> DataFrame:
        x = F.col("days") - F.lit(1)
        return state.select(
            "household_key", x.cast("bigint").alias("frequency"),
            F.datediff("latest_day", "first_day").cast("bigint").alias("recency"),
            "first_day", "latest_day",
            F.when(x > 0, (F.col("total") - F.col("first_total")).cast("double") / x).otherwise(F.lit(0.0))
            .alias("monetary_value"))

    def rfm(self) -> DataFrame | None:
        """Current RFM table; T counts from each first date to the latest date seen."""
        base = self.summary()
        if base is None:
            return None
        last = base.agg(F.max("latest_day").alias("last_day"))
        return base.crossJoin(F.broadcast(last)).select(
            "household_key", "frequency", "recency",
            F.datediff("last_day", "first_day").cast("bigint").alias("T"), "monetary_value")


class PurchaseGapStore(HouseholdStore):
    """Last purchase date and longest gap between purchase dates of each household."""

    UNIT_KEYS = ("household_key", "day")
    UNIT_TIME = "day"

    def _unit_deltas(self, new_lines: DataFrame) -> DataFrame:
        return new_lines.select("household_key", F.to_date("timestamp").alias("day")).distinct()

    def _merge_units(self, old: DataFrame | None, deltas: DataFrame) -> DataFrame:
        if old is None:
            return deltas.withColumn("_touched", F.lit(True))
        known = old.select(*self.UNIT_KEYS, F.lit(True).alias("_known"))
        return known.join(deltas.withColumn("_seen", F.lit(True)), list(self.UNIT_KEYS), "full").select(
            *self.UNIT_KEYS, F.col("_known").isNull().alias("_touched"))

    @staticmethod
    def _gap(before: Column | None = None) -> Column:
        """Days since the household's purchase date before; a household has at most one row for each date."""
        earlier = F.lag("day").over(Window.partitionBy("household_key").orderBy("day"))
        return F.datediff("day", earlier if before is None else F.coalesce(earlier, before)).cast("bigint")

    def _summary_update(self, old_summary: DataFrame | None, touched: DataFrame) -> DataFrame:
        if old_summary is None:
            return self._summarize(touched).withColumn("_recompute", F.lit(False))
        known = old_summary.select("household_key", F.col("last_purchase_date").alias("o_last"), F.col("longest_gap").alias("o_gap"))
        return (touched.join(known, "household_key", "left").withColumn("gap", self._gap(F.col("o_last")))
                .groupBy("household_key").agg(
                    F.greatest(F.max("day"), F.max("o_last")).alias("last_purchase_date"),
                    F.greatest(F.max("gap"), F.max("o_gap")).alias("longest_gap"),
                    # A date that arrives late parts a gap, or adds one in front.
                    F.coalesce(F.min("day") < F.max("o_last"), F.lit(False)).alias("_recompute")))

    def _summarize(self, units: DataFrame) -> DataFrame:
        return units.withColumn("gap", self._gap()).groupBy("household_key").agg(
            F.max("day").alias("last_purchase_date"), F.max("gap").alias("longest_gap"))

    def _public(self, state: DataFrame) -> DataFrame:
        return state

    def alerts(self) -> DataFrame | None:
        """Households silent for longer than ever before, as of the latest purchase date of all.

        Time passes with every household's purchases, so an alert opens
        without a new line of its own household; one that buys again has none.
        """
        state = self.summary()
        if state is None:
            return None
        latest = state.agg(F.max("last_purchase_date").alias("today"))
        due = F.date_add("last_purchase_date", F.col("longest_gap").cast("int") + 1)
        return (state.withColumn("overdue_since", due).crossJoin(F.broadcast(latest))
                .where(F.col("overdue_since") <= F.col("today")).drop("today"))


def upsert_by_load_date(spark: SparkSession, lines: DataFrame, store_root: str) -> CustomerSummaryStore:
    """Merge ``lines`` into the store, one batch per calendar date of ``loaded_at``, in date order.

    A rerun continues after the newest committed date.  That date is merged
    once more, because rows may have arrived since; lines already seen do not
    count again.
    """
    store = CustomerSummaryStore(spark, store_root)
    newest = max((x for x in store.labels() if re.fullmatch(r"\d{4}-\d\d-\d\d", x)), default="")
    dates = [r["d"].isoformat() for r in lines.select(F.to_date("loaded_at").alias("d")).distinct()
             .orderBy("d").collect()]
    for day in dates:
        if day >= newest:
            store.merge(lines.where(F.to_date("loaded_at") == F.lit(day).cast("date")), label=day)
    return store
