"""Removal of long passages that occur earlier in the corpus, to the byte.

Every window of ``width`` bytes has an anchor: the 16 bytes within it whose
hash is smallest.  Equal windows have equal anchors, so text is compared only
where an anchor recurs, and each anchor can be handled by another task:

1. Neighbouring windows with the same anchor form a stretch of text.  Equal
   stretches are counted together, at first within a slice of documents, so a
   passage that a third of all documents share costs a row for each slice.
   Of equal stretches only the earliest can hold anything new.
2. Where different stretches share an anchor, their bytes are fetched and a
   run-length compressed Burrows-Wheeler index tells which of their windows
   occur earlier.  An anchor with too many stretches for one index (a
   short common line in ever new surroundings) has its windows compared one
   by one in a grouped aggregate instead.
3. The repeated windows go back to their documents, which lose those bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketworth.llm.batches import own_columns, slices, text_bytes, with_rest
from basketworth.llm.run_length_index import repeated_windows
from basketworth.session import stored

ANCHOR = 16
#: Stretches of one anchor that a single index may hold, and the bytes after which an index is closed.
INDEX_STRETCHES = 20_000
INDEX_BYTES = 2_000_000
#: Factors of the hashes: odd 64-bit numbers with well mixed bits.
MIX = tuple(np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9))
PLACE_BITS = np.uint64(24)
NO_ID = -(1 << 63)

STRETCHES = pa.schema([("anchor", pa.int64()), ("content", pa.int64()), ("doc", pa.int64()), ("start", pa.int64()),
                       ("windows", pa.int32()), ("copy", pa.bool_())])


def byte_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the 16 bytes from each position on (zeros follow the end)."""
    n = len(data)
    padded = np.zeros(n + ANCHOR + 8, np.uint8)
    padded[:n] = data
    words = np.empty(n + 8, np.uint64)
    for k in range(8):
        part = padded[k:k + (n + 15 - k) // 8 * 8].view(np.uint64)
        words[k::8] = part[:len(words[k::8])]
    hashes = words[:n] * MIX[0]
    hashes ^= hashes >> np.uint64(32)
    hashes += words[8:n + 8] * MIX[1]
    hashes ^= hashes >> np.uint64(29)
    hashes *= MIX[2]
    hashes ^= hashes >> np.uint64(32)
    return hashes


def sliding_minimum(values: np.ndarray, span: int) -> np.ndarray:
    """The smallest of each ``span`` neighbouring values."""
    width = 1
    while 2 * width <= span:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    return np.minimum(values[:len(values) - (span - width)], values[span - width:]) if span > width else values


def stretches(data: np.ndarray, offsets: np.ndarray, width: int) -> dict[str, np.ndarray]:
    """The runs of windows with a common anchor: text number, start, count, anchor and content hashes."""
    n = len(data) - width + 1
    empty = np.zeros(0, np.int64)
    if n <= 0:
        return {"text": empty, "start": empty, "windows": empty, "anchor": empty, "content": empty}
    hashes = byte_hashes(data)
    # The place in the low bits settles ties for the leftmost and tells where the anchor is.
    low = (np.uint64(1) << PLACE_BITS) - np.uint64(1)
    keys = (hashes & ~low) | (np.arange(len(data), dtype=np.uint64) & low)
    place = (sliding_minimum(keys[:len(data) - ANCHOR + 1], width - ANCHOR + 1) & low).astype(np.int64)
    valid = np.zeros(n + 1, np.int8)
    sizes = np.diff(offsets)
    long = sizes >= width
    np.add.at(valid, offsets[:-1][long], 1)
    np.add.at(valid, np.minimum(offsets[1:][long] - width + 1, n), -1)
    valid = np.cumsum(valid[:n]) > 0
    new = valid.copy()
    new[1:] &= (place[1:] != place[:-1]) | ~valid[:-1]
    new[offsets[:-1][long]] = True
    stop = np.zeros(n, bool)
    stop[:-1] = valid[:-1] & (new[1:] | ~valid[1:])
    stop[-1] = valid[-1]
    first, last = np.flatnonzero(new), np.flatnonzero(stop)
    begin = first & ~int(low)
    anchor = begin + place[first]
    anchor += np.where(anchor < first, int(low) + 1, 0)
    # Content: the hashes from the first to the last byte, each times a power that counts from the first.
    factor = MIX[0]
    powers = np.cumprod(np.full(len(data) + 1, factor, np.uint64))
    inverse = np.cumprod(np.full(len(data) + 1, np.uint64(pow(int(factor), -1, 1 << 64)), np.uint64))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(hashes * powers[:-1], out=sums[1:])
    content = (sums[last + width - ANCHOR + 1] - sums[first]) * inverse[first]
    content ^= content >> np.uint64(31)
    text = np.searchsorted(offsets, first, side="right") - 1
    return {"text": text, "start": first - offsets[text], "windows": last - first + 1,
            "anchor": hashes[anchor].view(np.int64), "content": (content + (last - first).astype(np.uint64)).view(np.int64)}


def _scan(width: int):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = stretches(*text_bytes(batch.column("text")), width)
            doc = batch.column("doc").to_numpy(zero_copy_only=False)[found["text"]]
            order = np.lexsort((found["start"], doc, found["content"], found["anchor"]))
            anchor, content, start, doc = (x[order] for x in (found["anchor"], found["content"], found["start"], doc))
            copy = np.zeros(len(order), bool)
            copy[1:] = (anchor[1:] == anchor[:-1]) & (content[1:] == content[:-1])
            again = copy.copy()  # the same place once more, from a repeated row
            again[1:] &= (doc[1:] == doc[:-1]) & (start[1:] == start[:-1])
            # Copies need no comparison any more, so they are dealt out by their own place.
            anchor = np.where(copy, doc * 1_000_003 + start, anchor)
            columns = (anchor, content, doc, start, found["windows"][order].astype(np.int32), copy)
            yield pa.RecordBatch.from_arrays([pa.array(x[~again]) for x in columns], schema=STRETCHES)

    return scan


def _fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the stretches listed with each text."""
    for batch in slices(batches, "text"):
        data, offsets = text_bytes(batch.column("text"))
        rows = batch.column("stretches")
        of = np.repeat(offsets[:-1], np.diff(rows.offsets.to_numpy()))
        flat = rows.flatten()
        anchor, start, length = (flat.field(k) for k in range(3))
        begin = of + start.to_numpy(zero_copy_only=False)
        size = length.to_numpy(zero_copy_only=False)
        ends = np.concatenate([[0], np.cumsum(size)])
        take = np.repeat(begin - ends[:-1], size) + np.arange(ends[-1])
        content = pa.Array.from_buffers(pa.binary(), len(size), [None, pa.py_buffer(ends.astype(np.int32)),
                                                                pa.py_buffer(np.ascontiguousarray(data[take]))])
        doc = np.repeat(batch.column("doc").to_numpy(zero_copy_only=False), np.diff(rows.offsets.to_numpy()))
        yield pa.RecordBatch.from_arrays([anchor, pa.array(doc), start, content], names=["anchor", "doc", "start", "content"])


SPANS = pa.schema([("doc", pa.int64()), ("first", pa.int64()), ("last", pa.int64())])


def _runs(starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last of each run of consecutive numbers."""
    breaks = np.flatnonzero(np.diff(starts) != 1)
    return starts[np.concatenate([[0], breaks + 1])], starts[np.concatenate([breaks, [len(starts) - 1]])]


def _index(width: int):
    def compare(rows: list[tuple]) -> pa.RecordBatch:
        rows = sorted(set(rows))  # earlier text first; repeated rows count once
        found = repeated_windows([np.frombuffer(r[2], np.uint8) for r in rows], width)
        docs, firsts, lasts = [], [], []
        for (doc, start, _), at in zip(rows, found, strict=True):
            if len(at):
                first, last = _runs(at)
                docs += [doc] * len(first)
                firsts += (first + start).tolist()
                lasts += (last + start).tolist()
        return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (docs, firsts, lasts)], schema=SPANS)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size, last = [], 0, None
        for batch in batches:
            columns = (batch.column(k).to_pylist() for k in range(4))
            for anchor, doc, start, content in zip(*columns, strict=True):
                if size >= INDEX_BYTES and anchor != last:
                    yield compare(rows)
                    rows, size = [], 0
                rows.append((doc, start, content))
                size, last = size + len(content), anchor
        if rows:
            yield compare(rows)

    return index


def _each_window(width: int):
    """Two hashes and the place of every window of the given stretches."""
    schema = pa.schema([("one", pa.int64()), ("two", pa.int64()), ("doc", pa.int64()), ("first", pa.int64())])

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "content", 200_000):
            data, offsets = text_bytes(batch.column("content"))
            count = np.maximum(np.diff(offsets) - width + 1, 0)
            of = np.repeat(np.arange(len(count)), count)
            at = np.arange(len(of)) - np.repeat(np.cumsum(count) - count, count)
            hashes = byte_hashes(data)
            views = np.lib.stride_tricks.sliding_window_view(hashes, width - ANCHOR + 1)[offsets[of] + at]
            powers = np.cumprod(np.full((2, views.shape[1]), np.array(MIX[:2])[:, None], np.uint64), axis=1)
            one, two = ((views * p).sum(axis=1, dtype=np.uint64).view(np.int64) for p in powers)
            doc, start = (batch.column(c).to_numpy(zero_copy_only=False)[of] for c in ("doc", "start"))
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (one, two, doc, start + at)], schema=schema)

    return windows, "one bigint, two bigint, doc bigint, first bigint"


def repeated_spans(docs: DataFrame, width: int = 100, index_stretches: int = INDEX_STRETCHES) -> DataFrame:
    """Runs of windows that occur earlier: doc, first and last start (both included).

    ``docs`` has ``doc`` (BIGINT, unique) and ``text``; its order is the order of the corpus.
    """
    found = docs.mapInArrow(_scan(width), "anchor bigint, content bigint, doc bigint, start bigint, windows int, copy boolean")
    by_text = Window.partitionBy("anchor").orderBy("content", "doc", "start")
    place = F.struct("content", "doc", "start")
    found = (found.withColumn("again", F.coalesce(F.lag(place).over(by_text) == place, F.lit(False)))
             .withColumn("new", ~F.col("copy") & F.coalesce(F.lag("content").over(by_text) != F.col("content"), F.lit(True)))
             .withColumn("stretches", F.sum(F.col("new").cast("int")).over(Window.partitionBy("anchor")))
             .filter("not again and (not new or stretches > 1)"))
    found = stored(found.select("anchor", "doc", "start", "windows", "new", "stretches"), "stretches")
    copies = found.filter("not new").select("doc", F.col("start").alias("first"), (F.col("start") + F.col("windows") - 1).alias("last"))
    wanted = (found.filter("new").groupBy("doc")
              .agg(F.collect_list(F.struct("anchor", "start", (F.col("windows") + width - 1).alias("size"),
                                           (F.col("stretches") > index_stretches).alias("crowded"))).alias("stretches")))

    def fetched(crowded: bool) -> DataFrame:
        own = wanted.withColumn("stretches", F.filter("stretches", lambda s: s["crowded"] == crowded)).filter("size(stretches) > 0")
        return docs.join(own, "doc").mapInArrow(_fetch, "anchor bigint, doc bigint, start bigint, content binary")

    spans = "doc bigint, first bigint, last bigint"
    indexed = fetched(False).repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_index(width), spans)
    if found.filter(F.col("new") & (F.col("stretches") > index_stretches)).isEmpty():
        return copies.unionByName(indexed)
    windows = fetched(True).mapInArrow(*_each_window(width))
    earliest = windows.groupBy("one", "two").agg(F.min(F.struct("doc", "first")).alias("earliest"), F.count("*").alias("n")).filter("n > 1")
    late = (windows.join(earliest, ["one", "two"]).filter(F.struct("doc", "first") > F.col("earliest"))
            .select("doc", "first", F.col("first").alias("last")))
    return copies.unionByName(indexed).unionByName(late)


REMOVED = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))


def _cut(width: int, whole_characters: bool):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            data, offsets = text_bytes(batch.column("text"))
            removed, kept = [], []
            for k, spans in enumerate(batch.column("spans").to_pylist()):
                text = data[offsets[k]:offsets[k + 1]]
                if not spans:
                    removed.append([])
                    kept.append(text.tobytes())
                    continue
                change = np.zeros(len(text) + 1, np.int32)
                ends = np.minimum([(s["first"], s["last"] + width) for s in spans], len(text))
                np.add.at(change, ends[:, 0], 1)
                np.add.at(change, ends[:, 1], -1)
                gone = np.cumsum(change[:-1]) > 0
                if whole_characters:
                    begins = np.flatnonzero((text & 0xC0) != 0x80)
                    gone = np.repeat(np.logical_or.reduceat(gone, begins), np.diff(np.append(begins, len(text))))
                kept.append(text[~gone].tobytes())
                first, last = _runs(np.flatnonzero(gone))
                removed.append([{"start": int(a), "length": int(b - a + 1)} for a, b in zip(first, last, strict=True)])
            rest = [c for c in batch.schema.names if c == "rest"]
            yield pa.RecordBatch.from_arrays([batch.column("doc"), batch.column("text"), pa.array(removed, REMOVED), pa.array(kept, pa.binary()),
                                              *map(batch.column, rest)], names=["doc", "text", "removed", "kept", *rest])

    return cut


def remove_repeats(docs: DataFrame, width: int = 100, index_stretches: int = INDEX_STRETCHES,
                   whole_characters: bool = False, rest: bool = False) -> DataFrame:
    """Remove each byte that a string of ``width`` bytes covers which also starts earlier.

    Earlier means in a document with a smaller doc_id, or further to the front
    of the same one; strings are judged on the whole input and may overlap.

    Returns doc_id, text, removed (runs of removed bytes: start, length) and
    kept (the remaining bytes).  A cut may divide a character; with
    ``whole_characters`` such characters go altogether.  With ``rest``, all
    other columns follow as one struct.

    Rows that repeat a doc_id with the same text are one document; texts that
    differ under one doc_id lose what either of them loses.  A null doc_id
    comes first in the order.  Null and empty texts have nothing to remove and
    keep no bytes.  An empty table gives no rows.
    """
    docs = own_columns(docs, rest).withColumn("doc_id", F.coalesce("doc_id", F.lit(NO_ID))).withColumnRenamed("doc_id", "doc")
    spans = repeated_spans(docs.select("doc", "text"), width, index_stretches)
    spans = spans.groupBy("doc").agg(F.collect_list(F.struct("first", "last")).alias("spans"))
    schema = with_rest("doc bigint, text string, removed array<struct<start: bigint, length: bigint>>, kept binary", docs)
    cut = docs.join(spans, "doc", "left").mapInArrow(_cut(width, whole_characters), schema)
    return cut.select(F.nullif("doc", F.lit(NO_ID)).alias("doc_id"), *cut.columns[1:])
