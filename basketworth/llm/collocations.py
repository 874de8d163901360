"""Phrases whose words belong together, from sorted streams of phrase counts.

Every word begins one window: itself and up to three words that follow it in
the same piece of text.  In the order of their words, windows that begin alike
stand together, so that order is cut into ranges, and each range counts all its
phrases of one to four words by itself.

Phrases that occur often enough are kept in two orders.  In prefix order
(sorted from the first word on) a phrase meets its left parts, and what extends
it to the right; in suffix order its right parts, and what extends it to the
left.  Both are sort-merge joins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketworth.llm.batches import slices, text_bytes
from basketworth.session import stored

WORDS = 4
#: 0 for bytes of words, 1 for gaps between words, 2 for ends of pieces.
KIND = np.array([2 if chr(c) in ".,;:!?\n\x0b\x0c\r" else 1 if chr(c) in " \t" else 0 for c in range(256)], np.uint8)
#: Lower case, and room for 0 as the sign between words: no word has a tab (9), so 0 to 8 move up by one.
CODE = np.array([c + 32 if 65 <= c <= 90 else c + 1 if c < 9 else c for c in range(256)], np.uint8)
NUMBERS = np.random.default_rng(11).integers(1, 1 << 63, 256).astype(np.uint64)
FACTOR = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(FACTOR), -1, 1 << 64))
#: Ends a window; no word has a new line.
END = 10
#: Bytes of a window that decide which range it belongs to.
LEADING = 24


class Hashes:
    """Hashes of any stretches of some bytes."""

    def __init__(self, data: np.ndarray):
        powers = np.cumprod(np.full(len(data) + 1, FACTOR, np.uint64))
        self.inverse = np.cumprod(np.full(len(data) + 1, INVERSE, np.uint64))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(NUMBERS[data] * powers[:-1], out=self.sums[1:])

    def of(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        mixed = (self.sums[end] - self.sums[begin]) * self.inverse[begin]
        return mixed ^ (mixed >> np.uint64(32))


def word_windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The words of all texts with a 0 after each, and begin, end and text of the window at each word."""
    kind = KIND[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = kind == 0
    begin, end = np.flatnonzero(inside[1:] & ~inside[:-1]), np.flatnonzero(~inside[1:] & inside[:-1])
    # A word ends where its text ends.
    cuts = np.unique(offsets[1:-1])
    cuts = cuts[inside[cuts] & inside[cuts + 1]] if len(cuts) else cuts
    begin, end = np.sort(np.append(begin, cuts)), np.sort(np.append(end, cuts))
    text = np.searchsorted(offsets, begin, side="right") - 1

    length = end - begin
    at = np.concatenate([[0], np.cumsum(length + 1)])
    words = np.zeros(at[-1], np.uint8)
    words[np.arange(int(length.sum())) + np.repeat(np.arange(len(begin)), length)] = CODE[data[inside[1:-1]]]

    stops = np.concatenate([[0], np.cumsum(kind == 2)])[begin]
    new = np.flatnonzero(np.concatenate([[True], (stops[1:] != stops[:-1]) | (text[1:] != text[:-1]), [True]])[:len(begin) + 1])
    piece_end = np.repeat(new[1:], np.diff(new))
    last = np.minimum(np.arange(len(begin)) + WORDS, piece_end)
    return words, at[:-1], at[last] - 1, text


def _gathered(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of some stretches one after the other, and where each begins."""
    length = end - begin
    offsets = np.concatenate([[0], np.cumsum(length)])
    return data[np.arange(offsets[-1]) + np.repeat(begin - offsets[:-1], length)], offsets


def _binary(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))])


def _leading(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    found = np.lib.stride_tricks.sliding_window_view(np.append(data, np.zeros(LEADING, np.uint8)), LEADING)[begin]
    found *= np.arange(LEADING) < (end - begin)[:, None]
    return found.view(f"S{LEADING}").ravel()


def _starts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How every tenth window begins."""
    for batch in slices(batches, "text"):
        words, begin, end, _ = word_windows(*text_bytes(batch.column("text")))
        yield pa.RecordBatch.from_arrays([pa.array(_leading(words, begin[::10], end[::10]).tolist(), pa.binary())], names=["start"])


def _windows(bounds: np.ndarray):
    """The windows in a slice of texts, one row for each range and language; ``bounds`` begin the second and later ranges.

    ``words`` has the windows in about their order, which packs them well, with
    an ``END`` after each; ``counts`` their numbers as 32-bit integers.
    """

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words, begin, end, text = word_windows(*text_bytes(batch.column("text")))
            if not len(begin):
                continue
            languages = batch.column("lang").dictionary_encode()
            language = languages.indices.to_numpy(zero_copy_only=False)[text]
            keys = Hashes(words).of(begin, end) + language.astype(np.uint64) * FACTOR
            _, first, count = np.unique(keys, return_index=True, return_counts=True)
            leading = _leading(words, begin[first], end[first])
            order = np.argsort(leading.view(np.uint8).reshape(-1, LEADING)[:, :8].copy().view(">u8").ravel().astype(np.uint64))
            row = np.searchsorted(bounds, leading, side="right") * len(languages.dictionary) + language[first]
            order = order[np.argsort(row[order], kind="stable")]
            first, count, row = first[order], count[order], row[order]
            runs = np.flatnonzero(np.concatenate([[True], row[1:] != row[:-1], [True]]))
            # Each window with the byte behind it, which becomes its end.
            found, offsets = _gathered(words, begin[first], end[first] + 1)
            found[offsets[1:] - 1] = END
            part, name = np.divmod(row[runs[:-1]], len(languages.dictionary))
            yield pa.RecordBatch.from_arrays(
                [pa.array(part.astype(np.int32)), languages.dictionary.take(pa.array(name)), _binary(found, offsets[runs]), _binary(count.astype("<i4").view(np.uint8), runs * 4)],
                names=["part", "lang", "words", "counts"])

    return windows


def _counted(least: int, bounds: np.ndarray):
    """Counts of the phrases in one range of windows, and of all its words as the phrase without words.

    Windows that begin with one phrase stand side by side in the sorted order,
    so a phrase is whole in its range and can be dropped if it is too rare.
    Only phrases that a bound begins with may go on beyond it; their count is
    returned however small it is.
    """

    def shared(leading: np.ndarray, bound: bytes) -> np.ndarray:
        """How many of its first bytes each window has in common with a bound."""
        same = leading.view(np.uint8).reshape(-1, LEADING) == np.frombuffer(bound.ljust(LEADING, b"\0"), np.uint8)
        return np.where(same.all(axis=1), len(bound) + (1 << 31), same.argmin(axis=1))

    def counted(windows: pa.Table) -> pa.Table:
        data, _ = text_bytes(windows["words"].combine_chunks())
        counts, places = text_bytes(windows["counts"].combine_chunks())
        end, n = np.flatnonzero(data == END), counts.view("<i4").astype(np.int64)
        begin = np.concatenate([[0], end[:-1] + 1])
        part = windows["part"][0].as_py()
        languages = windows["lang"].combine_chunks().dictionary_encode()
        names = np.repeat(languages.indices.to_numpy(), np.diff(places) // 4)
        language = names.astype(np.uint64) * FACTOR
        leading = _leading(data, begin, end)
        common = np.zeros(len(n), np.int64)
        for bound in bounds[max(0, part - 1):part + 1]:
            common = np.maximum(common, shared(leading, bytes(bound)))
        hashes = Hashes(data)
        # Where each word ends: at the 0 after it or at the end of its window.
        stops = np.flatnonzero((data == 0) | (data == END))
        last = np.searchsorted(stops, end)
        first = np.concatenate([[0], last[:-1] + 1])

        rows, found = np.arange(len(n)), []
        for size in range(WORDS + 1):
            # A phrase is no more frequent than its beginning, so only rows with a frequent beginning are left.
            rows = rows[(last - first)[rows] + 1 >= size]
            if not len(rows):
                break
            stop = stops[first[rows] + size - 1] if size else begin[rows]
            key = hashes.of(begin[rows], stop) + language[rows]
            order = np.argsort(key)
            runs = np.flatnonzero(np.concatenate([[True], key[order][1:] != key[order][:-1]]))
            total = np.add.reduceat(n[rows[order]], runs)
            open_ended = common[rows] >= stop - begin[rows]
            wanted = (total >= least) | np.logical_or.reduceat(open_ended[order], runs)
            at = order[runs[wanted]]
            found.append(pa.table({"lang": languages.dictionary.take(pa.array(names[rows[at]])), "phrase": _binary(*_gathered(data, begin[rows[at]], stop[at])),
                                   "size": pa.array(np.full(len(at), size, np.int32)), "n": pa.array(total[wanted])}))
            keep = np.zeros(len(rows), bool)
            keep[order] = np.repeat(wanted, np.diff(np.append(runs, len(rows))))
            rows = rows[keep]
        return pa.concat_tables(found)

    return counted


def phrase_counts(docs: DataFrame, least: int = 30, range_rows: int = 250_000, sample_docs: int = 2000) -> DataFrame:
    """lang, phrase, size and n: how often each phrase of up to four words occurs, if ``least`` times or more.

    ``phrase`` has its words with a zero byte between them (see ``CODE``).  The phrase of size 0 counts all words of
    a language.  The beginnings of ``sample_docs`` documents tell where to cut the
    sorted order into ranges of about ``range_rows`` windows; that changes how
    even the work is, not the counts.
    """
    own = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string").alias("text"))
    rows, size = own.agg(F.count("*"), F.sum(F.octet_length("text"))).first()
    sample = own.sample(min(1.0, sample_docs / max(1, rows)), seed=3).select(F.substring("text", 1, 4000).alias("text"))
    seen = np.sort(np.array([bytes(r.start) for r in sample.mapInArrow(_starts, "start binary").collect()], f"S{LEADING}"))
    # About six bytes of text make a word, and so a window.
    ranges = min(len(seen), int((size or 0) // 6 // range_rows)) + 1
    bounds = np.unique(seen[np.arange(1, ranges) * len(seen) // ranges])
    windows = own.mapInArrow(_windows(bounds), "part int, lang string, words binary, counts binary")
    counts = windows.groupBy("part").applyInArrow(_counted(least, bounds), "lang string, phrase binary, size int, n bigint")
    return counts.groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n")).filter((F.col("n") >= least) | (F.col("size") == 0))


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every phrase cut after each of its words: ``cut`` words on the left, the others on the right."""
    for batch in batches:
        rows = [(lang, phrase, n, size, cut, b"\0".join(words[:cut]), b"\0".join(words[cut:]))
                for lang, phrase, size, n in zip(*(batch.column(c).to_pylist() for c in ("lang", "phrase", "size", "n")), strict=True)
                for words in [phrase.split(b"\0")] for cut in range(1, size)]
        columns = zip(*rows, strict=True) if rows else [[]] * 7
        types = (pa.string(), pa.binary(), pa.int64(), pa.int32(), pa.int32(), pa.binary(), pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                         names=["lang", "phrase", "n", "size", "cut", "left", "right"])


def _readable(phrases: pa.ChunkedArray | pa.Array) -> pa.Array:
    back = bytes([32, *range(9), *range(10, 256)])
    return pa.array([p.translate(back).decode() for p in phrases.to_pylist()], pa.string())


def _with_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        place = batch.schema.get_field_index("phrase")
        yield batch.set_column(place, "phrase", _readable(batch.column(place)))


def collocations(docs: DataFrame, least: int = 30, top: int = 2000, absorbed: tuple[int, int] = (4, 5), range_rows: int = 250_000) -> DataFrame:
    """For each language its ``top`` phrases of two to four words by how closely the words belong together.

    ``docs`` has text and lang (null: ``und``).  A-Z count as a-z.  Columns:
    lang, rank, phrase, a (its occurrences), l and r (those of its left and
    right part where it is cut), n (all words of the language) and score, the
    floor of 2,000,000 * a / (l + r), for the cut that scores lowest.

    Phrases that occur less than ``least`` times do not count.  A phrase goes if
    a longer one that holds it occurs at least ``absorbed`` (4/5) as often.  See ``phrase_counts`` for ``range_rows``.
    Null and empty texts have no words, repeated rows count as often as they
    occur, and an empty table gives no rows.
    """
    counts = stored(phrase_counts(docs, least, range_rows), "phrase-counts")
    phrases = counts.filter("size > 0")
    cuts = stored(phrases.filter("size > 1").select("lang", "phrase", "size", "n")
                  .mapInArrow(_parts, "lang string, phrase binary, n bigint, size int, cut int, left binary, right binary"), "phrase-parts")
    # Only phrases with one word more need a look: one with two more holds another with one more, which is as frequent at least.
    by_left = phrases.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l"))
    by_right = phrases.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r"))
    to_right = cuts.filter("cut = size - 1").groupBy("lang", F.col("left").alias("phrase")).agg(F.max("n").alias("longer"))
    to_left = cuts.filter("cut = 1").groupBy("lang", F.col("right").alias("phrase")).agg(F.max("n").alias("longer"))
    longer = to_right.unionByName(to_left).groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    score = F.expr("cast(n as decimal(20, 0)) * 2000000 div cast(l + r as decimal(20, 0))")
    scored = (cuts.join(by_left.hint("merge"), ["lang", "left"]).join(by_right.hint("merge"), ["lang", "right"])
              .groupBy("lang", "phrase", F.col("n").alias("a")).agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("least")))
    more, of = absorbed
    kept = (scored.join(longer.hint("merge"), ["lang", "phrase"], "left")
            .filter(F.coalesce(F.col("longer") * of < F.col("a") * more, F.lit(True))))
    totals = counts.filter("size = 0").select("lang", "n")
    best = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    return (kept.select("lang", "phrase", "a", "least.l", "least.r", "least.score")
            .mapInArrow(_with_text, "lang string, phrase string, a bigint, l bigint, r bigint, score bigint")
            .withColumn("rank", best).filter(F.col("rank") <= top).join(totals, "lang")
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
