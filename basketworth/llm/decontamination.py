"""Removal of benchmark passages from training text.

The words of all test items form one generalised suffix automaton.  Documents
stream through it word by word; it tells at each word how long a run of words
that ends there also stands in some item.  Runs as long as a window mark their
words as hit and name the items.

The automaton is held by every task, so its size is bounded: a larger
benchmark is dealt into several automata, which read the documents one after
another.
"""

from __future__ import annotations

from array import array
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketworth.llm.batches import own_columns, restored, slices, with_rest
from basketworth.session import stored

#: Bytes of item text in one automaton.
AUTOMATON_BYTES = 20_000_000
#: A-Z become a-z; ASCII characters other than letters and digits become spaces.
FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(FOLD).split()


class SuffixAutomaton:
    """All runs of words in a set of items; state 0 is the empty run.

    Most states have one move only.  It stands in two arrays beside the state,
    all further moves in one sorted array, so a word of item text takes some
    tens of bytes.
    """

    def __init__(self, items: list[tuple[str | None, str | None]], window: int):
        self.window = window
        self.vocabulary: dict[bytes, int] = {}
        number = self.vocabulary
        texts = [(name, array("i", [number.setdefault(w, len(number) + 1) for w in words_of(text)])) for name, text in items]
        texts = [(name, ids) for name, ids in texts if ids]
        self.base = len(number) + 1
        self.length, self.link = array("i", [0]), array("i", [-1])
        self.word, self.to = array("i", [0]), array("i", [0])
        more: dict[int, dict[int, int]] = {}
        for _, ids in texts:
            state = 0
            for word in ids:
                state = self._extend(more, state, word)
        keys = np.fromiter((state * self.base + word for state, row in more.items() for word in row), np.int64)
        targets = np.fromiter((to for row in more.values() for to in row.values()), np.int32)
        more.clear()
        order = np.argsort(keys)
        self.keys = array("q", keys[order].tobytes())
        self.keys.append((1 << 63) - 1)
        self.targets = array("i", targets[order].tobytes())
        self._name_items(texts)
        self.least = min([window, *(len(ids) for _, ids in texts)])
        self.pairs = np.zeros(1 << max(16, (8 * sum(len(ids) for _, ids in texts)).bit_length()), bool)
        for _, ids in texts:
            self.pairs[self._pair(np.array(ids, np.int64))] = True

    def _pair(self, ids: np.ndarray) -> np.ndarray:
        return (ids[:-1] * 1_000_003 + ids[1:]) & (len(self.pairs) - 1)

    def _extend(self, more: dict[int, dict[int, int]], last: int, word: int) -> int:
        """Add the run that ends in state ``last``, followed by ``word``; returns its state."""
        length, link, first, to = self.length, self.link, self.word, self.to

        def move(state: int) -> int | None:
            return to[state] if first[state] == word else more[state].get(word) if state in more else None

        def add(state_length: int, state_link: int, state_word: int = 0, state_to: int = 0) -> int:
            for column, value in ((length, state_length), (link, state_link), (first, state_word), (to, state_to)):
                column.append(value)
            return len(length) - 1

        at, known, new = last, move(last), None
        if known is None:
            new = add(length[last] + 1, 0)
            while at >= 0 and (known := move(at)) is None:
                if first[at]:
                    more.setdefault(at, {})[word] = new
                else:
                    first[at], to[at] = word, new
                at = link[at]
            if at < 0:
                return new
        if length[known] == length[at] + 1:
            if new is None:
                return known
            link[new] = known
            return new
        # The known state also stands for longer runs, which do not end here: part them.
        part = add(length[at] + 1, link[known], first[known], to[known])
        if known in more:
            more[part] = dict(more[known])
        link[known] = part
        while at >= 0 and move(at) == known:
            if first[at] == word:
                to[at] = part
            else:
                more[at][word] = part
            at = link[at]
        if new is None:
            return part
        link[new] = part
        return new

    def _move(self, state: int, word: int) -> int:
        """The state after one more word; -1 if no item goes on like that."""
        if self.word[state] == word:
            return self.to[state]
        key = state * self.base + word
        at = bisect_left(self.keys, key)
        return self.targets[at] if self.keys[at] == key else -1

    def _name_items(self, texts: list[tuple[str | None, array]]) -> None:
        """Tell for each state which items hold its run."""
        self.names = [name for name, _ in texts]
        ends: dict[int, set] = {}
        reached = array("i")
        for name, ids in texts:
            state = 0
            for word in ids:
                state = self._move(state, word)
                reached.append(state)
            if len(ids) < self.window:
                ends.setdefault(state, set()).add(name)
        length, link = np.array(self.length), np.array(self.link)
        own = np.arange(len(length), dtype=np.int32)
        # The shortest run of at least a window that ends a state's run: whatever holds the longer one holds it too.
        top = _followed(np.where((link > 0) & (length[link] >= self.window), link, own))
        item = np.repeat(np.arange(len(texts)), [len(ids) for _, ids in texts])
        states = np.array(reached)
        long = length[states] >= self.window
        held = np.unique(top[states[long]].astype(np.int64) * len(texts) + item[long])
        self.top, self.held = array("i", top.tobytes()), array("q", held.tobytes())
        # Items shorter than a window count as a whole: the longest one that ends a state's run, or state 0.
        marked = np.zeros(len(length), bool)
        marked[list(ends)] = True
        self.ends, self.short = ends, array("i", _followed(np.where(marked | (own == 0), own, link)).astype(np.int32).tobytes())

    def _holders(self, top: int) -> list[str | None]:
        count = len(self.names)
        begin, end = bisect_left(self.held, top * count), bisect_left(self.held, (top + 1) * count)
        return [self.names[key - top * count] for key in self.held[begin:end]]

    def candidates(self, ids: np.ndarray) -> Iterator[tuple[int, int]]:
        """Stretches in which all pairs of neighbouring words occur in items; nothing else can match."""
        good = ids > 0
        if self.least > 1:
            pair = good[:-1] & good[1:] & self.pairs[self._pair(ids)]
            edge = np.diff(np.concatenate([[0], pair.astype(np.int8), [0]]))
            begins, ends = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1) + 1
        else:
            edge = np.diff(np.concatenate([[0], good.astype(np.int8), [0]]))
            begins, ends = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
        long = ends - begins >= self.least
        return zip(begins[long].tolist(), ends[long].tolist(), strict=True)

    def hits(self, ids: np.ndarray, begin: int, end: int) -> Iterator[tuple[int, int, Iterable]]:
        """Matched runs (first and last word) with the items that hold them."""
        link, lengths, state, run, named = self.link, self.length, 0, 0, -1
        for at, word in enumerate(ids[begin:end].tolist(), begin):
            to = self._move(state, word)
            while to < 0 and state:
                state = link[state]
                run = lengths[state]
                to = self._move(state, word)
            state, run = (to, run + 1) if to >= 0 else (0, 0)
            if run >= self.window:
                top = self.top[state]
                yield at - run + 1, at, self._holders(top) if top != named else ()
                named = top
            short = self.short[state]
            while short:
                if lengths[short] <= run:
                    yield at - lengths[short] + 1, at, self.ends[short]
                short = self.short[link[short]]


def _followed(step: np.ndarray) -> np.ndarray:
    """Where each state ends up if steps are followed until one leads to itself."""
    while not np.array_equal(further := step[step], step):
        step = further
    return step


HITS = "array<struct<first: bigint, last: bigint>>"
HITS_TYPE = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))


def _merged(spans: list[tuple[int, int]]) -> list[dict]:
    """Disjoint runs of words, touching ones joined."""
    out: list[dict] = []
    for first, last in sorted(spans):
        if out and first <= out[-1]["last"] + 1:
            out[-1]["last"] = max(out[-1]["last"], last)
        else:
            out.append({"first": first, "last": last})
    return out


def _scan(automaton, keep_text: bool):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        auto: SuffixAutomaton = automaton.value
        get = auto.vocabulary.get
        for batch in slices(batches, "text"):
            words = [words_of(t) for t in batch.column("text").to_pylist()]
            counts = np.array([len(w) for w in words], np.int64)
            begins = np.cumsum(counts + 1) - counts - 1
            ids = np.zeros(int((counts + 1).sum()), np.int64)  # a 0 parts the documents
            for begin, own in zip(begins, words, strict=True):
                ids[begin:begin + len(own)] = np.fromiter(map(get, own, repeat(0)), np.int64, len(own))
            spans = [[(s["first"], s["last"]) for s in row] for row in batch.column("hits").to_pylist()]
            items = [set(row) for row in batch.column("items").to_pylist()]
            for begin, end in auto.candidates(ids):
                k = int(np.searchsorted(begins, begin, side="right")) - 1
                for first, last, names in auto.hits(ids, begin, end):
                    spans[k].append((first - int(begins[k]), last - int(begins[k])))
                    items[k].update(names)
            columns = {"doc_id": batch.column("doc_id"), "n_words": pa.array(counts),
                       "hits": pa.array([_merged(s) for s in spans], HITS_TYPE),
                       "items": pa.array([sorted(x for x in i if x is not None) for i in items], pa.list_(pa.string()))}
            if keep_text:
                columns |= {c: batch.column(c) for c in batch.schema.names if c in ("text", "rest")}
            yield pa.RecordBatch.from_pydict(columns)

    return scan


def benchmark_hits(docs: DataFrame, items: DataFrame, window: int = 10, keep_text: bool = False,
                   automaton_bytes: int = AUTOMATON_BYTES) -> DataFrame:
    """Where documents (doc_id, text) repeat items (item_id, text).

    Returns doc_id, n_words, hits (disjoint runs of hit words: first and last, from 0),
    items (ids as text, sorted) and, if wanted, text and the other columns as the
    struct ``rest``.  A hit word lies in a run of ``window``
    words that also stands in an item; an item with fewer words counts as a
    whole.  Null and empty texts have no words; an item without words never
    occurs.  An item without id marks words but is not listed.  Repeated rows
    are judged alike.  Without items nothing is hit.
    """
    found = own_columns(docs, keep_text).withColumns({"hits": F.array().cast(HITS), "items": F.array().cast("array<string>")})
    rows = items.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string").alias("text")).filter("text is not null")
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, -(-size // automaton_bytes))
    for part in range(parts):
        own = rows.filter(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).collect()
        automaton = docs.sparkSession.sparkContext.broadcast(SuffixAutomaton([tuple(r) for r in own], window))
        text = keep_text or part < parts - 1
        schema = with_rest(f"doc_id bigint, n_words bigint, hits {HITS}, items array<string>" + ", text string" * text, found)
        found = found.drop("n_words").mapInArrow(_scan(automaton, text), schema)
        if part < parts - 1:  # so that no task holds two automata
            found = stored(found, "hits")
            automaton.unpersist()
    return found


def hit_words():
    """Column: how many words of a document are hit."""
    return F.aggregate("hits", F.lit(0).cast("bigint"), lambda n, h: n + h["last"] - h["first"] + 1)


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        texts = batch.column("text").to_pylist()
        for k, hits in enumerate(batch.column("hits").to_pylist()):
            if hits:
                data = texts[k].encode()
                word = np.frombuffer(data.translate(FOLD), np.uint8) != 32
                edge = np.diff(np.concatenate([[0], word.astype(np.int8), [0]]))
                begins, ends = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
                stops = [0, *(x for h in hits for x in (begins[h["first"]], ends[h["last"]])), len(data)]
                texts[k] = b"".join(data[a:b] for a, b in zip(stops[::2], stops[1::2], strict=True)).decode()
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string()), batch.column("rest")],
                                         names=["doc_id", "text", "rest"])


def decontaminate(docs: DataFrame, items: DataFrame, window: int = 10, most_hit: float = 0.5) -> DataFrame:
    """``docs`` without the runs of words that also stand in items.

    A document of which more than ``most_hit`` is hit is dropped altogether.
    See ``benchmark_hits`` for what counts as a hit.
    """
    found = benchmark_hits(docs, items, window, keep_text=True)
    found = found.filter(hit_words() <= most_hit * F.col("n_words")).select("doc_id", "text", "hits", "rest")
    return restored(found.mapInArrow(_without, with_rest("doc_id bigint, text string", found)), docs)
