"""Packing of tokenised documents into training sequences of one fixed length.

Each partition keeps a few windows open.  What a document has beyond whole
sequences goes into the open window that it fills best.  When it fits none and
no further window may be opened, the fullest window is topped up with the head
of the piece and emitted, and the rest is placed anew.  So a partition streams
any number of documents through bounded memory, nearly without padding.

At the end of a partition its open windows are joined, which leaves less than
one sequence of tokens.  These leftovers are laid end to end over all
partitions and cut again; the very last tokens become sequences whose lengths
are powers of two, which need no padding.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from struct import pack
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketworth.llm.batches import own_columns, slices
from basketworth.session import stored

PIECES = ("doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, "
          "sequence_id bigint, offset bigint")
SCHEMA = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
                    ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])
CACHED_WORDS = 700_000
#: The characters by which the model knows bytes: printable ones stand for themselves, all others follow from 256 on.
PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_NAMES = {b: 256 + k for k, b in enumerate(b for b in range(256) if b not in PRINTABLE)}
#: Marks that often end a word.
ENDINGS = frozenset(".,!?;:")
SPECIAL = ("<|startoftext|>", "<|endoftext|>")
#: Characters that Python's split() takes for white space, but the tokenizer does not.
SEPARATORS = ("\x1c", "\x1d", "\x1e", "\x1f")


class WordIds(dict):
    """Ids (4 bytes each, little-endian) of words, for a tokenizer that never joins words.

    The tokenizer drops white space and encodes what lies between apart, so the
    ids of a text are those of its words in turn.  Words recur, so each is
    encoded once and kept; a full table starts anew.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model

    def _ids(self, text: str) -> bytes:
        return pack(f"<{len(ids := self.tokenizer.encode(text, add_special_tokens=False).ids)}I", *ids)

    def _letters(self, word: str) -> bytes:
        """Ids of small letters, for which the tokenizer's model needs none of the steps before it."""
        if not word.isascii():
            if not is_normalized("NFC", word):
                return self._ids(word)
            word = word.encode().decode("latin-1").translate(BYTE_NAMES)
        tokens = self.model.tokenize(word)
        return pack(f"<{len(tokens)}I", *[t.id for t in tokens])

    def __missing__(self, word: str) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        stem, last = (word[:-1], word[-1]) if word[-1] in ENDINGS else (word, "")
        if last and stem.isalpha():
            ids = self[stem] + self[last]  # letters and punctuation are encoded apart
        elif word.isalpha() and "\u03a3" not in word:  # the tokenizer ignores case; only sigma has two small forms
            lower = word.lower()
            ids = self._letters(word) if lower == word else self[lower]
        else:
            ids = self._ids(word)
        self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if any(s in text for s in SPECIAL) or any(s in text for s in SEPARATORS):
            return self._ids(text)
        return b"".join(map(self.__getitem__, text.split()))


_WORDS: dict[str, WordIds] = {}


def word_ids(path: str) -> WordIds:
    """The table of this worker process, which serves all of its tasks."""
    if path not in _WORDS:
        _WORDS[path] = WordIds(path)
    return _WORDS[path]


class OpenWindows:
    """The open windows of one partition; ``place`` yields the pieces of windows that are emitted."""

    def __init__(self, length: int, windows: int, shortest: int):
        self.length, self.windows, self.shortest = length, windows, shortest
        self.open: list[tuple[int, list]] = []  # tokens held, pieces (doc_id, start, ids, doc_tokens)

    def place(self, doc_id: int | None, ids: bytes) -> Iterator[list]:
        total, start = len(ids) // 4, 0
        while start < total:
            left = total - start
            if left >= self.length:
                size = self.length
                yield [(doc_id, start, ids[4 * start:4 * (start + size)], total)]
            else:
                fits = [k for k, (held, _) in enumerate(self.open) if held + left <= self.length]
                if fits:
                    k = max(fits, key=lambda k: self.open[k][0])
                elif len(self.open) < self.windows:
                    k = len(self.open)
                    self.open.append((0, []))
                else:
                    k = max(range(len(self.open)), key=lambda k: self.open[k][0])
                held, pieces = self.open[k]
                size = min(left, self.length - held)
                if size < left and size < self.shortest:
                    size = 0  # a gap too short for a piece of its own is padded
                else:
                    pieces.append((doc_id, start, ids[4 * start:4 * (start + size)], total))
                self.open[k] = (held + size, pieces)
                if size < left or held + size == self.length:
                    yield self.open.pop(k)[1]
            start += size

    def leftover(self) -> tuple[list[list], list]:
        """Join the open windows: whole sequences, and the pieces of the rest."""
        full, rest, held = [], [], 0
        for doc_id, start, ids, total in (piece for _, pieces in self.open for piece in pieces):
            while ids:
                size = min(len(ids) // 4, self.length - held)
                rest.append((doc_id, start, ids[:4 * size], total))
                ids, start, held = ids[4 * size:], start + size, held + size
                if held == self.length:
                    full.append(rest)
                    rest, held = [], 0
        return full, rest


def _packed(tokenizer: str, end_id: int, length: int, windows: int, shortest: int):
    schema = SCHEMA.append(pa.field("part", pa.int64()))
    end = np.asarray([end_id], "<u4").tobytes()

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, part = word_ids(tokenizer), TaskContext.get().partitionId()
        held, made, rows = OpenWindows(length, windows, shortest), 0, []

        def emit(pieces: list, sequence: int) -> None:
            offset = 0
            for doc_id, start, ids, total in pieces:
                rows.append((doc_id, start, len(ids) // 4, ids, total, sequence, offset, part))
                offset += len(ids) // 4

        def flush() -> pa.RecordBatch:
            columns = list(zip(*rows, strict=True)) or [()] * len(schema)
            out = pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)
            rows.clear()
            return out

        for batch in slices(batches, "text"):
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                for pieces in held.place(doc_id, words.encode(text or "") + end):
                    emit(pieces, (part << 32) + made)
                    made += 1
            yield flush()
        full, rest = held.leftover()
        for pieces in full:
            emit(pieces, (part << 32) + made)
            made += 1
        emit(rest, -1)
        yield flush()

    return packed


def _last_cuts(total: int, length: int) -> list[int]:
    """Where the sequences begin that hold the tokens after the last whole sequence."""
    begin, cuts = total - total % length, []
    while begin < total:
        cuts.append(begin)
        begin += 1 << ((total - begin).bit_length() - 1)
    return cuts


def _merged(leftover: DataFrame, length: int) -> DataFrame:
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = leftover.groupBy("part").agg(F.sum("length").alias("size"))  # a row for each partition
    total = sizes.agg(F.sum("size")).first()[0] or 0
    begins = sizes.select("part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("begin"))
    placed = leftover.join(begins, "part").withColumn("offset", F.col("begin") + F.col("offset"))
    last = np.asarray([*_last_cuts(total, length), total], np.int64)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                ids, start, at = row["ids"], row["start"], row["offset"]
                while ids:
                    k = int(np.searchsorted(last, at, side="right")) - 1
                    begin = int(last[k]) if k >= 0 else at - at % length
                    end = int(last[k + 1]) if k >= 0 else min(begin + length, int(last[0]))
                    size = min(len(ids) // 4, end - at)
                    rows.append({"doc_id": row["doc_id"], "start": start, "length": size, "ids": ids[:4 * size],
                                 "doc_tokens": row["doc_tokens"], "sequence_id": -1 - begin, "offset": at - begin})
                    ids, start, at = ids[4 * size:], start + size, at + size
            yield pa.RecordBatch.from_pylist(rows, schema=SCHEMA)

    return placed.select("doc_id", "start", "ids", "doc_tokens", "offset").mapInArrow(cut, PIECES)


def pack_documents(docs: DataFrame, tokenizer: str | None = None, end_id: int = 2, length: int = 4096,
                   windows: int = 16, shortest: int = 32) -> DataFrame:
    """Pack the tokens of ``docs`` (doc_id, text) into sequences of at most ``length`` tokens.

    ``tokenizer``: file of a tokenizer that drops white space and never joins
    words across it; by default the word vocabulary in the folder that
    TOKENIZER_DIR names.  ``end_id`` ends each document.  ``windows``: open
    windows per partition.  ``shortest``: a gap below this many tokens is
    padded rather than filled with a piece cut off for it.

    Returns a row for each piece: doc_id, start (tokens of its document before
    it), length, ids (4 bytes each, little-endian), doc_tokens, sequence_id and
    offset.  Null and empty texts give the end token alone.  Repeated rows are
    packed as often as they occur; null ids stay null.  An empty table gives
    no rows.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = own_columns(docs).mapInArrow(_packed(tokenizer, end_id, length, windows, shortest), f"{PIECES}, part bigint")
    packed = stored(packed, "packed")
    closed = packed.filter("sequence_id >= 0").drop("part")
    return closed.unionByName(_merged(packed.filter("sequence_id < 0"), length))
