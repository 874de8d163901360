"""Toxic spans and document scores from a linear-chain conditional random field.

Every word of a sentence is clean or toxic.  The field weighs each word by
features (the word itself and its beginnings) and each pair of neighbours by
how often the two states follow one another.  Forward-backward passes give
each word's probability of being toxic; the largest one scores the document.

Labels come for whole documents, so words are labelled first: in a toxic
document those are toxic whose features stand in many toxic documents and in
hardly any clean one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketworth.llm.batches import least_of_each, own_columns, slices, text_bytes
from basketworth.session import stored

#: Places of the table that holds the weights of features.
TABLE_BITS = 20
#: Bytes of the beginnings of a word that are features of their own.
BEGINNINGS = (4, 5)
FACTOR = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(FACTOR), -1, 1 << 64))
#: 1 for bytes of words (ASCII letters and digits, and all others beyond ASCII), 2 for sentence ends.
KIND = np.array([1 if chr(c).isascii() and chr(c).isalnum() or c >= 128 else 2 if chr(c) in ".!?\n" else 0 for c in range(256)], np.uint8)
LOWER = np.array([c + 32 if 65 <= c <= 90 else c for c in range(256)], np.uint8)


class Words:
    """The words of a batch of texts: place, features, and the sentences they form."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        kind = KIND[data]
        inside = np.zeros(len(data) + 2, bool)
        inside[1:-1] = kind == 1
        self.begin = np.flatnonzero(inside[1:] & ~inside[:-1])
        self.end = np.flatnonzero(~inside[1:] & inside[:-1])
        # A word ends where its text ends.
        cuts = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]
        cuts = np.unique(cuts[inside[cuts] & inside[cuts + 1]]) if len(cuts) else cuts
        self.begin, self.end = np.sort(np.append(self.begin, cuts)), np.sort(np.append(self.end, cuts))
        self.text = np.searchsorted(offsets, self.begin, side="right") - 1
        powers = np.cumprod(np.full(len(data) + 1, FACTOR, np.uint64))
        inverse = np.cumprod(np.full(len(data) + 1, INVERSE, np.uint64))
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((LOWER[data].astype(np.uint64) + np.uint64(1)) * powers[:-1], out=sums[1:])
        self.features = np.zeros((1 + len(BEGINNINGS), len(self.begin)), np.uint64)
        for k, size in enumerate((None, *BEGINNINGS)):
            end = self.end if size is None else np.minimum(self.begin + size, self.end)
            mixed = (sums[end] - sums[self.begin]) * inverse[self.begin] + np.uint64(k)
            mixed ^= mixed >> np.uint64(33)
            mixed *= FACTOR
            self.features[k] = mixed
        stops = np.concatenate([[0], np.cumsum(kind == 2)])
        new = np.ones(len(self.begin), bool)
        new[1:] = (stops[self.begin[1:]] != stops[self.begin[:-1]]) | (self.text[1:] != self.text[:-1])
        self.sentence = np.flatnonzero(new)
        self.length = np.diff(np.append(self.sentence, len(self.begin)))


def marginals(odds: np.ndarray, follow: np.ndarray, begin: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each word's probability of being toxic, and the expected count of each pair of neighbouring states.

    ``odds``: each word's weight for toxic over clean.  ``follow``: 2 x 2
    weights of neighbouring states.  All sentences advance together, word by word.
    """
    order = np.argsort(-length, kind="stable")
    begin, length = begin[order], length[order]
    active = np.searchsorted(-length, -np.arange(length[0] if len(length) else 0), side="left")  # sentences longer than t
    own = np.stack([np.ones_like(odds), np.exp(np.clip(odds, -30, 30))], axis=1)
    step = np.exp(follow)
    ahead, back = np.empty_like(own), np.ones_like(own)
    for t, n in enumerate(active):
        at = begin[:n] + t
        ahead[at] = own[at] * (ahead[at - 1] @ step if t else 1.0)
        ahead[at] /= ahead[at].sum(axis=1, keepdims=True)
    pairs = np.zeros((2, 2))
    for t in range(len(active) - 1, 0, -1):
        at = begin[:active[t]] + t
        later = own[at] * back[at]
        joint = ahead[at - 1][:, :, None] * step * later[:, None, :]
        pairs += (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        back[at - 1] = later @ step.T
        back[at - 1] /= back[at - 1].sum(axis=1, keepdims=True)
    both = ahead * back
    return both[:, 1] / both.sum(axis=1), pairs


class ToxicField:
    """The weights of the field, learned from words with labels.

    All sentences with toxic words take part, those with clean words that share
    a feature with toxic ones, and ``clean_share`` times as many of the others.
    """

    def __init__(self, words: Words, toxic: np.ndarray, rounds: int = 30, penalty: float = 0.02, clean_share: int = 3):
        alike = np.isin(words.features, np.unique(words.features[:, toxic])).any(axis=0)
        with_toxic = np.add.reduceat(alike.astype(np.int64), words.sentence) > 0
        others = np.flatnonzero(~with_toxic)
        every = max(1, len(others) // max(1000, clean_share * int(with_toxic.sum())))
        taken = np.sort(np.concatenate([np.flatnonzero(with_toxic), others[::every]]))
        length = words.length[taken]
        begin = np.cumsum(length) - length
        at = np.arange(length.sum()) + np.repeat(words.sentence[taken] - begin, length)
        toxic = toxic[at]

        self.follow, self.bias = np.zeros((2, 2)), -4.0
        labels = toxic.astype(np.int64)
        inner = np.ones(len(labels), bool)
        inner[begin] = False
        inner = np.flatnonzero(inner)
        seen = np.bincount(2 * labels[inner - 1] + labels[inner], minlength=4).reshape(2, 2)
        used, place = np.unique(words.features[:, at], return_inverse=True)
        place = place.reshape(len(words.features), -1)
        own = np.zeros(len(used))
        # Steps that adapt to the size of past gradients (Adagrad), for features of very unequal frequency.
        past, past_follow, past_bias = np.full(len(used), 1e-3), np.full((2, 2), 1e-3), 1e-3
        for _ in range(rounds):
            chance, pairs = marginals(self.bias + own[place].sum(axis=0), self.follow, begin, length)
            missing = toxic - chance
            slope = sum(np.bincount(row, missing, len(used)) for row in place) - penalty * own
            past += slope**2
            own += slope / np.sqrt(past)
            change = seen - pairs - penalty * self.follow
            past_follow += change**2
            self.follow += 0.3 * change / np.sqrt(past_follow)
            past_bias += missing.sum()**2
            self.bias += 0.3 * missing.sum() / np.sqrt(past_bias)
        # Where two features share a place in the table, the one that weighs more is written last and stays.
        order = np.argsort(np.abs(own), kind="stable")
        self.keys, self.weights = np.zeros(1 << TABLE_BITS, np.uint64), np.zeros(1 << TABLE_BITS, np.float32)
        self.keys[self._place(used[order])] = used[order]
        self.weights[self._place(used[order])] = own[order]

    @staticmethod
    def _place(features: np.ndarray) -> np.ndarray:
        return (features >> np.uint64(64 - TABLE_BITS)).astype(np.int64)

    def chances(self, words: Words) -> np.ndarray:
        odds = np.full(len(words.begin), self.bias)
        for row in words.features:
            place = self._place(row)
            odds += np.where(self.keys[place] == row, self.weights[place], 0)
        return marginals(odds, self.follow, words.sentence, words.length)[0]


def label_words(words: Words, toxic: np.ndarray, least_ratio: float = 50.0, least_share: float = 0.02) -> np.ndarray:
    """Which words are toxic, given which texts are.

    A feature counts by the number of texts it stands in.  It marks its words
    as toxic if it is ``least_ratio`` times as frequent among toxic texts,
    stands in ``least_share`` of them, and its likelihood ratio is beyond what
    chance gives the best of so many features.
    """
    marked = np.zeros(len(words.begin), bool)
    n = np.array([(~toxic).sum(), toxic.sum()])
    for row in words.features:
        names, place = np.unique(row, return_inverse=True)
        pairs = np.unique(words.text * np.int64(len(names)) + place)
        text, feature = pairs // len(names), pairs % len(names)
        count = np.stack([np.bincount(feature[toxic[text] == side], minlength=len(names)) for side in (False, True)])
        expected = count.sum(axis=0) * (n / n.sum())[:, None]
        ratio = 2 * (count * np.log(np.maximum(count, 1e-9) / expected)).sum(axis=0)
        share = (count + 0.5) / (n + 1)[:, None]
        good = (share[1] >= least_ratio * share[0]) & (count[1] >= least_share * n[1]) & (ratio >= 2 * np.log(len(names)))
        marked |= good[place]
    return marked & toxic[words.text]


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows_per_label: int = 1500, longest: int = 20_000) -> ToxicField | None:
    """Learn from the texts of ``docs`` (doc_id, text) that ``labels`` (doc_id, toxic: 0 or 1) marks.

    Takes up to ``rows_per_label`` different texts of each label, those with
    the smallest hashes, from texts of up to ``longest`` bytes.  They are chosen
    by hash and length, so no other text is moved.  Without both labels there
    is no model.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.xxhash64("text").alias("hash"), F.octet_length("text").alias("size"))
    marks = labels.filter(F.col("toxic").isin(0, 1)).select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("toxic").cast("int").alias("toxic"))
    different = texts.filter(F.col("size") <= longest).join(marks, "doc_id").groupBy("toxic", "hash").agg(F.min("doc_id").alias("doc_id"))
    chosen = least_of_each(stored(different, "labelled-hashes"), "toxic", rows_per_label)
    own = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.xxhash64("text").alias("hash"), F.col("text").cast("string").alias("text"))
    rows = own.join(F.broadcast(chosen), ["doc_id", "hash"]).select("toxic", "hash", "text").collect()
    # A row that occurs more than once counts once; the order makes the fit repeatable.
    rows = sorted({(r.toxic, r.hash): r.text for r in rows}.items())
    toxic = np.array([label == 1 for (label, _), _ in rows], bool)
    if toxic.all() or not toxic.any():
        return None
    words = Words(*text_bytes(pa.array([text for _, text in rows], pa.string())))
    return ToxicField(words, label_words(words, toxic))


def score_toxicity(docs: DataFrame, model: ToxicField | None, least: float = 0.5) -> DataFrame:
    """doc_id, score (0 to 1) and toxic spans for every row of ``docs`` (doc_id, text).

    The score is the largest probability among the words.  ``spans`` lists
    words with a probability of ``least`` or more by their first byte and length, neighbours
    joined.  Null texts and texts without words score 0, as does everything
    without a model.  Repeated rows score alike.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)
    spans_type = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            scores, spans = np.zeros(batch.num_rows), [[] for _ in range(batch.num_rows)]
            data, offsets = text_bytes(batch.column("text"))
            if held.value is not None and len(data):
                words = Words(data, offsets)
                chance = held.value.chances(words)
                np.maximum.at(scores, words.text, chance)
                last = None
                for k in np.flatnonzero(chance >= least).tolist():
                    text, begin, end = int(words.text[k]), int(words.begin[k]), int(words.end[k])
                    if last == k - 1 and words.text[last] == text:
                        spans[text][-1]["length"] = end - int(offsets[text]) - spans[text][-1]["start"]
                    else:
                        spans[text].append({"start": begin - int(offsets[text]), "length": end - begin})
                    last = k
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.clip(scores, 0, 1)), pa.array(spans, spans_type)],
                                             names=["doc_id", "score", "spans"])

    return own_columns(docs).mapInArrow(score, "doc_id bigint, score double, spans array<struct<start: bigint, length: bigint>>")
