"""Language identification: the language family first, then the language within it.

A document is the frequency of its hashed byte trigrams.  Linear support
vector machines decide between two families, or between two languages of one
family, and each choice is made by the duels among its candidates.  Training
takes a bounded number of documents for each language; prediction reads every
whole text once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketworth.llm.batches import least_of_each, own_columns, slices, text_bytes, with_rest

#: Families of common languages by ISO 639-1 code; any other language is a family of its own.
FAMILIES = {
    "germanic": ("en", "de", "nl", "sv", "da", "no", "nb", "nn", "is", "af", "lb", "yi", "fy"),
    "romance": ("fr", "es", "it", "pt", "ro", "ca", "gl", "oc", "la"),
    "slavic": ("ru", "uk", "be", "pl", "cs", "sk", "sl", "hr", "sr", "bs", "bg", "mk"),
    "uralic": ("fi", "et", "hu"),
    "turkic": ("tr", "az", "kk", "uz", "ky", "tk", "tt"),
    "semitic": ("ar", "he", "mt", "am"),
    "indic": ("hi", "bn", "ur", "mr", "gu", "pa", "ne"),
}
FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes}
BUCKETS = 4096
#: Bytes of letters and of the spaces between them; numbers, addresses and signs say nothing about a language.
PROSE = np.array([c >= 128 or chr(c).isalpha() or c == 32 for c in range(256)])
#: Steepness of the curve from a margin to a probability: a margin of 1 is about 95 %.
STEEP = 3.0


def trigrams(data: np.ndarray) -> np.ndarray:
    """The bucket of the three bytes from each position on."""
    wide = np.concatenate([data, np.zeros(2, np.uint8)]).astype(np.uint32)
    mixed = (wide[:-2] * np.uint32(0x9E3779B1) + wide[1:-1] * np.uint32(0x85EBCA77) + wide[2:] * np.uint32(0xC2B2AE3D))
    return (mixed ^ (mixed >> np.uint32(15))) & np.uint32(BUCKETS - 1)


def fit_line(rows: np.ndarray, signs: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Weights and intercept of a linear support vector machine with squared hinge loss.

    Newton steps in the dual: solve for the rows within the margin until they
    stay the same.
    """
    inner = rows @ rows.T + 1.0
    active = np.ones(len(rows), bool)
    for _ in range(50):
        alpha = np.zeros(len(rows))
        own = inner[np.ix_(active, active)] + penalty * np.eye(int(active.sum()))
        alpha[active] = np.linalg.solve(own, signs[active])
        inside = signs * (inner @ alpha) < 1
        if np.array_equal(inside, active) or not inside.any():
            break
        active = inside
    return np.append(rows.T @ alpha, alpha.sum())


class Duels:
    """Chooses among classes by a line between each two of them."""

    def __init__(self, rows: np.ndarray, labels: np.ndarray):
        self.classes = sorted(set(labels.tolist()))
        self.pairs = list(combinations(range(len(self.classes)), 2))
        self.lines = np.zeros((len(self.pairs), rows.shape[1] + 1))
        for k, (a, b) in enumerate(self.pairs):
            own = np.isin(labels, [self.classes[a], self.classes[b]])
            self.lines[k] = fit_line(rows[own], np.where(labels[own] == self.classes[a], 1.0, -1.0))

    def shares(self, margins: np.ndarray) -> np.ndarray:
        """For each row the probability of each class, from the margins of all duels."""
        won = np.zeros((len(margins), len(self.classes)))
        for (a, b), margin in zip(self.pairs, margins.T, strict=True):
            chance = 1 / (1 + np.exp(-STEEP * np.clip(margin, -20, 20)))
            won[:, a] += chance
            won[:, b] += 1 - chance
        return won / won.sum(axis=1, keepdims=True) if self.pairs else np.ones_like(won)


class LanguageModel:
    """Duels between families and within each family, over trigram frequencies."""

    def __init__(self, counts: np.ndarray, languages: np.ndarray):
        rows = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
        # How much likelier each trigram is in each language than among all trigrams alike.
        self.languages = sorted(set(languages.tolist()))
        common = np.stack([rows[languages == x].mean(axis=0) for x in self.languages])
        self.likelier = np.log((common * BUCKETS + 0.05) / 1.05).astype(np.float32)
        self.scale = (rows.std(axis=0) + 1e-4) * np.sqrt(BUCKETS)
        self.mean = rows.mean(axis=0)
        rows = (rows - self.mean) / self.scale
        families = np.array([FAMILY_OF.get(x, x) for x in languages])
        self.family = Duels(rows, families)
        self.within = [Duels(rows[families == f], languages[families == f]) for f in self.family.classes]
        lines = np.concatenate([d.lines for d in (self.family, *self.within)])
        self.weights = (lines[:, :-1] / self.scale).astype(np.float32)
        self.offsets = lines[:, -1] - (lines[:, :-1] / self.scale) @ self.mean

    def predict(self, data: np.ndarray, offsets: np.ndarray) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, its probability and the evidence for it, for each text."""
        buckets = trigrams(data)
        size = np.maximum(np.diff(offsets) - 2, 0)
        margins = np.zeros((len(size), len(self.offsets)))
        for k, weights in enumerate(self.weights):
            sums = np.concatenate([[0.0], np.cumsum(weights[buckets], dtype=np.float64)])
            margins[:, k] = (sums[offsets[:-1] + size] - sums[offsets[:-1]]) / np.maximum(size, 1) + self.offsets[k]
        at = len(self.family.pairs)
        families = self.family.shares(margins[:, :at])
        chosen, score = families.argmax(axis=1), families.max(axis=1)
        names = np.empty(len(size), object)
        for k, duels in enumerate(self.within):
            own = np.flatnonzero(chosen == k)
            shares = duels.shares(margins[own, at:at + len(duels.pairs)])
            at += len(duels.pairs)
            names[own] = np.array(duels.classes, object)[shares.argmax(axis=1)]
            score[own] *= shares.max(axis=1)
        place = np.array([self.languages.index(x) for x in names], np.int32)
        prose = PROSE[np.concatenate([data, np.zeros(2, np.uint8)])]
        likelier = self.likelier[np.repeat(place, np.diff(offsets)), buckets] * (prose[:-2] & prose[1:-1] & prose[2:])
        sums = np.concatenate([[0.0], np.cumsum(likelier, dtype=np.float64)])
        return names.tolist(), score, sums[offsets[:-1] + size] - sums[offsets[:-1]]


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        data, offsets = text_bytes(pc.utf8_lower(batch.column("text")))
        buckets = trigrams(data)
        rows = [np.bincount(buckets[a:max(a, b - 2)], minlength=BUCKETS).astype(np.float32).tobytes()
                for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array(rows, pa.binary())], names=["lang", "counts"])


def fit_languages(labelled: DataFrame, rows_per_language: int = 300) -> LanguageModel | None:
    """Learn from ``labelled`` (doc_id, text, lang): up to ``rows_per_language`` documents of each language.

    They are those with the smallest hashes of doc_id.  Rows without a
    language, letters or doc_id are left out; without any row there is no model.
    """
    usable = labelled.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    ids = usable.filter("doc_id is not null").select("lang", "doc_id", F.xxhash64("doc_id").alias("hash"))
    chosen = least_of_each(ids, "lang", rows_per_language).select("doc_id").distinct()
    rows = (usable.join(F.broadcast(chosen), "doc_id").select("lang", F.col("text").cast("string").alias("text"))
            .mapInArrow(_counts, "lang string, counts binary").orderBy("lang", F.xxhash64("counts")).collect())
    if not rows:
        return None
    return LanguageModel(np.stack([np.frombuffer(r.counts, np.float32) for r in rows]).astype(float), np.array([r.lang for r in rows], object))


def identify_languages(docs: DataFrame, model: LanguageModel | None, rest: bool = False) -> DataFrame:
    """doc_id, lang_pred, score (0 to 1) and evidence for every row of ``docs`` (doc_id, text).

    ``und`` with score 0 stands for a text that is null or has no letters, and
    for any text when there is no model.  Ties go to the first name in order.
    Repeated rows and null ids return as they are.

    ``evidence`` tells whether the text is in that language at all: how many
    times likelier (as a natural logarithm) its letters are there than if drawn
    at random.  Far below 0 it is in no known language; short texts
    give little evidence either way.

    With ``rest``, the text and all other columns return too (see ``own_columns``).
    """
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    held = docs.sparkSession.sparkContext.broadcast(model)
    own = own_columns(docs, rest).withColumn("lettered", lettered)
    kept = [c for c in own.columns if c != "lettered" and (rest or c != "text")]

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            names, score, evidence = ["und"] * batch.num_rows, np.zeros(batch.num_rows), np.zeros(batch.num_rows)
            if held.value is not None:
                names, score, evidence = held.value.predict(*text_bytes(pc.utf8_lower(batch.column("text"))))
                known = batch.column("lettered").to_numpy(zero_copy_only=False)
                names = [n if k else "und" for n, k in zip(names, known, strict=True)]
                score, evidence = np.where(known, score, 0.0), np.where(known, evidence, 0.0)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(names, pa.string()), pa.array(score), pa.array(evidence)],
                                             names=[*kept, "lang_pred", "score", "evidence"])

    text = ", text string" if rest else ""
    return own.mapInArrow(predict, with_rest(f"doc_id bigint{text}, lang_pred string, score double, evidence double", own, after=2))
