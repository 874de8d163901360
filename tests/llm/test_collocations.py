"""Phrase mining against plain counting of every phrase."""

import random
import re
from collections import Counter, defaultdict

from basketworth.llm import collocations


def plain(texts, least, top):
    counts, rows = defaultdict(Counter), []
    for text, lang in texts:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            for k in range(len(words)):
                for size in range(1, min(8, len(words) - k) + 1):
                    counts[lang or "und"][tuple(words[k:k + size])] += 1
    for lang, own in counts.items():
        n = sum(c for p, c in own.items() if len(p) == 1)
        held = {p: c for p, c in own.items() if 2 <= len(p) <= 4 and c >= least}
        found = []
        for p, a in held.items():
            inside = any(len(q) > len(p) and 100 * c >= 80 * a and any(q[k:k + len(p)] == p for k in range(len(q))) for q, c in held.items())
            if not inside:
                score, _, l, r = min((2000000 * a // (own[p[:k]] + own[p[k:]]), k, own[p[:k]], own[p[k:]]) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), l, r))
        rows += [(lang, k + 1, p.decode(), -a, l, r, n, -s) for k, (s, a, p, l, r) in enumerate(sorted(found)[:top])]
    return sorted(rows)


def test_phrases_equal_plain_counts(spark):
    random.seed(2)
    vocabulary = ["New", "york", "CITY", "of", "the", "éclair", "a\x01b", "a", "b", "\x00", "st.", "x,", "y\n", "of the", "new\tYork city"]
    texts = [(" ".join(random.choices(vocabulary, k=random.randrange(0, 60))), random.choice(["en", "fr", None])) for _ in range(150)]
    texts += [(None, "en"), ("", None), ("\n,", "fr"), ("same words again and again " * 300, "en"), *[("new york city hall", "en")] * 12]
    docs = spark.createDataFrame([(t, lang, "x") for t, lang in texts], "text string, lang string, phrase string").repartition(3)
    for ranges, top in ((250_000, 2000), (60, 25)):
        got = collocations.phrase_counts(docs, 6, range_rows=ranges)
        assert got.groupBy("lang", "phrase").count().filter("count > 1").isEmpty()
        assert sorted(map(tuple, collocations.collocations(docs, 6, top, range_rows=ranges).collect())) == plain(texts, 6, top)


def test_no_texts_give_no_phrases(spark):
    none = spark.createDataFrame([(None, "en")], "text string, lang string")
    assert collocations.collocations(none).count() == 0
    assert collocations.collocations(none.limit(0)).count() == 0
