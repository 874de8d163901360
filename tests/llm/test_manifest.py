"""The Merkle manifest against trees that are built level by level."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from basketworth.llm import manifest

H = lambda text: sha256(text.encode()).hexdigest()


def tree(nodes):
    """The root, and for each node the digests beside its path."""
    proofs, own = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for k, at in enumerate(own):
            run = range(at // 8 * 8, min(at // 8 * 8 + 8, len(nodes)))
            proofs[k].append("".join(nodes[j] for j in run if j != at))
            own[k] = at // 8
        nodes = [H("".join(nodes[k:k + 8])) for k in range(0, len(nodes), 8)]
    return nodes[0], ["".join(p) for p in proofs]


def row_digest(row):
    return H("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


@pytest.mark.parametrize("counts", [{"en": 4700, None: 9, "fr": 513, "zz": 1}, {"en": 1}, {f"l{k:02}": 1 + k % 9 for k in range(20)}])
def test_manifest_equals_a_plain_tree(spark, counts):
    rows = [(k, f"Text {k} é" if k % 7 else None, lang) for lang, n in counts.items() for k in range(n)]
    rows = [(7 * i, text, lang) for i, (_, text, lang) in enumerate(rows)]
    leaves = {lang: [row_digest(r) for r in rows if r[2] == lang] for lang in counts}
    names = sorted(counts, key=lambda x: (x is not None, x))
    trees = {lang: tree(leaves[lang]) for lang in names}
    root, above = tree([trees[lang][0] for lang in names])
    expected = {}
    for lang, over in zip(names, above, strict=True):
        own = [r[0] for r in rows if r[2] == lang]
        expected |= {i: (leaf, trees[lang][0], root, H(p + over)) for i, leaf, p in zip(own, leaves[lang], trees[lang][1], strict=True)}
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string").repartition(4)
    altered = docs.withColumn("text", F.when(F.col("doc_id") % 2 == 0, F.lower("text")).otherwise(F.col("text")))
    got = manifest.verified_digests(docs, altered, ["doc_id", "text", "lang"]).collect()
    assert {r.doc_id: (r.leaf, r.subroot, r.root, r.proof_sha256) for r in got} == expected
    changed = {i for i, text, _ in rows if i % 2 == 0 and text}
    assert all(r.verified == (r.doc_id not in changed) == (r.folded_root == root) for r in got)


def test_log_places_are_gapless():
    for leaves in (1, 2, 8, 9, 64, 65, 511, 512):
        height = manifest._height(leaves)
        places = [manifest.place_in_log(level, k, leaves, height) for level in range(height + 1) for k in range(-(-leaves // 8**level))]
        assert sorted(places) == list(range(len(places)))


def test_odd_documents(spark):
    schema = "doc_id bigint, text string, lang string, tree int, leaf string"
    rows = [(None, "a", "en", 1, "x"), (None, "b", "en", 1, "x"), (5, "c", None, 1, "x"), (5, "c", None, 1, "x"), (5, "d", "fr", 1, None)]
    docs = spark.createDataFrame(rows, schema)
    built = manifest.build(docs)
    assert manifest.verify(built, docs).filter("verified").count() == 5
    now = spark.createDataFrame([(5, "changed", None, 1, "x"), (6, "new", "en", 1, "x"), (None, "a", "en", 1, "x")], schema)
    assert {(r.doc_id, r.leaf is None, r.verified) for r in manifest.verify(built, now).collect()} == {(5, False, False), (6, True, False), (None, False, True)}
    empty = manifest.build(docs.limit(0))
    assert empty.root is None and manifest.verify(empty, docs.limit(0)).count() == 0
    assert manifest.verify(empty, docs).filter("verified").count() == 0
