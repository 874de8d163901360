"""Near-duplicate vectors against all pairs."""

import numpy as np
import pytest

from basketworth.llm import near_vectors


@pytest.mark.parametrize("block", [2048, 40])
def test_near_vectors_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(near_vectors, "BLOCK", block)
    random = np.random.default_rng(block)
    base = random.standard_normal((300, 16))
    near = base[random.integers(0, 6, 250)] + random.standard_normal((250, 16)) * 0.15
    vectors = np.concatenate([base, near, near[:30], near[:30] * 2, 1e30 * base[:3]]).astype(np.float32)
    ids = [int(k) for k in random.permutation(5000)[:len(vectors)]]
    odd = [(9001, None), (9002, [0.0] * 16), (9003, [float("nan")] * 16), (9004, [1.0]), (9005, []), (9006, [None] * 16), (None, None)]
    table = spark.createDataFrame([(i, v.tolist(), 1) for i, v in zip(ids, vectors, strict=True)] + [(i, v, 2) for i, v in odd],
                                  "vec_id bigint, embedding array<float>, node int").repartition(5)
    rows = vectors.astype(float)
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    cosines = rows @ rows.T
    linked = cosines >= 0.9
    group = np.array(ids)
    for _ in range(50):
        group = np.where(linked, group, 10_000).min(axis=1)
    expected = {i: (int(n) - 1, int(g)) for i, n, g in zip(ids, linked.sum(axis=1), group, strict=True)}
    expected |= {i: (0, i) for i, _ in odd}
    got = near_vectors.near_vectors(table, recall=1 - 1e-9, bucket_rows=20).collect()
    assert len(got) == len(expected)
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == expected


def test_no_vectors_have_no_links(spark):
    none = spark.createDataFrame([(1, None)], "vec_id bigint, embedding array<double>")
    assert [tuple(r) for r in near_vectors.near_vectors(none).collect()] == [(1, 0, 1)]
    assert near_vectors.near_vectors(none.limit(0)).count() == 0
