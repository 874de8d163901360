import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketworth.functions import special
from basketworth.models import bgnbd, gamma_gamma, simulate


def test_lgamma_family_matches_reference(spark):
    zs = [1e-3, 0.1, 0.5, 1.0, 2.5, 7.9, 30.0, 1234.5]
    df = spark.createDataFrame([(z,) for z in zs], "z double")
    got = df.select("z", special.lgamma(F.col("z")).alias("lg")).collect()
    for r in got:
        assert r["lg"] == pytest.approx(math.lgamma(r["z"]), rel=1e-12, abs=1e-12)
    euler = 0.5772156649015329
    one = spark.createDataFrame([(1.0, 0.5, 3.7)], "a double, h double, z double").select(
        special.digamma(F.col("a")).alias("dg1"), special.trigamma(F.col("a")).alias("tg1"),
        special.digamma(F.col("h")).alias("dgh"), special.trigamma(F.col("h")).alias("tgh"),
        (special.digamma(F.col("z") + 1) - special.digamma(F.col("z"))).alias("step"),
        (special.trigamma(F.col("z")) - special.trigamma(F.col("z") + 1)).alias("tstep")).first()
    assert one["dg1"] == pytest.approx(-euler, abs=1e-12)
    assert one["tg1"] == pytest.approx(math.pi ** 2 / 6, abs=1e-12)
    assert one["dgh"] == pytest.approx(-euler - 2 * math.log(2), abs=1e-12)
    assert one["tgh"] == pytest.approx(math.pi ** 2 / 2, abs=1e-12)
    assert one["step"] == pytest.approx(1 / 3.7, abs=1e-12)
    assert one["tstep"] == pytest.approx(1 / 3.7 ** 2, abs=1e-12)


# Known values from the BG/NBD formulas at r = 0.243, alpha = 4.414, a = 0.793, b = 2.426.
KNOWN = [(2, 30.43, 38.86, 39, 0.726579, 1.226028),
         (0, 0.0, 38.86, 39, 1.0, 0.195098),
         (500, 700.0, 710.0, 90, 0.353835, 21.265538)]


def test_probability_alive_and_expected_purchases(spark):
    params = (0.243, 4.414, 0.793, 2.426)
    df = spark.createDataFrame([tuple(float(v) for v in k[:4]) for k in KNOWN], "x double, tx double, T double, horizon double")
    got = df.select(bgnbd.probability_alive(F.col("x"), F.col("tx"), F.col("T"), *params).alias("p"),
                    bgnbd.expected_purchases(F.col("x"), F.col("tx"), F.col("T"), F.col("horizon"), *params)
                    .alias("e")).collect()
    for r, k in zip(got, KNOWN):
        assert r["p"] == pytest.approx(k[4], abs=1e-6)
        assert r["e"] == pytest.approx(k[5], abs=1e-6)


def test_expected_purchases_monotone_and_zero(spark):
    params = (1.2, 290.0, 0.8, 2.4)
    ts = [0, 1, 10, 30, 60, 90, 365, 2000]
    df = spark.createDataFrame([(3.0, 100.0, 400.0, float(t)) for t in ts], "x double, tx double, T double, horizon double")
    vals = [r["e"] for r in df.select(bgnbd.expected_purchases(
        F.col("x"), F.col("tx"), F.col("T"), F.col("horizon"), *params).alias("e")).collect()]
    assert vals[0] == 0
    assert all(b >= a for a, b in zip(vals, vals[1:]))


def test_expected_average_spend_known_value(spark):
    df = spark.createDataFrame([(2.0, 22.35)], "x double, m double")
    v = df.select(gamma_gamma.expected_average_spend(F.col("x"), F.col("m"), 6.25, 3.74, 15.44)).first()[0]
    assert v == pytest.approx(24.663714, abs=1e-6)


def _numeric_gradient(evaluate, theta, h=1e-6):
    g = np.zeros(len(theta))
    for i in range(len(theta)):
        up, down = np.array(theta, float), np.array(theta, float)
        up[i] += h * theta[i]
        down[i] -= h * theta[i]
        g[i] = (evaluate(up)[0] - evaluate(down)[0]) / (2 * h * theta[i])
    return g


def test_bgnbd_analytic_gradient_matches_numeric(spark):
    rows = spark.createDataFrame([(0, 0.0, 0.9, 3.0), (3, 0.4, 1.0, 1.0), (12, 0.8, 0.95, 2.0)],
                                 "x bigint, t_x double, T double, n double")
    evaluate = bgnbd.penalised_objective(rows, penalizer=0.1)
    theta = np.array([0.7, 0.9, 0.6, 1.3])
    f, g, h = evaluate(theta)
    assert g == pytest.approx(_numeric_gradient(evaluate, theta), rel=1e-4, abs=1e-6)
    hn = np.array([_numeric_gradient(lambda t: (evaluate(t)[1][i],), theta) for i in range(4)])
    assert h == pytest.approx(hn, rel=1e-3, abs=1e-5)


def test_gamma_gamma_analytic_gradient_matches_numeric(spark):
    rows = spark.createDataFrame([(1, 5.0), (4, 12.5), (9, 2.25)], "x bigint, m double")
    evaluate = gamma_gamma.penalised_objective(rows, penalizer=0.05)
    theta = np.array([3.0, 2.0, 5.0])
    f, g, h = evaluate(theta)
    assert g == pytest.approx(_numeric_gradient(evaluate, theta), rel=1e-4, abs=1e-6)


def test_simulation_is_keyed_not_positional():
    keys = np.arange(1000, 1100, dtype=np.int64)
    T = np.full(keys.shape, 300.0)
    x1, t1 = simulate.simulate_bgnbd(keys, T, 0.243, 4.414, 0.793, 2.426)
    x2, t2 = simulate.simulate_bgnbd(keys[::-1].copy(), T, 0.243, 4.414, 0.793, 2.426)
    assert np.array_equal(x1, x2[::-1]) and np.allclose(t1, t2[::-1])
    assert np.all((t1 >= 0) & (t1 <= T)) and np.all((x1 == 0) == (t1 == 0))


def test_parameter_recovery_without_penalty(spark):
    keys = np.arange(1, 6001, dtype=np.int64)
    T = 200.0 + (keys % 500).astype(float)
    x, t_x = simulate.simulate_bgnbd(keys, T, 0.243, 4.414, 0.793, 2.426, seed=7)
    rfm = spark.createDataFrame([(int(k), int(a), float(b), float(c)) for k, a, b, c in zip(keys, x, t_x, T)],
                                "household_key bigint, frequency bigint, recency double, T double")
    model = bgnbd.fit_bgnbd(rfm, penalizer=0.0)
    assert model.converged
    for est, true in zip(model.params, (0.243, 4.414, 0.793, 2.426)):
        assert est == pytest.approx(true, rel=0.3)


def test_value_segments_match_brute_force_banding(spark):
    from basketworth.operators import value
    rows = [(k, 3, 100, 400, 20.0) for k in (7, 3, 5)]                  # three tied households
    rows += [(10 + k, k % 9 + 1, 30 * (k % 11), 360, 5.0 + k) for k in range(20)]
    rows += [(40, 0, 0, 200, 0.0), (41, 12, 10, 500, 80.0)]             # one-time buyer; long silent buyer
    rfm = spark.createDataFrame(rows, "household_key bigint, frequency bigint, recency bigint, T bigint, "
                                      "monetary_value double")
    got = value.value_segments(rfm).toPandas().set_index("household_key").sort_index()
    scored = (value.with_probability_alive(value.discounted_clv(rfm)).toPandas()
              .set_index("household_key").sort_index())
    order = sorted(scored.index, key=lambda k: (-scored.loc[k, "predicted_clv_3mo"], k))
    n = len(order)
    for position, key in enumerate(order):
        row = got.loc[key]
        assert row["value_rank"] == position + 1
        assert row["value_band"] == position * 4 // n + 1
        alive = "active" if scored.loc[key, "probability_alive"] >= 0.5 else "at_risk"
        assert row["alive_band"] == alive
        assert row["segment"] == f"v{position * 4 // n + 1}_{alive}"
    assert got["value_band"].value_counts().sort_index().tolist() == [7, 6, 6, 6]
    assert [got.loc[k, "value_rank"] for k in (3, 5, 7)] == sorted(got.loc[k, "value_rank"] for k in (3, 5, 7))
    assert got.loc[40, "alive_band"] == "active" and got.loc[41, "alive_band"] == "at_risk"
