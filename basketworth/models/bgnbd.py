"""BG/NBD purchase-and-dropout model (Fader, Hardie and Lee, 2005).

Each customer buys as a Poisson process with rate λ ~ Gamma(r, α) and, after
every purchase, drops out with probability p ~ Beta(a, b).  Given repeat
frequency x, recency t_x and age T:

    ln L = lnΓ(r+x) − lnΓ(r) + r ln α + lnΓ(a+b) + lnΓ(b+x) − lnΓ(b) − lnΓ(a+b+x)
           + ln[(α+T)^−(r+x) + 1{x>0} a/(b+x−1) (α+t_x)^−(r+x)]

Scoring functions are Column expressions, so probability-alive and expected
purchases are plain projections.  Fitting is penalised maximum likelihood
(``-mean ln L + penalizer * sum(theta^2)``) with t_x and T divided by the
largest T.  Every Newton step is one aggregate over the distinct (x, t_x, T)
rows returning the log-sum-exp part of the objective, its gradient and its
Hessian; the log-gamma parts depend on a customer only through x and are
evaluated on the frequency histogram, whose length is bounded by the days of
history.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketworth.functions.special import (hyp2f1_series, lgamma, log_add_exp, np_digamma, np_lgamma,
                                           np_trigamma)
from basketworth.models.optimize import FitResult, newton_log_fit
from basketworth.session import cut_lineage

PARAMETERS = ("r", "alpha", "a", "b")


def _c(v) -> Column:
    return v if isinstance(v, Column) else F.lit(float(v))


def probability_alive(x, t_x, T_, r, alpha, a, b) -> Column:
    """P(customer still active | x, t_x, T); 1 when x = 0."""
    x, t_x, T_, r, alpha, a, b = (_c(v) for v in (x, t_x, T_, r, alpha, a, b))
    log_odds = (F.log(a) - F.log(b + x - F.lit(1.0))
                + (r + x) * (F.log(alpha + T_) - F.log(alpha + t_x)))
    return F.when(x == 0, F.lit(1.0)).otherwise(F.lit(1.0) / (F.lit(1.0) + F.exp(log_odds)))


def expected_purchases(x, t_x, T_, t, r, alpha, a, b) -> Column:
    """E[repeat purchases in the next t periods | x, t_x, T].

    Uses the Euler-transformed series
    ``(1-z)^(r+x) 2F1(r+x, b+x; c; z) = (1-z)^(a-1) 2F1(a+b-1-r, a-1; c; z)``
    with c = a+b+x-1, z = t/(α+T+t), whose terms shrink after a handful of
    steps even for very frequent buyers.
    """
    x, t_x, T_, t, r, alpha, a, b = (_c(v) for v in (x, t_x, T_, t, r, alpha, a, b))
    a_safe = F.when(F.abs(a - F.lit(1.0)) < F.lit(1e-9), F.lit(1.0 + 1e-9)).otherwise(a)
    c = a_safe + b + x - F.lit(1.0)
    z = t / (alpha + T_ + t)
    series = hyp2f1_series(a_safe + b - F.lit(1.0) - r, a_safe - F.lit(1.0), c, z)
    bracket = F.lit(1.0) - F.pow(F.lit(1.0) - z, a_safe - F.lit(1.0)) * series
    value = probability_alive(x, t_x, T_, r, alpha, a, b) * c / (a_safe - F.lit(1.0)) * bracket
    return F.when(t <= 0, F.lit(0.0)).otherwise(value)


def _lse_parts(x, t_x, T_, r, alpha, a, b):
    A = -(r + x) * F.log(alpha + T_)
    B = F.log(a) - F.log(F.when(x > 0, b + x - F.lit(1.0)).otherwise(F.lit(1.0))) \
        - (r + x) * F.log(alpha + t_x)
    return A, B


def log_likelihood(x, t_x, T_, r, alpha, a, b) -> Column:
    """Per-customer ln L."""
    x, t_x, T_, r, alpha, a, b = (_c(v) for v in (x, t_x, T_, r, alpha, a, b))
    A, B = _lse_parts(x, t_x, T_, r, alpha, a, b)
    lse = F.when(x > 0, log_add_exp(A, B)).otherwise(A)
    return (lgamma(r + x) - lgamma(r) + r * F.log(alpha) + lgamma(a + b) + lgamma(b + x)
            - lgamma(b) - lgamma(a + b + x) + lse)


_HESSIAN_INDEX = [(i, j) for i in range(4) for j in range(i, 4)]


def _row_terms(rows: DataFrame) -> DataFrame:
    """Per (x, t_x, T) row: the parts of ln L and its derivatives that need no special function.

    ``rows`` carries x, t_x, T, n and the parameter columns p_r, p_alpha,
    p_a, p_b (joined from a one-row frame, so the generated code is the same
    for every Newton step).  Expressions are SQL text; shared terms are
    projected first and referenced by name.
    """
    x = "CAST(x AS DOUBLE)"
    stage1 = [
        "n", f"{x} AS xd", "p_r AS r", "p_alpha AS al", "p_a AS pa", "p_b AS pb",
        "p_alpha + T AS alpha_plus_age", "p_alpha + t_x AS alpha_plus_recency",
        f"-(p_r + {x}) * ln(p_alpha + T) AS log_a_term",
        f"CASE WHEN x > 0 THEN ln(p_a) - ln(p_b + {x} - 1.0) - (p_r + {x}) * ln(p_alpha + t_x) END"
        " AS log_b_term",
        f"CASE WHEN x > 0 THEN p_b + {x} - 1.0 ELSE 1.0 END AS bx1",
    ]
    stage2 = [
        "*",
        "CASE WHEN xd > 0 THEN 1.0 / (1.0 + exp(log_a_term - log_b_term)) ELSE 0.0 END AS wb",
        "CASE WHEN xd > 0 THEN greatest(log_a_term, log_b_term) + "
        "ln(1.0 + exp(least(log_a_term, log_b_term) - greatest(log_a_term, log_b_term))) "
        "ELSE log_a_term END AS lse",
    ]
    rx = "(r + xd)"
    dA = ["-ln(alpha_plus_age)", f"-{rx} / alpha_plus_age", "0.0", "0.0"]
    dB = ["-ln(alpha_plus_recency)", f"-{rx} / alpha_plus_recency", "1.0 / pa", "-1.0 / bx1"]
    g_plain = ["ln(al)", "r / al", "0.0", "0.0"]
    d2A = {(0, 1): "-1.0 / alpha_plus_age", (1, 1): f"{rx} / (alpha_plus_age * alpha_plus_age)"}
    d2B = {(0, 1): "-1.0 / alpha_plus_recency",
           (1, 1): f"{rx} / (alpha_plus_recency * alpha_plus_recency)",
           (2, 2): "-1.0 / (pa * pa)", (3, 3): "1.0 / (bx1 * bx1)"}
    h_plain = {(0, 1): "1.0 / al", (1, 1): "-r / (al * al)"}
    stage3 = ["n", "r * ln(al) + lse AS d0"]
    for k in range(4):
        stage3.append(f"{g_plain[k]} + (1.0 - wb) * ({dA[k]}) "
                      f"+ CASE WHEN xd > 0 THEN wb * ({dB[k]}) ELSE 0.0 END AS d{1 + k}")
    for k, (i, j) in enumerate(_HESSIAN_INDEX, start=5):
        b_part = (f"CASE WHEN xd > 0 THEN wb * ({d2B.get((i, j), '0.0')}) + (1.0 - wb) * wb * "
                  f"(({dA[i]}) - ({dB[i]})) * (({dA[j]}) - ({dB[j]})) ELSE 0.0 END")
        stage3.append(f"{h_plain.get((i, j), '0.0')} + (1.0 - wb) * ({d2A.get((i, j), '0.0')}) "
                      f"+ {b_part} AS d{k}")
    return rows.selectExpr(*stage1).selectExpr(*stage2).selectExpr(*stage3)


def frequency_terms(x: np.ndarray, n: np.ndarray, theta) -> np.ndarray:
    """Σ_x n_x of the log-gamma parts of ln L, its gradient and Hessian (15 values).

    These depend on a customer only through x, so they are evaluated on the
    frequency histogram, whose length is bounded by the days of history.
    """
    r, _alpha, a, b = (float(v) for v in theta)
    lg = (np_lgamma(r + x) - np_lgamma(r) + np_lgamma(a + b) + np_lgamma(b + x) - np_lgamma(b)
          - np_lgamma(a + b + x))
    dg_r = np_digamma(r + x) - np_digamma(r)
    dg_ab = np_digamma(a + b) - np_digamma(a + b + x)
    dg_b = np_digamma(b + x) - np_digamma(b)
    tg_r = np_trigamma(r + x) - np_trigamma(r)
    tg_ab = np_trigamma(a + b) - np_trigamma(a + b + x)
    tg_b = np_trigamma(b + x) - np_trigamma(b)
    zero = np.zeros_like(lg)
    grads = [dg_r, zero, dg_ab, dg_ab + dg_b]
    hess = {(0, 0): tg_r, (2, 2): tg_ab, (2, 3): tg_ab, (3, 3): tg_ab + tg_b}
    parts = [lg, *grads, *[hess.get(ij, zero) for ij in _HESSIAN_INDEX]]
    return np.array([float(np.dot(n, v)) for v in parts])


def _derivative_frame(rows: DataFrame) -> tuple[DataFrame, list[str]]:
    """Rows of (n, d0..d14) whose weighted sums are the row parts of Σ ln L and its derivatives."""
    return _row_terms(rows), [f"d{i}" for i in range(5 + len(_HESSIAN_INDEX))]


def _unpack_hessian(values) -> np.ndarray:
    h = np.zeros((4, 4))
    k = 0
    for i in range(4):
        for j in range(i, 4):
            h[i, j] = h[j, i] = values[k]
            k += 1
    return h


def likelihood_rows(rfm: DataFrame, scale: float) -> DataFrame:
    """Distinct (x, t_x, T) with counts, times divided by ``scale``."""
    return (rfm.groupBy("frequency", "recency", "T").agg(F.count(F.lit(1)).alias("n"))
            .select(F.col("frequency").alias("x"),
                    (F.col("recency") / F.lit(float(scale))).alias("t_x"),
                    (F.col("T") / F.lit(float(scale))).alias("T"), F.col("n").cast("double")))


def penalised_objective(rows: DataFrame, penalizer: float):
    """Closure computing (objective, gradient, Hessian) with one aggregate per call."""

    spark = rows.sparkSession
    schema = ", ".join(f"p_{name} double" for name in PARAMETERS)
    # customers per distinct frequency: at most one row per day of history
    hist = rows.groupBy("x").agg(F.sum("n").alias("n")).collect()
    hist_x = np.array([h["x"] for h in hist], float)
    hist_n = np.array([h["n"] for h in hist], float)
    total = float(hist_n.sum())

    def evaluate(theta):
        params = F.broadcast(spark.createDataFrame([tuple(float(v) for v in theta)], schema))
        frame, names = _derivative_frame(rows.crossJoin(params))
        n = F.col("n")
        res = frame.agg(*[F.sum(n * F.col(d)).alias(d) for d in names]).first()
        row_sums = np.array([res[d] for d in names], float)
        vals = (row_sums + frequency_terms(hist_x, hist_n, theta)) / total
        theta = np.asarray(theta, float)
        f = -vals[0] + penalizer * float(np.sum(theta ** 2))
        g = -vals[1:5] + 2 * penalizer * theta
        h = -_unpack_hessian(vals[5:]) + 2 * penalizer * np.eye(4)
        if not np.isfinite(f):
            f = np.inf
        return f, g, h

    return evaluate


@dataclass
class BetaGeoModel:
    """Fitted parameters (alpha in days) and fit diagnostics."""

    r: float
    alpha: float
    a: float
    b: float
    converged: bool
    households: int
    fit: FitResult | None = None

    @property
    def params(self) -> tuple[float, float, float, float]:
        return self.r, self.alpha, self.a, self.b

    def summary(self, spark: SparkSession) -> DataFrame:
        """Coefficients, standard errors and 95% bounds."""
        coefs = np.array(self.params)
        se = [None] * 4
        if self.fit is not None:
            try:
                cov = np.linalg.inv(self.fit.hess_phi)
                diag = np.diag(cov)
                if np.all(diag > 0) and np.all(np.isfinite(diag)):
                    se = list(coefs * np.sqrt(diag / self.households))
            except np.linalg.LinAlgError:
                pass
        bound = self.fit.at_boundary if self.fit is not None else np.zeros(4, bool)
        rows = []
        for k, name in enumerate(PARAMETERS):
            s = None if se[k] is None else float(se[k])
            rows.append((name, float(coefs[k]), s,
                         None if s is None else float(coefs[k] - 1.96 * s),
                         None if s is None else float(coefs[k] + 1.96 * s), bool(bound[k])))
        schema = T.StructType([T.StructField("parameter", T.StringType()),
                               T.StructField("coef", T.DoubleType()),
                               T.StructField("se", T.DoubleType()),
                               T.StructField("lower", T.DoubleType()),
                               T.StructField("upper", T.DoubleType()),
                               T.StructField("at_boundary", T.BooleanType())])
        return spark.createDataFrame(rows, schema)

    def parameters_frame(self, spark: SparkSession) -> DataFrame:
        rows = [(n, float(v), bool(self.converged)) for n, v in zip(PARAMETERS, self.params)]
        return spark.createDataFrame(rows, "parameter string, value double, converged boolean")


def fit_bgnbd(rfm: DataFrame, penalizer: float = 0.15, start: float = 0.1,
              bounds: tuple[float, float] = (-12.0, 12.0)) -> BetaGeoModel:
    """Penalised maximum likelihood fit on an RFM table (frequency, recency, T)."""
    scale_row = rfm.agg(F.max("T").alias("s"), F.count(F.lit(1)).alias("n")).first()
    scale = float(scale_row["s"] or 1.0) or 1.0
    # every Newton step re-reads these rows: spread them over all cores
    parallelism = rfm.sparkSession.sparkContext.defaultParallelism
    rows = cut_lineage(likelihood_rows(rfm, scale).repartition(parallelism))
    result = newton_log_fit(penalised_objective(rows, penalizer), np.full(4, start),
                            lower=bounds[0], upper=bounds[1])
    r, alpha_scaled, a, b = result.theta
    return BetaGeoModel(r=float(r), alpha=float(alpha_scaled * scale), a=float(a), b=float(b),
                        converged=result.converged, households=int(scale_row["n"]), fit=result)


def bgnbd_objective(rfm: DataFrame, r: float, alpha: float, a: float, b: float,
                    penalizer: float = 0.15) -> DataFrame:
    """households, mean ln L and the penalised objective at given parameters (days)."""
    ll = log_likelihood(F.col("frequency").cast("double"), F.col("recency").cast("double"),
                        F.col("T").cast("double"), r, alpha, a, b)
    pen = penalizer * (r * r + alpha * alpha + a * a + b * b)
    return rfm.agg(F.count(F.lit(1)).alias("households"),
                   F.avg(ll).alias("mean_log_likelihood")).select(
        "households", "mean_log_likelihood",
        (-F.col("mean_log_likelihood") + F.lit(pen)).alias("objective"))
