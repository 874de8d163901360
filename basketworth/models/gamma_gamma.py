"""Gamma-Gamma spend model (Fader, Hardie and Lee, 2005).

Each purchase amount of a customer is Gamma(p, ν) with ν ~ Gamma(q, γ), so
for x repeat purchases with mean amount m:

    ln L = lnΓ(px+q) − lnΓ(px) − lnΓ(q) + q ln γ + (px−1) ln m + px ln x
           − (px+q) ln(γ + x m)

    E[M | x, m] = p (γ + x m) / (p x + q − 1)

The population mean p γ / (q − 1) exists only when q > 1; fits with q <= 1
are flagged.  Fitting mirrors the BG/NBD fit: one aggregate per Newton step.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketworth.functions.special import lgamma, np_digamma, np_lgamma, np_trigamma
from basketworth.models.optimize import FitResult, newton_log_fit
from basketworth.session import cut_lineage

PARAMETERS = ("p", "q", "gamma")


def _c(v) -> Column:
    return v if isinstance(v, Column) else F.lit(float(v))


def expected_average_spend(x, m, p, q, gamma) -> Column:
    """E[M | x, m]: expected amount per future purchase."""
    x, m, p, q, gamma = (_c(v) for v in (x, m, p, q, gamma))
    return p * (gamma + x * m) / (p * x + q - F.lit(1.0))


def log_likelihood(x, m, p, q, gamma) -> Column:
    x, m, p, q, gamma = (_c(v) for v in (x, m, p, q, gamma))
    px = p * x
    return (lgamma(px + q) - lgamma(px) - lgamma(q) + q * F.log(gamma)
            + (px - F.lit(1.0)) * F.log(m) + px * F.log(x) - (px + q) * F.log(gamma + x * m))


def _row_terms(rows: DataFrame) -> tuple[DataFrame, list[str]]:
    """Per customer: −(px+q) ln(γ + x m) and its derivatives (the only parameter-coupled row part)."""
    stage1 = ["CAST(x AS DOUBLE) AS xd", "p_p AS p", "p_q AS q", "p_gamma + CAST(x AS DOUBLE) * m AS gxm"]
    stage2 = [
        "-(p * xd + q) * ln(gxm) AS d0",
        "-xd * ln(gxm) AS d1",
        "-ln(gxm) AS d2",
        "-(p * xd + q) / gxm AS d3",
        "0.0 AS d4", "0.0 AS d5",
        "-xd / gxm AS d6",
        "0.0 AS d7",
        "-1.0 / gxm AS d8",
        "(p * xd + q) / (gxm * gxm) AS d9",
    ]
    return rows.selectExpr(*stage1).selectExpr(*stage2), [f"d{i}" for i in range(10)]


def _fixed_terms(x: np.ndarray, n: np.ndarray, sums: dict, theta) -> np.ndarray:
    """The rest of Σ ln L and its derivatives: log-gamma parts on the frequency histogram
    plus parameter-free sums (Σ x ln m, Σ ln m, Σ x ln x) precomputed once."""
    p, q, g = (float(v) for v in theta)
    big_n = float(n.sum())
    px = p * x
    f = (float(np.dot(n, np_lgamma(px + q) - np_lgamma(px))) - big_n * float(np_lgamma(q))
         + big_n * q * np.log(g) + p * sums["x_ln_m"] - sums["ln_m"] + p * sums["x_ln_x"])
    gp = float(np.dot(n, x * (np_digamma(px + q) - np_digamma(px)))) + sums["x_ln_m"] + sums["x_ln_x"]
    gq = float(np.dot(n, np_digamma(px + q))) - big_n * float(np_digamma(q)) + big_n * np.log(g)
    gg = big_n * q / g
    hpp = float(np.dot(n, x * x * (np_trigamma(px + q) - np_trigamma(px))))
    hpq = float(np.dot(n, x * np_trigamma(px + q)))
    hqq = float(np.dot(n, np_trigamma(px + q))) - big_n * float(np_trigamma(q))
    hqg = big_n / g
    hgg = -big_n * q / (g * g)
    return np.array([f, gp, gq, gg, hpp, hpq, 0.0, hqq, hqg, hgg])


def _unpack(values) -> np.ndarray:
    h = np.zeros((3, 3))
    k = 0
    for i in range(3):
        for j in range(i, 3):
            h[i, j] = h[j, i] = values[k]
            k += 1
    return h


def penalised_objective(rows: DataFrame, penalizer: float):
    """Closure computing (objective, gradient, Hessian) with one aggregate per call."""
    spark = rows.sparkSession
    schema = ", ".join(f"p_{name} double" for name in PARAMETERS)
    xd, m = F.col("x").cast("double"), F.col("m")
    fixed = rows.agg(F.sum(xd * F.log(m)).alias("x_ln_m"), F.sum(F.log(m)).alias("ln_m"),
                     F.sum(xd * F.log(xd)).alias("x_ln_x")).first().asDict()
    # customers per distinct frequency: bounded by the number of purchase days
    hist = rows.groupBy("x").agg(F.count(F.lit(1)).alias("n")).collect()
    hist_x = np.array([h["x"] for h in hist], float)
    hist_n = np.array([h["n"] for h in hist], float)
    total = float(hist_n.sum())

    def evaluate(theta):
        params = F.broadcast(spark.createDataFrame([tuple(float(v) for v in theta)], schema))
        frame, names = _row_terms(rows.crossJoin(params))
        res = frame.agg(*[F.sum(d).alias(d) for d in names]).first()
        vals = (np.array([res[d] for d in names], float) + _fixed_terms(hist_x, hist_n, fixed, theta)) / total
        theta = np.asarray(theta, float)
        f = -vals[0] + penalizer * float(np.sum(theta ** 2))
        g = -vals[1:4] + 2 * penalizer * theta
        h = -_unpack(vals[4:]) + 2 * penalizer * np.eye(3)
        if not np.isfinite(f):
            f = np.inf
        return f, g, h

    return evaluate


@dataclass
class GammaGammaModel:
    p: float
    q: float
    gamma: float
    converged: bool
    households: int
    fit: FitResult | None = None

    @property
    def params(self) -> tuple[float, float, float]:
        return self.p, self.q, self.gamma

    @property
    def mean_exists(self) -> bool:
        """The population mean spend p γ / (q − 1) exists only for q > 1."""
        return self.q > 1

    def parameters_frame(self, spark: SparkSession) -> DataFrame:
        rows = [(n, float(v), bool(self.converged)) for n, v in zip(PARAMETERS, self.params)]
        return spark.createDataFrame(rows, "parameter string, value double, converged boolean")


def fit_gamma_gamma(rfm: DataFrame, penalizer: float = 0.1, start: float = 0.1,
                    bounds: tuple[float, float] = (-12.0, 12.0)) -> GammaGammaModel:
    """Penalised maximum likelihood on households with x > 0 and m > 0."""
    parallelism = rfm.sparkSession.sparkContext.defaultParallelism
    rows = cut_lineage(rfm.where((F.col("frequency") > 0) & (F.col("monetary_value") > 0))
                       .select(F.col("frequency").alias("x"), F.col("monetary_value").alias("m"))
                       .repartition(parallelism))
    n = rows.count()
    result = newton_log_fit(penalised_objective(rows, penalizer), np.full(3, start),
                            lower=bounds[0], upper=bounds[1])
    p, q, g = result.theta
    return GammaGammaModel(p=float(p), q=float(q), gamma=float(g), converged=result.converged,
                           households=int(n), fit=result)


def gamma_gamma_objective(rfm: DataFrame, p: float, q: float, gamma: float,
                          penalizer: float = 0.1) -> DataFrame:
    """households, mean ln L and the penalised objective at given parameters."""
    ll = log_likelihood(F.col("frequency").cast("double"), F.col("monetary_value"), p, q, gamma)
    pen = penalizer * (p * p + q * q + gamma * gamma)
    return rfm.agg(F.count(F.lit(1)).alias("households"),
                   F.avg(ll).alias("mean_log_likelihood")).select(
        "households", "mean_log_likelihood",
        (-F.col("mean_log_likelihood") + F.lit(pen)).alias("objective"))
