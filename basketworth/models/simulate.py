"""Simulation of customers from the BG/NBD and Gamma-Gamma models.

Random numbers come from a counter-based generator: every draw is a
SplitMix64 hash of (household key, seed, stream number), so a household's
simulated history depends only on its key and the seed -- not on
partitioning, batch boundaries or task retries, which matters when a lost
executor recomputes a partition.  Draws are vectorised over an Arrow batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEED = 2005
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_M1 = np.uint64(0xBF58476D1CE4E5B9)
_M2 = np.uint64(0x94D049BB133111EB)


def _mix(z: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        z = (z ^ (z >> np.uint64(30))) * _M1
        z = (z ^ (z >> np.uint64(27))) * _M2
    return z ^ (z >> np.uint64(31))


def uniform(keys: np.ndarray, seed: int, stream: int) -> np.ndarray:
    """Uniform (0, 1) draws, one per key, for one stream number."""
    with np.errstate(over="ignore"):
        z = (keys.astype(np.uint64) * _GOLDEN + np.uint64(seed) * _M1
             + np.uint64(stream) * _M2)
    bits = _mix(_mix(z)) >> np.uint64(11)
    return (bits.astype(np.float64) + 0.5) / float(1 << 53)


def normal(keys: np.ndarray, seed: int, stream: int) -> np.ndarray:
    u1 = uniform(keys, seed, stream)
    u2 = uniform(keys, seed, stream + 1)
    return np.sqrt(-2.0 * np.log(u1)) * np.cos(2.0 * np.pi * u2)


#: Added to the seed of the boost, which so never meets the numbers of an attempt.
BOOST_SEED = 1_000_003


def gamma(shape: np.ndarray, keys: np.ndarray, seed: int, stream: int) -> np.ndarray:
    """Gamma(shape, 1) draws by Marsaglia and Tsang (shape < 1 via the boost U^(1/shape))."""
    shape = np.broadcast_to(np.asarray(shape, float), keys.shape).copy()
    small = shape < 1
    a = np.where(small, shape + 1.0, shape)
    d = a - 1.0 / 3.0
    c = 1.0 / np.sqrt(9.0 * d)
    out = np.full(keys.shape, np.nan)
    todo = np.ones(keys.shape, bool)
    for i in count():
        idx = np.nonzero(todo)[0]
        if idx.size == 0:
            break
        k = keys[idx]
        x = normal(k, seed, stream + 3 * i)
        u = uniform(k, seed, stream + 3 * i + 2)
        v = (1.0 + c[idx] * x) ** 3
        ok = v > 0
        with np.errstate(invalid="ignore", divide="ignore"):
            accept = ok & (np.log(u) < 0.5 * x * x + d[idx] - d[idx] * v + d[idx] * np.log(np.where(ok, v, 1.0)))
        out[idx[accept]] = d[idx][accept] * v[accept]
        todo[idx[accept]] = False
    boost = uniform(keys, seed + BOOST_SEED, stream) ** (1.0 / np.where(small, shape, 1.0))
    return np.where(small, out * boost, out)


def simulate_bgnbd(keys: np.ndarray, T: np.ndarray, r: float, alpha: float, a: float, b: float,
                   seed: int = SEED) -> tuple[np.ndarray, np.ndarray]:
    """(x, t_x) over (0, T] for each customer: Poisson purchases, dropout after each."""
    lam = gamma(np.full(keys.shape, r), keys, seed, 10) / alpha
    g1 = gamma(np.full(keys.shape, a), keys, seed, 500)
    g2 = gamma(np.full(keys.shape, b), keys, seed, 1000)
    p = g1 / (g1 + g2)
    t = np.zeros(keys.shape)
    x = np.zeros(keys.shape, dtype=np.int64)
    t_x = np.zeros(keys.shape)
    active = np.ones(keys.shape, bool)
    k = 0
    while active.any():
        idx = np.nonzero(active)[0]
        kk = keys[idx]
        gap = -np.log(uniform(kk, seed, 2000 + 2 * k)) / lam[idx]
        t[idx] += gap
        within = t[idx] <= T[idx]
        hit = idx[within]
        x[hit] += 1
        t_x[hit] = t[hit]
        drop = uniform(kk, seed, 2001 + 2 * k) < p[idx]
        active[idx[~within | drop]] = False
        k += 1
    return x, t_x


def simulate_gamma_gamma(keys: np.ndarray, x: np.ndarray, p: float, q: float, gamma_: float,
                         seed: int = SEED) -> np.ndarray:
    """Mean of x purchase amounts: ν ~ Gamma(q, rate γ), amounts ~ Gamma(p, rate ν)."""
    nu = gamma(np.full(keys.shape, q), keys, seed, 3000) / gamma_
    total = gamma(p * x.astype(float), keys, seed, 4000) / nu
    return total / x


def bgnbd_sample(rfm: DataFrame, params, seed: int = SEED) -> DataFrame:
    """Stand-in (frequency, recency, T) per household: simulated x and t_x, observed T."""
    r, alpha, a, b = params

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys = batch["household_key"].to_numpy(dtype=np.int64)
            T = batch["T"].to_numpy(dtype=float)
            x, t_x = simulate_bgnbd(keys, T, r, alpha, a, b, seed)
            yield pd.DataFrame({"household_key": keys, "frequency": x, "recency": t_x, "T": T})

    schema = "household_key bigint, frequency bigint, recency double, T double"
    return rfm.select("household_key", F.col("T").cast("double").alias("T")).mapInPandas(run, schema)


def gamma_gamma_sample(rfm: DataFrame, params, seed: int = SEED) -> DataFrame:
    """Stand-in (frequency, monetary_value) per household: observed x, simulated mean spend."""
    p, q, g = params

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys = batch["household_key"].to_numpy(dtype=np.int64)
            x = batch["frequency"].to_numpy(dtype=np.int64)
            m = simulate_gamma_gamma(keys, x, p, q, g, seed)
            yield pd.DataFrame({"household_key": keys, "frequency": x, "monetary_value": m})

    schema = "household_key bigint, frequency bigint, monetary_value double"
    return rfm.where(F.col("frequency") > 0).select("household_key", "frequency").mapInPandas(run, schema)
