"""Special functions as native Column expressions (and their NumPy twins).

Spark has no log-gamma.  Likelihoods of the purchase and spend models need
lnΓ, its derivative ψ (digamma) and ψ' (trigamma) per customer, so they are
built here from the argument shift ``Γ(z) = Γ(z + 8) / (z (z+1) ... (z+7))``
followed by the Stirling / asymptotic series at ``w = z + 8 >= 8``, which is
accurate to about 1e-14 for every positive argument.  The expressions stay
inside whole-stage code generation, so a likelihood pass is one plain
aggregate with no Python in the tasks.

``hyp2f1_series`` sums the Gauss hypergeometric series with a higher-order
``aggregate`` over a per-row ``sequence`` whose length is sized from ``z``.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_SHIFT = 8
_HALF_LOG_2PI = 0.5 * math.log(2.0 * math.pi)


def _lit(v) -> Column:
    return v if isinstance(v, Column) else F.lit(float(v))


def lgamma(z) -> Column:
    """ln Γ(z) for z > 0."""
    z = _lit(z)
    w = z + F.lit(float(_SHIFT))
    prod = z
    for k in range(1, _SHIFT):
        prod = prod * (z + F.lit(float(k)))
    inv = F.lit(1.0) / w
    inv2 = inv * inv
    series = inv * (F.lit(1 / 12) - inv2 * (F.lit(1 / 360) - inv2 * (F.lit(1 / 1260) - inv2 * (
        F.lit(1 / 1680) - inv2 * F.lit(1 / 1188)))))
    stirling = (w - F.lit(0.5)) * F.log(w) - w + F.lit(_HALF_LOG_2PI) + series
    return stirling - F.log(prod)


def digamma(z) -> Column:
    """ψ(z) = d/dz ln Γ(z) for z > 0."""
    z = _lit(z)
    w = z + F.lit(float(_SHIFT))
    shift_sum = F.lit(0.0)
    for k in range(_SHIFT):
        shift_sum = shift_sum + F.lit(1.0) / (z + F.lit(float(k)))
    inv = F.lit(1.0) / w
    inv2 = inv * inv
    series = inv2 * (F.lit(1 / 12) - inv2 * (F.lit(1 / 120) - inv2 * (F.lit(1 / 252) - inv2 * (
        F.lit(1 / 240) - inv2 * F.lit(1 / 132)))))
    return F.log(w) - F.lit(0.5) * inv - series - shift_sum


def trigamma(z) -> Column:
    """ψ'(z) for z > 0."""
    z = _lit(z)
    w = z + F.lit(float(_SHIFT))
    shift_sum = F.lit(0.0)
    for k in range(_SHIFT):
        t = z + F.lit(float(k))
        shift_sum = shift_sum + F.lit(1.0) / (t * t)
    inv = F.lit(1.0) / w
    inv2 = inv * inv
    series = inv * (F.lit(1.0) + inv * (F.lit(0.5) + inv * (F.lit(1 / 6) - inv2 * (
        F.lit(1 / 30) - inv2 * (F.lit(1 / 42) - inv2 * (F.lit(1 / 30) - inv2 * F.lit(5 / 66)))))))
    return series + shift_sum


def lgamma_sql(z: str) -> str:
    """SQL text for ln Γ(z), z > 0 (same construction as ``lgamma``)."""
    z = f"({z})"
    w = f"({z} + {_SHIFT}.0)"
    prod = " * ".join([z] + [f"({z} + {k}.0)" for k in range(1, _SHIFT)])
    inv = f"(1.0 / {w})"
    inv2 = f"({inv} * {inv})"
    series = (f"{inv} * ({1 / 12!r} - {inv2} * ({1 / 360!r} - {inv2} * ({1 / 1260!r} - {inv2} * "
              f"({1 / 1680!r} - {inv2} * {1 / 1188!r}))))")
    return f"(({w} - 0.5) * ln({w}) - {w} + {_HALF_LOG_2PI!r} + {series} - ln({prod}))"


def digamma_sql(z: str) -> str:
    """SQL text for ψ(z), z > 0."""
    z = f"({z})"
    w = f"({z} + {_SHIFT}.0)"
    shift_sum = " + ".join(f"1.0 / ({z} + {k}.0)" for k in range(_SHIFT))
    inv = f"(1.0 / {w})"
    inv2 = f"({inv} * {inv})"
    series = (f"{inv2} * ({1 / 12!r} - {inv2} * ({1 / 120!r} - {inv2} * ({1 / 252!r} - {inv2} * "
              f"({1 / 240!r} - {inv2} * {1 / 132!r}))))")
    return f"(ln({w}) - 0.5 * {inv} - {series} - ({shift_sum}))"


def trigamma_sql(z: str) -> str:
    """SQL text for ψ'(z), z > 0."""
    z = f"({z})"
    w = f"({z} + {_SHIFT}.0)"
    shift_sum = " + ".join(f"1.0 / (({z} + {k}.0) * ({z} + {k}.0))" for k in range(_SHIFT))
    inv = f"(1.0 / {w})"
    inv2 = f"({inv} * {inv})"
    series = (f"{inv} * (1.0 + {inv} * (0.5 + {inv} * ({1 / 6!r} - {inv2} * ({1 / 30!r} - {inv2} * "
              f"({1 / 42!r} - {inv2} * ({1 / 30!r} - {inv2} * {5 / 66!r}))))))")
    return f"({series} + ({shift_sum}))"


def np_lgamma(z):
    """NumPy ln Γ with the same construction (vectorised)."""
    z = np.asarray(z, dtype=float)
    w = z + _SHIFT
    prod = z.copy()
    for k in range(1, _SHIFT):
        prod = prod * (z + k)
    inv = 1.0 / w
    inv2 = inv * inv
    series = inv * (1 / 12 - inv2 * (1 / 360 - inv2 * (1 / 1260 - inv2 * (1 / 1680 - inv2 / 1188))))
    return (w - 0.5) * np.log(w) - w + _HALF_LOG_2PI + series - np.log(prod)


def np_digamma(z):
    """NumPy ψ(z), z > 0."""
    z = np.asarray(z, dtype=float)
    w = z + _SHIFT
    shift_sum = sum(1.0 / (z + k) for k in range(_SHIFT))
    inv2 = 1.0 / (w * w)
    series = inv2 * (1 / 12 - inv2 * (1 / 120 - inv2 * (1 / 252 - inv2 * (1 / 240 - inv2 / 132))))
    return np.log(w) - 0.5 / w - series - shift_sum


def np_trigamma(z):
    """NumPy ψ'(z), z > 0."""
    z = np.asarray(z, dtype=float)
    w = z + _SHIFT
    shift_sum = sum(1.0 / ((z + k) * (z + k)) for k in range(_SHIFT))
    inv = 1.0 / w
    inv2 = inv * inv
    series = inv * (1.0 + inv * (0.5 + inv * (1 / 6 - inv2 * (1 / 30 - inv2 * (1 / 42 - inv2 * (
        1 / 30 - inv2 * 5 / 66))))))
    return series + shift_sum


def log_add_exp(a: Column, b: Column) -> Column:
    """ln(e^a + e^b) without overflow."""
    hi = F.greatest(a, b)
    lo = F.least(a, b)
    return hi + F.log1p(F.exp(lo - hi))


def hyp2f1_series(a: Column, b: Column, c: Column, z: Column) -> Column:
    """Gauss hypergeometric 2F1(a, b; c; z) for 0 <= z < 1 by direct summation.

    Terms follow u_0 = 1, u_(j+1) = u_j (a+j)(b+j) / ((c+j)(j+1)) z.  The
    number of terms grows as z approaches 1 (about 40 / -ln z beyond the
    point where the ratio starts to shrink), so keep z away from 1 by a
    transformation where the arguments allow it.
    """
    a, b, c, z = (_lit(v) for v in (a, b, c, z))
    ln_z = F.log(F.greatest(z, F.lit(1e-300)))
    one_minus_z = F.greatest(F.lit(1.0) - z, F.lit(1e-12))
    peak = F.greatest(F.abs(a), F.abs(b)) * z / one_minus_z
    tail = F.lit(40.0) / F.greatest(-ln_z, F.lit(1e-12))
    n_terms = (F.ceil(peak + tail) + F.lit(8)).cast("int")
    init = F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("total"))

    def step(acc: Column, j: Column) -> Column:
        jd = j.cast("double")
        term = acc["term"] * (a + jd) * (b + jd) / ((c + jd) * (jd + F.lit(1.0))) * z
        return F.struct(term.alias("term"), (acc["total"] + term).alias("total"))

    return F.aggregate(F.sequence(F.lit(0), n_terms - F.lit(1)), init, step, lambda acc: acc["total"])
