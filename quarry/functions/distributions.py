"""Distribution tails as vectorised (Arrow-batched) column functions.

Spark SQL has no chi-square or normal distribution function.  These helpers run on small
result tables (one row per test or per distinct value), never on raw input rows.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _gamma_q(a: float, x: float) -> float:
    """Regularised upper incomplete gamma Q(a, x) by series (x < a + 1) or continued fraction."""
    if x is None or a is None or math.isnan(x) or math.isnan(a):
        return float("nan")
    if x <= 0:
        return 1.0
    if a <= 0:
        return 0.0
    ln_front = a * math.log(x) - x - math.lgamma(a)
    if x < a + 1:
        term = total = 1.0 / a
        ap = a
        for _ in range(10000):
            ap += 1
            term *= x / ap
            total += term
            if abs(term) < abs(total) * 1e-16:
                break
        return max(0.0, 1.0 - total * math.exp(ln_front))
    tiny = 1e-300
    b = x + 1 - a
    c = 1 / tiny
    d = 1 / b
    h = d
    for i in range(1, 10000):
        an = -i * (i - a)
        b += 2
        d = an * d + b
        d = tiny if abs(d) < tiny else d
        c = b + an / c
        c = tiny if abs(c) < tiny else c
        d = 1 / d
        delta = d * c
        h *= delta
        if abs(delta - 1) < 1e-16:
            break
    return math.exp(ln_front) * h


def chi2_sf_value(stat: float, dof: float) -> float:
    """Upper tail P(X > stat) of the chi-square distribution with ``dof`` degrees of freedom."""
    if dof <= 0:
        return float("nan")
    return _gamma_q(dof / 2.0, stat / 2.0)


@F.pandas_udf(T.DoubleType())
def chi2_sf(stat: pd.Series, dof: pd.Series) -> pd.Series:
    return pd.Series([chi2_sf_value(float(s), float(k)) if pd.notna(s) and pd.notna(k) else None
                      for s, k in zip(stat, dof)], dtype="float64")


@F.pandas_udf(T.DoubleType())
def normal_cdf(z: pd.Series) -> pd.Series:
    erf = np.vectorize(math.erf, otypes=[float])
    v = z.to_numpy(dtype="float64", na_value=np.nan)
    return pd.Series(0.5 * (1.0 + erf(v / math.sqrt(2.0))))


def _betacf(a: float, b: float, x: float) -> float:
    tiny = 1e-300
    qab, qap, qam = a + b, a + 1, a - 1
    c, d = 1.0, 1 - qab * x / qap
    d = tiny if abs(d) < tiny else d
    d = 1 / d
    h = d
    for m in range(1, 10000):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1 + aa * d
        d = tiny if abs(d) < tiny else d
        c = 1 + aa / c
        c = tiny if abs(c) < tiny else c
        d = 1 / d
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1 + aa * d
        d = tiny if abs(d) < tiny else d
        c = 1 + aa / c
        c = tiny if abs(c) < tiny else c
        d = 1 / d
        delta = d * c
        h *= delta
        if abs(delta - 1) < 1e-16:
            break
    return h


def beta_inc(a: float, b: float, x: float) -> float:
    """Regularised incomplete beta function I_x(a, b)."""
    if x <= 0:
        return 0.0
    if x >= 1:
        return 1.0
    front = math.exp(math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log(1 - x))
    if x < (a + 1) / (a + b + 2):
        return front * _betacf(a, b, x) / a
    return 1 - front * _betacf(b, a, 1 - x) / b


def t_two_sided_p(t: float, dof: float) -> float:
    """Two-sided p-value of Student's t statistic with ``dof`` (possibly fractional) degrees of freedom."""
    if t is None or dof is None or dof <= 0 or math.isnan(t):
        return float("nan")
    return beta_inc(dof / 2, 0.5, dof / (dof + t * t))


def kolmogorov_p(distance: float, n: int) -> float:
    """Chance that the empirical distribution of ``n`` values differs from the true one by ``distance`` or
    more: the limiting Kolmogorov distribution with its correction for finite ``n``."""
    x = math.sqrt(n) * distance
    x += 1 / (6 * math.sqrt(n)) + (x - 1) / (4 * n)
    if x < 0.18:  # the series needs ever more terms here, but the chance is 1 in double precision
        return 1.0
    return min(1.0, max(0.0, 2 * sum((-1) ** (k - 1) * math.exp(-2 * (k * x) ** 2) for k in range(1, 40))))
