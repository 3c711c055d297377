"""Correlation statistics as aggregate expressions, plus the Student-t
p-value (the only step that needs numeric code outside Spark SQL)."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from vulnlake.workers import ship_package


def pearson(x: str, y: str) -> Column:
    """Sample Pearson correlation as an aggregate; NULL for a constant series.

    A series is constant when its minimum equals its maximum (a computed
    variance can be a tiny non-zero number for equal values); ``corr`` would
    raise there under ANSI mode. The ratio is taken with ``try_divide`` and
    clamped against rounding past +-1.
    """
    constant = (F.min(x) == F.max(x)) | (F.min(y) == F.max(y))
    r = F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y))
    return F.when(constant, F.lit(None).cast("double")).otherwise(
        F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))


def _betacf(a: np.ndarray, b: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Continued fraction of the regularised incomplete beta function,
    evaluated element-wise (modified Lentz's method)."""
    tiny = 1e-300
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c = np.ones_like(x)
    d = 1.0 - qab * x / qap
    d = np.where(np.abs(d) < tiny, tiny, d)
    d = 1.0 / d
    h = d.copy()
    for m in range(1, 301):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = np.where(np.abs(d) < tiny, tiny, d)
        c = 1.0 + aa / c
        c = np.where(np.abs(c) < tiny, tiny, c)
        d = 1.0 / d
        h = h * d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = np.where(np.abs(d) < tiny, tiny, d)
        c = 1.0 + aa / c
        c = np.where(np.abs(c) < tiny, tiny, c)
        d = 1.0 / d
        delta = d * c
        h = h * delta
        if np.all(np.abs(delta - 1.0) < 3e-16):
            break
    return h


def betainc(a: np.ndarray, b: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Regularised incomplete beta function I_x(a, b), element-wise."""
    from math import lgamma
    lg = np.vectorize(lgamma)
    x = np.clip(x, 0.0, 1.0)
    out = np.zeros_like(x)
    inner = (x > 0) & (x < 1)
    out[x >= 1] = 1.0
    if inner.any():
        ai, bi, xi = a[inner], b[inner], x[inner]
        front = np.exp(lg(ai + bi) - lg(ai) - lg(bi) + ai * np.log(xi) + bi * np.log1p(-xi))
        direct = xi < (ai + 1.0) / (ai + bi + 2.0)
        res = np.empty_like(xi)
        if direct.any():
            res[direct] = front[direct] * _betacf(ai[direct], bi[direct], xi[direct]) / ai[direct]
        if (~direct).any():
            nd = ~direct
            res[nd] = 1.0 - front[nd] * _betacf(bi[nd], ai[nd], 1.0 - xi[nd]) / bi[nd]
        out[inner] = res
    return out


def t_test_p_values(r: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Two-sided p-value of a correlation ``r`` over ``n`` pairs, from
    Student's t with ``n - 2`` degrees of freedom; NaN where undefined."""
    r = np.asarray(r, dtype=float)
    n = np.asarray(n, dtype=float)
    df = n - 2.0
    out = np.full_like(r, np.nan)
    ok = ~np.isnan(r) & (df > 0)
    perfect = ok & (np.abs(r) >= 1.0)
    out[perfect] = 0.0
    rest = ok & ~perfect
    if rest.any():
        rr, dd = r[rest], df[rest]
        t2 = rr * rr * dd / (1.0 - rr * rr)
        out[rest] = betainc(dd / 2.0, np.full_like(dd, 0.5), dd / (dd + t2))
    return out


def _p_value_batch(r: pd.Series, n: pd.Series) -> pd.Series:
    p = t_test_p_values(r.astype("float64").to_numpy(na_value=np.nan),
                        n.astype("float64").to_numpy(na_value=np.nan))
    return pd.Series(p).where(~np.isnan(p), None)


def correlation_p_value(r: Column, n: Column) -> Column:
    """Arrow-batched p-value of :func:`t_test_p_values` (NULL where undefined)."""
    from pyspark.sql import SparkSession
    active = SparkSession.getActiveSession()
    if active is not None:
        ship_package(active)
    return pandas_udf(_p_value_batch, "double")(r, n)
