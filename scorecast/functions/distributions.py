"""Student t tail probabilities, vectorised with NumPy for use in a pandas UDF.

The two-sided p-value of |t| at dof degrees of freedom is the regularized incomplete
beta I_x(dof/2, 1/2) with x = dof / (dof + t^2), evaluated by Lentz's continued fraction.
It runs once per tested column, after Spark has aggregated the data.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import sys

from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

# Ship this module's code with the UDF, so Python workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_EPS = 1e-15
_TINY = 1e-300


def _betacf(a: float, b: float, x: float) -> float:
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > _TINY else _TINY)
    h = d
    for m in range(1, 10_000):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > _TINY else _TINY)
        c = 1.0 + aa / c
        c = c if abs(c) > _TINY else _TINY
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > _TINY else _TINY)
        c = 1.0 + aa / c
        c = c if abs(c) > _TINY else _TINY
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < _EPS:
            break
    return h


def regularized_beta(a: float, b: float, x: float) -> float:
    """I_x(a, b) for 0 <= x <= 1."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    log_front = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)
    front = math.exp(log_front)
    if x < (a + 1.0) / (a + b + 2.0):
        return front * _betacf(a, b, x) / a
    return 1.0 - front * _betacf(b, a, 1.0 - x) / b


def t_two_sided_p(t: float, dof: float) -> float:
    """P(|T| >= |t|) for Student's t with ``dof`` degrees of freedom."""
    if t is None or dof is None or not np.isfinite(t) or dof <= 0:
        return float("nan")
    return regularized_beta(dof / 2.0, 0.5, dof / (dof + t * t))


@pandas_udf(DoubleType())
def t_test_p(t: pd.Series, dof: pd.Series) -> pd.Series:
    """Two-sided Student t p-value; NULL where t or dof is NULL."""
    out = np.full(len(t), np.nan)
    for i, (tv, dv) in enumerate(zip(t.to_numpy(dtype=float, na_value=np.nan), dof.to_numpy(dtype=float, na_value=np.nan))):
        if np.isfinite(tv) and np.isfinite(dv) and dv > 0:
            out[i] = t_two_sided_p(float(tv), float(dv))
    return pd.Series(out).where(~np.isnan(out), None)


def p_value(t: Column, dof: Column) -> Column:
    return t_test_p(t, dof)
