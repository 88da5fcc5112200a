"""Distribution tails and resampling draws for the statistical tests.

Spark SQL has no normal, chi-square or Student t distribution functions.
These pandas UDFs evaluate them on the one-row results of the test
aggregations, so Python only ever sees a handful of numbers.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

from promolab.functions import ship_with_tasks

ship_with_tasks(__name__)


def normal_two_sided(z: float) -> float:
    """P(|Z| >= |z|) for a standard normal Z."""
    return math.erfc(abs(z) / math.sqrt(2.0))


def chi2_one_dof_sf(x: float) -> float:
    """P(X >= x) for a chi-square variable with one degree of freedom."""
    return math.erfc(math.sqrt(max(x, 0.0) / 2.0))


def _beta_continued_fraction(a: float, b: float, x: float) -> float:
    tiny = 1e-300
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > tiny else tiny)
    h = d
    for m in range(1, 10_000):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-15:
            break
    return h


def regularized_beta(a: float, b: float, x: float) -> float:
    """The regularised incomplete beta function I_x(a, b)."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    log_front = (math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
                 + a * math.log(x) + b * math.log1p(-x))
    if x < (a + 1.0) / (a + b + 2.0):
        return math.exp(log_front) * _beta_continued_fraction(a, b, x) / a
    return 1.0 - math.exp(log_front) * _beta_continued_fraction(b, a, 1.0 - x) / b


def student_t_two_sided(t: float, dof: float) -> float:
    """P(|T| >= |t|) for Student's t with ``dof`` degrees of freedom."""
    return regularized_beta(dof / 2.0, 0.5, dof / (dof + t * t))


def _map_rows(fn, *series: pd.Series) -> pd.Series:
    out = []
    for values in zip(*series):
        if any(v is None or (isinstance(v, float) and math.isnan(v)) for v in values):
            out.append(None)
        else:
            out.append(fn(*values))
    return pd.Series(out, dtype="float64")


@F.pandas_udf(T.DoubleType())
def normal_two_sided_udf(z: pd.Series) -> pd.Series:
    return _map_rows(normal_two_sided, z)


@F.pandas_udf(T.DoubleType())
def chi2_one_dof_sf_udf(x: pd.Series) -> pd.Series:
    return _map_rows(chi2_one_dof_sf, x)


@F.pandas_udf(T.DoubleType())
def student_t_two_sided_udf(t: pd.Series, dof: pd.Series) -> pd.Series:
    return _map_rows(student_t_two_sided, t, dof)


def hypergeometric_draws(marked: int, unmarked: int, taken: int, draws: int, rng: np.random.Generator) -> np.ndarray:
    """How many marked items are among ``taken`` of all, drawn ``draws`` times.

    Draws come from the probabilities within twelve standard deviations (and
    thirty counts) of the mean; what lies outside is below 1e-30. Memory grows
    with the square root of the counts, so populations of any size work.
    """
    total = marked + unmarked
    mean = taken * marked / total
    spread = math.sqrt(mean * (unmarked / total) * ((total - taken) / max(total - 1, 1)))
    reach = 12.0 * spread + 30.0
    low = max(0, taken - unmarked, math.floor(mean - reach))
    high = min(marked, taken, math.ceil(mean + reach))
    k = np.arange(low, high, dtype="float64")
    steps = (np.log(marked - k) + np.log(taken - k) - np.log(k + 1.0) - np.log(unmarked - taken + k + 1.0))
    log_weight = np.concatenate([[0.0], np.cumsum(steps)])
    share = np.cumsum(np.exp(log_weight - log_weight.max()))
    return low + np.searchsorted(share, rng.random(draws) * share[-1], side="right")


def permutation_p_value(n_test: int, n_control: int, increased: int, observed_abs_gap: float,
                        draws: int, seed: int) -> float:
    """Share of random arm relabellings whose |gap| is at least the observed one.

    Under a relabelling that keeps the arm sizes, the number of increased
    customers landing in test is hypergeometric; drawing that count is the
    same as drawing the relabelling, for this statistic.
    """
    rng = np.random.default_rng(seed)
    in_test = hypergeometric_draws(increased, n_test + n_control - increased, n_test, draws, rng)
    gaps = in_test / n_test - (increased - in_test) / n_control
    return float(np.mean(np.abs(gaps) >= observed_abs_gap - 1e-12))


def bootstrap_gap_quantiles(n_test: int, x_test: int, n_control: int, x_control: int,
                            draws: int, seed: int, level: float) -> tuple[float, float]:
    """Percentile interval of the resampled share gap.

    Resampling an arm's customers with replacement leaves the number of
    increased customers binomial with the arm's observed share.
    """
    rng = np.random.default_rng(seed)
    test = rng.binomial(n_test, x_test / n_test, size=draws) / n_test
    control = rng.binomial(n_control, x_control / n_control, size=draws) / n_control
    gaps = test - control
    tail = (1.0 - level) / 2.0
    low, high = np.quantile(gaps, [tail, 1.0 - tail])
    return float(low), float(high)


@F.pandas_udf(T.DoubleType())
def permutation_p_udf(n_test: pd.Series, n_control: pd.Series, increased: pd.Series,
                      observed: pd.Series, draws: pd.Series, seed: pd.Series) -> pd.Series:
    out = []
    for nt, nc, k, obs, b, s in zip(n_test, n_control, increased, observed, draws, seed):
        if pd.isna(obs) or nt <= 0 or nc <= 0:
            out.append(None)
        else:
            out.append(permutation_p_value(int(nt), int(nc), int(k), abs(float(obs)), int(b), int(s)))
    return pd.Series(out, dtype="float64")


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def bootstrap_interval_udf(n_test: pd.Series, x_test: pd.Series, n_control: pd.Series,
                           x_control: pd.Series, level: pd.Series, draws: pd.Series,
                           seed: pd.Series) -> pd.Series:
    out = []
    for nt, xt, nc, xc, lv, b, s in zip(n_test, x_test, n_control, x_control, level, draws, seed):
        if nt <= 0 or nc <= 0:
            out.append(None)
        else:
            out.append(list(bootstrap_gap_quantiles(int(nt), int(xt), int(nc), int(xc), int(b), int(s), float(lv))))
    return pd.Series(out)
