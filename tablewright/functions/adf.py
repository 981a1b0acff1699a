"""Augmented Dickey-Fuller test for one series (constant term, AIC lag choice).

The per-series least squares is small (a few hundred rows, ~20 columns) and
runs inside a Spark task. p-values use MacKinnon's (1994) approximate
distribution and critical values MacKinnon's (2010) response surfaces,
both for the constant-only case with one variable.
"""

from __future__ import annotations

import math

import numpy as np

# MacKinnon (1994) approximate p-value coefficients, constant-only case, N = 1:
# statistic bounds, the switch point between the two polynomials, and the
# polynomial coefficients (lowest order first) for small and large p.
TAU_MAX_C = 2.74
TAU_MIN_C = -18.83
TAU_STAR_C = -1.61
TAU_SMALLP_C = (2.1659, 1.4412, 0.038269)
TAU_LARGEP_C = (1.7339, 0.93202, -0.12745, -0.010368)

# MacKinnon (2010) critical-value response surfaces, constant-only case, N = 1:
# crit = b0 + b1/T + b2/T² + b3/T³ for the 1 %, 5 % and 10 % levels.
TAU_CRIT_C = {
    "crit_1": (-3.43035, -6.5393, -16.786, -79.433),
    "crit_5": (-2.86154, -2.8903, -4.234, -40.040),
    "crit_10": (-2.56677, -1.5384, -2.809, 0.0),
}


def normal_cdf(x: float) -> float:
    return 0.5 * math.erfc(-x / math.sqrt(2.0))


def mackinnon_p(stat: float) -> float:
    if stat > TAU_MAX_C:
        return 1.0
    if stat < TAU_MIN_C:
        return 0.0
    coef = TAU_SMALLP_C if stat <= TAU_STAR_C else TAU_LARGEP_C
    return normal_cdf(sum(c * stat ** i for i, c in enumerate(coef)))


def mackinnon_crit(nobs: int) -> dict[str, float]:
    return {k: sum(c / nobs ** i for i, c in enumerate(b)) for k, b in TAU_CRIT_C.items()}


def _ols(y: np.ndarray, x: np.ndarray):
    beta, _, rank, _ = np.linalg.lstsq(x, y, rcond=None)
    resid = y - x @ beta
    ssr = float(resid @ resid)
    return beta, ssr, rank


def _aic(ssr: float, nobs: int, k: int) -> float:
    llf = -nobs / 2.0 * (math.log(2 * math.pi) + math.log(ssr / nobs) + 1)
    return -2 * llf + 2 * k


def _design(y: np.ndarray, lags: int, maxlag: int):
    """Rows usable with ``maxlag`` lags: Δy_t on [1, y_{t−1}, Δy_{t−1..t−lags}]."""
    dy = np.diff(y)
    rows = len(dy) - maxlag
    target = dy[maxlag:]
    cols = [np.ones(rows), y[maxlag:-1]]
    for i in range(1, lags + 1):
        cols.append(dy[maxlag - i:len(dy) - i])
    return target, np.column_stack(cols)


def adfuller(y: np.ndarray) -> dict:
    """statistic, p_value, lag, n_used, crit_1/5/10 and stationary for one series."""
    n = len(y)
    maxlag = min(int(math.ceil(12.0 * (n / 100.0) ** 0.25)), n // 2 - 2)
    maxlag = max(maxlag, 0)
    best_lag, best_aic = 0, math.inf
    for lag in range(maxlag + 1):
        target, x = _design(y, lag, maxlag)
        _, ssr, _ = _ols(target, x)
        aic = _aic(ssr, len(target), x.shape[1]) if ssr > 0 else -math.inf
        if aic < best_aic:
            best_lag, best_aic = lag, aic
    target, x = _design(y, best_lag, best_lag)
    beta, ssr, _ = _ols(target, x)
    nobs, k = x.shape
    sigma2 = ssr / (nobs - k) if nobs > k else float("nan")
    try:
        cov = sigma2 * np.linalg.inv(x.T @ x)
        se = math.sqrt(cov[1, 1])
        stat = float(beta[1] / se) if se > 0 else float("nan")
    except np.linalg.LinAlgError:
        stat = float("nan")
    p = mackinnon_p(stat) if not math.isnan(stat) else float("nan")
    crit = mackinnon_crit(nobs)
    return {"lag": best_lag, "n_used": nobs, "statistic": stat, "p_value": p, **crit,
            "stationary": bool(p < 0.05) if not math.isnan(p) else False}
