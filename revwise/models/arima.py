"""ARIMA(p, d, q) fits per series, run as grouped Spark tasks.

Each (series, origin) is one group of a grouped ``applyInPandas`` holding
that series' daily values; the NumPy code below fits it. Estimation follows
Box and Jenkins' conditional least squares: Hannan-Rissanen (1982) starting
values (a long autoregression gives residual estimates, then one regression
on lags and lagged residuals), refined by Levenberg-Marquardt on the sum of
squared one-step residuals. Standard errors come from sigma^2 (J'J)^-1 at
the optimum.

A fit fails when it does not converge, its normal matrix is singular, or the
result is not stationary or not invertible; the service then retries with
order (1, 1, 3) on the differenced series (no constant, as for differenced
models), and a series that fails both reports a status instead of failing
the job.

A parameter row also holds the latest values and residuals, which are all that a
forecast needs: saved rows are forecast in Spark SQL, without Python and without the
series.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PRIMARY = (1, 0, 5)
FALLBACK = (1, 1, 3)


@dataclass
class ArmaFit:
    order: tuple[int, int, int]
    const: float
    ar: np.ndarray
    ma: np.ndarray
    sigma2: float
    se: np.ndarray
    resid: np.ndarray
    n_obs: int
    mean_se: float = 0.0

    @property
    def mean(self) -> float:
        """Mean of the process, which its constant only is without autoregression."""
        return self.const / (1 - float(self.ar.sum()))


class FitError(RuntimeError):
    pass


def _residuals(y: np.ndarray, params: np.ndarray, p: int, q: int, with_const: bool) -> np.ndarray:
    c = params[0] if with_const else 0.0
    ar = params[int(with_const):int(with_const) + p]
    ma = params[int(with_const) + p:]
    n = y.shape[0]
    w = y - c
    for i in range(1, p + 1):
        w[i:] -= ar[i - 1] * y[:-i]
    w[:p] = 0.0
    # The moving-average recursion runs on Python floats: per-element NumPy
    # indexing costs more than the arithmetic.
    wl, ma_l = w.tolist(), ma.tolist()
    e = [0.0] * n
    for t in range(p, n):
        acc = wl[t]
        for j in range(1, min(q, t - p) + 1):
            acc -= ma_l[j - 1] * e[t - j]
        e[t] = acc
    return np.asarray(e[p:])


def _hannan_rissanen(y: np.ndarray, p: int, q: int, with_const: bool) -> np.ndarray:
    n = y.shape[0]
    m = min(max(10, p + q + 2), max(1, n // 4))
    rows = n - m
    if rows <= p + q + 2:
        raise FitError("series too short")
    cols = [np.ones(rows)] if with_const else []
    cols += [y[m - i:n - i] for i in range(1, m + 1)]
    a = np.column_stack(cols)
    coef, *_ = np.linalg.lstsq(a, y[m:], rcond=None)
    ehat = np.zeros(n)
    ehat[m:] = y[m:] - a @ coef
    start = m + q
    cols = [np.ones(n - start)] if with_const else []
    cols += [y[start - i:n - i] for i in range(1, p + 1)]
    cols += [ehat[start - j:n - j] for j in range(1, q + 1)]
    b = np.column_stack(cols)
    init, *_ = np.linalg.lstsq(b, y[start:], rcond=None)
    return init


def _jacobian(y, params, p, q, with_const, base):
    jac = np.empty((base.shape[0], params.shape[0]))
    for k in range(params.shape[0]):
        step = 1e-6 * max(1.0, abs(params[k]))
        shifted = params.copy()
        shifted[k] += step
        jac[:, k] = (_residuals(y, shifted, p, q, with_const) - base) / step
    return jac


def fit_arma(y: np.ndarray, p: int, q: int, with_const: bool = True, max_iter: int = 200) -> tuple:
    """Conditional least-squares ARMA(p, q); returns (params, residuals, jacobian)."""
    params = _hannan_rissanen(y, p, q, with_const)
    e = _residuals(y, params, p, q, with_const)
    sse = float(e @ e)
    lam = 1e-3
    converged = False
    for _ in range(max_iter):
        jac = _jacobian(y, params, p, q, with_const, e)
        jtj = jac.T @ jac
        grad = jac.T @ e
        improved = False
        for _ in range(10):
            try:
                delta = np.linalg.solve(jtj + lam * np.diag(np.diag(jtj) + 1e-12), -grad)
            except np.linalg.LinAlgError as err:
                raise FitError("singular normal matrix") from err
            trial = params + delta
            e_trial = _residuals(y, trial, p, q, with_const)
            sse_trial = float(e_trial @ e_trial)
            if np.isfinite(sse_trial) and sse_trial <= sse:
                rel = (sse - sse_trial) / max(sse, 1e-300)
                params, e, sse = trial, e_trial, sse_trial
                lam = max(lam / 10, 1e-12)
                improved = True
                if rel < 1e-8 or np.max(np.abs(delta)) < 1e-8:
                    converged = True
                break
            lam *= 10
        if not improved:
            # No step helps: an optimum only where the residuals are orthogonal to every derivative.
            scale = np.sqrt(np.diag(jtj) * sse) + 1e-300
            converged = bool(np.max(np.abs(grad) / scale) < 1e-4)
        if converged or not improved:
            break
    if not converged:
        raise FitError("did not converge")
    return params, e, _jacobian(y, params, p, q, with_const, e)


def _check_roots(coefs: np.ndarray, sign: float) -> bool:
    """True when 1 + sign * sum(c_k z^k) has every root outside the unit circle."""
    if coefs.size == 0 or np.allclose(coefs, 0):
        return True
    poly = np.concatenate([[1.0], sign * coefs])[::-1]
    roots = np.roots(poly)
    return bool(np.all(np.abs(roots) > 1.0 + 1e-8))


def fit_arima(y: np.ndarray, order: tuple[int, int, int]) -> ArmaFit:
    p, d, q = order
    z = np.diff(y, n=d) if d else np.asarray(y, dtype=float)
    with_const = d == 0
    if z.size == 0 or np.allclose(z, z[0]):
        raise FitError("constant series")
    params, e, jac = fit_arma(z.astype(float), p, q, with_const)
    if not np.all(np.isfinite(params)):
        raise FitError("non-finite parameters")
    k = int(with_const)
    ar, ma = params[k:k + p], params[k + p:]
    if not _check_roots(ar, -1.0):
        raise FitError("not stationary")
    if not _check_roots(ma, 1.0):
        raise FitError("not invertible")
    n_eff = e.shape[0]
    sigma2 = float(e @ e) / max(n_eff, 1)
    try:
        cov = sigma2 * np.linalg.inv(jac.T @ jac)
    except np.linalg.LinAlgError as err:
        raise FitError("singular information matrix") from err
    se = np.sqrt(np.clip(np.diag(cov), 0, None))
    const, mean_se = float(params[0]) if with_const else 0.0, 0.0
    if with_const:
        # How the mean, const / (1 - sum(ar)), changes with each parameter carries their covariance over to it.
        slope = np.concatenate([[1.0], np.full(p, const / (1 - ar.sum())), np.zeros(q)]) / (1 - ar.sum())
        mean_se = float(np.sqrt(max(slope @ cov @ slope, 0.0)))
    return ArmaFit(order, const, ar, ma, sigma2, se, e, n_eff, mean_se)


def forecast(y: np.ndarray, fit: ArmaFit, horizon: int) -> np.ndarray:
    """Dynamic multi-step forecast in levels; future shocks are 0."""
    p, d, q = fit.order
    z = np.diff(y, n=d) if d else np.asarray(y, dtype=float)
    hist = list(z[-p:]) if p else []
    shocks = list(fit.resid[-q:]) if q else []
    out = []
    for h in range(1, horizon + 1):
        val = fit.const
        for i in range(1, p + 1):
            val += fit.ar[i - 1] * hist[-i]
        for j in range(h, q + 1):
            val += fit.ma[j - 1] * shocks[-(j - h) - 1]
        hist.append(val)
        out.append(val)
    out = np.asarray(out)
    if d:
        out = y[-1] + np.cumsum(out)
    return out


def fit_with_fallback(y: np.ndarray) -> tuple[ArmaFit | None, str, bool]:
    """(fit, status, used_fallback): order (1,0,5), else (1,1,3), else a failure status.

    A constant series has nothing to estimate; it is fitted exactly by its
    constant with zero coefficients, so it forecasts that constant.
    """
    y = np.asarray(y, dtype=float)
    with np.errstate(all="ignore"):
        return _fit_with_fallback(y)


def _fit_with_fallback(y: np.ndarray) -> tuple[ArmaFit | None, str, bool]:
    if y.size and np.allclose(y, y[0]):
        p, _, q = PRIMARY
        return ArmaFit(PRIMARY, float(y[0]), np.zeros(p), np.zeros(q), 0.0, np.zeros(1 + p + q),
                       np.zeros(max(y.size - p, 0)), y.size), "constant", False
    try:
        return fit_arima(y, PRIMARY), "ok", False
    except (FitError, np.linalg.LinAlgError, ValueError, FloatingPointError):
        pass
    try:
        return fit_arima(y, FALLBACK), "ok", True
    except (FitError, np.linalg.LinAlgError, ValueError, FloatingPointError) as err:
        return None, f"failed: {err}", True


FIT_SCHEMA = ("series_id string, as_of date, status string, arima_order string, used_fallback boolean, "
              "const double, const_se double, mean double, mean_se double, ar array<double>, ma array<double>, "
              "sigma2 double, n_obs bigint, level double, recent array<double>, shocks array<double>")


def grouped_fit():
    """``applyInPandas`` function: one parameter row per (series_id, as_of) history.

    ``recent`` and ``shocks`` are the latest values and residuals that the order reaches
    back to, newest first. For a differenced model ``level`` is the last value itself.
    """
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        y = pdf.sort_values("date")["revenue"].astype(float).to_numpy()
        fit, status, fallback = fit_with_fallback(y)
        row = dict.fromkeys(name.split()[0] for name in FIT_SCHEMA.split(", "))
        row.update(series_id=pdf["series_id"].iloc[0], as_of=pdf["as_of"].iloc[0], status=status, used_fallback=fallback, n_obs=len(y))
        if fit is not None:
            p, d, q = fit.order
            z = np.diff(y, n=d) if d else y
            row.update(arima_order=str(fit.order), ar=fit.ar.tolist(), ma=fit.ma.tolist(), sigma2=fit.sigma2,
                       recent=z[::-1][:p].tolist(), shocks=[*fit.resid[::-1][:q].tolist(), *[0.0] * q][:q])
            row.update({"level": float(y[-1])} if d else {"const": fit.const, "const_se": float(fit.se[0]),
                                                          "mean": fit.mean, "mean_se": fit.mean_se})
        return pd.DataFrame([row])
    return run


def forecasts(horizon: int = 30) -> Column:
    """Array of the ``horizon`` next values of a parameter row; future shocks are 0. Null for a failed fit."""
    def weighted(weights: Column, values: Column) -> Column:
        return F.aggregate(F.zip_with(weights, values, lambda w, v: w * v), F.lit(0.0), lambda a, b: a + b)

    def pushed(value: Column, values: Column) -> Column:
        return F.slice(F.concat(F.array(value), values), F.lit(1), F.size(values))

    def step(state: Column, _: Column) -> Column:
        value = F.coalesce("const", F.lit(0.0)) + weighted(F.col("ar"), state["recent"]) + weighted(F.col("ma"), state["shocks"])
        level = state["level"] + value
        return F.struct(level.alias("level"), pushed(value, state["recent"]).alias("recent"), pushed(F.lit(0.0), state["shocks"]).alias("shocks"),
                        F.concat(state["out"], F.array(F.coalesce(level, value))).alias("out"))

    start = F.struct("level", "recent", "shocks", F.array().cast("array<double>").alias("out"))
    return F.when(F.col("ar").isNotNull(), F.aggregate(F.sequence(F.lit(1), F.lit(horizon)), start, step, lambda state: state["out"]))


def forecast_steps(fits: DataFrame, horizon: int = 30) -> DataFrame:
    """``horizon`` daily forecasts of every parameter row; a failed fit keeps one row with its status and no forecast."""
    steps = fits.select("series_id", "as_of", "status", F.posexplode_outer(forecasts(horizon)).alias("step", "forecast"))
    step = F.col("step") + 1
    return steps.select("series_id", "as_of", "status", step.alias("step"), F.date_add("as_of", step).alias("date"), "forecast")
