"""Per-series models of the alert series: augmented Dickey-Fuller tests, ARIMA order
selection by BIC, ARIMA(p, 1, q) forecasts with standard errors, and a pooled
window regressor per horizon step.

Series are independent, so each is fitted inside one ``applyInPandas`` group with
NumPy least squares; Spark partitions and shuffles the series across tasks. ARMA
terms are estimated by the Hannan-Rissanen two-step regression (a long
autoregression supplies residuals, then one least-squares fit on lagged values and
lagged residuals), which needs no iterative optimiser.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabwright.operators.models import reliable
from tabwright.plans.series import complete_series, lagrange_fill, window_samples_of

# Response-surface coefficients of the Dickey-Fuller critical values with a constant
# (MacKinnon 2010): 1%, 5% and 10% levels, terms in 1, 1/T, 1/T^2, 1/T^3.
ADF_CRIT_CONSTANT = {
    "crit_1": (-3.43035, -6.5393, -16.786, -79.433),
    "crit_5": (-2.86154, -2.8903, -4.234, -40.04),
    "crit_10": (-2.56677, -1.5384, -2.809, 0.0),
}


def _ols(x: np.ndarray, y: np.ndarray):
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    resid = y - x @ beta
    return beta, resid


def adf_test(values: np.ndarray, max_lag: int | None = None) -> dict:
    """ADF regression with a constant; the lag count minimises AIC up to ``max_lag``."""
    y = np.asarray(values, dtype=float)
    n = len(y)
    if max_lag is None:
        max_lag = int(12 * (n / 100.0) ** 0.25)
    dy = np.diff(y)
    best = None
    for p in range(0, max_lag + 1):
        rows = len(dy) - max_lag
        if rows <= p + 3:
            break
        target = dy[max_lag:]
        cols = [np.ones(rows), y[max_lag:-1]] + [dy[max_lag - i:len(dy) - i] for i in range(1, p + 1)]
        x = np.column_stack(cols)
        beta, resid = _ols(x, target)
        sigma2 = resid @ resid / rows
        aic = rows * math.log(max(sigma2, 1e-300)) + 2 * x.shape[1]
        if best is None or aic < best[0]:
            best = (aic, p)
    if best is None:
        return {"statistic": None, "used_lags": None, "n_obs": None}
    p = best[1]
    target = dy[p:]
    rows = len(target)
    x = np.column_stack([np.ones(rows), y[p:-1]] + [dy[p - i:len(dy) - i] for i in range(1, p + 1)])
    beta, resid = _ols(x, target)
    dof = rows - x.shape[1]
    s2 = resid @ resid / dof if dof > 0 else float("nan")
    cov = s2 * np.linalg.pinv(x.T @ x)
    se = math.sqrt(cov[1, 1]) if cov[1, 1] > 0 else float("nan")
    stat = beta[1] / se if se and not math.isnan(se) else None
    out = {"statistic": stat, "used_lags": p, "n_obs": rows}
    for name, (b0, b1, b2, b3) in ADF_CRIT_CONSTANT.items():
        out[name] = b0 + b1 / rows + b2 / rows ** 2 + b3 / rows ** 3
    return out


def _long_residuals(d: np.ndarray, p: int, q: int) -> tuple[int, np.ndarray]:
    """Length of the long autoregression for orders up to (p, q), and its residuals (0 before it starts)."""
    n = len(d)
    m = min(max(p + q + 4, int(math.log(n) ** 2)), n // 3) if q > 0 else 0
    if m < 1:
        return 0, np.zeros(n)
    _, e = _ols(np.column_stack([d[m - i:n - i] for i in range(1, m + 1)]), d[m:])
    return m, np.concatenate([np.zeros(m), e])


def _arma_hr(d: np.ndarray, p: int, q: int, start: int | None = None, e: np.ndarray | None = None):
    """Hannan-Rissanen ARMA(p, q) estimate (no constant): coefficients, residuals, sigma^2.

    ``start`` and ``e`` fix the first row and the long autoregression's residuals, so that fits
    of several orders use the same rows and can be compared."""
    n = len(d)
    if e is None:
        m, e = _long_residuals(d, p, q)
        if q > 0 and m < 1:
            return None
        start = max(p, q) + m
    rows = n - start
    if rows <= p + q + 1:
        return None
    cols = [d[start - i:n - i] for i in range(1, p + 1)] + [e[start - j:n - j] for j in range(1, q + 1)]
    if not cols:
        resid = d[start:]
        return np.zeros(0), np.zeros(0), resid, float(resid @ resid / rows)
    beta, _ = _ols(np.column_stack(cols), d[start:])
    phi, theta = beta[:p], beta[p:]
    # residuals of the fitted model by the ARMA recursion from zero start values
    res = np.zeros(n)
    past = np.concatenate([np.zeros(p), d])
    known = d - sum((phi[i] * past[p - 1 - i:p - 1 - i + n] for i in range(p)), np.zeros(n))
    for t in range(n):
        back = min(q, t)
        res[t] = known[t] - theta[:back] @ res[t - back:t][::-1]
    used = res[start:]
    return phi, theta, used, float(used @ used / len(used))


def arima_forecast_values(values: np.ndarray, p: int = 1, q: int = 1, steps: int = 5):
    """ARIMA(p, 1, q) forecasts of levels with standard errors from the psi weights."""
    y = np.asarray(values, dtype=float)
    d = np.diff(y)
    if np.allclose(d, 0):
        return [(h, y[-1], 0.0) for h in range(1, steps + 1)]
    fit = _arma_hr(d, p, q)
    if fit is None:
        return None
    phi, theta, resid, sigma2 = fit
    hist_d = list(d)
    hist_e = list(np.concatenate([np.zeros(len(d) - len(resid)), resid]))
    level = y[-1]
    out_d = []
    for h in range(steps):
        ar = sum(phi[i] * hist_d[-1 - i] for i in range(len(phi)))
        ma = sum(theta[j] * hist_e[-1 - j] for j in range(len(theta)))
        nxt = ar + ma
        out_d.append(nxt)
        hist_d.append(nxt)
        hist_e.append(0.0)
    psi = [1.0]
    for j in range(1, steps):
        v = (theta[j - 1] if j - 1 < len(theta) else 0.0)
        v += sum(phi[i] * psi[j - 1 - i] for i in range(len(phi)) if j - 1 - i >= 0)
        psi.append(v)
    cum = np.cumsum(psi)
    res = []
    acc = 0.0
    for h in range(1, steps + 1):
        level += out_d[h - 1]
        acc += cum[h - 1] ** 2
        res.append((h, level, math.sqrt(sigma2 * acc)))
    return res


def _filled_complete(spark: SparkSession, data_dir: str, min_days: int) -> DataFrame:
    return complete_series(lagrange_fill(spark, data_dir), min_days)


def stationarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """ADF statistic, lags and critical values per series; stationary when the statistic
    is below the 5% critical value (the same verdict as p < 0.05)."""
    vals = _filled_complete(spark, data_dir, 20)

    def test(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("obs_date")
        r = adf_test(pdf["value"].to_numpy())
        stat = r.get("statistic")
        return pd.DataFrame([{
            "series_id": int(pdf["series_id"].iloc[0]), "statistic": stat, "used_lags": r.get("used_lags"),
            "n_obs": r.get("n_obs"), "crit_1": r.get("crit_1"), "crit_5": r.get("crit_5"),
            "crit_10": r.get("crit_10"),
            "stationary": bool(stat is not None and stat < r["crit_5"])}])

    return vals.select("series_id", "obs_date", "value").groupBy("series_id").applyInPandas(
        test, "series_id bigint, statistic double, used_lags int, n_obs int, crit_1 double, crit_5 double, "
              "crit_10 double, stationary boolean")


def _order_coefficients(d: np.ndarray, e: np.ndarray, start: int, p: int, largest: int) -> np.ndarray:
    """Least-squares coefficients of the orders (p, 0) to (p, largest), one per row: p lags of ``d``, then of ``e``.

    The orders' columns extend each other, so one QR factorisation serves them all. Orders whose columns
    depend on each other take the shortest solution instead."""
    n, out = len(d), np.zeros((largest + 1, p + largest))
    if p + largest == 0:
        return out
    x = np.column_stack([d[start - i:n - i] for i in range(1, p + 1)] + [e[start - j:n - j] for j in range(1, largest + 1)])
    factor, r = np.linalg.qr(x)
    size, y = np.abs(np.diag(r)), factor.T @ d[start:]
    for q in range(largest + 1):
        k = p + q
        if k and k <= len(size) and size[:k].min() > 1e-9 * size[:k].max():
            out[q, :k] = np.linalg.solve(r[:k, :k], y[:k])
        elif k:
            out[q, :k] = _ols(x[:, :k], d[start:])[0]
    return out


def _order_variances(d: np.ndarray, e: np.ndarray, start: int, ps: range, largest: int) -> np.ndarray:
    """Residual variance of the orders (p, 0) to (p, largest), one row per p of ``ps``.

    The residuals of all these orders are followed through time together."""
    n, width = len(d), largest + 1
    known, theta = np.zeros((n, len(ps) * width)), np.zeros((largest, len(ps) * width))
    for i, p in enumerate(ps):
        own = slice(i * width, (i + 1) * width)
        beta = _order_coefficients(d, e, start, p, largest)
        known[:, own], theta[:, own] = d[:, None], beta[:, p:].T
        for lag in range(1, p + 1):
            known[lag:, own] -= np.outer(d[:n - lag], beta[:, lag - 1])
    res = np.zeros((largest + n, known.shape[1]))
    with np.errstate(over="ignore", invalid="ignore"):  # a fit that is not invertible runs off
        for t in range(n):
            res[largest + t] = known[t] - np.einsum("jo,jo->o", theta, res[t:largest + t][::-1])
        used = res[largest + start:]
        return (np.einsum("to,to->o", used, used) / len(used)).reshape(len(ps), width)


def best_order(values: np.ndarray) -> tuple[float, int, int] | None:
    """Lowest BIC and its (p, q) of ARIMA(p, 1, q), both orders up to a tenth of the series' length.

    All orders are fitted on the rows that the largest one leaves; fits that fail are skipped."""
    d = np.diff(np.asarray(values, dtype=float))
    if np.allclose(d, 0):
        return None
    largest = len(values) // 10
    m, e = _long_residuals(d, largest, largest)
    start = largest + m
    rows = len(d) - start
    together = max(1, 2000 // (largest + 1))  # about 2000 orders at a time bound the memory of long series
    best = None
    for first in range(0, min(largest + 1, rows - 1), together):
        ps = range(first, min(first + together, largest + 1, rows - 1))
        for p, variances in zip(ps, _order_variances(d, e, start, ps, largest)):
            for q, sigma2 in enumerate(variances):
                if rows <= p + q + 1 or not np.isfinite(sigma2) or sigma2 <= 0:
                    continue
                bic = rows * math.log(sigma2) + (p + q + 1) * math.log(rows)
                if best is None or bic < best[0]:
                    best = (bic, p, q)
    return best


def arima_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest-BIC order of ARIMA(p, 1, q) for every complete series of at least 30 days."""
    vals = _filled_complete(spark, data_dir, 30)

    def choose(pdf: pd.DataFrame) -> pd.DataFrame:
        best = best_order(pdf.sort_values("obs_date")["value"].to_numpy(dtype=float))
        rows = [] if best is None else [{"series_id": int(pdf["series_id"].iloc[0]), "p": best[1], "d": 1,
                                         "q": best[2], "bic": best[0]}]
        return pd.DataFrame(rows, columns=["series_id", "p", "d", "q", "bic"])

    return vals.select("series_id", "obs_date", "value").groupBy("series_id").applyInPandas(
        choose, "series_id bigint, p int, d int, q int, bic double")


def arima_forecast(spark: SparkSession, data_dir: str, order: tuple[int, int, int] = (1, 1, 1),
                   steps: int = 5) -> DataFrame:
    """Five-day ARIMA forecasts per complete series of at least 30 days, with 95% intervals."""
    p, _, q = order
    vals = _filled_complete(spark, data_dir, 30)

    def forecast(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("obs_date")
        res = arima_forecast_values(pdf["value"].to_numpy(dtype=float), p, q, steps)
        last = pd.Timestamp(pdf["obs_date"].iloc[-1])
        rows = [] if res is None else [
            {"series_id": int(pdf["series_id"].iloc[0]), "step": h, "obs_date": (last + pd.Timedelta(days=h)).date(),
             "forecast": f, "se": se, "lower": f - 1.96 * se, "upper": f + 1.96 * se} for h, f, se in res]
        return pd.DataFrame(rows, columns=["series_id", "step", "obs_date", "forecast", "se", "lower", "upper"])

    return vals.select("series_id", "obs_date", "value").groupBy("series_id").applyInPandas(
        forecast, "series_id bigint, step int, obs_date date, forecast double, se double, lower double, upper double")


def window_forecast(spark: SparkSession, data_dir: str, lookback: int = 9, horizon: int = 2) -> DataFrame:
    """A pooled linear regressor per target step on rebased windows; the last 20% of each
    series' start dates are held out and forecast back on the original scale."""
    samples = window_samples_of(lagrange_fill(spark, data_dir), lookback, horizon, stride=horizon)
    samples = samples.filter(F.col("x_rebased").isNotNull())
    w = Window.partitionBy("series_id").orderBy("start_date")
    staged = reliable(samples.withColumn("__pr", F.percent_rank().over(w)).withColumns(
        {f"x{i}": F.col("x_rebased")[i] for i in range(lookback)}))
    assembled = VectorAssembler(inputCols=[f"x{i}" for i in range(lookback)], outputCol="features").transform(staged)
    train, test = assembled.filter(F.col("__pr") < 0.8), assembled.filter(F.col("__pr") >= 0.8)
    parts = []
    for step in range(horizon):
        model = LinearRegression(maxIter=100, regParam=0.01).fit(
            train.withColumn("label", F.col("y_rebased")[step]))
        pred = model.transform(test).select(
            "series_id", "start_date", F.lit(step + 1).alias("step"),
            ((F.col("prediction") + 1) * F.col("x")[0]).alias("forecast"), F.col("y")[step].alias("actual"))
        parts.append(pred)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("series_id", "start_date", F.col("step").cast("int"), "forecast", "actual")
