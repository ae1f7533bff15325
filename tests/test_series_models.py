"""Per-series models: ADF verdicts on made-up series, ARIMA forecast laws, window forecasts."""

import numpy as np
import pandas as pd

from tabwright.plans import series_models


def test_adf_separates_noise_from_walk():
    rng = np.random.default_rng(3)
    noise = rng.normal(size=300)
    walk = np.cumsum(rng.normal(size=300))
    a, b = series_models.adf_test(noise), series_models.adf_test(walk)
    assert a["statistic"] < a["crit_5"] and b["statistic"] > b["crit_5"]


def test_arima_laws():
    rng = np.random.default_rng(5)
    y = np.cumsum(0.5 + rng.normal(size=200))
    res = series_models.arima_forecast_values(y, 1, 1, 5)
    se = [r[2] for r in res]
    assert all(b >= a for a, b in zip(se, se[1:])) and se[0] > 0
    flat = series_models.arima_forecast_values(np.full(50, 7.0), 1, 1, 5)
    assert all(r[1] == 7.0 for r in flat)


def test_series_jobs(spark, small_dir):
    st = series_models.stationarity(spark, small_dir).toPandas()
    assert st["statistic"].notna().all()
    fc = series_models.arima_forecast(spark, small_dir).toPandas()
    assert (fc["lower"] <= fc["forecast"]).all() and (fc["forecast"] <= fc["upper"]).all()
    for _, g in fc.groupby("series_id"):
        assert g.sort_values("step")["se"].is_monotonic_increasing
    order = series_models.arima_order(spark, small_dir).toPandas()
    assert (order["d"] == 1).all()
    wf = series_models.window_forecast(spark, small_dir).toPandas()
    samples = wf.dropna()
    assert len(samples) > 0
    assert isinstance(samples, pd.DataFrame)


def test_order_search_solves_orders_together(monkeypatch):
    values = np.cumsum(np.random.default_rng(3).normal(size=60))
    d = np.diff(values)
    m, e = series_models._long_residuals(d, 6, 6)
    bics = {}
    for p in range(7):
        for q in range(7):
            used = series_models._arma_hr(d, p, q, 6 + m, e)[2]
            bics[p, q] = len(used) * np.log(used @ used / len(used)) + (p + q + 1) * np.log(len(used))
    calls, ols = [], series_models._ols
    monkeypatch.setattr(series_models, "_ols", lambda x, y: calls.append(1) or ols(x, y))
    bic, *order = series_models.best_order(values)
    assert tuple(order) == min(bics, key=bics.get) and abs(bic - min(bics.values())) < 1e-8
    assert len(calls) == 1  # the long autoregression; one fit per order would be 49 more
