"""The best of several forecasters for each alert series, chosen on its last fifteen days."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.plans.series import regular_grid
from tabwright.plans.series_models import arima_forecast_values
from tabwright.session import scratch_path

STEPS = 5
#: First days of the windows that forecasters are tried on, counted back from the last day.
WINDOWS = [14, 9, 4]
MIN_READINGS = 30


def same_weekday(days: np.ndarray, values: np.ndarray, start: int) -> np.ndarray | None:
    """The latest reading of the same weekday; none if a weekday has no reading."""
    latest = dict(zip(days % 7, values))  # days ascend, so the last one stays
    wanted = [latest.get((start + i) % 7) for i in range(STEPS)]
    return None if None in wanted else np.array(wanted)


def arima(days: np.ndarray, values: np.ndarray, start: int) -> np.ndarray | None:
    """ARIMA(1, 1, 1) on the readings with gaps filled along straight lines."""
    every = np.arange(days[0], start)
    found = arima_forecast_values(np.interp(every, days, values), 1, 1, STEPS)
    levels = None if found is None else np.array([level for _, level, _ in found])
    return levels if levels is not None and np.isfinite(levels).all() else None


#: Each takes day numbers and readings before ``start`` and gives the STEPS days from it on, or None.
FORECASTERS: dict[str, Callable] = {
    "last_value": lambda days, values, start: np.full(STEPS, values[-1]),
    "week_mean": lambda days, values, start: np.full(STEPS, values[-7:].mean()),
    "month_median": lambda days, values, start: np.full(STEPS, np.median(values[-28:])),
    "same_weekday": same_weekday,
    "arima": arima,
}


def tried(series: pd.DataFrame) -> pd.DataFrame:
    """Error over the windows and next forecast of every forecaster for one series."""
    series = series.sort_values("obs_date")
    number = (pd.to_datetime(series["obs_date"]) - pd.Timestamp("1970-01-01")).dt.days.to_numpy()
    last, known = number[-1], series["alerts"].notna().to_numpy()
    days, values = number[known], series["alerts"].to_numpy(float)[known]
    rows = []
    if (days < last - WINDOWS[0]).sum() >= MIN_READINGS and (days >= last - WINDOWS[0]).any():
        for name, forecaster in FORECASTERS.items():
            errors: list[float] = []
            for start in (last - back for back in WINDOWS):
                forecast = forecaster(days[days < start], values[days < start], start)
                if forecast is None:
                    break
                inside = (days >= start) & (days < start + STEPS)
                errors.extend(np.abs(values[inside] - forecast[days[inside] - start]))
            else:
                forecast = forecaster(days, values, last + 1)
                if forecast is not None:
                    rows.append((series["series_id"].iloc[0], series["obs_date"].iloc[-1], name, float(np.mean(errors)), forecast.tolist()))
    return pd.DataFrame(rows, columns=["series_id", "last_day", "model", "error", "forecasts"])


def series_forecast_selection(spark: SparkSession, data_dir: str, report_path: str | None = None) -> DataFrame:
    """The next five days of each series by the forecaster with the lowest error on it; the last value wins ties.

    Every forecaster's error per series is written to ``report_path`` (a new folder beside the checkpoints by default).
    """
    path = report_path or scratch_path(spark, "forecaster-errors")
    grid = regular_grid(spark, data_dir).select("series_id", "obs_date", "alerts")
    grid.groupBy("series_id").applyInPandas(tried, "series_id bigint, last_day date, model string, error double, forecasts array<double>").write.parquet(path)
    report = spark.read.parquet(path)
    best = F.min_by(F.struct("last_day", "model", "forecasts", "error"), F.struct("error", F.col("model") != "last_value", "model")).alias("best")
    chosen = report.groupBy("series_id").agg(best, F.max(F.when(F.col("model") == "last_value", F.col("error"))).alias("last_value_error"))
    return chosen.select("series_id", "best.*", "last_value_error").select("*", F.posexplode("forecasts").alias("i", "forecast")).select(
        "series_id", (F.col("i") + 1).alias("step"), F.date_add("last_day", F.col("i") + 1).alias("obs_date"), "model", "forecast", "error", "last_value_error")
