"""Task-side fit of one region's daily revenue series (runs in Python workers)."""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd

from strata.session import ship_by_value

FORECAST_COLUMNS = ("region_id", "order_date", "forecast_revenue", "lower_80", "upper_80")


def _design(t: np.ndarray, dow: np.ndarray) -> np.ndarray:
    cols = [np.ones_like(t, dtype=float), t.astype(float)]
    cols += [(dow == d).astype(float) for d in range(1, 7)]
    return np.column_stack(cols)


def fit_and_forecast(last_day: str, horizon: int, half_life_days: float):
    """An applyInPandas function: trend plus weekday effects by least squares.

    The input is one region's gap-free daily series (``order_date``,
    ``revenue``). All of it is fitted, with weights that halve every
    ``half_life_days``, and the ``horizon`` days after ``last_day`` are
    forecast, with an 80 percent band from the residual spread.
    """
    end = pd.Timestamp(last_day)

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        region = pdf["region_id"].iloc[0]
        pdf = pdf.sort_values("order_date")
        dates = pd.to_datetime(pdf["order_date"])
        y = pdf["revenue"].astype(float).to_numpy()
        future = pd.date_range(end + pd.Timedelta(days=1), periods=horizon, freq="D")
        if len(y) == 0:
            pred, spread = np.zeros(horizon), 0.0
        else:
            origin = dates.min()
            t = ((dates - origin).dt.days).to_numpy()
            x = _design(t, dates.dt.dayofweek.to_numpy())
            weight = 0.5 ** ((end - dates).dt.days.to_numpy() / (2 * half_life_days))
            coef, *_ = np.linalg.lstsq(x * weight[:, None], y * weight, rcond=None)
            spread = float(np.std(y - x @ coef)) if len(y) > 1 else 0.0
            tf = np.asarray((future - origin).days)
            pred = _design(tf, np.asarray(future.dayofweek)) @ coef
        pred = np.maximum(pred, 0.0)
        z = 1.2816 * spread
        return pd.DataFrame({"region_id": region, "order_date": future.date, "forecast_revenue": pred,
                             "lower_80": np.maximum(pred - z, 0.0), "upper_80": pred + z},
                            columns=list(FORECAST_COLUMNS))

    return fit


ship_by_value(sys.modules[__name__])
