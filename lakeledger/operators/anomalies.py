"""Seasonal-decomposition anomaly flags for short regular series.

Each series is split into a baseline and a residual. The baseline is the
series mean, or, when the series repeats with a period, the median of the
points at the same phase. The period is the lag between 4 and n/3 with the
highest autocorrelation, provided that correlation is at least 0.6; without
one the series has no seasonal part. Residuals above ``hi + k (hi - lo)`` are
spikes (+1) and below ``lo - k (hi - lo)`` dips (-1), with ``lo`` and ``hi``
the 10th and 90th percentiles of the residuals (Tukey-style fences). The fences
need no division, so a flat series flags nothing and a lone spike is flagged.

Series are per store and a fixed number of bins long, so each group handed to
pandas holds a bounded number of rows regardless of the store's traffic.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Ship this module's functions with the tasks by value, so executors need not
# have the package installed to run the per-series decomposition.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MIN_PERIOD = 4
MIN_AUTOCORRELATION = 0.6

FLAG_SCHEMA = (
    "store_id string, bin_start timestamp, revenue decimal(38,2), baseline double, "
    "residual double, anomaly int, period int"
)


def seasonal_period(values: np.ndarray) -> int:
    """The dominant period (0 when none reaches the correlation threshold)."""
    n = len(values)
    centred = values - values.mean()
    denom = float((centred**2).sum())
    if denom == 0.0:
        return 0
    best, best_r = 0, MIN_AUTOCORRELATION
    for lag in range(MIN_PERIOD, n // 3 + 1):
        r = float((centred[:-lag] * centred[lag:]).sum()) / denom
        if r >= best_r:
            best, best_r = lag, r
    return best


def decompose(values: np.ndarray, threshold: float = 1.5, period: int | str = "auto"):
    """``(baseline, residual, flags, period)`` for one series."""
    p = seasonal_period(values) if period == "auto" else int(period)
    if p:
        phase = np.arange(len(values)) % p
        medians = {ph: float(np.median(values[phase == ph])) for ph in range(p)}
        baseline = np.array([medians[ph] for ph in phase])
    else:
        baseline = np.full(len(values), values.mean())
    residual = values - baseline
    lo, hi = np.percentile(residual, [10, 90])
    spread = hi - lo
    flags = np.where(residual > hi + threshold * spread, 1, np.where(residual < lo - threshold * spread, -1, 0))
    return baseline, residual, flags, p


def flag_series(series: DataFrame, threshold: float = 1.5) -> DataFrame:
    """Flagged bins of per-store series ``(store_id, bin, bin_start, revenue)``."""

    def per_store(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("bin")
        values = pdf["revenue"].astype(float).to_numpy()
        baseline, residual, flags, p = decompose(values, threshold)
        out = pd.DataFrame(
            {
                "store_id": pdf["store_id"].to_numpy(),
                "bin_start": pdf["bin_start"].to_numpy(),
                "revenue": pdf["revenue"].to_numpy(),
                "baseline": baseline,
                "residual": residual,
                "anomaly": flags.astype("int32"),
                "period": np.full(len(values), p, dtype="int32"),
            }
        )
        return out[out["anomaly"] != 0]

    return series.groupBy("store_id").applyInPandas(per_store, FLAG_SCHEMA)
