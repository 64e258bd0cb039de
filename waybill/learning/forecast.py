"""Forecast each topic's hourly traffic for the coming week."""

import sys
from datetime import date

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count_if,
    floor,
    lit,
    pmod,
    timestamp_seconds,
    unix_seconds,
)

from waybill.functions import clock

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_DAYS, _HOURS = 7, 24
_HOURS_PER_WEEK = _DAYS * _HOURS


def forecast_week(records: DataFrame, start_date: date) -> DataFrame:
    """Return expected and actual hourly record counts per topic for the week from ``start_date``.

    The model is trained only on earlier records; topics with no history get no forecast. Large
    residuals indicate outages or traffic spikes. Spark aggregates each topic to one row per hour
    of the week, so the model's input stays small regardless of history length.
    """
    start_seconds = unix_seconds(clock.start_of_utc_day(start_date))
    hour_offset = floor((unix_seconds("received_at") - start_seconds) / 3600)
    counts = records.groupBy(
        "topic", pmod(hour_offset, lit(_HOURS_PER_WEEK)).alias("slot")
    ).agg(
        count_if(hour_offset < 0).alias("history"),
        count_if(hour_offset.between(-_HOURS_PER_WEEK, -1)).alias("last_week"),
        count_if(hour_offset.between(0, _HOURS_PER_WEEK - 1)).alias("actual"),
    )
    forecasts = counts.groupBy("topic").applyInPandas(
        _forecast_topic, "topic string, slot long, actual long, expected double"
    )
    return forecasts.select(
        "topic",
        timestamp_seconds(start_seconds + col("slot") * 3600).alias("hour_start"),
        "actual",
        "expected",
        (col("actual") - col("expected")).alias("residual"),
    )


def _forecast_topic(key: tuple, counts: pd.DataFrame) -> pd.DataFrame:
    week = (
        counts.drop(columns="topic")
        .set_index("slot")
        .reindex(range(_HOURS_PER_WEEK), fill_value=0)
    )
    week = week.reset_index().assign(topic=key[0], expected=0.0)
    if week.history.sum() == 0:
        week = week.head(0)
    else:
        profile = _fit_weekly_profile(
            week.history.to_numpy(float).reshape(_DAYS, _HOURS)
        )
        week["expected"] = profile.ravel() * week.last_week.sum() / week.history.sum()
    return week[["topic", "slot", "actual", "expected"]]


def _fit_weekly_profile(counts: np.ndarray) -> np.ndarray:
    """Fit multiplicative weekday and hour-of-day factors, with noise-based shrinkage on each."""
    # Cap spikes at twice the hour's second-highest count or the nonzero median, whichever is larger.
    cap = 2 * np.maximum(np.sort(counts, axis=0)[-2], np.median(counts[counts > 0]))
    counts = np.minimum(counts, cap)

    hour_means = counts.mean(axis=0)
    day_means = counts.mean(axis=1)
    residuals = counts - np.outer(day_means, hour_means) / counts.mean()
    noise_var = (residuals**2).sum() / ((_DAYS - 1) * (_HOURS - 1))

    moving_avg = (np.roll(hour_means, 1) + hour_means + np.roll(hour_means, -1)) / 3
    hour_means = _shrink_toward_prior(hour_means, moving_avg, noise_var / _DAYS * 2 / 3)
    # Impute zero-traffic days: an outage or a new topic is more likely than weekly seasonality.
    day_means = np.where(day_means > 0, day_means, day_means[day_means > 0].mean())
    day_means = _shrink_toward_prior(day_means, day_means.mean(), noise_var / _HOURS)
    return np.outer(day_means / day_means.mean(), hour_means)


def _shrink_toward_prior(
    estimate: np.ndarray, prior: np.ndarray, noise_var: float
) -> np.ndarray:
    """Shrink ``estimate`` toward ``prior`` by the fraction of variance attributable to noise."""
    total_var = np.mean((estimate - prior) ** 2)
    return prior + (estimate - prior) * (
        1 - noise_var / total_var if total_var > noise_var else 0
    )
