"""Anomaly detection for row and distinct counts, based on each column's load history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from keyatlas.functions.times import epoch_days
from keyatlas.operators.frames import with_column_computed_once
from keyatlas.operators.ordering import Timelines
from keyatlas.schemas import COLUMN_NAMES

# Converts a median absolute deviation to the standard deviation of the difference of two normally distributed counts.
_MAD_TO_STEP_NOISE = 1.4826 * 2**0.5
# With fewer prior loads than this, a single outlier would dominate the growth and noise estimates.
_MIN_LOADS = 5


def find_anomalous_counts(
    accepted_df: DataFrame,
    max_deviation: float = 6.0,
    min_noise: float = 0.04,
    min_difference: int = 5,
    lookback: int = 8,
) -> DataFrame:
    """Find row and distinct counts that deviate from a forecast based on the column's last ``lookback`` loads.

    Only prior loads are used, so a load can be validated before it is merged. Growth is the Theil-Sen slope
    of the prior counts on a log scale. Each prior count is extrapolated at that rate to produce a forecast,
    and noise is the spread of the forecasts, with a floor of ``min_noise``. With fewer than five prior loads,
    growth defaults to 0 and noise to twice ``min_noise``.

    A count is anomalous if it differs from the median forecast and from the two latest forecasts by more than
    ``max_deviation`` times the noise and by at least ``min_difference``. This avoids flagging the recovery
    after a bad load or the second load after a level shift.

    Returns the ``COLUMN_NAMES`` columns, ``load_ts``, ``measure``, ``observed``, ``expected``, ``deviation`` (in
    units of noise) and ``reason``: ``fell``, ``jumped``, or ``negative`` (a negative count is always invalid).
    """
    observed, history, forecasts, residual, noise = map(
        F.col, ("observed", "past", "forecasts", "gap", "noise")
    )
    is_negative = observed < 0
    has_min_history = F.size(history) >= _MIN_LOADS
    robust_std = _MAD_TO_STEP_NOISE * _median(
        F.transform(forecasts, lambda level: F.abs(level - F.col("median")))
    )
    derived_columns = {
        "growth": F.when(has_min_history, _theil_sen_slope(history)).otherwise(0.0),
        "forecasts": F.transform(
            history,
            lambda p: p["level"] + F.col("growth") * (F.col("point.day") - p["day"]),
        ),
        "median": _median(forecasts),
        "noise": F.when(
            has_min_history, F.greatest(robust_std, F.lit(min_noise))
        ).otherwise(2 * min_noise),
        "gap": F.when(
            ~is_negative,
            _nearest_gap(
                F.array_append(F.slice(F.reverse(forecasts), 1, 2), F.col("median"))
            ),
        ),
    }
    df = _with_history(accepted_df, lookback).filter(
        is_negative | (F.col("widest_gap") > max_deviation * min_noise)
    )
    for name, expr in derived_columns.items():
        df = with_column_computed_once(df, name, expr)

    expected = F.expm1(F.col("point.level") - residual)
    is_outlier = (F.abs(residual) > max_deviation * noise) & (
        F.abs(observed - expected) >= min_difference
    )
    return df.filter(is_negative | is_outlier).select(
        *COLUMN_NAMES,
        "load_ts",
        "measure",
        "observed",
        expected.alias("expected"),
        (residual / noise).alias("deviation"),
        F.when(is_negative, "negative")
        .when(residual < 0, "fell")
        .otherwise("jumped")
        .alias("reason"),
    )


def _with_history(accepted_df: DataFrame, lookback: int) -> DataFrame:
    """Return one row per count, with its ``point`` (day, log count) and the ``past`` points of its time series.

    No slope between past points can exceed the steepest slope between consecutive points. ``widest_gap`` is
    therefore a cheap upper bound on the residual, which lets most counts skip full scoring.
    """
    observed = F.col("observed")
    point = F.struct(
        epoch_days("load_ts").alias("day"),
        F.log1p(F.greatest(observed, F.lit(0))).alias("level"),
    )
    previous = F.col("before")
    current = F.col("point")

    def add_history_columns(
        counts_df: DataFrame, series_window: WindowSpec
    ) -> DataFrame:
        history_window = series_window.rowsBetween(-lookback, -1)
        max_slope = F.zeroifnull(
            F.max(F.abs(_slope(previous, current))).over(history_window)
        )
        max_residual = F.abs(current["level"] - previous["level"]) + max_slope * (
            current["day"] - previous["day"]
        )
        lagged_df = counts_df.withColumn("before", F.lag(current).over(series_window))
        return lagged_df.withColumns(
            {
                "past": F.collect_list(current).over(history_window),
                "widest_gap": max_residual,
            }
        )

    counts_df = (
        accepted_df.unpivot(
            [*COLUMN_NAMES, "load_ts"],
            ["total_rows", "distinct_values"],
            "measure",
            "observed",
        )
        .filter(observed.isNotNull())
        .withColumns({"point": point, "is_negative": observed < 0})
    )
    # Partition negative counts into a separate series so they do not affect forecasts for valid counts.
    series_keys = [*COLUMN_NAMES, "measure", "is_negative"]
    return Timelines.of(accepted_df, "load_ts").over(
        counts_df, series_keys, add_history_columns, reach=lookback + 1
    )


def _slope(start: Column, end: Column) -> Column:
    return F.try_divide(end["level"] - start["level"], end["day"] - start["day"])


def _median(values: Column) -> Column:
    def median_of_sorted(sorted_values: Column) -> Column:
        size = F.size(sorted_values)
        return (
            F.get(sorted_values, F.shiftright(size - 1, 1))
            + F.get(sorted_values, F.shiftright(size, 1))
        ) / 2

    return F.transform(F.array(F.sort_array(values)), median_of_sorted)[0]


def _theil_sen_slope(points: Column) -> Column:
    slopes = F.transform(
        points,
        lambda end, i: F.transform(
            F.slice(points, 1, i), lambda start: _slope(start, end)
        ),
    )
    return _median(F.flatten(slopes))


def _nearest_gap(forecasts: Column) -> Column:
    """Return the signed residual of the row's ``point`` relative to the nearest of ``forecasts``."""
    residuals = F.transform(forecasts, lambda forecast: F.col("point.level") - forecast)
    return F.array_min(
        F.transform(
            residuals, lambda r: F.struct(F.abs(r).alias("size"), r.alias("gap"))
        )
    )["gap"]
