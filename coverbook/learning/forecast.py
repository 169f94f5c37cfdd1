"""Forecast daily gross premium per partner type.

    gross = (recent daily charge count + trend) x weekday factor x day-of-month factor x median charge

Trend and seasonality are fitted on charge counts and the charge amount is a median, so the forecast is robust to
outlier amounts. Seasonality follows the billing cycle and is shared by all partner types.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    explode,
    greatest,
    last_day,
    least,
    lit,
    median,
    regr_slope,
    sequence,
    trunc,
    try_divide,
    unix_date,
    weekday,
    when,
)

from coverbook.functions.money import or_zero
from coverbook.learning.scores import compute_holdout_errors
from coverbook.plans.dimensions import with_party_attributes
from coverbook.sources.workspace import checkpoint_summary

# Trailing days of training data used to estimate the level, median charge and baseline.
LOOKBACK_DAYS = 92

# Daily charge counts above this multiple of the median are treated as outliers, e.g. from a migration.
MAX_PEAK_FACTOR = 8.0

# Pseudo-count of charges used to smooth each seasonal factor towards 1.
_PRIOR_CHARGES = 100
_FIT_ITERATIONS = 2


def build_daily_series(
    fact: DataFrame, start_date: date, train_end: date, end_date: date
) -> DataFrame:
    """Build a zero-filled daily series of gross premium and charge counts per partner type seen by `train_end`."""
    filtered = fact.where(
        col("party_key").isNotNull()
        & col("transaction_date").between(start_date, end_date)
    )
    gross = col("gross_premium_amount")
    grouped = with_party_attributes(filtered).groupBy(
        "party_type", col("transaction_date").alias("day")
    )
    observed = checkpoint_summary(
        grouped.agg(F.sum(gross).alias("gross"), count_if(gross > 0).alias("charges"))
    )
    # One partition is enough: there is one row per day for each of four types, regardless of transaction volume.
    observed = observed.coalesce(1)
    party_types = (
        observed.where(col("day") <= train_end).select("party_type").distinct()
    )
    date_spine = party_types.withColumn(
        "day", explode(sequence(lit(start_date), lit(end_date)))
    )
    series = date_spine.join(observed, ["party_type", "day"], "left")
    return series.withColumns({name: or_zero(name) for name in ("gross", "charges")})


def forecast(
    series: DataFrame, train_end: date, max_peak_factor: float = MAX_PEAK_FACTOR
) -> DataFrame:
    """Compute `forecast_gross` and `baseline_gross` for each day after `train_end` in a `build_daily_series` result.

    Daily charge counts in the training data are capped at `max_peak_factor` * (median + 1); infinity disables the cap.
    """
    day = col("day")
    is_training = day <= train_end
    is_recent = is_training & (day > train_end - timedelta(days=LOOKBACK_DAYS))
    type_window = Window.partitionBy("party_type")
    cap = max_peak_factor * (
        median(when(is_training, col("charges"))).over(type_window) + 1
    )
    seasonal_series = _with_seasonality(
        series.withColumn("past_charges", when(is_training, least("charges", cap)))
    )
    deseasonalized = col("past_charges") / col("rhythm")
    epoch_day = unix_date(day)
    gross = col("gross").cast("double")

    def recent_mean(value: Column) -> Column:
        return avg(when(is_recent, value)).over(type_window)

    slope = or_zero(regr_slope(deseasonalized, epoch_day).over(type_window))
    level = greatest(
        recent_mean(deseasonalized) + slope * (epoch_day - recent_mean(epoch_day)),
        lit(0.0),
    )
    median_charge = or_zero(
        median(when(is_recent, try_divide(gross, "charges"))).over(type_window)
    )
    forecasts = seasonal_series.select(
        "party_type",
        day.alias("forecast_date"),
        F.round(level * col("rhythm") * median_charge, 2).alias("forecast_gross"),
        col("gross").alias("actual_gross"),
        recent_mean(gross).alias("baseline_gross"),
    )
    return forecasts.where(col("forecast_date") > train_end)


def evaluate_forecast(forecasts: DataFrame) -> DataFrame:
    """Compute the mean absolute error of the forecast and of a baseline that predicts the recent mean."""
    model_error, baseline_error = (
        F.abs(col(name) - col("actual_gross"))
        for name in ("forecast_gross", "baseline_gross")
    )
    return compute_holdout_errors(
        forecasts, "mean absolute error", model_error, baseline_error
    )


def _with_seasonality(series: DataFrame) -> DataFrame:
    """Add the seasonal index `rhythm`: the product of weekday and day-of-month factors, estimated by backfitting."""
    day, charges = col("day"), col("past_charges")
    season_keys = {
        "by_weekday": weekday(day),
        "by_date": when(day != last_day(day), F.day(day)),
    }
    month_window = Window.partitionBy("party_type", trunc(day, "month"))
    fitted = series.withColumns(
        {
            "month_mean": when(charges.isNotNull(), avg(charges).over(month_window)),
            **dict.fromkeys(season_keys, lit(1.0)),
        }
    )
    for factor, other in [
        ("by_date", "by_weekday"),
        ("by_weekday", "by_date"),
    ] * _FIT_ITERATIONS:
        season_window = Window.partitionBy(season_keys[factor])
        actual, expected = (
            F.sum(value).over(season_window)
            for value in (charges, col("month_mean") * col(other))
        )
        fitted = fitted.withColumn(
            factor,
            (or_zero(actual) + _PRIOR_CHARGES) / (or_zero(expected) + _PRIOR_CHARGES),
        )
    return fitted.withColumn("rhythm", col("by_weekday") * col("by_date"))
