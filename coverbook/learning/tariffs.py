"""Estimate a contract's expected premium from its product group and start time.

Tariffs grow at a constant annual rate, so a log-linear trend is fitted per product. Data entry errors are off by
orders of magnitude and would skew the fit, so only premiums near the product's median are used. For products with few
contracts, the slope is shrunk towards the pooled slope of all products.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exp,
    greatest,
    least,
    lit,
    log,
    rint,
    unix_seconds,
    when,
)

from coverbook.functions.columns import sum_columns
from coverbook.functions.dates import SECONDS_PER_DAY, utc_midnight
from coverbook.operators.joins import broadcast_if_small, lookup_join
from coverbook.operators.running import rows_through_current
from coverbook.settings import CALENDAR_START
from coverbook.sources.workspace import checkpoint_summary

# A premium is an outlier if it differs from the expected premium by more than this factor.
OUTLIER_FACTOR = 5.0

# To limit extrapolation, expected premiums are clipped to within this factor of the product's median.
MAX_TREND_FACTOR = 2.5

# Weight of the pooled slope against a product's own data, in squared years. Equivalent to about 15 contracts.
_POOLED_SLOPE_WEIGHT = 5.0

# Histogram bin width for log premiums. Each product has at most a few hundred bins.
_BIN_WIDTH = 0.1


@dataclass(frozen=True)
class Tariffs:
    """Fitted parameters, one row per product group: `median` and `mean` log premium, `mean_year` and annual `slope`."""

    products: DataFrame

    @classmethod
    def fit(
        cls, contracts: DataFrame, outlier_factor: float = OUTLIER_FACTOR
    ) -> "Tariffs":
        """Fit the model on staged contracts in a single pass by aggregating moments per log-premium bin.

        Premiums that differ from their product's median by more than `outlier_factor` are excluded from the fit.
        """
        x, y = _start_year(), log("premium")
        moments = {"n": lit(1), "x": x, "y": y, "xx": x * x, "xy": x * y}
        bins = contracts.groupBy(
            "product_group", (rint(y / _BIN_WIDTH) * _BIN_WIDTH).alias("band")
        ).agg(*(F.sum(value).alias(name) for name, value in moments.items()))
        window = Window.partitionBy("product_group")
        reaches_median = F.sum("n").over(
            rows_through_current(window.orderBy("band"))
        ) * 2 >= F.sum("n").over(window)
        inliers = (
            bins.withColumn("upper_band", when(reaches_median, col("band")))
            .withColumn("median", F.min("upper_band").over(window))
            .where(F.abs(col("band") - col("median")) <= math.log(outlier_factor))
        )
        totals = checkpoint_summary(
            inliers.groupBy("product_group", "median").agg(*sum_columns(*moments))
        )

        n, x, y, xx, xy = map(col, moments)
        ss_xx, ss_xy = xx - x * x / n, xy - x * y / n
        pooled_slope = (
            totals.agg(F.sum(ss_xy) / (F.sum(ss_xx) + _POOLED_SLOPE_WEIGHT)).first()[0]
            or 0.0
        )
        slope = (ss_xy + _POOLED_SLOPE_WEIGHT * pooled_slope) / (
            ss_xx + _POOLED_SLOPE_WEIGHT
        )
        trend_params = [
            (y / n).alias("mean"),
            (x / n).alias("mean_year"),
            slope.alias("slope"),
        ]
        return cls(
            broadcast_if_small(totals.select("product_group", "median", *trend_params))
        )

    def with_expected_premium(
        self, contracts: DataFrame, max_trend_factor: float = MAX_TREND_FACTOR
    ) -> DataFrame:
        """Add `expected_premium`, which is null only for product groups not seen in training."""
        log_prediction = col("mean") + col("slope") * (_start_year() - col("mean_year"))
        log_bound = math.log(max_trend_factor)
        expected = exp(
            least(
                greatest(log_prediction, col("median") - log_bound),
                col("median") + log_bound,
            )
        )
        enriched = lookup_join(contracts, self.products, ["product_group"])
        return enriched.select(*contracts.columns, expected.alias("expected_premium"))


def verdict() -> Column:
    """Classify `premium` as too low, too high or plausible relative to `expected_premium`."""
    premium = col("premium")
    expected = col("expected_premium")
    too_low = premium < expected / OUTLIER_FACTOR
    too_high = premium > expected * OUTLIER_FACTOR
    return when(too_low, "too_low").when(too_high, "too_high").otherwise("plausible")


def _start_year() -> Column:
    """Return `started_at` in years since `CALENDAR_START`. Small values keep the sums of squares numerically stable."""
    seconds = unix_seconds("started_at") - unix_seconds(
        utc_midnight(lit(CALENDAR_START))
    )
    return seconds / (365.25 * SECONDS_PER_DAY)
