"""Model training and scoring jobs. Jobs with a holdout set log their error metrics and save them under `output_dir`."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from coverbook.functions.dates import utc_date
from coverbook.functions.money import cast_decimals_to_money
from coverbook.learning.churn import ChurnModel, early_churn_label
from coverbook.learning.forecast import (
    MAX_PEAK_FACTOR,
    build_daily_series,
    forecast,
    evaluate_forecast,
)
from coverbook.learning.scores import report_errors
from coverbook.learning.segments import FEATURE_COLUMNS, with_segments
from coverbook.learning.tariffs import (
    OUTLIER_FACTOR,
    MAX_TREND_FACTOR,
    Tariffs,
    verdict,
)
from coverbook.plans.inputs import (
    read_contracts,
    read_coverage_periods,
    read_transaction_fact,
)
from coverbook.reports.customers import compute_lifetime_metrics
from coverbook.settings import CALENDAR_START, REPORTING_DAY
from coverbook.sources.store import Table, TableStore
from coverbook.sources.workspace import checkpoint_summary, materialize_parquet

CHURN_ERRORS = Table("churn_model_errors")
FORECAST_ERRORS = Table("premium_forecast_errors")

_CONTRACT_COLUMNS = ("user_id", "product_group", "started_at", "premium")


def churn_risk_model(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    today: date = REPORTING_DAY,
) -> DataFrame:
    """Train an early churn model on prior years and score all contracts starting this year or later."""
    contracts = materialize_parquet(read_contracts(spark, input_dir, today))
    is_prior_year = utc_date("started_at") < today.replace(month=1, day=1)
    model = ChurnModel.fit(
        contracts.where(is_prior_year & early_churn_label(today).isNotNull())
    )
    scored = model.score(contracts.where(~is_prior_year)).withColumn(
        "churned_early", early_churn_label(today)
    )
    scored = materialize_parquet(
        scored.select(*_CONTRACT_COLUMNS, "churn_probability", "churned_early")
    )
    report_errors(TableStore(spark, output_dir), CHURN_ERRORS, model.errors(scored))
    return cast_decimals_to_money(scored)


def premium_forecast(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    learn_through: date = date(2025, 9, 30),
    last_day: date = REPORTING_DAY,
    highest_peak: float = MAX_PEAK_FACTOR,
) -> DataFrame:
    """Forecast daily gross premium per partner type through `last_day` and return it alongside the actuals."""
    if not CALENDAR_START <= learn_through < last_day:
        raise ValueError(
            f"learn_through must lie between {CALENDAR_START} and the day before last_day"
        )
    series = build_daily_series(
        read_transaction_fact(spark, input_dir), CALENDAR_START, learn_through, last_day
    )
    forecasts = checkpoint_summary(forecast(series, learn_through, highest_peak))
    report_errors(
        TableStore(spark, output_dir), FORECAST_ERRORS, evaluate_forecast(forecasts)
    )
    return cast_decimals_to_money(forecasts.drop("baseline_gross"))


def premium_plausibility_model(
    spark: SparkSession,
    input_dir: str,
    outlier_factor: float = OUTLIER_FACTOR,
    widest_trend: float = MAX_TREND_FACTOR,
) -> DataFrame:
    """Estimate each contract's expected premium and flag high and low outliers as likely data entry errors.

    `outlier_factor` excludes outliers from the fit, and `widest_trend` limits extrapolation from the product median.
    Set either to `inf` to disable it.
    """
    contracts = read_contracts(spark, input_dir).select(*_CONTRACT_COLUMNS)
    scored = Tariffs.fit(contracts, outlier_factor).with_expected_premium(
        contracts, widest_trend
    )
    return cast_decimals_to_money(scored.withColumn("verdict", verdict()))


def customer_segments(
    spark: SparkSession,
    input_dir: str,
    today: date = REPORTING_DAY,
    segments: int = 5,
    seed: int = 42,
) -> DataFrame:
    """Cluster customers by contract count, coverage duration and earned premium."""
    lifetime_metrics = compute_lifetime_metrics(
        read_coverage_periods(spark, input_dir, today), today
    )
    return cast_decimals_to_money(
        with_segments(
            materialize_parquet(lifetime_metrics.select("user_id", *FEATURE_COLUMNS)),
            segments,
            seed,
        )
    )
