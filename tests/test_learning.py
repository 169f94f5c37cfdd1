"""Tests of the ML models against simple baselines on held-out data, and on sparse or degenerate training data."""

from datetime import date
from pathlib import Path

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from coverbook.learning import jobs
from coverbook.learning.churn import ChurnModel
from coverbook.plans.inputs import read_contracts
from tests.compare import assert_results_equal, collect_rows
from tests.tables import make_contract_row


def to_pandas(df):
    return df.toArrow().to_pandas()


def test_churn_scoring_has_no_target_leakage(spark, awkward_tables):
    contracts_df = read_contracts(spark, awkward_tables)
    model = ChurnModel.fit(contracts_df.where(col("product_group").isin("dog", "cat")))
    scored_pdf = to_pandas(
        model.score(
            contracts_df.drop("churned_at", "is_active", "contract_duration_days")
        )
    )
    assert len(scored_pdf) == contracts_df.count()
    assert scored_pdf.churn_probability.between(0, 1, inclusive="neither").all()


@pytest.mark.parametrize("history", [[], [make_contract_row("ann", "2024-01-01")]])
def test_churn_is_scored_without_positive_training_examples(spark, raw_tables, history):
    scored_df = jobs.churn_risk_model(
        spark,
        raw_tables(
            customer_contracts=[*history, make_contract_row("bo", "2025-03-01")]
        ),
    )
    ((probability,),) = collect_rows(scored_df.select("churn_probability"))
    assert 0 < probability <= 0.5


def test_forecast_has_no_leakage_from_forecast_period(spark, small_tables, tmp_path):
    transactions = pq.read_table(Path(small_tables, "premium_transactions.parquet"))
    in_forecast_period = pc.greater_equal(
        transactions["created_at"].cast("date32"), date(2025, 10, 1)
    )
    training_data = transactions.filter(
        pc.invert(
            pc.is_in(
                transactions["transaction_id"],
                transactions.filter(in_forecast_period)["transaction_id"],
            )
        )
    )
    pq.write_table(training_data, tmp_path / "premium_transactions.parquet")
    assert_results_equal(
        *(
            jobs.premium_forecast(spark, raw_dir).drop("actual_gross")
            for raw_dir in (small_tables, str(tmp_path))
        )
    )


def test_forecast_is_finite_on_sparse_series(spark, awkward_tables):
    assert (
        to_pandas(jobs.premium_forecast(spark, awkward_tables))
        .forecast_gross.between(0, 1e300)
        .all()
    )


def test_expected_premium_beats_product_median_baseline(spark, medium_tables):
    contracts_pdf = to_pandas(jobs.premium_plausibility_model(spark, medium_tables))
    premium = contracts_pdf.premium.astype(float)
    median = premium.groupby(contracts_pdf.product_group, dropna=False).transform(
        "median"
    )
    ratio = premium / contracts_pdf.expected_premium
    assert np.log(ratio).abs().mean() < 0.93 * np.log(premium / median).abs().mean()
    assert (
        contracts_pdf.verdict
        == np.select([ratio < 1 / 5, ratio > 5], ["too_low", "too_high"], "plausible")
    ).all()
    assert set(contracts_pdf.verdict) == {"too_low", "too_high", "plausible"}


@pytest.mark.parametrize("tables", ["small_tables", "large_tables"])
def test_segments_are_compact_and_customers_are_assigned_to_nearest_centroid(
    spark, request, tables
):
    customers_pdf = to_pandas(
        jobs.customer_segments(spark, request.getfixturevalue(tables))
    )
    log_features = np.log1p(
        customers_pdf[["contracts", "active_days", "earned_premium"]].astype(float)
    )
    features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = features.groupby(customers_pdf.segment).mean()
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assigned_squared_distances = squared_distances[
        np.arange(len(customers_pdf)), customers_pdf.segment
    ]
    assert (assigned_squared_distances <= squared_distances.min(axis=1)).mean() >= 0.97
    assert assigned_squared_distances.sum() <= 0.4 * (features**2).sum().sum()


def test_identical_customers_share_one_segment(spark, raw_tables):
    raw_dir = raw_tables(
        customer_contracts=[
            make_contract_row(user_id, "2025-01-01") for user_id in ("ann", "bo", "cy")
        ]
    )
    assert (
        collect_rows(jobs.customer_segments(spark, raw_dir).select("segment"))
        == [(0,)] * 3
    )


def test_outlier_customer_does_not_reduce_segment_count(spark, raw_tables):
    similar_contracts = [
        make_contract_row(
            f"user{cents}", "2025-01-01", premium=f"{30 + cents / 100:.2f}"
        )
        for cents in range(120)
    ]
    raw_dir = raw_tables(
        customer_contracts=similar_contracts
        + [make_contract_row("fleet", "2024-01-01")] * 3000
    )
    assert set(
        collect_rows(jobs.customer_segments(spark, raw_dir).select("segment"))
    ) == {(segment,) for segment in range(5)}
