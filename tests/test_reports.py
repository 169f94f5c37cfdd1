"""Tests of reports with non-default dates and periods against hand-calculated examples."""

from datetime import date

from coverbook.reports import jobs
from tests.compare import collect_rows
from tests.tables import charge, make_contract_row

TODAY = date(2025, 6, 10)

# Every monthly premium is 30, and April and June have 30 days, so a contract earns 1 per covered day in those months.
CONTRACTS = [
    make_contract_row("ann", "2025-04-01", "2025-04-10"),
    make_contract_row("ann", "2025-04-06", "2025-04-20"),
    make_contract_row("ann", "2025-06-01"),
    make_contract_row("ann", "2025-06-06", "2025-12-31", product="cat"),
    make_contract_row("bo", "2025-04-21", "2025-04-30"),
    make_contract_row("cy", "2025-06-10"),
    make_contract_row("di", "2025-06-11"),
]


def test_date_range_filters_premium_but_not_refund_count(spark, raw_tables):
    transactions = [
        charge(1, "2025-01-31", "30"),
        charge(2, "2025-01-01", "10", "zeta"),
        charge(3, "2025-02-01", "5", "zeta", "refunded"),
    ]
    raw_dir = raw_tables(premium_transactions=transactions)
    assert set(
        collect_rows(
            jobs.premium_by_party_report(
                spark, raw_dir, date(2025, 1, 1), date(2025, 1, 31)
            )
        )
    ) == {
        ("acme", False, 30, 30, 0, 0.75),
        ("zeta", False, 10, 10, 1, 0.25),
        (None, True, 40, 40, 1, 1.0),
    }


def test_overlapping_days_count_once_but_earn_premium_per_contract(spark, raw_tables):
    lifetime_df = jobs.customer_lifetime_premium(
        spark, raw_tables(customer_contracts=CONTRACTS), TODAY
    )
    metrics_df = lifetime_df.select(
        "user_id", "active_days", "earned_premium", "premium_in_force"
    )
    assert sorted(collect_rows(metrics_df)) == [
        ("ann", 30, 40, 60),
        ("bo", 10, 10, 0),
        ("cy", 1, 1, 30),
    ]


def test_reactivated_customer_counts_in_original_cohort(spark, raw_tables):
    assert sorted(
        collect_rows(
            jobs.cohort_retention(
                spark, raw_tables(customer_contracts=CONTRACTS), TODAY
            )
        )
    ) == [
        ("2025-04", 0, 2, 2, 1.0, 35),
        ("2025-04", 1, 2, 0, 0.0, 0),
        ("2025-04", 2, 2, 1, 0.5, 15),
        ("2025-06", 0, 1, 1, 1.0, 1),
    ]


def test_survival_curve_censors_open_contracts_at_reporting_date(spark, raw_tables):
    survival_df = jobs.contract_survival_curve(
        spark, raw_tables(customer_contracts=CONTRACTS), TODAY
    )
    assert sorted(collect_rows(survival_df)) == [
        ("dog", 9, 4, 2, 0.5),
        ("dog", 14, 1, 1, 0.0),
    ]


def test_monthly_movement_carries_opening_balance_from_prior_months(spark, raw_tables):
    raw_dir = raw_tables(customer_contracts=CONTRACTS)
    movement_df = jobs.portfolio_monthly_movement(
        spark, raw_dir, date(2025, 12, 15), date(2026, 1, 15)
    )
    assert sorted(row[:6] for row in collect_rows(movement_df)) == [
        ("cat", "2025-12", 1, 0, 1, 0),
        ("cat", "2026-01", 0, 0, 0, 0),
        ("dog", "2025-12", 3, 0, 0, 3),
        ("dog", "2026-01", 3, 0, 0, 3),
    ]


def test_cross_holding_counts_only_contracts_active_on_reporting_date(
    spark, raw_tables
):
    product_pairs_df = jobs.product_cross_holding(
        spark, raw_tables(customer_contracts=CONTRACTS), TODAY
    )
    assert sorted(collect_rows(product_pairs_df)) == [
        ("cat", "dog", 1, 1, 1.0, 1.0),
        ("dog", "cat", 2, 1, 0.5, 1.0),
    ]
