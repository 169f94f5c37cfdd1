"""Tests of the warehouse models against hand-calculated examples."""

from datetime import date
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from coverbook.plans import jobs
from coverbook.plans.dimensions import build_date_dimension
from coverbook.plans.inputs import read_reconciliation
from coverbook.plans.tables import FACT_CUSTOMERS_DAILY
from coverbook.settings import BERLIN, REPORTING_DAY
from tests.compare import as_dict, assert_results_equal, collect_rows, run_statement
from tests.tables import charge


def test_deduplication_keeps_latest_version_regardless_of_arrival_order(
    spark, raw_tables
):
    transactions = [
        charge(1, "2025-06-02", "5", received="2025-06-02"),
        charge(1, "2025-06-01", "9", received="2025-06-09"),
        charge(1, None, "99", received="2025-06-10"),
        charge(2, "2025-06-01", "1"),
        charge(2, "2025-06-01", "2"),
        charge(None, "2025-06-01"),
    ]
    jobs.stg_transactions(spark, raw_tables(premium_transactions=transactions))
    assert as_dict(
        spark.table("stg_transactions"), "transaction_id", "premium_amount"
    ) == {1: 5, 2: 2}


def test_gross_and_net_premiums_depend_on_status_and_sign(spark, raw_tables):
    expected = {
        ("processed", "10"): (10, 10),
        (" Process", "-10"): (10, 10),
        ("refunded", "10"): (0, -10),
        ("refunded", "-10"): (0, 10),
        ("failed", "10"): (0, 0),
        (None, "10"): (0, 0),
        ("processed", None): (None, None),
        ("refunded", None): (0, None),
    }
    transactions = [
        charge(txn_id, "2025-06-01", amount, status=status)
        for txn_id, (status, amount) in enumerate(expected)
    ]
    premiums_df = jobs.int_premium_rules(
        spark, raw_tables(premium_transactions=transactions)
    ).orderBy("transaction_id")
    assert collect_rows(
        premiums_df.select("gross_premium_amount", "net_premium_amount")
    ) == list(expected.values())


@pytest.mark.parametrize(("zone", "month"), [("UTC", "2025-06"), (BERLIN, "2025-07")])
def test_month_boundaries_use_reporting_time_zone(spark, raw_tables, zone, month):
    premiums_df = jobs.int_premium_rules(
        spark, raw_tables(premium_transactions=[charge(1, "2025-06-30T22:30")]), zone
    )
    assert collect_rows(premiums_df.select("year_month")) == [(month,)]


def test_date_dimension_weeks_start_on_sunday(spark, small_tables):
    assert_results_equal(
        build_date_dimension(spark, REPORTING_DAY),
        run_statement("dim_date", small_tables),
    )


def test_reconciliation_compares_gross_and_keeps_unmatched_rows(spark, raw_tables):
    transactions = [
        charge(1, "2025-06-01", "100"),
        charge(2, "2025-06-02", "30", status="refunded"),
        charge(3, "2025-07-01", "100"),
        charge(4, "2025-06-01", "7", party="north_re"),
    ]
    closing_rows = [
        (" ACME", "2025-06", "100"),
        ("acme", "2025-07", "100.01"),
        ("north_re", "2025-06", "7"),
    ]
    reconciliation_df = read_reconciliation(
        spark,
        raw_tables(premium_transactions=transactions, accounting_closing=closing_rows),
    )
    assert sorted(collect_rows(reconciliation_df)) == [
        ("acme", "2025-06", 100, 70, 100, 0, 30, "Match"),
        (
            "acme",
            "2025-07",
            100,
            100,
            Decimal("100.01"),
            Decimal("-0.01"),
            0,
            "Difference",
        ),
        ("north re", "2025-06", 7, 7, None, 7, 0, "Accounting value is missing"),
        ("north_re", "2025-06", None, None, 7, -7, 0, "Finance value is missing"),
    ]


def test_daily_fact_is_partitioned_by_month_and_sorted_within_files(
    spark, small_tables, store
):
    jobs.fact_customers_daily(spark, small_tables, store.root)
    for file_uri in store.read(FACT_CUSTOMERS_DAILY).inputFiles():
        rows = pq.ParquetFile(file_uri.removeprefix("file://")).read().to_pylist()
        assert all(
            f"year_month={row['calendar_date']:%Y-%m}" in file_uri and row["loaded_at"]
            for row in rows
        )
        sort_keys = [
            (
                row["product_group_key"] is not None,
                row["product_group_key"] or "",
                row["user_id"],
            )
            for row in rows
        ]
        assert sort_keys == sorted(sort_keys)
