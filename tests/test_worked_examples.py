"""Small test cases with hand-calculated results, so that no job is validated only against its SQL query."""

import pytest
from coverbook.linkage.jobs import new_and_renewed_business
from coverbook.quality.jobs import (
    business_rules,
    dq_orphan_keys,
    dq_transaction_quarantine,
)
from coverbook.reconciliation import jobs as reconciliation
from coverbook.reports.jobs import timezone_effect
from tests.compare import as_dict, row_multiset, collect_rows
from tests.tables import make_booking_row, charge, make_contract_row


@pytest.fixture
def booked_june(raw_tables):
    """Create June reconciliation inputs. Amounts are powers of two, so each sum identifies its source rows."""
    transactions = [
        charge(1, "2025-06-10", "1"),
        charge(2, "2025-06-10", "2"),
        charge(3, "2025-06-10", "4"),
        charge(4, "2025-06-30", "8"),
        charge(5, "2025-06-10", "16", status="refunded"),
        charge(6, "2025-06-10", "32", status="failed"),
        charge(7, "2025-06-10", "64", "never_itemised"),
    ]
    ledger_rows = [
        *[make_booking_row(1, 1, "2025-06-11", "1")] * 2,
        make_booking_row(2, 2, "2025-06-11", "1.5"),
        make_booking_row(3, 4, "2025-07-01", "8"),
        make_booking_row(4, 5, "2025-06-11", "16"),
        make_booking_row(5, 6, "2025-06-11", "32"),
        make_booking_row(6, 99, "2025-06-11", "128"),
        make_booking_row(7, None, "2025-06-11", "256"),
    ]
    return raw_tables(
        premium_transactions=transactions,
        ledger_lines=ledger_rows,
        accounting_closing=[("acme", "2025-06", "400")],
    )


def test_line_items_are_classified_by_first_matching_cause(spark, booked_june):
    assert as_dict(
        reconciliation.reconciliation_line_items(spark, booked_june),
        "transaction_id",
        "finding",
    ) == {
        **dict.fromkeys([2, 5, 6], "amount_differs"),
        3: "not_booked",
        4: "other_month",
        99: "not_in_finance",
        None: "manual_entry",
    }


def test_gap_bridge_components_sum_to_total_gap(spark, booked_june):
    assert sorted(
        collect_rows(reconciliation.reconciliation_gap_bridge(spark, booked_june))
    ) == [
        ("acme", "2025-06", 15, 400, -385, -256, -128, 8, -16, -32, 0.5, 4, 34.5),
        ("acme", "2025-07", 0, 0, 0, 0, 0, -8, 0, 0, 0, 0, 8),
    ]


def test_each_reconciliation_basis_varies_one_rule(spark, raw_tables):
    transactions = [
        *[charge(1, "2025-06-10", "1")] * 2,
        charge(2, "2025-06-10", "-2"),
        charge(3, "2025-06-30T22:30", "8"),
        charge(4, "2025-06-10", "16", status="refunded"),
        charge(5, "2025-06-10", "32", status="failed"),
    ]
    input_dir = raw_tables(
        premium_transactions=transactions,
        accounting_closing=[("acme", "2025-06", "11"), ("acme", None, "5")],
    )
    comparison_df = reconciliation.reconciliation_basis_comparison(spark, input_dir)
    expected_gaps = {
        "gross": 0,
        "with_duplicates": 1,
        "uncorrected_sign": 4,
        "berlin_months": 8,
        "net": 16,
        "with_failed": 32,
    }
    assert set(collect_rows(comparison_df)) == {
        (basis, 1, int(gap == 0), gap) for basis, gap in expected_gaps.items()
    }


def test_cutoff_scan_matches_only_when_cutoff_is_between_charges(spark, raw_tables):
    transactions = [
        charge(1, "2025-06-30T19:30", "10"),
        charge(2, "2025-06-30T22:00", "3"),
    ]
    input_dir = raw_tables(
        premium_transactions=transactions,
        accounting_closing=[("acme", "2025-06", "10")],
    )
    gaps = as_dict(
        reconciliation.reconciliation_cutoff_scan(spark, input_dir),
        "shift_hours",
        "total_abs_gap",
    )
    assert gaps == {
        shift: 3 if shift < 2 else 0 if shift < 5 else 10 for shift in range(-24, 25)
    }


def test_gap_reversal_is_flagged_only_for_consecutive_months(spark, raw_tables):
    transactions = [charge(1, "2025-01-31", "10"), charge(2, "2025-03-31", "7")]
    closing_rows = [
        ("acme", "2025-02", "4"),
        ("ACME", "2025-02", "6"),
        ("acme", "2025-05", "7"),
    ]
    input_dir = raw_tables(
        premium_transactions=transactions, accounting_closing=closing_rows
    )
    gaps_df = reconciliation.reconciliation_running_gap(spark, input_dir)
    assert sorted(
        collect_rows(
            gaps_df.select("month", "gap", "running_gap", "reverses_next_month")
        )
    ) == [
        ("2025-01", 10, 10, True),
        ("2025-02", -10, 0, False),
        ("2025-03", 7, 7, False),
        ("2025-05", -7, 0, False),
    ]


def test_berlin_timezone_shifts_month_end_charges_to_next_month(spark, raw_tables):
    amounts_by_timestamp = {
        "2025-01-31T22:30": "1",
        "2025-01-31T23:30": "2",
        "2025-06-30T22:30": "4",
    }
    input_dir = raw_tables(
        premium_transactions=[
            charge(transaction_id, *row)
            for transaction_id, row in enumerate(amounts_by_timestamp.items())
        ]
    )
    assert sorted(
        collect_rows(timezone_effect(spark, input_dir).drop("party_key"))
    ) == [
        ("2025-01", 3, 1, -2, 0, 1),
        ("2025-02", 0, 2, 2, 1, 0),
        ("2025-06", 4, 0, -4, 0, 1),
        ("2025-07", 0, 4, 4, 1, 0),
    ]


def test_detects_orphan_keys_in_all_four_relationships(spark, raw_tables):
    input_dir = raw_tables(
        premium_transactions=[
            charge(1, "2023-12-31", party="a_b"),
            charge(2, "2024-01-01"),
        ],
        customer_contracts=[make_contract_row("ann", "2023-12-31", "2024-01-02")] * 2,
        accounting_closing=[
            ("a b", "2024-01", "1"),
            (" ACME", "2024-01", "1"),
            (None, "2024-01", "1"),
        ],
        ledger_lines=[
            make_booking_row(1, 2, "2024-01-02"),
            make_booking_row(2, 3, "2024-01-02"),
            make_booking_row(3, None, "2024-01-02"),
        ],
    )
    assert sorted(collect_rows(dq_orphan_keys(spark, input_dir))) == [
        ("closing_party", "a b", 1),
        ("contract_day", "2023-12-31", 2),
        ("ledger_transaction", "3", 1),
        ("transaction_date", "2023-12-31", 1),
    ]


def test_renewal_requires_same_product_within_thirty_days(spark, raw_tables):
    ended_contracts = [
        make_contract_row(user, "2025-01-01", "2025-05-31")
        for user in ("ann", "bo", "cy")
    ]
    later_contracts = [
        make_contract_row("ann", "2025-06-30"),
        make_contract_row("bo", "2025-07-05"),
        make_contract_row("cy", "2025-06-01", product="cat"),
    ]
    monthly_df = new_and_renewed_business(
        spark, raw_tables(customer_contracts=ended_contracts + later_contracts)
    )
    assert sorted(collect_rows(monthly_df)) == [
        ("cat", "2025-06", 1, 0, 30, 0),
        ("dog", "2025-01", 3, 0, 90, 0),
        ("dog", "2025-06", 0, 1, 0, 30),
        ("dog", "2025-07", 1, 0, 30, 0),
    ]


def test_quarantines_duplicate_and_invalid_transactions(spark, raw_tables):
    transactions = [
        *[charge(1, "2025-06-01")] * 3,
        *[charge(None, "2025-06-01")] * 2,
        charge(2, "2025-06-01", currency="USD"),
    ]
    quarantined_df = dq_transaction_quarantine(
        spark, raw_tables(premium_transactions=transactions)
    ).select("transaction_id", "reason")
    assert row_multiset(quarantined_df) == {
        (1, "superseded"): 2,
        (None, "null_id"): 2,
        (2, "foreign_currency"): 1,
    }
