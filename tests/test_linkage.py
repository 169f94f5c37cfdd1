"""Record linkage tests for misspelled partners, renewals and corrupted IDs.

All names and IDs are synthetic and corrupted for the tests.
"""

from datetime import date, datetime, timedelta
from random import Random

import pyarrow.parquet as pq
import pytest

from coverbook.linkage import jobs
from tests.compare import as_dict, row_multiset, collect_rows
from tests.tables import change, charge, make_contract_row


def create_raw_tables_with_parties(raw_tables, parties):
    return raw_tables(
        premium_transactions=[
            charge(txn_id, "2025-06-01", party=party)
            for txn_id, party in enumerate(parties)
        ]
    )


def test_typo_is_matched_at_any_position_in_long_key(spark, raw_tables):
    rng, canonical_by_typo = Random(4), {}
    for length in (64, 65, 128, 130):
        for position in {0, 1, 62, 63, min(64, length - 1), length - 2, length - 1}:
            for replacement in ("", "\N{DOG}"):
                key = "".join(rng.choices("abcdefgh", k=length))
                canonical_by_typo[
                    key[:position] + replacement + key[position + 1 :]
                ] = key
    clusters_df = jobs.party_spelling_clusters(
        spark,
        create_raw_tables_with_parties(
            raw_tables,
            [
                *canonical_by_typo,
                *canonical_by_typo.values(),
                *canonical_by_typo.values(),
            ],
        ),
    )
    assert as_dict(clusters_df, "party_key", "canonical_key") == canonical_by_typo | {
        key: key for key in canonical_by_typo.values()
    }


def test_long_renewal_chain_resolves_to_first_contract(spark, raw_tables):
    start_times = [datetime(2020, 1, 1) + timedelta(days) for days in range(2_050)]
    chains_df = jobs.contract_renewal_chains(
        spark,
        raw_tables(
            customer_contracts=[
                make_contract_row("ann", start, start) for start in start_times
            ]
        ),
    )
    expected = [
        (start.date(), date(2020, 1, 1), renewal_number)
        for renewal_number, start in enumerate(start_times)
    ]
    assert (
        sorted(
            collect_rows(
                chains_df.select("start_date", "chain_start_date", "renewal_number")
            )
        )
        == expected
    )


def test_renewal_must_start_within_thirty_days_of_churn(spark, raw_tables):
    terms = [
        ("2025-01-01", "2025-01-01"),
        ("2025-01-31", "2025-03-01"),
        ("2025-04-01", None),
        ("2025-04-02", None),
    ]
    raw_dir = raw_tables(
        customer_contracts=[make_contract_row("ann", *term) for term in terms]
    )
    chains_df = jobs.contract_renewal_chains(spark, raw_dir)
    assert [
        renewal_number
        for _, renewal_number in sorted(
            collect_rows(chains_df.select("start_date", "renewal_number"))
        )
    ] == [0, 1, 0, 0]


def test_customers_sharing_corrupted_id_are_disambiguated(spark, raw_tables):
    contracts = [
        make_contract_row("Mar-57", "2024-02-01", "2024-08-01", "1", "dog"),
        make_contract_row(
            "Mar-57", "2024-03-01", None, "2", "car", sold="2024-02-01T15:00"
        ),
        make_contract_row("Mar-57", "2024-08-10", None, "3", "dog"),
        make_contract_row("Mar-57", "2024-08-10", None, "4", None),
        make_contract_row("Mar-57", "2025-05-05", None, "5", "legal"),
        make_contract_row("Mar-57", "2025-05-05", None, "6", "cat"),
        make_contract_row("Jun-42", "2024-02-01", None, "7", "dog"),
        make_contract_row("ann", "2024-02-01", None, "8", "dog"),
    ]
    changes = [
        change(1, "2026-01-02", "3-57", "2025-05-05", product="legal"),
        change(2, "2026-01-02", "ann", "2024-02-01"),
        change(3, "2026-01-02", "fits-two-customers", "2024-02-01"),
    ]
    repaired_df = jobs.damaged_user_id_repair(
        spark, raw_tables(customer_contracts=contracts, contract_changes=changes)
    )
    assert as_dict(repaired_df, "premium", "user_id") == {
        **dict.fromkeys([1, 2, 3, 4], "Mar-57#2024-02-01"),
        **dict.fromkeys([5, 6], "3-57"),
        7: "Jun-42#2024-02-01",
        8: "ann",
    }
    assert row_multiset(repaired_df.select("repair")) == {
        ("separated",): 5,
        ("recovered",): 1,
        ("inferred",): 1,
        ("intact",): 1,
    }


def test_reconciled_spelling_variants_still_match_after_merging(spark, raw_tables):
    amounts = {
        "north_cover": "10",
        "nort_cover": "3",
        "alpha mutual": "20",
        "alpha_mutuel": "4",
    }
    transactions = [
        charge(txn_id, "2025-06-01", amount, party)
        for txn_id, (party, amount) in enumerate(amounts.items())
    ]
    transactions += [
        charge(8, "2025-06-02", "0", "north_cover"),
        charge(9, "2025-07-01", "6", "alpha mutual"),
    ]
    closing_rows = [
        (party.replace("_", " "), "2025-06", amount)
        for party, amount in amounts.items()
    ]
    closing_rows += [("nort cover", "2025-06", "30"), ("alfha mutual", "2025-07", "5")]
    raw_dir = raw_tables(
        premium_transactions=transactions, accounting_closing=closing_rows
    )
    reconciliation_df = jobs.reconciliation_by_proper_spelling(spark, raw_dir)
    assert sorted(
        collect_rows(
            reconciliation_df.select(
                "party_name", "month", "accounting_premium", "match_status"
            )
        )
    ) == [
        ("alpha mutual", "2025-06", 24, "Match"),
        ("alpha mutual", "2025-07", 5, "Difference"),
        ("north cover", "2025-06", 13, "Match"),
    ]
