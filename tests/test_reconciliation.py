"""Tests for the subset-sum search that explains reconciliation gaps, and for audit sampling."""

import math
from collections import defaultdict
from decimal import Decimal
from itertools import combinations
from random import Random

import pytest

from coverbook.reconciliation import jobs
from tests.compare import row_multiset
from tests.tables import charge


def get_suggested_sets(spark, raw_dir) -> dict[tuple, list[dict]]:
    suggestions = defaultdict(list)
    for row in (
        jobs.reconciliation_gap_combinations(spark, raw_dir).toArrow().to_pylist()
    ):
        suggestions[
            row["party_name"],
            row["month"],
            row["gross_vs_accounting_diff"],
            row["suggestion"],
        ].append(row)
    return suggestions


def get_transaction_ids(members: list[dict]) -> frozenset[int]:
    return frozenset(member["transaction_id"] for member in members)


def test_detects_refund_netting_and_early_cutoff_patterns(spark, raw_tables):
    refund_netting_rows = [charge(1, "2025-06-10", "100", "nets")] + [
        charge(txn_id, "2025-06-11", amount, "nets", "refunded")
        for txn_id, amount in [(2, "1"), (3, "2"), (4, "4")]
    ]
    early_cutoff_rows = [
        charge(txn_id, created_at, amount, "early")
        for txn_id, created_at, amount in [
            (11, "2025-06-30T20:00", "100"),
            (12, "2025-06-30T22:00", "1"),
            (13, "2025-06-30T23:10", "2"),
            (14, "2025-06-30T23:50", "4"),
        ]
    ]
    single_omission_rows = [
        charge(21, "2025-06-10", "100", "misses"),
        charge(22, "2025-06-10", "7", "misses"),
    ]
    closing_rows = [
        (party, "2025-06", premium)
        for party, premium in [("nets", "93"), ("early", "100"), ("misses", "100")]
    ]
    raw_dir = raw_tables(
        premium_transactions=refund_netting_rows
        + early_cutoff_rows
        + single_omission_rows,
        accounting_closing=closing_rows,
    )
    suggestions = get_suggested_sets(spark, raw_dir)
    assert {
        (party, suggestion): get_transaction_ids(members)
        for (party, _, _, suggestion), members in suggestions.items()
    } == {
        ("nets", "all refund_netted"): {2, 3, 4},
        ("early", "all moved_to_next within 2 h"): {12, 13, 14},
    }


def test_suggested_pairs_match_brute_force_search(spark, raw_tables):
    amounts = dict(enumerate(Random(5).sample(range(1, 60), 30)))
    failed_transactions = [
        charge(txn_id, "2025-06-15", str(amount), status="failed")
        for txn_id, amount in amounts.items()
    ]
    closing_rows = [
        ("acme", "2025-06", "61"),
        ("acme", "2025-06", "75"),
        ("acme", "2025-06", "75"),
    ]
    suggestions = get_suggested_sets(
        spark,
        raw_tables(
            premium_transactions=failed_transactions * 2,
            accounting_closing=closing_rows,
        ),
    )
    pairs = {
        (-amounts[left_id] - amounts[right_id], frozenset((left_id, right_id)))
        for left_id, right_id in combinations(amounts, 2)
    }
    expected = {(gap, members) for gap, members in pairs if gap in (-61, -75)}
    assert len(expected) > 5
    assert {
        (gap, get_transaction_ids(members))
        for (_, _, gap, _), members in suggestions.items()
    } == expected


def test_smallest_mixed_subsets_match_brute_force_search(spark, raw_tables):
    rng, transactions, closing_rows, expected = Random(8), [], [], set()
    for party_index in range(30):
        ids = range(100 * party_index, 100 * party_index + 9)
        amounts = dict(zip(ids, rng.sample(range(1, 2000), 9)))
        refunded_ids, failed_ids, month_end_ids = ids[:3], ids[3:6], ids[6:]
        for group_ids, status, day in (
            (refunded_ids, "refunded", 15),
            (failed_ids, "failed", 15),
            (month_end_ids, "processed", 30),
        ):
            transactions += [
                charge(
                    txn_id,
                    f"2025-06-{day}T12:00",
                    str(amounts[txn_id]),
                    f"p{party_index}",
                    status,
                )
                for txn_id in group_ids
            ]
        candidates = [
            (txn_id, amounts[txn_id]) for txn_id in (*refunded_ids, *month_end_ids)
        ] + [(txn_id, -amounts[txn_id]) for txn_id in (*refunded_ids, *failed_ids)]
        gap = sum(effect for _, effect in rng.sample(candidates, 2 + party_index % 4))
        closing_rows.append(
            (
                f"p{party_index}",
                "2025-06",
                str(sum(amounts[txn_id] for txn_id in month_end_ids) - gap),
            )
        )
        for size in range(5):
            if matching_subsets := [
                subset
                for subset in combinations(candidates, size)
                if sum(member[1] for member in subset) == gap
            ]:
                expected |= {
                    frozenset(subset) for subset in matching_subsets if size > 1
                }
                break
    suggestions = get_suggested_sets(
        spark,
        raw_tables(premium_transactions=transactions, accounting_closing=closing_rows),
    )
    assert {len(subset) for subset in expected} == {2, 3, 4}
    actual = {
        frozenset((member["transaction_id"], member["effect"]) for member in members)
        for members in suggestions.values()
    }
    assert actual == expected


def test_suggests_refund_subset_and_counts_equal_amount_alternatives(spark, raw_tables):
    transactions = [
        charge(txn_id, "2025-06-11", amount, "a", "refunded")
        for txn_id, amount in enumerate(["1", "2", "4", "50"])
    ]
    transactions += [
        charge(txn_id, "2025-06-11", "5", "b", "failed") for txn_id in range(10, 17)
    ]
    closing_rows = [("a", "2025-06", "-7"), ("b", "2025-06", "15")]
    suggestions = get_suggested_sets(
        spark,
        raw_tables(premium_transactions=transactions, accounting_closing=closing_rows),
    )
    actual = {
        party: (get_transaction_ids(members), members[0]["alternatives"])
        for (party, *_), members in suggestions.items()
    }
    assert len(suggestions) == 2 and actual == {
        "a": ({0, 1, 2}, 0),
        "b": ({10, 11, 12}, 4),
    }


def test_audit_sample_depends_on_seed_not_row_order(spark, raw_tables):
    transactions = [charge(txn_id, "2025-06-15") for txn_id in range(200)]

    def draw_sample(rows, seed):
        raw_dir = raw_tables(
            premium_transactions=rows,
            accounting_closing=[("acme", "2025-06", Decimal(1))],
        )
        return row_multiset(jobs.audit_sample(spark, raw_dir, size=7, seed=seed))

    baseline = draw_sample(transactions, seed=1)
    assert len(baseline) == 7
    assert (
        draw_sample(transactions[::-1], seed=1)
        == baseline
        != draw_sample(transactions, seed=2)
    )
