"""Tests for streaming tables across micro-batches: late data, restated rows and interruptions between writes."""

from datetime import date
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from coverbook.operators.joins import filter_by_batch_ids
from coverbook.session import configured
from coverbook.sources.raw import TRANSACTIONS
from coverbook.sources.store import Table
from coverbook.streaming import jobs
from coverbook.streaming.feed_monitor import FeedMonitor
from coverbook.streaming.refund_windows import RefundWindows
from coverbook.streaming.state import has_batch, log_versions
from tests.compare import as_dict, collect_rows
from tests.tables import (
    SCHEMAS,
    make_booking_row,
    change,
    charge,
    make_contract_row,
    write_table,
)


@pytest.fixture
def deliver(spark, store, tmp_path):
    """Provide a helper that writes one landing file per table, runs the job on pending data and returns its output."""
    file_counter = count()
    landing_dir = tmp_path / "landing"
    for name in SCHEMAS:
        (landing_dir / name).mkdir(parents=True)

    def write_and_run(job, input_dir="", **tables):
        for name, rows in tables.items():
            write_table(
                landing_dir / name / f"{next(file_counter)}.parquet", name, rows
            )
        return job(spark, input_dir, store.root, landing_dir=str(landing_dir))

    return write_and_run


def test_restated_charge_is_retracted_from_previous_aggregate(deliver):
    def run_batch(*transactions):
        monthly_df = deliver(
            jobs.stream_monthly_premiums, premium_transactions=transactions
        )
        return sorted(
            collect_rows(
                monthly_df.select(
                    "party_name", "month", "gross_premium_amount", "transaction_count"
                )
            )
        )

    first_batch = [
        charge(1, "2025-06-01", "10"),
        charge(2, "2025-06-01", None),
        charge(3, "2025-01-01", "5"),
    ]
    assert run_batch(*first_batch) == [
        ("Acme", "2025-01", 5, 1),
        ("Acme", "2025-06", 10, 2),
    ]
    restated_totals = [("Acme", "2025-06", None, 1), ("Zeta", "2025-07", 17, 2)]
    assert (
        run_batch(
            charge(1, "2025-07-01", "12", "zeta"), charge(3, "2025-07-01", "5", "zeta")
        )
        == restated_totals
    )
    assert run_batch(*first_batch, charge(1, "2024-01-01", "99")) == restated_totals


def test_reconciliation_item_closes_on_match_and_reopens_when_restated(
    deliver, raw_tables
):
    input_dir = raw_tables(accounting_closing=[("acme", "2025-06", "10")])

    def run_batch(*transactions):
        return collect_rows(
            deliver(
                jobs.stream_reconciliation, input_dir, premium_transactions=transactions
            ).select("match_status")
        )

    assert run_batch() == [("Finance value is missing",)]
    assert run_batch(charge(1, "2025-06-01", "10")) == []
    assert run_batch(charge(1, "2025-06-02", "11")) == [("Difference",)]


def test_sliding_windows_deduplicate_and_tolerate_future_dated_charge(deliver, store):
    original = charge(1, "2025-06-02", "10")
    future_dated = charge(2, "2031-01-06", received="2025-06-02")
    duplicate = charge(1, "2025-06-02", "10", received="2025-06-09")
    refund = charge(3, "2025-06-03", "4", status="refunded", received="2025-06-10")
    late_charge = charge(4, "2025-06-03", received="2025-06-10T00:00:01")
    deliver(
        jobs.stream_refund_rate_sliding,
        premium_transactions=[original, original, future_dated],
    )
    deliver(jobs.stream_refund_rate_sliding, premium_transactions=[duplicate])
    windows_df = deliver(
        jobs.stream_refund_rate_sliding, premium_transactions=[refund, late_charge]
    )

    window_starts = [
        date(2025, 5, 12),
        date(2025, 5, 19),
        date(2025, 5, 26),
        date(2025, 6, 2),
    ]
    assert sorted(collect_rows(windows_df.where("window_start < '2030'"))) == [
        ("acme", day, 2, 10, 4, 0.4) for day in window_starts
    ]
    assert collect_rows(
        store.read(RefundWindows.late_rows).select("transaction_id")
    ) == [(4,)]


def test_out_of_order_file_is_counted_once(deliver):
    january_charge = charge(9, "2025-01-06")
    for transactions in (
        [charge(1, "2025-06-02")],
        [charge(2, "2025-06-03")],
        [january_charge],
        [january_charge],
    ):
        windows_df = deliver(
            jobs.stream_refund_rate_sliding, premium_transactions=transactions
        )
    assert (
        collect_rows(windows_df.where("window_start < '2025-05-01'").select("events"))
        == [(1,)] * 4
    )


def test_subsequent_replay_processes_only_new_rows(spark, raw_tables, store):
    june_charge = charge(1, "2025-06-01")
    for transactions in (
        [june_charge],
        [june_charge, june_charge, charge(2, "2025-01-01")],
    ):
        daily_df = jobs.stream_feed_monitor(
            spark, raw_tables(premium_transactions=transactions), store.root
        )
    assert as_dict(daily_df, "received_date", "row_count") == {
        date(2025, 6, 1): 2,
        date(2025, 1, 1): 1,
    }


def test_version_log_is_compacted_and_scan_is_pruned_for_small_batch(spark, store):
    log_table = Table("log", cluster_by=("id",))
    batch_size = 20_000
    for batch_id in range(21):
        # Each batch also restates the last 100 IDs of the previous batch.
        batch_df = spark.range(
            max(batch_id * batch_size - 100, 0), (batch_id + 1) * batch_size
        ).withColumn("version", lit(batch_id))
        log_versions(store, log_table, batch_df, batch_id, ["id"])
    assert len({Path(file).parent for file in store.read(log_table).inputFiles()}) == 3
    assert store.read(log_table).count() == 21 * batch_size + 2 * 2 * 100

    small_batch_df = spark.range(21 * batch_size - 5, 21 * batch_size + 5).union(
        spark.range(7, 8)
    )
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        matched_df = filter_by_batch_ids(
            store.read(log_table), small_batch_df, col("id")
        )
        assert len(matched_df.collect()) == 6
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 0 < scan.metrics().apply("numOutputRows").value() <= 2 * batch_size


def test_feed_monitor_continues_processing_after_warning(spark, store, tmp_path):
    monitor = FeedMonitor(store)
    landing_dir = tmp_path / "landing"
    write_table(
        landing_dir / "first.parquet",
        TRANSACTIONS.name,
        [charge(1, "2025-06-01", "-10")],
    )
    write_table(
        landing_dir / "second.parquet", TRANSACTIONS.name, [charge(2, "2025-06-02")]
    )
    stream_df = TRANSACTIONS.stream(spark, str(landing_dir), max_bytes_per_batch=1)
    (query,) = monitor.start(stream_df, processingTime="100 milliseconds")
    try:
        query.processAllAvailable()
        assert [progress.numInputRows for progress in query.recentProgress][:2] == [
            1,
            1,
        ]
    finally:
        query.stop()
    assert as_dict(monitor.read(), "received_date", "warn") == {
        date(2025, 6, 1): True,
        date(2025, 6, 2): False,
    }


def test_late_charge_updates_ledger_match_outcome(deliver):
    def run_batch(**tables):
        return as_dict(
            deliver(jobs.stream_ledger_match, **tables), "line_id", "outcome"
        )

    ledger_rows = [
        make_booking_row(1, 7, "2025-06-08"),
        make_booking_row(2, 7, "2025-06-08T00:00:01"),
        make_booking_row(3, 8, "2025-06-08"),
    ]
    initial_outcomes = run_batch(
        ledger_lines=ledger_rows, premium_transactions=[charge(8, "2025-06-07")]
    )
    assert initial_outcomes == {1: "unmatched", 2: "unmatched", 3: "agreed"}
    late_charges = [
        charge(7, "2025-06-01", "-10"),
        charge(8, "2025-06-08", "11"),
        charge(8, "2025-06-09"),
    ]
    updated_outcomes = run_batch(
        ledger_lines=ledger_rows[:1], premium_transactions=late_charges
    )
    assert updated_outcomes == {1: "agreed", 2: "unmatched", 3: "differs"}


def test_stale_change_does_not_restore_voided_contract(deliver, raw_tables):
    dog_contract = make_contract_row("ann", "2025-01-01")
    cat_contract = make_contract_row("bo", "2025-01-01", product="cat")
    input_dir = raw_tables(
        customer_contracts=[dog_contract, dog_contract, cat_contract]
    )

    def run_batch(*changes):
        return as_dict(
            deliver(jobs.stream_open_portfolio, input_dir, contract_changes=changes),
            "product_group",
            "contracts",
        )

    assert run_batch(change(1, "2026-01-09", "ann", "2025-01-01", premium="0")) == {
        "cat": 1
    }
    assert run_batch(change(2, "2026-01-05", "ann", "2025-01-01")) == {"cat": 1}


def test_has_batch_detects_committed_batch_and_rejects_stale_checkpoint(spark, store):
    table = Table("live")
    store.replace(table, spark.range(1), {"batch": 5})
    assert has_batch(store, table, 5) and not has_batch(store, table, 6)
    with pytest.raises(RuntimeError, match="checkpoint"):
        has_batch(store, table, 0)
