"""Performance tests for Parquet output, shuffles and per-task data volume."""

from itertools import accumulate, combinations
from pathlib import Path
from urllib.parse import unquote, urlparse
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col
from coverbook.metrics.jobs import metric_customer_time_grains
from coverbook.operators import joins
from coverbook.operators.subset_sums import subsets_with_sum
from coverbook.quality.jobs import dq_orphan_keys
from coverbook.reconciliation.jobs import reconciliation_basis_comparison
from coverbook.session import configured
from coverbook.sources.store import Table, TableStore
from coverbook.sources.workspace import materialize_parquet
from coverbook.streaming.jobs import stream_reconciliation, stream_refund_rate_sliding
from coverbook.streaming.refund_windows import RefundWindows
from tests.compare import (
    assert_results_equal,
    get_physical_plan,
    collect_rows,
    run_statement,
)
from tests.tables import charge, create_dataframe, write_table, write_tables


def read_parquet_metadata(df) -> list[pq.FileMetaData]:
    return [
        pq.read_metadata(unquote(urlparse(file_uri).path))
        for file_uri in df.inputFiles()
    ]


def test_store_writes_splittable_files_with_int64_timestamps_regardless_of_session_config(
    spark, store
):
    config_key = "spark.sql.parquet.outputTimestampType"
    with configured(spark, {config_key: "INT96"}):
        (footer,) = read_parquet_metadata(
            store.replace(
                Table("days", stamped=True), spark.range(0, 1_200_000, numPartitions=1)
            )
        )
        assert spark.conf.get(config_key) == "INT96"
    assert footer.num_rows == 1_200_000 and footer.num_row_groups == 3
    assert footer.schema.column(1).physical_type == "INT64"


def test_multi_member_subsets_are_not_shuffled_or_sorted(spark):
    values = [value for value in range(-40, 61) if value]
    candidates_df = create_dataframe(spark, "value int", [(value,) for value in values])
    candidates_df = candidates_df.selectExpr(
        "0 AS cell", "value", "0 AS kind", "1 AS copy", "value AS member"
    )
    subsets_df = subsets_with_sum(
        spark.range(1).selectExpr("0 AS cell", "70 AS gap"),
        "gap",
        candidates_df,
        ["cell"],
        4,
    )
    plan = get_physical_plan(subsets_df)
    assert "Join" in plan and "Sort" not in plan
    assert plan.partition("Exchange")[0].count("Join") == 3
    matching_subsets = [
        members for members in combinations(values, 4) if sum(members) == 70
    ]
    sorted_subsets = [
        sorted(members, key=lambda value: (-abs(value), value))
        for members in matching_subsets
    ]
    expected = [
        members for members in sorted_subsets if 70 not in accumulate(members[:-1])
    ]
    assert sorted(members for _, _, members in collect_rows(subsets_df)) == sorted(
        expected
    )


def test_large_batch_with_few_existing_ids_does_not_shuffle_stored_rows(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "MOST_BROADCAST_BYTES", 1000)
    stored_df = spark.range(0, 1000, 2).selectExpr("id", "-id AS value")
    matched_df = joins.filter_by_batch_ids(
        stored_df, spark.range(1, 1000, 2).union(spark.range(4, 7)), col("id")
    )
    assert "- Exchange" not in get_physical_plan(matched_df)
    assert sorted(collect_rows(matched_df)) == [(4, -4), (6, -6)]


@pytest.fixture
def write_plans(monkeypatch):
    """Capture the physical plan of the latest write to each table."""
    plans, original_draft = {}, TableStore.draft

    def capture_plan(store, table, df):
        with configured(
            df.sparkSession, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
        ):
            plans[table.name] = get_physical_plan(df)
        return original_draft(store, table, df)

    monkeypatch.setattr(TableStore, "draft", capture_plan)
    return plans


def test_stored_and_intermediate_tables_use_zstd_compression(spark, store):
    df = spark.range(0, 10, numPartitions=1)
    for stored_df in (store.replace(Table("ids"), df), materialize_parquet(df)):
        assert [
            footer.row_group(0).column(0).compression
            for footer in read_parquet_metadata(stored_df)
        ] == ["ZSTD"]


def test_refund_events_and_windows_are_shuffled_once_per_batch(
    spark, raw_tables, write_plans
):
    duplicates = [
        charge(1, "2025-05-05", party=None, received=day)
        for day in ("2025-05-05", "2025-05-09", "2025-05-09")
    ]
    raw_dir = raw_tables(
        premium_transactions=[
            *duplicates,
            *[charge(2, "2025-05-09", status="refunded")] * 2,
        ]
    )
    assert_results_equal(
        stream_refund_rate_sliding(spark, raw_dir, batches=2),
        run_statement("stream_refund_rate_sliding", raw_dir),
    )
    for table in (RefundWindows.events, RefundWindows.windows):
        assert write_plans[table.name].count("- Exchange") == 1


def get_max_stage_task_count(spark, job, raw_dir: str) -> int:
    """Run a job with Spark configured to read each table in one task, and return the maximum tasks per stage."""
    sc, job_group_id = spark.sparkContext, uuid4().hex
    single_partition_config = {
        "spark.sql.files.maxPartitionBytes": "1g",
        "spark.sql.files.minPartitionNum": "1",
    }
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        with configured(spark, single_partition_config):
            assert_results_equal(
                job(spark, raw_dir),
                run_statement(job.__name__, str(Path(raw_dir) / "whole")),
            )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    stage_ids = [
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group_id)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    ]
    return max(info.numTasks for info in map(tracker.getStageInfo, stage_ids) if info)


@pytest.fixture
def feed_of_forty_files(tmp_path):
    """Write raw tables with the transactions split across 40 files.

    Spark assigns each file a 4 MB open cost. The `whole` directory holds the same tables
    with the transactions in a single file.
    """
    transactions = [charge(i % 30, f"2023-12-{i % 28 + 1:02d}") for i in range(40)]
    closing_rows = [("acme", "2023-12", "300"), ("zeta", "2023-12", "1")]
    write_tables(
        tmp_path / "whole",
        premium_transactions=transactions,
        accounting_closing=closing_rows,
    )
    for table_name, rows in {
        "accounting_closing": closing_rows,
        "customer_contracts": [],
        "ledger_lines": [],
    }.items():
        write_table(tmp_path / f"{table_name}.parquet", table_name, rows)
    for i, row in enumerate(transactions):
        write_table(
            tmp_path / "premium_transactions.parquet" / f"{i}.parquet",
            "premium_transactions",
            [row],
        )
    return str(tmp_path)
