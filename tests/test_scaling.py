"""Tests for the physical plan properties that the jobs rely on to scale."""

import re
from datetime import date
from itertools import combinations

import pytest
from pyspark.sql.functions import spark_partition_id
from coverbook.operators import joins
from coverbook.operators.costly import ensure_min_partitions
from coverbook.operators.subset_sums import subsets_with_sum
from coverbook.plans.inputs import (
    read_contracts,
    read_reconciliation,
    read_transactions,
)
from coverbook.plans.jobs import fact_customers_daily
from coverbook.quality.feed import with_quarantine_reason
from coverbook.reconciliation.jobs import audit_sample, reconciliation_line_items
from coverbook.session import configured
from coverbook.sources.raw import TRANSACTIONS
from tests.compare import get_physical_plan, collect_rows

NO_AUTO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
LOW_SKEW_THRESHOLD_CONF = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
}


def get_final_plan(df) -> str:
    df.collect()
    return get_physical_plan(df).partition("== Initial Plan ==")[0]


def test_versions_are_partially_aggregated_before_single_shuffle(spark, small_tables):
    _, before_shuffle = get_physical_plan(read_transactions(spark, small_tables)).split(
        "Exchange"
    )
    assert "partial_max" in before_shuffle
    assert "PushedFilters: [IsNotNull(transaction_id)]" in before_shuffle
    assert "received_at" not in before_shuffle


def test_each_export_timestamp_is_parsed_once(spark, small_tables):
    assert (
        get_physical_plan(read_contracts(spark, small_tables)).count("gettimestamp(")
        == 3
    )


def test_reconciliation_reads_transactions_once(spark, small_tables):
    with configured(spark, NO_AUTO_BROADCAST_CONF):
        assert (
            get_final_plan(read_reconciliation(spark, small_tables)).count(
                "functions=[max(struct("
            )
            == 1
        )


def test_ensure_min_partitions_skips_shuffle_with_enough_partitions(spark):
    assert "Exchange" not in get_physical_plan(
        ensure_min_partitions(spark.range(0, 100, numPartitions=64))
    )


def test_lookup_join_handles_skew_when_joining_an_aggregate(spark):
    skewed_df = spark.range(0, 30_000, numPartitions=6).selectExpr(
        "if(id % 3 = 0, NULL, id % 500) AS key", "id"
    )
    with configured(spark, NO_AUTO_BROADCAST_CONF | LOW_SKEW_THRESHOLD_CONF):
        assert "skew=true" in get_final_plan(
            joins.lookup_join(skewed_df, skewed_df.groupBy("key").count(), ["key"])
        )


def test_full_outer_lookup_join_handles_skew_with_three_shuffles(spark):
    skewed_df = spark.range(0, 30_000, numPartitions=6).selectExpr(
        "if(id % 3 = 0, 7, id % 500) AS key", "id"
    )
    lookup_df = spark.range(0, 600, numPartitions=2).selectExpr(
        "id AS key", "-id AS value"
    )
    with configured(spark, NO_AUTO_BROADCAST_CONF | LOW_SKEW_THRESHOLD_CONF):
        plan = get_final_plan(
            joins.full_outer_lookup_join(skewed_df, lookup_df, ["key"])
        )
    assert "skew=true" in plan and plan.count("- Exchange") == 3


def test_audit_sample_applies_partial_limit_before_shuffle(spark, small_tables):
    assert "row_number(), 5, Partial" in get_physical_plan(
        audit_sample(spark, small_tables)
    )


def test_line_items_do_not_shuffle_by_party_key(spark, small_tables):
    with configured(spark, NO_AUTO_BROADCAST_CONF):
        shuffles = re.findall(
            r"Exchange hashpartitioning.*",
            get_physical_plan(reconciliation_line_items(spark, small_tables)),
        )
    assert shuffles and not any("party_key" in shuffle for shuffle in shuffles)


def test_quarantine_does_not_shuffle_rows_with_unique_ids(spark, small_tables):
    with configured(spark, NO_AUTO_BROADCAST_CONF):
        assert "- Exchange" not in get_physical_plan(
            with_quarantine_reason(TRANSACTIONS.read(spark, small_tables))
        )


def test_subset_sum_search_distributes_large_group_across_partitions(spark):
    candidates_df = spark.range(1000, 1300).selectExpr(
        "0 AS cell", "id AS value", "0 AS kind", "1 AS copy", "id AS member"
    )
    subsets_df = subsets_with_sum(
        spark.range(1).selectExpr("0 AS cell", "3450 AS gap"),
        "gap",
        candidates_df,
        ["cell"],
        3,
    )
    partition_sizes = [
        size
        for _, size in collect_rows(subsets_df.groupBy(spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == sum(
        b < 3450 - a - b < 1300 for a, b in combinations(range(1000, 1300), 2)
    )
    assert len(partition_sizes) > 1 and max(partition_sizes) < 0.75 * sum(
        partition_sizes
    )
