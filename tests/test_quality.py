"""Tests for each data quality check type on tables with known violations, and for failure reporting."""

import logging
from datetime import date

import pytest
from pyspark.sql.functions import col

from coverbook.quality import jobs
from coverbook.quality.checks import (
    AcceptedValues,
    UniqueDailyGrain,
    UniqueGrain,
    NotNull,
    Relationship,
    RowRule,
    SingleValue,
    Unique,
    run_checks,
)
from coverbook.quality.suite import ALL_CHECKS, find_check
from tests.compare import as_dict, row_multiset, get_physical_plan, collect_rows
from tests.tables import charge, create_dataframe

EXPECTED_FAILURE_COUNTS = {
    NotNull("pets", "kind"): 2,
    Unique("pets", "kind"): 2,
    AcceptedValues("pets", "kind", ("dog", "cat")): 1,
    Relationship("pets", "kind", "kinds", "name"): 2,
    SingleValue("pets", "kind"): 1,
    RowRule("pets", lambda: col("kind") == "dog", severity="warn"): 3,
    UniqueGrain("pets", ("kind",), name="one_per_kind"): 3,
    UniqueDailyGrain("pets", ("kind",), "day", name="one_per_kind_and_day"): 2,
    NotNull("kinds", "name"): 0,
    Unique("kinds", "name"): 0,
}


@pytest.fixture
def models(spark):
    dogs = [("dog", "2025-01-31"), ("dog", "2025-01-31"), ("dog", "2025-03-31")]
    pets = [*dogs, ("eel", "2025-01-01"), ("eel", None), (None, None), (None, None)]
    return {
        "pets": create_dataframe(spark, "kind string, day date", pets),
        "kinds": create_dataframe(spark, "name string", [("dog",)]),
    }


def test_checks_count_failures_and_return_violations(models):
    results_df = run_checks(EXPECTED_FAILURE_COUNTS, models)
    assert as_dict(results_df, "check_name", "failures") == {
        check.check_name: count for check, count in EXPECTED_FAILURE_COUNTS.items()
    }
    assert row_multiset(results_df.select("status")) == {
        ("ERROR",): 7,
        ("WARN",): 1,
        ("PASS",): 2,
    }
    assert {
        check: check.offenders(models).count() for check in EXPECTED_FAILURE_COUNTS
    } == EXPECTED_FAILURE_COUNTS


def test_row_and_value_checks_share_one_scan_and_match_standalone_counts(spark):
    pets_df = spark.range(600).selectExpr(
        "nullif(id % 7, 0) AS kind", "nullif(id % 5, 0) AS owner", "1 AS unit"
    )
    models = {
        "pets": pets_df,
        "known": create_dataframe(spark, "name bigint", [(1,), (1,), (2,), (None,)]),
    }
    single_scan_checks = [
        NotNull("pets", "kind"),
        RowRule("pets", lambda: col("kind") > col("owner")),
        AcceptedValues("pets", "owner", (1, 2)),
        SingleValue("pets", "unit"),
        SingleValue("pets", "kind"),
        Relationship("pets", "kind", "known", "name"),
    ]
    assert (
        get_physical_plan(run_checks(single_scan_checks, models)).count("Range (0, 600")
        == 1
    )
    checks = [*single_scan_checks, Relationship("pets", "owner", "known", "name")]
    standalone_counts = {
        check.check_name: check.offenders(models).count() for check in checks
    }
    assert (
        as_dict(run_checks(checks, models), "check_name", "failures")
        == standalone_counts
    )
    assert row_multiset(
        run_checks(checks, models | {"pets": pets_df.limit(0)}).select("failures")
    ) == {(0,): len(checks)}


def test_unique_daily_grain_reports_duplicate_days(models):
    duplicates_df = UniqueDailyGrain("pets", ("kind",), "day").offenders(models)
    assert set(collect_rows(duplicates_df)) == {
        ("dog", date(2025, 1, 31), 2),
        (None, None, 2),
    }


def test_find_check_looks_up_checks_by_unique_name():
    assert [find_check(check.check_name) for check in ALL_CHECKS] == list(ALL_CHECKS)
    with pytest.raises(ValueError, match="unknown check"):
        find_check("no_such_check")


def test_violations_are_logged_at_their_severity_level(spark, raw_tables, caplog):
    transactions = [
        charge(1, "2025-06-01", "-5"),
        charge(2, "2025-06-01", "-5", status="refunded"),
    ]
    raw_dir = raw_tables(premium_transactions=transactions)
    jobs.dq_negative_processed(spark, raw_dir)
    jobs.dq_premium_invariants(spark, raw_dir)
    assert [record.levelno for record in caplog.records] == [
        logging.WARNING,
        logging.ERROR,
    ]


def test_keeps_one_duplicate_and_quarantines_the_rest(spark, raw_tables, store):
    transactions = [charge(1, "2025-06-01", party=" Acme")] * 4 + [
        charge(None, "2025-06-01")
    ] * 2
    raw_dir = raw_tables(premium_transactions=transactions)
    quarantined_df = jobs.dq_transaction_quarantine(spark, raw_dir, store.root)
    assert row_multiset(quarantined_df.select("reason")) == {
        ("superseded",): 3,
        ("null_id",): 2,
    }
    assert collect_rows(
        store.read(jobs.CLEAN_TRANSACTIONS).select("charged_party")
    ) == [(" Acme",)]
