"""Tests for reading raw tables and CSV files, and for atomic table writes."""

from datetime import datetime
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import coalesce

from coverbook.session import configured
from coverbook.sources import workspace
from coverbook.sources.jobs import closing_csv_load, contract_csv_load
from coverbook.sources.raw import CLOSING, TRANSACTIONS
from coverbook.sources.store import LOAD_TIME_COLUMN, Table
from tests.compare import as_dict, collect_rows
from tests.tables import make_csv_line_rows, create_dataframe

PLAIN = Table("plain")
BY_PART = Table("parted", "part")


def parts(spark, *rows):
    return create_dataframe(spark, "id int, part string", rows)


def test_failed_write_preserves_table_data_and_metadata(spark, store):
    store.replace(PLAIN, spark.range(2), {"step": 1})
    with pytest.raises(Exception, match="half way"):
        store.replace(
            PLAIN,
            spark.range(9).selectExpr("if(id < 8, id, raise_error('half way')) AS id"),
            {"step": 2},
        )
    assert sorted(collect_rows(store.read(PLAIN))) == [(0,), (1,)]
    assert store.notes(PLAIN) == {"step": 1}


def test_reader_keeps_snapshot_when_table_is_replaced(spark, store):
    store.replace(PLAIN, spark.range(2))
    snapshot_df = store.read(PLAIN)
    store.replace(PLAIN, snapshot_df.union(snapshot_df))
    assert (snapshot_df.count(), store.read(PLAIN).count()) == (2, 4)
    (unused_dir,) = store.unused_folders(PLAIN)
    assert all(unused_dir in file for file in snapshot_df.inputFiles())


def test_partitions_are_overwritten_appended_and_compacted(spark, store):
    store.replace(
        BY_PART, parts(spark, (1, "2025-06"), (2, None), (3, "a/b=c"), (4, "kept"))
    )
    store.replace_partitions(BY_PART, parts(spark, (5, None)), [None, "a/b=c"])
    store.append(BY_PART, parts(spark, (6, "kept")), {"step": 3})
    expected = {1: "2025-06", 4: "kept", 5: None, 6: "kept"}
    assert as_dict(store.read(BY_PART), "id", "part") == expected
    assert as_dict(store.read(BY_PART, ["kept"]), "id", "part") == {
        4: "kept",
        6: "kept",
    }
    store.compact(BY_PART)
    assert as_dict(store.read(BY_PART), "id", "part") == expected
    assert len(store.read(BY_PART).inputFiles()) == len(store.partitions(BY_PART)) == 3
    assert store.notes(BY_PART) == {"step": 3}


def test_rewritten_rows_keep_their_load_time(spark, store):
    timestamped_table = Table("stamped", stamped=True)
    initial_df = store.replace(timestamped_table, spark.range(1))
    rewritten_df = store.replace(
        timestamped_table,
        initial_df.unionByName(spark.range(1, 2), allowMissingColumns=True),
    )
    load_times = as_dict(rewritten_df, "id", LOAD_TIME_COLUMN)
    assert (
        as_dict(initial_df, "id", LOAD_TIME_COLUMN)[0] == load_times[0] < load_times[1]
    )


def test_missing_table_raises_but_empty_table_is_readable(spark, store):
    with pytest.raises(FileNotFoundError):
        store.read(PLAIN)
    store.create(PLAIN, "id int")
    store.register_views()
    assert spark.sql("SELECT id FROM plain").count() == 0


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(workspace.CHECKPOINT_SETTING)
    assert all(
        checkpoint_dir in file
        for file in workspace.materialize_parquet(spark.range(3)).inputFiles()
    )
    assert workspace.checkpoint_summary(spark.range(3)).count() == 3
    assert list(Path(checkpoint_dir).glob("*/rdd-*"))


def test_scratch_context_deletes_only_files_created_inside_it(spark):
    before_df = workspace.materialize_parquet(spark.range(1))
    with workspace.scratch(spark):
        scratch_df = workspace.materialize_parquet(before_df)
    after_df = workspace.materialize_parquet(before_df)
    files_exist = [
        Path(df.inputFiles()[0].removeprefix("file://")).exists()
        for df in (before_df, scratch_df, after_df)
    ]
    assert files_exist == [True, False, True]


def test_cluster_does_not_fall_back_to_local_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=workspace.CHECKPOINT_SETTING):
        workspace.get_shared_folder(cluster_session)


def test_settings_are_restored_after_a_failure(spark):
    existing_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    original_value = spark.conf.get(existing_key)
    with pytest.raises(KeyError), configured(
        spark, {existing_key: "17", unset_key: "5"}
    ):
        raise KeyError
    assert (spark.conf.get(existing_key), spark.conf.get(unset_key, None)) == (
        original_value,
        None,
    )


def test_reads_raw_tables_from_csv(spark, tmp_path):
    (tmp_path / "accounting_closing.csv").write_text(
        'party,month,premium\n"acme, ""kg""",2025-06,12.50\n'
    )
    (tmp_path / "premium_transactions.csv").write_text(
        "transaction_id,created_at,charged_party,premium_amount,premium_currency,status,received_at\n"
        "1,2025-06-30 23:30:00,acme,12.50,EUR,processed,2025-07-01 00:00:00\n"
    )
    assert collect_rows(CLOSING.read(spark, str(tmp_path))) == [
        ('acme, "kg"', "2025-06", Decimal("12.50"))
    ]
    assert collect_rows(
        TRANSACTIONS.read(spark, str(tmp_path)).select("created_at")
    ) == [(datetime(2025, 6, 30, 23, 30),)]


def test_amounts_in_csv_files_are_not_rounded(spark, tmp_path):
    (tmp_path / "accounting_closing.csv").write_text(
        "party,month,premium\nacme,2025-06,10.005100009\n"
    )
    assert collect_rows(CLOSING.read(spark, str(tmp_path)).select("premium")) == [
        (Decimal("10.005100009"),)
    ]


def test_closing_csv_load_accepts_valid_rows_and_preserves_rejected_lines(
    spark, store, tmp_path
):
    # The invalid lines are synthetic test data.
    expected_rejects = {
        '"acme,2025-06,1': "malformed",
        ",2025-06,1": "bad_party",
        "acme,Jun-25,1": "bad_month",
        "acme,2025-06,": "bad_premium",
    }
    upload_dir = tmp_path / "uploads"
    upload_dir.mkdir()
    csv_text = "\n".join(
        [
            "party,month,premium\r",
            '" Acme, KG ",2025-06,-1.2345\r',
            "",
            *expected_rejects,
        ]
    )
    (upload_dir / "june.csv").write_text(csv_text, encoding="utf-8-sig")
    for _ in range(2):
        closing_csv_load(spark, str(tmp_path), store.root, csv_dir=str(upload_dir))
    accepted_df = store.read(Table("closing_csv")).select("party", "month", "premium")
    assert collect_rows(accepted_df) == [("acme, kg", "2025-06", Decimal("-1.2345"))]
    assert (
        as_dict(store.read(Table("closing_csv_rejected")), "line", "reject_reason")
        == expected_rejects
    )


def test_contract_csv_load_preserves_user_ids_as_strings(spark, raw_tables):
    lines = make_csv_line_rows(
        ",3/1/2025 0:00,,007,5,Dog",
        ",3/1/2025 0:00,,Mar-57,5,",
        ",1.3.2025,,x,5,dog",
        ",,,x,5,dog",
    )
    loaded_df = contract_csv_load(spark, raw_tables(contract_csv_lines=lines))
    outcome_df = loaded_df.withColumn("outcome", coalesce("reject_reason", "user_id"))
    assert as_dict(outcome_df, "line_id", "outcome") == {
        1: "007",
        2: "Mar-57",
        3: "bad_time",
        4: "invalid_contract",
    }
