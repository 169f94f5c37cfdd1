"""Raw tables and their explicit schemas.

Schemas are never inferred, as that would read a month like 2025-06 as a timestamp and an all-digit customer ID as a
number.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, raise_error, when

from coverbook.settings import UTC
from coverbook.sources.files import FileSystem

# Parquet amounts have two decimal places. CSV amounts can have any scale, and a narrower type would silently round them.
_CENTS = "decimal(18,2)"
_TEXT_AMOUNT = "decimal(25,9)"

_GLOB_METACHAR_PATTERN = re.compile(r"[\\{}\[\]*?]")


@dataclass(frozen=True)
class Source:
    """A raw table. `arrival` optionally names the column that defines the arrival order of its rows."""

    name: str
    schema: str
    arrival: str | None = None

    def read(
        self, spark: SparkSession, input_dir: str, files: Sequence[str] = ()
    ) -> DataFrame:
        """Read `<input_dir>/<name>.parquet`, falling back to `<name>.csv`. Either can be a file or a folder.

        CSV input requires a header, is parsed in UTC, and fails on malformed lines. Use the loaders in `csv_files`
        for input that may be malformed. If `files` is provided, only those files of the table are read.
        """
        location = self.location(spark, input_dir)
        if location.endswith(".csv"):
            csv_options = {
                "header": True,
                "enforceSchema": False,
                "mode": "FAILFAST",
                "escape": '"',
                "timeZone": UTC,
            }
            reader = (
                spark.read.format("csv")
                .schema(self.schema.replace(_CENTS, _TEXT_AMOUNT))
                .options(**csv_options)
            )
        else:
            reader = spark.read.format("parquet").schema(self.schema)
        return reader.load(
            [_GLOB_METACHAR_PATTERN.sub(r"\\\g<0>", file) for file in files] or location
        )

    def exists(self, spark: SparkSession, input_dir: str) -> bool:
        return any(
            FileSystem(spark, input_dir).exists(f"{self.name}.{extension}")
            for extension in ("parquet", "csv")
        )

    def location(self, spark: SparkSession, input_dir: str) -> str:
        fs = FileSystem(spark, input_dir)
        is_csv = fs.exists(f"{self.name}.csv") and not fs.exists(f"{self.name}.parquet")
        return f"{input_dir}/{self.name}.{'csv' if is_csv else 'parquet'}"

    def as_declared(self, df: DataFrame) -> DataFrame:
        """Cast CSV amounts to the declared types that `stream` expects, failing on fractional cents."""

        def cast_amount(name: str) -> Column:
            amount = col(name)
            error_message = (
                f"{self.name}.{name} is finer than the cents that a stream takes"
            )
            return when(
                amount != amount.cast(_CENTS), raise_error(error_message)
            ).otherwise(amount.cast(_CENTS))

        return df.withColumns(
            {
                name: cast_amount(name)
                for name, dtype in df.dtypes
                if dtype == _TEXT_AMOUNT
            }
        )

    def stream(
        self,
        spark: SparkSession,
        landing_dir: str,
        max_bytes_per_batch: int | None = None,
    ) -> DataFrame:
        """Stream Parquet files as they arrive in `landing_dir` or its subfolders."""
        reader = spark.readStream.schema(self.schema).option(
            "recursiveFileLookup", True
        )
        if max_bytes_per_batch:
            reader = reader.option("maxBytesPerTrigger", max_bytes_per_batch)
        return reader.parquet(landing_dir)


_CONTRACT_SCHEMA = (
    "acquisition_date string, started_at string, churned_at string, user_id string, premium decimal(18,2), "
    "product_group string"
)
_LINE_SCHEMA = "line_id bigint, file_name string, line string"

TRANSACTIONS = Source(
    "premium_transactions",
    "transaction_id bigint, created_at timestamp, charged_party string, premium_amount decimal(18,2), "
    "premium_currency string, status string, received_at timestamp",
    arrival="received_at",
)
CONTRACTS = Source("customer_contracts", _CONTRACT_SCHEMA)
CONTRACT_CHANGES = Source(
    "contract_changes",
    f"change_id bigint, changed_at timestamp, {_CONTRACT_SCHEMA}",
    arrival="change_id",
)
CLOSING = Source(
    "accounting_closing", "party string, month string, premium decimal(18,2)"
)
LEDGER = Source(
    "ledger_lines",
    "line_id bigint, transaction_id bigint, party string, month string, premium decimal(18,2), "
    "booked_at timestamp, memo string",
    arrival="booked_at",
)
CONTRACT_CSV_LINES = Source("contract_csv_lines", _LINE_SCHEMA)
CLOSING_CSV_LINES = Source("closing_csv_lines", _LINE_SCHEMA)
