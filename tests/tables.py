"""Helpers for building small raw tables from inline test data."""

from collections.abc import Iterable
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_ID = pa.int64()
_TEXT = pa.string()
_TIME = pa.timestamp("us", "UTC")
_AMOUNT = pa.decimal128(18, 2)
_CONTRACT_SCHEMA = {
    "acquisition_date": _TEXT,
    "started_at": _TEXT,
    "churned_at": _TEXT,
    "user_id": _TEXT,
    "premium": _AMOUNT,
    "product_group": _TEXT,
}
_CLOSING_SCHEMA = {"party": _TEXT, "month": _TEXT, "premium": _AMOUNT}
_CSV_LINES_SCHEMA = {"line_id": _ID, "file_name": _TEXT, "line": _TEXT}

SCHEMAS = {
    "premium_transactions": {
        "transaction_id": _ID,
        "created_at": _TIME,
        "charged_party": _TEXT,
        "premium_amount": _AMOUNT,
        "premium_currency": _TEXT,
        "status": _TEXT,
        "received_at": _TIME,
    },
    "customer_contracts": _CONTRACT_SCHEMA,
    "contract_changes": {"change_id": _ID, "changed_at": _TIME, **_CONTRACT_SCHEMA},
    "accounting_closing": _CLOSING_SCHEMA,
    "ledger_lines": {
        "line_id": _ID,
        "transaction_id": _ID,
        **_CLOSING_SCHEMA,
        "booked_at": _TIME,
        "memo": _TEXT,
    },
    "contract_csv_lines": _CSV_LINES_SCHEMA,
    "closing_csv_lines": _CSV_LINES_SCHEMA,
}


def charge(
    transaction_id,
    created_at,
    amount="10",
    party="acme",
    status="processed",
    currency="EUR",
    received=None,
) -> tuple:
    return (
        transaction_id,
        created_at,
        party,
        amount,
        currency,
        status,
        received or created_at,
    )


def make_contract_row(
    user_id, start, churn=None, premium="30", product="dog", sold=None
) -> tuple:
    """Build a contract export row from ISO dates or timestamps."""
    return (
        format_export_timestamp(sold or start),
        format_export_timestamp(start),
        format_export_timestamp(churn),
        user_id,
        premium,
        product,
    )


def change(change_id, changed_at, *contract_args, **contract_kwargs) -> tuple:
    return (
        change_id,
        changed_at,
        *make_contract_row(*contract_args, **contract_kwargs),
    )


def make_booking_row(line_id, transaction_id, booked_at, premium="10") -> tuple:
    return (line_id, transaction_id, "acme", booked_at[:7], premium, booked_at, None)


def make_csv_line_rows(*lines: str) -> list[tuple]:
    return [(line_id, "upload.csv", line) for line_id, line in enumerate(lines, 1)]


def format_export_timestamp(ts: str | datetime | None) -> str | None:
    ts = _parse_value(ts, _TIME)
    return ts and f"{ts.month}/{ts.day}/{ts.year} {ts.hour}:{ts.minute:02d}"


def create_dataframe(
    spark: SparkSession, schema: str, rows: Iterable[tuple]
) -> DataFrame:
    """Create a DataFrame via Arrow so no Python worker is needed. Timestamps are interpreted as UTC."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        {
            field.name: _parse_value(value, field.type)
            for field, value in zip(arrow_schema, row)
        }
        for row in rows
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def write_table(path: Path, table_name: str, rows: list[tuple]) -> None:
    schema = SCHEMAS[table_name]
    records = [
        {
            column: _parse_value(value, schema[column])
            for column, value in zip(schema, row, strict=True)
        }
        for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, pa.schema(schema)), path)


def write_tables(folder: Path, **rows: list[tuple]) -> str:
    for table_name in SCHEMAS.keys() | rows.keys():
        write_table(
            folder / f"{table_name}.parquet", table_name, rows.get(table_name, [])
        )
    return str(folder)


def _parse_value(value, arrow_type):
    parser = {
        _TIME: datetime.fromisoformat,
        pa.date32(): date.fromisoformat,
        _AMOUNT: Decimal,
    }.get(arrow_type)
    return parser(value) if parser and isinstance(value, str) else value
