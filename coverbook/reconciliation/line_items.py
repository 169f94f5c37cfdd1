"""Reconcile accounting line items against individual transactions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from coverbook.functions.dates import format_year_month
from coverbook.functions.money import or_zero
from coverbook.functions.text import normalize_lower
from coverbook.operators.joins import broadcast_if_small, lookup_join, union_all
from coverbook.sources.workspace import materialize_parquet

_NOT_BOOKED = "not_booked"


def find_line_item_exceptions(fact: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return one row per manual entry and per mismatched transaction id, with the first applicable `finding`.

    Accounting supplies lines for only some partners, so missing bookings are reported only for partners in the ledger.
    """
    ledger_lines = ledger.select(
        "line_id",
        "transaction_id",
        normalize_lower("party").alias("party"),
        "month",
        "premium",
    )
    is_manual = col("transaction_id").isNull()
    manual_entries = (
        ledger_lines.where(is_manual)
        .select(
            "line_id",
            lit("manual_entry").alias("finding"),
            col("premium").alias("ledger_premium"),
        )
        .distinct()
    )
    bookings = (
        ledger_lines.where(~is_manual)
        .distinct()
        .groupBy("transaction_id")
        .agg(
            F.sum("premium").alias("ledger_premium"),
            _null_safe_min_max("party"),
            _null_safe_min_max("month"),
        )
    )
    transactions = fact.select(
        "transaction_id",
        "party_key",
        "transaction_date",
        col("gross_premium_amount").alias("finance_gross"),
        lit(True).alias("in_finance"),
    )
    finding = (
        when(col("in_finance").isNull(), "not_in_finance")
        .when(col("party").isNull(), when(col("finance_gross") > 0, _NOT_BOOKED))
        .when(_any_differs("party", col("party_key")), "other_party")
        .when(
            _any_differs("month", format_year_month("transaction_date")), "other_month"
        )
        .when(or_zero("ledger_premium") != or_zero("finance_gross"), "amount_differs")
    )
    joined = transactions.join(bookings, "transaction_id", "full")
    mismatches = joined.withColumn("finding", finding).dropna(subset="finding")
    ledger_parties = materialize_parquet(
        ledger_lines.select(
            col("party").alias("party_key"), lit(True).alias("is_named")
        ).distinct()
    )
    flagged = lookup_join(
        mismatches, broadcast_if_small(ledger_parties.dropna()), ["party_key"]
    )
    exceptions = flagged.where((col("finding") != _NOT_BOOKED) | col("is_named"))
    return union_all([exceptions, manual_entries]).select(
        "transaction_id", "line_id", "finding", "ledger_premium", "finance_gross"
    )


def _null_safe_min_max(column: str) -> Column:
    """Return a group's min and max as a struct, treating null as a value. If both equal x, every row equals x."""
    value = struct(col(column).alias("value"))
    return struct(
        F.min(value)["value"].alias("least"), F.max(value)["value"].alias("greatest")
    ).alias(column)


def _any_differs(min_max_column: str, expected: Column) -> Column:
    return ~(
        col(f"{min_max_column}.least").eqNullSafe(expected)
        & col(f"{min_max_column}.greatest").eqNullSafe(expected)
    )
