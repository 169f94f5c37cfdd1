"""Reconciliation bridge from finance gross premium to the accounting close, based on the ledger.

Each transaction, ledger line and closing row posts its amount to one cause in its own partner month. Ledger lines also
post an offsetting amount to `not_itemised`, so each partner month's causes always sum to finance minus accounting.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, when

from coverbook.functions.dates import parse_year_month, format_year_month, month_start
from coverbook.functions.money import total, sum_amount_if
from coverbook.functions.text import normalize_lower
from coverbook.operators.joins import broadcast_if_small, lookup_join, union_all
from coverbook.plans.staging import FAILED, REFUNDED, UNKNOWN
from coverbook.sources.workspace import materialize_parquet

_BRIDGE_KEY = ("party_key", "month")
_CAUSES = (
    "manual_entries",
    "not_in_finance",
    "booked_elsewhere",
    "refunds_booked",
    "failed_booked",
    "amount_differences",
    "not_booked",
)


def build_gap_bridge(
    fact: DataFrame, ledger: DataFrame, closing: DataFrame
) -> DataFrame:
    """Return one row per partner month with its gap broken down by cause, for partners present in the ledger."""
    ledger_lines = materialize_parquet(
        _filter_valid_party_months(ledger)
        .select("line_id", "transaction_id", *_BRIDGE_KEY, "premium")
        .distinct()
    )
    manual_entries = ledger_lines.where(col("transaction_id").isNull()).withColumn(
        "cause", lit("manual_entries")
    )
    closing_amounts = _filter_valid_party_months(closing).select(
        *_BRIDGE_KEY, col("premium").alias("closed")
    )
    postings = union_all(
        [
            _build_matched_postings(fact, ledger_lines),
            manual_entries.select(*_BRIDGE_KEY, "cause", "premium"),
            closing_amounts,
        ]
    )

    def sum_for_cause(cause: str, amount_column: str) -> Column:
        return sum_amount_if(col("cause") == cause, col(amount_column))

    bridge = (
        postings.dropna(subset=list(_BRIDGE_KEY))
        .groupBy(*_BRIDGE_KEY)
        .agg(
            total("gross").alias("finance_gross"),
            total("closed").alias("accounting_premium"),
            (total("gross") - total("closed")).alias("gap"),
            *(
                (sum_for_cause(cause, "gross") - sum_for_cause(cause, "premium")).alias(
                    cause
                )
                for cause in _CAUSES
            ),
            (total("premium") - total("closed")).alias("not_itemised"),
        )
    )
    ledger_parties = broadcast_if_small(ledger_lines.select("party_key").distinct())
    return lookup_join(bridge, ledger_parties, ["party_key"], "left_semi").withColumn(
        "month", format_year_month("month")
    )


def _filter_valid_party_months(accounting: DataFrame) -> DataFrame:
    """Normalize the partner and month of accounting rows, dropping rows with a missing partner or invalid month."""
    normalized = accounting.withColumns(
        {"party_key": normalize_lower("party"), "month": parse_year_month("month")}
    )
    return normalized.dropna(subset=list(_BRIDGE_KEY))


def _build_matched_postings(fact: DataFrame, ledger_lines: DataFrame) -> DataFrame:
    """Build postings from transactions and ledger lines. The join reuses the fact's deduplication shuffle on id.

    A booked transaction joins to one row per partner month it is booked in, but posts its gross from only one of them.
    """
    booked_in = struct(*_BRIDGE_KEY).alias("booked_in")
    bookings = ledger_lines.dropna(subset="transaction_id").groupBy(
        "transaction_id", booked_in
    )
    bookings = bookings.agg(F.sum("premium").alias("premium"))
    first_bookings = bookings.groupBy("transaction_id").agg(
        F.min("booked_in").alias("first_booked_in")
    )
    finance_key = struct(
        "party_key", month_start("transaction_date").alias("month")
    ).alias("own_cell")
    transactions = fact.select(
        "transaction_id",
        finance_key,
        "status_key",
        col("gross_premium_amount").alias("gross"),
    )
    joined = transactions.join(
        lookup_join(bookings, first_bookings, ["transaction_id"]),
        "transaction_id",
        "full",
    )

    gross = col("gross")
    is_same_party_month = col("own_cell") == col("booked_in")
    line_cause = (
        when(col("own_cell").isNull(), "not_in_finance")
        .when(~is_same_party_month, "booked_elsewhere")
        .when(col("status_key") == REFUNDED, "refunds_booked")
        .when(col("status_key").isin(FAILED, UNKNOWN), "failed_booked")
        .otherwise("amount_differences")
    )

    def build_posting(
        key_column: str,
        cause: Column | str,
        gross: Column | None = None,
        premium: Column | None = None,
    ) -> Column:
        fields = {"cause": cause, "gross": gross, "premium": premium}
        return struct(
            f"{key_column}.*",
            *(lit(value).alias(name) for name, value in fields.items()),
        )

    # A booked transaction defaults to `booked_elsewhere`; a line in its own partner month reverses that posting.
    postings = array(
        build_posting("booked_in", line_cause, premium=col("premium")),
        when(col("booked_in").isNull(), build_posting("own_cell", "not_booked", gross)),
        when(
            col("booked_in") == col("first_booked_in"),
            build_posting("own_cell", "booked_elsewhere", gross),
        ),
        when(
            is_same_party_month, build_posting("own_cell", "booked_elsewhere", -gross)
        ),
        when(
            is_same_party_month, build_posting("own_cell", "amount_differences", gross)
        ),
    )
    return joined.select(inline(postings))
