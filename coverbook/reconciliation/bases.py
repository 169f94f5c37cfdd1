"""Compare premium bases and month-end cut-offs to find the best match for the accounting close."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    lower,
    sequence,
    struct,
    unix_date,
    when,
)

from coverbook.functions.columns import named_struct
from coverbook.functions.dates import (
    epoch_hour,
    local_date,
    format_year_month,
    month_start,
    add_hours,
    utc_month,
)
from coverbook.functions.money import or_zero, total
from coverbook.operators.joins import lookup_join, union_all
from coverbook.operators.running import rows_through_current
from coverbook.plans.dimensions import with_party_attributes
from coverbook.plans.marts import RECONCILIATION_KEY, select_accounting_totals, is_match
from coverbook.plans.premiums import gross_premium, net_premium
from coverbook.plans.staging import FAILED, PROCESSED, clean_feed, stage_transactions
from coverbook.settings import BERLIN

BASES = (
    "gross",
    "net",
    "berlin_months",
    "uncorrected_sign",
    "with_failed",
    "with_duplicates",
)

# Limit the shift so that the scanned range crosses at most one month boundary.
_MAX_SHIFT_HOURS = 13 * 24


def compare_bases(feed: DataFrame, closing: DataFrame) -> DataFrame:
    """Score the close against monthly gross premium and five variants that each change one rule.

    The six bases are columns of a single row per partner month, so the close is joined only once.
    """
    status = col("status")
    amount = col("premium_amount")
    utc_basis_exprs = {
        "gross": gross_premium(),
        "net": net_premium(),
        "uncorrected_sign": when(status == PROCESSED, amount),
        "with_failed": when(status.isin(PROCESSED, FAILED), F.abs(amount)),
    }
    group_keys = [
        col("charged_party").alias("party_key"),
        utc_month("created_at").alias("month_start"),
    ]
    staged_totals = (
        stage_transactions(feed)
        .groupBy(
            *group_keys,
            month_start(local_date("created_at", BERLIN)).alias("berlin_month"),
        )
        .agg(*(F.sum(value).alias(basis) for basis, value in utc_basis_exprs.items()))
    )
    in_berlin = col("in_berlin")
    totals_by_timezone = staged_totals.withColumn(
        "in_berlin", explode(lit([False, True]))
    ).select(
        "party_key",
        when(in_berlin, col("berlin_month"))
        .otherwise(col("month_start"))
        .alias("month_start"),
        when(in_berlin, col("gross")).alias("berlin_months"),
        *(when(~in_berlin, col(basis)).alias(basis) for basis in utc_basis_exprs),
    )
    all_versions = clean_feed(feed.where(col("transaction_id").isNotNull()))
    with_duplicates = all_versions.groupBy(*group_keys).agg(
        F.sum(gross_premium()).alias("with_duplicates")
    )
    grouped = _with_reconciliation_key(
        union_all([totals_by_timezone, with_duplicates])
    ).groupBy(*RECONCILIATION_KEY)
    joined = lookup_join(
        _select_complete_totals(closing),
        grouped.agg(*(F.sum(basis).alias(basis) for basis in BASES)),
        RECONCILIATION_KEY,
    )
    scores = [
        struct(
            lit(basis).alias("basis"),
            *_match_metrics(or_zero(basis) - col("accounting_premium")),
        )
        for basis in BASES
    ]
    return joined.agg(array(*scores).alias("scores")).select(inline("scores"))


def scan_cutoffs(
    transactions: DataFrame, closing: DataFrame, max_shift_hours: int
) -> DataFrame:
    """Score the close against gross premium for each whole-hour timestamp shift within +/- `max_shift_hours`.

    A partner month's total changes only at the few shifts that move a transaction across a month boundary. Scores are
    therefore accumulated as deltas from a zero-premium baseline instead of being recomputed for every shift.
    """
    if not 0 <= max_shift_hours <= _MAX_SHIFT_HOURS:
        raise ValueError(f"the shift must lie between 0 and {_MAX_SHIFT_HOURS} hours")
    accounting_totals = _select_complete_totals(closing)
    gap_after = col("figure") - col("accounting_premium")
    gap_before = gap_after - col("change")
    baseline = accounting_totals.agg(
        lit(-max_shift_hours).alias("shift"), *_match_metrics(col("accounting_premium"))
    )
    deltas = (
        lookup_join(
            accounting_totals,
            _compute_premium_change_points(transactions, max_shift_hours),
            RECONCILIATION_KEY,
            "inner",
        )
        .groupBy("shift")
        .agg(
            (count_if(is_match(gap_after)) - count_if(is_match(gap_before))).alias(
                "matches"
            ),
            F.sum(F.abs(gap_after) - F.abs(gap_before)).alias("total_abs_gap"),
        )
    )
    affected_shifts = explode(
        sequence(col("shift").cast("bigint"), lit(max_shift_hours))
    )
    return (
        union_all([baseline, deltas])
        .withColumn("shift_hours", affected_shifts)
        .groupBy("shift_hours")
        .agg(
            *(F.sum(name).alias(name) for name in ("cells", "matches", "total_abs_gap"))
        )
    )


def _compute_premium_change_points(
    transactions: DataFrame, max_shift_hours: int
) -> DataFrame:
    """Return gross premium deltas (`change`) and running totals (`figure`), at most one row per partner month and shift."""
    earliest_month = utc_month(add_hours("created_at", -max_shift_hours))
    latest_month = utc_month(add_hours("created_at", max_shift_hours))
    crossing_shift = when(
        earliest_month != latest_month,
        unix_date(latest_month).cast("bigint") * 24 - epoch_hour("created_at"),
    )
    gross_totals = transactions.groupBy(
        col("charged_party").alias("party_key"),
        earliest_month.alias("earliest"),
        crossing_shift.alias("crossing"),
    ).agg(total(gross_premium()).alias("gross"))
    delta_structs = array(
        named_struct(
            month_start=col("earliest"),
            shift=lit(-max_shift_hours),
            change=col("gross"),
        ),
        named_struct(
            month_start=col("earliest"), shift=col("crossing"), change=-col("gross")
        ),
        named_struct(
            month_start=add_months("earliest", 1),
            shift=col("crossing"),
            change=col("gross"),
        ),
    )
    deltas = _with_reconciliation_key(
        gross_totals.select("party_key", inline(delta_structs)).dropna(subset="shift")
    )
    running_window = rows_through_current(
        Window.partitionBy(*RECONCILIATION_KEY).orderBy("shift")
    )
    net_deltas = (
        deltas.repartition(*RECONCILIATION_KEY)
        .groupBy(*RECONCILIATION_KEY, "shift")
        .agg(F.sum("change").alias("change"))
    )
    return net_deltas.withColumn("figure", F.sum("change").over(running_window))


def _with_reconciliation_key(df: DataFrame) -> DataFrame:
    """Derive the join key used by accounting from `party_key` and `month_start`."""
    return with_party_attributes(df).withColumns(
        {"party_name": lower("party_name"), "month": format_year_month("month_start")}
    )


def _select_complete_totals(closing: DataFrame) -> DataFrame:
    return select_accounting_totals(closing.dropna())


def _match_metrics(gap: Column) -> list[Column]:
    return [
        count("*").alias("cells"),
        count_if(is_match(gap)).alias("matches"),
        total(F.abs(gap)).alias("total_abs_gap"),
    ]
