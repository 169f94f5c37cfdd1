"""Find combinations of transactions that explain a gap when no single transaction does.

A *candidate adjustment* is one way accounting could have treated a transaction differently from finance. Its `effect`
is its contribution to the gap (finance minus accounting):

    refund_netted      + amount   a refund was deducted from the month's premium
    refund_booked      - amount   a refunded charge remained booked
    failed_booked      - amount   a failed charge was booked provisionally
    moved_to_next      + amount   a charge at the end of the month was booked in the next month
    moved_to_previous  + amount   a charge at the start of the month was booked in the previous month
    from_previous      - amount   a charge at the end of the previous month was booked in this month
    from_next          - amount   a charge at the start of the next month was booked in this month

A *systematic cause* applies one adjustment to all eligible transactions in a partner month, or to all within some hours
of the month boundary. An exact subset-sum search also finds the smallest sets of adjustments of any cause that match a gap.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_join,
    col,
    concat_ws,
    count,
    format_string,
    inline,
    lit,
    size,
    struct,
    transform,
    unix_date,
    when,
)

from coverbook.functions.columns import named_struct, sum_columns
from coverbook.functions.dates import epoch_hour, format_year_month
from coverbook.operators.joins import broadcast_if_small, lookup_join, union_all
from coverbook.operators.running import rows_through_current
from coverbook.operators.subset_sums import subsets_with_sum
from coverbook.plans.staging import FAILED, PROCESSED, REFUNDED
from coverbook.reconciliation.evidence import (
    PARTY_MONTH_KEY,
    find_single_candidates,
    with_party_month_key,
)
from coverbook.reconciliation.overview import GAP_COLUMN
from coverbook.sources.workspace import materialize_parquet

_MEMBER_COLUMNS = ("transaction_id", "cause", "effect")


def find_gap_combinations(
    transactions: DataFrame, gaps: DataFrame, edge_hours: int, max_set_size: int
) -> DataFrame:
    """Return one row per gap, suggested set and member. The effects in each set sum exactly to its gap.

    Pairs are suggested alongside systematic causes. Larger sets, up to `max_set_size`, are searched only for gaps with
    no simpler explanation. When several transactions share a cause and effect, a set lists those with the lowest ids
    and counts the rest in `alternatives`.
    """
    if max_set_size < 2:
        raise ValueError("a set has at least two members")
    explained = find_single_candidates(transactions, gaps).withColumn(
        "month_start", col("month").cast("date")
    )
    unexplained = materialize_parquet(_exclude_explained_gaps(gaps, explained))
    adjustments = materialize_parquet(
        _filter_to_gap_months(
            unexplained, _find_candidate_adjustments(transactions, edge_hours)
        )
    )
    choices = materialize_parquet(_prepare_subset_choices(adjustments, max_set_size))
    suggestions = [
        materialize_parquet(
            _find_systematic_causes(adjustments, unexplained).unionByName(
                _find_mixed_cause_subsets(choices, unexplained, 2)
            )
        )
    ]
    unexplained = _exclude_explained_gaps(
        unexplained, choices.withColumn(GAP_COLUMN, col("value"))
    )
    for set_size in range(3, max_set_size + 1):
        unexplained = materialize_parquet(
            _exclude_explained_gaps(unexplained, suggestions[-1])
        )
        suggestions.append(
            materialize_parquet(
                _find_mixed_cause_subsets(
                    materialize_parquet(_filter_to_gap_months(unexplained, choices)),
                    unexplained,
                    set_size,
                )
            )
        )
    month = format_year_month("month_start").alias("month")
    return union_all(suggestions).select(
        "party_name",
        month,
        GAP_COLUMN,
        "suggestion",
        "set_size",
        *_MEMBER_COLUMNS,
        "alternatives",
    )


def _filter_to_gap_months(gaps: DataFrame, df: DataFrame) -> DataFrame:
    return lookup_join(
        df,
        broadcast_if_small(gaps.select(*PARTY_MONTH_KEY).distinct()),
        PARTY_MONTH_KEY,
        "left_semi",
    )


def _exclude_explained_gaps(gaps: DataFrame, explained: DataFrame) -> DataFrame:
    gap_key = [*PARTY_MONTH_KEY, GAP_COLUMN]
    return gaps.join(explained.select(*gap_key).distinct(), gap_key, "left_anti")


def _find_candidate_adjustments(transactions: DataFrame, edge_hours: int) -> DataFrame:
    """Return one row per transaction, partner month and cause. `hours` is the cut-off shift the cause requires."""
    status = col("status")
    abs_amount = F.abs("premium_amount")
    month = col("month_start")
    previous_month = add_months(month, -1)
    next_month = add_months(month, 1)
    hours_after_start = (
        epoch_hour("created_at") - unix_date(month).cast("bigint") * 24 + 1
    )
    hours_before_end = unix_date(next_month).cast("bigint") * 24 - epoch_hour(
        "created_at"
    )
    is_near_start, is_near_end = (
        (status == PROCESSED) & (hours <= edge_hours)
        for hours in (hours_after_start, hours_before_end)
    )
    no_shift = lit(0)
    cause_rules = {
        "refund_netted": (status == REFUNDED, month, col("premium_amount"), no_shift),
        "refund_booked": (status == REFUNDED, month, -abs_amount, no_shift),
        "failed_booked": (status == FAILED, month, -abs_amount, no_shift),
        "moved_to_next": (is_near_end, month, abs_amount, hours_before_end),
        "moved_to_previous": (is_near_start, month, abs_amount, hours_after_start),
        "from_previous": (is_near_end, next_month, -abs_amount, hours_before_end),
        "from_next": (is_near_start, previous_month, -abs_amount, hours_after_start),
    }
    adjustments = [
        when(
            condition,
            named_struct(
                month_start=target_month, cause=lit(cause), effect=effect, hours=hours
            ),
        )
        for cause, (condition, target_month, effect, hours) in cause_rules.items()
    ]
    candidates = with_party_month_key(transactions).where(
        (abs_amount > 0) & (status.isin(REFUNDED, FAILED) | is_near_start | is_near_end)
    )
    return candidates.select(
        "party_name", "transaction_id", inline(array(*adjustments))
    ).dropna(subset="cause")


def _find_systematic_causes(adjustments: DataFrame, gaps: DataFrame) -> DataFrame:
    cause_key = [*PARTY_MONTH_KEY, "cause"]
    running_window = rows_through_current(
        Window.partitionBy(*cause_key).orderBy("reach")
    )
    hourly_totals = adjustments.groupBy(*cause_key, col("hours").alias("reach")).agg(
        *sum_columns("effect"), count("*").alias("n")
    )
    running_totals = hourly_totals.withColumns(
        {
            GAP_COLUMN: F.sum("effect").over(running_window),
            "set_size": F.sum("n").over(running_window),
        }
    )
    matches = (
        running_totals.drop("effect", "n")
        .where(col("set_size") > 1)
        .join(gaps, [*PARTY_MONTH_KEY, GAP_COLUMN], "left_semi")
    )
    members = lookup_join(adjustments, matches, cause_key, "inner").where(
        col("hours") <= col("reach")
    )
    hours_suffix = when(col("reach") > 0, format_string("within %d h", "reach"))
    suggestion = concat_ws(" ", lit("all"), "cause", hours_suffix).alias("suggestion")
    return members.select(
        *PARTY_MONTH_KEY,
        GAP_COLUMN,
        suggestion,
        "set_size",
        *_MEMBER_COLUMNS,
        lit(0).alias("alternatives"),
    )


def _prepare_subset_choices(adjustments: DataFrame, max_set_size: int) -> DataFrame:
    """Build the subset-sum input, capped at `max_set_size` rows per partner month, cause and effect, as no set needs more."""
    group_keys = [*PARTY_MONTH_KEY, "effect", "cause"]
    # Two causes can give a transaction the same effect. Deduplicate so it cannot appear twice in a set.
    deduplicated = adjustments.groupBy(
        *PARTY_MONTH_KEY, "effect", "transaction_id"
    ).agg(F.min("cause").alias("cause"))
    row_number = F.row_number().over(
        Window.partitionBy(*group_keys).orderBy("transaction_id")
    )
    capped = deduplicated.withColumn("copy", row_number).where(
        col("copy") <= max_set_size
    )
    return capped.join(deduplicated.groupBy(*group_keys).count(), group_keys).select(
        *PARTY_MONTH_KEY,
        col("effect").alias("value"),
        col("cause").alias("kind"),
        "copy",
        struct(*_MEMBER_COLUMNS, "count").alias("member"),
    )


def _find_mixed_cause_subsets(
    choices: DataFrame, gaps: DataFrame, set_size: int
) -> DataFrame:
    def with_alternative_count(member: Column) -> Column:
        equivalent_members = F.filter(
            "members",
            lambda other: (other["cause"] == member["cause"])
            & (other["effect"] == member["effect"]),
        )
        return member.withField(
            "alternatives", member["count"] - size(equivalent_members)
        ).dropFields("count")

    labels = transform(
        "members",
        lambda member: concat_ws(" ", member["cause"], member["transaction_id"]),
    )
    return subsets_with_sum(
        gaps, GAP_COLUMN, choices, PARTY_MONTH_KEY, set_size
    ).select(
        *PARTY_MONTH_KEY,
        GAP_COLUMN,
        array_join(labels, " + ").alias("suggestion"),
        lit(set_size).cast("bigint").alias("set_size"),
        inline(transform("members", with_alternative_count)),
    )
