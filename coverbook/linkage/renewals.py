"""Link contracts into renewal chains.

A *term* is the set of a customer's contracts for one product that start on the same day. A customer has at most one
term per product and day, so the number of terms in a group is bounded by the date range, regardless of contract count.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    date_add,
    datediff,
    explode,
    greatest,
    inline,
    lit,
    log2,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from coverbook.functions.columns import named_struct
from coverbook.functions.dates import format_year_month, month_start, utc_date
from coverbook.functions.money import sum_amount_if
from coverbook.operators.joins import lookup_join
from coverbook.operators.running import rows_through_current

MAX_RENEWAL_GAP_DAYS = 30

_CUSTOMER_PRODUCT_KEY = ("user_id", "product_group")


def build_renewal_chains(
    contracts: DataFrame, longest_gap_days: int = MAX_RENEWAL_GAP_DAYS
) -> DataFrame:
    """Return each term with its predecessor's start date, its chain's start date and its renewal number."""
    linked_terms = _with_predecessors(_build_terms(contracts), longest_gap_days)
    grouped_terms = linked_terms.groupBy(*_CUSTOMER_PRODUCT_KEY).agg(
        sort_array(collect_list(struct("position", "start_date", "predecessor"))).alias(
            "terms"
        )
    )
    terms = col("terms")

    def build_chain_record(term: Column, root: Column) -> Column:
        return named_struct(
            start_date=term["start_date"],
            previous_start_date=terms[term["predecessor"]]["start_date"],
            chain_start_date=terms[root["position"]]["start_date"],
            renewal_number=root["steps"],
        )

    return grouped_terms.select(
        *_CUSTOMER_PRODUCT_KEY,
        inline(zip_with(terms, _find_root_terms(terms), build_chain_record))
    )


def aggregate_new_and_renewed(contracts: DataFrame, longest_gap_days: int) -> DataFrame:
    """Aggregate contract counts and monthly premium by product and start month, split into new and renewed."""
    terms = _with_predecessors(_build_terms(contracts), longest_gap_days)
    with_terms = lookup_join(
        contracts.withColumn("start_date", utc_date("started_at")),
        terms,
        [*_CUSTOMER_PRODUCT_KEY, "start_date"],
    )
    is_renewal = col("predecessor").isNotNull()
    premium = col("premium")
    monthly_totals = with_terms.groupBy(
        "product_group", month_start("start_date").alias("month")
    ).agg(
        count_if(~is_renewal).alias("new_contracts"),
        count_if(is_renewal).alias("renewed_contracts"),
        sum_amount_if(~is_renewal, premium).alias("new_premium"),
        sum_amount_if(is_renewal, premium).alias("renewed_premium"),
    )
    return monthly_totals.withColumn("month", format_year_month("month"))


def _build_terms(contracts: DataFrame) -> DataFrame:
    """Build terms with a zero-based chronological `position`. `end_date` is null if the term has an active contract."""
    start = utc_date("started_at")
    end = when(~bool_or("is_active"), F.max(greatest(utc_date("churned_at"), start)))
    terms = contracts.groupBy(*_CUSTOMER_PRODUCT_KEY, start.alias("start_date")).agg(
        end.alias("end_date")
    )
    return terms.withColumn(
        "position",
        row_number().over(
            Window.partitionBy(*_CUSTOMER_PRODUCT_KEY).orderBy("start_date")
        )
        - 1,
    )


def _with_predecessors(terms: DataFrame, longest_gap_days: int) -> DataFrame:
    """Add `predecessor`: the position of the last term to end by this term's start, if within `longest_gap_days`.

    Start and end events are sorted into one timeline. A term is renewable from its end date, but not on its start date.
    """
    renewable_from = greatest("end_date", date_add("start_date", 1))
    is_start = col("is_start")
    events = terms.withColumn("is_start", explode(lit([False, True])))
    event_date = when(is_start, col("start_date")).otherwise(renewable_from)
    running_window = rows_through_current(
        Window.partitionBy(*_CUSTOMER_PRODUCT_KEY).orderBy(event_date, is_start)
    )
    last_ended = F.max(when(~is_start, struct("end_date", "position"))).over(
        running_window
    )
    is_within_gap = datediff("start_date", "last_ended.end_date") <= longest_gap_days
    start_events = events.withColumn("last_ended", last_ended).where(is_start)
    return start_events.withColumn(
        "predecessor", when(is_within_gap, col("last_ended.position"))
    )


def _find_root_terms(terms: Column) -> Column:
    """Find each term's root position and depth by pointer jumping, which doubles the distance covered on every pass."""

    def init_pointer(term: Column) -> Column:
        is_renewal = term["predecessor"].isNotNull()
        return named_struct(
            position=coalesce(term["predecessor"], term["position"]),
            steps=is_renewal.cast("bigint"),
        )

    def jump_pointers(pointers: Column, _: Column) -> Column:
        def advance_pointer(pointer: Column) -> Column:
            target = pointers[pointer["position"]]
            return named_struct(
                position=target["position"], steps=pointer["steps"] + target["steps"]
            )

        return transform(pointers, advance_pointer)

    passes = array_repeat(lit(0), ceil(log2(size(terms))).cast("int"))
    return aggregate(passes, transform(terms, init_pointer), jump_pointers)
