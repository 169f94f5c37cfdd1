"""Premium and refunds per partner."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, inline, lit, try_divide

from coverbook.functions.columns import named_struct
from coverbook.functions.dates import format_year_month, month_start
from coverbook.functions.money import safe_divide, total, sum_amount_if
from coverbook.operators.running import rank_descending
from coverbook.plans.premiums import gross_premium
from coverbook.plans.staging import REFUNDED
from coverbook.sources.workspace import checkpoint_summary

RATE_TYPE = "decimal(38,6)"


def premium_by_party(fact_df: DataFrame, start: date, end: date) -> DataFrame:
    """Return each partner's premium, share of gross premium and refund count, plus a total row.

    Premium covers `start` through `end`, inclusive. Refunds are counted across all dates.
    """
    in_period = col("transaction_date").between(start, end)
    party_totals = checkpoint_summary(
        fact_df.groupBy("party_key").agg(
            lit(False).alias("is_total"),
            sum_amount_if(in_period, col("gross_premium_amount")).alias(
                "gross_premium"
            ),
            sum_amount_if(in_period, col("net_premium_amount")).alias("net_premium"),
            count_if(col("status_key") == REFUNDED).alias("refund_count"),
        )
    )
    agg_exprs = [
        total(name).alias(name)
        for name in ("gross_premium", "net_premium", "refund_count")
    ]
    grand_total = party_totals.agg(lit(True).alias("is_total"), *agg_exprs)
    share = safe_divide(
        col("gross_premium"), grand_total.select("gross_premium").scalar()
    )
    return party_totals.unionByName(grand_total, allowMissingColumns=True).withColumn(
        "gross_share", share
    )


def refund_rate(refunds: Column, gross: Column) -> Column:
    """Divide refunds by gross premium. At maximum precision the quotient has scale 6, which avoids double rounding."""
    return try_divide(refunds.cast(RATE_TYPE), gross).cast(RATE_TYPE)


def compute_refund_rates(fact_df: DataFrame) -> DataFrame:
    """Compute each partner's refund rate (total refunds / total gross premium), ranked in descending order."""
    gross = total("gross_premium_amount")
    net = total("net_premium_amount")
    party_totals = fact_df.groupBy("party_key").agg(
        gross.alias("gross_premium"),
        (gross - net).alias("refund_impact"),
        count_if(col("status_key") == REFUNDED).alias("refund_count"),
    )
    rate = refund_rate(col("refund_impact"), col("gross_premium"))
    return rank_descending(
        checkpoint_summary(party_totals.withColumn("refund_rate", rate)),
        "refund_rank",
        col("refund_rate"),
    )


def compare_berlin_to_utc(transactions: DataFrame) -> DataFrame:
    """Compare monthly gross premium per partner in UTC and Berlin time, and count transactions that change month."""
    month_pair_totals = (
        transactions.where(col("created_at").isNotNull())
        .groupBy(
            col("charged_party").alias("party_key"),
            month_start("created_date_utc").alias("utc"),
            month_start("created_date_berlin").alias("berlin"),
        )
        .agg(F.sum(gross_premium()).alias("gross"), count("*").alias("transactions"))
    )
    zone_months = array(
        *(
            named_struct(month=col(zone), in_berlin=lit(zone == "berlin"))
            for zone in ("utc", "berlin")
        )
    )
    in_berlin = col("in_berlin")
    month_differs = col("utc") != col("berlin")
    gross_utc = sum_amount_if(~in_berlin, col("gross"))
    gross_berlin = sum_amount_if(in_berlin, col("gross"))
    return (
        month_pair_totals.select("*", inline(zone_months))
        .groupBy("party_key", "month")
        .agg(
            gross_utc.alias("gross_utc"),
            gross_berlin.alias("gross_berlin"),
            (gross_berlin - gross_utc).alias("gross_shift"),
            sum_amount_if(month_differs & in_berlin, col("transactions")).alias(
                "moved_in"
            ),
            sum_amount_if(month_differs & ~in_berlin, col("transactions")).alias(
                "moved_out"
            ),
        )
        .withColumn("month", format_year_month("month"))
    )
