"""Data quality metrics for the billing feed, by received date."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.streaming import DataStreamWriter

from coverbook.functions.dates import add_hours, utc_date
from coverbook.plans.staging import (
    FAILED,
    UNKNOWN,
    clean_feed,
    is_foreign_currency,
    is_sign_error,
)
from coverbook.sources.raw import TRANSACTIONS
from coverbook.sources.store import Table
from coverbook.streaming.live_table import LiveTable

LATE_AFTER_HOURS = 24
SIGN_ERROR_WARN_PERCENT = 1


def count_daily_issues(feed: DataFrame) -> DataFrame:
    """Count raw rows and quality issues per received date, including duplicates. `feed` can be streaming or batch."""
    issue_conditions = {
        "null_ids": col("transaction_id").isNull(),
        "sign_errors": is_sign_error(),
        "failed_charges": col("status") == FAILED,
        "unknown_statuses": col("status") == UNKNOWN,
        "foreign_currencies": is_foreign_currency(),
        "late_rows": col("received_at") > add_hours("created_at", LATE_AFTER_HOURS),
    }
    daily_counts = (
        clean_feed(feed)
        .groupBy(utc_date("received_at").alias("received_date"))
        .agg(
            count("*").alias("row_count"),
            *(
                count_if(condition).alias(name)
                for name, condition in issue_conditions.items()
            )
        )
    )
    return daily_counts.withColumn(
        "warn", col("sign_errors") * 100 > col("row_count") * SIGN_ERROR_WARN_PERCENT
    )


class FeedMonitor(LiveTable):
    """Streaming table of `count_daily_issues` results.

    The state is only one row per day, so it needs no watermark and is written in complete output mode.
    """

    name = "live_feed_faults"
    sources = (TRANSACTIONS,)
    state_partitions = 1
    days = Table(name)

    def read(self) -> DataFrame:
        return self.store.read(self.days)

    def _writers(self, feed: DataFrame) -> dict[str, DataStreamWriter]:
        daily_counts = count_daily_issues(feed)
        self.store.create(self.days, daily_counts.schema)
        return {
            "days": daily_counts.writeStream.outputMode("complete").foreachBatch(
                self.take
            )
        }

    def take(self, batch_df: DataFrame, batch_id: int) -> None:
        self.store.replace(self.days, batch_df)
