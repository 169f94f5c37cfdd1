"""Disambiguate customers whose ids were corrupted into the same date by a spreadsheet.

The corruption is irreversible, so contracts are clustered by customer behaviour: renewals and repeat purchases. The
maximum gap between purchases by the same customer is estimated from the intact ids and the excess purchase rate of the
corrupted ones. A cluster's original id is recovered if a change references one of its contracts by an intact id.
"""

from itertools import takewhile

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    datediff,
    floor,
    lag,
    lit,
    log2,
    stddev_pop,
    unix_date,
    when,
)

from coverbook.functions.dates import utc_date
from coverbook.incremental.contracts import CONTRACT_KEY
from coverbook.linkage.renewals import build_renewal_chains
from coverbook.operators.components import connected_components
from coverbook.operators.joins import lookup_join
from coverbook.quality.contracts import has_corrupted_id
from coverbook.sources.workspace import materialize_parquet

# Columns that identify a contract, excluding the customer id.
_SALE_KEY = ("product_group", "acquisition_date", "started_at")


def repair_ids(contracts: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the staged contracts with `user_id` repaired, as a drop-in replacement for the export.

    `exported_user_id` preserves the input id, and `repair` records the outcome:

        intact     the id was not corrupted
        recovered  a usable change references the contract by the customer's original id
        inferred   the original id was recovered for another contract that likely belongs to the same customer
        separated  the customer was assigned a synthetic id: the corrupted id, '#', and their first purchase date
    """
    contracts = materialize_parquet(
        contracts.withColumn("exported_user_id", col("user_id"))
    )
    intact = contracts.where(~has_corrupted_id())
    clustered = _with_synthetic_id(
        contracts.where(has_corrupted_id()), _estimate_max_gap_days(contracts)
    )
    with_original_ids = materialize_parquet(
        lookup_join(
            clustered, _recover_original_ids(clustered, intact, changes), _SALE_KEY
        )
    )
    unambiguous_id = when(F.min("real_id") == F.max("real_id"), F.min("real_id")).alias(
        "group_id"
    )
    repair_status = when(col("real_id").isNotNull(), "recovered").when(
        col("group_id").isNotNull(), "inferred"
    )
    repaired = lookup_join(
        with_original_ids,
        with_original_ids.groupBy("stand_in").agg(unambiguous_id),
        ["stand_in"],
    ).withColumns(
        {
            "user_id": coalesce("real_id", "group_id", "stand_in"),
            "repair": repair_status.otherwise("separated"),
        }
    )
    return intact.withColumn("repair", lit("intact")).unionByName(
        repaired.drop("stand_in", "real_id", "group_id")
    )


def _purchase_date() -> Column:
    return utc_date(coalesce("acquisition_date", "started_at"))


def _get_purchase_dates(contracts: DataFrame) -> DataFrame:
    """Return the distinct purchase dates (`day`) per user id, each with the previous one (`day_before`)."""
    purchase_dates = contracts.select(
        "user_id", _purchase_date().alias("day")
    ).distinct()
    return purchase_dates.withColumn(
        "day_before", lag("day").over(Window.partitionBy("user_id").orderBy("day"))
    )


def _estimate_max_gap_days(contracts: DataFrame) -> int:
    """Estimate the maximum gap in days at which consecutive purchases under a corrupted id likely share a customer.

    Gaps are counted in log2 buckets. Corrupted ids have more purchases than intact ones. The excess is attributed to
    colliding customers and assumed to be uniformly distributed over the period in which first purchases occur.
    """
    gap_bucket = floor(log2(datediff("day", "day_before"))).alias("band")
    # Count each customer once per bucket so that high-volume customers, such as fleets, do not skew the distribution.
    user_buckets = (
        _get_purchase_dates(contracts)
        .groupBy("user_id", gap_bucket)
        .agg(F.min(unix_date("day")).alias("day"))
    )
    bucket_stats = user_buckets.groupBy(
        has_corrupted_id().alias("is_damaged"), "band"
    ).agg(count("*"), stddev_pop("day"))
    intact_counts, corrupted_counts, span_days = {}, {}, 1.0
    for is_corrupted, bucket, id_count, stddev in bucket_stats.collect():
        (corrupted_counts if is_corrupted else intact_counts)[bucket] = id_count
        if bucket is None and not is_corrupted:
            span_days = max(stddev * 12**0.5, 1.0)
    if not intact_counts or not corrupted_counts:
        return 0
    intact_rate, corrupted_rate = (
        sum(counts.values()) / counts[None]
        for counts in (intact_counts, corrupted_counts)
    )
    collisions_per_id = max(corrupted_rate / intact_rate - 1, 0)

    def is_likely_same_customer(bucket: int) -> bool:
        return (
            intact_counts[bucket] / sum(intact_counts.values())
            > collisions_per_id * 2**bucket / span_days
        )

    return max(
        (
            2 ** (bucket + 1) - 1
            for bucket in takewhile(
                is_likely_same_customer, sorted(intact_counts.keys() - {None})
            )
        ),
        default=0,
    )


def _with_synthetic_id(corrupted: DataFrame, max_gap_days: int) -> DataFrame:
    """Assign a synthetic id to each connected component of purchase dates linked by short gaps or renewal chains."""

    # '#' sorts before '~', so the minimum node id in a component is the customer's first purchase.
    def node_id(day: Column | str) -> Column:
        return concat_ws("#", "user_id", day)

    terms = corrupted.withColumn("start_date", utc_date("started_at"))
    with_chains = lookup_join(
        terms,
        build_renewal_chains(corrupted),
        ["user_id", "product_group", "start_date"],
    )
    chain_id = concat_ws("~", "user_id", "chain_start_date", "product_group")
    with_nodes = materialize_parquet(
        with_chains.withColumns({"node": node_id(_purchase_date()), "chain": chain_id})
    )
    repeat_purchases = _get_purchase_dates(corrupted).where(
        datediff("day", "day_before") <= max_gap_days
    )
    edges = with_nodes.select("node", "chain").union(
        repeat_purchases.select(node_id("day"), node_id("day_before"))
    )
    clustered = lookup_join(with_nodes, connected_components(edges), ["node"])
    return clustered.select(
        *corrupted.columns, coalesce("component", "node").alias("stand_in")
    )


def _recover_original_ids(
    clustered: DataFrame, intact: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return the original id for each sale that the changes map to exactly one intact id.

    A change is used only if its contract is missing from the export and its sale key matches exactly one customer.
    """
    exported_keys = intact.select(*CONTRACT_KEY).distinct()
    unmatched_changes = lookup_join(
        changes.where(~has_corrupted_id()), exported_keys, CONTRACT_KEY, "left_anti"
    )
    candidate_ids = unmatched_changes.groupBy(*_SALE_KEY).agg(
        F.min("user_id").alias("least"), F.max("user_id").alias("greatest")
    )
    sales = clustered.groupBy(*_SALE_KEY).agg(
        F.min("stand_in").alias("stand_in"), F.max("stand_in").alias("rival")
    )
    matches = candidate_ids.join(
        sales.where(col("stand_in") == col("rival")), list(_SALE_KEY)
    )
    return matches.where(col("least") == col("greatest")).select(
        *_SALE_KEY, col("least").alias("real_id")
    )
