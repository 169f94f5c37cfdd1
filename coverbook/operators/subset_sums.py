"""Fixed-size subset-sum search that scales to groups of any size.

Subsets are extended one member at a time, in descending order of magnitude. Later members cannot be larger than the
last one added, so a partial subset is pruned as soon as its remainder is unreachable, and it is joined only to
candidates in the magnitude bands that are still feasible. The final member is found by an equi-join on the remainder.

Partial subsets can far outnumber the candidates, so they are never shuffled once they have two members. Instead,
single-member subsets are co-partitioned with their group's candidates and completed within that partition.
"""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    pmod,
    sequence,
    sqrt,
    xxhash64,
)

from coverbook.functions.columns import named_struct
from coverbook.operators.joins import broadcast_if_small, lookup_join
from coverbook.session import get_shuffle_partitions
from coverbook.sources.workspace import checkpoint_summary, materialize_parquet

_BANDS_PER_E_FOLD = 4

# A group with n single-member subsets gets sqrt(n) / 8 salts, so groups with up to 64 are not salted.
_SALTS_PER_ROOT = 1 / 8

_CHOICES_PER_TASK = 100_000

_EXACT = "decimal(34,9)"


def subsets_with_sum(
    targets: DataFrame,
    target_col: str,
    candidates: DataFrame,
    keys: Sequence[str],
    subset_size: int,
) -> DataFrame:
    """Return one row per subset that sums to `target_col` within its group, with an array of its `members`.

    Each candidate has the `keys` columns, a non-zero decimal `value`, a `kind`, and the `member` to output. Candidates
    with the same value and kind are numbered from 1 in `copy`. They are interchangeable, so subsets use the
    lowest-numbered copies.
    """
    candidates = candidates.select(
        *keys, col("value").cast(_EXACT), "kind", "copy", "member"
    )
    value_bounds = [F.min("value").alias("least"), F.max("value").alias("greatest")]
    group_stats = (
        candidates.groupBy(*keys)
        .agg(*value_bounds, count("*").alias("n"))
        .dropna(subset=list(keys))
    )

    empty_members = array().cast(
        f"array<{candidates.schema['member'].dataType.simpleString()}>"
    )
    empty_subsets = lookup_join(
        targets.select(*keys, target_col), group_stats, keys, "inner"
    ).withColumns(
        {
            "rest": col(target_col).cast(_EXACT),
            "members": empty_members,
            "last": lit(None).cast(
                candidates.select(_choice_sort_key()).schema[0].dataType
            ),
        }
    )
    subsets = _filter_feasible_subsets(empty_subsets, subset_size)
    if subset_size > 1:
        subsets = _extend_subsets(
            lookup_join(candidates, subsets, keys, "inner"), subset_size
        ).select(*empty_subsets.columns)
    if subset_size > 2:
        subsets, salted_candidates = _salt_and_partition(
            materialize_parquet(subsets), candidates, keys
        )
        for num_remaining in range(subset_size - 1, 1, -1):
            subsets = _extend_subsets(
                _join_candidates(
                    subsets, salted_candidates, ["task", *keys], num_remaining
                ),
                num_remaining,
            ).select(*subsets.columns)
        matched_df = subsets.join(
            salted_candidates.withColumn("rest", col("value")), ["task", *keys, "rest"]
        )
    else:
        matched_df = lookup_join(
            subsets,
            candidates.withColumn("rest", col("value")),
            [*keys, "rest"],
            "inner",
        )
    return matched_df.where(_is_valid_next_member()).select(
        *keys, target_col, array_append("members", col("member")).alias("members")
    )


def _salt_and_partition(
    subsets: DataFrame, candidates: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Co-partition subsets and their group's candidates by a salted `task` ID, capping replication at the core count.

    The partition count is fixed because tasks process more data than they read. Candidates are hinted as the build
    side of a shuffle hash join to avoid sorting the subsets.
    """
    spark = subsets.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    num_salts = least(F.ceil(sqrt(count("*")) * _SALTS_PER_ROOT), lit(num_cores))
    salt_counts_df = checkpoint_summary(
        subsets.groupBy(*keys, "n").agg(num_salts.alias("salts"))
    )
    (num_replicated_rows,) = salt_counts_df.agg(F.sum(col("n") * col("salts"))).first()
    num_partitions = max(
        ceil((num_replicated_rows or 0) / _CHOICES_PER_TASK),
        get_shuffle_partitions(spark),
        num_cores,
    )
    salt_counts_df = broadcast_if_small(salt_counts_df.drop("n"))

    def repartition_with_salt(df: DataFrame, salt: Column) -> DataFrame:
        salted_df = lookup_join(df, salt_counts_df, keys, "inner").withColumn(
            "salt", salt
        )
        partition_id = pmod(F.hash(*keys) + col("salt"), lit(num_partitions)).cast(
            "int"
        )
        return salted_df.select(
            *df.columns, partition_id.alias("task")
        ).repartitionById(num_partitions, "task")

    hashed_salt = pmod(xxhash64("rest", "last"), "salts") + 1
    exploded_salts = explode(sequence(lit(1), "salts"))
    return repartition_with_salt(subsets, hashed_salt), repartition_with_salt(
        candidates, exploded_salts
    ).hint("shuffle_hash")


def _choice_sort_key() -> Column:
    """Return the sort key that determines the order in which candidates are added to a subset."""
    value = col("value")
    return named_struct(
        size=-F.abs(value),
        kind=named_struct(value=value, kind=col("kind")),
        copy=col("copy"),
    )


def _magnitude_band(value: Column) -> Column:
    return floor(log(F.abs(value)) * _BANDS_PER_E_FOLD)


def _filter_feasible_subsets(subsets: DataFrame, num_remaining: int) -> DataFrame:
    """Prune subsets whose remainder is unreachable or 0, since 0 means a smaller subset already sums to the target."""
    remainder = col("rest")
    return subsets.where(
        (remainder != 0)
        & remainder.between(
            col("least") * num_remaining, col("greatest") * num_remaining
        )
    )


def _is_valid_next_member() -> Column:
    """Check whether a candidate can be added next, enforcing a canonical order so each subset is built only once."""
    sort_key = _choice_sort_key()
    last_key = col("last")
    is_next_copy = (sort_key["kind"] == last_key["kind"]) & (
        sort_key["copy"] == last_key["copy"] + 1
    )
    return (
        (sort_key["copy"] == 1) & (last_key.isNull() | (sort_key > last_key))
    ) | is_next_copy


def _join_candidates(
    subsets: DataFrame, candidates: DataFrame, keys: Sequence[str], num_remaining: int
) -> DataFrame:
    """Join each subset to the candidates whose magnitude could make them the largest of its remaining members."""
    lower_bound = col("rest").cast("double") / num_remaining
    upper_bound = greatest(-col("least"), "greatest")
    banded_subsets = subsets.withColumn(
        "band",
        explode(
            sequence(_magnitude_band(lower_bound) - 1, _magnitude_band(upper_bound))
        ),
    )
    return banded_subsets.join(
        candidates.withColumn("band", _magnitude_band(col("value"))), [*keys, "band"]
    )


def _extend_subsets(joined_df: DataFrame, num_remaining: int) -> DataFrame:
    """Add each joined candidate to its subset as the largest remaining member, then prune infeasible subsets."""
    magnitude = F.abs("value")
    updated_cols = {
        "rest": (col("rest") - col("value")).cast(_EXACT),
        "members": array_append("members", col("member")),
        "last": _choice_sort_key(),
        "least": greatest("least", -magnitude),
        "greatest": least("greatest", magnitude),
    }
    return _filter_feasible_subsets(
        joined_df.where(_is_valid_next_member()).withColumns(updated_cols),
        num_remaining - 1,
    )
