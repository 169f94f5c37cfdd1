"""Tests comparing the generic operators with brute-force results on random data with skew, nulls and duplicates."""

from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from itertools import pairwise
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, lag, lead, lit

from coverbook.operators import joins
from coverbook.operators.as_of import as_of_join
from coverbook.operators.components import connected_components
from coverbook.operators.latest import flag_latest, get_latest_per_key
from coverbook.operators.periods import (
    compute_daily_totals,
    merge_contiguous_periods,
    split_by_month,
)
from coverbook.operators.running import (
    lead_value,
    running_max,
    previous,
    rank_descending,
    running_sum,
    with_window_columns,
)
from tests.compare import as_dict, assert_results_equal, row_multiset, collect_rows
from tests.tables import create_dataframe

SKEWED_KEYS = ["hot"] * 4 + ["a", "b", "", None]


@pytest.fixture
def random():
    return Random(3)


@pytest.fixture
def versions(random):
    return [
        (
            random.choice(SKEWED_KEYS),
            random.choice([1, 2, None]),
            random.choice(["x", "y", None]),
        )
        for _ in range(80)
    ]


@pytest.fixture
def periods(random):
    start_dates = [
        date(2024, 1, 20) + timedelta(days=random.randrange(400)) for _ in range(60)
    ]
    return [
        (
            random.choice(SKEWED_KEYS),
            start,
            start + timedelta(days=random.choice([0, 1, 12, 45])),
        )
        for start in start_dates
    ]


def get_date_range(start: date, end: date) -> list[date]:
    return [start + timedelta(days=offset) for offset in range((end - start).days + 1)]


def nulls_lowest(values: tuple) -> list:
    return [(value is not None, value) for value in values]


def test_latest_per_key_selects_max_row_with_nulls_lowest(spark, versions):
    df = create_dataframe(
        spark, "key string, time int, text string", versions
    ).repartition(5)
    expected = Counter(
        max((row for row in versions if row[0] == key), key=nulls_lowest)
        for key in set(SKEWED_KEYS)
    )
    assert row_multiset(get_latest_per_key(df, ["key"], ["time", "text"])) == expected
    flagged_rows = collect_rows(flag_latest(df, ["key"], ["time", "text"], "is_latest"))
    assert Counter(row[:3] for row in flagged_rows) == Counter(versions)
    assert Counter(row[:3] for row in flagged_rows if row[3]) == expected


def test_lookup_join_is_null_safe_and_full_outer_lookup_join_is_not(spark, versions):
    df = create_dataframe(spark, "key string, time int, text string", versions)
    lookup_df = create_dataframe(
        spark,
        "key string, time int, note int",
        [("hot", 1, 1), (None, 1, 2), ("a", None, 3), ("new", 1, 4)],
    )
    notes = {(key, time): note for key, time, note in collect_rows(lookup_df)}
    assert row_multiset(joins.lookup_join(df, lookup_df, ["key", "time"])) == Counter(
        (*row, notes.get(row[:2])) for row in versions
    )
    assert_results_equal(
        joins.full_outer_lookup_join(df, lookup_df, ["key", "time"]),
        df.join(lookup_df, ["key", "time"], "full"),
    )


@pytest.mark.parametrize("most_broadcast", [0, 1000])
def test_filter_by_batch_ids_is_independent_of_broadcast_threshold(
    spark, monkeypatch, most_broadcast
):
    monkeypatch.setattr(joins, "MOST_BROADCAST_BYTES", most_broadcast)
    stored_df = create_dataframe(
        spark, "id bigint", [(row_id,) for row_id in (1, 2, 2, 3, 4, 9, None)]
    )
    batch_df = create_dataframe(
        spark, "id bigint", [(row_id,) for row_id in (2, 2, 4, 5, None)]
    )
    assert row_multiset(
        joins.filter_by_batch_ids(stored_df, batch_df, col("id"))
    ) == Counter({(2,): 2, (4,): 1})
    assert joins.filter_by_batch_ids(stored_df, batch_df.limit(0), col("id")).isEmpty()


def test_blockwise_window_columns_match_native_window_functions(spark, random):
    rows = [
        (random.choice(SKEWED_KEYS), time, random.choice([-3, 1, 8, None]))
        for time in random.sample(range(500), 200)
    ]
    df = create_dataframe(spark, "key string, time int, value int", rows)
    time = col("time")
    value = col("value")
    window = Window.partitionBy("key").orderBy("time")
    native_columns = {
        "total": coalesce(F.sum(value).over(window), lit(0)),
        "most": F.max(value).over(window),
        "before": lag(time).over(window),
        "after": lead(time).over(window),
    }
    window_functions = [
        running_sum(value),
        running_max(value),
        previous(time),
        lead_value(time),
    ]
    blockwise_df = with_window_columns(
        df,
        ["key"],
        floor(time / 20),
        ["time"],
        **dict(zip(native_columns, window_functions))
    )
    assert_results_equal(blockwise_df, df.withColumns(native_columns))


def test_rank_descending_is_one_plus_count_of_greater_values(spark, random):
    values = [0.0, 0.0, 0.0, 1e-9, -1e-9, 5.0, 5.001, -5.0, -5.001, 1e15, None]
    rows = [(random.choice(SKEWED_KEYS), random.choice(values)) for _ in range(150)]
    ranked_df = rank_descending(
        create_dataframe(spark, "key string, value double", rows),
        "rank",
        col("value"),
        ["key"],
    )

    def get_expected_rank(key, value):
        return (
            None
            if value is None
            else 1 + sum(k == key and v is not None and v > value for k, v in rows)
        )

    assert row_multiset(ranked_df) == Counter(
        (*row, get_expected_rank(*row)) for row in rows
    )


def test_as_of_join_selects_latest_version_at_or_before_timestamp(spark, random):
    timestamps = [
        datetime(2025, 1, 1) + timedelta(minutes=20 * step) for step in range(15)
    ]
    left_rows = [
        (random.choice(SKEWED_KEYS), random.choice([*timestamps, None]))
        for _ in range(60)
    ]
    right_rows = [
        (
            random.choice(SKEWED_KEYS),
            random.choice([*timestamps[3:], None]),
            random.randrange(5),
        )
        for _ in range(40)
    ]
    joined_df = as_of_join(
        create_dataframe(spark, "key string, at timestamp", left_rows),
        "at",
        create_dataframe(spark, "key string, time timestamp, value int", right_rows),
        ["key"],
        ["time", "value"],
        "version",
    )

    def get_expected_version(key, as_of):
        return max(
            (
                row[1:]
                for row in right_rows
                if row[0] == key and as_of and row[1] and row[1] <= as_of
            ),
            default=(None, None),
        )

    assert row_multiset(joined_df.select("key", "at", "version.*")) == Counter(
        (*row, *get_expected_version(*row)) for row in left_rows
    )


def test_daily_totals_match_periods_exploded_by_day(spark, periods):
    df = create_dataframe(
        spark, "key string, first_day date, last_day date", periods
    ).withColumn("rate", lit(3))
    daily_counts = Counter(
        (key, day) for key, start, end in periods for day in get_date_range(start, end)
    )
    expected = Counter(
        (key, day, count, 3 * count) for (key, day), count in daily_counts.items()
    )
    assert (
        row_multiset(compute_daily_totals(split_by_month(df), ["key"], ["rate"]))
        == expected
    )


def test_merged_periods_preserve_coverage_and_are_separated_by_gaps(spark, periods):
    df = create_dataframe(spark, "key string, first_day date, last_day date", periods)
    merged_periods = sorted(
        collect_rows(merge_contiguous_periods(df, ["key"])), key=nulls_lowest
    )
    covered_days = Counter(
        (key, day)
        for key, start, end, *_ in merged_periods
        for day in get_date_range(start, end)
    )
    assert covered_days == Counter(
        {
            (key, day)
            for key, start, end in periods
            for day in get_date_range(start, end)
        }
    )
    assert sum(period[3] for period in merged_periods) == len(periods)
    for (key, _, end, *_), (next_key, next_start, _, _, gap_days) in pairwise(
        merged_periods
    ):
        assert (
            gap_days is None
            if key != next_key
            else gap_days == (next_start - end).days - 1 > 0
        )


def test_connected_components_on_chain_star_and_random_graphs(spark, random):
    chain_nodes = random.sample(range(300), 300)
    star_edges = [(1500, leaf) for leaf in range(1000, 1100)]
    random_edges = [
        (random.randrange(2000, 2200), random.randrange(2000, 2200)) for _ in range(120)
    ]
    edges = [
        *pairwise(chain_nodes),
        *star_edges,
        *random_edges,
        *random_edges[:10],
        (5000, 5000),
    ]
    component_by_node = defaultdict(set)
    for src, dst in edges:
        merged = component_by_node[src] | component_by_node[dst] | {src, dst}
        component_by_node.update(dict.fromkeys(merged, merged))
    expected = {
        node: min(component)
        for node, component in component_by_node.items()
        if node != min(component)
    }
    components_df = connected_components(
        create_dataframe(spark, "one int, other int", edges)
    )
    assert components_df.count() == len(expected)
    assert as_dict(components_df, "node", "component") == expected


def test_hot_key_lookup_join_matches_lookup_join(spark, monkeypatch):
    monkeypatch.setattr(joins, "HOT_KEYS", 3)
    df = spark.range(300).selectExpr("if(id % 3 = 0, NULL, id % 20) AS key", "id")
    lookup_df = (
        df.where("key IS DISTINCT FROM 7")
        .groupBy("key")
        .agg(F.count("*").alias("n"), F.max("id").alias("last"))
    )
    expected = row_multiset(joins.lookup_join(df, lookup_df, ["key"]).drop("n"))
    assert (
        row_multiset(joins.hot_key_lookup_join(df, lookup_df, ["key"], "n")) == expected
    )
