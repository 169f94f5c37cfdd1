"""Metric definitions and the dimensions available to each metric."""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column

from coverbook.functions.dates import TIME_GRAINS

# The date key that links both fact tables to all time dimensions.
DATE_COLUMN = "calendar_date"

PARTY = "party"
PRODUCT = "product_group"
CALENDAR = "calendar_day"
METRIC_TIME = "metric_time"


@dataclass(frozen=True)
class Dimension:
    """An attribute of an entity, resolved through the fact table column named by `key`."""

    entity: str
    name: str
    key: str

    @property
    def full_name(self) -> str:
        return f"{self.entity}__{self.name}"

    @property
    def is_time(self) -> bool:
        return self.key == DATE_COLUMN


def _build_entity_dimensions(entity: str, key: str, *names: str) -> list[Dimension]:
    return [Dimension(entity, name, key) for name in names]


_TIME_DIMENSIONS = (
    *_build_entity_dimensions(
        CALENDAR, DATE_COLUMN, "month_short", "year_month", "week_number", "is_weekend"
    ),
    *_build_entity_dimensions(METRIC_TIME, DATE_COLUMN, *TIME_GRAINS),
)


@dataclass(frozen=True)
class Fact:
    name: str
    dimensions: tuple[Dimension, ...]


TRANSACTIONS = Fact(
    "fact_transactions",
    (
        *_build_entity_dimensions(PARTY, "party_key", "party_name", "party_type"),
        Dimension("transaction", "status", "status"),
        Dimension("transaction", "premium_currency", "premium_currency"),
        *_TIME_DIMENSIONS,
    ),
)
CUSTOMER_DAYS = Fact(
    "fact_customers_daily",
    (
        *_build_entity_dimensions(
            PRODUCT, "product_group_key", "product_group_name", "product_category"
        ),
        Dimension("customer_day", "is_active", "is_active"),
        *_TIME_DIMENSIONS,
    ),
)
FACTS = (TRANSACTIONS, CUSTOMER_DAYS)


@dataclass(frozen=True)
class Metric:
    name: str
    fact: Fact
    description: str


@dataclass(frozen=True)
class Total(Metric):
    """The sum of a fact table column. Nulls are ignored, and the result is null if there are no non-null values."""

    column: str


@dataclass(frozen=True)
class DistinctCount(Metric):
    """The exact distinct count of a column, recomputed for each group."""

    column: str


@dataclass(frozen=True)
class DerivedMetric(Metric):
    """A formula over other metrics, applied after they are aggregated."""

    inputs: tuple[Total, ...]
    formula: Callable[..., Column]


@dataclass(frozen=True)
class CumulativeMetric(Metric):
    """The all-time running sum of a column. Each period reports its `first`, `last` or `average` daily value."""

    column: str
    period_value: str = "first"


PERIOD_AGGREGATIONS = ("first", "last", "average")

_GROSS = Total(
    "total_gross_premium",
    TRANSACTIONS,
    "Premium billed, before refunds.",
    "gross_premium_amount",
)
_NET = Total(
    "total_net_premium",
    TRANSACTIONS,
    "Premium billed, less refunds.",
    "net_premium_amount",
)

METRICS = (
    _GROSS,
    _NET,
    DerivedMetric(
        "refund_impact",
        TRANSACTIONS,
        "Premium given back.",
        (_GROSS, _NET),
        lambda gross, net: gross - net,
    ),
    Total(
        "transaction_count", TRANSACTIONS, "Transactions of any status.", "row_count"
    ),
    DistinctCount(
        "active_customers", CUSTOMER_DAYS, "Customers with a covered day.", "user_id"
    ),
    Total(
        "active_contracts",
        CUSTOMER_DAYS,
        "Contracts in force; over several days, contract days.",
        "row_count",
    ),
    Total(
        "total_daily_premium",
        CUSTOMER_DAYS,
        "Premium earned on the covered days.",
        "daily_premium",
    ),
    Total(
        "total_acquired_premium",
        CUSTOMER_DAYS,
        "Monthly premium of the contracts that start.",
        "acquired_premium",
    ),
    CumulativeMetric(
        "cumulative_acquired_premium",
        CUSTOMER_DAYS,
        "All premium acquired so far.",
        "acquired_premium",
    ),
)


def find_metric(name: str) -> Metric:
    """Look up a metric by name. Cumulative metrics accept a period aggregation suffix, such as `<name>__last`."""
    base_name, _, period_agg = name.partition("__")
    for metric in METRICS:
        if metric.name == name:
            return metric
        if (
            metric.name == base_name
            and isinstance(metric, CumulativeMetric)
            and period_agg in PERIOD_AGGREGATIONS
        ):
            return replace(metric, name=name, period_value=period_agg)
    raise ValueError(
        f"unknown metric {name!r}; choose from {', '.join(metric.name for metric in METRICS)}"
    )


def find_dimension(name: str) -> Dimension:
    """Look up a dimension by short name (`party_type`) or fully qualified name (`party__party_type`)."""
    for fact in FACTS:
        for dimension in fact.dimensions:
            if name in (dimension.name, dimension.full_name):
                return dimension
    raise ValueError(f"unknown dimension {name!r}")


def list_metrics() -> dict[str, list[str]]:
    """Map each metric name to the dimensions it can be grouped and filtered by."""
    return {
        metric.name: [dimension.full_name for dimension in metric.fact.dimensions]
        for metric in METRICS
    }
