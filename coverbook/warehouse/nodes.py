"""The warehouse DAG: its nodes and their dependencies."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from coverbook.functions.dates import utc_midnight
from coverbook.operators.costly import ensure_min_partitions
from coverbook.plans import tables
from coverbook.plans.customer_fact import customer_fact
from coverbook.plans.dimensions import (
    build_date_dimension,
    build_party_dimension,
    build_product_dimension,
    time_spine,
)
from coverbook.plans.marts import (
    build_customer_kpis,
    aggregate_monthly_premiums,
    reconcile,
)
from coverbook.plans.premiums import apply_premium_rules, build_stored_transaction_fact
from coverbook.plans.staging import stage_contracts, stage_transactions
from coverbook.settings import REPORTING_DAY, UTC
from coverbook.sources.raw import CLOSING, CONTRACTS, TRANSACTIONS
from coverbook.sources.store import Table


@dataclass(frozen=True)
class BuildContext:
    """Build parameters: the raw input directory, the reporting date and the time zone for month boundaries.

    If `received_before` is set, the billing feed is read as of the start of that day.
    """

    spark: SparkSession
    input_dir: str
    today: date = REPORTING_DAY
    zone: str = UTC
    received_before: date | None = None


@dataclass(frozen=True)
class Node:
    """A warehouse model. `plan` takes the build context and one DataFrame per input; a node without a table is a view.

    `follows` lists the models whose rules and keys a fact applies inline. The fact's validity depends on theirs.
    """

    name: str
    inputs: tuple[str, ...]
    plan: Callable[..., DataFrame]
    table: Table | None = None
    follows: tuple[str, ...] = ()

    @property
    def kind(self) -> str:
        return "table" if self.table else "view"

    @property
    def parents(self) -> set[str]:
        return {*self.inputs, *self.follows}


def _table_node(
    table: Table, inputs: tuple[str, ...], plan: Callable[..., DataFrame], *follows: str
) -> Node:
    return Node(table.name, inputs, plan, table, follows)


# In topological order: every node is listed after its parents.
NODES = (
    _table_node(
        tables.ACCOUNTING_CLOSING,
        (),
        lambda context: CLOSING.read(context.spark, context.input_dir),
    ),
    _table_node(
        tables.DIM_DATE,
        (),
        lambda context: build_date_dimension(context.spark, context.today),
    ),
    _table_node(
        tables.TIME_SPINE, ("dim_date",), lambda context, dates: time_spine(dates)
    ),
    Node(
        "stg_transactions",
        (TRANSACTIONS.name,),
        lambda context, feed: stage_transactions(feed),
    ),
    Node(
        "int_premium_rules",
        ("stg_transactions",),
        lambda context, staged: apply_premium_rules(staged, context.zone),
    ),
    _table_node(
        tables.DIM_PARTY,
        ("stg_transactions",),
        lambda context, staged: build_party_dimension(staged),
    ),
    _table_node(
        tables.FACT_TRANSACTIONS,
        ("stg_transactions",),
        lambda context, staged: build_stored_transaction_fact(
            staged, context.today, context.zone
        ),
        "int_premium_rules",
        "dim_date",
        "dim_party",
    ),
    _table_node(
        tables.MART_MONTHLY_PREMIUMS,
        ("fact_transactions",),
        lambda context, fact: aggregate_monthly_premiums(fact),
    ),
    _table_node(
        tables.MART_FINANCE_VS_ACCOUNTING,
        ("mart_monthly_premiums", "accounting_closing"),
        lambda context, monthly, closing: reconcile(monthly, closing),
    ),
    Node(
        "stg_contracts",
        (CONTRACTS.name,),
        lambda context, raw_contracts: stage_contracts(
            ensure_min_partitions(raw_contracts), context.today
        ),
    ),
    _table_node(
        tables.DIM_PRODUCT_GROUP,
        ("stg_contracts",),
        lambda context, staged: build_product_dimension(staged),
    ),
    _table_node(
        tables.FACT_CUSTOMERS_DAILY,
        ("stg_contracts",),
        lambda context, staged: customer_fact(staged, context.today),
        "dim_date",
        "dim_product_group",
    ),
    _table_node(
        tables.MART_CUSTOMER_KPIS,
        ("fact_customers_daily", "dim_date", "dim_product_group"),
        lambda context, fact, dates, products: build_customer_kpis(
            fact, dates, products
        ),
    ),
)


def resolve_nodes(targets: Iterable[str] = ()) -> list[Node]:
    """Return the target nodes and their upstream dependencies in build order, or all nodes if `targets` is empty.

    A raw table name resolves to the node that reads it.
    """
    source_to_node = {
        TRANSACTIONS.name: "stg_transactions",
        CONTRACTS.name: "stg_contracts",
    }
    required = {source_to_node.get(name, name) for name in targets} or {
        node.name for node in NODES
    }
    if unknown := required - {node.name for node in NODES}:
        raise ValueError(f"unknown nodes: {', '.join(sorted(unknown))}")
    for node in reversed(NODES):
        if node.name in required:
            required |= node.parents
    return [node for node in NODES if node.name in required]


def read_raw_inputs(
    context: BuildContext, nodes: Iterable[Node]
) -> dict[str, DataFrame]:
    """Read the raw tables that `nodes` list as inputs. Other raw tables do not need to exist."""
    inputs = {name for node in nodes for name in node.inputs}
    sources = [source for source in (TRANSACTIONS, CONTRACTS) if source.name in inputs]
    raw = {
        source.name: source.read(context.spark, context.input_dir) for source in sources
    }
    if context.received_before and TRANSACTIONS.name in raw:
        is_before_cutoff = col("received_at") < utc_midnight(
            lit(context.received_before)
        )
        raw[TRANSACTIONS.name] = raw[TRANSACTIONS.name].where(is_before_cutoff)
    return raw
