"""Tests for warehouse builds: modes, strictness, resuming and table replacement."""

from datetime import date

import pytest

from coverbook.plans import tables
from coverbook.warehouse.nodes import NODES, resolve_nodes
from tests.tables import charge, make_contract_row

VALID_TABLES = {
    "premium_transactions": [
        charge(1, "2025-06-01", "10"),
        charge(2, "2025-06-02", "-5"),
    ],
    "customer_contracts": [make_contract_row("ann", "2025-12-29")],
    "accounting_closing": [("acme", "2025-06", "15")],
}


def get_table_names(store):
    return {table.name for table in store.tables()}


def test_nodes_are_in_topological_order():
    names = [node.name for node in NODES]
    assert all(
        not node.parents & set(names[index:]) for index, node in enumerate(NODES)
    )
    assert [node.name for node in resolve_nodes(["dim_party"])] == [
        "stg_transactions",
        "dim_party",
    ]
    with pytest.raises(ValueError, match="unknown"):
        resolve_nodes(["dim_weather"])
