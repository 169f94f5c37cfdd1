"""Reference DuckDB queries that define the expected output of the jobs.

Each package keeps them in its `sql` folder. They are written for clarity, not for scale, and the tests compare the
Spark results against them. A query can select from another one by name.
"""

import re
from functools import cache
from pathlib import Path

_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


@cache
def _load_sql_files() -> dict[str, str]:
    files = Path(__file__).parent.glob("*/sql/*.sql")
    return {file.stem: file.read_text(encoding="utf-8").strip() for file in files}


def _resolve_dependencies(name: str) -> list[str]:
    inputs = [
        table
        for table in _TABLE_REFERENCE_PATTERN.findall(_load_sql_files()[name])
        if table in _load_sql_files()
    ]
    return [
        *(
            dependency
            for table in inputs
            for dependency in _resolve_dependencies(table)
        ),
        name,
    ]


def has_statement(name: str) -> bool:
    return name in _load_sql_files()


def build_statement(name: str) -> str:
    """Build the named statement as a single query over the raw tables, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte} AS (\n{_load_sql_files()[cte]}\n)"
        for cte in dict.fromkeys(_resolve_dependencies(name))
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
