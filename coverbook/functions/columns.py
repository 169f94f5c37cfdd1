"""Helpers for aliasing columns."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import struct


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def named_struct(**fields: Column) -> Column:
    """Build a struct with one named field per keyword argument."""
    return struct(*alias_columns(fields))


def sum_columns(*names: str) -> list[Column]:
    """Sum each column, aliasing the result to the original column name."""
    return [F.sum(name).alias(name) for name in names]
