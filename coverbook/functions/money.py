"""Exact decimal arithmetic for monetary amounts.

Amounts keep their narrow source decimal type through shuffles and aggregations. They are widened once, by
`cast_decimals_to_money`, when a job returns its result.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, last_day, lit, try_divide, when
from pyspark.sql.types import DecimalType

MONEY = DecimalType(38, 9)

# Spark and Parquet store decimals of up to 18 digits as longs, which are much cheaper to read and write.
_COMPACT_MONEY = DecimalType(18, MONEY.scale)


def select_money_type(max_amount: Decimal) -> DecimalType:
    """Choose the storage type for amounts up to `max_amount` in a very large table. Both types have the same scale."""
    return (
        _COMPACT_MONEY
        if max_amount < 10 ** (_COMPACT_MONEY.precision - _COMPACT_MONEY.scale)
        else MONEY
    )


def cast_decimals_to_money(df: DataFrame) -> DataFrame:
    """Cast every decimal column to `MONEY`, the type used in stored tables and job results."""
    decimal_columns = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: col(name).cast(MONEY) for name in decimal_columns})


def or_zero(amount: Column | str) -> Column:
    return coalesce(amount, lit(0))


def cast_for_addition(amount: Column | str) -> Column:
    """Reduce precision to leave room for carry digits. At maximum precision, Spark would reduce the scale instead."""
    return or_zero(amount).cast(DecimalType(MONEY.precision - 3, MONEY.scale))


def multiply_amount(amount: Column | str, count: Column) -> Column:
    """Multiply a single amount by a count without losing decimal places."""
    return or_zero(amount).cast(DecimalType(25, MONEY.scale)) * count.cast(
        DecimalType(12, 0)
    )


def total(amount: Column | str) -> Column:
    """Sum `amount`, returning 0 instead of null for empty or all-null input."""
    return or_zero(F.sum(amount))


def sum_amount_if(condition: Column, amount: Column) -> Column:
    return total(when(condition, amount))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null when the denominator is 0."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def prorate_daily(monthly_amount: Column, day: Column | str) -> Column:
    """Prorate a monthly amount over the days in the month of `day`, rounding half up to six decimal places."""
    return F.round(monthly_amount / F.day(last_day(day)), 6)
