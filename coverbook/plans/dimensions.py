"""The date, partner and product dimensions.

Every attribute is derived from its business key. Facts and reports apply the same expressions directly, which avoids
joins on skewed keys such as the partner key and keeps them consistent with the stored dimensions.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    day,
    last_day,
    lit,
    month,
    monthname,
    quarter,
    weekday,
    when,
    year,
)

from coverbook.functions.dates import (
    format_year_month,
    month_start,
    sunday_week_number,
    sunday_week_start,
)
from coverbook.functions.text import spaced, surrogate_key, title_case
from coverbook.settings import CALENDAR_START, calendar_end

# Partner type by partner key suffix.
PARTY_TYPES = {
    "re": "Reinsurer",
    "digital": "digital_partner",
    "land": "property_partner",
}
OTHER_PARTY_TYPE = "partner"

# Product groups by category.
PRODUCT_CATEGORIES = {
    "pets": ("dog", "cat"),
    "health": ("dental",),
    "property": ("car", "vehicle"),
    "liability": ("liability", "legal"),
}
OTHER_CATEGORY = "others"


def is_in_calendar(date_col: Column, today: date) -> Column:
    return date_col.between(CALENDAR_START, calendar_end(today))


def date_key(date_col: Column, today: date) -> Column:
    """Return the date as a YYYYMMDD integer, or null if it is outside the calendar range."""
    yyyymmdd = (
        year(date_col).cast("bigint") * 10_000 + month(date_col) * 100 + day(date_col)
    )
    return when(is_in_calendar(date_col, today), yyyymmdd)


def calendar_attributes(date_col: Column) -> dict[str, Column]:
    return {
        "year": year(date_col).cast("bigint"),
        "quarter": quarter(date_col).cast("bigint"),
        "month": month(date_col).cast("bigint"),
        "month_short": monthname(date_col),
        "year_month": format_year_month(date_col),
        "month_start_date": month_start(date_col),
        "month_end_date": last_day(date_col),
        "week_number": sunday_week_number(date_col),
        "week_start_date": sunday_week_start(date_col),
        "is_weekend": weekday(date_col) >= 5,
    }


def party_attributes(key: Column) -> dict[str, Column]:
    type_cases = [
        when(key.endswith(suffix), party_type)
        for suffix, party_type in PARTY_TYPES.items()
    ]
    return {
        "party_name": title_case(spaced(key)),
        "party_type": coalesce(*type_cases, lit(OTHER_PARTY_TYPE)),
    }


def product_attributes(key: Column) -> dict[str, Column]:
    category_cases = [
        when(key.isin(*groups), category)
        for category, groups in PRODUCT_CATEGORIES.items()
    ]
    return {
        "product_group_name": title_case(key),
        "product_category": coalesce(*category_cases, lit(OTHER_CATEGORY)),
    }


def with_party_attributes(df: DataFrame) -> DataFrame:
    """Add the dimension attributes for `party_key`. As in a left join, a null key yields null attributes."""
    key = col("party_key")
    return df.withColumns(_null_unless(key.isNotNull(), party_attributes(key)))


def with_product_attributes(df: DataFrame) -> DataFrame:
    """Add the dimension attributes for `product_group_key`. As in a left join, a null key yields null attributes."""
    key = col("product_group_key")
    return df.withColumns(_null_unless(key.isNotNull(), product_attributes(key)))


def with_calendar_attributes(df: DataFrame, today: date) -> DataFrame:
    """Add the dimension attributes for `calendar_date`. Dates outside the calendar range yield null attributes."""
    date_col = col("calendar_date")
    return df.withColumns(
        _null_unless(is_in_calendar(date_col, today), calendar_attributes(date_col))
    )


def build_date_dimension(spark: SparkSession, today: date) -> DataFrame:
    """Build the date dimension shared by both fact tables, with one row per day."""
    day_count = (calendar_end(today) - CALENDAR_START).days + 1
    date_col = date_add(lit(CALENDAR_START), col("id").cast("int"))
    offsets_df = spark.range(0, day_count, numPartitions=1)
    dim_df = offsets_df.select(
        date_key(date_col, today).alias("date_key"), date_col.alias("calendar_date")
    )
    return dim_df.withColumns(calendar_attributes(col("calendar_date")))


def time_spine(dates: DataFrame) -> DataFrame:
    """Return only the calendar dates, for tools that fill gaps in a time series."""
    return dates.select(col("calendar_date").alias("date_day"))


def build_party_dimension(transactions: DataFrame) -> DataFrame:
    """Build one row per partner in the staged transactions. Null and empty keys each get a row."""
    keys_df = transactions.select(col("charged_party").alias("party_key")).distinct()
    dim_df = keys_df.select(surrogate_key("party_key").alias("party_id"), "party_key")
    return dim_df.withColumns(party_attributes(col("party_key")))


def build_product_dimension(contracts: DataFrame) -> DataFrame:
    """Build one row per product group in the staged contracts. Null and empty keys each get a row."""
    keys_df = contracts.select(
        col("product_group").alias("product_group_key")
    ).distinct()
    dim_df = keys_df.select(
        surrogate_key("product_group_key").alias("product_group_id"),
        "product_group_key",
    )
    return dim_df.withColumns(product_attributes(col("product_group_key")))


def _null_unless(condition: Column, attributes: dict[str, Column]) -> dict[str, Column]:
    return {name: when(condition, value) for name, value in attributes.items()}
