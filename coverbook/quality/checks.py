"""Data quality check types. Each runs on any table, returns its violations, and passes if there are none."""

import logging
from abc import ABC, abstractmethod
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import KW_ONLY, dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    expr,
    inline,
    lit,
    posexplode,
    struct,
    upper,
    when,
)

from coverbook.functions.dates import month_start
from coverbook.functions.money import total, sum_amount_if
from coverbook.operators.joins import lookup_join, union_all

log = logging.getLogger(__name__)

PASS, WARN, ERROR = "PASS", "WARN", "ERROR"

Models = Mapping[str, DataFrame]

_RESULT_SCHEMA = "struct<check_name string, model string, column_name string, test string, severity string, failures bigint>"


@dataclass(frozen=True)
class Check(ABC):
    model: str
    _: KW_ONLY
    name: str | None = None
    severity: str = "error"

    test: ClassVar[str]

    @property
    def column_name(self) -> str | None:
        return None

    @property
    def reads(self) -> tuple[str, ...]:
        """Names of the models that this check depends on."""
        return (self.model,)

    @property
    def check_name(self) -> str:
        return self.name or ".".join(
            filter(None, (self.model, self.column_name, self.test))
        )

    @abstractmethod
    def offenders(self, models: Models) -> DataFrame:
        """Return one row per failure."""

    def row_fault(self) -> Column | None:
        """Return the failure predicate for a row-level check, or None for other checks."""
        return None


@dataclass(frozen=True)
class ColumnCheck(Check):
    column: str

    @property
    def column_name(self) -> str:
        return self.column

    def _present(self, models: Models) -> DataFrame:
        return models[self.model].where(col(self.column).isNotNull())

    def _value_counts(self, models: Models) -> DataFrame:
        return (
            self._present(models)
            .groupBy(self.column)
            .agg(count("*").alias("row_count"))
        )


@dataclass(frozen=True)
class ValueCountCheck(ColumnCheck):
    """A check that needs only the `row_count` of each value, which may be split across several rows."""

    def prepared(self, counts: DataFrame, models: Models) -> DataFrame:
        """Return the counts with any additional columns that `tally` needs."""
        return counts

    @abstractmethod
    def tally(self) -> Column:
        """Return the failure count as an aggregate expression over the prepared counts."""


@dataclass(frozen=True)
class NotNull(ColumnCheck):
    """Fails once per row with a null value. All other column checks ignore nulls."""

    test = "not_null"

    def row_fault(self) -> Column:
        return col(self.column).isNull()

    def offenders(self, models: Models) -> DataFrame:
        return models[self.model].where(self.row_fault())


@dataclass(frozen=True)
class Unique(ColumnCheck):
    """Fails once per duplicated value."""

    test = "unique"

    def offenders(self, models: Models) -> DataFrame:
        return self._value_counts(models).where(col("row_count") > 1)


@dataclass(frozen=True)
class AcceptedValues(ValueCountCheck):
    """Fails once per distinct value not in `values`."""

    values: tuple
    test = "accepted_values"

    def offenders(self, models: Models) -> DataFrame:
        return self._value_counts(models).where(self._is_unknown())

    def tally(self) -> Column:
        return count_distinct(when(self._is_unknown(), col(self.column)))

    def _is_unknown(self) -> Column:
        return ~col(self.column).isin(*self.values)


@dataclass(frozen=True)
class Relationship(ValueCountCheck):
    """Fails once per row whose foreign key is not in the `parent` model's `parent_column` (defaults to `column`)."""

    parent: str
    parent_column: str | None = None
    test = "relationships"

    @property
    def reads(self) -> tuple[str, ...]:
        return (self.model, self.parent)

    def offenders(self, models: Models) -> DataFrame:
        return lookup_join(
            self._present(models),
            self._parent_values(models),
            [self.column],
            "left_anti",
        )

    def prepared(self, counts: DataFrame, models: Models) -> DataFrame:
        parent_keys = (
            self._parent_values(models).distinct().withColumn("_has_parent", lit(True))
        )
        return lookup_join(counts, parent_keys, [self.column])

    def tally(self) -> Column:
        return sum_amount_if(
            col(self.column).isNotNull() & col("_has_parent").isNull(), col("row_count")
        )

    def _parent_values(self, models: Models) -> DataFrame:
        return models[self.parent].select(
            col(self.parent_column or self.column).alias(self.column)
        )


@dataclass(frozen=True)
class SingleValue(ValueCountCheck):
    """Fails once if the column contains more than one distinct value."""

    test = "single_value"

    def offenders(self, models: Models) -> DataFrame:
        counts = models[self.model].agg(
            count_distinct(self.column).alias("distinct_values")
        )
        return counts.where(col("distinct_values") > 1)

    def tally(self) -> Column:
        return (count_distinct(self.column) > 1).cast("bigint")


@dataclass(frozen=True)
class RowRule(Check):
    """Fails once per row where the `broken` predicate is true. Rows where it evaluates to null pass."""

    broken: Callable[[], Column]
    test = "row_rule"

    def row_fault(self) -> Column:
        return self.broken()

    def offenders(self, models: Models) -> DataFrame:
        return models[self.model].where(self.row_fault())


@dataclass(frozen=True)
class UniqueGrain(Check):
    """Fails once per duplicated combination of `columns`. Nulls are treated as equal."""

    columns: tuple[str, ...]
    test = "grain"

    def offenders(self, models: Models) -> DataFrame:
        counts = (
            models[self.model].groupBy(*self.columns).agg(count("*").alias("row_count"))
        )
        return counts.where(col("row_count") > 1)


@dataclass(frozen=True)
class UniqueDailyGrain(UniqueGrain):
    """Checks that a daily table is unique on `columns` plus the date column `day`.

    Daily counts are pivoted into one row per key and month, which shuffles about 30 times fewer rows.
    """

    day: str

    def offenders(self, models: Models) -> DataFrame:
        daily_keys = models[self.model].select(
            *self.columns,
            month_start(self.day).alias("_month"),
            coalesce(F.day(self.day), lit(1)).alias("_day"),
        )
        daily_counts = expr(
            f"array({', '.join(f'count(if(_day = {day}, 1, NULL))' for day in range(1, 32))})"
        )
        counts_by_month = daily_keys.groupBy(*self.columns, "_month").agg(
            daily_counts.alias("_counts")
        )
        return (
            counts_by_month.select(
                *self.columns,
                "_month",
                posexplode("_counts").alias("_offset", "row_count"),
            )
            .where(col("row_count") > 1)
            .select(
                *self.columns,
                date_add("_month", col("_offset")).alias(self.day),
                "row_count",
            )
        )


def run_checks(checks: Iterable[Check], models: Models) -> DataFrame:
    """Return one row per check with its `failures` and `status`. A failing check does not stop the others.

    Row-level and value-count checks on the same model share one scan. Each relationship check after the first needs
    its own scan, because grouping by two foreign keys can produce as many groups as the model has rows.
    """
    checks_by_scan = defaultdict(list)
    relationship_counts = Counter()
    result_dfs = []
    for check in checks:
        if isinstance(check, Relationship):
            checks_by_scan[check.model, relationship_counts[check.model]].append(check)
            relationship_counts[check.model] += 1
        elif isinstance(check, ValueCountCheck) or check.row_fault() is not None:
            checks_by_scan[check.model, 0].append(check)
        else:
            result_dfs.append(
                check.offenders(models).agg(
                    array(_result_struct(check, count("*"))).alias("outcomes")
                )
            )
    result_dfs += [
        _run_single_pass_checks(batch, models[model], models)
        for (model, _), batch in checks_by_scan.items()
    ]
    results = union_all(result_dfs).select(inline("outcomes"))
    return results.withColumn(
        "status", when(col("failures") == 0, PASS).otherwise(upper("severity"))
    )


def report_failures(results: DataFrame) -> bool:
    """Log failed checks and return whether any has error severity. Warnings never fail a run."""
    failed = results.where(col("status") != PASS).collect()
    for result in failed:
        level = logging.ERROR if result.status == ERROR else logging.WARNING
        log.log(
            level,
            "check %s on %s: %d failures",
            result.check_name,
            result.model,
            result.failures,
        )
    return any(result.status == ERROR for result in failed)


def _run_single_pass_checks(
    checks: Sequence[Check], df: DataFrame, models: Models
) -> DataFrame:
    """Return one row with all `outcomes`. Pre-aggregating by value avoids joining every row to the parent model."""
    value_checks = [check for check in checks if isinstance(check, ValueCountCheck)]
    row_checks = {
        f"_faults_{index}": check
        for index, check in enumerate(checks)
        if not isinstance(check, ValueCountCheck)
    }
    counts = df.groupBy(*sorted({check.column for check in value_checks})).agg(
        count("*").alias("row_count"),
        *(
            count_if(check.row_fault()).alias(name)
            for name, check in row_checks.items()
        ),
    )
    for check in value_checks:
        counts = check.prepared(counts, models)
    outcomes = [_result_struct(check, check.tally()) for check in value_checks]
    outcomes += [
        _result_struct(check, total(name)) for name, check in row_checks.items()
    ]
    return counts.agg(array(*outcomes).alias("outcomes"))


def _result_struct(check: Check, failures: Column) -> Column:
    labels = (
        check.check_name,
        check.model,
        check.column_name,
        check.test,
        check.severity,
    )
    return struct(*map(lit, labels), failures).cast(_RESULT_SCHEMA)
