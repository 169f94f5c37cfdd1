"""Model evaluation on holdout data."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, lit

from coverbook.sources.store import Table, TableStore

log = logging.getLogger(__name__)


def compute_holdout_errors(
    df: DataFrame, metric: str, model_error: Column, baseline_error: Column
) -> DataFrame:
    """Return one row with the mean model and baseline errors over the rows with a known outcome."""
    return df.agg(
        lit(metric).alias("measure"),
        F.count(model_error).alias("outcomes"),
        avg(model_error).alias("model"),
        avg(baseline_error).alias("baseline"),
    )


def report_errors(store: TableStore, table: Table, errors: DataFrame) -> None:
    """Overwrite `table` with the result of `compute_holdout_errors` and log it."""
    metric, count, model_error, baseline_error = store.replace(table, errors).first()
    log.info(
        "%s over %d outcomes: %s for the model, %s for the baseline",
        metric,
        count,
        model_error,
        baseline_error,
    )
