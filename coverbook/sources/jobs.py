"""Jobs that load CSV text into typed tables.

Each job reads the raw lines landed in `input_dir`, or the files under `csv_dir` if provided.
"""

from pyspark.sql import DataFrame, SparkSession

from coverbook.sources.csv_files import parse_closing, parse_contracts, read_lines
from coverbook.sources.raw import CLOSING_CSV_LINES, CONTRACT_CSV_LINES
from coverbook.sources.store import TableStore


def closing_csv_load(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    csv_dir: str | None = None,
) -> DataFrame:
    """Load accounting closing files into a typed table, quarantining invalid lines with their rejection reasons."""
    lines = (
        read_lines(spark, csv_dir)
        if csv_dir
        else CLOSING_CSV_LINES.read(spark, input_dir)
    )
    return parse_closing(lines).save(TableStore(spark, output_dir), "closing_csv")


def contract_csv_load(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    csv_dir: str | None = None,
) -> DataFrame:
    """Load contract export files into a typed table, quarantining invalid lines with their rejection reasons."""
    lines = (
        read_lines(spark, csv_dir)
        if csv_dir
        else CONTRACT_CSV_LINES.read(spark, input_dir)
    )
    return parse_contracts(lines).save(TableStore(spark, output_dir), "contract_csv")
