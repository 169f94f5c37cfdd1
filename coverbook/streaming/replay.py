"""Backfill a live table by replaying stored raw tables in arrival order."""

from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, lit, lpad, width_bucket

from coverbook.session import CONCURRENT_WRITER_CONF, configured
from coverbook.sources.files import FileSystem
from coverbook.sources.raw import Source
from coverbook.sources.workspace import write_parquet
from coverbook.streaming.live_table import LiveTable


def replay(live_table: LiveTable, input_dir: str, num_batches: int) -> None:
    """Land the raw tables in `num_batches` batches, refreshing the live table after each one.

    An interrupted replay resumes with the pending batches. A subsequent replay processes the rows added to the raw
    tables since the previous one, regardless of their age.
    """
    if num_batches < 1:
        raise ValueError("there must be at least one batch")
    spark = live_table.store.spark
    root = f"{live_table.store.root}/_replays/{live_table.name}"
    fs = FileSystem(spark, root)
    pending = {
        source.name: _split_into_batches(
            source, source.read(spark, input_dir), root, num_batches
        )
        for source in live_table.sources
    }
    for batch_index in range(max(1, *map(len, pending.values()))):
        for source_name, batch_dirs in pending.items():
            if batch_index < len(batch_dirs):
                fs.rename(
                    f"waiting/{source_name}/{batch_dirs[batch_index]}",
                    f"landed/{source_name}/{batch_dirs[batch_index]}",
                )
        live_table.catch_up(f"{root}/landed")


def _split_into_batches(
    source: Source, df: DataFrame, root: str, num_batches: int
) -> list[str]:
    """Split rows not staged by an earlier run into batches, and return all pending batch directories in order."""
    spark = df.sparkSession
    fs = FileSystem(df.sparkSession, root)
    pending_dir = f"waiting/{source.name}"
    landing_dir = f"landed/{source.name}"
    temp_dir = f"draft-{uuid4().hex}"
    fs.make_folder(landing_dir)
    df = source.as_declared(df)
    if previous_runs := fs.names(pending_dir):
        reader = spark.read.schema(df.schema).option("recursiveFileLookup", True)
        df = df.exceptAll(
            reader.parquet(f"{root}/{pending_dir}", f"{root}/{landing_dir}")
        )
    batched = df.withColumn("delivery", _batch_number(df, source.arrival, num_batches))
    with configured(spark, CONCURRENT_WRITER_CONF):
        write_parquet(batched, f"{root}/{temp_dir}", "delivery")
    fs.rename(temp_dir, f"{pending_dir}/{len(previous_runs):08d}")
    return [
        f"{run_dir}/{batch_dir}"
        for run_dir in fs.names(pending_dir)
        for batch_dir in fs.names(f"{pending_dir}/{run_dir}")
    ]


def _batch_number(df: DataFrame, arrival_column: str, num_batches: int) -> Column:
    """Return the equal-width bucket of `arrival_column`, zero-padded to sort as text. Nulls go in the first bucket."""
    arrival = col(arrival_column).cast("double")
    min_arrival, max_arrival = df.agg(F.min(arrival), F.max(arrival)).first()
    bucket = coalesce(
        width_bucket(arrival, lit(min_arrival), lit(max_arrival), num_batches), lit(1)
    )
    return lpad(
        least(bucket, lit(num_batches)).cast("string"), len(str(num_batches)), "0"
    )
