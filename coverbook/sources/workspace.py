"""Shared workspace for checkpoints and for tables written by runs without an output directory."""

import atexit
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from coverbook.session import MICROS_TIMESTAMP_CONF, configured
from coverbook.sources.files import FileSystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Row groups are not splittable, and with only a byte limit a single one can hold tens of millions of daily rows.
ROWS_PER_ROW_GROUP = 500_000

# Zstandard level 1 is about as fast as Snappy and compresses IDs, timestamps and amounts much better.
_COMPRESSION = {"compression": "zstd", "parquet.compression.codec.zstd.level": 1}

_INIT_LOCK = Lock()
_SCRATCH_FOLDER: ContextVar[str | None] = ContextVar("scratch", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint folder, falling back to a temporary folder in local mode only."""
    sc = spark.sparkContext
    with _INIT_LOCK:
        folder = (
            spark.conf.get(CHECKPOINT_SETTING, None)
            or sc.getCheckpointDir()
            or _create_temp_folder(sc.master)
        )
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(folder)
    return folder


def _create_temp_folder(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    folder = tempfile.mkdtemp(prefix="coverbook-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def new_run_folder(spark: SparkSession) -> str:
    return f"{_SCRATCH_FOLDER.get() or get_shared_folder(spark).rstrip('/')}/coverbook-{uuid4().hex}"


@contextmanager
def scratch(spark: SparkSession) -> Iterator[None]:
    """Place run folders created in this context under a temporary folder that is deleted on exit."""
    with FileSystem(
        spark, get_shared_folder(spark).rstrip("/")
    ).temporary_folder() as folder:
        token = _SCRATCH_FOLDER.set(folder)
        try:
            yield
        finally:
            _SCRATCH_FOLDER.reset(token)


def checkpoint_summary(df: DataFrame) -> DataFrame:
    """Checkpoint an aggregate to the shared folder, so it is computed once and survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def write_parquet(
    df: DataFrame,
    folder: str,
    partition_by: str | None = None,
    for_export: bool = False,
) -> None:
    """Write compact, splittable Parquet files to a new folder, regardless of the session defaults.

    With `for_export`, use the session's compression codec for compatibility with other tools.
    """
    options = {
        "parquet.block.row.count.limit": ROWS_PER_ROW_GROUP,
        **({} if for_export else _COMPRESSION),
    }
    with configured(df.sparkSession, MICROS_TIMESTAMP_CONF):
        df.write.options(**options).parquet(folder, partitionBy=partition_by)


def materialize_parquet(df: DataFrame) -> DataFrame:
    """Write `df` to Parquet and read it back.

    Prefer this to `checkpoint_summary` for results that grow with the input: Parquet is smaller and gives Spark
    accurate size statistics.
    """
    folder = new_run_folder(df.sparkSession)
    write_parquet(df, folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
