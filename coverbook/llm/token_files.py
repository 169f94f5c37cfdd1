"""Count tokens per document in flat, unindexed token files delimited by an end-of-document token id.

Files are split into fixed-size blocks, so one huge file gets the same parallelism as many small ones. Each task reads
its byte range and finds the separators in one vectorised comparison. A prefix scan over one summary row per block then
gives each block the number of preceding documents and the start offset of the document that continues into it.

Consecutive separators delimit an empty document. Tokens after a file's last separator form an unterminated document.
Trailing bytes shorter than one token are ignored, and an empty file or directory yields no documents.
"""

import re
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    count,
    every,
    explode,
    expr,
    lit,
    posexplode,
    sequence,
    substring,
    substring_index,
)

from coverbook.llm.tables import WIDE_ROW_PARQUET_OPTIONS, materialize_to_parquet
from coverbook.llm.tasks import Batches, batch_task
from coverbook.operators.running import rows_before_current

BLOCK_TOKENS = 2**23

# URI schemes that support range reads, mapped from the Hadoop name to the Arrow name.
_RANGE_READ_SCHEMES = {
    "file": "file",
    "hdfs": "hdfs",
    "s3": "s3",
    "s3a": "s3",
    "s3n": "s3",
    "gs": "gs",
}

_BLOCKS_PER_TASK = 16
_BLOCK_SCAN_SCHEMA = "file string, start bigint, file_tokens bigint, n_ends bigint, last_end bigint, ends array<bigint>"


def count_tokens(
    spark: SparkSession,
    path: str,
    separator: int,
    dtype: str = "<u2",
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Return one row per document in the files at `path`, which may be a directory or a glob pattern.

    Each row has the `file`, the document's zero-based `ordinal` and `first_token` offset in that file, `n_tokens`
    excluding the separator, and an `is_terminated` flag. `dtype` is the NumPy dtype of a token.

    Files on a mounted disk, HDFS, S3 or Google Cloud Storage use range reads and can be any size. On other file systems
    Spark reads each file in full before splitting it into blocks, so it must fit in task memory and be under 2 GB.
    """
    if not np.iinfo(dtype).min <= separator <= np.iinfo(dtype).max or block_tokens < 1:
        raise ValueError(f"the separator must fit {dtype}, and a block needs a token")
    itemsize = np.dtype(dtype).itemsize

    @batch_task
    def scan_blocks(batches: Batches) -> Batches:
        for block in (block for batch in batches for block in batch.to_pylist()):
            start = block["start"]
            stop = min(block["start"] + block_tokens, block["file_tokens"])
            data = block.pop("content", None) or _read_range(
                block["file"], start * itemsize, (stop - start) * itemsize
            )
            tokens = np.frombuffer(data, dtype, stop - start)
            end_offsets = start + np.flatnonzero(tokens == separator)
            if stop == block["file_tokens"] and tokens[-1] != separator:
                end_offsets = np.append(end_offsets, stop)
            summary = block | {
                "n_ends": len(end_offsets),
                "last_end": end_offsets.max(initial=-1),
                "ends": end_offsets,
            }
            yield pa.record_batch({name: [value] for name, value in summary.items()})

    listing = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    files = listing.withColumns(
        {"file": col("path"), "file_tokens": expr(f"length div {itemsize}")}
    )
    block_starts = explode(sequence(lit(0), col("file_tokens") - 1, lit(block_tokens)))
    blocks = files.where(col("file_tokens") > 0).select(
        "file", block_starts.alias("start"), "file_tokens", "content"
    )
    supports_range_reads = substring_index("file", ":", 1).isin(*_RANGE_READ_SCHEMES)
    block_count, use_range_reads = blocks.agg(
        count("*"), every(supports_range_reads)
    ).first()
    if use_range_reads:
        partition_count = max(
            block_count // _BLOCKS_PER_TASK, spark.sparkContext.defaultParallelism
        )
        blocks = blocks.drop("content").repartition(partition_count)
    else:
        blocks = blocks.withColumn(
            "content",
            substring("content", col("start") * itemsize + 1, block_tokens * itemsize),
        )
    return _resolve_document_boundaries(
        materialize_to_parquet(
            blocks.mapInArrow(scan_blocks, _BLOCK_SCAN_SCHEMA),
            options=WIDE_ROW_PARQUET_OPTIONS,
        )
    )


def _resolve_document_boundaries(blocks: DataFrame) -> DataFrame:
    """Expand each block's end offsets into document rows. Only a block's first document depends on earlier blocks."""
    preceding_window = rows_before_current(Window.partitionBy("file").orderBy("start"))
    block_offsets = blocks.select(
        "file",
        "start",
        coalesce(F.sum("n_ends").over(preceding_window), lit(0)).alias(
            "documents_before"
        ),
        coalesce(F.max("last_end").over(preceding_window), lit(-1)).alias("end_before"),
    )
    previous_ends = F.slice(
        array_prepend("ends", col("end_before")), 1, col("n_ends")
    ).alias("previous")
    spans = posexplode(arrays_zip(previous_ends, "ends")).alias("place", "span")
    documents = blocks.join(block_offsets, ["file", "start"]).select(
        "file", "file_tokens", "documents_before", spans
    )
    return documents.select(
        "file",
        (col("documents_before") + col("place")).alias("ordinal"),
        (col("span.previous") + 1).alias("first_token"),
        (col("span.ends") - col("span.previous") - 1).alias("n_tokens"),
        (col("span.ends") < col("file_tokens")).alias("is_terminated"),
    )


def _read_range(hadoop_path: str, offset: int, length: int) -> bytes:
    """Read a byte range from a Hadoop-style path, which is not URL-encoded and may use Hadoop's S3 schemes."""
    scheme, authority, path = re.fullmatch(
        r"(\w+):(?://([^/]*))?(/.*)", hadoop_path, re.DOTALL
    ).groups("")
    fs, path = FileSystem.from_uri(
        f"{_RANGE_READ_SCHEMES[scheme]}://{authority}{quote(path)}"
    )
    with fs.open_input_file(path) as stream:
        return stream.read_at(length, offset)
