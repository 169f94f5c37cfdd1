"""Base class for live tables, covering query startup and incremental processing of landed files."""

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from coverbook.session import SHUFFLE_PARTITIONS, configured, get_shuffle_partitions
from coverbook.sources.raw import Source
from coverbook.sources.store import TableStore


class LiveTable(ABC):
    """A materialized table that is updated after every micro-batch of its input streams.

    Streaming checkpoints are kept in the same store as the tables. Each write records its batch ID, so writes are
    idempotent when Spark retries a batch after a restart.
    """

    name: ClassVar[str]
    sources: ClassVar[tuple[Source, ...]]
    # Adaptive query execution does not size state partitions. Defaults to the shuffle partition count.
    state_partitions: ClassVar[int | None] = None

    def __init__(self, store: TableStore):
        self.store = store

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the table as of the latest batch."""

    @abstractmethod
    def _writers(self, *streams: DataFrame) -> dict[str, DataStreamWriter]:
        """Initialize any missing tables and return their stream writers, keyed by query name."""

    def start(self, *streams: DataFrame, **trigger) -> list[StreamingQuery]:
        """Start or resume the queries, given one stream of any type per source. `trigger` is passed on to Spark."""
        spark = self.store.spark
        writers = self._writers(*streams)
        with configured(
            spark,
            {
                SHUFFLE_PARTITIONS: str(
                    self.state_partitions or get_shuffle_partitions(spark)
                )
            },
        ):
            return [
                (writer.trigger(**trigger) if trigger else writer)
                .option(
                    "checkpointLocation",
                    f"{self.store.root}/_streams/{self.name}/{query_name}",
                )
                .start()
                for query_name, writer in writers.items()
            ]

    def catch_up(
        self, landing_dir: str, max_bytes_per_batch: int | None = None
    ) -> None:
        """Process all new files under `<landing_dir>/<source name>`, then stop."""
        spark = self.store.spark
        streams = [
            source.stream(spark, f"{landing_dir}/{source.name}", max_bytes_per_batch)
            for source in self.sources
        ]
        queries = self.start(*streams, availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()
