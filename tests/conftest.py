import os
from itertools import count

import pytest

from coverbook.session import build_session
from coverbook.sources.files import FileSystem
from coverbook.sources.store import TableStore
from tests import awkward
from tests.tables import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "3",
        # Use a large UTC offset with DST so that tests fail if a result depends on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.driver.memory": "6g",
        # Test tables are tiny, so fixed overhead dominates the runtime: memory page allocation and checksum files.
        "spark.buffer.pageSize": "1m",
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    }
    session = build_session("local[4]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def small_tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.tables(seed=1))


@pytest.fixture
def raw_tables(tmp_path_factory):
    """Return a factory that writes the given rows to a new input directory, leaving all other raw tables empty."""
    return lambda **rows_by_table: write_tables(
        tmp_path_factory.mktemp("raw"), **rows_by_table
    )


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "tables"))


@pytest.fixture
def stop_before_write(monkeypatch):
    """Return a function that makes a table's nth write fail once, after its files are written but before the commit."""

    def inject_failure(table_name: str, nth: int = 1) -> None:
        original_create_text = FileSystem.create_text
        write_counter = count(1)

        def failing_create_text(fs, path, text):
            if path.startswith(f"{table_name}/") and next(write_counter) == nth:
                raise OSError("stopped for the test")
            original_create_text(fs, path, text)

        monkeypatch.setattr(FileSystem, "create_text", failing_create_text)

    return inject_failure
