"""Hadoop file system operations that Spark's readers and writers do not provide."""

import posixpath
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system containing `root`. Paths are relative to `root`."""

    def __init__(self, spark: SparkSession, root: str):
        self._java = spark._jvm
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._root = root
        self._system = self._path(".").getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def names(self, folder: str) -> list[str]:
        """Return the sorted names of a folder's non-hidden entries, or an empty list if it does not exist."""
        path = self._path(folder)
        if not self._system.exists(path):
            return []
        # Join the paths into one string to fetch the whole listing from the JVM in a single Py4J call.
        paths = self._java.org.apache.hadoop.fs.FileUtil.stat2Paths(
            self._system.listStatus(path)
        )
        listing = self._java.scala.Predef.genericWrapArray(paths).mkString("\0")
        names = map(posixpath.basename, listing.split("\0"))
        return sorted(
            name for name in names if name and not name.startswith(("_", "."))
        )

    def make_folder(self, folder: str) -> None:
        self._system.mkdirs(self._path(folder))

    @contextmanager
    def temporary_folder(self) -> Iterator[str]:
        """Create a temporary folder, yield its full path, and delete it on exit."""
        name = f"scratch-{uuid4().hex}"
        self.make_folder(name)
        try:
            yield f"{self._root}/{name}"
        finally:
            self._system.delete(self._path(name), True)

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Atomically create a text file. The file must not already exist."""
        temp_path = posixpath.join(posixpath.dirname(path), f"_draft-{uuid4().hex}")
        stream = self._system.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_path, path)

    def rename(self, source: str, target: str) -> None:
        """Rename a file or folder, raising `FileExistsError` instead of overwriting the target."""
        target_path = self._path(target)
        self._system.mkdirs(target_path.getParent())
        if self._system.exists(target_path) or not self._system.rename(
            self._path(source), target_path
        ):
            raise FileExistsError(
                f"cannot create {self._root}/{target}; is another writer running?"
            )

    def _path(self, relative_path: str):
        return self._hadoop_path(f"{self._root}/{relative_path}")
