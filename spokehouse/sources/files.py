"""File system operations that DataFrame readers and writers don't provide."""

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


def get_input_files(df: DataFrame) -> list[str]:
    """Return the sorted input file paths of ``df``, URL-decoded and with glob characters escaped."""
    # Fetch a single joined string, because iterating over a Java array costs one JVM call per element.
    wrap_array = getattr(
        df.sparkSession._jvm, "scala.collection.immutable.ArraySeq"
    ).unsafeWrapArray
    joined_uris = wrap_array(df._jdf.inputFiles()).mkString("\n")
    return sorted(
        re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", unquote(uri))
        for uri in joined_uris.split("\n")
        if uri
    )


def paths_to_df(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    return spark.createDataFrame(pa.table({"path": pa.array(paths, pa.string())}))


class HadoopFileSystem:
    """Wrapper around the Hadoop file system for ``location``: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def absolute(self, path: str) -> str:
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def matching(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern."""
        statuses = self._system.globStatus(self._path(pattern))
        return sorted(status.getPath().toString() for status in statuses or ())

    def names(self, folder: str, pattern: str = "*") -> list[str]:
        """Return the sorted names in ``folder`` that match ``pattern``, or an empty list if the folder is missing."""
        return [path.rsplit("/", 1)[1] for path in self.matching(f"{folder}/{pattern}")]

    def modified(self, path: str) -> int:
        """Return a file's modification time in epoch milliseconds."""
        return self._system.globStatus(self._path(path))[0].getModificationTime()

    def make_folder(self, path: str) -> None:
        self._system.mkdirs(self._path(path))

    def make_temporary_folder(self, path: str) -> None:
        """Create a folder that is deleted when the JVM exits. The path must not already exist."""
        self._make_new_folder(path)
        self._system.deleteOnExit(self._path(path))

    @contextmanager
    def folder_for_block(self, path: str) -> Iterator[None]:
        """Create a folder that is deleted when the context exits. The path must not already exist."""
        self._make_new_folder(path)
        try:
            yield
        finally:
            self._system.delete(self._path(path), True)

    def _make_new_folder(self, path: str) -> None:
        if self.exists(path):
            raise FileExistsError(path)
        self.make_folder(path)

    def move(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``, which must not exist."""
        if self.exists(target):
            raise FileExistsError(target)
        target_path = self._path(target)
        self._system.mkdirs(target_path.getParent())
        if not self._system.rename(self._path(source), target_path):
            raise OSError(f"Could not move {source} to {target}")

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> None:
        """Atomically create a small text file by writing to a temporary path and renaming it."""
        temp_path = f"{path.rsplit('/', 1)[0]}/_draft-{uuid.uuid4().hex}"
        stream = self._system.create(self._path(temp_path), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        self.move(temp_path, path)
