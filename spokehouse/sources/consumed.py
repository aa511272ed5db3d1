"""Track the input files that a recurring job has already processed."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import SparkSession

from spokehouse.sources.files import paths_to_df
from spokehouse.sources.table import Table


class ConsumedFiles(Table):
    """A table of processed file paths. Input files must be immutable once they are visible.

    Files are tracked by path, not timestamp, so those that arrive late or in an old directory still count as new.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, "path string")

    @contextmanager
    def new_among(self, paths: Sequence[str]) -> Iterator[Sequence[str]]:
        """Yield the unprocessed paths and mark them as processed if the context exits without error.

        After a failure or interruption they are yielded again, so processing must be idempotent.
        """
        if self.exists():
            unprocessed = paths_to_df(self.spark, paths).join(
                self.read(), "path", "left_anti"
            )
            paths = sorted(row.path for row in unprocessed.collect())
        yield paths
        if paths:
            self.append(paths_to_df(self.spark, paths).coalesce(1))
            self.compact()
