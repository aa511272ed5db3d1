"""Parquet tables with atomic, manifest-based commits.

Spark's built-in append and overwrite modes can fail midway, which would leave a partial batch in the
store or advance the high-water mark past rows that were never written. Here every write goes to a new
folder, and a small JSON manifest, committed last, lists the folders that make up the table::

    <root>/data/<write_id>/day=2025-03-31/*.parquet
    <root>/manifests/0000000007.json

A failed write leaves only an orphaned folder. Nothing is ever deleted, so concurrent readers
are unaffected; ``unlisted_folders`` returns the folders a retention job may expire. A table supports
only one writer at a time.
"""

import bisect
import json
import uuid
from collections.abc import Callable, Collection
from contextlib import AbstractContextManager
from dataclasses import asdict, dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from spokehouse.functions.times import HOUR, merge_intervals, period, utc_date
from spokehouse.session import configured
from spokehouse.sources.files import HadoopFileSystem

_UNDATED_PARTITION = "all"
_MOST_FOLDERS_PER_DAY = 64
_MAX_FILTER_RANGES = 32
# Skip the shuffle only if there are at least this many rows for each extra file beyond one per day.
_MIN_ROWS_PER_FILE = 10_000
_MAX_OPEN_FILES = 64
_FORMAT_OPTIONS = {
    "parquet": {},
    "json": {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"},
}


class Period(NamedTuple):
    """A time range within a day, with bounds in epoch seconds."""

    day: str
    start: int
    end: int


@dataclass
class _Manifest:
    version: int = 0
    schema: dict | None = None
    folders: dict[str, list[str]] = field(default_factory=dict)
    last_batch: int | None = None


def _date_sort_key(day: str) -> tuple[int, str]:
    """Return a sort key for an ISO date. Length is compared first so that years beyond 9999 sort last."""
    return len(day), day


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins against it are optimized away."""
    columns = [
        f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in schema
    ]
    return spark.range(1).selectExpr(*columns).filter("false")


def would_write_small_files(df: DataFrame, day: Column) -> bool:
    """Check whether writing one file per task and ``day`` would produce small files. Scans that column."""
    rows_per_file_df = df.groupBy(F.spark_partition_id(), day.alias("day")).count()
    row_count, extra_file_count = rows_per_file_df.agg(
        F.sum("count"), F.count("*") - F.count_distinct("day")
    ).first()
    return (row_count or 0) < _MIN_ROWS_PER_FILE * max(extra_file_count, 1)


def unsorted_writes(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily let each task keep one file open per date partition, which avoids sorting and spilling rows."""
    return configured(
        spark, "spark.sql.maxConcurrentOutputFileWriters", str(_MAX_OPEN_FILES)
    )


class Table:
    """A versioned table stored under ``root``.

    ``dated_by`` names a timestamp or date column. If set, rows are partitioned by its UTC date, so
    a load reads and rewrites only the affected partitions. Partition values are ISO date strings.
    ``schema`` fixes the columns and lets the table be read before its first write. Use
    ``file_format="json"`` (JSON Lines) for human-readable logs.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType | str | None = None,
        dated_by: str | None = None,
        file_format: str = "parquet",
    ):
        self.spark = spark
        self.root = root
        self.dated_by = dated_by
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._options = {"format": file_format, **_FORMAT_OPTIONS[file_format]}
        self._files = HadoopFileSystem(spark, root)

    @property
    def version(self) -> int:
        """The number of commits so far. Manifests are numbered consecutively, so no directory listing is needed."""

        def is_missing(version: int) -> bool:
            return not self._files.exists(self._manifest_path(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect.bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=is_missing
        )

    def exists(self) -> bool:
        return self.version > 0

    def days(self, since: str | None = None) -> list[str]:
        """List the table's date partitions, oldest first, optionally starting at ``since`` (inclusive)."""
        all_days = sorted(self._manifest().folders, key=_date_sort_key)
        return [
            day
            for day in all_days
            if _date_sort_key(day) >= _date_sort_key(since or "")
        ]

    def days_of(self, df: DataFrame) -> list[str]:
        """List the date partitions that ``df`` would be written to, oldest first."""
        day_rows = df.select(self._day(df)).distinct().collect()
        return sorted((row.day for row in day_rows), key=_date_sort_key)

    def is_scattered(self, df: DataFrame) -> bool:
        """Check whether ``df`` would produce small files unless rebalanced by day. Scans the ``dated_by`` column."""
        return would_write_small_files(df, self._day(df))

    def periods_of(self, df: DataFrame, period_seconds: int = HOUR) -> list[Period]:
        """List the distinct periods that ``df`` covers. ``period_seconds`` must divide a day evenly."""
        period_rows = (
            df.select(
                self._day(df), period(self.dated_by, period_seconds) * period_seconds
            )
            .distinct()
            .collect()
        )
        return [
            Period(day, start, start + period_seconds) for day, start in period_rows
        ]

    def has_batch(self, batch: int) -> bool:
        """Check whether ``batch`` is the last committed micro-batch, so that a replay can skip it."""
        return self._manifest().last_batch == batch

    def read(self, days: Collection[str] | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to ``days``. Later writes don't affect the result."""
        manifest = self._manifest()
        selected_days = manifest.folders if days is None else dict.fromkeys(days)
        return self._scan(
            manifest,
            [f for day in selected_days for f in manifest.folders.get(day, [])],
        )

    def read_periods(self, periods: Collection[Period]) -> DataFrame:
        """Read the rows in ``periods``, using file statistics for data skipping. May include extra rows."""
        intervals = merge_intervals(
            ((start, end) for _, start, end in periods), _MAX_FILTER_RANGES
        )
        time_col = f"`{self.dated_by}`"
        predicates = [
            f"{time_col} >= timestamp_seconds({start}) AND {time_col} < timestamp_seconds({end})"
            for start, end in intervals
        ]
        return self.read([day for day, _, _ in periods]).filter(
            " OR ".join(predicates) or "false"
        )

    def read_written_after(self, version: int) -> tuple[DataFrame, int]:
        """Return the rows written after ``version``, along with the current version."""
        manifest = self._manifest()
        previous_folders = self._listed(self._manifest(version))
        return (
            self._scan(manifest, sorted(self._listed(manifest) - previous_folders)),
            manifest.version,
        )

    def append(self, df: DataFrame, batch: int | None = None) -> None:
        """Append ``df``, recording the micro-batch ID ``batch`` for ``has_batch``."""
        self.replace(df, days=(), batch=batch)

    def replace(
        self,
        df: DataFrame,
        days: Collection[str] | None = None,
        batch: int | None = None,
        gather: bool = True,
    ) -> None:
        """Overwrite the given date partitions, or the whole table, with ``df``.

        With ``gather=False``, the shuffle is skipped and each task writes its own file per day. Use
        this when ``is_scattered`` is false.
        """
        old_manifest = self._manifest()
        if self.schema is not None:
            df = df.select(*self.schema.names)
        replaced_days = set(old_manifest.folders if days is None else days)
        folders = {
            day: day_folders
            for day, day_folders in old_manifest.folders.items()
            if day not in replaced_days
        }
        for day, folder in self._write(df, gather).items():
            folders[day] = [*folders.get(day, []), folder]
        last_batch = old_manifest.last_batch if batch is None else batch
        if old_manifest.version and (folders, last_batch) == (
            old_manifest.folders,
            old_manifest.last_batch,
        ):
            return
        new_manifest = _Manifest(
            old_manifest.version + 1, df.schema.jsonValue(), folders, last_batch
        )
        self._files.publish_text(
            self._manifest_path(new_manifest.version), json.dumps(asdict(new_manifest))
        )

    def compact(
        self, transform: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> None:
        """Rewrite partitions that have accumulated too many folders, applying ``transform`` to their rows."""
        days = [
            day
            for day, day_folders in self._manifest().folders.items()
            if len(day_folders) > _MOST_FOLDERS_PER_DAY
        ]
        if days:
            self.replace(transform(self.read(days)), days)

    def unlisted_folders(self) -> list[str]:
        """List superseded or uncommitted write and partition folders that the current manifest doesn't reference."""
        referenced_folders = self._listed(self._manifest())
        data_dir = f"{self.root}/data"
        active_writes = {folder.split("/")[0] for folder in referenced_folders}
        day_folders = (
            f"{write_id}/{day}"
            for write_id in sorted(active_writes)
            for day in self._files.names(f"{data_dir}/{write_id}", "day=*")
        )
        return [
            f"{data_dir}/{folder}"
            for folder in (*self._files.names(data_dir), *day_folders)
            if folder not in active_writes | referenced_folders
        ]

    def _day(self, df: DataFrame) -> Column:
        is_date = isinstance(df.schema[self.dated_by].dataType, DateType)
        day = F.col(self.dated_by) if is_date else utc_date(self.dated_by)
        return day.cast("string").alias("day")

    def _write(self, df: DataFrame, gather: bool) -> dict[str, str]:
        write_id = uuid.uuid4().hex[:16]
        path = f"{self.root}/data/{write_id}"
        if self.dated_by is None:
            df.write.save(path, **self._options)
            return {_UNDATED_PARTITION: write_id}
        output_df = df.select("*", self._day(df))
        if gather:
            # Rebalancing produces a few large files per day while still splitting skewed partitions.
            output_df.hint("rebalance", "day").write.partitionBy("day").save(
                path, **self._options
            )
        else:
            with unsorted_writes(df.sparkSession):
                output_df.write.partitionBy("day").save(path, **self._options)
        day_folders = self._files.names(path, "day=*")
        return {
            folder.removeprefix("day="): f"{write_id}/{folder}"
            for folder in day_folders
        }

    def _scan(self, manifest: _Manifest, folders: list[str]) -> DataFrame:
        if self.schema is None and manifest.schema is None:
            raise FileNotFoundError(f"No table has been written under {self.root}")
        schema = self.schema or StructType.fromJson(manifest.schema)
        if not folders:
            return create_empty_df(self.spark, schema)
        paths = [f"{self.root}/data/{folder}" for folder in folders]
        return self.spark.read.load(paths, schema=schema, **self._options)

    def _manifest_path(self, version: int) -> str:
        return f"{self.root}/manifests/{version:010d}.json"

    def _manifest(self, version: int | None = None) -> _Manifest:
        version = self.version if version is None else version
        if version == 0:
            return _Manifest()
        return _Manifest(
            **json.loads(self._files.read_text(self._manifest_path(version)))
        )

    @staticmethod
    def _listed(manifest: _Manifest) -> set[str]:
        return {
            folder
            for day_folders in manifest.folders.values()
            for folder in day_folders
        }
