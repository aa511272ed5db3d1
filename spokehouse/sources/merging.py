"""Idempotent inserts and upserts for date-partitioned tables. Each reads only the hours its input covers
and writes only new or changed rows. A row's key must determine its partition timestamp.

The input is evaluated twice, first to find its hours, so callers should cache expensive DataFrames.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spokehouse.functions.times import HOUR
from spokehouse.operators.rows import greatest_per_key, least_per_key, join_lookup
from spokehouse.sources.table import Table


def insert_if_absent(
    table: Table, df: DataFrame, key: Sequence[str], order: Sequence[str] = ()
) -> None:
    """Append the first row, by ``order``, for each key that is not already in the table."""
    if periods := table.periods_of(df):
        projected_df = df.select(*dict.fromkeys([*table.schema.names, *order]))
        deduped_df = least_per_key(projected_df, key, order)
        table.append(
            deduped_df.join(table.read_periods(periods), list(key), "left_anti")
        )


def find_new_rows(table: Table, df: DataFrame) -> DataFrame:
    """Return the distinct rows of ``df`` that are not already in the table."""
    existing_df = table.read_periods(table.periods_of(df))
    return join_lookup(df.distinct(), existing_df, df.columns, "left_anti")


class UpsertTable:
    """A merge-on-read table that keeps each key's greatest row by ``order``, or its least if ``least`` is set.

    A row is written only if its key is new or it supersedes the stored row. Superseded rows stay on disk
    and are filtered out on read until their partition has had enough writes to be compacted.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType | str,
        dated_by: str,
        key: Sequence[str],
        order: Sequence[str],
        least: bool = False,
    ):
        self.table = Table(spark, root, schema, dated_by)
        self._key = key
        self._order = order
        self._least = least

    def read(self) -> DataFrame:
        return self.best_of(self.table.read())

    def around(self, df: DataFrame, period_seconds: int = HOUR) -> DataFrame:
        """Read the current row per key for the periods that ``df`` covers. May include rows from other periods."""
        return self.best_of(
            self.table.read_periods(self.table.periods_of(df, period_seconds))
        )

    def best_of(self, df: DataFrame) -> DataFrame:
        return (least_per_key if self._least else greatest_per_key)(
            df, self._key, self._order
        )

    def offer(self, df: DataFrame) -> None:
        if periods := self.table.periods_of(df):
            # "edge" is compared last, so it breaks ties in favor of the existing row.
            existing_df = self.table.read_periods(periods).withColumn(
                "edge", F.lit(-1 if self._least else 1)
            )
            merged_df = self.best_of(
                existing_df.unionByName(df.withColumn("edge", F.lit(0)))
            )
            self.table.append(merged_df.filter("edge = 0"))
            self.table.compact(self.best_of)


class RevisionedTable(UpsertTable):
    """An upsert table for recomputed results. Reads return the latest ``revision`` of each key."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        dated_by: str,
        key: Sequence[str],
    ):
        super().__init__(
            spark, root, f"{schema}, revision int", dated_by, key, ["revision"]
        )

    def revise(self, df: DataFrame, affected_df: DataFrame) -> None:
        """Upsert the new or changed rows of ``df``. ``affected_df`` is a cheap-to-scan source of their timestamps."""
        self.put(join_lookup(df, self.around(affected_df), df.columns, "left_anti"))

    def put(self, df: DataFrame, batch_id: int | None = None) -> None:
        self.table.append(
            df.withColumn("revision", F.lit(self.table.version + 1)), batch_id
        )
        self.table.compact(self.best_of)
