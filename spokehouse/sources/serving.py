"""The serving schema: catalog tables that dashboards query by name."""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from spokehouse.sources.files import HadoopFileSystem

_VERSION_DIGITS = 12


def _quote_identifier(*parts: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


@dataclass(frozen=True)
class ServingSchema:
    """The schema ``name`` in the session's current catalog, with its data stored under ``location``.

    ``default_schema`` is where unqualified table names resolve, so a table of the same name
    there would shadow the served one.
    """

    spark: SparkSession
    name: str
    location: str
    default_schema: str = "default"

    @property
    def _folder(self) -> str:
        """The fully qualified location. The catalog would resolve a relative path against its own directory."""
        return HadoopFileSystem(self.spark, self.location).absolute(self.location)

    def create_if_missing(self) -> None:
        statement = f"CREATE SCHEMA IF NOT EXISTS {_quote_identifier(self.name)} LOCATION :location"
        self.spark.sql(statement, {"location": self._folder})

    def read(self, table: str) -> DataFrame:
        return self.spark.table(_quote_identifier(self.name, table))

    def replace(self, table: str, df: DataFrame) -> None:
        """Publish ``df`` as ``table``, replacing any table or view with that name.

        Data is written to a new folder before the catalog entry is swapped, so the old table stays
        queryable during the write and a failed write leaves it intact. The table is unavailable only
        between the drop and create calls.
        """
        path = f"{self._folder}/{table}-{uuid.uuid4().hex[:_VERSION_DIGITS]}"
        df.write.parquet(path)
        self._drop(self.name, table)
        self.spark.catalog.createTable(
            _quote_identifier(self.name, table), path, "parquet", df.schema
        )
        if self.default_schema.lower() != self.name.lower():
            self._drop(self.default_schema, table)

    def superseded_folders(self, table: str) -> list[str]:
        """List the inactive version folders of ``table``, which a retention job can delete once no query reads them."""
        metadata_df = self.spark.sql(
            f"DESCRIBE EXTENDED {_quote_identifier(self.name, table)}"
        )
        active_folder = (
            metadata_df.filter("col_name = 'Location'")
            .tail(1)[0]
            .data_type.rsplit("/", 1)[1]
        )
        folders = HadoopFileSystem(self.spark, self.location).names(
            self._folder, f"{table}-{'[0-9a-f]' * _VERSION_DIGITS}"
        )
        return [
            f"{self._folder}/{folder}" for folder in folders if folder != active_folder
        ]

    def _drop(self, schema: str, table: str) -> None:
        qualified_name = _quote_identifier(schema, table)
        if self.spark.catalog.tableExists(qualified_name):
            is_view = self.spark.catalog.getTable(qualified_name).tableType == "VIEW"
            self.spark.sql(f"DROP {'VIEW' if is_view else 'TABLE'} {qualified_name}")
