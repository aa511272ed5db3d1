"""The warehouse: a directory containing the staging table and one table per mart."""

from pyspark.sql import DataFrame, SparkSession

from spokehouse.schemas import STAGING_SCHEMA
from spokehouse.sources.consumed import ConsumedFiles
from spokehouse.sources.files import HadoopFileSystem
from spokehouse.sources.table import Table

STAGING_TABLE = "staged_readings"


class Warehouse:
    """The warehouse tables under ``root``. ``set_aside`` quarantines lake rows that a rebuild couldn't parse."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self.staging = Table(
            spark, f"{root}/{STAGING_TABLE}", STAGING_SCHEMA, dated_by="reported_at"
        )
        self.set_aside = Table(spark, f"{root}/{STAGING_TABLE}/set_aside")

    def consumed_by(self, load_type: str) -> ConsumedFiles:
        """Return the tracker of lake files already processed by ``load_type``."""
        return ConsumedFiles(
            self.spark, f"{self.root}/{STAGING_TABLE}/consumed/{load_type}"
        )

    def table(self, name: str) -> Table:
        return Table(self.spark, f"{self.root}/{name}")

    def table_names(self) -> list[str]:
        """List the tables that have been written, including staging."""
        folders = HadoopFileSystem(self.spark, self.root).names(self.root)
        return [name for name in folders if self.table(name).exists()]

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def save(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite a table and return a DataFrame that reads the saved data."""
        table = self.table(name)
        table.replace(rows)
        return table.read()
