"""The root directory for one deployment's tables, models and streaming checkpoints."""

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

from cardsieve import schemas
from cardsieve.functions import quote_literal
from cardsieve.sources import text_tables
from cardsieve.sources.feeds import Feed
from cardsieve.storage import files, scratch
from cardsieve.storage.ledger import Ledger
from cardsieve.storage.lookup import Lookup
from cardsieve.storage.tables import KeyedTable, Table


class Warehouse:
    """Opens tables by name.

    Args:
        location: the root directory; defaults to a scratch directory that lasts for the application's lifetime.
        database: the catalog database where tables are registered; defaults to a name derived from the location.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str | None = None,
        database: str | None = None,
    ):
        self.spark = spark
        fs, path = files.resolve_path(spark, location or scratch.new_folder(spark))
        self.location = fs.makeQualified(path).toString()
        self.database = (
            database or f"cardsieve_{sha256(self.location.encode()).hexdigest()[:12]}"
        )

    def path(self, name: str) -> str:
        return f"{self.location}/{name}"

    def table(self, name: str, schema: str, cluster_by: str | None = None) -> Table:
        return Table(self.spark, self.path(name), schema, cluster_by)

    def keyed_table(
        self, name: str, schema: str, *key: str, cluster_by: str | None = None
    ) -> KeyedTable:
        return KeyedTable(self.spark, self.path(name), schema, key, cluster_by)

    def dimension(self, feed: Feed) -> KeyedTable:
        """Open the cards or scores dimension, keyed by the feed's first column, with a nullable delivery date."""
        key = feed.columns[0]
        return self.keyed_table(
            f"dimensions/{feed.name}",
            f"{feed.schema}, delivered_on date",
            key,
            cluster_by=key,
        )

    def ledger(self) -> Ledger:
        return Ledger(self.spark, self.path("ledger"))

    def lookup(self) -> Lookup:
        return Lookup(self.spark, self.path("lookup"))

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with ``df`` and read it back."""
        table = self.table(name, schemas.of(df))
        table.replace(df)
        return table.read()

    def quarantine(self, name: str, rejected_df: DataFrame, label: str = "") -> None:
        """Append a load's rejected rows to a quarantine table, skipping rows that are already quarantined."""
        table = self.table(f"quarantine/{name}", schemas.of(rejected_df))
        table.append(
            rejected_df.exceptAll(table.read()) if table.version else rejected_df, label
        )

    def quarantine_batch(self, name: str, rejected_df: DataFrame, label: str) -> None:
        """Quarantine a micro-batch's rejected rows, which are all new unless the batch is a retry."""
        self.table(f"quarantine/{name}", schemas.of(rejected_df)).append(
            rejected_df, label
        )

    def declare(self, name: str, schema: str, file_format: str, location: str) -> str:
        """Create an external table if it does not exist, set its location, and return its qualified name."""
        table = self._in_catalog(name)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} ({schema}) USING {file_format} LOCATION {quote_literal(location)}"
        )
        self.spark.sql(f"ALTER TABLE {table} SET LOCATION {quote_literal(location)}")
        return table

    def save_as_table(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table like ``save``, and atomically point its catalog entry at the new data for SQL users."""
        table = self.table(name, schemas.of(df))
        table.replace(df)
        return self.spark.table(
            self.declare(name, table.schema, "parquet", table.folder_of(*table.parts))
        )

    def save_as_text(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a text table and read it back through the catalog.

        The table ``<name>_lines`` switches to the new files atomically, and the view ``<name>`` applies the schema.
        """
        folder = files.generate_unique_name(self.path(f"text/{name}"))
        text_tables.write(df, folder)
        lines_table = self.declare(f"{name}_lines", "line string", "text", folder)
        return self.spark.table(
            self.declare_view(name, text_tables.view_text(lines_table, df.dtypes))
        )

    def declare_view(self, name: str, query: str) -> str:
        view = self._in_catalog(name)
        self.spark.sql(f"CREATE OR REPLACE VIEW {view} AS {query}")
        return view

    def declare_ledger(self) -> str:
        """Point the catalog view ``ledger`` at the current ledger snapshot, and return its qualified name."""
        return self.declare_view("ledger", self.ledger().view_text())

    def _in_catalog(self, name: str) -> str:
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION {quote_literal(self.path('catalog'))}"
        )
        return f"{self.database}.{name}"
