"""Publish tables and views to the Spark catalog so that SQL can query them by name."""

from __future__ import annotations

from collections.abc import Mapping
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from orderlens.sources.folders import Folder
from orderlens.sources.scratch import create_temporary_folder
from orderlens.sources.tables import Table

# Namespace comment that marks a namespace as used only by trial runs.
_TRIAL_COMMENT = "orderlens trial"


class Warehouse:
    """An output folder with one subfolder per namespace. Tables are named ``namespace.table``.

    Without a ``root`` it runs in trial mode, in a temporary folder that is deleted on application
    exit. A trial run never modifies a persistent namespace and uses ``trial_<namespace>`` instead.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root or create_temporary_folder(spark, "warehouse")
        self._is_trial = not root
        self._namespaces: dict[str, str] = {}
        self._tables: dict[str, Table] = {}

    def folder(self, name: str) -> str:
        return f"{self.root}/{name.replace('.', '/')}"

    def table(
        self,
        name: str,
        schema: StructType | str | None = None,
        file_format: str = "parquet",
    ) -> Table:
        """Return the underlying :class:`Table`, whether or not it is published."""
        if name not in self._tables:
            self._tables[name] = Table(
                self.spark, self.folder(name), schema, file_format
            )
        return self._tables[name]

    def catalog_name(self, name: str) -> str:
        """Return a table's qualified catalog name, creating its namespace if needed."""
        namespace, _, table_name = name.rpartition(".")
        if namespace not in self._namespaces:
            self._namespaces[namespace] = self._claim(namespace)
        return f"{self._namespaces[namespace]}.{table_name}"

    def published(self, name: str) -> DataFrame:
        """Read a published table or view from the catalog."""
        return self.spark.table(self.catalog_name(name))

    def replace_view(self, name: str, query: str) -> None:
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.catalog_name(name)} AS {query}")

    def replace_table(self, name: str, df: DataFrame) -> DataFrame:
        """Fully refresh a table. The catalog points to the old data until the write completes."""
        table = self.table(name)
        table.replace(df)
        self.publish(name, df.schema, *table.paths(), table.file_format)
        return table.read()

    def replace_tables(
        self, namespace: str, df: DataFrame, split: Mapping[str, Column]
    ) -> Table:
        """Refresh several tables in one pass, routing each row by its first matching condition.

        They are committed atomically as partitions of the returned table, so their union is ``df``.
        """
        table = self.table(namespace)
        table.replace(df, split=split)
        for name in split:
            self.publish(f"{namespace}.{name}", df.schema, *table.paths(name))
        return table

    def publish(
        self, name: str, schema: StructType, path: str, file_format: str = "parquet"
    ) -> None:
        """Register a folder as an external table, without copying or taking ownership of it."""
        name = self.catalog_name(name)
        catalog = self.spark.catalog
        location = self._full(path)
        if catalog.tableExists(name):
            if catalog.getTable(name).tableType != "EXTERNAL":
                raise ValueError(
                    f"{name} is a view or a managed table and will not be replaced"
                )
            if self.spark.table(name).schema.simpleString() == schema.simpleString():
                self.spark.sql(
                    f"ALTER TABLE {name} SET LOCATION {_quote_sql_string(location)}"
                )
                return
            # Dropping an external table removes only its metadata, not its data files.
            self.spark.sql(f"DROP TABLE {name}")
        catalog.createTable(name, location, file_format, schema.toNullable())

    def publish_view(
        self,
        name: str,
        table: Table,
        part: str | None = None,
        query: str = "SELECT * FROM stored",
    ) -> None:
        """Publish an incrementally written table as a view. ``query`` reads it as ``stored``.

        Each write's folder becomes a partition of an external table, and the view filters on the
        active partitions. A commit thus becomes visible atomically when the view is replaced.
        """
        schema_ddl = table.schema().toNullable().toDDL()
        sql = self.spark.sql
        external_table = self.catalog_name(f"{name}_files_{_digest(schema_ddl)[:8]}")
        locations = {_digest(path): path for path in map(self._full, table.paths(part))}
        sql(
            f"CREATE TABLE IF NOT EXISTS {external_table} ({schema_ddl}, _folder STRING)"
            f" USING {table.file_format} PARTITIONED BY (_folder)"
            f" LOCATION {_quote_sql_string(self._full(self.folder(name)))}"
        )
        existing_keys = {
            row[0].partition("=")[2]
            for row in sql(f"SHOW PARTITIONS {external_table}").collect()
        }
        if new_keys := locations.keys() - existing_keys:
            clauses = (
                f"{_partition_clause(key)} LOCATION {_quote_sql_string(locations[key])}"
                for key in new_keys
            )
            sql(f"ALTER TABLE {external_table} ADD {' '.join(clauses)}")
        partition_filter = (
            f"_folder IN ({', '.join(map(_quote_sql_string, locations))})"
            if locations
            else "false"
        )
        base_query = (
            f"SELECT * EXCEPT (_folder) FROM {external_table} WHERE {partition_filter}"
        )
        self.replace_view(name, f"WITH stored AS ({base_query}) {query}")
        if stale_keys := existing_keys - locations.keys():
            sql(
                f"ALTER TABLE {external_table} DROP {', '.join(map(_partition_clause, stale_keys))}"
            )

    def expire_own_writes(self) -> None:
        """Delete superseded data written by this run. Publish the current data first."""
        for table in self._tables.values():
            table.expire_own_writes()

    def _claim(self, namespace: str) -> str:
        location = _quote_sql_string(self._full(self.folder(namespace)))
        comment = _quote_sql_string(_TRIAL_COMMENT if self._is_trial else "")
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {namespace} COMMENT {comment} LOCATION {location}"
        )
        is_trial_namespace = (
            self.spark.catalog.getDatabase(namespace).description == _TRIAL_COMMENT
        )
        if self._is_trial and not is_trial_namespace:
            return self._claim(f"trial_{namespace}")
        if is_trial_namespace and not self._is_trial:
            self.spark.sql(f"COMMENT ON NAMESPACE {namespace} IS ''")
        return namespace

    def _full(self, path: str) -> str:
        return Folder(self.spark, path).full_path()


def _partition_clause(key: str) -> str:
    return f"PARTITION (_folder = '{key}')"


def _digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()[:24]


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
