"""Register Parquet directories as external tables in the session catalog for SQL access."""

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from urllib.parse import unquote, urlsplit

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tracklake.functions.text import quote_identifier, literal
from tracklake.sources import folders
from tracklake.sources.tables import (
    PartitionedSnapshotTable,
    PartitionedTable,
    SnapshotTable,
)


@dataclass(frozen=True)
class TableComments:
    """Catalog comments for a table and its columns."""

    table: str = ""
    columns: Mapping[str, str] = field(default_factory=dict)

    def column(self, name: str, data_type: str = "") -> str:
        return f"{quote_identifier(name)} {data_type} COMMENT {literal(self.columns.get(name, ''))}"


@dataclass(frozen=True)
class Database:
    """A catalog database of external tables, with table and column comments from ``comments``."""

    spark: SparkSession
    name: str
    comments: Callable[[str], TableComments] = lambda table: TableComments()

    def qualify(self, table: str) -> str:
        return f"{quote_identifier(self.name)}.{quote_identifier(table)}"

    def create(self) -> None:
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote_identifier(self.name)}")

    def define_view(self, view: str, columns: Sequence[str], query: str) -> None:
        comments = self.comments(view)
        columns_ddl = ", ".join(map(comments.column, columns))
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.qualify(view)} ({columns_ddl})"
            f" COMMENT {literal(comments.table)} AS {query}"
        )

    def list_partitions(self, table: str, source: PartitionedTable) -> None:
        """Create the table if it is missing and register all partitions of ``source``."""
        self._declare(
            table, source.path, StructType.fromDDL(source.schema), source.column
        )
        if values := source.partitions():
            partition_specs = " ".join(
                f"PARTITION ({source.column} = {literal(value)})" for value in values
            )
            self._alter(table, f"ADD IF NOT EXISTS {partition_specs}")
        self.spark.catalog.refreshTable(self.qualify(table))

    def publish(
        self,
        table: str,
        source: SnapshotTable | PartitionedSnapshotTable,
        schema: StructType,
    ) -> None:
        """Create the table or add its missing columns, then point it at the current snapshot."""
        if isinstance(source, PartitionedSnapshotTable):
            self._declare(table, source.path, schema, source.column)
            self._switch_days(table, source)
        else:
            self._declare(table, source.path, schema)
            self._alter(table, f"SET {self._location(source.location())}")

    def withdraw(self, table: str, path: str) -> None:
        """Drop the external table at ``path`` from the catalog without deleting its files."""
        if self._is_listed(table, path):
            self.spark.sql(f"DROP TABLE {self.qualify(table)}")

    def _switch_days(self, table: str, source: PartitionedSnapshotTable) -> None:
        def format_partition(day: date | str | None) -> str:
            return (
                f"PARTITION ({source.column} = {literal(str(day)) if day else 'NULL'})"
            )

        partition_rows = self.spark.sql(
            f"SHOW PARTITIONS {self.qualify(table)}"
        ).collect()
        existing_days = [
            name.split("=")[1] if name[-1].isdigit() else None
            for (name,) in partition_rows
        ]
        new_specs = [
            f"{format_partition(day)} {self._location(path)}"
            for day, path in source.locations().items()
        ]
        if existing_days:
            self._alter(
                table, f"DROP {', '.join(map(format_partition, existing_days))}"
            )
        if new_specs:
            self._alter(table, f"ADD {' '.join(new_specs)}")
        self.spark.catalog.refreshTable(self.qualify(table))

    def _declare(
        self, table: str, path: str, schema: StructType, partition_column: str = ""
    ) -> None:
        """Create an external table at ``path``, or add missing columns if it already exists."""
        comments = self.comments(table)
        column_defs = {
            c.name: comments.column(c.name, c.dataType.simpleString()) for c in schema
        }
        if self._is_listed(table, path):
            existing_columns = self.spark.table(self.qualify(table)).columns
            if missing_defs := [
                ddl
                for column, ddl in column_defs.items()
                if column not in existing_columns
            ]:
                self._alter(table, f"ADD COLUMNS ({', '.join(missing_defs)})")
            return
        self.create()
        self.spark.sql(
            f"CREATE TABLE {self.qualify(table)} ({', '.join(column_defs.values())}) USING parquet "
            f"{partition_column and f'PARTITIONED BY ({partition_column})'} COMMENT {literal(comments.table)} "
            f"{self._location(path)}"
        )

    def _is_listed(self, table: str, path: str) -> bool:
        """Return whether the table exists. Raise ``ValueError`` if its location is outside ``path``."""
        name = self.qualify(table)
        if not self.spark.catalog.tableExists(name):
            return False
        [(metadata_json,)] = self.spark.sql(
            f"DESCRIBE EXTENDED {name} AS JSON"
        ).collect()
        location = unquote(json.loads(metadata_json).get("location", ""))
        if not _normalize_location(location).startswith(
            _normalize_location(folders.qualify_path(self.spark, path))
        ):
            raise ValueError(
                f"{name} already stands for {location}; choose another layer name"
            )
        return True

    def _alter(self, table: str, clause: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.qualify(table)} {clause}")

    def _location(self, path: str) -> str:
        return f"LOCATION {literal(folders.qualify_path(self.spark, path))}"


def _normalize_location(location: str) -> str:
    """Normalise a location URI so that ``file:/a`` and ``file:///a`` compare equal."""
    return urlsplit(location).geturl().replace(":///", ":/") + "/"
