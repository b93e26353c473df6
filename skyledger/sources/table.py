"""A managed table in the Spark catalog, stored at a custom location.

SQL users query, insert into and truncate it by name. The library reads it by path, which avoids catalog lookups
and pins the file listing at the time of the call.
"""

import dataclasses
import json
import uuid
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from operator import methodcaller
from threading import Lock
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from skyledger.functions.date_sets import Dates
from skyledger.functions.json_text import to_variant_sql
from skyledger.schemas import TEXT, VARIANT, columns
from skyledger.session import ensure_parallelism
from skyledger.sources.folders import WRITE_OPTIONS, batched_listing, write_balanced
from skyledger.sources.storage import Folder

# Column added by Table.stream() that holds each row's source file.
FILE_COLUMN = "_file"

# By default, the file source ignores files a week older than the newest it has seen. Late files must be processed.
_STREAM_OPTIONS = {"maxFileAge": "36500d", "ignoreMissingFiles": "true"}

_REGISTRATION_LOCK = Lock()


@dataclass(frozen=True)
class Table:
    """The catalog table ``name``, stored under ``root``.

    Reads and writes resolve columns by name. ``defaults`` holds SQL expressions for columns that a write may omit.
    Partitions and files are identified by their paths relative to ``root``, e.g. ``date=2025-12-22``.
    """

    spark: SparkSession
    name: str
    root: str
    schema: StructType
    partition_by: Sequence[str] = ()
    file_format: str = "parquet"
    defaults: Mapping[str, str] = field(default_factory=dict)
    options: Mapping[str, str] = field(default_factory=dict)

    @cached_property
    def folder(self) -> Folder:
        """The table's data directory."""
        return Folder(self.spark, self.root)

    def partitions(self) -> set[str]:
        """List the partitions that exist in storage."""
        return (
            set(self.folder.names(depth=len(self.partition_by)))
            if self.partition_by
            else set()
        )

    def partitions_of(self, dates: Dates) -> set[str]:
        """List the existing partitions for ``dates`` in a date-partitioned table."""
        return self.partitions().intersection(
            f"{self.partition_by[0]}={day}" for day in dates
        )

    def files(self) -> set[str]:
        """List the data files. Spark never reuses a file name."""
        return set(self.folder.names(depth=len(self.partition_by) + 1))

    def read(self, relative_paths: Collection[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions or files. A table that was never written is empty."""
        if relative_paths is None:
            relative_paths = [""] if self.folder.names() else []
        if not relative_paths:
            null_exprs = (
                f"cast(null AS {field.dataType.simpleString()}) AS `{field.name}`"
                for field in self.schema
            )
            return self.spark.range(0).selectExpr(*null_exprs).limit(0)
        with batched_listing(self.spark):
            paths = [f"{self.root}/{path}" for path in sorted(relative_paths)]
            df = self.spark.read.load(
                paths, self.file_format, self.schema, basePath=self.root
            )
        df = df.select(self.schema.names)
        return (
            ensure_parallelism(df)
            if any(field.dataType == VARIANT for field in self.schema)
            else df
        )

    def stream(self, **options: object) -> DataFrame:
        """Stream each data file once as it appears, adding the source file as :data:`FILE_COLUMN`."""
        self.folder.create()
        read_schema = StructType(
            sorted(self.schema, key=lambda field: field.name in self.partition_by)
        )
        df = self.spark.readStream.load(
            self.root, self.file_format, read_schema, **_STREAM_OPTIONS, **options
        )
        source_file = F.substring_index(
            "_metadata.file_path", "/", -len(self.partition_by) - 1
        )
        return df.select(*self.schema.names, source_file.alias(FILE_COLUMN))

    def append(self, df: DataFrame, *, grouped: bool = False) -> int:
        """Append ``df`` and return its row count. Skips the shuffle if it is already ``grouped`` by partition."""
        aligned_df = (
            self.widened().conformed(df).select(self.spark.table(self.name).columns)
        )
        return write_balanced(
            aligned_df,
            self.partition_by,
            methodcaller("insertInto", self.name),
            grouped,
        )["rows"]

    def replace(self, df: DataFrame) -> int:
        """Truncate the table and insert ``df``, which must not be derived from it. Not atomic: rerun if interrupted."""
        self.truncate()
        return self.append(df)

    def truncate(self, partitions: Collection[str] | None = None) -> None:
        """Delete all rows, or only those in the given partitions."""
        if not self.folder.names():
            return
        self.register()
        if not self.partition_by:
            self.spark.sql(f"TRUNCATE TABLE {self.name}")
        elif to_drop := (
            self.partitions()
            if partitions is None
            else self.partitions().intersection(partitions)
        ):
            self._enter(to_drop)
            self.spark.sql(
                f"ALTER TABLE {self.name} DROP {', '.join(map(_partition_sql, to_drop))}"
            )

    def stage(
        self, df: DataFrame, staged: Folder, grouped: bool = False, **measures: Column
    ) -> dict[str, Any]:
        """Write ``df`` to a new staging directory with the table's layout.

        Returns the row count (``rows``) and ``measures``. Skips the shuffle if already ``grouped`` by partition.
        """
        options = {
            **WRITE_OPTIONS,
            **self.options,
            "partitionBy": list(self.partition_by),
        }
        save = methodcaller("save", staged.location, self.file_format, **options)
        return write_balanced(
            self.conformed(df), self.partition_by, save, grouped, **measures
        )

    def take_in(self, staged: Folder) -> None:
        """Move staged files into the table and register their partitions. Idempotent."""
        self.register()
        staged.move_into(self.folder, len(self.partition_by) + 1)
        self._enter(self.partitions())
        self.spark.catalog.refreshTable(self.name)

    def conformed(self, df: DataFrame) -> DataFrame:
        """Cast ``df`` to the table's schema, applying defaults and parsing JSON strings for variant columns."""

        def column_sql(name: str, data_type: DataType) -> str:
            if name not in df.columns:
                return self.defaults[name]
            return (
                to_variant_sql(name)
                if (df.schema[name].dataType, data_type) == (TEXT, VARIANT)
                else f"`{name}`"
            )

        if missing := set(self.schema.names) - set(df.columns) - set(self.defaults):
            raise ValueError(f"rows for {self.name} lack the columns {sorted(missing)}")
        casts = (
            f"cast({column_sql(f.name, f.dataType)} AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in self.schema
        )
        return df.selectExpr(*casts)

    def partition_of_row(self) -> Column:
        """Return an expression for each row's partition path. Partition values must be non-null dates or numbers."""
        return F.concat_ws(
            "/", *(F.concat(F.lit(f"{name}="), name) for name in self.partition_by)
        )

    def widened(self, **new_columns: DataType) -> "Table":
        """Add any missing ``new_columns`` and return a Table whose schema includes every column added so far."""
        self.register()
        existing = {
            field.name: field.dataType for field in self.spark.table(self.name).schema
        }
        self._add_columns(
            {
                name: data_type
                for name, data_type in new_columns.items()
                if name not in existing
            }
        )
        added = {
            name: data_type
            for name, data_type in (existing | new_columns).items()
            if name not in self.schema.names
        }
        defaults = {**self.defaults, **dict.fromkeys(added, "null")}
        return dataclasses.replace(
            self, schema=columns(self.schema, **added), defaults=defaults
        )

    def register(self) -> None:
        """Create the namespace and table if they are not in the catalog. Existing files become part of the table."""
        with _REGISTRATION_LOCK:
            location = get_catalog_location(self.spark, self.name)
            if location is None:
                self._create()
            elif location != self.folder.uri:
                raise ValueError(
                    f"{self.name} lies at {location}, not at {self.root}: choose another prefix"
                )

    def recreate(self) -> None:
        """Create or replace the table as an empty table with the declared schema."""
        self.register()
        self.spark.sql(f"DROP TABLE {self.name}")
        self.register()

    def _create(self) -> None:
        """Create a managed table, then point it at ``root``.

        SQL can only truncate managed tables, and those must be created at an empty location.
        """
        initial_location = f"{self.root.rpartition('/')[0]}/_new/{uuid.uuid4().hex}"
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {self.name.rpartition('.')[0]} LOCATION {_quote_sql_string(initial_location)}"
        )
        defaults = {name: f" DEFAULT {value}" for name, value in self.defaults.items()}
        col_defs = (
            f"`{f.name}` {f.dataType.simpleString()}{defaults.get(f.name, '')}"
            for f in self.schema
        )
        options = (
            f"{_quote_sql_string(key)} = {_quote_sql_string(value)}"
            for key, value in {**WRITE_OPTIONS, **self.options}.items()
        )
        self.spark.sql(
            f"CREATE TABLE {self.name} ({', '.join(col_defs)}) USING {self.file_format} OPTIONS ({', '.join(options)})"
            + (
                f" PARTITIONED BY ({', '.join(self.partition_by)})"
                if self.partition_by
                else ""
            )
        )
        self.folder.create()
        self.spark.sql(
            f"ALTER TABLE {self.name} SET LOCATION {_quote_sql_string(self.folder.uri)}"
        )
        self._enter(self.partitions())

        # An in-memory catalog loses added columns on restart, so recover them from a data file.
        # One file is enough, because jobs that add a column rewrite every file.
        if self.file_format == "parquet" and (files := self.files()):
            file_schema = self.spark.read.parquet(f"{self.root}/{min(files)}").schema
            self._add_columns(
                {
                    f.name: f.dataType
                    for f in file_schema
                    if f.name not in self.schema.names
                }
            )

    def _add_columns(self, new_columns: Mapping[str, DataType]) -> None:
        if new_columns:
            col_defs = ", ".join(
                f"`{name}` {data_type.simpleString()}"
                for name, data_type in new_columns.items()
            )
            self.spark.sql(f"ALTER TABLE {self.name} ADD COLUMNS ({col_defs})")

    def _enter(self, partitions: set[str]) -> None:
        """Register any of ``partitions`` that are missing from the catalog."""
        registered = (
            self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
            if partitions
            else []
        )
        if missing := partitions - {row[0] for row in registered}:
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD IF NOT EXISTS {' '.join(map(_partition_sql, missing))}"
            )


def get_catalog_location(spark: SparkSession, table_name: str) -> str | None:
    """Return a table's location from the catalog, or None if the table does not exist."""
    if not spark.catalog.tableExists(table_name):
        return None
    (metadata_row,) = spark.sql(
        f"DESCRIBE TABLE EXTENDED {table_name} AS JSON"
    ).collect()
    return Folder(spark, json.loads(metadata_row[0])["location"]).uri


def _partition_sql(partition: str) -> str:
    spec = (part.split("=", 1) for part in partition.split("/"))
    return f"PARTITION ({', '.join(f'`{name}` = {_quote_sql_string(unquote(value))}' for name, value in spec)})"


def _quote_sql_string(text: str) -> str:
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )
