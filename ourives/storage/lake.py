"""The four warehouse layers, each with its own directory and catalog namespace."""

from __future__ import annotations

import re
from collections.abc import Mapping
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from ourives.feeds import to_ddl
from ourives.storage import files, scratch
from ourives.storage.commits import Commits

LAYERS = ("landing", "bronze", "silver", "gold")
# Layers with versioned tables. The last two hold streaming and incrementally merged tables.
TABLE_LAYERS = ("silver", "gold", "streams", "merged")
DEFAULT_PREFIX = "ourives"

_QUERY_FILE = "_query.sql"


class Lake:
    """Tables stored under `<root>/<layer>/<name>` and registered as `<prefix>_<layer>.<name>`.

    Storage is the source of truth. The catalog holds only external tables that point at it, so a
    session with an empty catalog can rediscover every table, and dropping one deletes no data.
    """

    def __init__(
        self, spark: SparkSession, root: str, prefix: str = DEFAULT_PREFIX
    ) -> None:
        if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", prefix):
            raise ValueError(f"the prefix must be a plain SQL name, not {prefix!r}")
        if files.escape_glob(root) != root:
            raise ValueError(f"Spark would read the root {root!r} as a glob pattern")
        self.spark = spark
        self.root = files.qualify_path(spark, root)
        self.prefix = prefix

    @classmethod
    def temporary(cls, spark: SparkSession) -> Lake:
        """Create an empty lake in the session's shared scratch directory."""
        return cls(
            spark, scratch.new_folder(spark, "lake"), f"scratch_{uuid4().hex[:12]}"
        )

    @property
    def landing_folder(self) -> str:
        """The landing directory for the source files of all feeds."""
        return self.folder("landing", "files")

    def folder(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def sql_name(self, layer: str, name: str) -> str:
        return f"{self.prefix}_{layer}.{name}"

    def set_up(self) -> None:
        """Create any missing layer namespaces and directories."""
        for layer in LAYERS:
            files.make_folder(self.spark, f"{self.root}/{layer}")
            self._create_namespace(layer)
        files.make_folder(self.spark, self.landing_folder)

    def replace_table(self, layer: str, name: str, df: DataFrame) -> DataFrame:
        """Write `df` as the table's next version, publish it and return it.

        Readers see the previous version until the new one is committed, and `df` may depend on it.
        """
        versions = self._versions(layer, name)
        location = versions.write(versions.next_number(), df)
        self.publish_parquet(layer, name, dict(df.dtypes), location)
        return self.spark.table(self.sql_name(layer, name))

    def define_table(self, layer: str, name: str, query: str) -> DataFrame:
        """Like `replace_table`, but version a SQL query over existing data, published as a view."""
        versions = self._versions(layer, name)
        if (
            not versions.locations()
            or self._query_at(max(versions.locations().values())) != query
        ):
            versions.write_text(versions.next_number(), _QUERY_FILE, query)
        return self.replace_view(layer, name, query)

    def has_table(self, layer: str, name: str) -> bool:
        return bool(self._versions(layer, name).locations())

    def table(self, layer: str, name: str) -> DataFrame:
        """Return the latest version of a versioned table, whichever session committed it."""
        versions = self._versions(layer, name).locations()
        if not versions:
            raise LookupError(
                f"{layer} table {name} has not been built under {self.root}"
            )
        location = versions[max(versions)]
        if query := self._query_at(location):
            return self.replace_view(layer, name, query)
        if self._registered_location(layer, name) != location:
            stored_df = self.spark.read.parquet(files.escape_glob(location))
            self.publish_parquet(layer, name, dict(stored_df.dtypes), location)
        return self.spark.table(self.sql_name(layer, name))

    def table_names(self, layer: str) -> list[str]:
        """List the tables in a layer that were created by `replace_table` or `define_table`."""
        table_dirs = files.find(self.spark, self.root, f"{layer}/*")
        names = (path.rpartition("/")[2] for path in table_dirs)
        return [name for name in names if self.has_table(layer, name)]

    def replace_view(self, layer: str, name: str, query: str) -> DataFrame:
        """Publish a SQL query over catalog tables as a view, and return the view."""
        if self._registered(layer, name).get("View Text") != query:
            if self._kind(self.sql_name(layer, name)) == "TABLE":
                self.drop_table(layer, name)
            self._create_namespace(layer)
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {self.sql_name(layer, name)} AS {query}"
            )
        return self.spark.table(self.sql_name(layer, name))

    def publish_parquet(
        self, layer: str, name: str, columns: Mapping[str, str], location: str
    ) -> None:
        """Point a table at a Parquet file or directory, atomically unless its schema changes."""
        table = self.sql_name(layer, name)
        if self._kind(table) == "TABLE" and self.spark.table(table).dtypes == list(
            columns.items()
        ):
            self.spark.sql(
                f"ALTER TABLE {table} SET LOCATION {_quote_sql_string(location)}"
            )
            return
        self.drop_table(layer, name)
        self._create_namespace(layer)
        self.spark.sql(
            f"CREATE TABLE {table} ({to_ddl(columns)}) USING parquet "
            f"OPTIONS (recursiveFileLookup true) LOCATION {_quote_sql_string(location)}"
        )

    def publish_loads(
        self,
        layer: str,
        name: str,
        columns: Mapping[str, str],
        *,
        folder: str,
        loads: Mapping[int, str],
        comment: str,
    ) -> None:
        """Register an append-only table under `folder`, with one partition per completed load."""
        table = self.sql_name(layer, name)
        col_names = [*columns, "load_id"]
        registered_ids = set()
        if (
            self._registered_location(layer, name) == folder
            and self._columns(table) == col_names
        ):
            partitions = self.spark.sql(f"SHOW PARTITIONS {table}").collect()
            registered_ids = {
                int(row.partition.removeprefix("load_id=")) for row in partitions
            }
        else:
            self.drop_table(layer, name)
            self._create_namespace(layer)
            files.make_folder(self.spark, folder)
            self.spark.sql(
                f"CREATE TABLE {table} ({to_ddl(columns)}, load_id bigint) USING parquet "
                f"PARTITIONED BY (load_id) COMMENT {_quote_sql_string(comment)} LOCATION {_quote_sql_string(folder)}"
            )
        if new_ids := sorted(loads.keys() - registered_ids):
            partitions = (
                f"PARTITION (load_id = {load_id}) LOCATION {_quote_sql_string(loads[load_id])}"
                for load_id in new_ids
            )
            self.spark.sql(f"ALTER TABLE {table} ADD {' '.join(partitions)}")
        if stale_ids := sorted(registered_ids - loads.keys()):
            partitions = (f"PARTITION (load_id = {load_id})" for load_id in stale_ids)
            self.spark.sql(f"ALTER TABLE {table} DROP {', '.join(partitions)}")

    def drop_table(self, layer: str, name: str) -> bool:
        """Drop a table or view from the catalog, keeping its files. Return whether it existed."""
        table = self.sql_name(layer, name)
        if kind := self._kind(table):
            self.spark.sql(f"DROP {kind} {table}")
        return kind is not None

    def _versions(self, layer: str, name: str) -> Commits:
        return Commits(self.spark, self.folder(layer, name), codec="zstd")

    def _create_namespace(self, layer: str) -> None:
        location = _quote_sql_string(f"{self.root}/{layer}")
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.prefix}_{layer} LOCATION {location}"
        )

    def _kind(self, table: str) -> str | None:
        """Return TABLE, VIEW or None. Reject managed tables, as dropping one deletes its data."""
        if not self.spark.catalog.tableExists(table):
            return None
        table_type = self.spark.catalog.getTable(table).tableType
        if table_type not in ("EXTERNAL", "VIEW"):
            raise ValueError(
                f"{table} is not an external table; rename it or use another prefix"
            )
        return "VIEW" if table_type == "VIEW" else "TABLE"

    def _columns(self, table: str) -> list[str]:
        return self.spark.table(table).columns

    def _query_at(self, location: str) -> str | None:
        path = f"{location}/{_QUERY_FILE}"
        return (
            files.read_text(self.spark, path)
            if files.exists(self.spark, path)
            else None
        )

    def _registered(self, layer: str, name: str) -> dict[str, str]:
        """Return a table's catalog metadata, or an empty dict if it is not registered."""
        table = self.sql_name(layer, name)
        if not self.spark.catalog.tableExists(table):
            return {}
        details = self.spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()
        return {row.col_name: row.data_type for row in details}

    def _registered_location(self, layer: str, name: str) -> str | None:
        location = self._registered(layer, name).get("Location")
        return location and files.qualify_path(self.spark, location)


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
