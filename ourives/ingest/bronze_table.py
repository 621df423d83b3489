"""A feed's bronze table and its incremental ingestion from the landing folder."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, replace
from datetime import datetime, timedelta
from functools import cache, partial
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit

from ourives.drain import run_available_now
from ourives.feeds import Feed, to_ddl
from ourives.functions.dates import timestamp_ntz_literal, utc_now
from ourives.ingest.load_clock import LoadTimestampStore
from ourives.ingest.schemas import SavedSchema
from ourives.ingest.validation import (
    ACCEPTED,
    UNREADABLE,
    FILE_STATUS_SCHEMA,
    validate_files,
)
from ourives.operators.frames import summarize, union_all
from ourives.operators.joins import join_parent
from ourives.session import concurrently
from ourives.sources import landing
from ourives.sources.bronze import Bronze
from ourives.sources.file_names import unescape_name
from ourives.sources.landing import Routing
from ourives.sources.parquet_stream import stream_parquet
from ourives.storage import files
from ourives.storage.commits import ATTEMPT_GLOB, Commits, read_parquet
from ourives.storage.lake import Lake
from ourives.storage.scratch import materialize

logger = logging.getLogger(__name__)

# Bounds the per-file metadata (a name and a few numbers) that each batch collects and broadcasts.
MAX_FILES_PER_BATCH = 100_000
UNDECLARED_COLUMNS = {"undeclared": "map<string,string>"}


@dataclass(frozen=True)
class LoadOptions:
    """Options for selecting and reading landing files.

    Attributes:
        routing: The rule that matches file names to the feed.
        strict: Reject a malformed file entirely instead of storing null for unparseable values.
        files_per_batch: Maximum number of files per commit. Additional files go in later batches.
        keep_undeclared: Store values of undeclared columns in the `undeclared` map, keyed by column
            name. Once enabled for a table, this stays enabled for later loads.
    """

    routing: Routing = Routing.GLOB
    strict: bool = False
    files_per_batch: int = MAX_FILES_PER_BATCH
    keep_undeclared: bool = False

    def __post_init__(self) -> None:
        if not 1 <= self.files_per_batch <= MAX_FILES_PER_BATCH:
            raise ValueError(f"files_per_batch must be from 1 to {MAX_FILES_PER_BATCH}")


@dataclass(frozen=True)
class _TableDefinition:
    """Defines a table as its adopted or rewritten `history` plus loads from `first_load` onward."""

    history: Sequence[str] = ()
    first_load: int = 0
    rewrites: int = 0
    replaced_history: Sequence[str] = ()
    keeps_undeclared: bool = False


class BronzeTable:
    """An append-only table that stores each line of a feed's files once, typed and with lineage.

    The data, saved schema and checkpoint share one numbered generation folder, so they can only be
    reset together. There is no other state, so any session can resume where another stopped.
    """

    def __init__(
        self, lake: Lake, feed: Feed, options: LoadOptions = LoadOptions()
    ) -> None:
        self.lake = lake
        self.feed = feed
        self.options = options
        self._spark = lake.spark
        generations = files.find(
            self._spark, lake.folder("bronze", feed.table), "[0-9]*"
        )
        self.generation = int(generations[-1].rpartition("/")[2]) if generations else 0

    @property
    def folder(self) -> str:
        return f"{self.lake.folder('bronze', self.feed.table)}/{self.generation:04d}"

    @property
    def sql_name(self) -> str:
        return self.lake.sql_name("bronze", self.feed.table)

    @property
    def saved_schema(self) -> SavedSchema:
        return SavedSchema(self._spark, f"{self.folder}/schema", self.feed)

    @property
    def edition(self) -> str:
        """A sortable version string that increases whenever stored rows are moved or replaced."""
        return f"{self.generation:04d}.{self._definition().rewrites:04d}"

    def exists(self) -> bool:
        """Return whether history was adopted or an initial load completed, even with no files."""
        return bool(self._definitions())

    def parts(self) -> list[str]:
        """Return the table's data paths: any history, then the committed loads, oldest first."""
        definition = self._definition()
        return [*definition.history, *self._live_loads(definition).values()]

    def unused_parts(self) -> list[str]:
        """Return paths left by failed writes or replaced by rewrites, including adopted exports."""
        written = files.find(
            self._spark, self.folder, f"{{loads,rewritten}}/{ATTEMPT_GLOB}"
        )
        replaced = filter(
            partial(files.exists, self._spark), self._definition().replaced_history
        )
        return sorted({*written, *replaced} - set(self.parts()))

    def read(self) -> DataFrame:
        """Read the declared and lineage columns of all rows."""
        return self.read_parts(self.parts()).drop(*UNDECLARED_COLUMNS)

    def read_parts(self, parts: Sequence[str]) -> DataFrame:
        """Read all columns from `parts`. `undeclared` is null for rows with no such values stored."""
        schema = to_ddl(self.feed.bronze_columns | UNDECLARED_COLUMNS)
        return read_parquet(self._spark, schema, parts, nested=True)

    def stream(self) -> DataFrame:
        """Stream all committed rows, for a query that processes the available data and stops."""
        schema = to_ddl(self.feed.bronze_columns)
        definition = self._definition()
        load_names = [
            path.rpartition("/")[2] for path in self._live_loads(definition).values()
        ]
        streams = [stream_parquet(self._spark, schema, self._loads.folder, load_names)]
        for parent, _, name in (part.rpartition("/") for part in definition.history):
            streams.append(stream_parquet(self._spark, schema, parent, [name]))
        return union_all(streams)

    def adopt(self, location: str) -> None:
        """Initialize the table from externally loaded Parquet data, without copying it."""
        location = files.qualify_path(self._spark, location)
        if not files.exists(self._spark, location):
            raise FileNotFoundError(location)
        if not self.exists():
            self._define(_TableDefinition([location]))
        elif location not in self._definition().history:
            raise ValueError(
                f"{self.feed.table} exists already, so it cannot adopt {location}"
            )
        self.publish()

    def refresh(self) -> None:
        """Create the table if needed and ingest any new files.

        Each file name is ingested once, even if the file is overwritten later. Unreadable files are
        recorded as rejected and do not block other files. All rows in a refresh share one load
        timestamp, which is later than that of any existing row and is reused after an interruption.
        """
        files.make_folder(self._spark, self.lake.landing_folder)
        keeps_undeclared = (
            self.options.keep_undeclared or self._definition().keeps_undeclared
        )
        file_stream = landing.stream_files(
            self._spark,
            self.lake.landing_folder,
            self.options.routing.pattern(self.feed),
            self.options.files_per_batch,
        )
        timestamp_store = LoadTimestampStore(self._spark, f"{self.folder}/refreshes")
        load_time = cache(partial(timestamp_store.start, self._next_load_time))
        load_batch = partial(
            self._load_batch, load_time=load_time, keeps_undeclared=keeps_undeclared
        )
        run_available_now(file_stream, f"{self.folder}/progress", load_batch)
        timestamp_store.finish()
        self._define(replace(self._definition(), keeps_undeclared=keeps_undeclared))
        self.publish()

    def rewrite(
        self, parts: Sequence[str], df: DataFrame, check: Callable[[DataFrame], None]
    ) -> None:
        """Replace `parts` with `df`, provided the written data passes `check`.

        The ingestion checkpoint is preserved. Old files remain until their owner deletes them.
        """
        definition = self._definition()
        location = (
            f"{self.folder}/rewritten/{definition.rewrites:010d}-{uuid4().hex[:8]}"
        )
        df.write.parquet(location)
        check(self.read_parts([location]))
        replaced = set(parts)
        new_definition = replace(
            definition,
            history=[
                *(part for part in self.parts() if part not in replaced),
                location,
            ],
            first_load=max(definition.first_load, self._loads.next_number()),
            rewrites=definition.rewrites + 1,
            replaced_history=[
                *definition.replaced_history,
                *(replaced & set(definition.history)),
            ],
        )
        self._define(new_definition)
        self.publish()

    def publish(self) -> None:
        """Register the table in the catalog with all committed loads."""
        definition = self._definition()
        name = self.feed.table
        columns = self.feed.bronze_columns | (
            UNDECLARED_COLUMNS if definition.keeps_undeclared else {}
        )
        self.lake.publish_loads(
            "bronze",
            f"{name}_loads" if definition.history else name,
            columns,
            folder=self._loads.folder,
            loads=self._live_loads(definition),
            comment=f"Every loaded line of the {self.feed.name} feed, with source and load time",
        )
        selects = [f"SELECT * FROM {self.sql_name}_loads"]
        for index, part in enumerate(definition.history):
            self.lake.publish_parquet(
                "bronze", f"{name}_history_{index}", columns, part
            )
            table = f"{self.sql_name}_history_{index}"
            selects.append(f"SELECT {', '.join(columns)}, NULL FROM {table}")
        if definition.history:
            self.lake.replace_view("bronze", name, " UNION ALL ".join(selects))
        stale_index = len(definition.history)
        while self.lake.drop_table("bronze", f"{name}_history_{stale_index}"):
            stale_index += 1

    def load_once(self) -> bool:
        """Load the table only if it does not exist, and return whether it was loaded.

        An externally created catalog table with the same name counts as existing. A failed initial
        load creates no table, so the next call resumes it instead of skipping it permanently.
        """
        if self.exists() or self._spark.catalog.tableExists(self.sql_name):
            return False
        self.refresh()
        return True

    def reload(self) -> None:
        """Drop the table, reset its schema and checkpoint, and reingest all current landing files.

        The previous generation remains in storage, unused, until its owner deletes it.
        """
        self.lake.drop_table("bronze", self.feed.table)
        self.generation += 1
        files.make_folder(self._spark, self.folder)
        self.refresh()

    def rows_per_file(self) -> DataFrame:
        """Count stored rows and distinct ids per source file, for reconciliation with the sender."""
        return summarize(
            self.read(),
            ["arquivo_origem"],
            f"'{self.feed.table}' AS tabela",
            "count(*) AS total",
            f"count(DISTINCT {self.feed.key}) AS distinct_ids",
        )

    def verdicts(self) -> DataFrame:
        """Return the status of unreadable files and of non-empty files validated in strict mode."""
        return self._verdicts.read(FILE_STATUS_SCHEMA).union(
            self._unreadable.read(FILE_STATUS_SCHEMA)
        )

    def file_report(self, input_files: DataFrame) -> DataFrame:
        """Report the strict-mode load outcome for each of this feed's `file_name`s in `input_files`.

        Spark's readers skip empty files, so files with no recorded status are reported as empty.
        """
        file_names = input_files.where(
            self.options.routing.condition(self.feed)
        ).select("file_name")
        row_counts = summarize(
            self.read(), ["arquivo_origem AS file_name"], "count(*) AS stored"
        )
        statuses = file_names.join(self.verdicts(), "file_name", "left")
        return statuses.join(row_counts, "file_name", "left").selectExpr(
            "file_name",
            f"'{self.feed.table}' AS tabela",
            "coalesce(status, 'empty') AS status",
            "coalesce(records, 0) AS records",
            "coalesce(stored, 0) AS rows_loaded",
        )

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch of typed rows, unless `batch_id` is already committed."""
        self._loads.write(batch_id, df)

    @property
    def _loads(self) -> Commits:
        return Commits(self._spark, f"{self.folder}/loads")

    @property
    def _verdicts(self) -> Commits:
        return Commits(self._spark, f"{self.folder}/verdicts")

    @property
    def _unreadable(self) -> Commits:
        return Commits(self._spark, f"{self.folder}/unreadable")

    def _load_batch(
        self,
        batch_df: DataFrame,
        batch_id: int,
        load_time: Callable[[], datetime],
        keeps_undeclared: bool,
    ) -> None:
        paths = self._openable(batch_df, batch_id)
        lines = landing.number_lines(landing.read_lines(self._spark, paths))
        with landing.file_headers(lines, len(paths)) as headers:
            layouts = landing.with_layout(headers, self.feed)
            lines = lines.join(broadcast(layouts), "uri")
            records = landing.parse_fields(
                lines.where("line_id != header_id"), self.feed
            )
            if self.options.strict:
                accepted_files = self._accepted_files(layouts, records, batch_id)
                records = records.join(
                    broadcast(accepted_files), "file_name", "left_semi"
                )
            columns = [
                *landing.cast_feed_columns(self.feed),
                col("file_name").alias("arquivo_origem"),
                timestamp_ntz_literal(load_time()).alias("updated"),
            ]
            if keeps_undeclared:
                extra_positions = materialize(
                    landing.find_extra_column_positions(headers, self.feed)
                )
                records = join_parent(
                    records, extra_positions, ["uri"], "left", spread_by="line_id"
                )
                columns.append(landing.extract_extra_values().alias("undeclared"))
            write_batch = partial(self.append, records.select(*columns), batch_id)
            concurrently(
                self._spark, [write_batch, partial(self.saved_schema.extend, headers)]
            )

    def _openable(self, batch_df: DataFrame, batch_id: int) -> list[str]:
        """Record the batch's unreadable files and return the remaining paths."""
        paths = [row.path for row in batch_df.collect()]
        unreadable_paths = landing.find_unreadable_files(self._spark, paths)
        if unreadable_paths:
            names = [
                unescape_name(path.rpartition("/")[2]) for path in unreadable_paths
            ]
            logger.warning(
                "Refused %d files that cannot be read, such as %s", len(names), names[0]
            )
            rejected_df = self._spark.createDataFrame(pa.table({"file_name": names}))
            self._unreadable.write(
                batch_id, rejected_df.withColumn("status", lit(UNREADABLE))
            )
        return sorted(set(paths) - set(unreadable_paths))

    def _accepted_files(
        self, layouts: DataFrame, records: DataFrame, batch_id: int
    ) -> DataFrame:
        location = self._verdicts.write(
            batch_id, validate_files(layouts, records, self.feed)
        )
        statuses = read_parquet(self._spark, FILE_STATUS_SCHEMA, [location])
        return statuses.where(f"status = '{ACCEPTED}'").select("file_name")

    def _next_load_time(self) -> datetime:
        """Return the current time or, under clock skew, a time just after the latest stored row."""
        definition = self._definition()
        loads = [[path] for path in reversed(self._live_loads(definition).values())]
        for parts in filter(None, [*loads, definition.history]):
            latest_load_time = self.read_parts(parts).agg(F.max("updated")).first()[0]
            if latest_load_time is not None:
                return max(utc_now(), latest_load_time + timedelta(microseconds=1))
        return utc_now()

    def _live_loads(self, definition: _TableDefinition) -> dict[int, str]:
        loads = self._loads.locations()
        return {
            batch_id: loads[batch_id]
            for batch_id in loads
            if batch_id >= definition.first_load
        }

    def _definitions(self) -> list[str]:
        return files.find(self._spark, self.folder, "table*.json")

    def _definition(self) -> _TableDefinition:
        for latest_path in self._definitions()[-1:]:
            fields = json.loads(files.read_text(self._spark, latest_path))
            # Backward compatibility: the first release stored a single location or null.
            history = fields.pop("history") or []
            return _TableDefinition(
                [history] if isinstance(history, str) else history, **fields
            )
        return _TableDefinition()

    def _define(self, definition: _TableDefinition) -> None:
        existing_paths = self._definitions()
        if not existing_paths or definition != self._definition():
            location = f"{self.folder}/table_{len(existing_paths):06d}.json"
            files.create_text(self._spark, location, json.dumps(asdict(definition)))


def read_bronze(lake: Lake) -> Bronze:
    """Return the lake's bronze tables as batch DataFrames."""
    return Bronze(lambda feed: BronzeTable(lake, feed).read())


def read_bronze_streams(lake: Lake) -> Bronze:
    """Return the lake's bronze tables as streaming DataFrames."""
    return Bronze(lambda feed: BronzeTable(lake, feed).stream())
