"""Numbered, write-once Parquet directories that become visible only when committed."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from ourives.storage import files

# Matches the directory of every write attempt, committed or not.
ATTEMPT_GLOB = "[0-9]" * 10 + "-*"
_SUCCESS_MARKER = "_SUCCESS"
_CODEC = "spark.sql.parquet.compression.codec"


class Commits:
    """A sequence of commits stored as `<number>-<attempt>` directories under `folder`.

    Each write goes to a new directory, which is committed once Spark writes its success marker.
    Failed writes are therefore invisible, retries are idempotent, nothing is overwritten, and no
    atomic rename is needed. Only one writer may be active at a time, so an instance caches the
    listing and updates it with its own writes. `codec` applies unless the session configures one.
    """

    def __init__(self, spark: SparkSession, folder: str, codec: str = "snappy") -> None:
        self.spark = spark
        self.folder = folder
        self._codec = codec
        self._listed: dict[int, str] | None = None

    def locations(self) -> dict[int, str]:
        """Return the location of each completed commit, keyed by number in ascending order."""
        if self._listed is None:
            markers = files.find(
                self.spark, self.folder, f"{ATTEMPT_GLOB}/{_SUCCESS_MARKER}"
            )
            commit_dirs = [
                marker.removesuffix(f"/{_SUCCESS_MARKER}") for marker in markers
            ]
            self._listed = {
                int(path.rpartition("/")[2][:10]): path for path in commit_dirs
            }
        return self._listed

    def next_number(self) -> int:
        return max(self.locations(), default=-1) + 1

    def write(
        self, number: int, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> str:
        """Write `df` as commit `number` unless already committed, and return its location."""
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer = writer.option(
            "compression", self.spark.conf.get(_CODEC, None) or self._codec
        )
        return self._commit(
            number, partial(writer.parquet, partitionBy=list(partition_by) or None)
        )

    def write_text(self, number: int, filename: str, text: str) -> str:
        """Like `write`, but commit a single small text file."""

        def write_files(location: str) -> None:
            files.create_text(self.spark, f"{location}/{filename}", text)
            files.create_text(self.spark, f"{location}/{_SUCCESS_MARKER}", "")

        return self._commit(number, write_files)

    def read(self, schema: str) -> DataFrame:
        """Read all completed commits as one DataFrame."""
        return read_parquet(self.spark, schema, self.locations().values())

    def _commit(self, number: int, write_fn: Callable[[str], None]) -> str:
        committed = self.locations()
        if number not in committed:
            location = f"{self.folder}/{number:010d}-{uuid4().hex[:8]}"
            try:
                write_fn(location)
            except BaseException:
                self._listed = None
                raise
            self._listed = committed = dict(
                sorted({**committed, number: location}.items())
            )
        return committed[number]


def read_parquet(
    spark: SparkSession, schema: str, locations: Iterable[str], *, nested: bool = False
) -> DataFrame:
    """Read zero or more Parquet files or directories as one DataFrame.

    With `nested`, files are read recursively and partition discovery is disabled.
    """
    reader = spark.read.schema(schema).option("recursiveFileLookup", nested)
    return reader.parquet(*map(files.escape_glob, locations))


def parquet_query(
    columns: Mapping[str, str], locations: Sequence[str], subdir: str = ""
) -> str:
    """Build a view query that reads sibling directories, or `subdir` within each of them."""
    if locations:
        parent = files.escape_glob(locations[0].rpartition("/")[0])
        dir_names = ",".join(location.rpartition("/")[2] for location in locations)
        path = f"{parent}/{{{dir_names}}}/{subdir}".replace("`", "``")
        return f"SELECT {', '.join(columns)} FROM parquet.`{path}`"
    nulls = ", ".join(
        f"CAST(NULL AS {sql_type}) AS {name}" for name, sql_type in columns.items()
    )
    return f"SELECT {nulls} WHERE false"
