"""Landing archives: tables of `file_name`, `arrived_at` and `file_text`, with one row per file.

An archive stores millions of small files in one Parquet table. It can be audited directly, or
restored to a folder and ingested.
"""

from __future__ import annotations

from collections.abc import Iterator
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession

from ourives.sources.file_names import escape_name
from ourives.storage import files
from ourives.storage.commits import read_parquet

SCHEMA = "file_name string, arrived_at timestamp_ntz, file_text string"


def read_archive(
    spark: SparkSession, data_dir: str, name: str = "landing_files"
) -> DataFrame:
    """Read the archive `<name>.parquet` from `data_dir`."""
    return read_parquet(spark, SCHEMA, [f"{data_dir}/{name}.parquet"])


def with_lines(archive: DataFrame) -> DataFrame:
    """Add `lines`: each file's non-blank lines, header first, without a byte order mark."""
    text = r"IF(startswith(file_text, '\uFEFF'), substr(file_text, 2), file_text)"
    lines = rf"split(replace({text}, '\r\n', '\n'), '\n')"
    return archive.selectExpr(
        "*", f"filter({lines}, line -> trim(line) != '') AS lines"
    )


def restore_files(archive: DataFrame, folder: str, *, overwrite: bool = False) -> None:
    """Write the archived files into `folder` from the executors, byte for byte.

    Each file is written atomically, and task retries are idempotent. Existing files are skipped
    unless `overwrite` is set. File names that Spark cannot handle are escaped, and ingestion
    records the original names.
    """
    spark = archive.sparkSession
    files.make_folder(spark, folder)
    uri = files.as_uri(spark, folder).replace("s3a://", "s3://", 1)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, path = FileSystem.from_uri(uri)
        for batch in batches:
            for name, text in zip(batch["file_name"].to_pylist(), batch["file_text"]):
                if "/" in name or name in ("", ".", ".."):
                    raise ValueError(f"{name!r} is not the base name of a file")
                dest_path = f"{path}/{escape_name(name)}"
                temp_path = f"{path}/_draft-{uuid4().hex}"
                if (
                    overwrite
                    or file_system.get_file_info(dest_path).type == FileType.NotFound
                ):
                    with file_system.open_output_stream(
                        temp_path, compression=None
                    ) as stream:
                        stream.write(text.as_buffer())
                    file_system.move(temp_path, dest_path)
            yield batch.select(["file_name"])

    restored = archive.select("file_name", "file_text").mapInArrow(
        write_partition, "file_name string"
    )
    restored.write.format("noop").mode("append").save()
