"""Parquet storage for a tokenized corpus, with selective reads of tokens and metadata.

`<folder>/tokens` has one sorted file per `doc_id` range, with token ids in a list column. Pages are
small and indexed, so a filter on `doc_id` or a token range decodes only the pages it needs, and a
read without `ids` skips the token data. Offsets are relative to each file, so all files can be
written in one pass. `<folder>/shards` is written last and records each file's global start offset.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, spark_partition_id, struct, xxhash64

from ourives.llm.corpus import broadcast_if_small, select_id_and_text
from ourives.llm.ragged import RaggedArray
from ourives.llm.text import slice_batches
from ourives.llm.tokens import ID_TYPE, shared_encoder
from ourives.operators.frames import summarize
from ourives.operators.ordering import with_running_total
from ourives.storage.files import escape_glob

_TOKEN_SCHEMA = (
    "doc_id bigint, shard int, offset bigint, n_tokens bigint, ids array<int>"
)
_SHARD_SCHEMA = "shard int, shard_start bigint, shard_end bigint"


@dataclass(frozen=True)
class StorageLayout:
    """Parquet encoding, row group and page settings for the token files.

    Attributes:
        encoding: Token id encoding, `dictionary` or `delta`. Ascending metadata always uses `delta`.
        row_group_bytes: Target size of a row group, the unit of read parallelism.
        page_bytes: With `page_rows`, limits the size of a page, the unit of data skipping.
    """

    encoding: str = "dictionary"
    row_group_bytes: int = 32 * 2**20
    page_bytes: int = 256 * 2**10
    page_rows: int = 256

    def writer_options(self) -> dict[str, object]:
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(f"ids cannot be encoded as {self.encoding!r}")
        return {
            "compression": "zstd",
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#ids.list.element": self.encoding == "dictionary",
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            # Document lengths vary too much for the writer to estimate when to check the page size.
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": 16,
        }


@dataclass(frozen=True)
class TokenStore:
    """Reads and writes token files in `folder`, on any file system accessible to Spark."""

    spark: SparkSession
    folder: str

    def write(
        self,
        docs: DataFrame,
        tokenizer_path: str,
        *,
        end_id: int = 0,
        layout: StorageLayout = StorageLayout(),
    ) -> None:
        """Tokenize `docs` and write the rows in `doc_id` order. The folder must be new.

        Null or empty texts produce only `end_id`, and texts are never truncated. Null ids sort
        first. Duplicate rows are kept, and rows with the same id are ordered by text hash. Other
        columns are ignored. Empty input produces an empty store.
        """
        encode = shared_encoder(self.spark, tokenizer_path, end_id)

        def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            token_offset = 0
            for batch in slice_batches(batches):
                ids = encode(batch["text"])
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "shard": batch["shard"],
                        "offset": token_offset + ids.bounds[:-1],
                        "n_tokens": ids.lengths,
                        "ids": ids.to_lists(),
                    }
                )
                token_offset += len(ids.values)

        sort_keys = ["doc_id", xxhash64("text")]
        input_docs = docs.selectExpr("bigint(doc_id) AS doc_id", "text")
        sorted_docs = input_docs.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        sharded_docs = select_id_and_text(sorted_docs).withColumn(
            "shard", spark_partition_id()
        )
        tokens = sharded_docs.mapInArrow(encode_shard, _TOKEN_SCHEMA)
        tokens.write.options(**layout.writer_options()).parquet(f"{self.folder}/tokens")

        shard_sizes = summarize(
            self._table("tokens", _TOKEN_SCHEMA), ["shard"], "sum(n_tokens) AS size"
        )
        shard_ends = with_running_total(shard_sizes, ["shard"], "size", "shard_end")
        shards = shard_ends.selectExpr(
            "shard", "shard_end - size AS shard_start", "shard_end"
        )
        shards.write.parquet(f"{self.folder}/shards")

    def read(self) -> DataFrame:
        """Return `doc_id`, `start` (global token offset), `n_tokens` and `ids` per document."""
        return self._with_starts(self._table("tokens", _TOKEN_SCHEMA))

    def read_range(self, start: int, end: int) -> DataFrame:
        """Like `read`, but only for documents that overlap the global token range `start:end`."""
        overlapping_shards = self._table("shards", _SHARD_SCHEMA).where(
            (col("shard_end") > start) & (col("shard_start") < end)
        )
        shard_position = struct("shard", "shard_start")
        first, last = overlapping_shards.agg(
            F.min(shard_position), F.max(shard_position)
        ).first()
        if first is None or start >= end:
            return self.read().limit(0)
        tokens = self._table("tokens", _TOKEN_SCHEMA)
        start_candidates = tokens.where(
            f"shard = {first.shard} AND offset <= {start - first.shard_start}"
        )
        (first_doc_offset,) = start_candidates.agg(F.max("offset")).first()
        return self._with_starts(
            tokens.where(f"shard BETWEEN {first.shard} AND {last.shard}")
            .where(f"shard > {first.shard} OR offset >= {first_doc_offset}")
            .where(f"shard < {last.shard} OR offset < {end - last.shard_start}")
        )

    def _with_starts(self, tokens: DataFrame) -> DataFrame:
        joined = tokens.join(
            broadcast_if_small(self._table("shards", _SHARD_SCHEMA)), "shard"
        )
        return joined.selectExpr(
            "doc_id", "shard_start + offset AS start", "n_tokens", "ids"
        )

    def _table(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            escape_glob(f"{self.folder}/{name}")
        )


def ids_crc32(column: str) -> Column:
    """Compute the CRC-32 of each token id list, serialized as little-endian 32-bit integers."""

    def compute_checksums(id_lists: pa.Array) -> pa.Array:
        rows = RaggedArray.of_lists(id_lists)
        return pa.array(
            [zlib.crc32(ids.astype(ID_TYPE, copy=False)) for ids in rows], pa.int64()
        )

    return arrow_udf(compute_checksums, "bigint")(column)
