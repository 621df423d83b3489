"""Pack documents into fixed-capacity training sequences, splitting only those that are too long.

Spark computes a histogram of chunk lengths, which is all `packing_plan` needs to decide how many
sequences get each combination of lengths. Spark then numbers the chunks in length order and maps
each row number to a slot in the plan. Packing is therefore global and independent of partitioning.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, crc32, struct

from ourives.llm.corpus import select_id_and_text
from ourives.llm.packing_plan import SequenceBatch, plan_sequences
from ourives.llm.ragged import RaggedArray, concat_ranges
from ourives.llm.text import slice_batches
from ourives.llm.tokens import shared_encoder
from ourives.operators.frames import summarize
from ourives.operators.ordering import with_row_number
from ourives.storage.scratch import materialize

CAPACITY = 2048


def chunk_documents(
    docs: DataFrame, tokenizer: str, *, capacity: int = CAPACITY, end_id: int = 0
) -> DataFrame:
    """Tokenize each row and split it into chunks of `capacity` tokens. The first may be shorter.

    Returns `doc_id`, `piece` (0-based chunk index), `start` (token offset in the document),
    `length` and `ids` (little-endian 32-bit integers). Null or empty text yields one chunk
    containing `end_id`. Duplicate rows and rows with a null id are chunked like any other. Other
    columns are ignored.
    """
    encode = shared_encoder(docs.sparkSession, tokenizer, end_id)

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            token_ids = encode(batch["text"])
            chunk_counts = -(-token_ids.lengths // capacity)
            row_idx = np.repeat(np.arange(len(token_ids)), chunk_counts)
            chunk_idx = concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
            ends = (
                token_ids.lengths[row_idx]
                - (chunk_counts[row_idx] - 1 - chunk_idx) * capacity
            )
            starts = np.maximum(ends - capacity, 0)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_idx),
                    "piece": chunk_idx.astype(np.int32),
                    "start": starts,
                    "length": ends - starts,
                    "ids": RaggedArray.of_lengths(
                        token_ids.values, ends - starts
                    ).to_binaries(),
                }
            )

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return select_id_and_text(docs).mapInArrow(chunk_batches, schema)


def pack_chunks(
    chunks: DataFrame,
    *,
    capacity: int = CAPACITY,
    small_share: float = 1 / 3,
    groups: int = 512,
) -> DataFrame:
    """Add `sequence_id` and `offset`, both contiguous from 0, to the output of `chunk_documents`.

    Only `doc_id`, `piece` and `length` are required. Other columns are carried through the shuffle,
    so drop `ids` if you only need the layout. Chunks of equal length are assigned in `doc_id` and
    `piece` order. Duplicate rows each get their own slot, and empty input yields no sequences.

    Args:
        small_share: Chunks up to this fraction of the capacity count as small and fill the gaps.
        groups: Number of size groups that large chunks are rounded into. More waste less space.
    """
    chunks = materialize(chunks.drop("sequence_id", "offset"))
    valid_length_expr = f"IF(length BETWEEN 1 AND {capacity}, length, NULL)"
    histogram = dict(summarize(chunks, [valid_length_expr], "count(*)").collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length between 1 and {capacity}"
        )
    plan = plan_sequences(histogram, capacity, small_share, groups)
    slots = chunks.sparkSession.createDataFrame(_slots(plan))

    rows = chunks.select("length", "doc_id", "piece", struct("*").alias("row"))
    numbered = with_row_number(rows, ["length", "doc_id", "piece"], "number")
    # Safe to broadcast: the plan has a few slot ranges per length, regardless of the chunk count.
    packed_chunks = numbered.join(broadcast(slots), "length").where(
        "number BETWEEN first AND last"
    )
    return packed_chunks.selectExpr(
        "row.*",
        "first_sequence + (number - first) DIV each AS sequence_id",
        "first_offset + (number - first) % each * length AS offset",
    )


def packing_layout(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Chunk and pack all rows, replacing `ids` with `ids_crc32` to avoid shuffling token ids."""
    chunks = chunk_documents(docs, tokenizer).withColumn("ids_crc32", crc32("ids"))
    return pack_chunks(chunks.drop("ids"))


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Return one row per sequence with `ids`, plus `doc_ids` and `offsets` for attention masks."""
    parts_expr = "sort_array(collect_list(struct(offset, doc_id, ids))) AS parts"
    return summarize(packed_chunks, ["sequence_id"], parts_expr).selectExpr(
        "sequence_id",
        "aggregate(parts.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
        "parts.doc_id AS doc_ids",
        "parts.offset AS offsets",
    )


def _slots(plan: Sequence[SequenceBatch]) -> pa.Table:
    """Build the lookup table that maps chunk row numbers to sequence slots.

    Chunks `first` to `last` fill consecutive sequences starting at `first_sequence`, with `each`
    chunks per sequence.
    """
    rows, sequence_id = [], 0
    for batch in plan:
        offset = 0
        for length, per_sequence in batch.contents:
            rows.append(
                (
                    length,
                    sequence_id,
                    offset,
                    per_sequence,
                    per_sequence * batch.sequences,
                )
            )
            offset += length * per_sequence
        sequence_id += batch.sequences
    length, sequence_id, offset, per_sequence, count = (
        np.array(sorted(rows), np.int64).reshape(-1, 5).T
    )
    return pa.table(
        {
            "length": length,
            "first": np.cumsum(count) - count + 1,
            "last": np.cumsum(count),
            "first_sequence": sequence_id,
            "first_offset": offset,
            "each": per_sequence,
        }
    )
