"""Process whole texts with NumPy in size-bounded batches, and tokenize them into words."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8
from pyspark.sql.pandas.types import from_arrow_type

from ourives.llm.ragged import RaggedArray, run_starts

# Working memory is tens of times the slice size. This is a soft limit, as texts are never split.
SLICE_BYTES = 2**21


def byte_class(pattern: bytes) -> np.ndarray:
    """Build a boolean lookup table of the byte values that match `pattern`."""
    return np.array(
        [re.fullmatch(pattern, bytes([byte])) is not None for byte in range(256)]
    )


def in_class(data: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Compute `table[data]` for byte data, twice as fast as NumPy indexing."""
    return np.frombuffer(bytearray(data).translate(table.tobytes()), table.dtype)


# Word character classes. Both include all non-ASCII characters.
NON_SPACE = byte_class(rb"[^\x20\x09-\x0d]")
ALPHANUMERIC = byte_class(rb"[0-9A-Za-z\x80-\xff]")
# Spaces, quotes, dashes and similar marks from Latin-1 and the general and CJK punctuation blocks.
_TYPOGRAPHIC_MARKS = r"[\x{A0}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{3002}]"


def valid_text() -> Column:
    """Return the `text` column with invalid UTF-8 sequences replaced by U+FFFD."""
    return make_valid_utf8(col("text").cast("string")).alias("text")


def slice_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield non-empty slices of about `slice_bytes` of `text`, in order. Null text becomes empty."""
    for batch in batches:
        texts = batch["text"].fill_null("")
        batch = batch.set_column(batch.schema.get_field_index("text"), "text", texts)
        lengths = pc.binary_length(texts).to_numpy()
        starts = run_starts((np.cumsum(lengths) - lengths) // slice_bytes)
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: pa.DataType,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply `func` to slices of `text` as an Arrow UDF. It must return one value per text."""

    def apply(texts: pa.Array) -> pa.Array:
        batches = slice_batches([pa.record_batch({"text": texts})], slice_bytes)
        results = [func(batch["text"]).cast(return_type) for batch in batches]
        return pa.chunked_array(results, return_type).combine_chunks()

    return arrow_udf(apply, from_arrow_type(return_type))(valid_text())


def make_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.record_batch(fields).to_struct_array()


def hash_binaries(binaries: pa.Array) -> np.ndarray:
    """Compute 64-bit hashes that are deterministic across processes."""
    digests = map(xxhash.xxh3_64_intdigest, binaries.to_numpy(zero_copy_only=False))
    return np.fromiter(digests, np.uint64, len(binaries)).view(np.int64)


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words for a batch of texts, with ASCII letters lowercased.

    Attributes:
        vocabulary: The distinct words, as bytes.
        codes: Each text's words, as indices into `vocabulary`.
        starts: The byte offset of each word in the concatenated texts.
    """

    vocabulary: pa.Array
    codes: RaggedArray
    starts: np.ndarray

    def vocabulary_hashes(self) -> np.ndarray:
        return hash_binaries(self.vocabulary)

    def mapped(self, lookup_table: np.ndarray) -> RaggedArray:
        """Map each word to its entry in `lookup_table`, which is aligned with `vocabulary`."""
        return self.codes.with_values(lookup_table[self.codes.values])

    def hashes(self) -> RaggedArray:
        return self.mapped(self.vocabulary_hashes())


def split_words(texts: pa.Array, word_chars: np.ndarray) -> TokenizedTexts:
    """Tokenize texts into maximal runs of bytes in the `word_chars` class."""
    text_bytes = RaggedArray.of_bytes(pc.ascii_lower(texts))
    in_word = in_class(text_bytes.values, word_chars)
    continues_word = np.zeros(len(in_word) + 1, bool)
    np.logical_and(in_word[1:], in_word[:-1], out=continues_word[1:-1])
    continues_word[text_bytes.bounds] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    words = (
        RaggedArray.of_lengths(text_bytes.values[in_word], ends - starts)
        .to_binaries()
        .dictionary_encode()
    )
    codes = RaggedArray(
        words.indices.to_numpy(), np.searchsorted(starts, text_bytes.bounds)
    )
    return TokenizedTexts(words.dictionary, codes, starts)


def split_words_caseless(texts: pa.Array) -> TokenizedTexts:
    """Tokenize into Unicode-lowercased alphanumeric words, also splitting on typographic marks."""
    normalized = pc.replace_substring_regex(texts, _TYPOGRAPHIC_MARKS, " ")
    return split_words(pc.utf8_lower(normalized), ALPHANUMERIC)


def ngram_hashes(words: RaggedArray, n: int) -> RaggedArray:
    """Return a 64-bit hash of the n-gram starting at each word, truncated at the end of its text."""
    values = words.values.view(np.uint64)
    remaining = count_remaining_words(words)
    hashes = mix_hash(values)
    for offset in range(1, n):
        hashes[:-offset] += values[offset:] * (remaining[:-offset] > offset)
        hashes = mix_hash(hashes)
    return words.with_values(hashes.view(np.int64))


def count_remaining_words(words: RaggedArray) -> np.ndarray:
    """For each word, count the words remaining in its text, including itself."""
    return np.repeat(words.bounds[1:], words.lengths) - np.arange(len(words.values))


def mix_hash(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mix to unsigned 64-bit values, using the golden ratio multiplier."""
    values = values * np.uint64(0x9E3779B97F4A7C15)
    values ^= values >> np.uint64(32)
    return values
