"""Encode texts to token ids using a Hugging Face `tokenizers` file.

Byte-level BPE never merges across word boundaries, and words repeat heavily within a corpus.
Texts are therefore split at safe boundaries, and each worker caches the encoded pieces and calls
the tokenizer only on cache misses. The result is identical to encoding the whole text. Other
tokenizer types encode texts without splitting.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from ourives.llm.memo import MemoCache
from ourives.llm.ragged import RaggedArray, run_starts
from ourives.llm.text import byte_class, in_class

ID_TYPE = np.dtype("<i4")

_MAX_CACHED_PIECES = 1_500_000
_PIECES_PER_STRING = 32
_BYTES_PER_CALL = 2**15

_DELIMITER = byte_class(rb"[ \n.,]")
_LETTER = byte_class(rb"[A-Za-z]")
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_MAY_BE_SPACE = byte_class(rb"[\xc2\x80\x81\x9a\xa0]")


def default_tokenizer_path() -> str:
    """Return the path of the byte-level BPE tokenizer file in TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def shared_encoder(
    spark: SparkSession, path: str, end_id: int
) -> Callable[[pa.Array], RaggedArray]:
    """Wrap `Encoder.encode` for use on executors. Only the driver needs the tokenizer file."""
    broadcast_state = spark.sparkContext.broadcast(
        {"definition": Path(path).read_text(encoding="utf-8")}
    )

    def encode(texts: pa.Array) -> RaggedArray:
        # Workers reuse broadcast values across tasks, so the encoder's cache is reused too.
        state = broadcast_state.value
        if "encoder" not in state:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            state["encoder"] = Encoder(state["definition"], end_id)
        return state["encoder"].encode(texts)

    return encode


class Encoder:
    """Encodes texts without special tokens, padding or truncation, appending `end_id` to each."""

    def __init__(
        self, definition: str, end_id: int, memory: int = _MAX_CACHED_PIECES
    ) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._can_cut = _respects_word_boundaries(json.loads(definition))
        self._end_id = end_id
        self._ids_of = MemoCache(self._encode_new, memory)
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def encode(self, texts: pa.Array) -> RaggedArray:
        text_bytes = RaggedArray.of_bytes(texts)
        ids = (
            self._by_pieces(text_bytes)
            if self._can_cut
            else self._ask_library(text_bytes)
        )
        terminated_ids = np.insert(ids.values, ids.bounds[1:], self._end_id)
        return RaggedArray(terminated_ids, ids.bounds + np.arange(len(ids.bounds)))

    def _by_pieces(self, text_bytes: RaggedArray) -> RaggedArray:
        is_boundary = _word_boundaries(text_bytes.values)
        is_boundary[text_bytes.bounds] = True
        split_points = np.flatnonzero(is_boundary)
        pieces = (
            RaggedArray(text_bytes.values, split_points)
            .to_binaries()
            .dictionary_encode()
        )
        encoded = RaggedArray.of_bytes(
            self._ids_of(pieces.dictionary).take(pieces.indices)
        )
        bounds = (
            encoded.bounds[np.searchsorted(split_points, text_bytes.bounds)]
            // ID_TYPE.itemsize
        )
        return RaggedArray(encoded.values.view(ID_TYPE), bounds)

    def _encode_new(self, pieces: pa.Array) -> pa.Array:
        """Encode uncached pieces, joining them at word boundaries to reduce per-string overhead."""
        piece_bytes = RaggedArray.of_bytes(pieces)
        should_split = ~_word_boundaries(piece_bytes.values)[piece_bytes.bounds]
        should_split[::_PIECES_PER_STRING] = True
        ids = self._ask_library(
            RaggedArray(piece_bytes.values, piece_bytes.bounds[should_split])
        ).values
        bounds = np.searchsorted(
            np.cumsum(self._token_bytes[ids]), piece_bytes.bounds, "right"
        )
        return RaggedArray(ids, bounds).to_binaries()

    def _ask_library(self, text_bytes: RaggedArray) -> RaggedArray:
        strings = text_bytes.to_binaries().cast(pa.large_string())
        batch_starts = run_starts(text_bytes.bounds[:-1] // _BYTES_PER_CALL).tolist()
        ids, lengths = [np.empty(0, ID_TYPE)], []
        for start, end in zip(batch_starts, [*batch_starts[1:], len(text_bytes)]):
            batch = strings[start:end].to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            batch_ids = [encoding.ids for encoding in encodings]
            ids.append(np.fromiter(chain.from_iterable(batch_ids), ID_TYPE))
            lengths += map(len, batch_ids)
        return RaggedArray.of_lengths(np.concatenate(ids), lengths)


def _word_boundaries(data: np.ndarray) -> np.ndarray:
    """Mark split points before a space or newline after non-whitespace, or `.,` after a letter."""
    positions = np.flatnonzero(in_class(data[2:], _DELIMITER)) + 2
    current = data[positions]
    previous = data[positions - 1]
    after_space = (previous <= ord(" ")) | (
        (previous >= 0x80) & _MAY_BE_SPACE[data[positions - 2]]
    )
    boundaries = np.zeros(len(data) + 1, bool)
    boundaries[positions] = _LETTER[previous] | ((current <= ord(" ")) & ~after_space)
    return boundaries


def _respects_word_boundaries(definition: dict) -> bool:
    """Return whether this is a plain byte-level BPE, where each token character is one byte."""
    model = definition["model"]
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    return (
        definition.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ["dropout", "continuing_subword_prefix", "end_of_word_suffix"],
            )
        )
        and model["vocab"].keys() >= set(ByteLevel.alphabet())
        and not any(
            any(map(token.get, ["lstrip", "rstrip", "single_word"]))
            or re.search(r"[^!-~]|[.,]", token["content"])
            for token in definition.get("added_tokens", [])
        )
    )
