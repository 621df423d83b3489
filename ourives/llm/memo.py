"""Fixed-memory memoization for functions of byte strings, with no per-entry Python objects."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ourives.llm.ragged import RaggedArray
from ourives.llm.text import hash_binaries

_SLOTS_PER_ENTRY = 4
_BYTES_PER_ENTRY = 24


class MemoCache:
    """Direct-mapped cache for binary keys that runs `compute` only on cache misses.

    Each key hashes to one slot, which points to the entry most recently stored there. A hit
    requires the stored key to match exactly, so collisions cause recomputation but never incorrect
    results. The cache is cleared when full.
    """

    def __init__(self, compute: Callable[[pa.Array], pa.Array], capacity: int) -> None:
        self._compute = compute
        self._slots = np.zeros(_SLOTS_PER_ENTRY * capacity, np.int32)
        self._keys = _BinaryBuffer(capacity)
        self._values = _BinaryBuffer(capacity)

    def __call__(self, keys: pa.Array) -> pa.Array:
        slots = hash_binaries(keys) % len(self._slots)
        indices = self._slots[slots]
        cached_keys = self._keys.take(
            pa.array(indices, mask=indices >= self._keys.count)
        )
        is_hit = (
            pc.equal(cached_keys, keys).fill_null(False).to_numpy(zero_copy_only=False)
        )
        new_keys = keys.filter(~is_hit)
        new_values = self._compute(new_keys)
        values = pa.concat_arrays([new_values, self._values.take(indices[is_hit])])
        self._store(
            slots[~is_hit],
            RaggedArray.of_bytes(new_keys),
            RaggedArray.of_bytes(new_values),
        )
        return values.take(
            np.where(is_hit, len(new_keys) + is_hit.cumsum(), (~is_hit).cumsum()) - 1
        )

    def _store(self, slots: np.ndarray, keys: RaggedArray, values: RaggedArray) -> None:
        if self._keys.has_room(keys) and self._values.has_room(values):
            self._slots[slots] = self._keys.count + np.arange(len(slots))
            self._keys.append(keys)
            self._values.append(values)
        else:
            self._keys.count = self._values.count = 0


class _BinaryBuffer:
    """Preallocated append buffer for up to `capacity` byte strings."""

    def __init__(self, capacity: int) -> None:
        self.count = 0
        self._data = np.empty(_BYTES_PER_ENTRY * capacity, np.uint8)
        self._bounds = np.zeros(capacity + 1, np.int64)

    def has_room(self, rows: RaggedArray) -> bool:
        free_bytes = len(self._data) - self._bounds[self.count]
        return (
            self.count + len(rows) < len(self._bounds)
            and len(rows.values) <= free_bytes
        )

    def append(self, rows: RaggedArray) -> None:
        start = self._bounds[self.count]
        self._data[start : start + len(rows.values)] = rows.values
        self._bounds[self.count : self.count + len(rows) + 1] = start + rows.bounds
        self.count += len(rows)

    def take(self, indices: np.ndarray | pa.Array) -> pa.Array:
        return (
            RaggedArray(self._data, self._bounds[: self.count + 1])
            .to_binaries()
            .take(indices)
        )
