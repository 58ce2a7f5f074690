"""Cache the token ids of short byte strings, with vectorized batch lookups."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from tallyhouse.llm.tasks import slices_of

# Binary layout of token ids: little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

# Callback that returns the packed token ids for cache misses.
Encode = Callable[[pa.Array], pa.LargeBinaryArray]

_KEY_BYTES = 24
# Bit masks, indexed by piece length, that select a piece's bytes from the three 64-bit key words.
_KEY_MASKS = (np.tri(_KEY_BYTES + 1, _KEY_BYTES, -1, np.uint8) * 0xFF).view(np.uint64)
_HASH_MULTIPLIERS = np.uint64(
    [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9]
)
_LENGTH_BITS = 8
_PIECES_PER_BATCH = 1 << 17


class WordCache:
    """A direct-mapped cache from text pieces to token ids.

    Each slot stores an entry index and the piece's full bytes, so hash collisions never cause false hits.
    Token ids are stored contiguously in one array, and the cache is reset when that array is full.
    Pieces longer than 24 bytes are re-encoded in every batch that contains them.
    """

    def __init__(self, slot_bits: int):
        self._slot_bits = slot_bits
        self._start_afresh(0)

    def ids_of(
        self, data: bytes, offsets: np.ndarray, encode: Encode
    ) -> tuple[np.ndarray, np.ndarray]:
        """Split ``data`` at ``offsets``; return the concatenated token ids and the token count before each offset."""
        id_batches = [np.empty(0, ID_TYPE)]
        token_offsets = [np.zeros(1, np.int64)]
        for start in range(0, len(offsets) - 1, _PIECES_PER_BATCH):
            bounds = offsets[start : start + _PIECES_PER_BATCH + 1]
            ids, cumulative_counts = self._look_up(
                data[bounds[0] : bounds[-1]], bounds - bounds[0], encode
            )
            id_batches.append(ids)
            token_offsets.append(cumulative_counts[1:] + token_offsets[-1][-1])
        return np.concatenate(id_batches), np.concatenate(token_offsets)

    def _look_up(
        self, data: bytes, offsets: np.ndarray, encode: Encode
    ) -> tuple[np.ndarray, np.ndarray]:
        # Normalisation at most triples the text length, and each token covers at least one byte.
        headroom = 4 * len(data)
        used = max(self._entries, self._ends[self._entries] // ID_TYPE.itemsize)
        if used + headroom >= len(self._ends):
            self._start_afresh(headroom)
        lengths = np.diff(offsets).view(np.uint64)
        sliding_windows = np.ndarray(
            len(data) + 1, f"V{_KEY_BYTES}", data + bytes(_KEY_BYTES), strides=1
        )
        keys = (
            sliding_windows[offsets[:-1]]
            .view(np.uint64)
            .reshape(-1, len(_HASH_MULTIPLIERS))
        )
        keys &= _KEY_MASKS.take(lengths.view(np.int64), axis=0, mode="clip")
        slots = (keys @ _HASH_MULTIPLIERS >> (64 - self._slot_bits)).view(np.int64)

        cached = self._slots.take(slots, axis=0)
        is_hit = (cached[:, -1] & ((1 << _LENGTH_BITS) - 1)) == lengths
        for word_index in range(len(_HASH_MULTIPLIERS)):
            is_hit &= cached[:, word_index] == keys[:, word_index]
        entries = cached[:, -1] >> _LENGTH_BITS
        misses = np.flatnonzero(~is_hit)

        uncached = slices_of(data, offsets).take(misses).dictionary_encode()
        entries[misses] = (
            self._append(encode(uncached.dictionary)) + uncached.indices.to_numpy()
        )
        inserts = misses[lengths[misses] <= _KEY_BYTES]
        inserts = inserts[np.unique(slots[inserts], return_index=True)[1]]
        self._slots[slots[inserts]] = np.column_stack(
            [keys[inserts], entries[inserts] << _LENGTH_BITS | lengths[inserts]]
        )

        packed, byte_offsets = _get_data_and_offsets(
            slices_of(self._ids, self._ends[: self._entries + 1]).take(entries)
        )
        return packed.view(ID_TYPE), byte_offsets // ID_TYPE.itemsize

    def _append(self, encoded: pa.LargeBinaryArray) -> int:
        """Append new entries and return the index of the first one."""
        (packed, offsets), start, used_bytes = (
            _get_data_and_offsets(encoded),
            self._entries,
            self._ends[self._entries],
        )
        self._ids[used_bytes : used_bytes + len(packed)] = packed
        self._ends[start : start + len(offsets)] = used_bytes + offsets
        self._entries += len(encoded)
        return start

    def _start_afresh(self, headroom: int) -> None:
        """Reset the cache. The new buffers only consume physical memory as they are written to."""
        capacity = (8 << self._slot_bits) + headroom
        self._slots = np.zeros(
            (1 << self._slot_bits, len(_HASH_MULTIPLIERS) + 1), np.uint64
        )
        self._ids = np.empty(capacity * ID_TYPE.itemsize, np.uint8)
        self._ends, self._entries = np.zeros(capacity + 1, np.int64), 0


def _get_data_and_offsets(values: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(values) + 1)
    return np.frombuffer(data_buffer, np.uint8, offsets[-1]), offsets
