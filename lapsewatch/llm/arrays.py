"""NumPy and Arrow helpers for batches of texts concatenated into one flat array."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

ArrowColumn = pa.Array | pa.ChunkedArray

# The odd 64-bit constants of the SplitMix64 generator.
GOLDEN = 0x9E3779B97F4A7C15
_FIRST_MIXER = 0xBF58476D1CE4E5B9
_SECOND_MIXER = 0x94D049BB133111EB


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values uniformly with the SplitMix64 finalizer, which is bijective."""
    values = (values ^ (values >> 30)) * _FIRST_MIXER
    values = (values ^ (values >> 27)) * _SECOND_MIXER
    return values ^ (values >> 31)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous segment, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for every start and size pair."""
    offsets = sizes_to_offsets(sizes)
    indices = np.repeat(starts - offsets[:-1], sizes)
    indices += np.arange(offsets[-1])
    return indices


def segment_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the sizes of contiguous segments."""
    return np.repeat(np.arange(len(sizes)), sizes)


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    is_boundary = np.empty(len(values) + 1, bool)
    is_boundary[0] = is_boundary[-1] = True
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    return is_boundary.nonzero()[0]


class Groups:
    """Array elements grouped by value, in ascending order."""

    def __init__(self, values: np.ndarray):
        self.order = np.argsort(values)
        sorted_values = values[self.order]
        offsets = run_offsets(sorted_values)
        self._starts = offsets[:-1]
        self.sizes = np.diff(offsets)
        self.keys = sorted_values[self._starts]

    def reduce(self, ufunc: np.ufunc, element_values: np.ndarray) -> np.ndarray:
        return ufunc.reduceat(element_values[self.order], self._starts)

    def spread(self, group_values: np.ndarray) -> np.ndarray:
        element_values = np.empty(len(self.order), group_values.dtype)
        element_values[self.order] = np.repeat(group_values, self.sizes)
        return element_values


def pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the raw bytes of each segment of ``values`` into one binary value."""
    offset_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data_buffer = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offset_buffer, data_buffer]
    )


def unpack_binary(
    column: ArrowColumn, dtype: np.dtype | type
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary or string column into a flat array and per-row element counts."""
    values = np.frombuffer(b"".join(column.cast(pa.binary()).to_pylist()), dtype)
    return values, np.asarray(pc.binary_length(column), np.int64) // values.itemsize


def to_list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


@dataclass(frozen=True)
class TokenizedTexts:
    """Texts split on ASCII whitespace and dictionary-encoded.

    ``codes`` indexes into the vocabulary ``distinct``, and ``counts`` holds each text's word count.
    """

    distinct: list[bytes]
    codes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: ArrowColumn) -> TokenizedTexts:
        if isinstance(texts, pa.ChunkedArray):
            texts = texts.combine_chunks()
        trimmed = pc.ascii_trim_whitespace(texts)
        is_nonempty = np.asarray(pc.binary_length(trimmed)) > 0
        words = pc.ascii_split_whitespace(trimmed.filter(is_nonempty))
        counts = np.zeros(len(texts), np.int64)
        counts[is_nonempty] = words.value_lengths()
        encoded = words.flatten().dictionary_encode()
        vocabulary = (
            encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False).tolist()
        )
        return cls(vocabulary, encoded.indices.to_numpy(), counts)

    def with_ends(self) -> TokenizedTexts:
        """Return a copy with each text terminated by the empty token, which no text contains."""
        codes = np.insert(self.codes, np.cumsum(self.counts), len(self.distinct))
        return TokenizedTexts([*self.distinct, b""], codes, self.counts + 1)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word."""
        digests = map(xxhash.xxh3_64_intdigest, self.distinct)
        return np.fromiter(digests, np.uint64, len(self.distinct))
