"""Byte- and word-level operations on batches of texts stored as flat UTF-8 arrays."""

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from wildledger.llm.arrays import counts_to_offsets, concat_ranges, mix64

SPACE = 0x20

# Translation table that maps ASCII whitespace (tab through carriage return) to spaces.
WHITESPACE_TO_SPACE = bytes.maketrans(b"\t\n\v\f\r", b"     ")


def as_binary(column: pa.Array | pa.ChunkedArray) -> pa.BinaryArray:
    """Convert a string or binary column to a contiguous binary array, replacing nulls with empty values."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.cast(pa.binary()).fill_null(b"")


def flatten_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and their offsets."""
    column = as_binary(column)
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(
        offsets, np.int32, len(column) + 1, 4 * column.offset
    ).astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array from bytes and offsets. This is the inverse of ``flatten_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def iter_slices(data: bytes, starts: np.ndarray, ends: np.ndarray) -> Iterator[bytes]:
    """Iterate lazily over slices of ``data``, which may overlap."""
    return (data[start:end] for start, end in zip(starts.data, ends.data))


def hash_slices(
    data: bytes, starts: np.ndarray, ends: np.ndarray, seed: int = 0
) -> np.ndarray:
    """Return the XXH64 hash of each slice of ``data``."""
    return np.fromiter(
        map(xxhash.xxh64_intdigest, iter_slices(data, starts, ends), repeat(seed)),
        np.uint64,
        len(starts),
    )


class WordBatch:
    """A batch of texts split into words on spaces, after applying ``translation_table`` to every byte.

    ``data`` holds the translated texts at offsets ``text_starts``, each followed by a space. Word ``i`` is
    ``data[starts[i]:ends[i]]``, and text ``t`` has ``counts[t]`` words starting at word index ``offsets[t]``.
    """

    def __init__(
        self,
        column: pa.Array | pa.ChunkedArray,
        translation_table: bytes = WHITESPACE_TO_SPACE,
    ):
        data, self.text_starts = flatten_bytes(
            pc.binary_join_element_wise(as_binary(column), b"", b" ")
        )
        self.data = np.frombuffer(data.tobytes().translate(translation_table), np.uint8)
        boundaries = np.flatnonzero(np.diff(self.data != SPACE, prepend=False))
        self.starts = boundaries[0::2]
        self.ends = boundaries[1::2]
        self.offsets = np.searchsorted(boundaries, self.text_starts) // 2
        self.counts = np.diff(self.offsets)

    def joined(self) -> tuple[np.ndarray, np.ndarray]:
        """Return all words concatenated, each followed by one space, and their offsets in the result."""
        keep = self.data != SPACE
        keep[self.ends] = True
        return self.data[keep], counts_to_offsets(self.ends - self.starts + 1)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed in 8-byte chunks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=1)
        n_chunks = (self.ends - self.starts + 7) >> 3
        offsets_in_word = 8 * concat_ranges(0, n_chunks)
        chunk_starts = np.repeat(self.starts, n_chunks) + offsets_in_word
        excess_bits = 8 * np.maximum(
            chunk_starts + 8 - np.repeat(self.ends, n_chunks), 0
        )
        chunk_hashes = mix64(
            (uint64_view[chunk_starts] << excess_bits.view(np.uint64))
            + offsets_in_word.view(np.uint64)
        )
        return np.diff(
            np.cumsum(chunk_hashes)[np.cumsum(n_chunks) - 1], prepend=np.uint64(0)
        )

    def codes(self) -> np.ndarray:
        """Dictionary-encode the words. Codes are only comparable within this batch."""
        return binary_array(*self.joined()).dictionary_encode().indices.to_numpy()

    def spell(self, starts: np.ndarray, ends: np.ndarray) -> Iterator[bytes]:
        """Return each word range as space-joined bytes, which are equal if and only if the words are."""
        joined, offsets = self.joined()
        return iter_slices(joined.tobytes(), offsets[starts], offsets[ends] - 1)


class ByteBatch:
    """The byte-level counterpart of ``WordBatch``, for code that works on either words or bytes."""

    def __init__(self, column: pa.Array | pa.ChunkedArray):
        self.data, self.offsets = flatten_bytes(column)
        self.counts = np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        return self.data

    def codes(self) -> np.ndarray:
        return self.data

    def spell(self, starts: np.ndarray, ends: np.ndarray) -> Iterator[bytes]:
        return iter_slices(self.data.tobytes(), starts, ends)


def remove_spans(
    column: pa.Array | pa.ChunkedArray,
    text_idx: np.ndarray,
    start: np.ndarray,
    end: np.ndarray,
) -> pa.Array:
    """Return the texts as bytes with the given byte spans removed. Spans must be disjoint and sorted by text and start."""
    data, offsets = flatten_bytes(column)
    boundaries = np.column_stack(
        [offsets[text_idx] + start, offsets[text_idx] + end]
    ).ravel()
    segment_lengths = np.diff(boundaries, prepend=0, append=len(data))
    output_sizes = np.diff(offsets)
    np.subtract.at(output_sizes, text_idx, end - start)
    return binary_array(
        data[np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)],
        counts_to_offsets(output_sizes),
    )
