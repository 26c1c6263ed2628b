"""Split Arrow batches of text into hashed tokens with NumPy, without creating a Python object per word."""

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import pairwise
from operator import or_
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Small enough for the working arrays to fit in the CPU cache. Each row adds a fixed overhead to its text size.
CHUNK_BYTES = 1 << 19
_ROW_BYTES = 64

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_PUNCTUATION_RANGES = (b"!/", b":@", b"[`", b"{~")


class Tokens(NamedTuple):
    """Token hashes for multiple texts in one flat array. Text `i` maps to `hashes[bounds[i] : bounds[i + 1]]`."""

    hashes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each token belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)


def iter_text_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about `CHUNK_BYTES` of `text` each."""
    for batch in filter(len, batches):
        end_offsets = np.cumsum(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy().astype(np.int64)
            + _ROW_BYTES
        )
        split_points = np.flatnonzero(np.diff(end_offsets // CHUNK_BYTES)) + 1
        for start, end in pairwise([0, *split_points, len(batch)]):
            yield batch.slice(start, end - start)


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and their offsets, treating nulls as empty strings."""
    texts = texts.fill_null("").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection in which every output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def combine_hashes(hash_arrays: Iterable[np.ndarray]) -> np.ndarray:
    """Combine hash arrays of the same shape element-wise. The result is order-sensitive."""
    combined = 0
    for hashes in hash_arrays:
        combined = (hashes + combined) * _GOLDEN_RATIO
    return mix64(combined)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each non-empty byte span, reading eight bytes at a time. Most spans need one read."""
    uint64_view = np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )

    def hash_blocks(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        content = uint64_view[offsets] & _LOW_BYTE_MASKS.take(remaining, mode="clip")
        return mix64(content + remaining.view(np.uint64) * _GOLDEN_RATIO)

    lengths = np.subtract(ends, starts, dtype=np.int64)
    hashes = hash_blocks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    num_extra_blocks = (lengths[long_spans] - 1) >> 3
    first_indices = np.cumsum(num_extra_blocks) - num_extra_blocks
    offsets = np.repeat(
        starts[long_spans] + 8 - 8 * first_indices, num_extra_blocks
    ) + 8 * np.arange(num_extra_blocks.sum())
    prefix_sums = np.cumsum(
        hash_blocks(offsets, np.repeat(ends[long_spans], num_extra_blocks) - offsets)
    )
    hashes[long_spans] += np.diff(
        prefix_sums[first_indices + num_extra_blocks - 1], prepend=np.uint64(0)
    )
    return hashes


def _is_punctuation(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII punctuation bytes. Unsigned wraparound lets one comparison check both ends of a range."""
    return reduce(
        or_, (data - first <= last - first for first, last in _PUNCTUATION_RANGES)
    )


def tokenise(texts: pa.Array, *, split_punctuation: bool = False) -> Tokens:
    """Lowercase ASCII letters, split on ASCII whitespace and hash the tokens.

    If `split_punctuation` is set, each ASCII punctuation character becomes a separate token.
    """
    data, offsets = utf8_bytes(pc.ascii_lower(texts))
    is_non_space = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    is_word_byte = (
        is_non_space & ~_is_punctuation(data) if split_punctuation else is_non_space
    )
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~(is_word_byte[:-1] & is_word_byte[1:])
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_non_space & is_boundary[:-1])
    ends = np.flatnonzero(is_non_space & is_boundary[1:]) + 1
    return Tokens(span_hashes(data, starts, ends), np.searchsorted(starts, offsets))


def window_hashes(tokens: Tokens, width: int) -> Tokens:
    """Hash each text's n-grams of `width` tokens. A shorter text produces one hash, or none if it has no tokens."""
    padding = width - 1
    padded = np.zeros(len(tokens.hashes) + padding * len(tokens.bounds), np.uint64)
    padded[np.arange(len(tokens.hashes)) + padding * tokens.owners] = tokens.hashes
    windows = combine_hashes(
        padded[step : len(padded) - padding + step] for step in range(width)
    )
    counts = np.maximum(tokens.counts - padding, tokens.counts > 0)
    offsets = np.append(0, np.cumsum(counts))
    shifts = tokens.bounds + padding * np.arange(len(offsets)) - offsets
    return Tokens(
        windows[np.arange(offsets[-1]) + np.repeat(shifts[:-1], counts)], offsets
    )


def to_list_array(
    values: np.ndarray, offsets: np.ndarray | None = None
) -> pa.ListArray:
    """Build an Arrow list array from the rows of a matrix, or from a vector split at `offsets`.

    uint64 values are reinterpreted as int64 because Spark has no unsigned integer types.
    """
    if offsets is None:
        offsets = np.arange(len(values) + 1) * values.shape[1]
    flat = values.ravel()
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32),
        flat.view(np.int64) if flat.dtype == np.uint64 else flat,
    )


def to_matrix(list_array: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert an Arrow list array to a matrix with one row per list. Every list must have `width` elements."""
    return pc.list_flatten(list_array).to_numpy().reshape(-1, width)
