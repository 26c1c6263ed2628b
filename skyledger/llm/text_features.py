"""Language-independent document statistics used as input features for a quality model."""

import string

import numpy as np
import pyarrow as pa

from skyledger.llm.tokens import (
    Tokens,
    span_hashes,
    tokenise,
    utf8_bytes,
    window_hashes,
)

# Byte classes whose relative frequencies are used as features. All other bytes fall into one extra class.
_BYTE_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\n",
    ".",
    ",;:",
    "!?",
    "#*$%&@^~",
    "|\\/_=+",
    "<>{}[]",
    "\"'()-",
)
_CLASS_OF_BYTE = np.zeros(256, np.int32)
for _place, _members in enumerate(_BYTE_CLASSES, start=1):
    _CLASS_OF_BYTE[list(_members.encode())] = _place

_REPEAT_WIDTHS = (1, 2, 3, 5)
FEATURE_COUNT = len(_BYTE_CLASSES) + 1 + len(_REPEAT_WIDTHS) + 4

# High bits of each sort key reserved for the text index, so a single sort covers every text in a chunk.
_OWNER_BITS = 16


def _repeated_token_ratio(tokens: Tokens, *, adjacent: bool = False) -> np.ndarray:
    """Return the fraction of each text's tokens that repeat an earlier token (the previous one if `adjacent`)."""
    keys = (tokens.owners.view(np.uint64) << (64 - _OWNER_BITS)) | (
        tokens.hashes >> _OWNER_BITS
    )
    if not adjacent:
        keys.sort()
    text_indices = (keys[1:][keys[1:] == keys[:-1]] >> (64 - _OWNER_BITS)).view(
        np.int64
    )
    return np.bincount(text_indices, minlength=len(tokens.counts)) / np.maximum(
        tokens.counts, 1
    )


def _hash_lines(data: np.ndarray, offsets: np.ndarray) -> Tokens:
    newlines = np.flatnonzero(data == ord("\n"))
    starts = np.sort(np.append(offsets[:-1], newlines + 1))
    ends = np.sort(np.append(offsets[1:], newlines))
    starts, ends = starts[ends > starts], ends[ends > starts]
    return Tokens(span_hashes(data, starts, ends), np.searchsorted(starts, offsets))


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return `FEATURE_COUNT` features per text in a chunk: byte class and repeat ratios, word count and word length.

    Ratios are square-root transformed to spread out small values. Null or empty texts produce all zeros.
    """
    data, offsets = utf8_bytes(texts)
    byte_lengths = np.diff(offsets)
    num_classes = len(_BYTE_CLASSES) + 1
    flat_indices = np.repeat(
        np.arange(len(texts)) * num_classes, byte_lengths
    ) + _CLASS_OF_BYTE.take(data)
    byte_counts = np.bincount(flat_indices, minlength=len(texts) * num_classes).reshape(
        -1, num_classes
    )
    words = tokenise(texts)
    ratios = [
        byte_counts / np.maximum(byte_lengths, 1)[:, None],
        *(
            _repeated_token_ratio(window_hashes(words, width))
            for width in _REPEAT_WIDTHS
        ),
        _repeated_token_ratio(words, adjacent=True),
        _repeated_token_ratio(_hash_lines(data, offsets)),
    ]
    lengths = [words.counts, byte_lengths / np.maximum(words.counts, 1)]
    return np.column_stack([*map(np.sqrt, ratios), *map(np.log1p, lengths)]).astype(
        np.float32
    )
