"""b-bit MinHash (Li and König, 2010): compact signatures for estimating the Jaccard similarity of two texts."""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from skyledger.llm.tokens import Tokens, combine_hashes, mix64, tokenise, window_hashes

_SAFETY_MARGIN_STDDEVS = 5


@dataclass(frozen=True)
class MinHash:
    """Texts are near duplicates if their sets of word shingles have a Jaccard similarity of `min_percent` or more.

    A signature stores the lowest `bits` bits of each of `hashes` MinHash values. LSH bands use as many rows as possible
    while keeping the false negative probability for a pair exactly at the threshold at or below `max_miss`.
    """

    shingle_words: int = 5
    min_percent: int = 80
    hashes: int = 256
    bits: int = 2
    max_miss: float = 1e-5

    def __post_init__(self) -> None:
        if (
            self.hashes % 64
            or self.shingle_words < 1
            or not 0 < self.min_percent <= 100
        ):
            raise ValueError(
                "hashes must be a multiple of 64, shingle_words positive and min_percent from 1 to 100"
            )

    @property
    def band_rows(self) -> int:
        def false_negative_rate(rows: int) -> float:
            return (1 - (self.min_percent / 100) ** rows) ** (self.hashes // rows)

        return max(
            (
                rows
                for rows in range(1, self.hashes + 1)
                if false_negative_rate(rows) <= self.max_miss
            ),
            default=1,
        )

    @property
    def signature_words(self) -> int:
        return self.bits * self.hashes // 64

    @property
    def min_estimate(self) -> float:
        """Cutoff for estimated similarity, low enough to reject only a few true matches per million."""
        collision_prob = 0.5**self.bits
        threshold = self.min_percent / 100
        match_prob = collision_prob + (1 - collision_prob) * threshold
        return threshold - _SAFETY_MARGIN_STDDEVS * math.sqrt(
            match_prob * (1 - match_prob) / self.hashes
        ) / (1 - collision_prob)

    def shingle_sets(self, texts: pa.Array) -> Tokens:
        """Return the distinct shingles of each text as sorted 64-bit hashes."""
        hashes, offsets = window_hashes(tokenise(texts), self.shingle_words)
        for start, end in pairwise(offsets.tolist()):
            hashes[start:end].sort()
        is_first = np.ones(len(hashes) + 1, bool)
        is_first[1:-1] = hashes[1:] != hashes[:-1]
        is_first[offsets] = True
        unique_indices = np.flatnonzero(is_first[:-1])
        return Tokens(hashes[unique_indices], np.searchsorted(unique_indices, offsets))

    def minima(self, shingle_sets: Tokens) -> np.ndarray:
        """Return one row per set with its minimum under each permutation, rehashed so the low bits are uniform."""
        seeds = mix64(np.arange(1, self.hashes + 1, dtype=np.uint64))
        values = shingle_sets.hashes.astype(np.uint32) | 1
        non_empty = np.flatnonzero(shingle_sets.counts)
        starts = shingle_sets.bounds[non_empty]
        permuted = np.empty_like(values)
        minima = np.zeros((len(shingle_sets.counts), self.hashes), np.uint64)
        for column, factor in enumerate(seeds.astype(np.uint32) | 1):
            minima[non_empty, column] = np.minimum.reduceat(
                np.multiply(values, factor, out=permuted), starts
            )
        return mix64(minima + seeds)

    def band_keys(self, minima: np.ndarray) -> np.ndarray:
        rows = self.band_rows
        n_banded_hashes = self.hashes - self.hashes % rows
        return combine_hashes(
            minima[:, row:n_banded_hashes:rows] for row in range(rows)
        )

    def signatures(self, minima: np.ndarray) -> np.ndarray:
        """Pack the low bits into 64-bit words: first bit 0 of every minimum, then bit 1, and so on."""
        bit_planes = [
            np.packbits((minima >> bit).astype(np.uint8) & 1, axis=1)
            for bit in range(self.bits)
        ]
        return np.hstack(bit_planes).view(np.uint64)

    def estimates(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate the pairwise similarity of left and right signatures, correcting for random low-bit collisions."""
        left, right = (
            np.ascontiguousarray(side.T).reshape(self.bits, self.hashes // 64, -1)
            for side in (left, right)
        )
        differences = np.bitwise_or.reduce(left[..., :, None] ^ right[..., None, :])
        match_rate = (
            1
            - np.bitwise_count(differences).sum(axis=0, dtype=np.float32) / self.hashes
        )
        collision_prob = 0.5**self.bits
        return (match_rate - collision_prob) / (1 - collision_prob)

    def reaches_threshold(
        self, intersection_size: np.ndarray, size: np.ndarray, other_size: np.ndarray
    ) -> np.ndarray:
        return 100 * intersection_size >= self.min_percent * (
            size + other_size - intersection_size
        )

    def confirms(
        self, shingles: np.ndarray, candidates: list[np.ndarray]
    ) -> np.ndarray:
        """Check whether each candidate's exact Jaccard similarity to the sorted set `shingles` meets the threshold."""
        sizes = np.array([len(candidate) for candidate in candidates])
        flattened = np.concatenate(candidates)
        is_shared = (
            shingles.take(np.searchsorted(shingles, flattened), mode="clip")
            == flattened
        )
        intersection_sizes = np.add.reduceat(
            is_shared, np.cumsum(sizes) - sizes, dtype=np.int64
        )
        return self.reaches_threshold(intersection_sizes, len(shingles), sizes)
