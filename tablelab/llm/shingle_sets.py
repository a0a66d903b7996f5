"""Word shingle sets and the compact sketches (MinHash signatures, parity bitmaps) used to compare them."""

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, islice

import numpy as np
from xxhash import xxh3_64_intdigest, xxh3_128_digest

SUMMARY_SCHEMA = (
    "n_shingles long, digest binary, signature array<long>, marks binary, bitmap binary"
)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_HASHES_PER_CHUNK = 1024
_BITMAP_BITS_RANGE = (64, 2**16)


def match_threshold(
    n_permutations: int, similarity: float, false_negative_rate: float
) -> int:
    """Return the highest MinHash collision threshold that stays within ``false_negative_rate`` at this similarity."""
    probabilities = (
        math.comb(n_permutations, k)
        * similarity**k
        * (1 - similarity) ** (n_permutations - k)
        for k in range(n_permutations)
    )
    return sum(cdf <= false_negative_rate for cdf in accumulate(probabilities))


@dataclass(frozen=True)
class Shingler:
    """Builds word shingles and their MinHash sketches.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle.
    """

    shingle_words: int
    coordinates: int
    seed: int

    def shingles(self, text: str) -> set[tuple[bytes, ...]]:
        words = text.encode().lower().split()
        return set(
            zip(
                *(
                    islice(words, start, None)
                    for start in range(min(self.shingle_words, len(words)))
                )
            )
        )

    def hashes(self, text: str) -> np.ndarray:
        """Return a 64-bit hash for each distinct shingle, in ascending order."""
        words = text.encode().lower().split()
        word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
        shingle_size = min(self.shingle_words, len(words))
        hashes = np.zeros(len(words) - shingle_size + bool(words), np.uint64)
        for start in range(shingle_size):
            hashes = (
                hashes + word_hashes[start : start + len(hashes)]
            ) * _HASH_MULTIPLIER
            hashes ^= hashes >> np.uint64(32)
        hashes.sort()
        return np.delete(hashes, np.flatnonzero(hashes[1:] == hashes[:-1]))

    def summarize(self, text: str) -> tuple:
        """Return the fields of ``SUMMARY_SCHEMA``; all but ``n_shingles`` are null for a text without words.

        Identical sets have the same ``digest``. Each ``signature`` value encodes a coordinate index and its
        MinHash, and ``marks`` holds the low byte of each value.
        """
        hashes = self.hashes(text)
        if not len(hashes):
            return 0, None, None, None, None
        signature = self.signature(hashes)
        low_bytes = signature.astype(np.uint8).tobytes()
        return (
            len(hashes),
            xxh3_128_digest(hashes.tobytes()),
            signature,
            low_bytes,
            parity_bitmap(hashes),
        )

    def signature(self, hashes: np.ndarray) -> np.ndarray:
        """Compute the MinHash signature of the sorted ``hashes``, using one random permutation per coordinate."""
        while True:
            chunks = (
                hashes[start : start + _HASHES_PER_CHUNK]
                for start in range(0, len(hashes), _HASHES_PER_CHUNK)
            )
            minima = [
                chunk[(self._orders * (chunk.astype(np.uint32) | 1)).argmin(axis=1)]
                for chunk in chunks
            ]
            if len(minima) == 1:
                return (minima[0] >> np.uint64(16)).astype(np.int64) | np.arange(
                    self.coordinates
                ) << 48
            hashes = np.unique(minima)

    @cached_property
    def _orders(self) -> np.ndarray:
        """One random odd multiplier per coordinate; each defines a permutation of the odd 32-bit integers."""
        return (
            np.random.default_rng(self.seed).integers(
                2**32, size=(self.coordinates, 1), dtype=np.uint32
            )
            | 1
        )


def parity_bitmap(hashes: np.ndarray) -> bytes:
    """Build a bitmap with two to four bits per shingle, each set if an odd number of hashes map to it.

    The Hamming distance of two bitmaps is a lower bound on the size of the sets' symmetric difference
    (Sandes et al., 2020). The length is a power of two, so a bitmap can be XOR-folded to match a smaller one.
    """
    n_bits = min(
        max(2 << (len(hashes) - 1).bit_length(), _BITMAP_BITS_RANGE[0]),
        _BITMAP_BITS_RANGE[1],
    )
    return np.packbits(
        np.bincount((hashes % np.uint64(n_bits)).astype(np.intp), minlength=n_bits) & 1
    ).tobytes()
