"""Shingle sets and their b-bit MinHash sketches (Li and König, "b-bit minwise hashing", 2010)."""

import math
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from jobgauge.llm.batches import to_list_array, split_words

SKETCH_SCHEMA = "n_shingles long, digest binary, bands array<long>, signature binary"


def compute_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's distinct word shingles, ASCII-lowercased, as sorted 64-bit hashes.

    A text with fewer than ``shingle_size`` words yields one shingle of all its words. A text
    without words yields none.
    """
    words = split_words(pc.ascii_lower(texts))
    vocabulary = words.distinct.cast(pa.binary()).to_pylist()
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )

    # Zero-pad each text so that windows do not overlap the next one.
    padded = np.zeros(len(words.codes) + shingle_size * len(texts), np.uint64)
    padded[np.arange(len(words.codes)) + shingle_size * words.owners] = hashes[
        words.codes
    ]
    window_hashes = np.zeros(len(padded), np.uint64)
    for offset, multiplier in enumerate(
        _random_odd_integers(shingle_size, np.uint64, seed=0)
    ):
        window_hashes[: len(padded) - offset] += padded[offset:] * multiplier

    starts = np.cumsum(words.counts + shingle_size) - words.counts - shingle_size
    sizes = np.maximum(words.counts - shingle_size + 1, np.minimum(words.counts, 1))
    return [
        _deduplicate_sorted(window_hashes[start : start + size])
        for start, size in zip(starts, sizes)
    ]


@dataclass(frozen=True)
class MinHash:
    """A b-bit MinHash sketcher with LSH banding.

    Attributes:
        bands: Number of LSH bands. Two sets are candidates if all min-hashes in any band match.
            With the defaults, a pair with similarity 0.8 is missed three times in a million.
        band_size: Number of min-hashes per band.
        bits: Number of low bits of each min-hash kept in the signature: 1, 2, 4 or 8.
        seed: Random seed for the permutations.
    """

    bands: int = 32
    band_size: int = 5
    bits: int = 2
    seed: int = 1

    def __post_init__(self) -> None:
        if self.bits not in (1, 2, 4, 8) or self.minima * self.bits % 64:
            raise ValueError(
                "expected 1, 2, 4 or 8 bits, and a signature of whole 64-bit words"
            )

    @property
    def minima(self) -> int:
        return self.bands * self.band_size

    def sketch(self, shingle_sets: list[np.ndarray]) -> pa.StructArray:
        """Return a ``SKETCH_SCHEMA`` struct for each set. Equal digests imply equal sets."""
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        values = (np.concatenate(shingle_sets) >> 32).astype(np.uint32)
        starts = (np.cumsum(sizes) - sizes)[sizes > 0]
        multipliers = _random_odd_integers(self.minima, np.uint32, self.seed)
        min_hashes = np.zeros((len(shingle_sets), self.minima), np.uint32)
        min_hashes[sizes > 0] = np.transpose(
            [np.minimum.reduceat(values * a, starts) for a in multipliers]
        )
        # Finalize each permutation with an xorshift; multiplication alone mixes low bits poorly.
        min_hashes ^= min_hashes >> 16

        weighted = min_hashes * _random_odd_integers(
            self.minima, np.uint64, self.seed + 1
        )
        band_hashes = (
            weighted.reshape(-1, self.bands, self.band_size).sum(axis=2).view(np.int64)
        )
        low_bits = (
            min_hashes.astype(np.uint8)[:, :, None]
            >> np.arange(self.bits, dtype=np.uint8)
            & 1
        )
        packed = np.packbits(
            low_bits.reshape(len(shingle_sets), -1), axis=1, bitorder="little"
        )
        fields = {
            "n_shingles": pa.array(sizes, pa.int64()),
            "digest": pa.array(
                [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets]
            ),
            "bands": to_list_array(band_hashes),
            "signature": pa.array([row.tobytes() for row in packed]),
        }
        return pa.StructArray.from_arrays(fields.values(), fields)

    def unpack(self, signatures: pa.Array) -> np.ndarray:
        """Decode binary signatures into rows of 64-bit words."""
        return np.frombuffer(b"".join(signatures.to_pylist()), "<u8").reshape(
            len(signatures), -1
        )

    def similarity(self, signature: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarities by popcount, correcting for random collisions."""
        diff_bits = signature ^ candidates
        for shift in (1, 2, 4)[: self.bits.bit_length() - 1]:
            diff_bits |= diff_bits >> shift
        low_bit_mask = np.uint64((2**64 - 1) // (2**self.bits - 1))
        match_rate = (
            1 - np.bitwise_count(diff_bits & low_bit_mask).sum(axis=-1) / self.minima
        )
        return self._corrected(match_rate)

    def lowest_estimate(self, similarity: float, false_negative_rate: float) -> float:
        """Return a lower bound on the estimate for a pair with the given true similarity.

        The estimate falls below the bound with probability at most ``false_negative_rate``.
        """
        collision_prob, n = 2.0**-self.bits, self.minima
        match_prob = collision_prob + (1 - collision_prob) * similarity
        pmf = (
            math.comb(n, k) * match_prob**k * (1 - match_prob) ** (n - k)
            for k in range(n + 1)
        )
        min_matches = next(
            k for k, cdf in enumerate(accumulate(pmf)) if cdf > false_negative_rate
        )
        return self._corrected((min_matches - 0.5) / n)

    def _corrected(self, match_rate: np.ndarray | float) -> np.ndarray | float:
        collision_prob = 2.0**-self.bits
        return (match_rate - collision_prob) / (1 - collision_prob)


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def _random_odd_integers(count: int, dtype: type, seed: int) -> np.ndarray:
    return (
        np.random.RandomState(seed).randint(
            np.iinfo(dtype).max, size=count, dtype=dtype
        )
        | 1
    )
