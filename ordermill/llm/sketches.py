"""Build shingle sets, MinHash LSH band keys, and odd sketches of the same MinHash samples.

An odd sketch flips one bit for each MinHash sample. Samples that two sets share cancel in the XOR
of their sketches, so the remaining bits estimate how many samples differ. The estimate is most
accurate for highly similar sets. See Mitzenmacher, Pagh and Pham, "Efficient estimation for high
similarities using odd sketches" (WWW 2014).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ordermill.llm.ragged import RaggedArray, concat_ranges
from ordermill.llm.words import hash_words, split_words

# The odd number nearest to 2**64 divided by the golden ratio, a standard hash multiplier.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_CACHED_SHINGLES = 1 << 16
_SAFETY_DEVIATIONS = 5


def build_shingle_sets(texts: pa.Array, size: int) -> RaggedArray:
    """Return each text's distinct shingles of ``size`` words as sorted 64-bit hashes.

    ASCII letters are lowercased. A text with fewer than ``size`` words yields one shingle, and a
    text without words yields none.
    """
    words = split_words(pc.ascii_lower(texts))
    hashes = words.texts.look_up(hash_words(words.distinct))
    counts = np.maximum(hashes.lengths - size + 1, hashes.lengths > 0)
    starts = concat_ranges(hashes.offsets[:-1], counts)
    ends = np.repeat(hashes.offsets[1:], counts)
    shingles = np.zeros(len(starts), np.uint64)
    for offset in range(size):
        shingles += hashes.values.take(starts + offset, mode="clip") * (
            starts + offset < ends
        )
        shingles = _mix_bits(shingles)
    sets = RaggedArray.from_lengths(shingles, counts)
    for text_shingles in sets:
        text_shingles.sort()
    is_first = np.ones(len(shingles), bool)
    is_first[1:] = shingles[1:] != shingles[:-1]
    is_first[sets.offsets[:-1][counts > 0]] = True
    return sets.where(is_first)


@dataclass(frozen=True)
class MinHashConfig:
    """MinHash LSH settings: band count, ``rows`` (samples) per band, and sketch size in ``bits``.

    With the defaults, two sets of similarity 0.8 share no band with a probability of about 5e-6.
    """

    bands: int = 40
    rows: int = 6
    bits: int = 512

    @property
    def samples(self) -> int:
        """The number of MinHash samples."""
        return self.bands * self.rows

    def sketch(self, sets: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
        """Return each set's band keys and its odd sketch, packed into 64-bit words."""
        keys = np.zeros((len(sets), self.bands), np.uint64)
        parities = np.zeros((len(sets), self.bits), bool)
        set_indices = np.arange(len(sets))
        for sample_index, minima in enumerate(self._min_hashes(sets)):
            sample = _mix_bits(_mix_bits(minima.astype(np.uint64) | sample_index << 32))
            keys[:, sample_index // self.rows] += sample
            parities[set_indices, sample % self.bits] ^= True
        # Include the band index in the key so that different bands never share a bucket.
        keys = keys << self.bands.bit_length() | np.arange(self.bands, dtype=np.uint64)
        return keys.view(np.int64), np.packbits(parities, axis=1).view(np.uint64)

    def similarities(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate the pairwise Jaccard similarities between the left and right sketches."""
        hamming = np.zeros((len(left), len(right)), np.uint16)
        for word in range(left.shape[1]):
            hamming += np.bitwise_count(left[:, word, None] ^ right[:, word])
        parity_bias = np.maximum(1 - 2 * np.arange(self.bits + 1) / self.bits, 1e-9)
        return np.maximum(1 + self.bits / (4 * self.samples) * np.log(parity_bias), 0)[
            hamming
        ]

    def lowest_estimate(self, similarity: float) -> float:
        """Return a lower bound on estimates of this similarity, with a miss rate of about 1e-6."""
        sampling_variance = similarity * (1 - similarity) / self.samples
        sketch_variance = 2 * (1 - similarity) ** 2 / self.bits
        sketch_variance *= math.exp(8 * self.samples * (1 - similarity) / self.bits)
        return similarity - _SAFETY_DEVIATIONS * math.sqrt(
            sampling_variance + sketch_variance
        )

    def _min_hashes(self, sets: RaggedArray) -> np.ndarray:
        """Compute MinHash signatures, with one row per sample.

        Shingles are already hashed, so an odd multiplier is enough to permute them.
        """
        multipliers = (
            np.random.default_rng(0).integers(1 << 32, size=self.samples, dtype="u4")
            | 1
        )
        minima = np.full((self.samples, len(sets)), np.iinfo(np.uint32).max, np.uint32)
        shingles = (sets.values >> 32).astype(np.uint32) | 1
        set_indices = sets.owners()
        for offset in range(0, len(shingles), _CACHED_SHINGLES):
            chunk = slice(offset, offset + _CACHED_SHINGLES)
            chunk_sets, starts = np.unique(set_indices[chunk], return_index=True)
            chunk_minima = [
                np.minimum.reduceat(shingles[chunk] * m, starts) for m in multipliers
            ]
            minima[:, chunk_sets] = np.minimum(minima[:, chunk_sets], chunk_minima)
        return minima


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = values * _GOLDEN_RATIO_64
    values ^= values >> 32
    return values
