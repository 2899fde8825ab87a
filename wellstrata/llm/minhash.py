"""Shingle sets, their MinHash signatures, and the test that links two sets. These steps run inside tasks."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wellstrata.llm.batches import (
    lengths_to_offsets,
    concat_ranges,
    mix64,
    hash_spans,
    text_slices,
    utf8_bytes,
    word_spans,
)

# The chance that signature verification turns down a pair that lies exactly at the threshold.
_VERIFICATION_RISK = 1e-7
# So many hash values stay in the processor's cache.
_HASH_BATCH_SIZE = 1 << 15


@dataclass(frozen=True)
class MinHash:
    """Links documents whose sets of `shingle_words`-word shingles have a Jaccard similarity of `threshold` or more.

    A pair of similarity s shares no band with probability `(1 - s ** band_rows) ** bands`. With the defaults that is
    5 in a million at the threshold, and 5 in a hundred million at 0.8.
    """

    shingle_words: int = 5
    threshold: Fraction = Fraction(3, 4)
    bands: int = 32
    band_rows: int = 4
    seed: int = 0

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The sorted, distinct 64-bit shingle hashes of all texts in a row, and the bounds of the texts in them.

        Words are runs of anything but ASCII white space, with A-Z lowered. A text with too few words for a shingle
        has its whole sequence as the only one, and a text without words has none.
        """
        sets = [
            found
            for part in text_slices(texts)
            for found in self._sets_of_slice(texts[part])
        ]
        return np.concatenate(sets), lengths_to_offsets(
            np.array([len(found) for found in sets])
        )

    def signatures(self, shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Per set the minima of `bands * band_rows` strongly universal multiply-add-shift hashes; zeros if empty."""
        count = self.bands * self.band_rows
        factors, addends = (
            mix64(np.arange(2 * count, dtype=np.uint64) + (self.seed << 32) + 1)
            .reshape(-1, 2)
            .T
        )
        minima = np.zeros((len(bounds) - 1, count), np.uint64)
        minima[np.diff(bounds) > 0] = np.iinfo(np.uint64).max
        for first in range(0, len(shingles), _HASH_BATCH_SIZE):
            keys = shingles[first : first + _HASH_BATCH_SIZE] >> 32
            cuts = np.clip(bounds - first, 0, len(keys))
            present = np.flatnonzero(np.diff(cuts))
            minima[present] = np.minimum(
                minima[present],
                _compute_min_hashes(keys, cuts[present], factors, addends),
            )
        return (minima >> 32).astype("<u4")

    def band_keys(self, signatures: np.ndarray) -> np.ndarray:
        """Per signature one key for each band. Keys of different bands differ."""
        keys = mix64(np.arange(1, self.bands + 1, dtype=np.uint64))
        for row in range(self.band_rows):
            keys = mix64(keys + signatures[:, row :: self.band_rows])
        return keys.view(np.int64)

    def least_agreement(self) -> int:
        """In how many places two signatures must agree for their sets to be worth comparing."""
        places = self.bands * self.band_rows
        chance = float(self.threshold)
        exactly = (
            comb(places, hits) * chance**hits * (1 - chance) ** (places - hits)
            for hits in range(places + 1)
        )
        return next(
            count
            for count, at_most in enumerate(accumulate(exactly))
            if at_most > _VERIFICATION_RISK
        )

    def merge_linked(
        self, labels: np.ndarray, texts: pa.Array, least_agreement: int
    ) -> np.ndarray:
        """Give all texts that links or equal `labels` connect the label of the first of them. Each must have a word.

        Pairs that are connected already are skipped. The others are verified by signature, then on the full sets.
        """
        _, first, which = np.unique(labels, return_index=True, return_inverse=True)
        leaders = first[which]
        shingles, bounds = self.shingle_sets(texts)
        signatures = self.signatures(shingles, bounds)
        sizes = np.diff(bounds)
        codes = _dictionary_encode(shingles)
        marked = np.zeros(len(codes), bool)
        for one in range(len(labels) - 1):
            others = one + np.flatnonzero(leaders[one:] != leaders[one])
            others = others[
                np.count_nonzero(signatures[others] == signatures[one], axis=1)
                >= least_agreement
            ]
            if not len(others):
                continue
            own = codes[bounds[one] : bounds[one + 1]]
            marked[own] = True
            found = marked[codes[concat_ranges(bounds[others], sizes[others])]]
            marked[own] = False
            shared = np.add.reduceat(
                found, lengths_to_offsets(sizes[others])[:-1], dtype=np.int64
            )
            union = sizes[one] + sizes[others] - shared
            linked = others[
                shared * self.threshold.denominator >= union * self.threshold.numerator
            ]
            merged = np.append(leaders[linked], leaders[one])
            leaders[np.isin(leaders, merged)] = merged.min()
        return labels[leaders]

    def _sets_of_slice(self, texts: pa.Array) -> Iterator[np.ndarray]:
        data, text_bounds = utf8_bytes(pc.ascii_lower(texts))
        starts, lengths = word_spans(data, text_bounds)
        word_counts = np.diff(np.searchsorted(starts, text_bounds))
        # Zeros after each text fill up the one shingle of a short text.
        places = lengths_to_offsets(word_counts + self.shingle_words)
        words = np.zeros(places[-1], np.uint64)
        words[concat_ranges(places[:-1], word_counts)] = hash_spans(
            data, starts, lengths
        )
        shingles = words
        for ahead in range(1, self.shingle_words):
            shingles = mix64(shingles[:-1]) + words[ahead:]

        counts = np.maximum(word_counts - self.shingle_words + 1, word_counts > 0)
        return _deduplicate_runs(shingles, places[:-1], counts)


def _deduplicate_runs(
    values: np.ndarray, starts: np.ndarray, counts: np.ndarray
) -> Iterator[np.ndarray]:
    for start, count in zip(starts.tolist(), counts.tolist()):
        run = np.sort(values[start : start + count])
        first = np.ones(count, bool)
        first[1:] = run[1:] != run[:-1]
        yield run[first]


def _compute_min_hashes(
    keys: np.ndarray, starts: np.ndarray, factors: np.ndarray, addends: np.ndarray
) -> np.ndarray:
    """Per run of `keys` the least value of each hash function."""
    least = np.empty((len(factors), len(starts)), np.uint64)
    at_once = _HASH_BATCH_SIZE // len(keys)
    for some in (
        slice(first, first + at_once) for first in range(0, len(factors), at_once)
    ):
        hashed = factors[some, None] * keys
        hashed += addends[some, None]
        least[some] = np.minimum.reduceat(hashed, starts, axis=1)
    return least.T


def _dictionary_encode(values: np.ndarray) -> np.ndarray:
    """Small numbers that are equal where the values are. Sorting needs far less memory than a hash table."""
    order = np.argsort(values)
    ascending = values[order]
    codes = np.zeros(len(values), np.int32)
    codes[order[1:]] = np.cumsum(ascending[1:] != ascending[:-1], dtype=np.int32)
    return codes
