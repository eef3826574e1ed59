"""SimHash fingerprints of sliding windows (Charikar 2002), and a multi-index Hamming search (Norouzi et al. 2012)."""

from __future__ import annotations

from collections.abc import Collection
from itertools import combinations

import numpy as np

from panelcast.llm.batches import parent_indices, concat_ranges, run_start_mask

MAX_WORD_WEIGHT = 3

# (bit offset, width) of each block used to index a fingerprint.
_BLOCKS = ((0, 21), (21, 21), (42, 21))
_WINDOWS_PER_BATCH = 2**12


def window_size(n_words: int) -> int:
    """Return the largest Fibonacci number up to ``n_words``. Each such size takes one addition to fingerprint."""
    prev_size, size = 1, 1
    while prev_size + size <= n_words:
        prev_size, size = size, prev_size + size
    return size


def window_fingerprints(
    hashes: np.ndarray, weights: np.ndarray, sizes: Collection[int]
) -> dict[int, np.ndarray]:
    """Compute the 64-bit fingerprint of the window starting at each word, for each ``window_size`` in ``sizes``.

    Each bit is a weighted majority vote over the corresponding bit of the window's word hashes; ties give 0.
    """
    fingerprints = {
        size: np.empty(max(len(hashes) - size + 1, 0), np.uint64) for size in sizes
    }
    max_size = max(sizes, default=1)
    step = max(_WINDOWS_PER_BATCH, max_size)
    for start in range(0, len(hashes), step):
        batch = slice(start, start + step + max_size - 1)
        votes = (
            np.unpackbits(hashes[batch].view(np.uint8)).view(np.int8).reshape(-1, 64)
        )
        votes += votes - 1
        votes *= weights[batch, None]
        prev_size, size, prev_sums, sums = 1, 1, votes, votes
        while True:
            if size in fingerprints:
                packed = np.packbits(sums[:step] > 0).view(np.uint64)
                fingerprints[size][start : start + len(packed)] = packed
            if prev_size + size > min(max_size, len(votes)):
                break
            sum_dtype = np.min_scalar_type(-MAX_WORD_WEIGHT * (prev_size + size) - 1)
            prev_sums, sums = sums, np.add(
                sums[:-prev_size], prev_sums[size:], dtype=sum_dtype
            )
            prev_size, size = size, prev_size + size
    return fingerprints


class HammingIndex:
    """Index for finding all fingerprints within a Hamming radius of a query.

    Two fingerprints within the radius differ by at most a third of it in one of their three blocks, so
    each block is indexed under all values within that distance. Posting lists are stored in a direct-address
    table, so a lookup takes constant time regardless of the number of fingerprints.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int) -> None:
        self._prints = fingerprints
        self._radius = radius
        self._tables = []
        for shift, width in _BLOCKS:
            masks = _bit_flip_masks(width, radius)
            keys = (
                (_extract_block(fingerprints, shift, width)[:, None] ^ masks)
                .ravel()
                .astype(np.int32)
            )
            order = np.argsort(keys)
            has_key = np.zeros(2**width, bool)
            key_to_list = np.zeros(2**width, np.int32)
            starts = np.flatnonzero(run_start_mask(keys := keys[order]))
            has_key[keys], key_to_list[keys[starts]] = True, np.arange(len(starts))
            offsets = np.append(starts, len(keys)).astype(np.int32)
            self._tables.append(
                (has_key, key_to_list, offsets, (order // len(masks)).astype(np.int32))
            )

    @staticmethod
    def keys_per_fingerprint(radius: int) -> int:
        """Return the number of index entries per fingerprint."""
        return sum(len(_bit_flip_masks(width, radius)) for _, width in _BLOCKS)

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the query indices and fingerprint indices of all pairs within the radius."""
        matches = []
        for (shift, width), (has_key, key_to_list, offsets, postings) in zip(
            _BLOCKS, self._tables
        ):
            blocks = _extract_block(queries, shift, width)
            hits = np.flatnonzero(has_key.take(blocks))
            list_ids = key_to_list.take(blocks[hits])
            starts = offsets.take(list_ids)
            counts = offsets.take(list_ids + 1) - starts
            query_idx = hits[parent_indices(counts)]
            entry_idx = postings.take(concat_ranges(starts, counts))
            within_radius = (
                np.bitwise_count(queries[query_idx] ^ self._prints[entry_idx])
                <= self._radius
            )
            matches.append(
                query_idx[within_radius] * len(self._prints) + entry_idx[within_radius]
            )
        return np.divmod(np.unique(np.concatenate(matches)), len(self._prints))


def _extract_block(fingerprints: np.ndarray, shift: int, width: int) -> np.ndarray:
    return (fingerprints >> shift & 2**width - 1).view(np.int64)


def _bit_flip_masks(width: int, radius: int) -> np.ndarray:
    bits = [1 << bit for bit in range(width)]
    return np.array(
        [
            sum(combo)
            for count in range(radius // len(_BLOCKS) + 1)
            for combo in combinations(bits, count)
        ]
    )
