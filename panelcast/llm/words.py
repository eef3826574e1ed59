"""Vectorised tokenization, and 64-bit hashing of words and word sequences."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from panelcast.llm.batches import (
    binary_array,
    to_byte_buffer,
    counts_to_offsets,
    concat_ranges,
)

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN = 0x9E3779B97F4A7C15
_FIRST_MULTIPLIER = 0xBF58476D1CE4E5B9
_SECOND_MULTIPLIER = 0x94D049BB133111EB
SPACE = 0x20


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on uint64 in which every input bit affects every output bit."""
    values = values ^ (values >> 30)
    values *= _FIRST_MULTIPLIER
    values ^= values >> 27
    values *= _SECOND_MULTIPLIER
    values ^= values >> 31
    return values


def is_not_blank(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes other than space, tab, line feed, vertical tab, form feed and carriage return."""
    return (data != SPACE) & ((data < 0x09) | (data > 0x0D))


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of a batch of texts, indexed consecutively across the batch.

    Attributes:
        data: Concatenated bytes of the texts, with a space after each text.
        starts: Start offset of each word in ``data``.
        ends: Exclusive end offset of each word in ``data``.
        offsets: Index of each text's first word, followed by the total word count.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls,
        texts: pa.Array,
        is_word_byte: Callable[[np.ndarray], np.ndarray] = is_not_blank,
    ) -> TokenizedTexts:
        """Split texts into maximal runs of bytes that satisfy ``is_word_byte``. Texts must not be null."""
        data, byte_offsets = to_byte_buffer(
            pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
        )
        starts, ends = (
            np.flatnonzero(np.diff(is_word_byte(data), prepend=False))
            .reshape(-1, 2)
            .T.copy()
        )
        return cls(data, starts, ends, np.searchsorted(starts, byte_offsets))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def with_spacing(self) -> TokenizedTexts:
        """Extend each word to include its trailing separators, except for the last word of each text."""
        ends = np.roll(self.starts, -1)
        last_word_idx = self.offsets[1:][self.counts > 0] - 1
        ends[last_word_idx] = self.ends[last_word_idx]
        return replace(self, ends=ends)

    def strings(self, selection: np.ndarray | slice = slice(None)) -> pa.StringArray:
        """Return the words as strings, optionally filtered by a mask or slice."""
        starts = self.starts[selection]
        ends = self.ends[selection]
        gaps_and_words = binary_array(
            self.data, np.append(0, np.column_stack([starts, ends]))
        )
        return gaps_and_words.take(np.arange(1, 2 * len(starts), 2)).view(pa.string())

    def hashes(self) -> np.ndarray:
        """Hash each word in full, in 8-byte chunks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))

        def hash_chunks(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            remaining = remaining.view(np.uint64)
            return mix64(
                (uint64_view[starts] << (64 - 8 * np.minimum(remaining, 8)))
                + remaining * GOLDEN
            )

        lengths = self.ends - self.starts
        hashes = hash_chunks(self.starts, lengths)
        if len(long_idx := np.flatnonzero(lengths > 8)):
            extra_chunks = (lengths[long_idx] - 1) >> 3
            starts = np.repeat(self.starts[long_idx], extra_chunks) + 8 * concat_ranges(
                1, extra_chunks
            )
            chunk_hashes = hash_chunks(
                starts, np.repeat(self.ends[long_idx], extra_chunks) - starts
            )
            hashes[long_idx] = mix64(
                hashes[long_idx]
                + np.add.reduceat(chunk_hashes, counts_to_offsets(extra_chunks)[:-1])
            )
        return hashes


def rolling_hashes(
    hashes: np.ndarray, starts: np.ndarray, sizes: np.ndarray | int, seed: int = 0
) -> np.ndarray:
    """Compute a polynomial rolling hash of ``sizes`` word hashes from each start. ``seed`` selects the hash function."""
    base = (GOLDEN + 8 * seed * _FIRST_MULTIPLIER) % 2**64
    terms = (mix64(hashes + seed) if seed else hashes) * np.cumprod(
        np.full(len(hashes), base, np.uint64)
    )
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms)])
    inverse_powers = np.cumprod(np.full(len(hashes), pow(base, -1, 2**64), np.uint64))
    return mix64(
        (prefix_sums[starts + sizes] - prefix_sums[starts]) * inverse_powers[starts]
    )
