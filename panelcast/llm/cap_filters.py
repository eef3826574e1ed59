"""Spherical-cap filters from random product codes (Becker, Ducas, Gama and Laarhoven, 2016).

A filter is a direction, and a unit vector passes it if their inner product exceeds a threshold, the cap
height. A product code splits the coordinates into blocks, each with a small random codebook. Its directions
are all concatenations of one codeword per block, so a few hundred stored codewords define millions of filters.
List decoding finds exactly the filters that a vector passes, at a cost proportional to their number.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

# Each code's direction count scales with the vector count, so random collisions stay rare at any dataset size.
_DIRECTIONS_PER_VECTOR = 20
_MIN_DIRECTIONS = 2**16
_MAX_CODEBOOK_SIZE = 256
_MIN_DIMENSIONS = 64
# The cap height is calibrated so that this fraction of vectors passes at least one filter of a given code.
# A code's directions share codewords, so their matches are correlated. Using many codes with a high threshold
# reaches the same recall with fewer filters.
_PASS_RATE = 0.1
_TRIAL_CODES = 16
_TRIAL_PAIRS = 2048


@dataclass(frozen=True)
class ProductCode:
    """A product code: ``blocks`` holds each block's coordinate indices, and ``codebooks`` its codewords as columns."""

    blocks: np.ndarray
    codebooks: np.ndarray

    @classmethod
    def draw(
        cls, rng: np.random.Generator, blocks: int, width: int, words: int
    ) -> ProductCode:
        """Sample a random code with unit-length directions."""
        codebooks = _l2_normalize(
            rng.standard_normal((blocks, words, width))
        ) / math.sqrt(blocks)
        return cls(
            rng.permutation(blocks * width).reshape(blocks, width),
            codebooks.transpose(0, 2, 1).copy(),
        )

    def scores(self, vectors: np.ndarray) -> np.ndarray:
        """Return the inner products of codewords and vector blocks, with shape (block, codeword, vector)."""
        return self.codebooks.transpose(0, 2, 1) @ vectors.T[self.blocks]

    def decode(
        self, vectors: np.ndarray, threshold: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return all (row, direction) pairs that reach ``threshold``, pruning codeword prefixes that cannot."""
        scores = self.scores(vectors)
        max_scores = scores.max(axis=1)
        slack = max_scores.sum(axis=0) - threshold
        passing_rows = np.flatnonzero(slack >= 0)
        score_gaps = (
            (max_scores[:, None, passing_rows] - scores.take(passing_rows, axis=2))
            .transpose(0, 2, 1)
            .copy()
        )
        rows = np.arange(len(passing_rows))
        slack = slack[passing_rows]
        directions = np.zeros(len(passing_rows), np.int64)
        for block_gaps in score_gaps:
            remaining = slack[:, None] - block_gaps[rows]
            prefixes, words = np.divmod(
                np.flatnonzero(remaining >= 0), block_gaps.shape[1]
            )
            rows = rows[prefixes]
            slack = remaining[prefixes, words]
            directions = directions[prefixes] * block_gaps.shape[1] + words
        return passing_rows[rows], directions


@dataclass(frozen=True)
class CapFilters:
    """Independent product codes with a shared cap height, applied after a random rotation."""

    rotation: np.ndarray
    codes: tuple[ProductCode, ...]
    height: float

    @classmethod
    def design(
        cls,
        dimension: int,
        num_vectors: int,
        cosine: float,
        miss_rate: float,
        seed: int = 0,
    ) -> CapFilters:
        """Build filters with a false negative rate of about ``miss_rate`` for pairs with this cosine similarity.

        Code size grows with the number of vectors. The cap height and the number of codes are calibrated on
        simulated pairs, which are representative because the rotation is random. No input data is sampled.
        """
        rng = np.random.default_rng(seed)
        num_directions = max(_DIRECTIONS_PER_VECTOR * num_vectors, _MIN_DIRECTIONS)
        blocks = math.ceil(math.log2(num_directions) / math.log2(_MAX_CODEBOOK_SIZE))
        width = math.ceil(max(dimension, _MIN_DIMENSIONS) / blocks)
        words = math.ceil(num_directions ** (1 / blocks))
        rotation = np.linalg.qr(rng.standard_normal((blocks * width, dimension)))[
            0
        ].T.astype(np.float32)

        anchors, orthogonal = _l2_normalize(
            rng.standard_normal((2, _TRIAL_PAIRS, blocks * width))
        )
        orthogonal = _l2_normalize(
            orthogonal - anchors * np.sum(anchors * orthogonal, axis=1, keepdims=True)
        )
        neighbours = cosine * anchors + math.sqrt(1 - cosine**2) * orthogonal
        trials = [
            ProductCode.draw(rng, blocks, width, words) for _ in range(_TRIAL_CODES)
        ]
        height = float(
            np.quantile(
                [code.scores(anchors).max(axis=1).sum(axis=0) for code in trials],
                1 - _PASS_RATE,
            )
        )
        collisions = (
            set(zip(*code.decode(anchors, height)))
            & set(zip(*code.decode(neighbours, height)))
            for code in trials
        )
        collision_rate = max(
            sum(len({row for row, _ in hits}) for hits in collisions), 1
        ) / (_TRIAL_CODES * _TRIAL_PAIRS)
        code_ids = range(math.ceil(math.log(miss_rate) / math.log1p(-collision_rate)))
        return cls(
            rotation,
            tuple(ProductCode.draw(rng, blocks, width, words) for _ in code_ids),
            height,
        )

    def passed(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a (row index, filter id) pair for every filter that each unit vector passes, sorted by row."""
        rotated = np.asfortranarray(vectors.astype(np.float32) @ self.rotation)
        decoded = [code.decode(rotated, self.height) for code in self.codes]
        rows = np.concatenate([rows for rows, _ in decoded])
        filter_ids = np.concatenate(
            [
                directions * len(self.codes) + i
                for i, (_, directions) in enumerate(decoded)
            ]
        )
        order = np.argsort(rows, kind="stable")
        return rows[order], filter_ids[order]


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return (vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)).astype(
        np.float32
    )
