"""Binary quantization of unit vectors with unbiased inner-product estimates and error bounds (after Gao and Long, 2024).

A vector x is padded, randomly rotated and quantized to its sign bits. Rotating the code back and dividing by the
correction factor (its inner product with x) gives x plus an error in a random direction orthogonal to x. Each vector
has two codes, from independent rotations. The inner product of one vector's first code with another's second is
therefore an unbiased estimate of their cosine similarity, and the correction factors determine its error bound.
"""

from __future__ import annotations

import math

import numpy as np

MIN_BITS = 256


class BinaryCoder:
    """Binary quantizer for vectors of a fixed dimension. The same seed produces the same codes in every task."""

    def __init__(self, dimension: int, seed: int):
        self.dimension = dimension
        self.bits = max(MIN_BITS, 64 * math.ceil(dimension / 64))
        q, r = np.linalg.qr(
            np.random.default_rng([seed, dimension]).normal(
                size=(2, self.bits, dimension)
            )
        )
        self._rotations = (
            q * np.sign(np.diagonal(r, axis1=1, axis2=2))[:, None]
        ).astype(np.float32)

    def encode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return two bit-packed codes and their correction factors for each vector."""
        rotated = (unit_vectors @ self._rotations.transpose(0, 2, 1)).transpose(1, 0, 2)
        factors = np.abs(rotated).sum(axis=2) / math.sqrt(self.bits)
        return np.packbits(
            rotated.reshape(len(unit_vectors), -1) > 0, axis=1
        ), factors.astype(np.float32)

    def estimates(
        self, codes: np.ndarray, factors: np.ndarray, left: slice, right: slice
    ) -> np.ndarray:
        """Estimate pairwise cosine similarity between ``left`` and ``right`` rows, averaging both code pairings."""
        signs = (
            2
            * np.unpackbits(codes, axis=1)
            .reshape(-1, 2, self.bits)
            .transpose(1, 0, 2)
            .astype(np.float32)
            - 1
        )
        decoded_a, decoded_b = (
            signs @ self._rotations / (factors.T[:, :, None] * math.sqrt(self.bits))
        )
        return (
            np.hstack([decoded_a[left], decoded_b[left]])
            @ np.hstack([decoded_b[right], decoded_a[right]]).T
            / 2
        )

    def variances(self, factors: np.ndarray, min_cosine: float) -> np.ndarray:
        """Return each vector's contribution to an estimate's variance bound, for true similarity >= ``min_cosine``."""
        variance_per_dim = (1 / factors.min(axis=1) ** 2 - 1).clip(0) / (self.bits - 1)
        return variance_per_dim * (
            1 - min_cosine**2 + variance_per_dim * (self.dimension - 1) / 2
        )
