"""One-bit quantization of randomly rotated unit vectors, with error bounds (Gao and Long, 2024).

Each vector's residual from the centroid is randomly rotated and reduced to its sign bits. The
inner product of the signs with a rotated query, rescaled by their alignment with the vector, is
an unbiased estimate of the true inner product. The same alignment determines the error bound.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np


class QuantizedVectors(NamedTuple):
    """Packed sign bits and three correction scalars for each vector."""

    bits: np.ndarray
    scale: np.ndarray
    shift: np.ndarray
    error: np.ndarray


@dataclass(frozen=True)
class Quantizer:
    centre: np.ndarray
    rotation: np.ndarray

    @classmethod
    def around(cls, centre: np.ndarray, min_bits: int, seed: int) -> "Quantizer":
        """Build a quantizer with a random rotation into at least `min_bits` dimensions.

        More bits give tighter error bounds.
        """
        n_bits = -(-max(len(centre), min_bits) // 64) * 64
        gaussian = np.random.default_rng(seed).normal(size=(n_bits, len(centre)))
        return cls(centre, np.linalg.qr(gaussian).Q.T)

    def encode(self, unit_vectors: np.ndarray) -> QuantizedVectors:
        residuals = unit_vectors - self.centre
        rotated = residuals @ self.rotation
        n_bits = rotated.shape[1]
        squared_norms = np.square(rotated).sum(axis=1)
        scale = squared_norms / np.maximum(
            np.abs(rotated).sum(axis=1), np.finfo(float).tiny
        )
        error = np.sqrt(np.maximum(n_bits * scale**2 - squared_norms, 0) / (n_bits - 1))
        return QuantizedVectors(
            np.packbits(rotated > 0, axis=1), scale, residuals @ self.centre, error
        )

    def estimate(
        self, queries: np.ndarray, codes: QuantizedVectors
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return inner product estimates and standard errors, both of shape (queries, codes)."""
        residuals = queries - self.centre
        signs = np.unpackbits(codes.bits, axis=1).astype(np.float32) * 2 - 1
        products = (residuals @ self.rotation).astype(np.float32) @ signs.T
        estimates = (
            products * codes.scale + codes.shift + (queries @ self.centre)[:, None]
        )
        return estimates, np.outer(np.linalg.norm(residuals, axis=1), codes.error)
