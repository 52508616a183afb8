"""Binary quantization of unit vectors, with unbiased inner product estimates and error bounds.

Based on Gao and Long, "RaBitQ: Quantizing High-Dimensional Vectors with a Theoretical Error Bound"
(2024). Each vector is randomly rotated and encoded as the sign bits of the result. The correction
factor is the cosine similarity between the vector and its code. Dividing a code by its factor gives
the vector plus an orthogonal error term with a known norm and a uniformly random direction.

The paper compares a code with an unquantized query. An unbiased comparison of two codes requires
independent errors, so each vector is encoded under two rotations and only codes from different
rotations are compared.
"""

import numpy as np

MIN_CODE_BITS = 256


def code_bits(dimensions: int) -> int:
    """Return the code length in bits. Short vectors are zero-padded, tightening error bounds."""
    return max(MIN_CODE_BITS, -(-dimensions // 64) * 64)


class Quantizer:
    """Binary quantizer with two random rotations, deterministic for a given dimension and seed."""

    def __init__(self, dimensions: int, seed: int):
        self.bits = code_bits(dimensions)
        gaussian = np.random.default_rng([seed, dimensions]).normal(
            size=(2, self.bits, dimensions)
        )
        rotations, upper_triangular = np.linalg.qr(gaussian)
        self._rotations = (
            rotations
            * np.sign(np.diagonal(upper_triangular, axis1=1, axis2=2))[:, None]
        )

    def encode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode each unit vector as two bit-packed codes and their correction factors."""
        rotated = (unit_vectors @ self._rotations.transpose(0, 2, 1)).transpose(1, 0, 2)
        factors = np.abs(rotated).sum(axis=2) / np.sqrt(self.bits)
        return np.packbits(rotated > 0, axis=2).reshape(
            len(unit_vectors), -1
        ), factors.astype(np.float32)

    def decode(self, codes: np.ndarray, factors: np.ndarray) -> np.ndarray:
        """Return two independent unbiased estimates per vector, shaped (vectors, 2, dimensions)."""
        signs = (
            np.unpackbits(codes, axis=1).reshape(-1, 2, self.bits).astype(np.float32)
            * 2
            - 1
        )
        scaled = signs / (factors[:, :, None] * np.float32(np.sqrt(self.bits)))
        return (
            scaled.transpose(1, 0, 2) @ self._rotations.astype(np.float32)
        ).transpose(1, 0, 2)

    def standard_error(
        self, left_factors: np.ndarray, right_factors: np.ndarray, cosine: float
    ) -> np.ndarray:
        """Return a bound on the estimate's standard error at the given cosine similarity."""
        left_sq_error = 1 / left_factors**2 - 1
        right_sq_error = 1 / right_factors**2 - 1
        return np.sqrt(
            (
                (1 - cosine**2) * (left_sq_error + right_sq_error)
                + left_sq_error * right_sq_error
            )
            / (self.bits - 1)
        )


def estimate_inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return unbiased pairwise inner product estimates for two blocks of decoded vectors."""
    return np.tensordot(left / 2, right[:, ::-1], axes=([1, 2], [1, 2]))
