"""Exact integer matrix multiplication using Strassen's algorithm (1969)."""

import numpy as np

# Multiply directly once any dimension is this small, since recursing further would cost more than it saves.
BASE_CASE_SIZE = 32


def strassen_matmul(
    left: np.ndarray, right: np.ndarray, base_case_size: int = BASE_CASE_SIZE
) -> np.ndarray:
    """Compute ``left @ right`` for int64 matrices of any shape, using seven half-size products instead of eight.

    Odd dimensions are zero-padded. Only addition, subtraction and multiplication are used, so the result is exact
    whenever it fits in 64 bits, even if an intermediate sum overflows.
    """
    (n_rows, n_inner), n_columns = left.shape, right.shape[1]
    if min(n_rows, n_inner, n_columns) <= base_case_size:
        return np.einsum("ij,jk->ik", left, np.ascontiguousarray(right))
    (a11, a12, a21, a22), (b11, b12, b21, b22) = _split_quadrants(
        left
    ), _split_quadrants(right)
    m1 = strassen_matmul(a11 + a22, b11 + b22, base_case_size)
    m2 = strassen_matmul(a21 + a22, b11, base_case_size)
    m3 = strassen_matmul(a11, b12 - b22, base_case_size)
    m4 = strassen_matmul(a22, b21 - b11, base_case_size)
    m5 = strassen_matmul(a11 + a12, b22, base_case_size)
    m6 = strassen_matmul(a21 - a11, b11 + b12, base_case_size)
    m7 = strassen_matmul(a12 - a22, b21 + b22, base_case_size)
    return np.block([[m1 + m4 - m5 + m7, m3 + m5], [m2 + m4, m1 - m2 + m3 + m6]])[
        :n_rows, :n_columns
    ]


def _split_quadrants(matrix: np.ndarray) -> list[np.ndarray]:
    padded = np.pad(matrix, [(0, dim % 2) for dim in matrix.shape])
    return [
        quadrant for half in np.vsplit(padded, 2) for quadrant in np.hsplit(half, 2)
    ]
