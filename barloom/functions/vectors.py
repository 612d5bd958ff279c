"""NumPy helpers for processing vectors of returns on executors."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert an Arrow column of equal-length lists to a matrix with one row per list."""
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), width)


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Mean-centre and L2-normalise each row so that dot products are Pearson correlations."""
    centred = matrix - matrix.mean(axis=1, keepdims=True)
    return centred / np.linalg.norm(centred, axis=1, keepdims=True)
