"""Principal component analysis (PCA) of market returns to extract common factors.

The symbol-by-symbol correlation matrix is never built. Its non-zero eigenvalues equal those of the
date-by-date Gram matrix of the same unit vectors, whose size doesn't depend on the symbol count.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.functions.vectors import to_matrix, normalize_rows
from barloom.operators.return_vectors import ReturnVectors
from barloom.plans.lineage import materialize_with_metrics
from barloom.schemas import create_empty_df

_SCHEMA = {
    "symbol": "string",
    "factor": "int",
    "explained_share": "double",
    "loading": "double",
}
_MIN_EIGENVALUE = 1e-9


def compute_factor_loadings(vectors: ReturnVectors, num_factors: int = 3) -> DataFrame:
    """Return each symbol's correlation with the top factors, and their explained variance ratios.

    Each factor's sign is chosen so that the sum of its loadings is non-negative.
    """
    sessions = vectors.sessions
    returns_df, metrics = materialize_with_metrics(
        vectors.varying(), count=F.count("*")
    )
    if not metrics["count"]:
        return create_empty_df(returns_df.sparkSession, _SCHEMA)

    gram_matrix, vector_sum = _compute_gram_matrix(returns_df, sessions)
    eigenvalues, eigenvectors = np.linalg.eigh(gram_matrix)
    top_indices = [
        i
        for i in np.argsort(-eigenvalues)[:num_factors]
        if eigenvalues[i] >= _MIN_EIGENVALUE
    ]
    components = eigenvectors[:, top_indices] * np.where(
        vector_sum @ eigenvectors[:, top_indices] < 0, -1, 1
    )
    variance_ratios = F.lit((eigenvalues[top_indices] / metrics["count"]).tolist())

    @F.arrow_udf("array<double>")
    def compute_loadings(returns: pa.Array) -> pa.Array:
        projected = normalize_rows(to_matrix(returns, sessions)) @ components
        return pa.array(list(projected), pa.list_(pa.float64()))

    index = F.col("index")
    loadings_df = returns_df.select(
        "symbol", F.posexplode(compute_loadings("returns")).alias("index", "loading")
    )
    return loadings_df.select(
        "symbol",
        (index + 1).alias("factor"),
        variance_ratios[index].alias("explained_share"),
        "loading",
    )


def _compute_gram_matrix(
    returns_df: DataFrame, sessions: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sum of the unit vectors' outer products, and the sum of the vectors themselves."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((sessions + 1, sessions))
        for batch in batches:
            unit_vectors = normalize_rows(to_matrix(batch["returns"], sessions))
            sums += np.vstack([unit_vectors.T @ unit_vectors, unit_vectors.sum(axis=0)])
        yield pa.record_batch({"cell": np.arange(sums.size), "value": sums.ravel()})

    cells = (
        returns_df.select("returns")
        .mapInArrow(compute_partial_sums, "cell bigint, value double")
        .groupBy("cell")
        .agg(F.sum("value").alias("value"))
        .toArrow()
    )
    sums = cells.sort_by("cell")["value"].to_numpy().reshape(sessions + 1, sessions)
    return sums[:-1], sums[-1]
