"""Monte Carlo simulation of future portfolio values by bootstrapping historical daily losses."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from barloom.plans.sizing import get_fixed_partition_count
from barloom.settings import SESSIONS_PER_YEAR

_PERCENTILES = (5, 50, 95)
_METRIC_COLUMNS = (*(f"value_{level}" for level in _PERCENTILES), "dip_chance")


def simulate_portfolio_values(
    losses: DataFrame,
    horizons: Sequence[int] = (20, SESSIONS_PER_YEAR),
    loss_threshold: float = 0.1,
    num_paths: int = 6_000,
    seed: int = 0,
) -> DataFrame:
    """Estimate final value percentiles and ``dip_chance`` for each portfolio and horizon.

    ``dip_chance`` is the probability of losing more than the fraction ``loss_threshold`` of the
    starting value at any point within the horizon.

    ``losses`` comes from :func:`barloom.operators.clients.compute_daily_losses`. Each path
    subtracts one uniformly sampled loss per session, without compounding. With 6,000 paths, a
    probability has a standard error of at most 0.0065. Paths are aggregated within the task and
    seeded from ``seed`` and the portfolio ID, so reruns and task retries give the same result.
    """
    if not horizons or min(horizons) < 1 or num_paths < 1:
        raise ValueError(
            "the outlook needs at least one future and horizons of a session or more"
        )
    row_type = pa.struct(
        {"horizon": pa.int32()} | dict.fromkeys(_METRIC_COLUMNS, pa.float64())
    )

    def simulate(rng_seed: int, value: float, history: np.ndarray) -> list[tuple]:
        rng, rows = np.random.default_rng(rng_seed), []
        total_loss = np.zeros(num_paths)
        max_loss = np.full(num_paths, -np.inf)
        for session in range(1, max(horizons) + 1):
            total_loss += history.take(rng.integers(len(history), size=num_paths))
            np.maximum(max_loss, total_loss, out=max_loss)
            if session in horizons:
                values = np.percentile(
                    value - total_loss, _PERCENTILES, method="inverted_cdf"
                )
                rows.append(
                    (
                        session,
                        *values,
                        np.mean(value - max_loss < (1 - loss_threshold) * value),
                    )
                )
        return rows

    @F.arrow_udf(from_arrow_type(pa.list_(row_type)))
    def simulate_udf(
        seeds: pa.Array, values: pa.Array, histories: pa.Array
    ) -> pa.Array:
        loss_arrays = (history.values.to_numpy() for history in histories)
        rows = map(simulate, seeds.to_pylist(), values.to_pylist(), loss_arrays)
        return pa.array(list(rows), pa.list_(row_type))

    portfolio_seed = F.shiftrightunsigned(F.xxhash64("portfolio_id", F.lit(seed)), 1)
    return (
        # Rows are small but CPU-heavy, so fix the partition count to stop Spark coalescing by size.
        losses.repartition(
            get_fixed_partition_count(losses.sparkSession), "portfolio_id"
        )
        .select(
            "*", F.inline_outer(simulate_udf(portfolio_seed, "market_value", "losses"))
        )
        .select("portfolio_id", "horizon", "market_value", *_METRIC_COLUMNS)
    )
