"""Materialize intermediate results as reliable checkpoints that survive executor loss."""

from typing import Any

from pyspark.sql import Column, DataFrame, Observation

from barloom.storage import get_shared_dir


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write ``rows`` to a reliable checkpoint in the shared directory."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def observe_metrics(
    rows: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, Observation]:
    """Attach aggregate metrics that are computed during the next action.

    Run the action directly on the returned DataFrame: after a downstream filter or join, Spark may
    prune the observation from the plan.
    """
    observation = Observation()
    metric_cols = (aggregate.alias(name) for name, aggregate in aggregates.items())
    return rows.observe(observation, *metric_cols), observation


def materialize_with_metrics(
    rows: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also return aggregate metrics computed in the same pass."""
    observed_df, observation = observe_metrics(rows, **aggregates)
    return materialize(observed_df), observation.get
