"""K-means initialized from a given cluster assignment.

Spark ML's KMeans uses random initialization. Starting from a meaningful assignment makes the result
deterministic and never worse than that assignment, since no iteration increases the sum of squared
distances.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from barloom.errors import ConvergenceError
from barloom.plans.lineage import materialize_with_metrics

Centres = list[list[float]]

_SQUARED_DISTANCE_TOLERANCE = 1e-24


def with_standardized_point(
    df: DataFrame, features: Sequence[str], fitted_on: Column | None = None
) -> DataFrame:
    """Checkpoint ``df`` and add ``point``, an array of the features scaled to z-scores.

    Mean and variance are computed over the rows matching ``fitted_on`` (all rows by default).
    Features that are constant over those rows are set to 0.
    """
    aggregates = {}
    for name in features:
        value = F.col(name) if fitted_on is None else F.when(fitted_on, F.col(name))
        aggregates[f"mean_{name}"] = F.avg(value)
        aggregates[f"spread_{name}"] = F.when(
            F.max(value) > F.min(value), F.stddev_pop(value)
        )
    df, metrics = materialize_with_metrics(df, **aggregates)

    def standardize(name: str) -> Column:
        mean = metrics[f"mean_{name}"]
        stddev = metrics[f"spread_{name}"]
        return (F.col(name) - mean) / stddev if stddev else F.lit(0.0)

    return df.withColumn("point", F.array(*map(standardize, features)))


def nearest_centre(centres: Centres) -> Column:
    """Return the index of the centre nearest to ``point``, breaking ties by lowest index."""
    distances = _squared_distances(centres)
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def fit_kmeans(
    points: DataFrame,
    initial_assignment: Column,
    clusters: int,
    dimensions: int,
    min_stable_ratio: float = 0.99,
    max_steps: int = 1_000,
) -> tuple[Column, dict[int, list[float]]]:
    """Run k-means from ``initial_assignment`` until ``min_stable_ratio`` of points are stable.

    A point is stable if it is already assigned to its nearest cluster mean. Returns an expression
    that assigns any ``point`` to its cluster, and each cluster's mean. Each iteration runs one
    aggregation and collects only one row per cluster. Raises ``ConvergenceError`` if the assignment
    has not converged after ``max_steps`` iterations.
    """
    centres = [group.mean for group in _groups(points, initial_assignment, dimensions)]
    if not centres:
        return F.lit(0), {}
    assignment, means = initial_assignment, {}
    for _ in range(max_steps):
        nearest = nearest_centre(centres)
        distance = F.array_min(_squared_distances(centres)).alias("distance")
        groups = _groups(
            points,
            nearest,
            dimensions,
            F.count_if(nearest == assignment).alias("stayed"),
            F.max(F.struct(distance, "point")).alias("farthest"),
        )
        farthest = sorted((group.farthest for group in groups), reverse=True)
        outliers = [
            point for point in farthest if point.distance > _SQUARED_DISTANCE_TOLERANCE
        ]
        converged = sum(g.stayed for g in groups) >= min_stable_ratio * sum(
            g.size for g in groups
        )
        if means and converged and (len(means) == clusters or not outliers):
            return assignment, means
        assignment = nearest
        means = {group.cluster: group.mean for group in groups}
        # Reinitialize empty clusters at the points farthest from their nearest centre.
        new_centres = [outlier.point for outlier in outliers[: clusters - len(groups)]]
        centres = [*means.values(), *new_centres]
    raise ConvergenceError(f"clusters were still moving after {max_steps} steps")


def _squared_distances(centres: Centres) -> Column:
    def squared_distance_sql(centre: list[float]) -> str:
        return " + ".join(
            f"pow(point[{axis}] - {value!r}d, 2)" for axis, value in enumerate(centre)
        )

    return F.expr(f"array({', '.join(map(squared_distance_sql, centres))})")


def _groups(
    points: DataFrame, cluster: Column, dimensions: int, *aggregates: Column
) -> list[Row]:
    mean = F.expr(
        f"array({', '.join(f'avg(point[{axis}])' for axis in range(dimensions))})"
    )
    groups = points.groupBy(cluster.alias("cluster"))
    return sorted(
        groups.agg(
            mean.alias("mean"), F.count("*").alias("size"), *aggregates
        ).collect()
    )
