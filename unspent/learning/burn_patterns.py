"""K-means clustering of cycles by the distribution of booked hours across their four weeks.

Centroids are initialised to one-hot vectors, one per week, rather than randomly as in Spark's
k-means. This makes the labels deterministic, and the result is never worse than grouping cycles by
their busiest week.
"""

from itertools import pairwise
from math import ceil, dist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from unspent.functions.breakage import IS_CLOSED
from unspent.settings import Settings
from unspent.sources.scratch import temporary

SHARE_COLUMNS = ["week1_share", "week2_share", "week3_share", "week4_share"]

Centroids = list[tuple[float, ...]]

_GRID_RESOLUTION = 1000
_CONVERGENCE_TOLERANCE = 0.005


def weekly_shares(cycle_usage: DataFrame, settings: Settings) -> DataFrame:
    """Return the share of booked hours in each quarter of every closed cycle with lessons."""
    end_days = [ceil(settings.cycle_days * quarter / 4) - 1 for quarter in (1, 2, 3, 4)]
    cumulative_booked = ["0", *[f"hundredths_by_day[{day}]" for day in end_days]]
    share_exprs = [
        f"({after} - {before}) / hundredths AS {name}"
        for name, (before, after) in zip(SHARE_COLUMNS, pairwise(cumulative_booked))
    ]
    return cycle_usage.filter(f"{IS_CLOSED} AND hundredths > 0").selectExpr(
        "payment_id", *share_exprs
    )


def fit_centroids(shares: DataFrame, most_iterations: int = 300) -> Centroids:
    """Run Lloyd's algorithm on :func:`weekly_shares`, raising if the centroids do not converge.

    Shares are first quantised to thousandths and cycles counted per grid cell. Each iteration then
    scans cells instead of cycles and sums integers, so totals do not depend on summation order.
    """
    cell_keys = [
        F.expr(f"CAST(round({name} * {_GRID_RESOLUTION}) AS BIGINT) AS {name}")
        for name in SHARE_COLUMNS
    ]
    weighted_means = [
        F.expr(f"sum({name} * count) / sum({_GRID_RESOLUTION} * count)")
        for name in SHARE_COLUMNS
    ]
    centroids = [
        tuple(float(week == peak_week) for week in SHARE_COLUMNS)
        for peak_week in SHARE_COLUMNS
    ]
    with temporary(shares.groupBy(*cell_keys).count()) as cell_counts:
        for _ in range(most_iterations):
            rows = (
                cell_counts.groupBy(_nearest_centroid(centroids, _GRID_RESOLUTION))
                .agg(*weighted_means)
                .collect()
            )
            updated = {pattern: tuple(centroid) for pattern, *centroid in rows}
            previous, centroids = centroids, [
                updated.get(*indexed_centroid)
                for indexed_centroid in enumerate(centroids)
            ]
            if max(map(dist, previous, centroids)) < _CONVERGENCE_TOLERANCE:
                return centroids
    raise RuntimeError(
        f"the booking patterns have not settled after {most_iterations} iterations"
    )


def label(shares: DataFrame, centroids: Centroids) -> DataFrame:
    """Add a ``pattern`` column with the index of the nearest centroid."""
    return shares.withColumn("pattern", _nearest_centroid(centroids))


def summarise_clusters(labelled_df: DataFrame) -> DataFrame:
    """Return the cycle count and mean weekly shares for each cluster."""
    means = [F.avg(name).alias(name) for name in SHARE_COLUMNS]
    return labelled_df.groupBy("pattern").agg(F.expr("count(*) AS cycles"), *means)


def _nearest_centroid(centroids: Centroids, scale: int = 1) -> Column:
    def squared_distance_sql(centroid: tuple[float, ...]) -> str:
        return " + ".join(
            f"pow({name} - {coord * scale}D, 2)"
            for name, coord in zip(SHARE_COLUMNS, centroid)
        )

    candidates = (
        f"struct({squared_distance_sql(centroid)} AS distance, {pattern} AS pattern)"
        for pattern, centroid in enumerate(centroids)
    )
    return F.expr(f"least({', '.join(candidates)}).pattern")
