"""K-means customer clustering on standardised recency, frequency and spend.

MLlib provides the initial centres. Further k-means iterations add guarantees that it lacks: no
cluster is empty, each centre is the mean of its members, and the within-cluster sum of squares is
no higher than that of the rule-based segments.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tallyline.concurrency import run_concurrently
from tallyline.functions.numeric import snap_to_zero
from tallyline.functions.reshape import create_single_row_df
from tallyline.operators import rfm
from tallyline.storage.scratch import materialize

N_CLUSTERS = 6
FEATURE_COLUMNS = tuple(f"{metric}_z" for metric in rfm.METRICS)
# Clustering has converged once at most this fraction of customers would be reassigned.
CONVERGENCE_TOLERANCE = 0.01
MAX_ITERATIONS = 200
CUSTOMERS_PER_TASK = 100_000
# Round centres so that floating-point summation order cannot change cluster assignments.
CENTRE_DECIMALS = 12

Centres = Sequence[Sequence[float]]


@dataclass(frozen=True)
class Clustering:
    """Assignments for customers with an order date, plus centres and scaling to assign new ones."""

    members: DataFrame
    centres: DataFrame
    scaling: DataFrame


def _squared_distances(centres: Centres) -> str:
    distance_exprs = (
        " + ".join(
            f"pow({feature} - ({float(coord)!r}D), 2)"
            for feature, coord in zip(FEATURE_COLUMNS, centre)
        )
        for centre in centres
    )
    return f"array({', '.join(distance_exprs)})"


def _nearest_centre(centres: Centres) -> Column:
    distances = _squared_distances(
        [[round(coord, CENTRE_DECIMALS) for coord in c] for c in centres]
    )
    return F.expr(f"int(array_position({distances}, array_min({distances}))) - 1")


def _collect_cluster_stats(
    points: DataFrame, cluster_col: Column, is_reassigned: Column | None = None
) -> list[Row]:
    """Collect each non-empty cluster's size, centre, sum of squares and reassignment count."""
    total_variance = " + ".join(
        f"if(min({feature}) < max({feature}), var_pop({feature}), 0)"
        for feature in FEATURE_COLUMNS
    )
    summary = points.groupBy(cluster_col.alias("group")).agg(
        F.count("*").alias("size"),
        F.array(*[F.avg(feature) for feature in FEATURE_COLUMNS]).alias("centre"),
        F.expr(f"count(*) * ({total_variance}) AS cost"),
        F.count_if(F.lit(False) if is_reassigned is None else is_reassigned).alias(
            "moved"
        ),
    )
    return sorted(summary.collect())


def _proposed_centres(points: DataFrame, k: int, seed: int) -> Centres:
    """Fit initial centres with MLlib. Its seeding depends on row order, so the rows are sorted."""
    n_points = points.count()
    if n_points == 0:
        return [[0.0] * len(FEATURE_COLUMNS)]
    sorted_points = (
        points.repartition(math.ceil(n_points / CUSTOMERS_PER_TASK), "user_id")
        .sortWithinPartitions("user_id")
        .select(array_to_vector(F.array(*FEATURE_COLUMNS)).alias("features"))
    )
    # The block solver fails when there are fewer distinct points than clusters.
    model = KMeans(k=k, seed=seed, tol=1e-2, solver="row").fit(
        materialize(sorted_points)
    )
    return sorted(centre.tolist() for centre in model.clusterCenters())


def _iterate_until_converged(
    points: DataFrame, centres: Centres, clusters: list[Row], k: int
) -> tuple[Centres, list[Row]]:
    """Run k-means iterations from ``centres`` and their ``clusters`` until convergence."""
    for _ in range(MAX_ITERATIONS):
        means = [cluster.centre for cluster in clusters]
        worst_cluster = max(clusters, key=lambda cluster: cluster.cost, default=None)
        if worst_cluster is None or worst_cluster.cost == 0:
            return centres, clusters
        if len(clusters) < k:
            squared_distance = F.expr(
                f"{_squared_distances([worst_cluster.centre])}[0]"
            )
            members = points.filter(
                _nearest_centre(centres) == worst_cluster.group
            ).select(*FEATURE_COLUMNS)
            means.append(
                list(members.orderBy(squared_distance.desc(), *FEATURE_COLUMNS).first())
            )
        next_clusters = _collect_cluster_stats(
            points,
            _nearest_centre(means),
            _nearest_centre(means) != _nearest_centre(centres),
        )
        reassigned_fraction = sum(c.moved for c in next_clusters) / sum(
            c.size for c in next_clusters
        )
        if len(clusters) >= k and reassigned_fraction <= CONVERGENCE_TOLERANCE:
            return centres, clusters
        centres, clusters = means, next_clusters
    raise RuntimeError(f"The clusters did not settle within {MAX_ITERATIONS} steps.")


def cluster_customers(
    customers: DataFrame, k: int = N_CLUSTERS, seed: int = 0
) -> Clustering:
    """Cluster the customers that have an order date. Deterministic for a given input and seed."""
    spark = customers.sparkSession
    scaling_stats = rfm.scaling(customers)
    z_score_cols = [
        z.alias(feature)
        for feature, z in zip(FEATURE_COLUMNS, rfm.z_scores(scaling_stats).values())
    ]
    points = customers.filter("recency IS NOT NULL").select("user_id", *z_score_cols)

    def fit_kmeans() -> tuple[Centres, list[Row]]:
        centres = _proposed_centres(points, k, seed)
        return centres, _collect_cluster_stats(points, _nearest_centre(centres))

    def collect_segment_stats() -> list[Row]:
        segmented = (
            rfm.segments(customers)
            .filter("recency IS NOT NULL")
            .select("segment", *z_score_cols)
        )
        return _collect_cluster_stats(segmented, F.col("segment"))

    (centres, clusters), segments = run_concurrently(
        spark, fit_kmeans, collect_segment_stats
    )
    if len(segments) <= k and sum(s.cost for s in segments) < sum(
        c.cost for c in clusters
    ):
        centres = [segment.centre for segment in segments]
        clusters = _collect_cluster_stats(points, _nearest_centre(centres))
    centres, clusters = _iterate_until_converged(points, centres, clusters, k)

    active_centres = [centres[cluster.group] for cluster in clusters] or centres
    means = [cluster.centre for cluster in clusters] or centres
    distance = snap_to_zero(F.expr(f"sqrt({_squared_distances(means)}[cluster])"))
    members = points.withColumn("cluster", _nearest_centre(active_centres)).withColumn(
        "distance", distance
    )
    scaling_rows = [
        F.struct(
            F.lit(metric).alias("metric"),
            F.lit(mean).cast("double").alias("mean"),
            F.lit(stddev).alias("std"),
        )
        for metric, (mean, stddev) in scaling_stats.items()
    ]
    return Clustering(
        members=members,
        centres=members.groupBy("cluster").agg(
            F.count("*").alias("n_customers"),
            *[F.avg(feature).alias(feature) for feature in FEATURE_COLUMNS],
        ),
        scaling=create_single_row_df(spark, F.inline(F.array(*scaling_rows))),
    )
