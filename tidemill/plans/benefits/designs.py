"""Cluster plans into benefit designs using k-means on their position flags.

Plans with identical flags are aggregated into one weighted point, so after a single scan the cost depends on the
number of distinct designs rather than the number of plans. Multiple runs are initialized with k-means++ and share
each pass over the points until all converge; only cluster summaries are collected to the driver. Spark ML's k-means
isn't used because its initialization ignores weights and depends on partitioning. This implementation uses hash-based
sampling and integer sums, so the results are deterministic.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tidemill.operators.aggregates import count_by
from tidemill.operators.filters import all_not_null, filter_equals
from tidemill.operators.joins import join_on
from tidemill.plans.benefits.landscape import PLAN_KEY
from tidemill.plans.benefits.programmes import Programme
from tidemill.runtime import materialize, create_literal_df


@dataclass(frozen=True)
class DesignClusters:
    """Cluster assignments per plan and year, plus each cluster's ``plan_count`` and centroid (``mean``)."""

    plans: DataFrame
    means: DataFrame


def cluster_designs(
    benefits: DataFrame, programme: Programme, clusters: int = 8, num_runs: int = 10
) -> DesignClusters:
    """Cluster a programme's plans into at most ``clusters`` designs, keeping the best of ``num_runs`` converged runs.

    A plan's flags are the bitwise OR of its groups' flags.
    """
    width = programme.width
    programme_benefits = filter_equals(benefits, "programme", programme.name).filter(
        all_not_null(PLAN_KEY)
    )
    plans = materialize(
        programme_benefits.groupBy(*PLAN_KEY).agg(
            F.bit_or("position_bits").alias("bits")
        )
    )
    points = materialize(count_by(plans, ["bits"], "weight"))

    seeds = _init_centroids(points, clusters, num_runs)
    converged_runs = _run_lloyd_iterations(
        points,
        {
            run_id: _unpack_bits(np.array(bits), width)
            for run_id, bits in enumerate(seeds)
            if bits
        },
    )
    best_run = min(converged_runs, key=_squared_error, default=[])
    centroids = np.array([_centroid(cluster) for cluster in best_run])

    def assign_clusters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster_ids, distances = _find_nearest_centroids(
                _unpack_bits(batch["bits"].to_numpy(), width), centroids
            )
            yield pa.record_batch(
                {
                    "bits": batch["bits"],
                    "cluster_id": cluster_ids,
                    "squared_distance": distances,
                }
            )

    flag_string = F.concat(
        *(F.getbit("bits", F.lit(position)).cast("string") for position in range(width))
    )
    assignments = points.selectExpr("bigint(bits) AS bits").mapInArrow(
        assign_clusters, "bits bigint, cluster_id int, squared_distance double"
    )
    assignments = assignments.select(
        "bits", flag_string.alias("flags"), "cluster_id", "squared_distance"
    )
    summary_rows = [
        (cluster_id, cluster.plans, _centroid(cluster))
        for cluster_id, cluster in enumerate(best_run)
    ]
    means = create_literal_df(
        benefits.sparkSession,
        summary_rows,
        "cluster_id int, plan_count bigint, mean array<double>",
    )
    return DesignClusters(join_on(plans, assignments, ["bits"]).drop("bits"), means)


def _init_centroids(points: DataFrame, clusters: int, num_runs: int) -> list[list[int]]:
    """Sample each run's initial centroids using weighted k-means++.

    A point's sampling probability is proportional to its weight times its squared distance to the run's nearest seed.
    """

    def sample_next_seed(run_id: int, run_seeds: list[int]) -> Column:
        distances = [F.bit_count(F.col("bits").bitwiseXOR(seed)) for seed in run_seeds]
        sampling_weight = F.col("weight") * F.array_min(
            F.array(*distances or [F.lit(1)])
        )
        uniform = (
            F.shiftrightunsigned(
                F.xxhash64("bits", F.lit(run_id), F.lit(len(run_seeds))), 11
            )
            + 1
        ) / 2.0**53
        return F.min(
            F.when(
                sampling_weight > 0, F.struct(-F.log(uniform) / sampling_weight, "bits")
            )
        )["bits"]

    seeds: list[list[int]] = [[] for _ in range(num_runs)]
    for _ in range(clusters):
        next_seeds = points.agg(
            *(
                sample_next_seed(run_id, run_seeds)
                for run_id, run_seeds in enumerate(seeds)
            )
        ).first()
        if None in tuple(next_seeds):
            break
        seeds = [
            [*run_seeds, seed]
            for run_seeds, seed in zip(seeds, next_seeds, strict=True)
        ]
    return seeds


def _run_lloyd_iterations(
    points: DataFrame, centroids_by_run: dict[int, np.ndarray]
) -> Iterator[list[Row]]:
    """Run Lloyd's algorithm, yielding each run's clusters once its centroids converge.

    Empty clusters are reinitialized with the points farthest from their assigned centroids.
    """
    seen_states = set()
    while centroids_by_run:
        seen_states |= {
            (run_id, centroids.tobytes())
            for run_id, centroids in centroids_by_run.items()
        }
        cluster_stats = sorted(_aggregate_clusters(points, centroids_by_run).collect())
        for run_id, centroids in list(centroids_by_run.items()):
            clusters = [cluster for cluster in cluster_stats if cluster.run == run_id]
            updated_centroids = np.array([_centroid(cluster) for cluster in clusters])
            farthest_points = sorted(
                (cluster.farthest for cluster in clusters), reverse=True
            )
            replacement_seeds = np.resize(
                [point.bits for point in farthest_points],
                len(centroids) - len(clusters),
            )
            centroids_by_run[run_id] = np.vstack(
                [updated_centroids, _unpack_bits(replacement_seeds, centroids.shape[1])]
            )
            if (run_id, centroids_by_run[run_id].tobytes()) in seen_states:
                del centroids_by_run[run_id]
                yield clusters


def _aggregate_clusters(
    points: DataFrame, centroids_by_run: Mapping[int, np.ndarray]
) -> DataFrame:
    """Compute the plan count, per-position flag counts and farthest point for each run and cluster."""
    width = next(iter(centroids_by_run.values())).shape[1]

    def compute_partial_aggregates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            bits = batch["bits"].to_numpy().astype(np.int64)
            weights = batch["weight"].to_numpy()
            flags = _unpack_bits(bits, width)
            for run_id, centroids in centroids_by_run.items():
                cluster_ids, distances = _find_nearest_centroids(flags, centroids)
                is_member = cluster_ids == np.unique(cluster_ids)[:, None]
                farthest_idx = np.where(is_member, distances, -1).argmax(axis=1)
                partial_aggregates = {
                    "run": np.full(len(is_member), run_id),
                    "cluster": cluster_ids[farthest_idx],
                    "plans": is_member @ weights,
                    "flagged": list(((is_member * weights) @ flags).astype(np.int64)),
                    "distance": distances[farthest_idx],
                    "bits": np.where(
                        is_member & (distances == distances[farthest_idx, None]),
                        bits,
                        -1,
                    ).max(axis=1),
                }
                yield pa.record_batch(partial_aggregates)

    schema = "run bigint, cluster int, plans bigint, flagged array<bigint>, distance double, bits bigint"
    by_cluster = points.mapInArrow(compute_partial_aggregates, schema).groupBy(
        "run", "cluster"
    )
    return by_cluster.agg(
        F.sum("plans").alias("plans"),
        F.expr(
            f"array({', '.join(f'sum(flagged[{position}])' for position in range(width))}) AS flagged"
        ),
        F.max(F.struct("distance", "bits")).alias("farthest"),
    )


def _unpack_bits(bits: np.ndarray, width: int) -> np.ndarray:
    return (bits[:, None] >> np.arange(width) & 1).astype(float)


def _find_nearest_centroids(
    flags: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    distances = np.column_stack(
        [((flags - centroid) ** 2).sum(axis=1) for centroid in centroids]
    )
    return distances.argmin(axis=1).astype(np.int32), distances.min(axis=1)


def _centroid(cluster: Row) -> np.ndarray:
    return np.array(cluster.flagged) / cluster.plans


def _squared_error(clusters: list[Row]) -> float:
    # Flags are binary, so a cluster's variance at each position is mean * (1 - mean).
    return sum(
        cluster.plans * (_centroid(cluster) * (1 - _centroid(cluster))).sum()
        for cluster in clusters
    )
