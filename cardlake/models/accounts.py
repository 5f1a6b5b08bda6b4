"""Cluster each account's transactions independently into pseudo-users.

Every account uses the same deterministic k-means, starting from a single centroid. Each iteration
moves the centroids to their cluster means and, while there are fewer than k, adds the farthest
point as a new centroid. Account size only determines the execution plan: a typical account is
clustered within one task, while large accounts are clustered together using joins and aggregations.
"""

import logging
from collections.abc import Sequence
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlake.functions.transactions import CHIP_VALUES
from cardlake.functions.values import known
from cardlake.models.features import (
    FEATURES,
    drop_missing_features,
    to_weighted_points,
    with_features,
)
from cardlake.models.kmeans import MAX_PASSES, SAME_POINT
from cardlake.models.segments import N_SEGMENTS
from cardlake.operators.joins import broadcast_if_small
from cardlake.session import materialize, create_workspace, spill_to_parquet

log = logging.getLogger(__name__)

MAX_ROWS_IN_TASK = 100_000

# Convergence threshold for the RMS centroid shift (weighted by cluster size), in standard deviations.
_CONVERGENCE_TOLERANCE = 1e-3

_FEATURE_INDICES = range(len(FEATURES))
_SCHEMA = (
    "row_id bigint, user_id string, n_segments int, segment int, converged boolean"
)
_NOT_CONVERGED_MESSAGE = "The segments of account %r did not converge in %d passes."


def segment_accounts(
    tx: DataFrame,
    k: int = N_SEGMENTS,
    max_rows_in_task: int = MAX_ROWS_IN_TASK,
    chip_values: Sequence[str] = CHIP_VALUES,
    max_iterations: int = MAX_PASSES,
) -> DataFrame:
    """Return each valid row's `segment` within its account, and that account's `n_segments`.

    Reaching `max_iterations` without converging logs a warning and sets `converged` to false.
    """
    features_df = drop_missing_features(
        with_features(tx.filter(known("user_id")), chip_values)
    ).select("row_id", "user_id", *[F.col(name).cast("double") for name in FEATURES])
    large_accounts = broadcast_if_small(
        features_df.groupBy("user_id").count().filter(F.col("count") > max_rows_in_task)
    )
    # Pin the partition count: AQE coalesces by data size and would merge these CPU-heavy tasks.
    n_partitions = int(tx.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    segmented = (
        features_df.join(large_accounts, "user_id", "anti")
        .repartition(n_partitions, "user_id")
        .groupBy("user_id")
        .applyInArrow(
            lambda account: _cluster_in_task(account, k, max_iterations), _SCHEMA
        )
    )
    if large_accounts.isEmpty():
        return segmented
    large_account_rows = materialize(
        features_df.join(large_accounts, "user_id", "semi")
    )
    return segmented.unionByName(
        _cluster_distributed(large_account_rows, k, max_iterations)
    )


def _cluster_in_task(account: pa.Table, k: int, max_iterations: int) -> pa.Table:
    values = np.column_stack([account[name].to_numpy() for name in FEATURES])
    points, inverse_indices, weights = np.unique(
        values, axis=0, return_inverse=True, return_counts=True
    )
    if len(points) <= k:
        segments, converged = np.arange(len(points)), True
    else:
        scaled = _standardise_points(points, weights)
        segments, converged = _run_local_kmeans(scaled, weights, k, max_iterations)
    if not converged:
        log.warning(
            _NOT_CONVERGED_MESSAGE, account["user_id"][0].as_py(), max_iterations
        )
    return (
        account.select(["row_id", "user_id"])
        .append_column(
            "n_segments", pa.array(np.full(len(values), segments.max() + 1, np.int32))
        )
        .append_column("segment", pa.array(segments[inverse_indices].astype(np.int32)))
        .append_column("converged", pa.array(np.full(len(values), converged)))
    )


def _standardise_points(points: np.ndarray, weights: np.ndarray) -> np.ndarray:
    proportions = weights / weights.sum()
    centred = points - proportions @ points
    return centred / np.where(
        np.ptp(points, axis=0) > 0, np.sqrt(proportions @ centred**2), np.inf
    )


def _run_local_kmeans(
    points: np.ndarray, weights: np.ndarray, k: int, max_iterations: int
) -> tuple[np.ndarray, bool]:
    """Run weighted k-means in NumPy; return each point's segment and whether the fit converged."""
    centroids = np.zeros_like(points[:1])
    for iteration in count(1):
        deltas = points[:, None] - centroids
        # Use single precision so that the local and distributed plans see the same ties.
        distances = np.einsum("pca,pca->pc", deltas, deltas).astype(np.float32)
        segments = distances.argmin(axis=1)
        min_distances = distances.min(axis=1)
        member_weights = (
            segments == np.flatnonzero(np.bincount(segments))[:, None]
        ) * weights
        sizes = member_weights.sum(axis=1)
        means = member_weights @ points / sizes[:, None]
        if len(means) < k and min_distances.max() > SAME_POINT:
            means = np.vstack([means, points[min_distances.argmax()]])
        elif len(means) == len(centroids):
            converged = (
                ((means - centroids) ** 2).sum(axis=1) - _CONVERGENCE_TOLERANCE**2
            ) @ sizes <= 0
            if converged or iteration >= max_iterations:
                return segments, converged
        centroids = means


def _cluster_distributed(df: DataFrame, k: int, max_iterations: int) -> DataFrame:
    workspace = create_workspace(df.sparkSession)
    stats = broadcast_if_small(_compute_feature_stats(df))
    scaled = df.join(stats, "user_id").select(
        "row_id", "user_id", _scaled_features().alias("point")
    )
    points = to_weighted_points(scaled, ["user_id", "point"])

    initial_state = {
        "centres": [[0.0] * len(FEATURES)],
        "is_done": False,
        "converged": False,
    }
    accounts = points.select(
        "user_id", *[F.lit(value).alias(name) for name, value in initial_state.items()]
    )
    accounts = accounts.distinct()
    for iteration in count(1):
        accounts = spill_to_parquet(accounts, f"{workspace}/{iteration}")
        unfinished = accounts.filter(~F.col("is_done"))
        if unfinished.isEmpty():
            break
        updated = _update_centroids(
            points, unfinished, k, must_stop=iteration >= max_iterations
        )
        accounts = accounts.filter("is_done").unionByName(updated)
    if unconverged := accounts.filter(~F.col("converged")).first():
        log.warning(_NOT_CONVERGED_MESSAGE, unconverged.user_id, max_iterations)
    return _assign_nearest_centroid(scaled, accounts).select(
        "row_id",
        "user_id",
        F.array_size("centres").alias("n_segments"),
        "segment",
        "converged",
    )


def _mean_point() -> Column:
    means = [f"sum(point[{i}] * weight) / sum(weight)" for i in _FEATURE_INDICES]
    return F.array(*map(F.expr, means)).alias("mean")


def _compute_feature_stats(df: DataFrame) -> DataFrame:
    """Compute each feature's mean and standard deviation (null if constant) per account."""
    agg_exprs = []
    for name in FEATURES:
        has_variance = F.max(name) > F.min(name)
        agg_exprs.append(F.avg(name).alias(f"mean_{name}"))
        agg_exprs.append(
            F.when(has_variance, F.stddev_pop(name)).alias(f"deviation_{name}")
        )
    return df.groupBy("user_id").agg(*agg_exprs)


def _scaled_features() -> Column:
    z_scores = [
        f"zeroifnull(({name} - mean_{name}) / deviation_{name})" for name in FEATURES
    ]
    return F.array(*map(F.expr, z_scores))


def _squared_distance(one: Column, other: Column) -> Column:
    deltas = [one[i] - other[i] for i in _FEATURE_INDICES]
    return sum(delta * delta for delta in deltas)


def _assign_nearest_centroid(points: DataFrame, accounts: DataFrame) -> DataFrame:
    distances = F.transform(
        "centres", lambda centroid: _squared_distance(centroid, F.col("point"))
    )
    return (
        points.join(accounts, "user_id")
        .withColumn("distances", distances.cast("array<float>"))
        .withColumn("distance", F.array_min("distances"))
        .withColumn("segment", F.expr("int(array_position(distances, distance) - 1)"))
    )


def _update_centroids(
    points: DataFrame, accounts: DataFrame, k: int, must_stop: bool
) -> DataFrame:
    """Run one k-means iteration for all accounts, collecting at most k means per account."""
    sorted_segments = F.sort_array(F.collect_list(F.struct("segment", "mean", "size")))
    segment_stats = (
        _assign_nearest_centroid(points, accounts)
        .groupBy("user_id", "segment")
        .agg(
            _mean_point(),
            F.sum("weight").alias("size"),
            F.min(F.struct((-F.col("distance")).alias("fit"), "point")).alias("worst"),
        )
        .groupBy("user_id")
        .agg(
            sorted_segments["mean"].alias("means"),
            sorted_segments["size"].alias("sizes"),
            F.min("worst").alias("worst"),
        )
    )
    needs_centroid = (F.array_size("means") < k) & (-F.col("worst.fit") > SAME_POINT)
    has_stable_count = ~needs_centroid & (
        F.array_size("means") == F.array_size("centres")
    )
    sq_shifts = F.zip_with("means", "centres", _squared_distance)
    excess = F.zip_with(
        sq_shifts,
        "sizes",
        lambda sq_shift, size: (sq_shift - _CONVERGENCE_TOLERANCE**2) * size,
    )
    converged = has_stable_count & (
        F.aggregate(excess, F.lit(0.0), lambda acc, x: acc + x) <= 0
    )
    is_done = has_stable_count if must_stop else converged
    centroids = (
        F.when(is_done, F.col("centres"))
        .when(needs_centroid, F.array_append("means", F.col("worst.point")))
        .otherwise(F.col("means"))
    )
    return accounts.join(segment_stats, "user_id").select(
        "user_id",
        centroids.alias("centres"),
        is_done.alias("is_done"),
        converged.alias("converged"),
    )
