"""K-means clustering of buyers by recency, frequency and monetary (RFM) scores.

Three scores from 1 to 5 give at most 125 combinations. Spark counts the buyers per combination,
and k-means weighted by those counts is equivalent to k-means on all buyers.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.models.customer_reports import RFM_SCORES, RFM_WEIGHTS, filter_buyers
from tallyhouse.session import reliable_checkpoint
from tallyhouse.sources.literal import create_local_dataframe

KMEANS_RESTARTS = 50

_ASSIGNMENT_SCHEMA = ", ".join(
    [
        *(f"{score} BIGINT" for score in RFM_SCORES),
        "cluster_id BIGINT",
        *(f"center_{dimension} DOUBLE" for dimension in RFM_WEIGHTS),
    ]
)


def assign_rfm_clusters(
    customer_ltv: DataFrame, num_clusters: int = 5, seed: int = 42
) -> DataFrame:
    """Return each buyer's cluster and its center, numbering clusters by descending total score."""
    buyer_scores = reliable_checkpoint(
        filter_buyers(customer_ltv).select("user_id", *RFM_SCORES)
    )
    score_counts = np.array(sorted(buyer_scores.groupBy(*RFM_SCORES).count().collect()))
    assignments = []
    if len(score_counts):
        points = score_counts[:, :-1]
        weights = score_counts[:, -1]
        labels, centers = fit_weighted_kmeans(
            points, weights, min(num_clusters, len(points)), seed
        )
        cluster_ids = 1 + np.argsort(np.argsort(-centers.sum(axis=1), kind="stable"))
        assignments = [
            (*point.tolist(), int(cluster_ids[label]), *centers[label].tolist())
            for point, label in zip(points, labels, strict=True)
        ]
    cluster_lookup = create_local_dataframe(
        buyer_scores.sparkSession, assignments, _ASSIGNMENT_SCHEMA
    )
    return buyer_scores.join(F.broadcast(cluster_lookup), list(RFM_SCORES)).select(
        "user_id", *cluster_lookup.columns
    )


def fit_weighted_kmeans(
    points: np.ndarray, weights: np.ndarray, num_clusters: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the labels and centers of the k-means restart with the lowest weighted inertia.

    Points must be distinct. No returned cluster is empty.
    """
    rng = np.random.default_rng(seed)
    runs = [
        _run_lloyd_iterations(
            points, weights, _init_kmeans_plus_plus(points, weights, num_clusters, rng)
        )
        for _ in range(KMEANS_RESTARTS)
    ]
    return min(
        runs, key=lambda run: weights @ _squared_distances(points, run[1]).min(axis=1)
    )


def _init_kmeans_plus_plus(
    points: np.ndarray, weights: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample initial centers with k-means++, in proportion to weighted squared distance."""
    center_indices, sampling_weights = [], weights
    for _ in range(num_clusters):
        center_indices.append(
            rng.choice(len(points), p=sampling_weights / sampling_weights.sum())
        )
        sampling_weights = weights * _squared_distances(
            points, points[center_indices]
        ).min(axis=1)
    return points[center_indices]


def _run_lloyd_iterations(
    points: np.ndarray, weights: np.ndarray, centers: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run Lloyd's algorithm until every point is assigned to its nearest center."""
    point_indices = np.arange(len(points))
    cluster_indices = range(len(centers))
    labels = _squared_distances(points, centers).argmin(axis=1)
    while True:
        centers = np.array(
            [
                np.average(points, axis=0, weights=weights * (labels == c))
                for c in cluster_indices
            ]
        )
        distances = _squared_distances(points, centers)
        min_distances = distances.min(axis=1)
        if np.allclose(distances[point_indices, labels], min_distances):
            return labels, centers
        labels = distances.argmin(axis=1)
        for empty_cluster in np.setdiff1d(cluster_indices, labels):
            can_reassign = np.bincount(labels)[labels] > 1
            labels[np.where(can_reassign, min_distances, -1).argmax()] = empty_cluster


def _squared_distances(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    return ((points[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2)
