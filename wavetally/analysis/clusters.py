"""Cluster schools by student topic scores using k-means, separately for each wave.

A single k-means run can converge to a poor local optimum, so multiple starts are run together.
Each iteration is one pass over all schools and collects only sums and centroids. The best start
is then refined until almost no schools change cluster. Results are deterministic across runs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from operator import itemgetter
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wavetally.analysis.workers import register_pickle_by_value
from wavetally.errors import ValidationError
from wavetally.frames import with_columns, aliased_columns, stack
from wavetally.functions.numeric import accurate_sum
from wavetally.functions.sql import array_of, literal
from wavetally.session import run_concurrently
from wavetally.sources.scratch import pin
from wavetally.sources.small import fetch_rows, create_small_dataframe

NUM_CLUSTERS = 4
NUM_STARTS = 100
MAX_ITERATIONS = 300

# A start stays active only while each iteration reduces its cost by more than this fraction.
MIN_COST_IMPROVEMENT = 0.001

# Refinement has converged when at most this fraction of schools would be reassigned.
CONVERGENCE_FRACTION = 0.002

# Differences beyond this many decimals are floating-point noise from summation order.
_DECIMALS = 9

_RESULT_SCHEMA = "survey_year int, school_id bigint, cluster_no int, distance double"


def _squared_distance(point: Sequence[float]) -> str:
    return " + ".join(
        f"pow(profile[{idx}] - {literal(float(value))}, 2)"
        for idx, value in enumerate(point)
    )


def _nearest_centroid(centroids: np.ndarray) -> str:
    candidates = [
        f"struct({_squared_distance(centroid)}, {idx} AS place)"
        for idx, centroid in enumerate(centroids)
    ]
    return f"array_min({array_of(candidates)}).place"


def build_school_profiles(scores: DataFrame, topic_codes: Sequence[str]) -> DataFrame:
    """Pivot one wave's scores into a ``profile`` array per school, dropping schools with missing topics."""
    profile_expr = array_of(
        f"max(if(topic_code <=> {literal(code)}, score, NULL))" for code in topic_codes
    )
    by_school = scores.groupBy("school_id").agg(
        *aliased_columns(n_topics="count(*)", profile=profile_expr)
    )
    return by_school.where(f"n_topics = {len(topic_codes)}").drop("n_topics")


def _map_profile_batches(
    profiles: DataFrame,
    batch_fn: Callable[[np.ndarray, np.ndarray], dict[str, Any]],
    schema: str,
) -> DataFrame:
    """Apply ``batch_fn`` to the hashed school ids and profiles of each Arrow batch."""

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = (
                batch["profile"]
                .flatten()
                .to_numpy()
                .reshape(len(batch), -1)
                .round(_DECIMALS)
            )
            yield pa.record_batch(
                batch_fn(batch["hashed"].to_numpy().view(np.uint64), points)
            )

    register_pickle_by_value()
    return profiles.selectExpr("xxhash64(school_id) AS hashed", "profile").mapInArrow(
        process_batches, schema
    )


def _pairwise_squared_distances(
    points: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    """Return the squared distances between one start's centroids and ``points``."""
    return ((centroids[:, None] - points) ** 2).sum(axis=2)


def init_centroids(profiles: DataFrame, n_features: int, n_clusters: int) -> np.ndarray:
    """Return centroids indexed by start and cluster, sampled with k-means++ (Arthur and Vassilvitskii, 2007).

    Makes one weighted sampling pass per cluster. Each school gets a hash-derived exponential key whose
    rate is its squared distance to the nearest existing centroid, and the smallest key is selected.
    Returns fewer centroids if there are fewer distinct profiles than ``n_clusters``.
    """
    centroids = np.empty((NUM_STARTS, 0, n_features))
    multipliers = (
        np.random.default_rng(0).integers(
            2**63, size=(n_clusters, NUM_STARTS), dtype=np.uint64
        )
        * 2
        + 1
    )

    def sample_candidates(hashes: np.ndarray, points: np.ndarray) -> dict[str, Any]:
        sample_keys = -np.log(
            (((multipliers[centroids.shape[1], :, None] * hashes) >> 12) + 0.5) / 2**52
        )
        if centroids.size:
            weights = np.array(
                [
                    _pairwise_squared_distances(points, start_centroids).min(axis=0)
                    for start_centroids in centroids
                ]
            )
            sample_keys = np.divide(
                sample_keys,
                weights,
                out=np.full_like(sample_keys, np.inf),
                where=weights > 0,
            )
        return {
            "start": np.arange(NUM_STARTS),
            "time": sample_keys.min(axis=1),
            "profile": list(points[sample_keys.argmin(axis=1)]),
        }

    for _ in range(n_clusters):
        candidates = _map_profile_batches(
            profiles,
            sample_candidates,
            "start bigint, time double, profile array<double>",
        ).where("time < 1e300D")
        selected = candidates.groupBy("start").agg(
            *aliased_columns(profile="min(struct(time, profile)).profile")
        )
        selected_rows = sorted(fetch_rows(selected, "centres"), key=itemgetter("start"))
        if not selected_rows:
            break
        centroids = np.concatenate(
            [centroids, [[row["profile"]] for row in selected_rows]], axis=1
        )
    return centroids


def lloyd_step(
    profiles: DataFrame, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each start's cost and updated centroids. Empty clusters are reseeded at the farthest point."""
    n_starts, n_clusters, n_features = centroids.shape

    def aggregate_batch(_: np.ndarray, points: np.ndarray) -> dict[str, Any]:
        totals, farthest = [], []
        for start_centroids in centroids:
            sq_distances = _pairwise_squared_distances(points, start_centroids)
            costs = sq_distances.min(axis=0)
            membership = sq_distances.argmin(axis=0) == np.arange(n_clusters)[:, None]
            totals.extend(
                membership @ np.column_stack([np.ones(len(points)), costs, points])
            )
            farthest.extend(
                [np.append(costs.max(), points[costs.argmax()])] * n_clusters
            )
        return {
            "cell": np.arange(n_starts * n_clusters),
            "totals": totals,
            "remotest": farthest,
        }

    agg_exprs = aliased_columns(
        totals=array_of(
            accurate_sum(f"totals[{idx}]") for idx in range(n_features + 2)
        ),
        remotest="max(remotest)",
    )
    partial_aggs = _map_profile_batches(
        profiles,
        aggregate_batch,
        "cell bigint, totals array<double>, remotest array<double>",
    )
    cluster_stats = sorted(
        fetch_rows(partial_aggs.groupBy("cell").agg(*agg_exprs), "clusters"),
        key=itemgetter("cell"),
    )
    totals, farthest = (
        np.reshape([row[column] for row in cluster_stats], (n_starts, n_clusters, -1))
        for column in ("totals", "remotest")
    )
    sizes = totals[..., :1]
    new_centroids = np.where(
        sizes > 0, totals[..., 2:] / np.maximum(sizes, 1), farthest[..., 1:]
    )
    return totals[..., 1].sum(axis=1), new_centroids.round(_DECIMALS)


def select_best_centroids(profiles: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Iterate each start until its cost plateaus, then return the centroids of the first lowest-cost start."""
    centroids, costs, active = (
        centroids.copy(),
        np.full(len(centroids), np.inf),
        np.arange(len(centroids)),
    )
    while len(active):
        new_costs, centroids[active] = lloyd_step(profiles, centroids[active])
        improved = new_costs < costs[active] * (1 - MIN_COST_IMPROVEMENT)
        costs[active], active = new_costs, active[improved]
    return centroids[np.isclose(costs, costs.min(), rtol=1e-9).argmax()]


def refine_clusters(profiles: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Run Lloyd's algorithm to convergence and return each school's ``cluster_no`` and ``distance``."""
    mean_expr = array_of(
        f"{accurate_sum(f'profile[{idx}]')} / count(*)"
        for idx in range(centroids.shape[1])
    )

    def compute_cluster_stats(
        current_centroids: np.ndarray, previous_centroids: np.ndarray
    ) -> list[dict[str, Any]]:
        n_moved_expr = f"count_if(cluster != {_nearest_centroid(previous_centroids)})"
        grouped = with_columns(
            profiles, cluster=_nearest_centroid(current_centroids)
        ).groupBy("cluster")
        stats = grouped.agg(
            *aliased_columns(
                n="count(*)",
                n_moved=n_moved_expr,
                mean=mean_expr,
                first_school="min(school_id)",
            )
        )
        return sorted(fetch_rows(stats, "clusters"), key=itemgetter("cluster"))

    clusters = compute_cluster_stats(centroids, centroids)
    for _ in range(MAX_ITERATIONS):
        new_centroids = np.array([cluster["mean"] for cluster in clusters])
        new_clusters = compute_cluster_stats(new_centroids, centroids)
        n_schools, n_moved = (
            sum(cluster[column] for cluster in new_clusters)
            for column in ("n", "n_moved")
        )
        if len(clusters) < len(centroids):
            new_centroids = lloyd_step(profiles, centroids[None])[1][0]
            new_clusters = compute_cluster_stats(new_centroids, centroids)
        elif n_moved <= CONVERGENCE_FRACTION * n_schools:
            break
        centroids, clusters = new_centroids, new_clusters
    else:
        raise ValidationError(
            f"The clusters have not settled after {MAX_ITERATIONS} steps"
        )

    when_clauses = " ".join(
        f"WHEN {cluster['cluster']} THEN struct({cluster_no}, sqrt({_squared_distance(cluster['mean'])}))"
        for cluster_no, cluster in enumerate(
            sorted(clusters, key=itemgetter("first_school")), 1
        )
    )
    assignments = with_columns(
        profiles, outcome=f"CASE {_nearest_centroid(centroids)} {when_clauses} END"
    )
    return assignments.select("school_id", "outcome.*").toDF(
        "school_id", "cluster_no", "distance"
    )


def cluster_schools(
    topic_scores: DataFrame, n_clusters: int = NUM_CLUSTERS
) -> DataFrame:
    """Return each school's ``cluster_no`` and centroid distance, numbering clusters by smallest school id."""
    spark = topic_scores.sparkSession
    scores = pin(topic_scores.where("abs(score) < double('inf')"))
    topics = fetch_rows(scores.select("survey_year", "topic_code").distinct(), "topics")
    empty_result = create_small_dataframe(spark, [], _RESULT_SCHEMA)

    def cluster_wave(year: int) -> DataFrame:
        topic_codes = sorted(
            (topic["topic_code"] for topic in topics if topic["survey_year"] == year),
            key=str,
        )
        profiles = pin(
            build_school_profiles(scores.where(f"survey_year = {year}"), topic_codes)
        )
        initial_centroids = init_centroids(profiles, len(topic_codes), n_clusters)
        if not initial_centroids.size:
            return empty_result
        return with_columns(
            refine_clusters(
                profiles, select_best_centroids(profiles, initial_centroids)
            ),
            survey_year=str(year),
        )

    years = {topic["survey_year"] for topic in topics}
    return stack(
        [
            empty_result,
            *run_concurrently(spark, [partial(cluster_wave, year) for year in years]),
        ]
    )
