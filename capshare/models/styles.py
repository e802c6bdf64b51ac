"""Roster-building styles: clustering, PCA and nearest-neighbour search on team-season cap shares."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capshare.models.tables import create_result_table
from capshare.operators.joins import join_null_safe
from capshare.operators.kmeans import assign_kmeans_clusters
from capshare.operators.moments import compute_moments
from capshare.operators.neighbours import find_nearest_neighbours
from capshare.plans.panels.features import CAP_SHARE_COLUMNS, load_cap_features
from capshare.rules import STANDARD, Rules
from capshare.sources.scratch import materialize
from capshare.sources.sinks import export_csv

# A run converges once no centre moves by more than this fraction of the data's spread, capped to resist outliers.
CONVERGENCE_TOLERANCE = 0.005
TYPICAL_SPREAD = 0.1


def assign_clusters(features: DataFrame, clusters: int, seed: int) -> DataFrame:
    """Add a ``cluster`` column from the best of several k-means runs. Reads ``features`` several times."""
    moments = compute_moments(features, CAP_SHARE_COLUMNS)
    if not moments.n:
        return features.withColumn("cluster", F.lit(0))
    tolerance = CONVERGENCE_TOLERANCE * min(
        math.sqrt(moments.scatter.trace() / moments.n), TYPICAL_SPREAD
    )
    return assign_kmeans_clusters(
        features, ["year", "team"], CAP_SHARE_COLUMNS, clusters, seed, tolerance
    )


def summarise_clusters(clustered_df: DataFrame) -> DataFrame:
    """Compute each cluster's size, mean win percentage and mean cap shares."""
    mean_exprs = (
        f"avg({name}) AS mean_{name}" for name in ["win_pct", *CAP_SHARE_COLUMNS]
    )
    return clustered_df.groupBy("cluster").agg(
        *map(F.expr, ["count(*) AS team_seasons", *mean_exprs])
    )


def principal_components(features: DataFrame, components: int) -> DataFrame:
    """Return the cap shares' leading PCA loadings, signed so each component's largest in magnitude is positive."""
    moments = compute_moments(features, CAP_SHARE_COLUMNS)
    rows = []
    if moments.n >= 2:
        variances, eigenvectors = np.linalg.eigh(moments.scatter / (moments.n - 1))
        variances = np.maximum(variances, 0)
        for component, variance, vector in zip(
            range(1, components + 1), variances[::-1], eigenvectors.T[::-1]
        ):
            loadings = vector * np.sign(vector[np.abs(vector).argmax()])
            ratio = variance / variances.sum() if variances.any() else None
            rows += [
                (component, term, loading, variance, ratio)
                for term, loading in zip(CAP_SHARE_COLUMNS, loadings)
            ]
    schema = (
        "component int, term string, loading double, variance double, explained double"
    )
    return create_result_table(features.sparkSession, rows, schema)


def allocation_clusters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    clusters: int = 4,
    seed: int = 0,
    rules: Rules = STANDARD,
) -> DataFrame:
    """Cluster team-seasons by cap allocation and write a summary of each cluster."""
    num_partitions = spark.sparkContext.defaultParallelism
    features = materialize(
        load_cap_features(spark, data_dir, rules).repartition(num_partitions, "team")
    )
    clustered_df = assign_clusters(features, clusters, seed)
    profiles = export_csv(
        summarise_clusters(clustered_df), output_dir, "results/allocation_clusters"
    )
    distance = (
        "sqrt("
        + " + ".join(f"pow({name} - mean_{name}, 2)" for name in CAP_SHARE_COLUMNS)
        + ") AS distance"
    )
    return join_null_safe(clustered_df, profiles, ["cluster"]).selectExpr(
        "year", "team", "win_pct", "cluster", distance
    )


def allocation_components(
    spark: SparkSession, data_dir: str, *, components: int = 3, rules: Rules = STANDARD
) -> DataFrame:
    """Find the main trade-offs between positions, as principal components of the cap shares."""
    return principal_components(load_cap_features(spark, data_dir, rules), components)


def similar_allocations(
    spark: SparkSession, data_dir: str, *, count: int = 5, rules: Rules = STANDARD
) -> DataFrame:
    """Find each team-season's nearest neighbours by cap allocation among other teams, with their win percentages."""
    points = materialize(
        load_cap_features(spark, data_dir, rules).select(
            "year", "team", "win_pct", *CAP_SHARE_COLUMNS
        )
    )
    return find_nearest_neighbours(
        points, ["year", "team"], "team", CAP_SHARE_COLUMNS, count
    )
