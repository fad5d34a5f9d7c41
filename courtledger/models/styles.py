"""Cluster players into playing styles by their per-minute stats."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtledger.models.features import (
    STYLE_MEASURES,
    aggregate_career_totals,
    style_stddevs,
)
from courtledger.models.fitting import (
    MAX_ITERATIONS,
    feature_vector,
    warn_if_not_converged,
)
from courtledger.plans.league import League, Source
from courtledger.session import run_concurrently
from courtledger.sources.commits import write_export
from courtledger.sources.workspace import checkpoint, materialize, scratch_folder

NUM_ARCHETYPES = 6
MIN_MINUTES = 200

_SEEDS = (1, 2, 3, 4)
_PLAYERS_PER_PARTITION = 200_000


def cluster_playing_styles(
    box_scores: DataFrame, model_folder: str, max_iterations: int = MAX_ITERATIONS
) -> DataFrame:
    """Run k-means on standardised per-minute stats. Save the centroids and scaling parameters to ``model_folder``."""
    careers = aggregate_career_totals(box_scores).filter(
        F.col("total_mins") >= MIN_MINUTES
    )
    rates = materialize(
        careers.withColumns(
            {name: F.col(name) / F.col("total_mins") for name in STYLE_MEASURES}
        )
    )
    num_players, means, stddevs = rates.agg(
        F.count("*"), F.array(*map(F.avg, STYLE_MEASURES)), style_stddevs()
    ).first()
    standardised = {
        name: (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, mean, stddev in zip(STYLE_MEASURES, means, stddevs)
    }
    assignments = materialize(
        _cluster(rates.withColumns(standardised), num_players, max_iterations)
    )

    centroids = assignments.groupBy("archetype").agg(
        F.array(*map(F.avg, STYLE_MEASURES)).alias("centre")
    )
    scaling_params = {
        "measures": F.lit(list(STYLE_MEASURES)),
        "means": F.lit(means).cast("array<double>"),
        "spreads": F.lit(stddevs).cast("array<double>"),
    }
    write_export(
        centroids.withColumns(scaling_params), f"{model_folder}/centres", "parquet"
    )

    distance = F.sqrt(
        sum(
            (F.col(name) - F.get("centre", i)) ** 2
            for i, name in enumerate(STYLE_MEASURES)
        )
    )
    # Safe to broadcast: there are at most NUM_ARCHETYPES centroids.
    with_centroid = assignments.join(F.broadcast(centroids), "archetype")
    return with_centroid.select(
        "player_id", "total_mins", "archetype", distance.alias("distance")
    )


def player_archetypes(
    spark: SparkSession, source: Source, model_folder: str | None = None
) -> DataFrame:
    """Return each eligible player's archetype (one of six) and distance from its centroid."""
    return cluster_playing_styles(
        League.of(spark, source).box_scores,
        model_folder or scratch_folder(spark, "model"),
    )


def _cluster(points: DataFrame, num_points: int, max_iterations: int) -> DataFrame:
    """Add ``archetype`` using the lowest-cost model from several seeded k-means runs."""
    # MLlib can fail when k exceeds the number of distinct points.
    num_clusters = (
        points.select(*STYLE_MEASURES).distinct().limit(NUM_ARCHETYPES).count()
    )
    if num_clusters < 2:
        return points.withColumn("archetype", F.lit(0))
    # Centroid initialization depends on partitioning and row order, so fix both for reproducible clusters.
    partitioned = points.repartition(
        1 + num_points // _PLAYERS_PER_PARTITION, "player_id"
    ).sortWithinPartitions("player_id")
    train_df = checkpoint(partitioned.select("*", feature_vector(STYLE_MEASURES)))
    params = {
        "k": num_clusters,
        "maxIter": max_iterations,
        "tol": 1e-3,
        "predictionCol": "archetype",
    }
    estimators = (KMeans(seed=seed, **params) for seed in _SEEDS)
    models = run_concurrently(
        points.sparkSession,
        *(partial(estimator.fit, train_df) for estimator in estimators),
    )
    best_model = min(
        models, key=lambda model: round(model.summary.trainingCost / num_points, 9)
    )
    warn_if_not_converged("KMeans", best_model.summary.numIter, max_iterations)
    return best_model.transform(train_df).drop("features")
