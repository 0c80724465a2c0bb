"""Segment providers with k-means clustering."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermatch.functions.draws import SEED
from ledgermatch.plans.models.fitting import warn_if_not_converged
from ledgermatch.plans.reconciliation.claims import reconcile_claims
from ledgermatch.schemas import DENIED, OVERPAID, UNDERPAID
from ledgermatch.sources.scratch import materialize

# K-means can converge to a poor local optimum, so keep the best of several initializations.
KMEANS_RUNS = 3
MAX_ITERATIONS = 100


def segment_providers(
    reconciled: DataFrame, num_segments: int = 4, min_claims: int = 20, seed: int = SEED
) -> DataFrame:
    """Cluster providers with at least `min_claims` claims by their overpaid, underpaid and denied shares.

    Returns the shares and a `segment`, numbered from 1 in order of the centroid's overpaid share.
    """
    conditions = {
        "overpaid_share": F.col("reconciliation_status") == OVERPAID,
        "underpaid_share": F.col("reconciliation_status") == UNDERPAID,
        "denied_share": F.col("claim_status") == DENIED,
    }
    providers = materialize(
        reconciled.dropna(subset=["provider_name"])
        .groupBy("provider_name")
        .agg(
            F.count("*").alias("claims"),
            *(
                F.count_if(condition).alias(name)
                for name, condition in conditions.items()
            ),
        )
        .filter(F.col("claims") >= min_claims)
        .select(
            "provider_name",
            *((F.col(name) / F.col("claims")).alias(name) for name in conditions),
        )
        .sortWithinPartitions("provider_name")
    )
    if providers.isEmpty():
        return providers.withColumn("segment", F.lit(1))

    features_df = providers.withColumn(
        "features", array_to_vector(F.array(*conditions))
    )
    kmeans = KMeans(
        k=num_segments, initSteps=num_segments, maxIter=MAX_ITERATIONS, tol=1e-5
    )
    models = [kmeans.setSeed(seed + run).fit(features_df) for run in range(KMEANS_RUNS)]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    warn_if_not_converged("KMeans", best_model.summary.numIter, MAX_ITERATIONS)
    centroids = [tuple(centroid) for centroid in best_model.clusterCenters()]
    segment_ids = [sorted(centroids).index(centroid) + 1 for centroid in centroids]
    return best_model.transform(features_df).select(
        *providers.columns, F.get(F.lit(segment_ids), "prediction").alias("segment")
    )


def provider_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster providers into four segments by their overpayment, underpayment and denial rates."""
    return segment_providers(reconcile_claims(spark, data_dir))
