"""Detect provider networks linked by patients with repeatedly overpaid claims."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermatch.functions.money import total, sum_where
from ledgermatch.operators.components import (
    find_connected_components,
    build_group_edges,
)
from ledgermatch.operators.joins import lookup_join, salted_join
from ledgermatch.plans.reconciliation.claims import reconcile_claims
from ledgermatch.sources.scratch import materialize


def find_networks(reconciled: DataFrame, min_overpaid_claims: int = 2) -> DataFrame:
    """Return each linked provider with the id, size and overpaid amount of its network.

    A patient and a provider are linked if at least `min_overpaid_claims` of the claims they share,
    and more than half of them, are overpaid.
    """
    is_overpaid = F.col("variance") > 0
    overpaid_count = F.count_if(is_overpaid)
    edges = materialize(
        reconciled.dropna(subset=["patient_id", "provider_name"])
        .groupBy("patient_id", "provider_name")
        .agg(
            (
                (overpaid_count >= min_overpaid_claims)
                & (overpaid_count * 2 > F.count("*"))
            ).alias("is_link"),
            sum_where(is_overpaid, "variance").alias("overpaid_amount"),
        )
        .filter("is_link")
    )
    # Patients only connect providers, so run connected components on the much smaller provider graph.
    components = find_connected_components(
        build_group_edges(edges, ["patient_id"], "provider_name")
    ).toDF("provider_name", "root")
    network_id = F.coalesce("root", "provider_name")
    labeled_edges = salted_join(edges, components, ["provider_name"]).withColumn(
        "network_id", network_id
    )
    networks = labeled_edges.groupBy("network_id").agg(
        F.count_distinct("provider_name").alias("provider_count"),
        F.count_distinct("patient_id").alias("patient_count"),
        total("overpaid_amount").alias("network_overpaid"),
    )
    return lookup_join(
        labeled_edges.select("provider_name", "network_id").distinct(),
        networks,
        ["network_id"],
    )


def overpayment_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clusters of providers linked by patients with repeatedly overpaid claims."""
    return find_networks(reconcile_claims(spark, data_dir))
