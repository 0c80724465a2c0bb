"""Rank providers and insurers by signed net variance, most overpaid first."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermatch.functions.money import mean
from ledgermatch.functions.variance import variance_totals
from ledgermatch.operators.choose import global_top_n
from ledgermatch.operators.ordered import row_number, with_window_measures
from ledgermatch.plans.reconciliation.claims import reconcile_claims
from ledgermatch.sources.scratch import materialize

TOP_PROVIDERS = 5


def rank_by_variance(
    groups: DataFrame, name_col: str, top_n: int | None = None
) -> DataFrame:
    """Rank groups aggregated with `variance_totals`, breaking ties by ascending `name_col`.

    If `top_n` is set, only that many groups are kept, avoiding a full sort. Otherwise,
    `groups` is counted first, so it should be materialized.
    """
    sort_keys = [F.desc("total_variance"), F.asc_nulls_last(name_col)]
    if top_n is None:
        ranked = with_window_measures(
            groups, [], sort_keys, sized_like=groups, variance_rank=row_number()
        )
    else:
        ranked = global_top_n(groups, sort_keys, top_n, "variance_rank")
    avg_variance = mean("total_variance", "variance_count").alias("avg_variance")
    return ranked.select("variance_rank", *groups.columns, avg_variance)


def rank_providers(reconciled: DataFrame, top_n: int = TOP_PROVIDERS) -> DataFrame:
    """Return the `top_n` providers with the highest net variance."""
    providers = reconciled.groupBy("provider_name").agg(*variance_totals())
    return rank_by_variance(providers, "provider_name", top_n).drop(
        "variance_count", "avg_variance"
    )


def rank_insurers(reconciled: DataFrame) -> DataFrame:
    """Return every insurer with its rank, claim count, net variance and mean variance."""
    insurers = materialize(
        reconciled.groupBy("insurance_company").agg(*variance_totals())
    )
    return rank_by_variance(insurers, "insurance_company").drop("variance_count")


def top_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five providers with the highest signed net variance."""
    return rank_providers(reconcile_claims(spark, data_dir))


def insurer_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all insurers by signed net variance, with claim count and mean variance."""
    return rank_insurers(reconcile_claims(spark, data_dir))
