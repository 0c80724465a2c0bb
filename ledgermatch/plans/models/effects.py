"""Estimate separate provider and insurer effects on overpayment.

The model is ratio = mean + provider effect + insurer effect, with a ridge penalty on the effects.
Given the insurer effects, each provider effect has a closed form. Substituting it leaves a linear
system in the insurer effects, which the conjugate gradient method solves in about a dozen passes
over the provider-insurer aggregates. Alternating least squares would take thousands, because only
the penalty determines how a constant is split between the two sides. All vectors stay in DataFrames.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermatch.operators.joins import lookup_join, union_by_name
from ledgermatch.plans.reconciliation.claims import reconcile_claims
from ledgermatch.sources.scratch import materialize

RIDGE_PENALTY = 10.0
MAX_RATIO = 2.0
TOLERANCE = 1e-9
MAX_ITERATIONS = 500


def estimate_effects(
    reconciled: DataFrame, penalty: float = RIDGE_PENALTY, tolerance: float = TOLERANCE
) -> DataFrame:
    """Return the raw and adjusted invoiced-to-benefit ratios for each provider and insurer."""
    ratio = F.col("total_transaction_value").cast("double") / F.col("benefit_amount")
    pair_stats = materialize(
        reconciled.filter(F.col("benefit_amount") > 0)
        .dropna(subset=["provider_name", "insurance_company"])
        .groupBy(
            F.col("provider_name").alias("provider"),
            F.col("insurance_company").alias("insurer"),
        )
        .agg(
            F.count("*").alias("claims"),
            F.sum(F.least(F.greatest(ratio, F.lit(0.0)), F.lit(MAX_RATIO))).alias(
                "ratios"
            ),
        )
    )
    mean = pair_stats.agg(F.sum("ratios") / F.sum("claims")).first()[0] or 0.0
    centred_total = F.col("ratios") - F.col("claims") * mean
    insurer_effects = _solve_insurer_effects(
        pair_stats, centred_total, penalty, tolerance
    )
    with_effects = lookup_join(pair_stats, insurer_effects, ["insurer"])

    def aggregate_by_party(party_type: str, effect: Column) -> DataFrame:
        return with_effects.groupBy(
            F.lit(party_type).alias("party_type"), F.col(party_type).alias("party_name")
        ).agg(
            F.sum("claims").alias("claim_count"),
            (F.sum("ratios") / F.sum("claims")).alias("raw_ratio"),
            (effect + mean).alias("adjusted_ratio"),
        )

    provider_effect = _ridge_mean(
        centred_total - F.col("claims") * F.col("effect"), penalty
    )
    return union_by_name(
        aggregate_by_party("provider", provider_effect),
        aggregate_by_party("insurer", F.first("effect")),
    )


def _ridge_mean(pair_total: Column, penalty: float) -> Column:
    """Return an aggregate expression for an effect's ridge estimate from its provider-insurer totals."""
    return F.sum(pair_total) / (F.sum("claims") + penalty)


def _insurer_residuals(
    pair_stats: DataFrame, pair_total: Column, penalty: float
) -> DataFrame:
    """Return each insurer's residual total (`left`) after subtracting the provider effects."""
    provider_effects = pair_stats.groupBy("provider").agg(
        _ridge_mean(pair_total, penalty).alias("taken")
    )
    return (
        lookup_join(pair_stats, provider_effects, ["provider"])
        .groupBy("insurer")
        .agg(
            F.sum(pair_total - F.col("claims") * F.col("taken")).alias("left"),
            F.sum("claims").alias("claims"),
        )
    )


def _solve_insurer_effects(
    pair_stats: DataFrame, centred_total: Column, penalty: float, tolerance: float
) -> DataFrame:
    """Solve for the `effect` of each `insurer` by conjugate gradient, preconditioned by claim count."""
    residual, direction, matvec, scale = (
        F.col(name) for name in ("residual", "direction", "image", "scale")
    )
    state = materialize(
        _insurer_residuals(pair_stats, centred_total, penalty)
        .select(
            "insurer",
            F.col("left").alias("residual"),
            (F.col("claims") + penalty).alias("scale"),
        )
        .withColumns({"effect": F.lit(0.0), "direction": residual / scale})
    )
    for _ in range(MAX_ITERATIONS):
        with_direction = lookup_join(
            pair_stats, state.select("insurer", "direction"), ["insurer"]
        )
        unpenalized_matvec = _insurer_residuals(
            with_direction, F.col("claims") * direction, penalty
        )
        state = materialize(
            state.join(unpenalized_matvec, "insurer").select(
                *state.columns, (F.col("left") + direction * penalty).alias("image")
            )
        )
        products = (
            residual * residual,
            direction * matvec,
            residual * residual / scale,
            matvec * matvec / scale,
        )
        squared_norm, curvature, scaled_norm, scaled_matvec_norm = state.agg(
            *map(F.sum, products)
        ).first()
        # No eigenvalue of the system is below the penalty, so this bounds the error of every effect.
        if math.sqrt(squared_norm or 0.0) <= tolerance * penalty:
            return state.select("insurer", "effect")
        step_size = scaled_norm / curvature
        beta = max(step_size * scaled_matvec_norm / curvature - 1, 0.0)
        next_residual = residual - matvec * step_size
        state = state.withColumns(
            {
                "effect": F.col("effect") + direction * step_size,
                "residual": next_residual,
                "direction": next_residual / scale + direction * beta,
            }
        ).drop("image")
    raise RuntimeError(f"the effects did not converge in {MAX_ITERATIONS} passes")


def provider_insurer_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Separate provider and insurer effects on overpayment so that both can be ranked fairly."""
    return estimate_effects(reconcile_claims(spark, data_dir))
