"""Detect anomalous claims by scoring their deviation from peer groups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermatch.functions.bands import signed_log
from ledgermatch.operators.joins import adaptive_lookup_join
from ledgermatch.operators.ordered import row_number, with_window_measures
from ledgermatch.operators.reconcile import attach_sums, compare
from ledgermatch.plans.variance.patients import with_insurance_plan
from ledgermatch.schemas import DENIED
from ledgermatch.sources.scratch import materialize
from ledgermatch.sources.tables import read_tables

# The grouping keys of each peer group, and the signals compared within it.
INSURANCE_COLUMNS = ("insurance_company", "insurance_plan")
SIGNALS_BY_PEER_GROUP = {
    ("provider_name",): ("charges", "invoice_count", "refunds", "variance"),
    INSURANCE_COLUMNS: ("coverage",),
}

# Signals are log-scaled and quantized to steps of 1 / STEPS. With only a few thousand distinct
# values, exact percentiles need little memory regardless of how many claims a provider has.
STEPS = 50

# In a normal distribution, the 1st and 99th percentiles are this many standard deviations from the median.
TAIL, DEVIATIONS_TO_TAIL = 0.01, 2.326

# Lower bound on the median-to-tail distance, in steps, so near-constant signals do not inflate scores.
MIN_TAIL_DISTANCE = 5.0

REPORT_COLUMNS = (
    "claim_id",
    "patient_id",
    "provider_name",
    "charges_amount",
    "benefit_amount",
    "invoice_count",
    "variance",
)


def score_anomalies(
    patients: DataFrame, claims: DataFrame, invoices: DataFrame, min_peers: int = 30
) -> DataFrame:
    """Return every claim row with its `anomaly_rank`, `anomaly_score` and `main_signal`.

    Each signal is centred on its peer group median, or on the global median if the group has fewer
    than `min_peers` claims. Negative and positive deviations are scaled separately by their tail
    percentiles, so that a mostly zero signal does not dominate the others. The score is the
    Euclidean norm of the resulting z-scores.
    """
    signals = _signal_columns()
    totals = attach_sums(
        claims,
        invoices,
        total_transaction_value=F.sum("transaction_value"),
        refunded=F.sum(F.greatest(-F.col("transaction_value"), F.lit(0))),
        invoice_count=F.count("*"),
    )
    quantized_signals = [
        F.round(signed_log(value) * STEPS).cast("int").alias(f"{name}_signal")
        for name, value in signals.items()
    ]
    enriched = with_insurance_plan(compare(totals), patients, sized_like=claims)
    centred = _subtract_peer_medians(
        materialize(
            enriched.select(*REPORT_COLUMNS, *INSURANCE_COLUMNS, *quantized_signals)
        ),
        min_peers,
    )

    tails = centred.agg(
        *(F.percentile(f"{name}_signal", [TAIL, 1 - TAIL]) for name in signals)
    ).first()
    z_scores = {
        name: _robust_z_score(F.col(f"{name}_signal"), *(tail or (0, 0)))
        for name, tail in zip(signals, tails)
    }
    score = F.sqrt(sum(z**2 for z in z_scores.values()))
    top_signal = F.greatest(
        *(
            F.struct(z.alias("size"), F.lit(name).alias("name"))
            for name, z in z_scores.items()
        )
    )
    scored = centred.select(
        *REPORT_COLUMNS,
        score.alias("anomaly_score"),
        top_signal["name"].alias("main_signal"),
    )
    sort_keys = [
        F.desc("anomaly_score"),
        *(F.asc_nulls_last(name) for name in REPORT_COLUMNS),
    ]
    return with_window_measures(
        scored, [], sort_keys, anomaly_rank=row_number()
    ).select("anomaly_rank", *scored.columns)


def _signal_columns() -> dict[str, Column]:
    charges = F.col("charges_amount").cast("double")
    claim_magnitude = F.greatest(F.abs(charges), F.abs("benefit_amount"), F.lit(1.0))
    return {
        # Use the absolute value; otherwise every credit note would rank as a top anomaly.
        "charges": F.abs(charges),
        "invoice_count": F.col("invoice_count"),
        "refunds": F.col("refunded") / claim_magnitude,
        "variance": F.col("variance") / claim_magnitude,
        "coverage": F.when(
            ~F.col("claim_status").eqNullSafe(DENIED),
            F.try_divide("benefit_amount", charges),
        ),
    }


def _subtract_peer_medians(df: DataFrame, min_peers: int) -> DataFrame:
    median_exprs = {
        name: F.median(f"{name}_signal").alias(f"{name}_median")
        for names in SIGNALS_BY_PEER_GROUP.values()
        for name in names
    }
    global_medians = dict(zip(median_exprs, df.agg(*median_exprs.values()).first()))
    joined = df
    for group_keys, names in SIGNALS_BY_PEER_GROUP.items():
        peer_stats = df.groupBy(*group_keys).agg(
            F.count("*").alias("peers"), *(median_exprs[name] for name in names)
        )
        peer_medians = materialize(
            peer_stats.filter(F.col("peers") >= min_peers).drop("peers")
        )
        joined = adaptive_lookup_join(joined, peer_medians, group_keys, sized_like=df)
    baselines = {
        f"{name}_signal": F.coalesce(f"{name}_median", F.lit(median))
        for name, median in global_medians.items()
    }
    return joined.withColumns(
        {signal: F.col(signal) - median for signal, median in baselines.items()}
    )


def _robust_z_score(deviation: Column, low_tail: float, high_tail: float) -> Column:
    """Convert a deviation from the median to an absolute robust z-score, or 0 if it is null."""
    low_scale, high_scale = (
        DEVIATIONS_TO_TAIL / max(tail, MIN_TAIL_DISTANCE)
        for tail in (-low_tail, high_tail)
    )
    return F.greatest(-deviation * low_scale, deviation * high_scale, F.lit(0.0))


def claim_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank claims for fraud checks by how unusual their charges, invoices and variance are."""
    return score_anomalies(
        *read_tables(spark, data_dir, "patients", "claims", "invoices")
    )
