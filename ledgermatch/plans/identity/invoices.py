"""Match invoices with a missing or unknown claim id to their most likely claim.

A mistyped id whose numeric part matches a known claim takes precedence. Otherwise, each claim
generates candidate amounts: its open balance, a repeat of one of its invoices, or a reversal of
one. A candidate's weight is the frequency of its match type among invoices with a valid claim id,
times the share of those invoices with the same lag since the service date. Lag never excludes a
claim: early, late and undated candidates are only down-weighted. The highest weight is selected.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermatch.functions.money import coalesce_zero
from ledgermatch.functions.text import identifier_number
from ledgermatch.operators.joins import (
    lookup_join,
    bloom_semi_join,
    salted_join,
    union_by_name,
)
from ledgermatch.operators.reconcile import deduplicate_claims
from ledgermatch.operators.skew import hot_key_condition
from ledgermatch.plans.reconciliation.claims import aggregate_invoices_by_claim
from ledgermatch.schemas import MONEY
from ledgermatch.session import estimate_sort_partitions
from ledgermatch.sources.scratch import materialize
from ledgermatch.sources.tables import read_tables

# Lags up to this many days are weighted per day. Longer lags share one bucket, and negative lags another.
BILLING_PERIOD_DAYS = 365

INVOICE_COLUMNS = ("invoice_id", "claim_id", "transaction_value", "invoice_date")
MATCH_TYPES = ("open_balance", "repeated_amount", "reversed_amount")

# Sum weights as decimals so the best match does not depend on row order.
# One spare digit of precision lets two weights be added without losing scale.
WEIGHT_DECIMAL_TYPE = "decimal(37,20)"

# Estimated size of a candidate row in a sort.
CANDIDATE_ROW_BYTES = 128


@dataclass(frozen=True)
class BillingStats:
    """Match type and lag statistics, estimated from invoices with a valid claim id."""

    fit_shares: dict[str, float]
    """Share of invoices per match type, with `none` for those that fit no type."""

    lag_shares: list[float]
    """Share of invoices dated 0, 1, 2, ... days after the service date."""

    early_share: float
    late_share: float
    undated_share: float
    """Per-day shares for negative lags, lags beyond the billing period and missing dates, respectively."""

    claims_per_day_and_invoice: float
    """Scaling factor that converts an amount's frequency into the weight of a match to a random claim."""


def propose_claims(
    claims: DataFrame,
    invoices: DataFrame,
    billing_period_days: int = BILLING_PERIOD_DAYS,
) -> DataFrame:
    """Return each invoice row whose claim id is null or unknown, with its most likely claim.

    `evidence` says why `proposed_claim_id` was chosen, and `confidence` is its share of the total
    weight of all possible matches. All three are null when no claim matches.
    """
    unique_claims = deduplicate_claims(
        claims, F.min("date_of_service").alias("served_on")
    )
    open_balance = (
        F.col("benefit_amount") - coalesce_zero("total_transaction_value")
    ).try_cast(MONEY)
    accounts = materialize(
        unique_claims.join(
            aggregate_invoices_by_claim(invoices), "claim_id", "left"
        ).select(
            "claim_id",
            "served_on",
            coalesce_zero("invoice_count").alias("invoice_count"),
            open_balance.alias("open_balance"),
        )
    )
    joined = materialize(
        salted_join(invoices.select(*INVOICE_COLUMNS), accounts, ["claim_id"])
    )
    matched = joined.filter(F.isnotnull("invoice_count"))
    unmatched = materialize(
        joined.filter(F.isnull("invoice_count")).select(*INVOICE_COLUMNS)
    )
    invoiced_amounts = materialize(_booked_amounts(matched))
    stats = _compute_billing_stats(
        matched, accounts, invoiced_amounts, billing_period_days
    )
    by_amount = _select_best_candidates(
        unmatched, _build_candidates(accounts, invoiced_amounts, stats), invoices, stats
    )

    mistyped, known = (
        rows.withColumn("number", identifier_number("claim_id"))
        for rows in (unmatched, accounts)
    )
    by_number = salted_join(
        mistyped,
        _index_claims_by_number(bloom_semi_join(known, mistyped, "number")),
        ["number"],
    )
    join_keys = ["transaction_value", "invoice_date"]
    proposed = lookup_join(
        by_number, by_amount, join_keys, is_hot=hot_key_condition(unmatched, join_keys)
    )
    return proposed.withColumn("proposal", F.coalesce("by_number", "by_amount")).select(
        *INVOICE_COLUMNS, "proposal.*"
    )


def _index_claims_by_number(accounts: DataFrame) -> DataFrame:
    """Map the numeric part of each claim id to its claim, resolving collisions by highest invoice count."""
    smoothed_count = F.col("invoice_count") + 1
    proposal = F.struct(
        F.min_by("claim_id", F.struct(-smoothed_count, "claim_id")).alias(
            "proposed_claim_id"
        ),
        F.lit("claim_number").alias("evidence"),
        (F.max(smoothed_count) / F.sum(smoothed_count)).alias("confidence"),
    )
    return (
        accounts.groupBy("number")
        .agg(proposal.alias("by_number"))
        .dropna(subset=["number"])
    )


def _booked_amounts(matched: DataFrame) -> DataFrame:
    """Return each known claim's distinct invoice amounts, with a `count` and whether the negated amount occurs."""
    value = F.col("transaction_value")
    account_columns = ["claim_id", "served_on", "invoice_count", "open_balance"]

    def build_signed_entry(
        sign: int, count_column: str, opposite_column: str
    ) -> Column:
        amount = (F.col("size") * sign).cast(MONEY).alias("transaction_value")
        return F.struct(
            amount,
            F.col(count_column).alias("count"),
            (F.col(opposite_column) > 0).alias("has_opposite"),
        )

    return (
        matched.groupBy(*account_columns, F.abs(value).alias("size"))
        .agg(
            F.count_if(value >= 0).alias("charges"),
            F.count_if(value < 0).alias("refunds"),
        )
        .select(
            *account_columns,
            F.inline(
                F.array(
                    build_signed_entry(1, "charges", "refunds"),
                    build_signed_entry(-1, "refunds", "charges"),
                )
            ),
        )
        .filter(F.col("count") > 0)
    )


def _compute_billing_stats(
    matched: DataFrame,
    accounts: DataFrame,
    invoiced_amounts: DataFrame,
    period_days: int,
) -> BillingStats:
    # Removing an invoice from a balanced claim would leave an open balance of exactly that amount.
    conditions = dict(
        zip(
            MATCH_TYPES,
            (
                F.col("open_balance").eqNullSafe(0),
                F.col("count") > 1,
                F.col("has_opposite"),
            ),
        )
    )
    conditions["none"] = ~F.greatest(*conditions.values())
    counts = invoiced_amounts.agg(
        F.sum("count"),
        *(F.sum(F.col("count") * cond.cast("int")) for cond in conditions.values()),
    ).first()
    invoice_count, *match_counts = ((count or 0) + 1 for count in counts)

    lags = matched.select(F.datediff("invoice_date", "served_on").alias("lag")).dropna()
    lag_counts = dict(
        lags.groupBy(F.least(F.greatest("lag", F.lit(-1)), F.lit(period_days + 1)))
        .count()
        .collect()
    )
    smoothed = [lag_counts.get(lag, 0) + 0.5 for lag in range(-1, period_days + 2)]
    early, *lag_shares, late = (count / sum(smoothed) for count in smoothed)

    claim_count, day_count = accounts.agg(
        F.count("served_on"), F.count_distinct("served_on")
    ).first()
    return BillingStats(
        fit_shares={
            name: count / invoice_count for name, count in zip(conditions, match_counts)
        },
        lag_shares=lag_shares,
        early_share=early / len(lag_shares),
        late_share=late / len(lag_shares),
        undated_share=1 / max(day_count, len(lag_shares)),
        claims_per_day_and_invoice=claim_count / max(day_count, 1) / invoice_count,
    )


def _build_candidates(
    accounts: DataFrame, invoiced_amounts: DataFrame, stats: BillingStats
) -> DataFrame:
    """Generate the candidate amounts for each claim, with their `weight` and match type (`evidence`)."""
    value = F.col("transaction_value")
    share_of_claim = F.col("count") / F.col("invoice_count")
    sources = (
        (accounts, F.col("open_balance"), F.lit(1.0)),
        (invoiced_amounts, value, share_of_claim),
        (
            invoiced_amounts.filter(~F.col("has_opposite") & (value != 0)),
            -value,
            share_of_claim,
        ),
    )
    return union_by_name(
        *(
            rows.select(
                "claim_id",
                "served_on",
                amount.alias("transaction_value"),
                (share * stats.fit_shares[match_type]).alias("weight"),
                F.lit(match_type).alias("evidence"),
            )
            for match_type, (rows, amount, share) in zip(MATCH_TYPES, sources)
        )
    ).dropna(subset=["transaction_value", "weight"])


def _select_best_candidates(
    unmatched: DataFrame,
    candidates: DataFrame,
    invoices: DataFrame,
    stats: BillingStats,
) -> DataFrame:
    """Select the highest-weighted candidate for each distinct amount and date in `unmatched`.

    Candidates and invoices are shuffled once, by amount. Each invoice date is then scored against its
    amount's array of service dates within one row, so invoice-candidate pairs are never shuffled or
    sorted. To limit skew, candidates for hot amounts are pre-aggregated by day across many tasks.
    """
    lookup_keys = unmatched.select("transaction_value", "invoice_date").dropna(
        subset=["transaction_value"]
    )
    rows = union_by_name(
        bloom_semi_join(candidates, lookup_keys, "transaction_value"), lookup_keys
    )
    num_partitions = estimate_sort_partitions(
        rows.sparkSession, rows.count() * CANDIDATE_ROW_BYTES
    )
    is_hot = hot_key_condition(rows, ["transaction_value"])
    regular_rows, *hot_rows = (
        [rows] if is_hot is None else [rows.filter(~is_hot), rows.filter(is_hot)]
    )
    dates_by_amount = union_by_name(
        *map(
            _collect_dates_by_amount,
            (regular_rows.repartition(num_partitions, "transaction_value"), *hot_rows),
        )
    )

    weighted_days = F.col("timed")
    scored = F.transform(
        weighted_days,
        lambda day: day["best"].withField(
            "weight", day["best"]["weight"] * day["timing"]
        ),
    )
    total_weight = _exact_sum(
        F.transform(weighted_days, lambda day: day["day_weight"] * day["timing"])
    )
    best_matches = materialize(
        dates_by_amount.select("transaction_value", "days", F.inline("wanted"))
        .withColumn("timed", _weight_candidates_by_lag(stats))
        .select(
            "transaction_value",
            "invoice_date",
            F.array_max(scored).alias("best"),
            total_weight.alias("offered"),
        )
    ).dropna(subset=["best"])
    random_match_weight = F.col("count") * (
        stats.fit_shares["none"] * stats.claims_per_day_and_invoice
    )
    proposal = F.struct(
        F.col("best.claim_id").alias("proposed_claim_id"),
        F.col("best.evidence").alias("evidence"),
        (F.col("best.weight") / (F.col("offered") + random_match_weight)).alias(
            "confidence"
        ),
    )
    return lookup_join(
        best_matches,
        invoices.groupBy("transaction_value").count(),
        ["transaction_value"],
    ).select("transaction_value", "invoice_date", proposal.alias("by_amount"))


def _collect_dates_by_amount(rows: DataFrame) -> DataFrame:
    """Collect the candidate service dates (`days`) and unmatched invoice dates (`wanted`) for each amount.

    Candidates with the same amount and service date get the same lag factor, so only the best one and
    their total weight are kept. Both arrays therefore have at most one entry per day, regardless of
    how frequent the amount is.
    """
    group_keys = ["transaction_value", "is_offer", "served_on", "invoice_date"]
    is_candidate = F.col("is_offer")
    return (
        rows.withColumn("is_offer", F.isnotnull("claim_id"))
        .groupBy(*group_keys, "claim_id")
        .agg(
            F.sum(F.col("weight").cast(WEIGHT_DECIMAL_TYPE)).alias("weight"),
            F.max_by("evidence", F.struct("weight", "evidence")).alias("evidence"),
        )
        .groupBy(*group_keys)
        .agg(
            F.max(F.struct("weight", "claim_id", "evidence")).alias("best"),
            F.sum("weight").cast(WEIGHT_DECIMAL_TYPE).alias("day_weight"),
        )
        .groupBy("transaction_value")
        .agg(
            F.collect_list(
                F.when(is_candidate, F.struct("served_on", "best", "day_weight"))
            ).alias("days"),
            F.collect_list(F.when(~is_candidate, F.struct("invoice_date"))).alias(
                "wanted"
            ),
        )
    )


def _weight_candidates_by_lag(stats: BillingStats) -> Column:
    """Attach a weight multiplier (`timing`) to the entries of `days`, based on their lag to `invoice_date`.

    Days within the billing period keep separate entries. Late, early and undated candidates are each
    merged into one bucket holding the best candidate and the total weight.
    """
    lag_count = len(stats.lag_shares)
    lag_shares = F.lit(stats.lag_shares)

    def lag_days(day: Column) -> Column:
        return F.datediff("invoice_date", day["served_on"])

    def build_entry(best: Column, day_weight: Column, lag_factor: Column) -> Column:
        return F.struct(
            best.alias("best"),
            day_weight.alias("day_weight"),
            lag_factor.alias("timing"),
        )

    def aggregate_bucket(predicate: Callable[[Column], Column], share: float) -> Column:
        days = F.filter("days", predicate)
        return build_entry(
            F.array_max(days["best"]), _exact_sum(days["day_weight"]), F.lit(share)
        )

    in_period = F.filter("days", lambda day: lag_days(day).between(0, lag_count - 1))
    out_of_period = F.array(
        aggregate_bucket(lambda day: lag_days(day) >= lag_count, stats.late_share),
        aggregate_bucket(lambda day: lag_days(day) < 0, stats.early_share),
        aggregate_bucket(lambda day: lag_days(day).isNull(), stats.undated_share),
    )
    return F.concat(
        F.transform(
            in_period,
            lambda day: build_entry(
                day["best"], day["day_weight"], F.get(lag_shares, lag_days(day))
            ),
        ),
        F.filter(out_of_period, lambda bucket: bucket["best"].isNotNull()),
    )


def _exact_sum(weights: Column) -> Column:
    def add(acc: Column, weight: Column) -> Column:
        return (acc + weight.cast(WEIGHT_DECIMAL_TYPE)).cast(WEIGHT_DECIMAL_TYPE)

    return F.aggregate(weights, F.lit(0).cast(WEIGHT_DECIMAL_TYPE), add)


def assign_unkeyed_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose the most likely claim for every invoice whose claim id is missing or unknown."""
    return propose_claims(*read_tables(spark, data_dir, "claims", "invoices"))
