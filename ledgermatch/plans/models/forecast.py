"""Forecast daily invoiced amounts.

Each daily forecast is the expected weekly total multiplied by the typical share for that weekday
and payment method. Both use medians to be robust to outliers such as mistyped amounts.
"""

from __future__ import annotations

from datetime import date, timedelta
from statistics import median

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermatch.functions.money import coalesce_zero, total
from ledgermatch.operators.joins import lookup_join
from ledgermatch.sources.scratch import materialize
from ledgermatch.sources.tables import read_table

FORECAST_START_DATE = date(2024, 12, 2)
BASELINE_WEEKS = 4
WEEKDAY_PATTERN_WEEKS = 26
WEEKS_PER_YEAR = 52

# The seasonal adjustment from last year can at most halve or double the forecast.
MAX_SEASONAL_FACTOR = 2.0


def forecast_invoicing(
    invoices: DataFrame, start_date: date = FORECAST_START_DATE, horizon_weeks: int = 4
) -> DataFrame:
    """Return forecast and actual totals of positive invoices per payment method and day from `start_date`.

    The forecast uses only data from before `start_date`.
    """
    day = F.col("day")
    end_date = start_date + timedelta(weeks=horizon_weeks, days=-1)
    daily_totals = materialize(
        invoices.filter(
            (F.col("transaction_value") > 0) & (F.col("invoice_date") <= end_date)
        )
        .groupBy("payment_method", F.col("invoice_date").alias("day"))
        .agg(total("transaction_value").alias("amount"))
    )
    history = daily_totals.filter(day < start_date).withColumn(
        "weeks_ago", F.floor((F.datediff(F.lit(start_date), day) - 1) / 7).cast("int")
    )
    lookback_weeks = WEEKS_PER_YEAR + BASELINE_WEEKS
    totals = dict(
        history.filter(F.col("weeks_ago") < lookback_weeks)
        .groupBy("weeks_ago")
        .agg(F.sum("amount"))
        .collect()
    )
    weekly_totals = [
        float(totals.get(weeks_ago, 0))
        for weeks_ago in range(max(totals, default=0) + 1)
    ]

    calendar = (
        history.select("payment_method")
        .distinct()
        .withColumn("day", F.explode(F.sequence(F.lit(start_date), F.lit(end_date))))
        .withColumn("weekday", F.weekday(day))
    )
    shares = _median_weekday_shares(history, weekly_totals[:WEEKDAY_PATTERN_WEEKS])
    return lookup_join(
        lookup_join(calendar, shares, ["payment_method", "weekday"]),
        daily_totals,
        ["payment_method", "day"],
    ).select(
        "payment_method",
        day.alias("forecast_day"),
        coalesce_zero("amount").alias("actual_amount"),
        (
            coalesce_zero("share")
            * _forecast_weekly_total(weekly_totals, horizon_weeks)
        ).alias("forecast_amount"),
    )


def _forecast_weekly_total(weekly_totals: list[float], horizon_weeks: int) -> float:
    """Scale the recent baseline by last year's seasonal factor. `weekly_totals` is ordered latest first."""
    baseline = median(weekly_totals[:BASELINE_WEEKS])
    prior_year_totals = weekly_totals[WEEKS_PER_YEAR : WEEKS_PER_YEAR + BASELINE_WEEKS]
    if len(prior_year_totals) < BASELINE_WEEKS or not median(prior_year_totals):
        return baseline
    seasonal_factor = median(
        weekly_totals[max(WEEKS_PER_YEAR - horizon_weeks, 0) : WEEKS_PER_YEAR]
    ) / median(prior_year_totals)
    return baseline * min(
        max(seasonal_factor, 1 / MAX_SEASONAL_FACTOR), MAX_SEASONAL_FACTOR
    )


def _median_weekday_shares(history: DataFrame, weekly_totals: list[float]) -> DataFrame:
    """Return the median weekly `share` per payment method and weekday; days without invoices count as 0."""
    active_weeks = sum(amount > 0 for amount in weekly_totals)
    share = F.col("amount") / F.get(F.lit(weekly_totals), "weeks_ago")
    shares_desc = F.sort_array(F.collect_list(share), asc=False)
    return (
        history.filter(F.col("weeks_ago") < len(weekly_totals))
        .groupBy("payment_method", F.weekday("day").alias("weekday"))
        .agg(F.get(shares_desc, (active_weeks - 1) // 2).alias("share"))
    )


def forecast_daily_invoicing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast four weeks of daily invoiced amounts per payment method, for cash planning."""
    return forecast_invoicing(read_table(spark, data_dir, "invoices"))
