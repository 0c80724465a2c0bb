"""Entity resolution for provider names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermatch.functions.text import fold_name
from ledgermatch.functions.variance import merged_variance_totals, variance_totals
from ledgermatch.operators.components import find_connected_components
from ledgermatch.operators.joins import lookup_join, salted_join
from ledgermatch.operators.similar import PATTERN_COLUMNS, explode_edit_patterns
from ledgermatch.plans.reconciliation.claims import reconcile_claims
from ledgermatch.plans.reporting.rankings import rank_by_variance
from ledgermatch.sources.scratch import materialize
from ledgermatch.sources.tables import read_table

# Matches a trailing annotation such as "(remit to the old address)". The closing bracket is optional.
ANNOTATION_PATTERN = r"(?s) [(\[].*"

# A name is treated as a typo only if a similar name has at least this many times as many claims.
DOMINANCE_RATIO = 3


def merge_spellings(reconciled: DataFrame) -> DataFrame:
    """Aggregate claims and net variance per provider, merging names that differ in case or whitespace."""
    spellings = reconciled.groupBy("provider_name").agg(*variance_totals())
    return (
        spellings.groupBy(fold_name("provider_name").alias("provider_key"))
        .agg(
            _most_common_spelling().alias("display_name"),
            F.count("provider_name").alias("spelling_count"),
            *merged_variance_totals(),
        )
        .drop("variance_count")
    )


def identify_providers(
    spellings: DataFrame, dominance_ratio: float = DOMINANCE_RATIO
) -> DataFrame:
    """Add an `identity` column to a DataFrame of distinct `provider_name` values and their `claim_count`.

    Case and whitespace are ignored. A name's candidate matches are within one edit or adjacent
    transposition and have the same annotation or none. It merges into the most frequent candidate if
    that has at least `dominance_ratio` times as many claims. High-volume providers or branches with
    similar names therefore stay separate, and a typo close to both merges into only one. Names with
    different digits never merge.
    """
    # Each name explodes to three patterns per character, so carry its hash instead of the full name.
    hashed = materialize(
        spellings.withColumn("name", fold_name("provider_name")).withColumn(
            "name_hash", F.md5("name")
        )
    )
    base_name = F.regexp_replace("name", ANNOTATION_PATTERN, "")
    empty_note_hash = F.xxhash64(F.lit(""))
    names = (
        hashed.dropna(subset=["name"])
        .groupBy(
            base_name.alias("stem"),
            F.xxhash64(F.regexp_extract("name", ANNOTATION_PATTERN, 0)).alias("note"),
            "name_hash",
        )
        .agg(F.sum("claim_count").alias("claims"))
        .withColumn("digits", F.xxhash64(F.regexp_replace("stem", "[^0-9]+", "")))
    )
    blocking_keys = [*PATTERN_COLUMNS, "digits", "note"]
    patterns = materialize(
        explode_edit_patterns(names, "stem", swaps=True).drop("stem")
    )
    most_frequent = patterns.groupBy(*blocking_keys).agg(
        F.max(F.struct("claims", "name_hash")).alias("best")
    )
    probe_patterns = patterns.withColumn(
        "note", F.explode(F.array_distinct(F.array("note", empty_note_hash)))
    )
    corrections = (
        salted_join(probe_patterns, most_frequent, blocking_keys, "inner")
        .filter(F.col("best.claims") >= F.col("claims") * dominance_ratio)
        .groupBy("name_hash")
        .agg(F.max("best")["name_hash"].alias("meant"))
    )
    identified = lookup_join(
        hashed,
        find_connected_components(corrections).toDF("name_hash", "identity"),
        ["name_hash"],
    )
    return identified.withColumn("identity", F.coalesce("identity", "name_hash")).drop(
        "name", "name_hash"
    )


def rank_resolved_providers(reconciled: DataFrame) -> DataFrame:
    """Rank resolved providers by signed net variance, labeling each with its most common spelling."""
    providers = (
        identify_providers(reconciled.groupBy("provider_name").agg(*variance_totals()))
        .groupBy("identity")
        .agg(
            _most_common_spelling().alias("provider_name"),
            F.count("provider_name").alias("spelling_count"),
            *merged_variance_totals(),
        )
    )
    return rank_by_variance(
        materialize(providers.drop("identity")), "provider_name"
    ).drop("variance_count")


def list_aliases(claims: DataFrame) -> DataFrame:
    """Return each provider name spelling with its `claim_count` and canonical `resolved_name`."""
    spellings = (
        claims.dropna(subset=["provider_name"])
        .groupBy("provider_name")
        .agg(F.count("*").alias("claim_count"))
    )
    identified = identify_providers(spellings)
    canonical_names = identified.groupBy("identity").agg(
        _most_common_spelling().alias("resolved_name")
    )
    return lookup_join(identified, canonical_names, ["identity"]).select(
        "provider_name", "resolved_name", "claim_count"
    )


def _most_common_spelling() -> Column:
    """Return an aggregate that picks the non-null name with the most claims, breaking ties by smallest name."""
    name = F.col("provider_name")
    return F.min_by(
        name, F.when(name.isNotNull(), F.struct(-F.col("claim_count"), name))
    )


def provider_spelling_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the variance per provider after merging names that differ only in case or whitespace."""
    return merge_spellings(reconcile_claims(spark, data_dir))


def resolve_provider_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge misspelled and annotated provider names, then rank the resolved providers by variance."""
    return rank_resolved_providers(reconcile_claims(spark, data_dir))


def provider_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each provider name spelling to its canonical name, for cleaning up the source data."""
    return list_aliases(read_table(spark, data_dir, "claims"))
