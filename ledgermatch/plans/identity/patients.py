"""Detect duplicate patient records with fuzzy matching."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgermatch.functions.money import coalesce_zero
from ledgermatch.functions.text import fold_name
from ledgermatch.operators.components import (
    find_connected_components,
    build_group_edges,
)
from ledgermatch.operators.joins import salted_join
from ledgermatch.operators.similar import PATTERN_COLUMNS, explode_edit_patterns
from ledgermatch.sources.tables import read_table


def group_patients(patients: DataFrame) -> DataFrame:
    """Return each patient with a `person_id` (the smallest id in their group) and the `group_size`.

    Patients match if they share a state, their ages differ by at most one year and their names are
    within edit distance 1. Each record is blocked on its age, its age + 1 and every edit pattern of
    its name. All records in a block match, so each needs only one edge, to the block's smallest id.
    """
    match_columns = ["state", "age", "name"]
    valid_patients = patients.select(
        "patient_id", "state", "age", fold_name("name").alias("name")
    ).dropna()
    # Exact duplicates are linked directly, so only one representative goes through blocking.
    deduplicated = valid_patients.groupBy(*match_columns).agg(
        F.min("patient_id").alias("patient_id")
    )
    age = F.col("age").cast("long")
    blocked = explode_edit_patterns(deduplicated, "name").withColumn(
        "age_pair", F.explode(F.array(age, age + 1))
    )
    exact_edges = build_group_edges(valid_patients, match_columns, "patient_id")
    block_window = Window.partitionBy(*PATTERN_COLUMNS, "state", "age_pair")
    fuzzy_edges = blocked.select(
        "patient_id", F.min("patient_id").over(block_window).alias("smallest")
    )

    components = find_connected_components(exact_edges.unionByName(fuzzy_edges)).toDF(
        "patient_id", "person_id"
    )
    resolved = (
        patients.select("patient_id")
        .join(components, "patient_id", "left")
        .withColumn("person_id", F.coalesce("person_id", "patient_id"))
    )
    return salted_join(
        resolved,
        components.groupBy("person_id").count(),
        ["person_id"],
        sized_like=components,
    ).select(
        "patient_id", "person_id", (coalesce_zero("count") + 1).alias("group_size")
    )


def duplicate_patient_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group patient records that are likely duplicate registrations of the same person."""
    return group_patients(read_table(spark, data_dir, "patients"))
