"""Fit linear models on bucketed features.

Every feature is categorical or discretized, so rows aggregate into weighted groups whose count
plateaus as the data grows. MLlib fits and scores those groups. Individual rows are read only to
count them and to join the group scores back.

Provider cardinality is too high for one coefficient each. Providers are target-encoded instead,
using an aggregation and a join, so the model never has to hold per-provider values.
"""

from __future__ import annotations

import warnings
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermatch.operators.joins import adaptive_lookup_join, union_by_name
from ledgermatch.sources.scratch import materialize
from ledgermatch.sources.tables import create_literal_df

NUM_HASH_FEATURES = 2**13
NUM_FOLDS = 5

# Weight of the global mean, in rows, when smoothing a provider's target encoding.
PROVIDER_PRIOR_ROWS = 30

# Target encodings are rounded to steps of this many standard deviations of the target.
RECORD_STEP = 0.05

# Ridge penalty relative to the summed loss of all rows; it matters only for rare categories.
REGULARIZATION_PENALTY = 5.0

MAX_ITERATIONS = 300
TOLERANCE = 1e-5


class ConvergenceWarning(RuntimeWarning):
    """Issued when a fit reaches its iteration limit, so the result may not be optimal."""


@dataclass(frozen=True)
class Examples:
    """Training and scoring rows in a single DataFrame, which must include `provider_name`."""

    rows: DataFrame
    label: Column
    """The target value for training rows, and null for rows to score."""

    features: dict[str, Column]
    """Categorical features by name; nulls and unseen values are treated as average."""

    keep: Sequence[str]
    """The columns to return with each score. The first is hashed to assign training rows to folds."""


def predict_class_probabilities(examples: Examples, num_classes: int) -> DataFrame:
    """Return the unlabelled rows with a `score` array of probabilities for labels 0 to `num_classes` - 1."""
    df, feature_cols = _prepare(
        examples,
        [(F.col("label") == label).cast("double") for label in range(1, num_classes)],
    )
    groups = df.groupBy(*feature_cols, "label").agg(F.count("*").alias("weight"))
    scored = _fit_and_score(
        LogisticRegression(), groups, feature_cols, range(num_classes)
    )
    return _join_scores(
        df, scored, feature_cols, vector_to_array(F.col("probability"))
    ).select(*examples.keep, "score")


def predict_fractions(examples: Examples) -> DataFrame:
    """Return the unlabelled rows with the predicted label, clipped to [0, 1], as `score`."""
    df, feature_cols = _prepare(examples, [F.col("label")])
    groups = df.groupBy(*feature_cols, F.isnull("label").alias("to_score")).agg(
        F.avg("label").alias("label"), F.count("*").alias("weight")
    )
    scored = _fit_and_score(LinearRegression(), groups, feature_cols, (0, 1))
    clipped_prediction = F.least(F.greatest("prediction", F.lit(0.0)), F.lit(1.0))
    return _join_scores(df, scored, feature_cols, clipped_prediction).select(
        *examples.keep, "score"
    )


def warn_if_not_converged(
    algorithm: str, iterations: int, most_iterations: int
) -> None:
    """Issue a `ConvergenceWarning` if a fit reached its iteration limit."""
    if iterations >= most_iterations:
        warnings.warn(
            f"{algorithm} did not converge in {most_iterations} iterations",
            ConvergenceWarning,
            stacklevel=2,
        )


def _prepare(
    examples: Examples, targets: Sequence[Column]
) -> tuple[DataFrame, list[str]]:
    """Return all rows with their `label` and feature columns, along with the feature column names."""
    categories = {
        f"category_{name}": value.cast("string")
        for name, value in examples.features.items()
    }
    fold = F.when(
        examples.label.isNotNull(),
        F.pmod(F.xxhash64(examples.keep[0]), F.lit(NUM_FOLDS)),
    ).otherwise(NUM_FOLDS)
    columns = {
        **categories,
        "label": examples.label.cast("double"),
        "fold": fold,
        "provider": F.col("provider_name"),
    }
    df = materialize(
        examples.rows.withColumns(columns).select(*examples.keep, *columns)
    )
    encodings = _target_encode_providers(df.dropna(subset=["label"]), targets)
    feature_cols = [*categories, *encodings.drop("provider", "fold").columns]
    return adaptive_lookup_join(df, encodings, ["provider", "fold"]), feature_cols


def _target_encode_providers(
    train_df: DataFrame, targets: Sequence[Column]
) -> DataFrame:
    """Encode each provider, per fold, as its smoothed, standardized deviation from the global target means.

    Training rows use out-of-fold encodings to prevent target leakage. The rows to score form an
    extra fold, which is encoded from all training folds.
    """
    global_stats = train_df.agg(
        *(F.struct(F.avg(target), F.stddev_pop(target)) for target in targets)
    ).first()
    deviations = {
        f"record_{i}": (target - (mean or 0.0)) / (stddev or 1.0)
        for i, (target, (mean, stddev)) in enumerate(zip(targets, global_stats))
    }
    fold_stats = train_df.groupBy("provider", F.col("fold").alias("own_fold")).agg(
        F.count("*").alias("rows"),
        *(F.sum(deviation).alias(name) for name, deviation in deviations.items()),
    )
    denominator = (F.sum("rows") + PROVIDER_PRIOR_ROWS) * RECORD_STEP
    return materialize(
        fold_stats.withColumn(
            "fold", F.explode(F.sequence(F.lit(0), F.lit(NUM_FOLDS).cast("long")))
        )
        .filter(F.col("fold") != F.col("own_fold"))
        .groupBy("provider", "fold")
        .agg(
            *(
                (F.round(F.sum(name) / denominator) * RECORD_STEP).alias(name)
                for name in deviations
            )
        )
    )


def _fit_and_score(
    estimator: LogisticRegression | LinearRegression,
    groups: DataFrame,
    feature_cols: list[str],
    labels: Sequence[int],
    most_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Fit the estimator on the labelled groups and score the unlabelled ones."""
    # Add one featureless row per label so the fit is defined when training data is scarce or lacks a label.
    prior = create_literal_df(
        groups.sparkSession,
        [(label, 1) for label in labels],
        "label double, weight bigint",
    )
    groups = materialize(union_by_name(groups, prior))
    total_weight = groups.filter(F.isnotnull("label")).agg(F.sum("weight")).first()[0]
    estimator.setParams(
        weightCol="weight",
        standardization=False,
        regParam=REGULARIZATION_PENALTY / total_weight,
        maxIter=most_iterations,
        tol=TOLERANCE,
    )
    hashed = FeatureHasher(
        numFeatures=NUM_HASH_FEATURES, inputCols=feature_cols, outputCol="features"
    ).transform(groups)
    model = estimator.fit(hashed.filter(F.isnotnull("label")))
    warn_if_not_converged(
        type(estimator).__name__, model.summary.totalIterations, most_iterations
    )
    return model.transform(hashed.filter(F.isnull("label")))


def _join_scores(
    df: DataFrame, scored_groups: DataFrame, feature_cols: list[str], score: Column
) -> DataFrame:
    scores = materialize(scored_groups.select(*feature_cols, score.alias("score")))
    return adaptive_lookup_join(df.filter(F.isnull("label")), scores, feature_cols)
