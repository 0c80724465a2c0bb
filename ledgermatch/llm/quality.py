"""Quality rules whose thresholds adapt to each language and source, in built-in functions only.

A fixed cutoff that suits English news rejects German compounds and forum markup. Here each measure
is instead summarised per language and source in a quantile sketch, and a document is rejected when
it lies far outside the quartiles of its own group. Unlike cutting off a fixed share at either end,
this leaves a clean group whole.

The sketch is that of Masson et al., "DDSketch" (2019): counts in buckets of geometrically growing
width. Sketches merge by adding their counts, so the thresholds do not depend on partitioning or
retries, and those of earlier batches can be stored and reused.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgermatch.llm.tables import (
    ROW_KEY,
    select_keyed_texts,
    restore_passthrough_columns,
    join_results,
)
from ledgermatch.operators.joins import broadcast_if_small, lookup_join, union_by_name
from ledgermatch.operators.skew import hot_key_condition
from ledgermatch.sources.scratch import materialize

GROUP_COLUMNS = ("lang", "source")
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"

# The base rules, which hold whatever the group looks like.
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# A quantile is off by at most this share of its value. Values up to the smallest share one bucket.
RELATIVE_ERROR = 0.01
MIN_SKETCH_VALUE = 1e-4
BUCKET_GROWTH = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


@dataclass(frozen=True)
class Measure:
    """A ratio of two counts. Its quartiles count as at least `least_spread` apart, since both are often 0."""

    count: str
    per: str
    least_spread: float
    rejects_low: bool = False

    def value(self) -> Column:
        """The ratio; null for a text without words."""
        return F.try_divide(self.count, self.per)


QUALITY_METRICS = {
    "word_length": Measure("word_chars", "n_words", 0.5, rejects_low=True),
    "symbols": Measure("n_symbols", "n_words", 0.03),
    "duplicate_lines": Measure("n_dup_lines", "n_lines", 0.12),
    "repeated_words": Measure("n_repeat_words", "n_words", 0.12),
}


def evaluate_quality(
    docs: DataFrame,
    earlier: DataFrame | None = None,
    reach: float = 3.0,
    smallest_group: int = 30,
) -> DataFrame:
    """For each row of `docs` (`doc_id`, `text`, `lang`, `source`): its `COUNTS` and the verdict.

    `base_failed` marks texts under 50 words, null and empty ones included, and those with over half
    their words in repeated 3-word windows. `outliers` names the measures that lie more than `reach`
    quartile spreads outside the group's quartiles; a value on the threshold passes. `kept` rows have
    neither fault. `earlier` is a stored `quality_sketches` table to merge in.

    A null language or source is a group like any other. Every row counts, repeated or not, and
    other columns are ignored.
    """
    verdicts = _apply_quality_rules(docs, earlier, reach, smallest_group)
    return verdicts.select("doc_id", *COUNT_COLUMNS, "base_failed", "kept", "outliers")


def filter_quality(
    docs: DataFrame,
    earlier: DataFrame | None = None,
    reach: float = 3.0,
    smallest_group: int = 30,
) -> DataFrame:
    """The rows of `docs` that `judge_quality` keeps, with all their columns.

    Rows with one id and one text are one document, which goes if any of its groups rejects it.
    """
    rejected = (
        _apply_quality_rules(docs, earlier, reach, smallest_group)
        .filter(~F.col("kept"))
        .select(*ROW_KEY)
        .distinct()
    )
    return restore_passthrough_columns(join_results(docs, rejected, "left_anti"), docs)


def build_quality_sketches(docs: DataFrame) -> DataFrame:
    """(`lang`, `source`, `measure`, `bucket`, `weight`) over the documents that pass the base rules."""
    return _build_sketches(_compute_text_stats(docs))


def merge_sketches(
    *sketches: DataFrame, by: tuple[str, ...] = GROUP_COLUMNS
) -> DataFrame:
    """One sketch for each measure and group `by`, as if made from all the documents at once."""
    return (
        union_by_name(*sketches)
        .groupBy(*by, "measure", "bucket")
        .agg(F.sum("weight").alias("weight"))
    )


def compute_quartiles(
    sketches: DataFrame, by: tuple[str, ...] = GROUP_COLUMNS
) -> DataFrame:
    """(`by`, `measure`, `documents`, `lower`, `upper`). A window holds one sketch, of some hundred buckets."""
    sketch = Window.partitionBy(*by, "measure")
    share = F.sum("weight").over(sketch.orderBy("bucket")) / F.sum("weight").over(
        sketch
    )
    value = 2 * F.pow(F.lit(BUCKET_GROWTH), "bucket") / (1 + BUCKET_GROWTH)
    return (
        merge_sketches(sketches, by=by)
        .withColumn("share", share)
        .groupBy(*by, "measure")
        .agg(
            F.sum("weight").alias("documents"),
            F.min(F.when(F.col("share") >= 0.25, value)).alias("lower"),
            F.min(F.when(F.col("share") >= 0.75, value)).alias("upper"),
        )
    )


def compute_thresholds(
    sketches: DataFrame, reach: float = 3.0, smallest_group: int = 30
) -> DataFrame:
    """For each group, `limits`: a map from measure to its `lowest` and `highest` accepted value.

    A group with fewer than `smallest_group` documents takes the merged sketches of its language.
    """
    least_spreads = F.create_map(
        *(
            F.lit(part)
            for name, of in QUALITY_METRICS.items()
            for part in (name, of.least_spread)
        )
    )
    margin = reach * F.greatest(
        F.col("upper") - F.col("lower"), least_spreads[F.col("measure")]
    )
    limits = F.struct(
        (F.col("lower") - margin).alias("lowest"),
        (F.col("upper") + margin).alias("highest"),
    )
    of_language = compute_quartiles(sketches, ("lang",)).select(
        "lang", "measure", limits.alias("of_language")
    )
    chosen = F.when(F.col("documents") >= smallest_group, limits).otherwise(
        F.col("of_language")
    )
    return (
        lookup_join(compute_quartiles(sketches), of_language, ["lang", "measure"])
        .groupBy(*GROUP_COLUMNS)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("measure", chosen))).alias(
                "limits"
            )
        )
    )


def _apply_quality_rules(
    docs: DataFrame, earlier: DataFrame | None, reach: float, smallest_group: int
) -> DataFrame:
    counts = materialize(_compute_text_stats(docs))
    sketches = (
        _build_sketches(counts)
        if earlier is None
        else merge_sketches(_build_sketches(counts), earlier)
    )
    limits = broadcast_if_small(
        materialize(compute_thresholds(sketches, reach, smallest_group))
    )

    def outlier(name: str, measure: Measure) -> Column:
        too_low = F.lit(measure.rejects_low) & (
            measure.value() < F.col("limits")[name]["lowest"]
        )
        return F.when(
            too_low | (measure.value() > F.col("limits")[name]["highest"]), name
        )

    return (
        lookup_join(
            counts,
            limits,
            GROUP_COLUMNS,
            is_hot=hot_key_condition(counts, GROUP_COLUMNS),
        )
        .withColumn(
            "outliers",
            F.array_compact(
                F.array(*(outlier(*entry) for entry in QUALITY_METRICS.items()))
            ),
        )
        .withColumn("kept", ~F.col("base_failed") & (F.size("outliers") == 0))
    )


def _build_sketches(counts: DataFrame) -> DataFrame:
    def entry(name: str, measure: Measure) -> Column:
        bucket = F.ceil(
            F.ln(F.greatest(measure.value(), F.lit(MIN_SKETCH_VALUE)))
            / math.log(BUCKET_GROWTH)
        )
        return F.struct(
            F.lit(name).alias("measure"),
            bucket.alias("bucket"),
            F.lit(1).alias("weight"),
        )

    entries = F.inline(
        F.array(*(entry(name, measure) for name, measure in QUALITY_METRICS.items()))
    )
    return merge_sketches(
        counts.filter(~F.col("base_failed")).select(*GROUP_COLUMNS, entries)
    )


def _compute_text_stats(docs: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    parts = {
        "words": F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0),
        "lines": F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
    }
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _evaluate_once(F.col("words"), _count_repeated_trigram_words),
    }
    repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    return (
        select_keyed_texts(docs, *GROUP_COLUMNS)
        .withColumns(parts)
        .select(
            *ROW_KEY,
            *GROUP_COLUMNS,
            *(count.cast("long").alias(name) for name, count in counts.items()),
        )
        .withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | repetitive)
    )


def _count_repeated_trigram_words(words: Column) -> Column:
    """Each window whose hash recurs is written as "first second third position", so equal ones sort together."""

    def covered(windows: Column) -> Column:
        def same_as_previous(place: Column) -> Column:
            return F.substring_index(windows[place], " ", 3) == F.substring_index(
                windows[place - 1], " ", 3
            )

        def positions(place: Column) -> Column:
            start = F.substring_index(windows[place], " ", -1).cast("int")
            return F.sequence(start, start + 2)

        repeats = F.filter(F.sequence(F.lit(1), F.size(windows) - 1), same_as_previous)
        both = F.transform(
            repeats, lambda place: F.concat(positions(place - 1), positions(place))
        )
        return F.when(
            F.size(windows) > 1, F.size(F.array_distinct(F.flatten(both)))
        ).otherwise(0)

    starts = _find_repeated_hash_positions(words)
    written = F.transform(
        starts, lambda at: F.concat_ws(" ", words[at], words[at + 1], words[at + 2], at)
    )
    return F.when(
        F.size(words) > 3, _evaluate_once(F.sort_array(written), covered)
    ).otherwise(0)


def _find_repeated_hash_positions(words: Column) -> Column:
    """Most windows occur once, and sorting numbers shows that far more cheaply than sorting their words."""

    def hash_and_start(at: Column) -> Column:
        return F.shiftleft(
            F.hash(words[at], words[at + 1], words[at + 2]).cast("long"), 32
        ).bitwiseOR(at)

    def recurring(keys: Column) -> Column:
        def same_hash(key: Column, place: Column) -> Column:
            return F.shiftright(key.bitwiseXOR(F.get(keys, place)), 32) == 0

        return F.filter(
            keys,
            lambda key, place: same_hash(key, place - 1) | same_hash(key, place + 1),
        )

    keys = F.sort_array(
        F.transform(F.sequence(F.lit(0), F.size(words) - 3), hash_and_start)
    )
    return F.transform(
        _evaluate_once(keys, recurring),
        lambda key: key.bitwiseAND(2**32 - 1).cast("int"),
    )


def _evaluate_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)`, with `value` computed once even if a lambda in `use` refers to it for every element."""
    return F.transform(F.array(value), use)[0]
