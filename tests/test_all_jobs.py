"""Tests for every job in the catalog, run on the supplied data, edge-case data and empty tables."""

import inspect

import pytest

from ledgermatch.catalog import jobs, load_sql_definition, sql_names
from ledgermatch.sources.scratch import materialize
from tests.support.plan_guard import (
    CROSS_JOINS_AND_PYTHON,
    FORBIDDEN_OPERATORS_CONF_KEY,
)
from tests.support.rows import collect_tuples

DATASETS = ("sf0.001", "odd", "empty")
ALL_RUNS = [f"{name}@{dataset}" for dataset in DATASETS for name in jobs()]
RUNS_WITH_SQL = [run for run in ALL_RUNS if run.partition("@")[0] in sql_names()]
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
    "InArrow",
    "CollectLimit",
)


@pytest.mark.parametrize("result", ALL_RUNS, indirect=True)
def test_job_runs_without_cross_joins_or_python_udfs(result):
    assert [op for op in UNSCALABLE_OPERATORS if op in result.plan] == []


def test_plan_guard_checks_materialized_dataframes(session_with):
    df = session_with({FORBIDDEN_OPERATORS_CONF_KEY: CROSS_JOINS_AND_PYTHON}).range(3)
    arrow_udf_df = df.mapInArrow(lambda batches: batches, df.schema)
    for unscalable_df in (df.crossJoin(df.toDF("other")), arrow_udf_df):
        with pytest.raises(AssertionError, match="does not scale"):
            materialize(unscalable_df)


@pytest.mark.parametrize("result", [f"{name}@odd" for name in jobs()], indirect=True)
def test_job_returns_rows_on_edge_case_data(result):
    assert result.rows.num_rows > 0


def test_every_job_is_documented_and_requires_only_spark_and_data_dir():
    for name, job in jobs().items():
        assert inspect.getdoc(job), name
        inspect.signature(job).bind("spark", "data_dir")
