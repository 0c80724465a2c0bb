"""Fail tests on physical plans that would not scale, wherever in a job they are executed."""

from __future__ import annotations

import pytest
from pyspark.sql.classic.dataframe import DataFrame

# Session config holding a comma-separated list of operators that its plans must not contain.
FORBIDDEN_OPERATORS_CONF_KEY = "spark.ledgermatch.tests.forbiddenSteps"
CROSS_JOINS_AND_ROW_UDFS = "CartesianProduct,BroadcastNestedLoopJoin,EvalPython"
CROSS_JOINS_AND_PYTHON = f"{CROSS_JOINS_AND_ROW_UDFS},InPandas,InArrow"


def install_plan_checks(monkeypatch: pytest.MonkeyPatch) -> None:
    """Check the plan of every DataFrame that is written or collected for forbidden operators."""

    def with_plan_check(action):
        def wrapper(df: DataFrame, *args):
            if forbidden_ops := df.sparkSession.conf.get(
                FORBIDDEN_OPERATORS_CONF_KEY, None
            ):
                plan = df._jdf.queryExecution().sparkPlan().toString()
                assert not [
                    op for op in forbidden_ops.split(",") if op in plan
                ], f"a plan that does not scale:\n{plan}"
            return action(df, *args)

        return wrapper

    monkeypatch.setattr(
        DataFrame, "write", property(with_plan_check(DataFrame.write.fget))
    )
    for name in ("collect", "count", "isEmpty", "toArrow", "toLocalIterator"):
        monkeypatch.setattr(DataFrame, name, with_plan_check(getattr(DataFrame, name)))
