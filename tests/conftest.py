"""Shared fixtures for Spark sessions, test datasets and end-to-end job results."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import pyarrow as pa
import pytest
from pyspark.java_gateway import ensure_callback_server_started
from pyspark.sql import SparkSession

from ledgermatch import CLAIMS, INVOICES, read_delivery
from ledgermatch.catalog import jobs, load_sql_definition
from tests.support.example import CLAIMS_CSV, INVOICES_CSV
from tests.support.odd_tables import EdgeCaseTables, write_tables
from tests.support.plan_guard import (
    CROSS_JOINS_AND_PYTHON,
    FORBIDDEN_OPERATORS_CONF_KEY,
    install_plan_checks,
)
from tests.support.rows import get_executed_plan, run_sql
from tests.support.small_ledger import SMALL_LEDGER

# Force a few hundred rows through the large-data code paths: every large group is salted or
# sliced, and broadcast joins are disabled. The time zone is deliberately far from UTC.
LARGE_DATA_SETTINGS = {
    "spark.ledgermatch.smallGroupRows": "1",
    "spark.ledgermatch.largestBroadcastBytes": "0",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "Pacific/Auckland",
}


@dataclass(frozen=True)
class JobResult:
    """The output rows and executed plan of a job run on one dataset."""

    name: str
    data_dir: str
    rows: pa.Table
    plan: str

    def sql(self, query: str) -> list[dict]:
        """Run a DuckDB query on the job's input tables, with `reconciled` available as a CTE."""
        query_with_cte = (
            f"WITH reconciled AS ({load_sql_definition('reconcile_claims')}) {query}"
        )
        return run_sql(self.data_dir, query_with_cte).to_pylist()


class DataFolders(dict):
    """Maps generated dataset names to their directories. Other names resolve under `TEST_DATA_DIR`."""

    def __missing__(self, name: str) -> str:
        if "TEST_DATA_DIR" not in os.environ:
            raise RuntimeError(
                f"this test reads {name}: set TEST_DATA_DIR to the folder that holds it"
            )
        return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.driver.memory", "6g")
        .config("spark.buffer.pageSize", "1m")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    with pytest.MonkeyPatch.context() as patch:
        install_plan_checks(patch)
        yield session


@pytest.fixture(scope="session")
def session_with(spark):
    """Return a factory that creates an isolated session with the given settings."""

    def create_session(settings: dict[str, str]) -> SparkSession:
        session = spark.newSession()
        for name, value in settings.items():
            session.conf.set(name, value)
        return session

    return create_session


@pytest.fixture(scope="session")
def sliced_spark(session_with):
    return session_with(LARGE_DATA_SETTINGS)


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory):
    datasets = {
        "odd": EdgeCaseTables(seed=1).build(),
        "small": SMALL_LEDGER,
        "empty": {},
    }
    return DataFolders(
        {
            name: write_tables(tmp_path_factory.mktemp(name), tables)
            for name, tables in datasets.items()
        }
    )


@pytest.fixture(scope="session")
def job_runs(request, spark, session_with, data_dirs):
    """Submit every job the selected tests need. Small jobs mostly wait, so they run concurrently."""
    default_session, large_data_session = (
        session_with({FORBIDDEN_OPERATORS_CONF_KEY: CROSS_JOINS_AND_PYTHON} | overrides)
        for overrides in ({}, LARGE_DATA_SETTINGS)
    )

    def run_job(name: str, dataset: str) -> JobResult:
        df = jobs()[name](
            large_data_session if dataset == "odd" else default_session,
            data_dirs[dataset],
        )
        return JobResult(name, data_dirs[dataset], df.toArrow(), get_executed_plan(df))

    callspecs = (getattr(item, "callspec", None) for item in request.session.items)
    requested_jobs = dict.fromkeys(
        spec.params["result"] for spec in callspecs if spec and "result" in spec.params
    )
    ensure_callback_server_started(spark.sparkContext._gateway)
    pool = ThreadPoolExecutor(max_workers=6)
    yield {job: pool.submit(run_job, *job.split("@")) for job in requested_jobs}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(request, job_runs) -> JobResult:
    """Return the job result for the test's `job@dataset` parameter."""
    return job_runs[request.param].result()


@pytest.fixture(scope="session")
def example_files(tmp_path_factory):
    folder = tmp_path_factory.mktemp("example")
    (folder / "claims.csv").write_text(CLAIMS_CSV)
    (folder / "invoices.csv").write_text(INVOICES_CSV)
    return str(folder / "claims.csv"), str(folder / "invoices.csv")


@pytest.fixture(scope="session")
def example(spark, example_files):
    """Return the claims and invoices DataFrames for the worked example."""
    deliveries = (
        read_delivery(spark, path, schema)
        for path, schema in zip(example_files, (CLAIMS, INVOICES))
    )
    return [delivery.accepted.drop("file_name") for delivery in deliveries]
