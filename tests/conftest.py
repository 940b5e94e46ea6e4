"""Shared fixtures: a single Spark application for all tests, and the test data directories."""

from __future__ import annotations

import os
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from linkrank import build_session
from tests.awkward_crawl import make_edge_case_tables, make_long_path_tables
from tests.helpers import create_stress_session, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.default.parallelism": "3",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Fail the test on any implicit cross join.
            "spark.sql.crossJoin.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            # Inputs are too small to benefit from large memory pages or the optimising JIT.
            "spark.buffer.pageSize": "1m",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
                " -XX:+UseTransparentHugePages -Djdk.lang.Process.launchMechanism=vfork"
            ),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def strained(spark: SparkSession) -> SparkSession:
    return create_stress_session(spark)


@pytest.fixture(params=["plain", "salted"])
def either(request: pytest.FixtureRequest) -> SparkSession:
    """Run a test with both the default query plans and the salted plans for hot keys."""
    return request.getfixturevalue("spark" if request.param == "plain" else "strained")


@pytest.fixture(scope="session")
def small_crawl() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_crawl() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_crawl(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def long_crawl(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("long"), **make_long_path_tables())


@pytest.fixture(scope="session")
def empty_crawl(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session", autouse=True)
def running_queries(request: pytest.FixtureRequest) -> Iterator[dict[tuple, Future]]:
    """Submit the query of every selected test that uses ``result`` to a thread pool.

    A single small query leaves most cores idle, so running them sequentially would be much slower.
    """
    pool = ThreadPoolExecutor(max_workers=4)
    futures = {}
    for item in request.session.items:
        if "result" in item.fixturenames:
            query = item.callspec.params["query"]
            crawl = item.callspec.params["crawl"]
            spark = request.getfixturevalue("spark")
            folder = request.getfixturevalue(crawl)
            session = (
                create_stress_session(spark)
                if crawl == "awkward_crawl"
                else spark.newSession()
            )
            futures[query, crawl] = pool.submit(_run_query, query, session, folder)
    yield futures
    pool.shutdown(cancel_futures=True)


def _run_query(query, session: SparkSession, folder: str) -> pa.Table:
    return query(session, folder).toArrow()


@pytest.fixture
def data_dir(request: pytest.FixtureRequest, crawl: str) -> str:
    """Return the data directory for the test's ``crawl`` parameter."""
    return request.getfixturevalue(crawl)


@pytest.fixture
def result(running_queries: dict[tuple, Future], query, crawl: str) -> pa.Table:
    """Return the result of ``query`` on ``crawl``. ``awkward_crawl`` uses the hot-key plans."""
    return running_queries[query, crawl].result()
