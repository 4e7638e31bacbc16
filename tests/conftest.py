"""Shared Spark session and data directory fixtures."""

import os
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from clickmill.operators.lookup import BROADCAST_SETTING
from clickmill.session import build_session
from tests import made_up

Query = Callable[[SparkSession, str], DataFrame]


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a non-UTC session, since results must not depend on the session time zone."""
    session = build_session(
        "local[4]",
        {
            "spark.driver.memory": "6g",
            # Tests run many plans on few rows, so full JIT optimisation costs more than it saves.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def cramped(spark: SparkSession) -> SparkSession:
    """Create a session that forces small inputs through the large-data code paths."""
    session = spark.newSession()
    session.conf.set(BROADCAST_SETTING, "4000")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture(scope="session")
def tables() -> dict[str, list[dict]]:
    """Return synthetic rows keyed by table name."""
    return made_up.build_tables()


@pytest.fixture(scope="session")
def odd_folder(
    tables: dict[str, list[dict]], tmp_path_factory: pytest.TempPathFactory
) -> str:
    """Write the synthetic tables to a temporary directory and return its path."""
    return made_up.write_data_folder(tables, tmp_path_factory.mktemp("tables"))


@pytest.fixture(scope="session")
def samples() -> str:
    """Return the root directory of the sample datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_folder(samples: str) -> str:
    """Return the path to the smallest sample dataset."""
    return f"{samples}/sf0.001"


@pytest.fixture(scope="module")
def start_queries() -> Iterator[Callable]:
    """Yield a function that submits queries concurrently, since they mostly wait on small data."""
    pool = ThreadPoolExecutor(4)

    def submit_queries(
        session: SparkSession, data_dir: str, queries: Iterable[Query]
    ) -> dict[Query, Future]:
        def run_query(query: Query) -> pa.Table:
            return query(session, data_dir).toArrow()

        return {query: pool.submit(run_query, query) for query in queries}

    yield submit_queries
    pool.shutdown(cancel_futures=True)
