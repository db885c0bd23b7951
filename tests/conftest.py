"""Shared Spark session and dataset fixtures."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from fraudprep.session import build_session
from fraudprep.sources.tables import TABLE_COLUMNS
from tests.support.awkward_tables import write_edge_case_tables
from tests.support.tables import CachedQueryRunner, get_test_data_dir, write_table

# Low thresholds let a few hundred rows exercise the code paths intended for billions.
STRESS_SETTINGS = {
    "spark.fraudprep.broadcastBytes": "2000",
    "spark.fraudprep.sliceRows": "16",
    "spark.fraudprep.cellRows": "16",
    "spark.fraudprep.bucketRows": "100",
    "spark.fraudprep.compactAfter": "2",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.session.timeZone": "America/New_York",
}

MAX_CONCURRENT_QUERIES = 4


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def strained(spark):
    """A stress-test session with low size thresholds and a time zone that observes DST."""
    session = spark.newSession()
    for name, value in STRESS_SETTINGS.items():
        session.conf.set(name, value)
    return session


@pytest.fixture(scope="session")
def spread_out(spark):
    """A session that never coalesces shuffle partitions, for measuring partition skew."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.fraudprep.broadcastBytes", "0")
    session.conf.set("spark.fraudprep.sliceRows", "200")
    return session


@pytest.fixture(params=["spark", "strained"])
def session(request):
    """Parametrize over the default and stress-test sessions, which must give the same results."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def query_pool(spark):
    pool = ThreadPoolExecutor(MAX_CONCURRENT_QUERIES)
    yield pool
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="session")
def supplied(spark, query_pool):
    return CachedQueryRunner(spark, get_test_data_dir("sf0.01"), query_pool)


@pytest.fixture(scope="session")
def awkward(strained, query_pool, tmp_path_factory):
    return CachedQueryRunner(
        strained, write_edge_case_tables(tmp_path_factory.mktemp("awkward")), query_pool
    )


@pytest.fixture(scope="session")
def empty(spark, query_pool, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for name, columns in TABLE_COLUMNS.items():
        write_table(data_dir / f"{name}.parquet", [], columns)
    return CachedQueryRunner(spark, data_dir, query_pool)


@pytest.fixture(params=["supplied", "awkward"])
def tables(request):
    """Parametrize over the two non-empty datasets, unless a test overrides the parameters."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def result(tables, query):
    """The rows returned by the test's ``query`` on its dataset."""
    return tables.result(query)


@pytest.fixture(scope="session", autouse=True)
def start_queries_early(request):
    """Start the required queries in the background, since small queries leave most cores idle."""
    for item in request.session.items:
        if "result" in item.fixturenames:
            params = item.callspec.params
            request.getfixturevalue(params["tables"]).start(params["query"])
