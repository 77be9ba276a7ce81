import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from martwright.catalog import discover_all_jobs
from martwright.session import build_session
from martwright.sources.warehouse import Warehouse
from tests.deliveries import SMALL_SHOP, generate_edge_case_shop
from tests.support import sample_dir, write_delivery

# The tests run thousands of tiny queries, too short to benefit from the optimizing JIT compiler.
JVM_OPTIONS = (
    "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session that retries failed tasks once and uses a zone with DST to expose time zone dependence."""
    session = build_session(
        "martwright-tests",
        {
            "spark.master": "local[*,2]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.buffer.pageSize": "1m",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.leafNodeDefaultParallelism": "2",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def sample():
    return sample_dir("sf0.01")


@pytest.fixture(scope="session")
def small(tmp_path_factory):
    return write_delivery(tmp_path_factory.mktemp("small"), **SMALL_SHOP)


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    return write_delivery(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_shop()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return write_delivery(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "awkward", "empty"])
def delivery(request):
    return request.param


@pytest.fixture
def folder(delivery, request):
    return request.getfixturevalue(delivery)


@pytest.fixture
def result(job, delivery, folder, running_jobs):
    """Return the output of the test's `job` for each input dataset as an Arrow table."""
    return running_jobs[job, delivery].result()


@pytest.fixture(scope="session", autouse=True)
def running_jobs(request):
    """Submit the jobs whose `result` is needed. Query planning dominates on small inputs, so they run concurrently."""

    def run_job(job, session, folder):
        return discover_all_jobs()[job](session.newSession(), folder).toArrow()

    cases = [
        test.callspec.params
        for test in request.session.items
        if "result" in test.fixturenames
    ]
    # If the sample data is missing, only the cases that use it fail, when they request the `folder` fixture.
    cases = [
        case
        for case in cases
        if case["delivery"] != "sample" or "TEST_DATA_DIR" in os.environ
    ]
    pool = ThreadPoolExecutor(3)
    fixture = request.getfixturevalue
    yield {
        (case["job"], case["delivery"]): pool.submit(
            run_job, case["job"], fixture("spark"), fixture(case["delivery"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)
