import os
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.streaming import DataStreamWriter

from tests.awkward_tables import write_edge_case_tables
from tillstream.session import build_session, settings_applied


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        {
            # Retry failed tasks, as a cluster would.
            "spark.master": "local[*,2]",
            "spark.driver.memory": "4g",
            # Disable the C2 JIT compiler: it never pays off across thousands of tiny stages.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
            # Results must not depend on the session time zone, so use one that is far from UTC
            # and has a DST transition during the week the test data covers.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="module")
def two_partitions(spark):
    """Use two shuffle partitions to speed up streaming tests.

    State is committed per partition and micro-batch, which dominates runtime on small inputs.
    """
    with settings_applied(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture(scope="session")
def data_root():
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(output_dir)
    return str(output_dir)


@pytest.fixture(scope="session")
def data_dirs(data_root, awkward_dir):
    return {"supplied": f"{data_root}/sf0.01", "awkward": awkward_dir}


@pytest.fixture(params=["supplied", "awkward"])
def data_dir(request, data_dirs):
    return data_dirs[request.param]


@pytest.fixture(scope="module")
def streams_run():
    """Record streaming queries in the order they are started."""
    queries = []
    original_start = DataStreamWriter.start

    def start_and_record(writer):
        queries.append(query := original_start(writer))
        return query

    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(DataStreamWriter, "start", start_and_record)
        yield queries


@pytest.fixture(scope="module")
def run_cases(request, two_partitions):
    """Run a module's selected parametrized cases concurrently, since each mostly waits on Spark.

    Yields a callable that submits a given function once per case, passing that case's parameters,
    and returns the futures keyed by test name.
    """
    module_items = (
        item for item in request.session.items if item.module is request.module
    )
    cases = [item for item in module_items if hasattr(item, "callspec")]
    pool = ThreadPoolExecutor(4)
    yield lambda func: {
        case.name: pool.submit(func, **case.callspec.params) for case in cases
    }
    pool.shutdown(cancel_futures=True)
