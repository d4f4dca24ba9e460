"""Fixtures shared by all tests.

One small Spark job leaves most cores idle, so the tests in a module marked ``parallel`` run
concurrently. Each gets its own session and ``out`` folder, and shares all other fixtures.
"""

import inspect
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import NamedTuple

import pytest

from stubline.policy import TODAY_VARIABLE
from stubline.session import apply_defaults, start_session
from stubline.sources.folders import Folder
from tests.made_up import CODES, generate_dirty_tables
from tests.support import physical_plan, sample_folder, write_database

THREADS = 6


class Write(NamedTuple):
    plan: str
    rows: int


@pytest.fixture(scope="session", autouse=True)
def pinned_clock():
    """Freeze the current date at the day the sample extracts were taken."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setenv(TODAY_VARIABLE, "2025-02-28")
        yield


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = start_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # Use a zone with daylight saving to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        }
    )
    session.sparkContext.setLogLevel("FATAL")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def database(tmp_path_factory):
    """Return a factory that writes rows as extracts, with the synthetic code list by default."""

    def build_database(**tables) -> str:
        return write_database(
            tmp_path_factory.mktemp("extracts"), **{"code_list": CODES, **tables}
        )

    return build_database


@pytest.fixture(scope="session")
def sample() -> str:
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def messy(database) -> str:
    return database(**generate_dirty_tables(seed=2))


@pytest.fixture(scope="session")
def folders(sample, messy, database) -> dict[str, str]:
    return {"sample": sample, "messy": messy, "empty": database(code_list=[])}


@pytest.fixture
def out(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture(scope="session")
def writes():
    """Yield a function that takes a session and returns a list recording its subsequent writes."""
    original_write = Folder.write
    writes_by_session = {}

    def write_and_record(folder, df, partition_by=()):
        original_write(folder, df, partition_by)
        if folder.spark in writes_by_session:
            written_df = folder.spark.read.schema(df.schema).parquet(folder.path)
            writes_by_session[folder.spark].append(
                Write(physical_plan(df), written_df.count())
            )

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Folder, "write", write_and_record)
        yield lambda session: writes_by_session.setdefault(session, [])


@pytest.fixture(scope="session")
def crash_while_writing():
    """Yield a context manager that injects, and expects, a failure on a table's ``nth`` write.

    The failed write leaves its data files in place without a ``_SUCCESS`` marker.
    """
    original_write = Folder.write
    writes_until_crash = {}

    def write_or_crash(folder, df, partition_by=()):
        table_path = folder.path.rpartition("/")[0]
        if table_path in writes_until_crash:
            writes_until_crash[table_path] -= 1
            if writes_until_crash[table_path] == 0:
                no_marker_options = {
                    "mapreduce.fileoutputcommitter.marksuccessfuljobs": False
                }
                df.write.options(**no_marker_options).parquet(folder.path)
                raise OSError("simulated crash")
        original_write(folder, df, partition_by)

    @contextmanager
    def inject_crash(out: str, table: str, nth: int = 1):
        writes_until_crash[f"{out}/{table}"] = nth
        with pytest.raises(Exception, match="simulated crash"):
            yield

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Folder, "write", write_or_crash)
        yield inject_crash


@pytest.fixture(scope="module", autouse=True)
def started_tests(request, tmp_path_factory):
    """Start all selected tests in a ``parallel`` module and map each to its future."""

    def resolve_argument(item, name: str):
        if hasattr(item, "callspec") and name in item.callspec.params:
            return item.callspec.params[name]
        if name == "out":
            return str(tmp_path_factory.mktemp("run") / "out")
        value = request.getfixturevalue(name)
        if name == "spark":
            value = apply_defaults(value.newSession())
            for setting in (
                item.get_closest_marker("parallel").kwargs.get("settings", {}).items()
            ):
                value.conf.set(*setting)
        return value

    def resolve_arguments(item) -> dict:
        return {
            name: resolve_argument(item, name)
            for name in inspect.signature(item.obj).parameters
        }

    pool = ThreadPoolExecutor(THREADS)
    yield {
        item: pool.submit(item.obj, **resolve_arguments(item))
        for item in request.session.items
        if item.module is request.module and item.get_closest_marker("parallel")
    }
    pool.shutdown(cancel_futures=True)


def pytest_pyfunc_call(pyfuncitem):
    """Wait for a test that is already running instead of calling it."""
    future = pyfuncitem.funcargs["started_tests"].get(pyfuncitem)
    if future is None:
        return None
    future.result()
    return True
