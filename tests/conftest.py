import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.odd_chain import EdgeCaseChain
from tests.support import write_tables
from tillhouse.queries import get_available_queries
from tillhouse.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Python workers need to import the package and the transports defined in the tests.
    root = str(Path(__file__).resolve().parents[1])
    os.environ["PYTHONPATH"] = os.pathsep.join(
        filter(None, [root, os.environ.get("PYTHONPATH")])
    )
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_folder():
    """Return the path to a realistic dataset for a chain of eight outlets."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_folder():
    """Return the path to a realistic dataset large enough to evaluate sketches and models."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory):
    """Return the path to a small dataset with malformed responses, nulls and key collisions."""
    return write_tables(tmp_path_factory.mktemp("odd"), EdgeCaseChain(seed=1).tables())


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


def _get_query_case(item):
    """Return the query name and data fixture of a test in ``test_queries.py``, else ``None``."""
    params = item.callspec.params if hasattr(item, "callspec") else {}
    return (
        (params["name"], params["data"]) if params.keys() == {"name", "data"} else None
    )


def pytest_collection_modifyitems(items):
    items.sort(key=lambda item: _get_query_case(item) is not None)


def _get_physical_plan(df):
    return df._jdf.queryExecution().sparkPlan().toString()


@pytest.fixture(scope="session", autouse=True)
def outcomes(request, spark):
    """Yield a future per selected query case, holding its rows, column types and physical plans.

    Jobs on small data spend most of their time waiting, so the queries run in background threads
    and the tests that check them run last.
    """
    plans_by_session = {}

    def with_plan_capture(action):
        def wrapper(df, *args, **kwargs):
            if df.sparkSession in plans_by_session:
                plans_by_session[df.sparkSession].append(_get_physical_plan(df))
            return action(df, *args, **kwargs)

        return wrapper

    def run_query(query, folder, capture_plans):
        session, captured_plans = spark.newSession(), []
        if capture_plans:
            plans_by_session[session] = captured_plans
        result_df = query(session, folder)
        return SimpleNamespace(
            rows=result_df.toArrow().to_pylist(),
            types=result_df.dtypes,
            plans=[*captured_plans, _get_physical_plan(result_df)],
        )

    queries = get_available_queries()
    pool = ThreadPoolExecutor(max_workers=4)
    dataframe_cls = type(spark.range(0))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            dataframe_cls,
            "write",
            property(with_plan_capture(dataframe_cls.write.fget)),
        )
        patch.setattr(
            dataframe_cls, "checkpoint", with_plan_capture(dataframe_cls.checkpoint)
        )
        yield {
            (name, data_fixture): pool.submit(
                run_query,
                queries[name],
                request.getfixturevalue(data_fixture),
                data_fixture == "sample_folder",
            )
            for name, data_fixture in dict.fromkeys(
                filter(None, map(_get_query_case, request.session.items))
            )
        }
        pool.shutdown(cancel_futures=True)
