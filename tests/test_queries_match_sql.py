"""Compare each deterministic query with its reference SQL on sample and messy data."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from routeworks import queries
from routeworks.queries import sql
from tests import messy_plant
from tests.plant import PlantBuilder
from tests.results import assert_same_rows, assert_scalable, run_sql

QUERIES_WITH_SQL = {
    name: query for name, query in queries.by_name().items() if name in sql.names()
}


@pytest.fixture(scope="module", params=["sample", "messy"])
def folder(request, spark, data_root, tmp_path_factory) -> str:
    if request.param == "sample":
        return str(data_root / "sf0.001")
    return messy_plant.populate_plant(
        PlantBuilder(spark, tmp_path_factory.mktemp("messy")), seed=7
    ).folder


@pytest.fixture(scope="module")
def answers(request, spark, folder) -> Iterator[dict[str, Future]]:
    """Run the selected queries concurrently, since running them sequentially would leave most cores idle."""
    tests = (item for item in request.session.items if item.module is request.module)
    query_names = dict.fromkeys(item.callspec.params["name"] for item in tests)
    pool = ThreadPoolExecutor(5)
    yield {name: pool.submit(_run_query, spark, folder, name) for name in query_names}
    pool.shutdown(cancel_futures=True)


def _run_query(spark, folder, name):
    return assert_scalable(QUERIES_WITH_SQL[name](spark, folder)).toArrow()


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(answers, folder, name):
    expected = run_sql(sql.load_statement(name), folder)
    assert expected.num_rows > 0
    assert_same_rows(answers[name].result(), expected)
