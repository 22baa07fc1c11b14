"""Check that each query with a SQL definition matches it on sample, heavily malformed and empty tables."""

from importlib import resources

import pytest

from tests.support import assert_same_rows, run_sql
from tracklift.queries import (
    campaigns,
    evaluation,
    features,
    history,
    intake,
    lift,
    queues,
    get_sql_definition,
    streams,
)

SQL_QUERY_NAMES = {
    path.name.removesuffix(".sql")
    for path in (resources.files("tracklift.queries") / "sql").iterdir()
}
QUERIES = {
    name: query
    for module in (
        campaigns,
        evaluation,
        features,
        history,
        intake,
        lift,
        queues,
        streams,
    )
    for name, query in vars(module).items()
    if name in SQL_QUERY_NAMES and query.__module__ == module.__name__
}


@pytest.fixture(scope="module")
def results(request, spark, in_background):
    def run_query(name: str, folder: str):
        return QUERIES[name](spark, folder).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.function is test_query_equals_its_sql
    ]
    return {
        (case["name"], case["folder"]): in_background(
            run_query, case["name"], request.getfixturevalue(case["folder"])
        )
        for case in selected_cases
    }


def test_every_sql_definition_has_a_query():
    assert SQL_QUERY_NAMES == set(QUERIES)


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir", "empty_dir"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_equals_its_sql(request, results, name, folder):
    assert_same_rows(
        results[name, folder].result(),
        run_sql(get_sql_definition(name), request.getfixturevalue(folder)),
    )
