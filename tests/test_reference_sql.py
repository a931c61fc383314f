"""Check that every query expressible in SQL returns the same rows as its reference SQL."""

import pytest

from tests.support import assert_same_rows, run_sql
from tillstream import catalog
from tillstream.reference_sql import load_reference_sql
from tillstream.sources.batch_log import BatchLog

QUERIES_WITH_REFERENCE_SQL = {
    name: query
    for name, query in catalog.discover_queries().items()
    if load_reference_sql(query)
}
FORBIDDEN_OPERATORS = [
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
]


@pytest.fixture(scope="module")
def plans_written():
    """Capture the physical plan of every DataFrame that a job appends to a ``BatchLog``."""
    plans, original_append = [], BatchLog.append

    def recording_append(log, df, batch_id):
        plans.append(df._jdf.queryExecution().sparkPlan().toString())
        original_append(log, df, batch_id)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(BatchLog, "append", recording_append)
        yield plans


@pytest.fixture(scope="module")
def results(spark, data_dirs, streams_run, plans_written, run_cases):
    def run_query(tables, name):
        result_df = QUERIES_WITH_REFERENCE_SQL[name](spark, data_dirs[tables])
        return result_df, result_df.toArrow()

    return run_cases(run_query)


@pytest.mark.parametrize("tables", ["supplied", "awkward"])
@pytest.mark.parametrize("name", QUERIES_WITH_REFERENCE_SQL)
def test_query_matches_its_sql(request, results, data_dirs, capsys, tables, name):
    result_df, actual = results[request.node.name].result()
    expected = run_sql(
        data_dirs[tables], load_reference_sql(QUERIES_WITH_REFERENCE_SQL[name])
    )

    assert expected.num_rows > 0
    assert actual.column_names == expected.column_names
    assert_same_rows(actual, expected)

    result_df.explain()
    plan = capsys.readouterr().out
    assert not [operator for operator in FORBIDDEN_OPERATORS if operator in plan]
