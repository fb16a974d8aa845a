"""Tests that each query with a SQL equivalent returns the same columns, types and rows as the SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from emberwind.queries.catalog import get_all_queries, find_sql_files
from tests.awkward import generate_edge_case_tables
from tests.builders import write_inputs
from tests.comparison import assert_matches_sql

QUERIES = get_all_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if name in find_sql_files()]

# The edge-case dataset also uses a time zone far from UTC and the join strategies for large tables.
SETTINGS = {
    "sample": {},
    "awkward": {
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.emberwind.broadcastLimitBytes": "0",
        "spark.emberwind.rowsPerSalt": "3",
    },
}


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_dir, tmp_path_factory):
    """Run the selected comparisons concurrently, since small jobs spend most of their time waiting."""
    input_dirs = {
        "sample": sample_dir,
        "awkward": write_inputs(
            tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
        ),
    }

    def compare_with_sql(dataset, name):
        session = spark.newSession()
        for option, value in SETTINGS[dataset].items():
            session.conf.set(option, value)
        assert_matches_sql(
            QUERIES[name](session, input_dirs[dataset]), name, input_dirs[dataset]
        )

    selected_cases = [
        (item.callspec.params["tables"], item.callspec.params["name"])
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    yield {case: pool.submit(compare_with_sql, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("tables", SETTINGS)
def test_query_matches_reference_sql(comparisons, tables, name):
    comparisons[tables, name].result()
