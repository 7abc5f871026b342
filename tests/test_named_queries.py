"""Compare named queries with reference SQL on sample data, sliced edge cases and empty inputs."""

import pytest

from meterflow.plans.catalog import QUERIES
from tests.statements import STATEMENTS
from tests.support import assert_same_table, run_sql, started_together


@pytest.fixture(scope="module")
def fleets(spark, sliced, sample_dir, odd_dir, empty_dir):
    return {
        "sample": (spark, sample_dir),
        "odd": (sliced, odd_dir),
        "empty": (spark, empty_dir),
    }


@pytest.fixture(scope="module")
def results(request, fleets):
    def run_query(name, fleet):
        return QUERIES[name](*fleets[fleet]).toArrow()

    with started_together(request, run_query) as futures:
        yield futures


@pytest.mark.parametrize("name", STATEMENTS)
@pytest.mark.parametrize("fleet", ["sample", "odd", "empty"])
def test_query_matches_reference_sql(request, results, fleets, fleet, name):
    expected = run_sql(STATEMENTS[name], fleets[fleet][1])
    assert expected.num_rows or fleet == "empty"
    assert_same_table(results[request.node.nodeid].result(), expected)


@pytest.mark.parametrize("name", [name for name in QUERIES if name not in STATEMENTS])
@pytest.mark.parametrize("fleet", ["empty"])
def test_query_without_reference_sql_handles_empty_tables(
    request, results, fleet, name
):
    n_feed_pairs = 6
    expected_rows = n_feed_pairs if name == "approx_feed_overlap" else 0
    assert results[request.node.nodeid].result().num_rows == expected_rows
