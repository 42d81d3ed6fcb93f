"""Tests that named queries match their SQL definitions and handle empty input."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from coverline.operators.skew import MIN_HOT_ROWS_CONF
from coverline.plans.catalog import named_queries, sql_definitions
from tests.building import Folder
from tests.comparing import assert_tables_equal, run_sql

QUERIES = named_queries()
DEFINITIONS = sql_definitions()
EXPECTED_ROW_COUNTS_WITHOUT_INPUT = {
    "ingest_all_feeds": 5,
    "stored_table_readback": 6,
    "seed_slug_lookup": 4,
}


@pytest.fixture(scope="module")
def leagues(spark, medium, unruly_league, tmp_path_factory):
    empty_folder = Folder(spark, tmp_path_factory.mktemp("empty"))
    return {"sample": medium, "unruly": unruly_league, "empty": empty_folder.path}


@pytest.fixture(scope="module")
def results(request, spark, leagues):
    """Yield a future for each selected test case.

    Queries run concurrently because a single small query leaves most cores idle.
    """

    def run_query(league, name):
        session = spark.newSession()
        session.conf.set(MIN_HOT_ROWS_CONF, "0")
        return QUERIES[name](session, leagues[league]).toArrow()

    selected_items = (
        item for item in request.session.items if item.module is request.module
    )
    cases = [item.callspec.params for item in selected_items]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["league"], case["name"]): pool.submit(run_query, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("league", ["sample", "unruly"])
@pytest.mark.parametrize("name", DEFINITIONS)
def test_query_matches_sql_definition(results, leagues, league, name):
    assert_tables_equal(
        results[league, name].result(), run_sql(DEFINITIONS[name], leagues[league])
    )


@pytest.mark.parametrize("league", ["empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_input(results, league, name):
    assert results[
        league, name
    ].result().num_rows == EXPECTED_ROW_COUNTS_WITHOUT_INPUT.get(name, 0)
