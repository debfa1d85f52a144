"""Check every query that has a SQL equivalent against that statement's result in DuckDB."""

from concurrent.futures import ThreadPoolExecutor
from importlib import resources

import pyarrow.parquet as pq
import pytest

from evalframe.plans import equivalent_sql
from evalframe.plans.catalog import QUERIES
from evalframe.sources.tables import SCHEMAS
from tests.support import arrow_table, assert_matches_sql

SQL_QUERY_NAMES = sorted(
    path.name.removesuffix(".sql")
    for path in resources.files("evalframe.plans").joinpath("sql").iterdir()
    if path.is_file()
)


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_tables, awkward_tables):
    """Run the selected comparisons in a thread pool, each in its own Spark session, and yield their futures."""
    tables = {"sample": sample_tables, "awkward": awkward_tables}

    def compare(source, name):
        result = QUERIES[name](spark.newSession(), tables[source])
        return assert_matches_sql(result, equivalent_sql(name), tables[source])

    selected = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (params["source"], params["name"]): pool.submit(compare, **params)
        for params in selected
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SQL_QUERY_NAMES)
@pytest.mark.parametrize("source", ["sample", "awkward"])
def test_query_matches_equivalent_sql(comparisons, source, name):
    n_rows = comparisons[source, name].result()
    assert (
        n_rows or source == "sample"
    ), "the awkward tables should give every query some rows"


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - SQL_QUERY_NAMES))
def test_query_without_sql_equivalent_returns_no_rows_for_empty_tables(
    spark, tmp_path, name
):
    for table in SCHEMAS:
        pq.write_table(arrow_table(table, []), tmp_path / f"{table}.parquet")
    assert QUERIES[name](spark, str(tmp_path)).isEmpty()
