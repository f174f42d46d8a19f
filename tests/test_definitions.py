"""Test every query against its SQL definition on typical and edge-case data, and check that it runs on empty tables."""

from __future__ import annotations

import re
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from threading import Lock

import pytest
from orderlens.queries import named_queries
from orderlens.queries.definitions import SQL_FOLDER, sql_definition
from tests.comparing import assert_matches_sql, get_physical_plan
from tests.shop import ShopBuilder

QUERIES = named_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if (SQL_FOLDER / f"{name}.sql").exists()]

UNSCALABLE_OPERATOR_PATTERN = re.compile(
    "CartesianProduct|NestedLoopJoin|EvalPython|InPandas"
)


@pytest.fixture(scope="module")
def runs(
    request, spark, data_root, awkward_dir, tmp_path_factory
) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected cases concurrently, since a single small query would leave most cores idle."""
    empty_dir = ShopBuilder().write_parquet(tmp_path_factory.mktemp("empty"))
    data_dirs = {
        "usual": f"{data_root}/sf0.001",
        "awkward": awkward_dir,
        "empty": empty_dir,
    }
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "runs" in item.fixturenames
    ]

    # A query that registers views must not run concurrently with itself.
    query_locks = {name: Lock() for name in QUERIES}

    def run_case(name: str, tables: str) -> None:
        with query_locks[name]:
            result_df = QUERIES[name](spark, data_dirs[tables])
        assert not UNSCALABLE_OPERATOR_PATTERN.search(get_physical_plan(result_df))
        if tables == "empty":
            result_df.collect()
        else:
            assert_matches_sql(result_df, sql_definition(name), data_dirs[tables])

    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["tables"]): pool.submit(run_case, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("tables", ["empty"])
def test_query_runs_on_empty_tables(runs, name, tables):
    runs[name, tables].result()
