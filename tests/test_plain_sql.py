"""Test that each query with a SQL equivalent returns the same rows as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparison import assert_rows_equal
from tests.statements import QUERIES_WITH_SQL, assert_query_matches_its_sql

CASES = [(export, name) for export in ("regular", "odd") for name in QUERIES_WITH_SQL]


@pytest.fixture(scope="module")
def comparisons(request, spark, small_data_dir, odd_data_dir):
    """Run the selected comparisons concurrently, since each one alone leaves most cores idle."""
    export_dirs = {"regular": small_data_dir, "odd": odd_data_dir}
    selected_tests = [
        item for item in request.session.items if "comparisons" in item.fixturenames
    ]
    cases = [
        (item.callspec.params["export"], item.callspec.params["name"])
        for item in selected_tests
    ]
    executor = ThreadPoolExecutor(5)
    yield {
        (export, name): executor.submit(
            assert_query_matches_its_sql, spark, export_dirs[export], name
        )
        for export, name in cases
    }
    executor.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "other", [[], [("a", 1.0)] * 2, [("a", 1.001)], [("a", None)], [("b", 1.0)]]
)
def test_assert_rows_equal_detects_mismatch(other):
    with pytest.raises(AssertionError):
        assert_rows_equal([("a", 1.0)], other)
