"""Check that every deterministic query matches its brute-force reference implementation."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support.brute_force import EXPECTED
from tests.support.data import QUERIES, assert_same_rows, result


@pytest.fixture(scope="module")
def outcomes(request, spark):
    """Run the selected test cases concurrently, since each mostly waits for Spark to schedule small jobs."""
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.function is test_equals_brute_force
    ]
    with ThreadPoolExecutor(max_workers=5) as pool:
        yield {
            (case["name"], dataset): pool.submit(
                result, QUERIES[case["name"]], spark, dataset
            )
            for case in selected_cases
            for dataset in [request.getfixturevalue(case["data"])]
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_equals_brute_force(outcomes, data, name):
    assert_same_rows(outcomes[name, data].result(), EXPECTED[name](data))


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_expected_result_is_non_empty_for_edge_case_data(odd, name):
    assert list(EXPECTED[name](odd))
