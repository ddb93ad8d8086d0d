"""Compare every exact query with its reference result on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support.expected import EXACT_QUERIES, assert_matches_reference
from tripmart.queries import QUERIES

FOLDERS = ("sample_dir", "awkward_dir", "empty_dir")


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield futures for the selected cases, run concurrently as one query leaves most cores idle."""

    def run_query(name, folder):
        return QUERIES[name](spark, folder).toArrow()

    selected = (item for item in request.session.items if item.module is request.module)
    cases = [item.callspec.params for item in selected]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (case["name"], case["folder"]): pool.submit(
                run_query, case["name"], request.getfixturevalue(case["folder"])
            )
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_query_matches_reference(request, results, name, folder):
    result = results.pop((name, folder)).result()
    assert_matches_reference(name, result, request.getfixturevalue(folder))
    assert result.num_rows > 0 or folder != "sample_dir"
