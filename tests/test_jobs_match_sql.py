"""Check that every job with a reference SQL query returns exactly the same result as that query."""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from abasto.cli import get_jobs
from tests.support import assert_same_rows, run_sql


def get_reference_sql(job_name: str) -> str | None:
    module_name = f"{get_jobs()[job_name].__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(
        importlib.import_module(module_name), f"{job_name.upper()}_SQL", None
    )


@pytest.fixture(scope="module")
def results(request, spark, sample, messy_tables):
    """Run the selected jobs concurrently and yield their futures: on tables this small, one job leaves most cores idle."""
    folders = {"sample": sample, "messy_tables": messy_tables}
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    cases = [(folders[params["source"]], params["name"]) for params in selected_params]
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {
            case: pool.submit(
                lambda source, name: get_jobs()[name](spark, source).toArrow(), *case
            )
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name", [name for name in get_jobs() if get_reference_sql(name)]
)
def test_job_matches_reference_sql(results, source, name):
    expected = run_sql(source, get_reference_sql(name))
    result = results[source, name].result()
    assert expected.num_rows > 0
    assert result.column_names == expected.column_names
    assert_same_rows(result, expected)
