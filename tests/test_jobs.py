"""Compare each job's output with its reference SQL on the sample and edge-case tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from clinicrelay.plans.catalog import discover_jobs
from clinicrelay.plans.statements import has_statement, load_statement
from tests.support.compare import assert_same_table, get_physical_plan
from tests.support.tables import connect_duckdb

JOBS = discover_jobs()


@pytest.fixture(scope="module")
def runs(spark, request):
    """Yield futures for the selected cases, run concurrently as each is too small to use all cores."""

    def run_job(name, data_dir):
        result_df = JOBS[name](spark.newSession(), data_dir)
        return result_df.toArrow(), get_physical_plan(result_df)

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [item.callspec.params for item in selected_tests]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(
            run_job, case["name"], request.getfixturevalue(case["tables"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
@pytest.mark.parametrize("name", list(filter(has_statement, JOBS)))
def test_job_matches_reference_sql(runs, request, name, tables):
    result, plan = runs[name, tables].result()
    expected = (
        connect_duckdb(request.getfixturevalue(tables))
        .sql(load_statement(name))
        .to_arrow_table()
    )
    assert_same_table(result, expected)
    assert result.num_rows > 0
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan


@pytest.mark.parametrize("tables", ["empty_dir"])
@pytest.mark.parametrize("name", JOBS)
def test_job_handles_empty_tables(runs, name, tables):
    result, _ = runs[name, tables].result()
    expected_row_counts = {"freshness_window_sweep": 8, "approx_patients_served": 1}
    assert result.num_rows == expected_row_counts.get(name, 0)
