"""Test that every job with a reference SQL query returns the same result as that query."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from pkgutil import iter_modules

from revisit import plans
from tests.support import assert_same_rows, run_sql


def jobs_with_sql():
    for module_info in iter_modules(plans.__path__, f"{plans.__name__}."):
        if module_info.name.endswith("_sql"):
            job_module = import_module(module_info.name.removesuffix("_sql"))
            for constant_name, sql in vars(import_module(module_info.name)).items():
                job_name = constant_name.removesuffix("_SQL").lower()
                if constant_name.endswith("_SQL") and hasattr(job_module, job_name):
                    yield getattr(job_module, job_name), sql


def assert_all_jobs_match(spark, folder, subtests):
    """Assert that each job matches its reference SQL. Jobs run concurrently as each is too small to use all cores."""
    sql_by_job = dict(jobs_with_sql())
    assert sql_by_job
    with ThreadPoolExecutor(6) as pool:
        futures = {
            job: pool.submit(lambda job: job(spark, folder).toArrow(), job)
            for job in sql_by_job
        }
        for job, sql in sql_by_job.items():
            with subtests.test(job.__name__):
                assert_same_rows(futures[job].result(), run_sql(sql, folder))


def test_jobs_match_sql_on_shared_tables(spark, small_dir, subtests):
    assert_all_jobs_match(spark, small_dir, subtests)


def test_jobs_match_sql_on_edge_cases_and_hot_keys(
    spark, awkward_dir, as_if_large, subtests
):
    assert_all_jobs_match(spark, awkward_dir, subtests)


def test_jobs_match_sql_on_empty_tables(spark, empty_dir, subtests):
    assert_all_jobs_match(spark, empty_dir, subtests)
