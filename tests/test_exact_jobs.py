"""Check each deterministic job against its brute-force reference implementation."""

import importlib
import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.compare import assert_same_rows, collect_rows

JOB_MODULES = (
    "streams stateful messages publishing audits recovery reports upkeep".split()
)


def _discover_modelled_jobs():
    for module_name in JOB_MODULES:
        job_module = importlib.import_module(f"waybill.jobs.{module_name}")
        model_module = importlib.import_module(f"tests.model.{module_name}")
        for name, job in inspect.getmembers(job_module, inspect.isfunction):
            if job.__module__ == job_module.__name__ and hasattr(model_module, name):
                yield pytest.param(job, getattr(model_module, name), id=name)


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected test cases concurrently, since a small job leaves most cores idle."""
    with ThreadPoolExecutor(max_workers=4) as pool:
        futures = {}
        for item in request.session.items:
            if "results" in item.fixturenames:
                job, dataset = (
                    item.callspec.params["job"],
                    item.callspec.params["tables"],
                )
                folder = request.getfixturevalue(f"{dataset}_tables").folder
                futures[job, folder] = pool.submit(_run, job, spark, folder)
        yield futures
        pool.shutdown(cancel_futures=True)


def _run(job, spark, folder):
    return collect_rows(job(spark, folder))


@pytest.mark.parametrize(("job", "expected"), list(_discover_modelled_jobs()))
def test_job_matches_reference_implementation(results, tables, job, expected):
    assert_same_rows(results[job, tables.folder].result(), expected(tables))


def test_edge_case_tables_produce_rows_for_every_job(awkward_tables):
    assert [
        case.id
        for case in _discover_modelled_jobs()
        if not list(case.values[1](awkward_tables))
    ] == []
