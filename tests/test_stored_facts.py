"""Reports over the stored fact history equal reports over the raw trips."""

import os
from functools import partial

import pytest

from cabstar.jobs import reports, warehouse
from tests.test_tables import fresh_catalog


@pytest.fixture(scope="module")
def history(spark, sf0001, tmp_path_factory):
    fresh_catalog(spark)
    root = str(tmp_path_factory.mktemp("history"))
    warehouse.load_fact_history(spark, sf0001, root)
    return root


@pytest.mark.parametrize(
    "report",
    [reports.unified_trips, reports.surviving_twin_trips, reports.vendor_monthly_summary, reports.fhv_trips_unknown_base],
)
def test_stored_facts_give_the_same_report(spark, sf0001, history, report):
    def rows(job):
        plain = (tuple(f"{v:.9g}" if isinstance(v, float) else str(v) for v in r) for r in job(spark, sf0001).collect())
        return sorted(plain)

    stored = partial(report, fact_warehouse=history)
    assert rows(stored) == rows(report)


def test_stored_facts_are_not_cleaned_again(spark, sf0001, history):
    plan = reports.unified_trips(spark, sf0001, history)._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" not in plan and os.path.basename(history) in plan
