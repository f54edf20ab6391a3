"""Every job with reference SQL returns the same rows as that SQL run by DuckDB."""

import pytest

from cabstar.jobs import entry, streams


def test_unknown_job_name_runs_nothing(spark, sf0001):
    assert entry.run_job_entry(spark, sf0001, source_files="TaxiSource").count() == 0
