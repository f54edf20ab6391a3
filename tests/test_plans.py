"""Physical plans: filters reach the scan, one shuffle per fact, no Python UDFs."""

import io
import re
import os
from contextlib import redirect_stdout

from cabstar.jobs.common import feed_inputs
from cabstar.plans.facts import yellow_fact
from cabstar.streaming.rides import processed_rides, raw_rides


def plan_text(df):
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_fact_load_pushes_filters_and_shuffles_once(spark, sf001):
    raw = feed_inputs(spark, sf001)["yellow"]
    text = plan_text(yellow_fact(raw, "202403"))
    assert "PushedFilters" in text and "EqualTo(file_month,202403)" in text
    assert "IsNotNull(PULocationID)" in text and "GreaterThan(passenger_count,0)" in text
    assert len(re.findall(r"^\(\d+\) Exchange", text, re.M)) == 1
    assert "PythonUDF" not in text and "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_ride_decoding_has_no_shuffle_and_no_python(spark, sf001):
    messages = spark.read.parquet(os.path.join(sf001, "ride_events.parquet"))
    text = plan_text(processed_rides(raw_rides(messages)))
    assert not re.findall(r"^\(\d+\) Exchange", text, re.M)
    assert "PythonUDF" not in text and "BatchEvalPython" not in text
    assert "ReadSchema: struct<body:binary>" in text
