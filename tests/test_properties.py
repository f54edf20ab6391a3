"""Properties of the fact transform on generated rows."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from cabstar.plans.facts import yellow_fact

SCHEMA = (
    "VendorID int, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, passenger_count int, "
    "trip_distance double, RatecodeID int, PULocationID int, DOLocationID int, payment_type int, "
    "total_amount double, tip_amount double, file_month string"
)

row = st.tuples(
    st.sampled_from([1, 2, None]),
    st.sampled_from([dt.datetime(2024, 1, 1, 10, 0, 0), dt.datetime(2024, 1, 1, 10, 0, 0, 500000), None]),
    st.sampled_from([dt.datetime(2024, 1, 1, 10, 0, 29), dt.datetime(2024, 1, 1, 9, 59, 0), None]),
    st.sampled_from([0, 1, 2, None]),
    st.sampled_from([0.0, 1.5, float("nan"), None]),
    st.sampled_from([1, 6, None]),
    st.sampled_from([1, 2, None]),
    st.sampled_from([3, None]),
    st.sampled_from([1, 5, None]),
    st.sampled_from([10.0, -2.0]),
    st.sampled_from([0.0, 1.0]),
    st.sampled_from(["202401", "202402"]),
)


def fact_multiset(spark, rows):
    return sorted((tuple("nan" if isinstance(v, float) and v != v else v for v in r) for r in yellow_fact(spark.createDataFrame(rows, SCHEMA)).collect()), key=str)


@settings(max_examples=12, deadline=None)
@given(st.lists(row, min_size=1, max_size=12), st.randoms())
def test_repeating_or_reordering_input_leaves_fact_unchanged(spark, rows, rnd):
    once = fact_multiset(spark, rows)
    shuffled = list(rows) * 2
    rnd.shuffle(shuffled)
    assert fact_multiset(spark, shuffled) == once
