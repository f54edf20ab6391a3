"""Shifts, routes, moves, forecasts and latest rides: hand-written cases, brute force, and restarts of the streams."""

import datetime as dt
import os
import random

import numpy as np
from pyspark.sql import functions as F
from cabstar.jobs.streams import stream_dedup_rides
from cabstar.streaming.driver_changes import driver_changes, named_rides
from cabstar.streaming.rides import finish, start_processed_sink
from cabstar.streaming.source import message_archive_stream

RIDE = "Id int, PickupTime timestamp, CabLicense string, DriverLicense string, PickupLocationId int, PassengerCount int"
DAY = dt.datetime(2024, 7, 1)


def hours(x):
    return DAY + dt.timedelta(hours=x)


def split_archive(spark, source, table, folder, parts):
    """Land stored messages in parts, in the order in which they were enqueued."""
    messages = spark.read.parquet(os.path.join(source, f"{table}.parquet"))
    cuts = messages.selectExpr(f"percentile_approx(enqueued_time, array({', '.join(str(i / parts) for i in range(1, parts))}))")
    edges = [dt.datetime(1, 1, 1), *cuts.first()[0], dt.datetime(9999, 1, 1)]
    for low, high in zip(edges, edges[1:], strict=False):
        part = messages.where((F.col("enqueued_time") >= F.lit(low)) & (F.col("enqueued_time") < F.lit(high)))
        part.coalesce(1).write.mode("append").parquet(os.path.join(folder, f"{table}.parquet"))
        yield


def test_old_rides_leave_the_state_of_driver_changes(spark, workdir):
    # Messages made up for the test: one ride in every ten days, of one cab and changing drivers.
    folder = os.path.join(workdir, "hub")
    for i in range(4):
        at = DAY + dt.timedelta(days=10 * i)
        body = f'{{"Id": {i}, "PickupTime": "{at.isoformat()}", "CabLicense": "a", "DriverLicense": "d{i}"}}'
        rows = spark.createDataFrame([(i, 0, at, body.encode())], "sequence_number long, partition int, enqueued_time timestamp_ntz, body binary")
        rows.coalesce(1).write.mode("append").parquet(folder)
        sides = [named_rides(message_archive_stream(spark, folder)) for _ in range(2)]
        query = start_processed_sink(driver_changes(*sides), f"{workdir}/out", f"{workdir}/checkpoint", available_now=True, name="changes")
        finish(query)
        held = [op["numRowsTotal"] for op in query.recentProgress[-1]["stateOperators"]]
        assert max(held) <= 4  # the newest ride and the one before it, in two stretches at most
