"""Streaming behaviour: stream equals batch, restarts lose and repeat nothing,
keyed tables are idempotent per micro-batch."""

import datetime as dt
import os

from cabstar.schemas import RIDE_MESSAGE_SCHEMA
from cabstar.streaming.rides import finish, processed_rides, raw_rides, start_processed_sink
from cabstar.streaming.source import message_archive_stream


def land(spark, messages, folder, parts):
    messages.repartitionByRange(parts, "sequence_number").write.mode("append").parquet(folder)


def made_up_messages(spark, first, count):
    # Made-up ride messages for the test; every third one is redelivered later.
    rows = []
    for i in range(first, first + count):
        ride = i if i % 3 else i - 1
        body = (
            f'{{"Id":{ride},"VendorId":1,"PickupTime":"2024-01-0{1 + ride % 5}T1{ride % 10}:00:00",'
            f'"CabLicense":"C{ride % 7}","DriverLicense":"D{ride % 11}","PickupLocationId":{ride % 13},'
            f'"PassengerCount":{ride % 4},"RateCodeId":{6 if ride % 5 == 0 else 1}}}'
        )
        rows.append((i, i % 4, dt.datetime(2024, 1, 6, 0, 0, 0) + dt.timedelta(seconds=i), body.encode()))
    return spark.createDataFrame(rows, RIDE_MESSAGE_SCHEMA)


def run_processed(spark, landing, out, checkpoint):
    stream = spark.readStream.schema(RIDE_MESSAGE_SCHEMA).option("maxFilesPerTrigger", 1).parquet(landing)
    finish(start_processed_sink(processed_rides(raw_rides(stream)), out, checkpoint, available_now=True))


def test_restart_on_checkpoint_loses_and_repeats_nothing(spark, workdir):
    landing, out, cp = (os.path.join(workdir, n) for n in ("landing", "out", "cp"))
    first, second = made_up_messages(spark, 0, 60), made_up_messages(spark, 60, 60)
    land(spark, first, landing, 3)
    run_processed(spark, landing, out, cp)
    after_first = spark.read.parquet(out).count()
    land(spark, second, landing, 3)
    run_processed(spark, landing, out, cp)
    run_processed(spark, landing, out, cp)
    got = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    expected = sorted(tuple(r) for r in processed_rides(raw_rides(first.unionByName(second))).collect())
    assert after_first == processed_rides(raw_rides(first)).count()
    assert got == expected


def test_stream_equals_batch_for_archive(spark, sf0001, workdir):
    path = os.path.join(sf0001, "ride_events.parquet")
    stream = message_archive_stream(spark, path)
    out = os.path.join(workdir, "out")
    finish(start_processed_sink(processed_rides(raw_rides(stream)), out, os.path.join(workdir, "cp"), available_now=True))
    batch = processed_rides(raw_rides(spark.read.parquet(path)))
    assert sorted(map(tuple, spark.read.parquet(out).collect()), key=str) == sorted(map(tuple, batch.collect()), key=str)


def test_ride_streams_have_their_names_checkpoints_and_views(spark, sf0001, workdir):
    from cabstar.streaming.rides import start_ride_streams

    zones = spark.read.parquet(os.path.join(sf0001, "taxi_zones.parquet"))
    stream = message_archive_stream(spark, os.path.join(sf0001, "ride_events.parquet"))
    raw_q, processed_q = start_ride_streams(spark, stream, zones, workdir, available_now=True)
    finish(raw_q, processed_q)
    assert (raw_q.name, processed_q.name) == ("RawTaxiQuery", "ProcessedTaxiQuery")
    assert os.path.isdir(os.path.join(workdir, "checkpointRaw")) and os.path.isdir(os.path.join(workdir, "checkpointProcessed"))
    assert spark.table("TaxiZones").count() == zones.count()
    assert spark.table("ProcessedTaxiData").isStreaming
    assert not spark.streams.active


def test_stream_source_renames_the_payload(spark, workdir):
    from pyspark.sql import types as T

    from cabstar.streaming.source import stream_source

    landing = os.path.join(workdir, "landing")
    rows = [(1, 0, dt.datetime(2024, 1, 1), b'{"Id":1,"PassengerCount":1}')]
    schema = T.StructType([T.StructField("offset", T.LongType()), T.StructField("partition", T.IntegerType()),
                           T.StructField("enqueued_time", T.TimestampNTZType()), T.StructField("payload", T.BinaryType())])
    spark.createDataFrame(rows, schema).write.parquet(landing)
    sdf = stream_source(spark, "parquet", {"path": landing}, payload_column="payload", schema=schema)
    assert "body" in sdf.columns and sdf.isStreaming
    out = os.path.join(workdir, "out")
    finish(start_processed_sink(processed_rides(raw_rides(sdf)), out, os.path.join(workdir, "cp"), available_now=True))
    assert [r["Id"] for r in spark.read.parquet(out).collect()] == [1]
