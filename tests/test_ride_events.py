"""Decoding of ride messages: typed fields, wrong types, bad bodies and times."""

import datetime as dt

from pyspark.sql import functions as F

from cabstar.functions.events import parse_ride_event
from cabstar.streaming.rides import PROCESSED_COLUMNS, RIDE_COLUMNS, processed_rides, raw_rides

UTC = dt.timezone.utc


def messages(spark, bodies):
    rows = [(i, i % 2, dt.datetime(2024, 1, 1, 12, 0, i), None if b is None else b.encode()) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "sequence_number long, partition int, enqueued_time timestamp_ntz, body binary")


# Made-up ride messages for the test, one case per line.
GOLDEN = [
    '{"Id":1,"PassengerCount":2,"RateCodeId":6}',
    '{"Id":1,"PassengerCount":2,"RateCodeId":6}',
    '{"Id":2,"PassengerCount":1}',
    '{"Id":3,"PassengerCount":1,"RatecodeID":6}',
    '{"Id":4,"PassengerCount":1,"RateCodeId":"6"}',
    '{"Id":5,"PassengerCount":0,"RateCodeId":6}',
    "not json",
]


def test_raw_keeps_every_message(spark):
    raw = raw_rides(messages(spark, GOLDEN))
    assert raw.columns == RIDE_COLUMNS
    rows = raw.collect()
    assert len(rows) == 7
    assert sum(1 for r in rows if all(v is None for v in r)) == 1


def test_processed_golden_cases(spark):
    out = processed_rides(raw_rides(messages(spark, GOLDEN)))
    assert out.columns == PROCESSED_COLUMNS
    got = sorted((r["Id"], r["TripType"]) for r in out.collect())
    assert got == [(1, "SharedTrip"), (1, "SharedTrip"), (2, "SoloTrip"), (3, "SoloTrip"), (4, "SoloTrip")]


def test_wrong_json_types_are_null_on_their_own(spark):
    body = '{"Id":7,"VendorId":"2","CabLicense":503985,"DriverLicense":"D1","PickupLocationId":5.0,"PassengerCount":3}'
    r = raw_rides(messages(spark, [body])).first()
    assert r["Id"] == 7 and r["VendorId"] is None and r["CabLicense"] == "503985"
    assert r["DriverLicense"] == "D1" and r["PickupLocationId"] is None and r["PassengerCount"] == 3


def test_bodies_that_are_not_one_object(spark):
    bodies = ["", '{"Id":1,"PassengerCount":', '[{"Id":1}]', "5", None, '  {"Id":9,"PassengerCount":1}\n']
    rows = raw_rides(messages(spark, bodies)).collect()
    assert [r["Id"] for r in rows] == [None, None, None, None, None, 9]


def test_pickup_time_forms(spark):
    bodies = [
        '{"Id":1,"PickupTime":"2024-01-02T00:39:02"}',
        '{"Id":2,"PickupTime":"2024-01-02 00:39:02"}',
        '{"Id":3,"PickupTime":"2024-01-02T00:39:02.417Z"}',
        '{"Id":4,"PickupTime":"not-a-time"}',
        '{"Id":5,"PickupTime":"2024-02-30T00:00:00"}',
        '{"Id":6,"PickupTime":1704155942}',
    ]
    got = {r["Id"]: r["PickupTime"] for r in raw_rides(messages(spark, bodies)).collect()}
    base = dt.datetime(2024, 1, 2, 0, 39, 2)
    assert got[1] == base and got[2] == base
    assert got[3] == base.replace(microsecond=417000)
    assert got[4] is None and got[5] is None and got[6] is None


def test_pickup_time_is_read_in_utc_whatever_the_session_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        raw = raw_rides(messages(spark, ['{"Id":1,"PickupTime":"2024-01-02T00:39:02"}']))
        assert raw.select(F.unix_seconds("PickupTime")).first()[0] == 1704155942
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_only_a_single_object_is_a_ride(spark):
    # Message texts made up for the test.
    texts = {
        '{"Id":1} trailing': None,
        '{"Id":1}{"Id":2}': None,
        '{"Id":1}} {}': None,
        '{"Id":1},"a":2': None,
        '[{"Id":1}]': None,
        "": None,
        ' {"Id":1,"note":"a","note":"b"}\n': 1,
        '{"Id":"1"}': None,
    }
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", parse_ride_event("text").Id)
    assert {r[0]: r[1] for r in rows.collect()} == texts


def test_text_fields_take_any_value(spark):
    # Message text made up for the test.
    text = '{"Id":1,"CabLicense":12,"DriverLicense":{"a":[1,true]}}'
    row = spark.createDataFrame([(text,)], "text string").select(parse_ride_event("text").alias("r")).first()["r"]
    assert (row["CabLicense"], row["DriverLicense"]) == ("12", '{"a":[1,true]}')


def test_raw_zone_keeps_texts(spark, workdir):
    import os

    from cabstar.streaming.rides import CSV_SPACES, RIDE_COLUMNS, read_raw_output

    # Licenses made up for the test.
    texts = ["a\nb", "", None, 'say "x", y', " padded "]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "Id int, CabLicense string")
    path = os.path.join(workdir, "raw")
    nulls = [F.lit(None).cast("string").alias(c) if c not in rows.columns else c for c in RIDE_COLUMNS]
    rows.select(*nulls).write.options(**CSV_SPACES).csv(path)
    assert {r["Id"]: r["CabLicense"] for r in read_raw_output(spark, path).collect()} == dict(enumerate(texts))
