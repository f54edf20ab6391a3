"""Fact cleaning rules on small hand-made trip files, read as delivered."""

import os

import pytest
from pyspark.sql import functions as F

from cabstar.plans.facts import fhv_fact, green_fact, yellow_fact
from cabstar.schemas import FHV_FACT_COLUMNS, FHV_TRIP_SCHEMA, METERED_FACT_COLUMNS
from cabstar.sources.files import scan_csv_glob, scan_tsv_month

METERED_HEADER = (
    "VendorID,tpep_pickup_datetime,tpep_dropoff_datetime,passenger_count,trip_distance,RatecodeID,"
    "PULocationID,DOLocationID,payment_type,total_amount,tip_amount"
)
# Trip rows made up for the test, one case per vendor id; the expected outcome of each is listed below.
METERED_ROWS = """1,2019-01-15 10:00:00,2019-01-15 10:10:00,1,2.5,1,10,20,1,12.5,0.0
1,2019-01-15 10:00:00,2019-01-15 10:10:00,1,2.5,1,10,20,1,12.5,0.0
2,2019-01-15 10:00:00,2019-01-15 10:02:30,2,2.5,6,10,20,2,12.5,0.0
3,2019-01-15 10:00:00,2019-01-15 10:00:29,1,2.5,,10,20,,12.5,0.0
3,2019-01-15 10:00:00,2019-01-15 10:00:29,1,2.5,1,10,20,5,12.5,0.0
4,2019-01-15 10:00:00,2019-01-15 10:10:00,1,2.5,1,10,20,1,12.5,0.0
4,2019-01-15 10:00:00,2019-01-15 10:10:00,1,2.5,1,10,20,1,12.5,1.0
5,2019-01-15 10:00:00,2019-01-15 09:59:30,1,2.5,1,10,20,1,-3.0,0.0
6,2018-12-31 23:55:00,2019-01-01 00:15:00,1,2.5,1,10,20,1,12.5,0.0
7,,2019-01-15 10:10:00,1,2.5,1,10,20,1,12.5,0.0
8,2019-01-15 10:00:00,2019-01-15 10:10:00,0,2.5,1,10,20,1,12.5,0.0
8,2019-01-15 10:00:00,2019-01-15 10:10:00,,2.5,1,10,20,1,12.5,0.0
8,2019-01-15 10:00:00,2019-01-15 10:10:00,1,0.0,1,10,20,1,12.5,0.0
8,2019-01-15 10:00:00,2019-01-15 10:10:00,1,2.5,1,,20,1,12.5,0.0
8,2019-01-15 10:00:00,2019-01-15 10:10:00,1,2.5,1,10,,1,12.5,0.0"""

# VendorID -> (rows, PaymentType, TripYear, TripMonth, TripDay, TripTimeInMinutes, TripType)
METERED_EXPECTED = {
    1: (1, 1, 2019, 1, 15, 10.0, "SoloTrip"),
    2: (1, 2, 2019, 1, 15, 3.0, "SharedTrip"),
    3: (1, 5, 2019, 1, 15, 0.0, "SoloTrip"),
    4: (2, 1, 2019, 1, 15, 10.0, "SoloTrip"),
    5: (1, 1, 2019, 1, 15, -1.0, "SoloTrip"),
    6: (1, 1, 2018, 12, 31, 20.0, "SoloTrip"),
    7: (1, 1, None, None, None, None, "SoloTrip"),
}


def write_metered(folder, prefix="tpep", name="YellowTaxiTripData", month="201901"):
    os.makedirs(folder, exist_ok=True)
    header = METERED_HEADER.replace("tpep", prefix)
    text = "\n".join([header] + METERED_ROWS.splitlines()).replace(",", "\t")
    path = os.path.join(folder, f"{name}_{month}.csv")
    with open(path, "w") as f:
        f.write(text + "\n")
    return os.path.join(folder, name + "_{month}.csv")


def check_metered(rows):
    by_vendor = {}
    for r in rows:
        by_vendor.setdefault(r["VendorID"], []).append(r)
    assert 8 not in by_vendor
    for vendor, (n, pay, y, m, d, minutes, trip_type) in METERED_EXPECTED.items():
        got = by_vendor[vendor]
        assert len(got) == n, vendor
        for r in got:
            assert (r["PaymentType"], r["TripYear"], r["TripMonth"], r["TripDay"]) == (pay, y, m, d), vendor
            assert r["TripTimeInMinutes"] == minutes, vendor
            assert r["TripType"] == trip_type, vendor


def test_yellow_fact_from_tab_delimited_month(spark, workdir):
    template = write_metered(workdir)
    raw = scan_tsv_month(spark, template, "201901")
    fact = yellow_fact(raw)
    assert fact.columns == METERED_FACT_COLUMNS
    check_metered(fact.collect())


def test_green_fact_uses_lpep_columns(spark, workdir):
    template = write_metered(workdir, prefix="lpep", name="GreenTaxiTripData")
    fact = green_fact(scan_tsv_month(spark, template, "201901"))
    check_metered(fact.collect())


def test_fact_types(spark, workdir):
    template = write_metered(workdir)
    fact = yellow_fact(scan_tsv_month(spark, template, "201901"))
    types = dict(fact.dtypes)
    assert types["TripYear"] == "int" and types["TripMonth"] == "int" and types["TripDay"] == "int"
    assert types["TripTimeInMinutes"] == "double" and types["TripType"] == "string"


def test_text_column_with_junk_is_converted(spark, workdir):
    template = write_metered(workdir)
    path = template.format(month="201901")
    with open(path, "a") as f:
        f.write("\t".join(["9", "2019-01-15 10:00:00", "2019-01-15 10:10:00", "two", "2.5", "1", "10", "20", "1", "12.5", "0.0"]) + "\n")
    raw = scan_tsv_month(spark, template, "201901")
    assert dict(raw.dtypes)["passenger_count"] == "string"
    rows = yellow_fact(raw).collect()
    assert all(r["VendorID"] != 9 for r in rows)
    check_metered(rows)


# For-hire trip files made up for the test: one month in two files, and a file of another month.
FHV_HEADER = "Pickup_DateTime,DropOff_datetime,PUlocationID,DOlocationID,SR_Flag,Dispatching_base_number,Dispatching_base_num"
FHV_FILE_A = """2019-01-15 10:00:00,2019-01-15 10:10:00,10,20,1,B1,
2019-01-15 10:00:00,2019-01-15 10:01:30,10,20,,B2,x
2019-01-15 10:00:00,junk,10,20,2,B3,"""
FHV_FILE_B = """2019-01-15 10:00:00,2019-01-15 10:10:00,10,20,1,B1,
2019-01-15 10:00:00,2019-01-15 10:01:30,10,20,,B2,y
2019-01-15 10:00:00,2019-01-15 10:10:00,junk,20,1,B4,"""
FHV_OTHER_MONTH = """2019-02-15 10:00:00,2019-02-15 10:10:00,10,20,1,B9,"""


def write_fhv(folder):
    os.makedirs(folder, exist_ok=True)
    for name, body in (
        ("FHVTaxiTripData_201901_1.csv", FHV_FILE_A),
        ("FHVTaxiTripData_201901_2.csv", FHV_FILE_B),
        ("FHVTaxiTripData_201902_1.csv", FHV_OTHER_MONTH),
    ):
        with open(os.path.join(folder, name), "w") as f:
            f.write(FHV_HEADER + "\n" + body + "\n")
    return os.path.join(folder, "FHVTaxiTripData_{month}_*.csv")


def test_fhv_fact_from_several_files(spark, workdir):
    raw = scan_csv_glob(spark, write_fhv(workdir), "201901", FHV_TRIP_SCHEMA)
    fact = fhv_fact(raw)
    assert fact.columns == FHV_FACT_COLUMNS
    rows = fact.collect()
    by_base = {}
    for r in rows:
        by_base.setdefault(r["BaseLicenseNumber"], []).append(r)
    assert sorted(by_base) == ["B1", "B2", "B3"]
    assert len(by_base["B1"]) == 1 and by_base["B1"][0]["TripType"] == "SharedTrip"
    assert by_base["B1"][0]["TripTimeInMinutes"] == 10.0
    assert len(by_base["B2"]) == 2 and {r["TripTimeInMinutes"] for r in by_base["B2"]} == {2.0}
    assert {r["TripType"] for r in by_base["B2"]} == {"SoloTrip"}
    assert by_base["B3"][0]["TripTimeInMinutes"] is None and by_base["B3"][0]["TripType"] == "SoloTrip"


@pytest.mark.parametrize(
    "seconds,minutes",
    [(29, 0.0), (30, 1.0), (150, 3.0), (-30, -1.0), (-29, 0.0), (89, 1.0), (90, 2.0)],
)
def test_duration_rounds_half_away_from_zero(spark, seconds, minutes):
    from cabstar.functions.trips import trip_minutes

    df = spark.createDataFrame([(seconds,)], "s int").select(
        F.lit("2024-01-01 10:00:00").cast("timestamp_ntz").alias("p"),
        (F.lit("2024-01-01 10:00:00").cast("timestamp_ntz") + F.make_interval(secs=F.col("s"))).alias("d"),
    )
    assert df.select(trip_minutes(F.col("p"), F.col("d"))).first()[0] == minutes


def test_duration_cuts_each_time_to_whole_seconds(spark):
    from cabstar.functions.trips import trip_minutes

    df = spark.createDataFrame(
        [("2024-01-01 10:00:00.9", "2024-01-01 10:00:30.1")], "p string, d string"
    ).select(F.col("p").cast("timestamp_ntz").alias("p"), F.col("d").cast("timestamp_ntz").alias("d"))
    assert df.select(trip_minutes(F.col("p"), F.col("d"))).first()[0] == 1.0


def test_nan_distance_passes_and_null_counts_fail(spark):
    rows = [
        (1, "2024-01-01 10:00:00", "2024-01-01 10:05:00", 1, float("nan"), 1, 1, 2, 1, 5.0, 0.0, "202401"),
        (2, "2024-01-01 10:00:00", "2024-01-01 10:05:00", None, 1.0, 1, 1, 2, 1, 5.0, 0.0, "202401"),
        (3, "2024-01-01 10:00:00", "2024-01-01 10:05:00", 1, None, 1, 1, 2, 1, 5.0, 0.0, "202401"),
    ]
    raw = spark.createDataFrame(
        rows,
        "VendorID int, tpep_pickup_datetime string, tpep_dropoff_datetime string, passenger_count int, "
        "trip_distance double, RatecodeID int, PULocationID int, DOLocationID int, payment_type int, "
        "total_amount double, tip_amount double, file_month string",
    ).withColumn("tpep_pickup_datetime", F.col("tpep_pickup_datetime").cast("timestamp_ntz")).withColumn(
        "tpep_dropoff_datetime", F.col("tpep_dropoff_datetime").cast("timestamp_ntz")
    )
    assert [r["VendorID"] for r in yellow_fact(raw).collect()] == [1]
