"""Catalog behaviour of the warehouse loads: append, overwrite, reruns, views."""

import json
import os

import pytest
from pyspark.sql import functions as F

from cabstar.plans import warehouse as wh
from cabstar.plans.facts import fact_rows
from cabstar.plans.movies import load_movies
from cabstar.schemas import FHV_BASES_JSON_SCHEMA, GREEN, YELLOW
from cabstar.sinks.catalog import qualified
from cabstar.sources.files import scan_json_lines, scan_json_multiline, scan_tsv_month
from tests.test_fact_rules import write_metered


def fresh_catalog(spark):
    for db in ("TaxiServiceWarehouse", "adb_sftp_source"):
        spark.sql(f"DROP DATABASE IF EXISTS `{db}` CASCADE")


def test_yellow_appends_and_green_overwrites(spark, workdir):
    fresh_catalog(spark)
    template = write_metered(os.path.join(workdir, "lake"))
    raw = scan_tsv_month(spark, template, "201901")
    root = os.path.join(workdir, "warehouse")
    first = wh.load_fact(spark, raw, YELLOW, None, root)
    second = wh.load_fact(spark, raw, YELLOW, None, root)
    assert first.count() == 8 and second.count() == 8
    assert spark.table(qualified("TaxiServiceWarehouse", YELLOW.table)).count() == 16
    assert spark.table(f"global_temp.{YELLOW.table}").count() == 8
    green_template = write_metered(os.path.join(workdir, "lake"), prefix="lpep", name="GreenTaxiTripData")
    green_raw = scan_tsv_month(spark, green_template, "201901")
    wh.load_fact(spark, green_raw, GREEN, None, root)
    wh.load_fact(spark, green_raw, GREEN, None, root)
    assert spark.table(qualified("TaxiServiceWarehouse", GREEN.table)).count() == 8


def test_append_after_catalog_is_forgotten_keeps_files(spark, workdir):
    fresh_catalog(spark)
    template = write_metered(os.path.join(workdir, "lake"))
    raw = scan_tsv_month(spark, template, "201901")
    root = os.path.join(workdir, "warehouse")
    wh.load_fact(spark, raw, YELLOW, None, root)
    fresh_catalog(spark)
    wh.load_fact(spark, raw, YELLOW, None, root)
    assert spark.table(qualified("TaxiServiceWarehouse", YELLOW.table)).count() == 16


def test_overwrite_of_another_month_keeps_only_it(spark, workdir):
    fresh_catalog(spark)
    rows = [
        (1, "2024-01-01 10:00:00", "2024-01-01 10:05:00", 1, 1.0, 1, 1, 2, 1, 5.0, 0.0, "202401"),
        (2, "2024-02-01 10:00:00", "2024-02-01 10:05:00", 1, 1.0, 1, 1, 2, 1, 5.0, 0.0, "202402"),
    ]
    raw = spark.createDataFrame(
        rows,
        "VendorID int, lpep_pickup_datetime string, lpep_dropoff_datetime string, passenger_count int, "
        "trip_distance double, RatecodeID int, PULocationID int, DOLocationID int, payment_type int, "
        "total_amount double, tip_amount double, file_month string",
    ).select(
        "*",
    ).withColumn("lpep_pickup_datetime", F.col("lpep_pickup_datetime").cast("timestamp_ntz")).withColumn(
        "lpep_dropoff_datetime", F.col("lpep_dropoff_datetime").cast("timestamp_ntz")
    )
    root = os.path.join(workdir, "warehouse")
    wh.load_fact(spark, raw, GREEN, "202401", root)
    table = wh.load_fact(spark, raw, GREEN, "202402", root)
    assert [r["VendorID"] for r in table.collect()] == [2]


def test_replace_month_keeps_other_months(spark, workdir):
    fresh_catalog(spark)
    rows = [
        (1, "2024-01-01 10:00:00", "2024-01-01 10:05:00", 1, 1.0, 1, 1, 2, 1, 5.0, 0.0, "202401"),
        (2, "2023-12-31 23:00:00", "2024-01-01 00:05:00", 1, 1.0, 1, 1, 2, 1, 5.0, 0.0, "202402"),
    ]
    raw = spark.createDataFrame(
        rows,
        "VendorID int, tpep_pickup_datetime string, tpep_dropoff_datetime string, passenger_count int, "
        "trip_distance double, RatecodeID int, PULocationID int, DOLocationID int, payment_type int, "
        "total_amount double, tip_amount double, file_month string",
    ).withColumn("tpep_pickup_datetime", F.col("tpep_pickup_datetime").cast("timestamp_ntz")).withColumn(
        "tpep_dropoff_datetime", F.col("tpep_dropoff_datetime").cast("timestamp_ntz")
    )
    root = os.path.join(workdir, "warehouse")
    for m in ["202401", "202402", "202401", "202401"]:
        table = wh.replace_fact_month(spark, raw, YELLOW, m, root)
    got = sorted((r["VendorID"], r["LoadMonth"]) for r in table.collect())
    assert got == [(1, "202401"), (2, "202402")]


def test_dimensions_are_four_separate_tables(spark, workdir):
    fresh_catalog(spark)
    lake = os.path.join(workdir, "raw")
    os.makedirs(lake)
    with open(os.path.join(lake, "PaymentTypes.json"), "w") as f:
        f.write('{"PaymentTypeID": 1, "PaymentType": "Credit card"}\n{"PaymentTypeID": 2, "PaymentType": "Cash"}\n')
    with open(os.path.join(lake, "RateCodes.json"), "w") as f:
        f.write('{"RateCodeID": 1, "RateCode": "Standard"}\n{"RateCodeID": 6, "RateCode": "Group ride"}\n'
                '{"RateCodeID": 99, "RateCode": "Unknown"}\n')
    # A base registry made up for the test; the second base has no address.
    bases = [
        {"License Number": "B00001", "Entity Name": "One", "Telephone Number": 5550001, "SHL Endorsed": "No",
         "Type of Base": "BLACK CAR BASE",
         "Address": {"Building": "1", "Street": "MAIN", "City": "X", "State": "ZZ", "Postcode": "N/A"},
         "GeoLocation": {"Latitude": "40.1", "Longitude": "-73.9", "Location": "(40.1, -73.9)"}},
        {"License Number": "B00002", "Entity Name": "Two", "Telephone Number": 5550002, "SHL Endorsed": "Yes",
         "Type of Base": "LIVERY BASE", "GeoLocation": None},
    ]
    with open(os.path.join(lake, "FhvBases.json"), "w") as f:
        json.dump(bases, f, indent=2)
    with open(os.path.join(lake, "TaxiZones.csv"), "w") as f:
        f.write("LocationID,Borough,Zone,service_zone\n1,EWR,Newark Airport,EWR\n2,Queens,Jamaica Bay,Boro Zone\n")
    from cabstar.sources.files import scan_csv_inferred

    inputs = {
        "payment_types": scan_json_lines(spark, os.path.join(lake, "PaymentTypes.json")),
        "rate_codes": scan_json_lines(spark, os.path.join(lake, "RateCodes.json")),
        "fhv_bases": scan_json_multiline(spark, os.path.join(lake, "FhvBases.json"), FHV_BASES_JSON_SCHEMA),
        "taxi_zones": scan_csv_inferred(spark, os.path.join(lake, "TaxiZones.csv")),
    }
    counts = {r["table_name"]: r["row_count"] for r in wh.load_dimensions(spark, inputs, os.path.join(workdir, "wh")).collect()}
    assert counts == {"DimPaymentTypes": 2, "DimFHVBases": 2, "DimRateCodes": 3, "DimTaxiZones": 2}
    b2 = spark.table("global_temp.DimFHVBases").where("BaseLicenseNumber = 'B00002'").first()
    assert b2["AddressBuilding"] is None and b2["AddressPostCode"] is None and b2["GeoLocationLatitude"] is None
    b1 = spark.table("global_temp.DimFHVBases").where("BaseLicenseNumber = 'B00001'").first()
    assert b1["AddressPostCode"] == "N/A" and b1["TelephoneNumber"] == 5550001


def test_movies_table_is_managed_and_current_database_stays(spark, workdir):
    fresh_catalog(spark)
    before = spark.catalog.currentDatabase()
    # Movie rows made up for the test.
    rows = [(1, " Padded ", "Drama|Comedy", 1999, 4.5, "S1"), (1, " Padded ", "Drama|Comedy", 1999, 4.5, "S1"),
            (2, None, "(no genres listed)", None, None, "S2")]
    movies = spark.createDataFrame(rows, "movie long, title string, genres string, year int, Rating double, studio string")
    table = load_movies(spark, movies, os.path.join(workdir, "adb_sftp_source.db"))
    assert table.columns == ["movie", "title", "genres", "year", "Rating"]
    assert table.count() == 3
    assert spark.catalog.currentDatabase() == before
    kind = spark.sql("DESCRIBE TABLE EXTENDED adb_sftp_source.Movies_DB").where("col_name = 'Type'").first()["data_type"]
    assert kind == "MANAGED"


def test_job_entry_runs_movies_and_streams(spark, sf0001):
    from cabstar.jobs.entry import run_job_entry

    movies = {r["target"]: r["row_count"] for r in run_job_entry(spark, sf0001, source_files="sftp").collect()}
    assert movies == {"Movies_DB": spark.read.parquet(os.path.join(sf0001, "movies.parquet")).count()}
    streams = {r["target"]: r["row_count"] for r in run_job_entry(spark, sf0001, source_files="Streaming_data").collect()}
    assert streams["RawTaxiQuery"] == spark.read.parquet(os.path.join(sf0001, "ride_events.parquet")).count()
    assert 0 < streams["ProcessedTaxiQuery"] <= streams["RawTaxiQuery"]
    assert not spark.streams.active


def test_replace_month_in_a_new_warehouse_starts_empty(spark, sf0001, workdir):
    from cabstar.jobs.warehouse import replace_fact_month

    first = replace_fact_month(spark, sf0001, months=["202401", "202402"], warehouse=os.path.join(workdir, "a"))
    assert {r[0] for r in first.select("LoadMonth").distinct().collect()} == {"202401", "202402"}
    second = replace_fact_month(spark, sf0001, months=["202403"], warehouse=os.path.join(workdir, "b"))
    assert {r[0] for r in second.select("LoadMonth").distinct().collect()} == {"202403"}


def test_base_with_text_telephone_is_kept(spark, workdir):
    from cabstar.plans.warehouse import dimension_rows

    path = os.path.join(workdir, "FhvBases.json")
    # A registry made up for the test: the first telephone number is text.
    with open(path, "w") as f:
        json.dump([{"License Number": "B1", "Telephone Number": "call me"}, {"License Number": "B2", "Telephone Number": 5551}], f, indent=2)
    rows = dimension_rows("fhv_bases", scan_json_multiline(spark, path, FHV_BASES_JSON_SCHEMA)).collect()
    assert [(r["BaseLicenseNumber"], r["TelephoneNumber"], r["AddressCity"]) for r in rows] == [("B1", None, None), ("B2", 5551, None)]


def test_reports_over_stored_facts_equal_reports_over_raw_trips(spark, sf0001, workdir):
    from cabstar.jobs import reports
    from cabstar.jobs.warehouse import load_fact_history
    from cabstar.plans import reports as R

    stored = load_fact_history(spark, sf0001, warehouse=os.path.join(workdir, "wh"))
    for plan, job in ((R.daily_trip_summary, reports.daily_trip_summary), (R.zone_pickup_dropoff_matrix, reports.zone_pickup_dropoff_matrix)):
        got = sorted(map(tuple, plan(stored).collect()), key=str)
        want = sorted(map(tuple, job(spark, sf0001).collect()), key=str)
        assert len(got) == len(want)
        for a, b in zip(got, want):
            assert all(x == y or (isinstance(x, float) and abs(x - y) < 1e-9) or (x != x and y != y) for x, y in zip(a, b))


def test_fact_views_are_application_wide_and_zone_view_is_per_session(spark, sf0001, workdir):
    from cabstar.plans.warehouse import load_dimension
    from cabstar.sinks.catalog import view_session

    zones = spark.read.parquet(os.path.join(sf0001, "taxi_zones.parquet"))
    load_dimension(spark, "taxi_zones", zones, os.path.join(workdir, "wh"))
    view_session(zones, "TaxiZonesForThisSession")
    other = spark.newSession()
    assert other.table("global_temp.DimTaxiZones").count() == zones.count()
    assert not other.catalog.tableExists("TaxiZonesForThisSession")
    assert spark.catalog.tableExists("TaxiZonesForThisSession")


def test_json_lines_with_a_bad_line_keep_the_dimension_columns(spark, workdir):
    from cabstar.plans.warehouse import dimension_rows

    path = os.path.join(workdir, "PaymentTypes.json")
    # Made-up delivery: the second line is broken on purpose.
    with open(path, "w") as f:
        f.write('{"PaymentTypeID": 1, "PaymentType": "Credit card"}\n{"PaymentTypeID": 2, "PaymentType": \n')
    raw = scan_json_lines(spark, path)
    assert "_corrupt_record" in raw.columns
    rows = dimension_rows("payment_types", raw)
    assert rows.columns == ["PaymentTypeID", "PaymentType"]
    assert sorted(map(tuple, rows.collect()), key=str) == sorted([(1, "Credit card"), (None, None)], key=str)


def _yellow_months(spark, sf0001):
    return spark.read.parquet(os.path.join(sf0001, "yellow_trips.parquet"))


@pytest.mark.parametrize("prefix", ["", "file:", "file://"])
def test_month_replacement_keeps_months_the_catalog_has_forgotten(spark, sf0001, workdir, prefix):
    fresh_catalog(spark)
    raw, root = _yellow_months(spark, sf0001), prefix + workdir
    for month in ("202401", "202402"):
        wh.replace_fact_month(spark, raw, YELLOW, month, root)
    fresh_catalog(spark)
    stored = wh.replace_fact_month(spark, raw, YELLOW, "202403", root)
    assert {r[0] for r in stored.select("LoadMonth").distinct().collect()} == {"202401", "202402", "202403"}


def test_movies_load_again_after_the_catalog_is_forgotten(spark, workdir):
    # Movie row made up for the test.
    movies = spark.createDataFrame(
        [(1, "A", "Drama", 1999, 4.5)], "movie long, title string, genres string, year int, Rating double"
    )
    fresh_catalog(spark)
    for _ in range(2):
        load_movies(spark, movies, workdir)
    assert spark.table("adb_sftp_source.Movies_DB").count() == 1
    with pytest.raises(ValueError, match="not under"):
        load_movies(spark, movies, workdir + "-other")


def test_unreadable_times_are_null_and_unreadable_tips_stay_apart(spark):
    # Trip rows as text, made up for the test.
    row = ("1", "unknown", "2024-01-01 10:00:00", "1", "2.5", "1", "5", "6", "1", "9.0")
    names = ["VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count", "trip_distance",
             "RatecodeID", "PULocationID", "DOLocationID", "payment_type", "total_amount", "tip_amount"]
    raw = spark.createDataFrame([(*row, "$1"), (*row, "$2")], names)
    got = fact_rows(raw, YELLOW, None).collect()
    assert len(got) == 2 and got[0]["PickupTime"] is None and got[0]["DropTime"].hour == 10
