"""Loads from text files written by hand for the tests."""

import os
import subprocess
import sys

from cabstar.jobs import warehouse
from tests.test_tables import fresh_catalog


def write(path, *lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as out:
        out.write("\n".join(lines) + "\n")


def test_month_of_text_files(spark, workdir):
    # Trips made up for the test: an unreadable time, two tips, a repeated row and a row without passengers.
    fresh_catalog(spark)
    for feed, prefix in (("yellow", "tpep"), ("green", "lpep")):
        head = ["VendorID", f"{prefix}_pickup_datetime", f"{prefix}_dropoff_datetime", "store_and_fwd_flag", "passenger_count",
                "trip_distance", "RatecodeID", "PULocationID", "DOLocationID", "payment_type", "tip_amount", "total_amount"]
        row = ["1", "unknown", "2024-01-01 10:00:00.5", "N", "2", "1.5", "6", "3", "4", "", "$1", "9.5"]
        other = [*row[:10], "$2", "9.5"]
        nobody = [*row[:4], "0", *row[5:]]
        write(f"{workdir}/{feed}/202401.tsv", *("\t".join(r) for r in (head, row, row, other, nobody)))
    head = "Pickup_DateTime,DropOff_datetime,PUlocationID,DOlocationID,SR_Flag,Dispatching_base_number,Dispatching_base_num"
    trip = '2024-01-01 10:00:00,2024-01-01 10:10:00,1,2,1,B00001,'
    write(f"{workdir}/fhv/202401_1.csv", head, trip, trip + '""')
    write(f"{workdir}/fhv/202401_2.csv", head, trip)
    templates = {"yellow": f"{workdir}/yellow/{{month}}.tsv", "green": f"{workdir}/green/{{month}}.tsv", "fhv": f"{workdir}/fhv/{{month}}_*.csv"}
    rows = warehouse.load_trip_files(spark, templates, "202401", f"{workdir}/warehouse").collect()
    counts = {f: [r for r in rows if r["feed"] == f] for f in ("yellow", "green", "fhv")}
    assert {f: len(x) for f, x in counts.items()} == {"yellow": 2, "green": 2, "fhv": 2}  # empty text is not a missing value
    first = counts["yellow"][0]
    assert first["PickupTime"] is None and first["DropTime"].microsecond == 500_000
    assert (first["PassengerCount"], first["PaymentType"], first["TripType"]) == (2, 5, "SharedTrip")
    assert counts["fhv"][0]["TripTimeInMinutes"] == 10.0


def test_types_are_found_from_values(spark, workdir):
    path = f"{workdir}/odd.csv"
    write(path, 'id,big,real,when,yes,text,none,mixed,empty,a.b', '1,3000000000,-0.0,2024-01-01 10:00:00.123456,true," a\nb",,1,"",1',
          '2,1,0.0,,FALSE,"x ""y""",,2,1,2', '2,,NaN,2024-01-02,,N,,x,2,2', '-3,,NaN,2024-01-02 00:00:00,,N,,,,2')
    current = spark.catalog.currentDatabase()
    found = {r["column_name"]: tuple(r)[2:] for r in warehouse.load_landed_files(spark, {"odd_file": path}).collect()}
    assert found == {
        "id": ("int", 4, 0, 3), "big": ("bigint", 4, 2, 2), "real": ("double", 4, 0, 2), "when": ("timestamp", 4, 1, 2),
        "yes": ("boolean", 4, 2, 2), "text": ("string", 4, 0, 3), "none": ("string", 4, 4, 0), "mixed": ("string", 4, 1, 3),
        "empty": ("string", 4, 1, 3), "a.b": ("int", 4, 0, 2),
    }
    table = spark.table("adb_sftp_source.odd_file")
    assert {r["text"] for r in table.collect()} == {" a\nb", 'x "y"', "N"} and spark.catalog.currentDatabase() == current
    write(path, "id", "7")
    warehouse.load_landed_files(spark, {"odd_file": path})
    assert [tuple(r) for r in spark.table("adb_sftp_source.odd_file").collect()] == [(7,)]


RELOAD = """
import sys
from pyspark.sql import SparkSession
from cabstar.jobs import movies, warehouse
shared, source, landed = sys.argv[1:]
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "2")
         .config("spark.checkpoint.dir", shared).config("spark.sql.warehouse.dir", shared + "/warehouse").getOrCreate())
print("rows", warehouse.load_landed_files(spark, {"Movies_DB": landed}).count(), movies.load_movies(spark, source).count())
"""


def test_managed_tables_load_again_in_a_new_process(workdir, sf0001):
    write(f"{workdir}/landed.csv", "movie,title", "1,x")
    runs = [subprocess.run([sys.executable, "-c", RELOAD, workdir, sf0001, f"{workdir}/landed.csv"], capture_output=True, text=True)
            for _ in range(2)]
    assert all(run.returncode == 0 for run in runs), runs[1].stderr[-2000:]
    assert runs[0].stdout == runs[1].stdout and runs[0].stdout.startswith("rows 2 ")
