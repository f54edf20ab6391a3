"""Reports on a few hand-written trips, with the expected result worked out by hand."""

from datetime import date, datetime, timedelta

import pytest

from cabstar.jobs.warehouse import fact_load_audit_history
from cabstar.plans import reports as R
from cabstar.plans import warehouse
from cabstar.plans.warehouse import AUDIT_TABLE, audited_load, delivered_rows, forget_table
from cabstar.schemas import YELLOW
from cabstar.sources.tables import read_table

METERED = (
    "feed string, VendorID int, PickupTime timestamp_ntz, PickupLocationId int, DropLocationId int, TripYear int, "
    "TripMonth int, TripDay int, PassengerCount int, TripDistance double, TotalAmount double, TripTimeInMinutes double, "
    "TripType string, PaymentType int"
)


def trip(time, pickup=1, drop=2, feed="yellow", vendor=1, passengers=1, distance=1.0, total=10.0, minutes=5.0, kind="SoloTrip"):
    at = datetime.fromisoformat(time) if time else None
    parts = (at.year, at.month, at.day) if at else (None, None, None)
    return (feed, vendor, at, pickup, drop, *parts, passengers, distance, total, minutes, kind, 1)


@pytest.fixture()
def rows(spark):
    return lambda *trips: spark.createDataFrame(list(trips), METERED)


def test_solo_trips_share_within_five_minutes(rows):
    facts = rows(
        trip("2024-01-01 10:04:59.5"),
        trip("2024-01-01 10:09:59.5", feed="green"),  # exactly five minutes later
        trip("2024-01-01 10:14:59.500001"),  # a microsecond too late
        trip("2024-01-01 10:20:00"),
        trip("2024-01-01 10:20:00"),  # the same trip again
        trip("2024-01-01 10:21:00", kind="SharedTrip"),
        trip(None),
        trip("1969-12-31 23:59:00", 3, 4),
        trip("1970-01-01 00:01:00", 3, 4),
        trip("1970-01-01 00:01:00", 3, 4, total=11.0),
        trip("2024-01-01 10:20:01", 5, 5),
    )
    got = {(r[0], r[1]): tuple(r)[2:] for r in R.shareable_solo_trips(facts).collect()}
    assert got == {(1, 2): (4, 2, 0.5), (3, 4): (3, 3, 1.0), (5, 5): (1, 0, 0.0)}


def plan_nodes(plan):
    """The operators of a plan that has run."""
    kind = plan.getClass().getSimpleName()
    inner = [plan.executedPlan()] if kind == "AdaptiveSparkPlanExec" else [plan.plan()] if kind.endswith("QueryStageExec") else []
    children = plan.children()
    yield plan
    for child in inner or [children.apply(i) for i in range(children.size())]:
        yield from plan_nodes(child)


def test_sharing_over_midnight_without_copies_of_every_trip(spark):
    # A trip every four or six minutes by turns of days, for five days.
    start, minute, times = datetime(2024, 1, 1), 0, []
    while minute < 5 * 1440:
        times.append(start + timedelta(minutes=minute))
        minute += 4 if minute // 1440 % 2 else 6
    facts = spark.createDataFrame([trip(str(at)) for at in times], METERED)
    near = timedelta(minutes=5)
    wanted = sum(any(abs(at - other) <= near for other in times[max(0, i - 1) : i] + times[i + 1 : i + 2]) for i, at in enumerate(times))
    found = R.shareable_solo_trips(facts)
    assert [tuple(r)[2:4] for r in found.collect()] == [(len(times), wanted)]
    made = [n.metrics().apply("numOutputRows").value() for n in plan_nodes(found._jdf.queryExecution().executedPlan()) if n.nodeName() == "Generate"]
    assert made and max(made) < 1.1 * len(times)


def test_copies_of_a_trip_do_not_share_and_trips_are_shuffled_once(rows):
    nan, late = float("nan"), "2024-01-01 23:58:00"
    facts = rows(
        *[trip(late, distance=nan, vendor=None)] * 2,  # one trip, also next to midnight
        *(trip(late, 3, 4, distance=zero) for zero in (0.0, -0.0)),
        trip(late, 5, None),
        trip(late, 5, None, feed="green"),
        *[trip("2024-01-02 00:03:00", 3, 4)] * 3,
        *[trip(late, None, 6)] * 2,
        trip("2024-01-02 00:03:00.000001", None, 6),
    )
    found = R.shareable_solo_trips(facts)
    got = {(r[0], r[1]): tuple(r)[2:] for r in found.collect()}
    assert got == {(1, 2): (1, 0, 0.0), (3, 4): (2, 2, 1.0), (5, None): (2, 2, 1.0), (None, 6): (2, 0, 0.0)}
    # One shuffle of the trips, one of the sums by zone pair.
    nodes = [n.nodeName() for n in plan_nodes(found._jdf.queryExecution().executedPlan())]
    assert nodes.count("Exchange") == 2 and nodes.count("Sort") == 1


def test_streamed_and_filed_trips_are_counted_side_by_side(spark, rows):
    streamed = spark.sql("SELECT timestamp'2024-01-01 23:59:59Z' AS PickupTime, CAST(NULL AS INT) AS PickupLocationId UNION ALL SELECT NULL, 1")
    filed = rows(trip("2024-01-01 00:00:00", None), trip("2024-01-01 08:00:00", None), trip("2024-01-02 00:00:00", 7), trip(None))
    got = {tuple(r) for r in R.reconcile_rides(streamed, filed).collect()}
    assert got == {(date(2024, 1, 1), None, 1, 2, 1), (date(2024, 1, 2), 7, 0, 1, 1)}


def test_vendors_without_a_name_or_a_month_are_groups(rows):
    facts = rows(
        trip("2024-01-01 10:00:00", vendor=None, distance=float("nan"), total=-3.0),
        trip("2024-01-31 10:00:00", vendor=None, distance=4.0, total=5.0, passengers=3),
        trip(None, vendor=2, distance=float("inf")),
    )
    got = {tuple(r) for r in R.vendor_monthly_summary(facts).collect()}
    assert got == {("yellow", None, 2024, 1, 2, 2.0, 4.0, 2.0), ("yellow", 2, None, None, 1, 10.0, None, 1.0)}


def test_tied_destinations_rank_by_zone(rows):
    facts = rows(*(trip("2024-01-01 10:00:00", 1, drop) for drop in (9, 9, 4, 3, 5)), trip("2024-01-01 10:00:00", 2, 2))
    got = [tuple(r) for r in R.top_destinations_per_zone(facts).orderBy("PickupLocationId", "rank").collect()]
    assert got == [(1, 1, 9, 2, 0.4), (1, 2, 3, 1, 0.2), (1, 3, 4, 1, 0.2), (2, 1, 2, 1, 1.0)]


def test_days_of_shared_and_undated_trips(rows):
    facts = rows(
        trip("2024-01-01 10:00:00", kind="SharedTrip", minutes=-1.0),
        trip("2024-01-01 23:00:00", minutes=3.0, distance=2.0),
        trip(None, minutes=None),
    )
    got = {tuple(r) for r in R.daily_trip_summary(facts).collect()}
    assert got == {("yellow", 2024, 1, 1, 2, 1, 20.0, 1.5, 1.0), ("yellow", None, None, None, 1, 0, 10.0, 1.0, None)}


def test_busiest_zones_of_a_borough_and_month(spark, rows):
    zones = spark.createDataFrame(
        [(i, "Queens", f"Q{i}") for i in range(1, 7)] + [(8, "Bronx", "B8"), (None, "Bronx", "none")],
        "LocationID int, Borough string, Zone string",
    )
    january = [trip("2024-01-05 10:00:00", zone) for zone in (6, 6, 5, 4, 3, 2, 1, 8, 99, None)]
    facts = rows(*january, trip("2024-02-05 10:00:00", 1), trip(None, 1))
    got = sorted(tuple(r) for r in R.top_pickup_zones_by_borough(facts, zones).collect())
    ranked = [(6, 2), (1, 1), (2, 1), (3, 1), (4, 1)]  # zone 5 ties with the last, and has the larger id
    assert got == [
        ("Bronx", 2024, 1, 1, 8, "B8", 1),
        *(("Queens", 2024, 1, rank, zone, f"Q{zone}", trips) for rank, (zone, trips) in enumerate(ranked, 1)),
        ("Queens", 2024, 2, 1, 1, "Q1", 1),
    ]


def test_zones_of_equal_revenue_share_a_rank(rows):
    facts = rows(
        *(trip("2024-01-01 10:00:00", 1, total=x) for x in (0.1, 0.2)),
        trip("2024-01-01 10:00:00", 2, total=0.3),
        trip("2024-01-01 10:00:00", 3, total=-1.0),
        trip("2024-02-01 10:00:00", 3, total=1.0),
        trip(None, 4, total=99.0),
    )
    got = {(r["TripMonth"], r["PickupLocationId"]): (r["trips"], r["rank"]) for r in R.zone_revenue_rank(facts).collect()}
    assert got == {(1, 1): (2, 1), (1, 2): (1, 1), (1, 3): (1, 3), (2, 3): (1, 1)}


def test_unknown_zones_count_for_both_ends(spark, rows):
    zones = spark.createDataFrame([(1,), (None,)], "LocationID int")
    facts = rows(trip("2024-01-01 10:00:00", 7, 7), trip(None, 7, 1), trip(None, 1, 8, feed="green"), trip(None, None, 1))
    got = {tuple(r) for r in R.trips_unknown_zone(facts, zones).collect()}
    assert got == {("yellow", 7, 2, 1), ("green", 8, 0, 1)}


def test_passenger_shares_are_of_the_feed_and_month(rows):
    facts = rows(
        *(trip("2024-01-01 10:00:00", passengers=n) for n in (1, 1, 1, 4)),
        trip("2024-01-01 10:00:00", feed="green", passengers=4),
        trip(None, passengers=2),
    )
    got = {tuple(r) for r in R.passenger_count_distribution(facts).select(
        "feed", "TripYear", "TripMonth", "PassengerCount", "trips", "share").collect()}
    assert got == {
        ("yellow", 2024, 1, 1, 3, 0.75), ("yellow", 2024, 1, 4, 1, 0.25), ("green", 2024, 1, 4, 1, 1.0), ("yellow", None, None, 2, 1, 1.0)
    }


def test_bases_match_the_registry_whatever_their_case(spark):
    facts = spark.createDataFrame(
        [(" b1 ", 2024, 1, "SharedTrip"), ("B1", 2024, 1, "SoloTrip"), ("B2", None, None, "SoloTrip"), ("B3", 2024, 1, "SoloTrip"), (None, 2024, 1, "SoloTrip")],
        "BaseLicenseNumber string, TripYear int, TripMonth int, TripType string",
    )
    bases = spark.createDataFrame([("b1", "One"), ("B1 ", "One"), ("B3", None), (None, "Nobody")], "license_number string, entity_name string")
    columns = ["base", "TripYear", "TripMonth", "trips", "shared_trips", "registered", "EntityName"]
    got = {tuple(r) for r in R.fhv_trips_by_base(facts, bases).select(columns).collect()}
    assert got == {
        ("B1", 2024, 1, 2, 1, True, "One"), ("B2", None, None, 1, 0, False, None), ("B3", 2024, 1, 1, 0, True, None), (None, 2024, 1, 1, 0, False, None)
    }


def test_running_revenue_starts_anew_each_month_and_feed(rows):
    facts = rows(
        trip("2024-01-30 10:00:00", total=4.0), trip("2024-01-31 10:00:00", total=-1.0), trip("2024-01-31 11:00:00", total=3.0),
        trip("2024-02-01 10:00:00", total=5.0), trip("2024-01-31 10:00:00", feed="green", total=7.0), trip(None),
    )
    got = {(r["feed"], r["TripMonth"], r["TripDay"]): (r["revenue"], r["month_to_date"]) for r in R.running_daily_revenue(facts).collect()}
    assert got == {("yellow", 1, 30): (4.0, 4.0), ("yellow", 1, 31): (2.0, 6.0), ("yellow", 2, 1): (5.0, 5.0), ("green", 1, 31): (7.0, 7.0)}


def test_audit_accounts_for_every_raw_row(spark, sf0001, workdir):
    audit = fact_load_audit_history(spark, sf0001, ("202401", "209901", "202401"), workdir)
    runs = {r["run_no"]: r for r in audit.collect()}
    assert sorted(runs) == list(range(1, 10))
    for r in runs.values():
        assert r["input_rows"] == r["rejected_rows"] + r["duplicates_removed"] + r["rows_written"]
        assert r["duplicates_removed"] >= 0 and (r["input_rows"] > 0) == (r["file_month"] != "209901")
        assert r["run_no"] == 1 or r["loaded_at"] >= runs[r["run_no"] - 1]["loaded_at"]
    yellow = [runs[i] for i in (3, 6, 9)]
    assert [r["table_rows"] for r in yellow] == [yellow[0]["rows_written"] * n for n in (1, 1, 2)]
    assert [runs[i]["table_rows"] for i in (2, 5, 8)] == [runs[i]["rows_written"] for i in (2, 5, 8)]
    forget_table(spark, AUDIT_TABLE)  # as in a new process with an empty catalog
    again = audited_load(spark, read_table(spark, sf0001, "yellow_trips"), YELLOW, "202402", workdir)
    assert again.count() == 10 and again.agg({"run_no": "max"}).first()[0] == 10


def test_delivered_rows_of_all_months_are_counted_in_one_pass(spark, sf0001, workdir, monkeypatch):
    raw = spark.createDataFrame(
        [("202401", "1", 1.0, 1, 2), ("202401", "x", 1.0, 1, 2), ("202401", "1", None, 1, 2), ("202401", "1", float("nan"), 1, 2),
         ("202402", "1", 1.0, 1, None), ("202402", "1", 1.0, 1, 2), ("202402", "1", 1.0, 1, 2), ("202403", "1", 1.0, 1, 2)],
        "file_month string, passenger_count string, trip_distance double, PULocationID int, DOLocationID int",
    )
    assert delivered_rows(raw, YELLOW, ("202401", "209901", "202402", "202401")) == {"202401": (4, 2), "202402": (3, 1), "209901": (0, 0)}
    passes = []
    monkeypatch.setattr(warehouse, "delivered_rows", lambda raw, feed, months: passes.append(feed.name) or delivered_rows(raw, feed, months))
    fact_load_audit_history(spark, sf0001, ("202401", "202401"), workdir)
    assert sorted(passes) == ["fhv", "green", "yellow"]
