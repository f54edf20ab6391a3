"""Cabs that two drivers use within a short time, found while the ride streams run.

Two streams of messages are joined on the cab and a range of pickup times. They may come from two
message hubs, or be the same hub read twice. Both wait for late messages for a stated time; older
rides leave the state, so it holds the rides of that time only, however long the streams run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabstar.functions.events import ntz_as_utc
from cabstar.streaming.rides import decode_messages

CHANGE_SECONDS = 8 * 3600
# Messages come up to three days after their pickup.
LATENESS = "4 days"

RIDE = ["Id", "PickupTime", "CabLicense", "DriverLicense"]


def named_rides(messages: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Rides that name an id, a cab, a driver and a pickup time, each once although delivered again.

    A pickup after its own message was enqueued comes from a wrong clock. It takes no part, since in a
    stream it would end the wait for all other rides.
    """
    rides = decode_messages(messages, ["enqueued_time"]).where(F.col("PickupTime") <= ntz_as_utc(F.col("enqueued_time")))
    return rides.select(*RIDE).dropna().withWatermark("PickupTime", lateness).dropDuplicates(RIDE)


def driver_changes(first: DataFrame, second: DataFrame, within_seconds: int = CHANGE_SECONDS) -> DataFrame:
    """Pairs of rides of one cab with different drivers, that of ``second`` at most ``within_seconds`` after that of ``first``.

    Both come from ``named_rides``. Of two pickups at the same time, the one with the smaller id is the earlier.
    Rides meet by cab and stretch of time, so one cab's rides are spread over tasks.
    """
    stretch = F.floor(F.unix_seconds("PickupTime") / within_seconds)

    def side(rides: DataFrame, name: str, stretches: F.Column) -> DataFrame:
        return rides.select(
            F.col("CabLicense").alias(f"{name}_cab"), F.col("Id").alias(f"{name}_id"), F.col("PickupTime").alias(f"{name}_pickup"),
            F.col("DriverLicense").alias(f"{name}_driver"), stretches.alias(f"{name}_stretch"),
        )

    earlier, later = side(first, "first", stretch), side(second, "second", F.explode(F.array(stretch - 1, stretch)))
    limit = F.make_dt_interval(secs=F.lit(within_seconds))
    pairs = earlier.join(
        later,
        (F.col("first_cab") == F.col("second_cab"))
        & (F.col("first_stretch") == F.col("second_stretch"))
        & (F.col("second_pickup") >= F.col("first_pickup"))
        & (F.col("second_pickup") <= F.col("first_pickup") + limit)
        & ((F.col("second_pickup") > F.col("first_pickup")) | (F.col("second_id") > F.col("first_id")))
        & (F.col("first_driver") != F.col("second_driver")),
    )
    return pairs.select(
        F.col("first_cab").alias("CabLicense"), "first_id", "first_pickup", "first_driver", "second_id", "second_pickup", "second_driver"
    )
