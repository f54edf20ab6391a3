"""Hourly pickup forecasts per zone, kept by a stream.

The stream counts rides by zone, hour of pickup and hour in which their message was enqueued.
So a forecast can use what was known when its hour began, and nothing later, however many
messages a batch holds. A ride delivered again within an hour counts once.

Every batch writes its counts and the forecasts of the hours that began with it into folders of
its own. A batch that is replayed after a failure writes the same folders again, so no forecast
is lost or repeated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cabstar.functions.events import ntz_as_utc, utc_hour_start
from cabstar.streaming.keyed import BATCH_COLUMN
from cabstar.streaming.rides import decode_messages

HOUR, WEEK = 3600, 168
# Demand in an hour is expected to be that of the same hour in earlier weeks; the hours beside it count half.
WEEKS = 3
LAGS = {WEEK * week + beside: 1.0 - abs(beside) / 2 for week in range(1, WEEKS + 1) for beside in (-1, 0, 1)}
# How much later than others a message may reach the stream, by the time it was enqueued.
LATEST_DELIVERY = "7 days"

DEMAND_SCHEMA = "PickupLocationId int, pickup_hour timestamp, enqueued_hour timestamp, rides long"
FORECAST_SCHEMA = "PickupLocationId int, hour_start timestamp, predicted_rides double"


def ride_hours(messages: DataFrame) -> DataFrame:
    """Rides with a zone and a pickup time, once for each hour in which they were delivered."""
    rides = decode_messages(messages, ["enqueued_time"]).where("Id is not null and PickupTime is not null and PickupLocationId is not null")
    hours = rides.select(
        "Id", "PickupLocationId", utc_hour_start(F.col("PickupTime")).alias("pickup_hour"),
        utc_hour_start(ntz_as_utc(F.col("enqueued_time"))).alias("enqueued_hour"),
    )
    return hours.withWatermark("enqueued_hour", LATEST_DELIVERY).dropDuplicates()


def _hour(seconds: Column | int) -> Column:
    return F.timestamp_seconds(F.lit(seconds) if isinstance(seconds, int) else seconds)


def forecast_demand(demand: DataFrame, start: int, stop: int, known_by: int) -> DataFrame:
    """Expected rides of each zone in the hours from ``start`` to before ``stop`` (seconds of the epoch).

    ``demand`` has the columns of ``DEMAND_SCHEMA``. A forecast uses rides enqueued before its hour
    only. Zones are those with a ride enqueued before ``known_by``. A forecast is 0 while there
    is no hour to compare with.
    """
    first = demand.agg(F.unix_seconds(F.min("enqueued_hour"))).first()[0]
    zones = demand.where(F.col("enqueued_hour") < _hour(known_by)).select("PickupLocationId").distinct()
    hours = F.explode(F.sequence(F.lit(start), F.lit(stop - HOUR), F.lit(HOUR))) if start < stop else F.explode(F.array().cast("array<int>"))
    wanted = zones.select("PickupLocationId", hours.alias("hour"))
    lags = F.explode(F.array(*(F.struct(F.lit(lag * HOUR).alias("lag"), F.lit(weight).alias("weight")) for lag, weight in LAGS.items())))
    earlier = demand.where(
        F.col("pickup_hour").between(_hour(start - max(LAGS) * HOUR), _hour(stop - min(LAGS) * HOUR))
    ).select("PickupLocationId", "enqueued_hour", "rides", F.unix_seconds("pickup_hour").alias("pickup"), lags.alias("by"))
    seen = (
        earlier.withColumn("hour", F.col("pickup") + F.col("by.lag"))
        .where(F.col("enqueued_hour") < _hour(F.col("hour")))
        .groupBy("PickupLocationId", "hour").agg(F.sum(F.col("rides") * F.col("by.weight")).alias("seen"))
    )
    weight = sum(F.when(F.col("hour") - lag * HOUR >= F.lit(first), weight).otherwise(0.0) for lag, weight in LAGS.items())
    expected = F.when(weight > 0, F.coalesce("seen", F.lit(0.0)) / weight).otherwise(0.0)
    return wanted.join(seen, ["PickupLocationId", "hour"], "left").select(
        "PickupLocationId", _hour(F.col("hour")).alias("hour_start"), expected.alias("predicted_rides")
    )


class DemandForecasts:
    """``foreachBatch`` writer of demand and forecasts under ``path``, for hours from ``start`` to before ``stop``."""

    def __init__(self, path: str, start: int, stop: int):
        self.path, self.start, self.stop = path.rstrip("/"), start, stop

    def _demand(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(f"{DEMAND_SCHEMA}, {BATCH_COLUMN} long").parquet(f"{self.path}/demand")

    def _next_hour(self, demand: DataFrame) -> int:
        """The first hour that had not begun when the last of these messages was enqueued."""
        last = demand.agg(F.unix_seconds(F.max("enqueued_hour"))).first()[0]
        return self.start if last is None else min(max(last + HOUR, self.start), self.stop)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        counts = batch.groupBy("PickupLocationId", "pickup_hour", "enqueued_hour").agg(F.count(F.lit(1)).alias("rides"))
        counts.write.mode("overwrite").parquet(f"{self.path}/demand/{BATCH_COLUMN}={batch_id}")
        demand = self._demand(spark).where(F.col(BATCH_COLUMN) <= batch_id)
        begun = self._next_hour(demand.where(F.col(BATCH_COLUMN) < batch_id)), self._next_hour(demand)
        forecasts = forecast_demand(demand, *begun, self.start)
        forecasts.write.mode("overwrite").parquet(f"{self.path}/forecasts/{BATCH_COLUMN}={batch_id}")

    def read(self, spark: SparkSession) -> DataFrame:
        """The forecasts that were written, and those of the hours that have not begun, by what is known now."""
        demand = self._demand(spark)
        written = spark.read.schema(FORECAST_SCHEMA).parquet(f"{self.path}/forecasts").select("PickupLocationId", "hour_start", "predicted_rides")
        return written.unionByName(forecast_demand(demand, self._next_hour(demand), self.stop, self.start))


def start_demand_forecasts(messages: DataFrame, forecasts: DemandForecasts, checkpoint: str, name: str) -> StreamingQuery:
    """Forecast from all messages that are available, then stop. Started again, it goes on with the messages after them."""
    return (
        ride_hours(messages).writeStream.queryName(name).outputMode("append")
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).foreachBatch(forecasts).start()
    )
