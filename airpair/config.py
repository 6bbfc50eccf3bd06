"""Names, thresholds and defaults shared by every operator."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

# Topic names of the two sensor streams.
WEATHER_TOPIC = "weather-sensors"
PM_TOPIC = "particulate-matter"
TOPICS = (WEATHER_TOPIC, PM_TOPIC)

# Keys a payload must carry, per topic; the last two are that topic's measures.
WEATHER_KEYS = ("sensor_id", "timestamp", "temperature", "humidity")
PM_KEYS = ("sensor_id", "timestamp", "pm2_5", "pm10")

# Message key used when a payload has no sensor_id key at all.
DEFAULT_KEYS = {WEATHER_TOPIC: "weather_sensor", PM_TOPIC: "pm_sensor"}

# Air-quality levels from PM2.5, in rising order, with the upper bound of each
# of the first three (inclusive); anything above 55.4 is unhealthy.
AIR_QUALITY_LEVELS = ("good", "moderate", "unhealthy_sensitive", "unhealthy")
AIR_QUALITY_BOUNDS = (12.0, 35.4, 55.4)

# Rejection reasons, in the order they are tested.
REJECT_REASONS = ("null_value", "not_json", "not_object", "missing_key", "bad_timestamp", "bad_measure")

# Execution profile labels written on every result row.
SINGLE_NODE = "single_node"
DISTRIBUTED = "distributed_4_workers"

DEFAULT_WINDOW_SECONDS = 10
DEFAULT_TRIGGER = "5 seconds"
DEFAULT_PARTITIONS = 4

# Result columns as the streaming job writes them.
RESULT_COLUMNS = (
    "window_start", "avg_temperature", "avg_humidity", "avg_temperature_humidity_index",
    "avg_pm2_5", "avg_pm10", "weather_record_count", "pm_record_count", "batch_id",
    "temperature_pm25_correlation", "execution_mode",
)


@dataclass(frozen=True)
class Profile:
    """Execution profile of the streaming job.

    ``partitions`` is None for the single-node profile; the distributed profile
    repartitions input and output to that many partitions and writes the count
    on every row.
    """

    execution_mode: str = SINGLE_NODE
    partitions: int | None = None

    @staticmethod
    def single_node() -> "Profile":
        return Profile(SINGLE_NODE, None)

    @staticmethod
    def distributed(partitions: int = DEFAULT_PARTITIONS) -> "Profile":
        return Profile(DISTRIBUTED, partitions)


def use_utc(spark: SparkSession) -> None:
    """Render and floor timestamps in UTC, as every output of this library does."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
