"""Per-sensor operators: activity, silences, sessions, compaction, stuck runs, spikes and trends.

Readings here are valid readings with pooled ``measure_1``/``measure_2``
columns (temperature and humidity, or pm2_5 and pm10).  Ordered work runs
through ``sequences`` so that no sensor is processed in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airpair.functions.expressions import EXACT, epoch_floor, exact_mean, window_label
from airpair.operators.sequences import nearest_rank, previous_values, running_sum, with_chunk

SENSOR_KEYS = ("topic", "sensor_id")


def named_sensors(readings: DataFrame) -> DataFrame:
    """Readings with a sensor id (null ids skipped, ids compared exactly)."""
    return readings.where(F.col("sensor_id").isNotNull())


def sensor_activity(readings: DataFrame) -> DataFrame:
    """Per topic and sensor: readings, distinct event times, event-time range and distinct 10-second windows.

    Readings are counted per event time, then per window, then per sensor, so
    no task holds a sensor's distinct values and each step passes on fewer rows.
    """
    times = named_sensors(readings).groupBy(*SENSOR_KEYS, "event_time").agg(F.count(F.lit(1)).alias("readings"))
    windows = times.groupBy(*SENSOR_KEYS, epoch_floor(F.col("event_time"), 10).alias("window")).agg(
        F.sum("readings").alias("readings"), F.count("event_time").alias("distinct_times"),
        F.min("event_time").alias("first_event"), F.max("event_time").alias("last_event"))
    return windows.groupBy(*SENSOR_KEYS).agg(
        F.sum("readings").alias("readings"),
        F.sum("distinct_times").alias("distinct_times"),
        F.min("first_event").alias("first_event"),
        F.max("last_event").alias("last_event"),
        F.count("window").alias("windows"),
    )


def sensor_silence_gaps(readings: DataFrame, gap_seconds: float = 300, chunk_seconds: int = 300) -> DataFrame:
    """Pairs of consecutive distinct event times of a sensor more than ``gap_seconds`` apart."""
    times = named_sensors(readings).select(*SENSOR_KEYS, "event_time").distinct()
    seq = previous_values(with_chunk(times, "event_time", chunk_seconds), SENSOR_KEYS, ["event_time"], ["event_time"])
    gap = (F.unix_micros("event_time") - F.unix_micros("prev_event_time")) / F.lit(1_000_000.0)
    return seq.where(F.col("prev_event_time").isNotNull() & (gap > gap_seconds)).select(
        *SENSOR_KEYS,
        F.col("prev_event_time").alias("gap_start"),
        F.col("event_time").alias("gap_end"),
        gap.alias("gap_seconds"),
    )


def sensor_sessions(readings: DataFrame, gap_seconds: float = 60, chunk_seconds: int = 300) -> DataFrame:
    """Sessions of a sensor: runs of readings whose consecutive event times are at most ``gap_seconds`` apart."""
    r = with_chunk(named_sensors(readings).select(*SENSOR_KEYS, "event_time", "partition", "offset"), "event_time", chunk_seconds)
    order = ["event_time", "partition", "offset"]
    seq = previous_values(r, SENSOR_KEYS, order, ["event_time"])
    gap = (F.unix_micros("event_time") - F.unix_micros("prev_event_time")) / F.lit(1_000_000.0)
    starts = F.when(F.col("prev_event_time").isNull() | (gap > gap_seconds), 1).otherwise(0)
    numbered = running_sum(seq, SENSOR_KEYS, order, starts, "_session")
    return numbered.groupBy(*SENSOR_KEYS, "_session").agg(
        F.min("event_time").alias("session_start"),
        F.max("event_time").alias("_last"),
        F.count(F.lit(1)).alias("readings"),
    ).select(
        *SENSOR_KEYS, "session_start",
        (F.col("_last") + F.make_dt_interval(secs=F.lit(float(gap_seconds)))).alias("session_end"),
        "readings",
    )


def latest_reading_per_sensor(readings: DataFrame) -> DataFrame:
    """Each sensor's reading with the greatest event time (ties: broker time, partition, offset)."""
    best = F.max(F.struct("event_time", "arrival_time", "partition", "offset", "measure_1", "measure_2")).alias("_b")
    out = named_sensors(readings).groupBy(*SENSOR_KEYS).agg(best)
    return out.select(*SENSOR_KEYS, "_b.event_time", "_b.measure_1", "_b.measure_2", "_b.partition", "_b.offset")


def per_sensor_window_averages(readings: DataFrame, window_seconds: int = 60) -> DataFrame:
    """Per topic, sensor and window: exact means of both measures and the reading count."""
    r = named_sensors(readings).withColumn("window_epoch", epoch_floor(F.col("event_time"), window_seconds))
    out = r.groupBy(*SENSOR_KEYS, "window_epoch").agg(
        F.round(F.avg("measure_1_exact"), 3).alias("measure_1_exact"),
        F.round(F.avg("measure_2_exact"), 3).alias("measure_2_exact"),
        exact_mean(F.col("measure_1_exact"), F.col("measure_1")).alias("measure_1"),
        exact_mean(F.col("measure_2_exact"), F.col("measure_2")).alias("measure_2"),
        F.count(F.lit(1)).alias("readings"),
    )
    return out.select(
        *SENSOR_KEYS, "window_epoch", window_label(F.col("window_epoch")).alias("window_start"),
        "measure_1", "measure_2", "measure_1_exact", "measure_2_exact", "readings",
    )


def stuck_runs(readings: DataFrame, min_readings: int = 10, chunk_seconds: int = 300, tasks: int | None = None) -> DataFrame:
    """Maximal runs of at least ``min_readings`` consecutive readings with both measures unchanged.

    ``tasks`` is how many tasks put the readings in order; by default it is the session's number of shuffle partitions.
    """
    r = with_chunk(named_sensors(readings).select(*SENSOR_KEYS, "event_time", "partition", "offset", "measure_1", "measure_2"),
                   "event_time", chunk_seconds)
    if tasks is not None:
        r = r.repartition(tasks, *SENSOR_KEYS, "_chunk")
    order = ["event_time", "partition", "offset"]
    seq = previous_values(r, SENSOR_KEYS, order, ["measure_1", "measure_2"])
    same = (F.col("measure_1") == F.col("prev_measure_1")) & (F.col("measure_2") == F.col("prev_measure_2"))
    changes = F.when(same, 0).otherwise(1)
    runs = running_sum(seq, SENSOR_KEYS, order, changes, "_run")
    return (
        runs.groupBy(*SENSOR_KEYS, "_run").agg(
            F.min("event_time").alias("run_start"),
            F.max("event_time").alias("run_end"),
            F.count(F.lit(1)).alias("readings"),
            F.first("measure_1").alias("measure_1"),
            F.first("measure_2").alias("measure_2"),
        )
        .where(F.col("readings") >= min_readings)
        .drop("_run")
    )


def spike_scores(readings: DataFrame, min_readings: int = 20, threshold: float = 5.0) -> DataFrame:
    """Readings whose first measure lies more than ``threshold`` median absolute deviations from the sensor median.

    Median and MAD are nearest-rank and come from (sensor, value) counts:
    the MAD is the weighted median of each distinct value's distance to the
    median.  The readings are read once for the counts and once to flag
    rows; deviations use exact decimals so equal distances compare equal.
    """
    r = named_sensors(readings).select(*SENSOR_KEYS, "partition", "offset", "event_time", "measure_1", "measure_1_exact")
    counts = r.groupBy(*SENSOR_KEYS, "measure_1_exact").agg(F.count(F.lit(1)).alias("_n"))
    med = nearest_rank(counts, SENSOR_KEYS, "measure_1_exact", {"_med": 0.5}, count_name="_total", weight="_n").where(
        F.col("_total") >= min_readings)
    dev = counts.join(med, list(SENSOR_KEYS)).select(
        *SENSOR_KEYS, "_n", F.abs(F.col("measure_1_exact") - F.col("_med")).alias("_dev"))
    mad = nearest_rank(dev, SENSOR_KEYS, "_dev", {"_mad": 0.5}, weight="_n")
    stats = med.join(mad, list(SENSOR_KEYS)).where(F.col("_mad") > 0).select(*SENSOR_KEYS, "_med", "_mad")
    d = F.abs(F.col("measure_1_exact") - F.col("_med"))
    scored = r.join(stats, list(SENSOR_KEYS)).where(d > F.lit(threshold).cast("decimal(10,4)") * F.col("_mad"))
    return scored.select(
        "topic", "partition", "offset", "sensor_id", "event_time", "measure_1",
        F.round(d / F.col("_mad"), 3).cast("double").alias("score"),
    )


def trend_slopes(readings: DataFrame) -> DataFrame:
    """Per sensor with two or more distinct event times: least-squares slope of the first measure per hour."""
    hours = F.unix_micros("event_time") / F.lit(3_600_000_000.0)
    r = named_sensors(readings).withColumn("_x", hours)
    return (
        r.groupBy(*SENSOR_KEYS).agg(
            F.count(F.lit(1)).alias("readings"),
            F.covar_pop("_x", "measure_1").alias("_cxy"),
            F.var_pop("_x").alias("_vx"),
            F.min("event_time").alias("_lo"),
            F.max("event_time").alias("_hi"),
        )
        .where(F.col("_lo") < F.col("_hi"))
        .select(*SENSOR_KEYS, "readings", (F.col("_cxy") / F.col("_vx")).alias("slope_per_hour"))
    )


def normalized_id(c: str = "sensor_id") -> F.Column:
    """Sensor id with surrounding white space removed and lower-cased, for matching across sources."""
    return F.lower(F.regexp_replace(F.col(c), r"^\s+|\s+\z", ""))


def registry_current(sensors: DataFrame) -> DataFrame:
    """One current row per normalized sensor id: the registration with the greatest installed_at."""
    latest = F.max(F.struct("installed_at", "kind", "site_code", "model", "retired_at")).alias("_r")
    out = sensors.groupBy(normalized_id().alias("sensor_id")).agg(latest, F.count(F.lit(1)).alias("registrations"))
    return out.select("sensor_id", "_r.kind", "_r.site_code", "_r.model", "_r.installed_at", "_r.retired_at", "registrations")


def latest_rows(registry: DataFrame) -> DataFrame:
    """Of several rows per ``sensor_id`` in a registry, the one installed last; of equal ones, that counting most registrations."""
    order = F.struct("installed_at", "registrations", "kind", "site_code", "model", "retired_at")
    return registry.groupBy("sensor_id").agg(F.max_by(F.struct(*registry.columns[1:]), order).alias("_r")).select("sensor_id", "_r.*")


def readings_outside_service(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Readings of registered sensors outside every registration's service period, per topic and sensor.

    Registrations are folded into one array per sensor first, so each reading
    meets exactly one registry row and the test is an array predicate.
    """
    periods = sensors.groupBy(normalized_id().alias("_id")).agg(
        F.collect_list(F.struct("installed_at", "retired_at")).alias("_periods"))
    r = named_sensors(readings).withColumn("_id", normalized_id())
    joined = r.join(periods, "_id")
    in_service = F.exists("_periods", lambda p: (p["installed_at"] <= F.col("event_time"))
                          & (p["retired_at"].isNull() | (p["retired_at"] > F.col("event_time"))))
    return joined.where(~in_service).groupBy("topic", F.col("_id").alias("sensor_id")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"),
    )


def with_site(readings: DataFrame, sensors: DataFrame, keep_unregistered: bool = False) -> DataFrame:
    """Attach ``site_code`` from the current registry to readings, matching normalized ids."""
    sites = registry_current(sensors).select(F.col("sensor_id").alias("_id"), "site_code")
    r = readings.withColumn("_id", normalized_id())
    return r.join(sites, "_id", "left" if keep_unregistered else "inner").drop("_id")


def site_paired_windows(readings: DataFrame, sensors: DataFrame, window_seconds: int = 60) -> DataFrame:
    """Per site and window with both topics: exact mean temperature and PM2.5 and the reading counts."""
    from airpair.config import PM_TOPIC, WEATHER_TOPIC

    r = with_site(named_sensors(readings), sensors).withColumn("window_epoch", epoch_floor(F.col("event_time"), window_seconds))
    is_w = F.col("topic") == WEATHER_TOPIC
    is_p = F.col("topic") == PM_TOPIC
    out = r.groupBy("site_code", "window_epoch").agg(
        exact_mean(F.when(is_w, F.col("measure_1_exact")), F.when(is_w, F.col("measure_1"))).alias("avg_temperature"),
        exact_mean(F.when(is_p, F.col("measure_1_exact")), F.when(is_p, F.col("measure_1"))).alias("avg_pm2_5"),
        F.count(F.when(is_w, 1)).alias("weather_readings"),
        F.count(F.when(is_p, 1)).alias("pm_readings"),
    ).where((F.col("weather_readings") > 0) & (F.col("pm_readings") > 0))
    return out.select("site_code", "window_epoch", window_label(F.col("window_epoch")).alias("window_start"),
                      "avg_temperature", "avg_pm2_5", "weather_readings", "pm_readings")


def fault_periods(faults: DataFrame, kinds: tuple[str, ...] | None = None) -> DataFrame:
    """Fault rows with a normalized sensor id, optionally limited to some kinds."""
    f = faults.withColumn("_id", normalized_id())
    return f if kinds is None else f.where(F.col("fault_kind").isin(list(kinds)))


def in_fault(event_time: F.Column, start: F.Column, end: F.Column) -> F.Column:
    """A reading at ``event_time`` falls in a fault period [start, end); an open period has no end."""
    return (start <= event_time) & (end.isNull() | (event_time < end))


def fault_period_readings(readings: DataFrame, faults: DataFrame) -> DataFrame:
    """Per reported fault: readings of its sensor inside the period and their first-measure statistics."""
    f = fault_periods(faults).select("fault_id", "_id", "fault_start", "fault_end")
    r = named_sensors(readings).withColumn("_id", normalized_id()).select("_id", "event_time", "measure_1", "measure_1_exact")
    hits = r.join(f, (r["_id"] == f["_id"]) & in_fault(r["event_time"], f["fault_start"], f["fault_end"])).groupBy("fault_id").agg(
        F.count(F.lit(1)).alias("readings"),
        exact_mean(F.col("measure_1_exact"), F.col("measure_1")).alias("mean_measure_1"),
        F.min("measure_1").alias("min_measure_1"),
        F.max("measure_1").alias("max_measure_1"),
    )
    return faults.select("fault_id", "sensor_id", "fault_kind").join(hits, "fault_id", "left").select(
        "fault_id", "sensor_id", "fault_kind",
        F.coalesce("readings", F.lit(0).cast("long")).alias("readings"),
        "mean_measure_1", "min_measure_1", "max_measure_1",
    )


def without_fault_readings(readings: DataFrame, faults: DataFrame) -> DataFrame:
    """Readings minus those of sensors inside a reported (not merely suspected) fault period."""
    f = fault_periods(faults).where(F.col("fault_kind") != "suspected").select("_id", "fault_start", "fault_end")
    r = readings.withColumn("_id", normalized_id())
    cond = (r["_id"] == f["_id"]) & in_fault(r["event_time"], f["fault_start"], f["fault_end"])
    return r.join(f, cond, "left_anti").drop("_id")


def level_transitions(pm_readings: DataFrame, chunk_seconds: int = 300) -> DataFrame:
    """PM readings whose air-quality level differs from the sensor's previous reading."""
    from airpair.functions.expressions import air_quality_level

    r = named_sensors(pm_readings).select("sensor_id", "event_time", "partition", "offset",
                                          air_quality_level(F.col("measure_1")).alias("level"))
    order = ["event_time", "partition", "offset"]
    seq = previous_values(with_chunk(r, "event_time", chunk_seconds), ["sensor_id"], order, ["level"])
    return seq.where(F.col("prev_level").isNotNull() & (F.col("prev_level") != F.col("level"))).select(
        "sensor_id", "event_time", "partition", "offset",
        F.col("prev_level").alias("from_level"), F.col("level").alias("to_level"),
    )


def exceedance_episodes(sensor_windows: DataFrame, threshold: float = 35.4, window_seconds: int = 60,
                        chunk_seconds: int = 3600) -> DataFrame:
    """Maximal runs of back-to-back windows of one sensor whose mean first measure exceeds ``threshold``.

    Consecutive windows differ by one window step, so a run is the set of
    exceeding windows whose index minus its running count is constant.
    """
    over = sensor_windows.where(F.col("measure_1") > threshold).select(
        "sensor_id", "window_epoch", "measure_1", F.timestamp_seconds("window_epoch").alias("_t"))
    numbered = running_sum(with_chunk(over, "_t", chunk_seconds), ["sensor_id"], ["window_epoch"], F.lit(1), "_rn")
    island = F.floor(F.col("window_epoch") / window_seconds) - F.col("_rn")
    return numbered.groupBy("sensor_id", island.alias("_island")).agg(
        F.min("window_epoch").alias("_first"),
        F.max("window_epoch").alias("_last"),
        F.count(F.lit(1)).alias("windows"),
        F.max("measure_1").alias("peak_pm2_5"),
    ).select(
        "sensor_id",
        F.timestamp_seconds("_first").alias("episode_start"),
        F.timestamp_seconds(F.col("_last") + window_seconds).alias("episode_end"),
        "windows", "peak_pm2_5",
    )


def gap_filled_series(sensor_windows: DataFrame, window_seconds: int = 60, chunk_seconds: int = 3600) -> DataFrame:
    """A regular series per sensor from first to last observed window, missing windows linearly interpolated."""
    keys = list(SENSOR_KEYS)
    obs = sensor_windows.select(*keys, "window_epoch", "measure_1_exact", "measure_2_exact",
                                F.timestamp_seconds("window_epoch").alias("_t"))
    seq = previous_values(with_chunk(obs, "_t", chunk_seconds), keys, ["window_epoch"],
                          ["window_epoch", "measure_1_exact", "measure_2_exact"])
    gaps = seq.where(F.col("prev_window_epoch").isNotNull() & (F.col("window_epoch") - F.col("prev_window_epoch") > window_seconds))
    filled = gaps.select(
        *keys, "prev_window_epoch", "window_epoch", "prev_measure_1_exact", "measure_1_exact", "prev_measure_2_exact", "measure_2_exact",
        F.explode(F.sequence(F.col("prev_window_epoch") + window_seconds, F.col("window_epoch") - window_seconds,
                             F.lit(window_seconds).cast("long"))).alias("_e"),
    )
    frac = ((F.col("_e") - F.col("prev_window_epoch")).cast(EXACT) / (F.col("window_epoch") - F.col("prev_window_epoch")).cast(EXACT))

    def interpolate(a: str, b: str) -> F.Column:
        return F.round(F.col(a) + (F.col(b) - F.col(a)) * frac, 3).cast("double")

    made = filled.select(
        *keys, window_label(F.col("_e")).alias("window_start"),
        interpolate("prev_measure_1_exact", "measure_1_exact").alias("measure_1"),
        interpolate("prev_measure_2_exact", "measure_2_exact").alias("measure_2"),
        F.lit(True).alias("filled"),
    )
    kept = sensor_windows.select(*keys, "window_start", "measure_1", "measure_2", F.lit(False).alias("filled"))
    return kept.unionByName(made)


def asof_weather_for_pm(readings: DataFrame, sensors: DataFrame, lookback_seconds: int = 60) -> DataFrame:
    """Each PM reading with the latest weather reading of its site at or before it, within the lookback.

    Time is cut into buckets as wide as the lookback.  Every weather reading is
    placed in its own bucket and the next one, so a PM reading finds every
    candidate inside its (site, bucket) partition; a running ``last`` over
    that partition picks the latest candidate without pairing rows.
    """
    from airpair.config import PM_TOPIC, WEATHER_TOPIC
    from pyspark.sql import Window

    sited = with_site(readings, sensors, keep_unregistered=True)
    bucket = F.floor(F.unix_micros("event_time") / F.lit(lookback_seconds * 1_000_000))
    is_pm = F.col("topic") == PM_TOPIC
    is_wx = (F.col("topic") == WEATHER_TOPIC) & F.col("site_code").isNotNull()
    # One pass over the readings: PM rows stay in their bucket, weather rows
    # are placed in their bucket and the next.
    both = sited.where(is_pm | is_wx).select(
        "site_code", F.explode(F.when(is_pm, F.array(bucket)).otherwise(F.array(bucket, bucket + 1))).alias("_b"),
        "event_time", F.when(is_pm, 1).otherwise(0).alias("_kind"), "partition", "offset",
        F.when(is_pm, F.col("sensor_id")).alias("sensor_id"), F.when(is_pm, F.col("measure_1")).alias("pm2_5"),
        F.when(~is_pm, F.struct(F.col("event_time").alias("t"), F.col("measure_1").alias("m1"), F.col("measure_2").alias("m2"))).alias("_wx"),
    )
    w = Window.partitionBy("site_code", "_b").orderBy("event_time", "_kind", "partition", "offset").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    both = both.withColumn("_last", F.last("_wx", ignorenulls=True).over(w))
    found = both.where(F.col("_kind") == 1)
    near = F.col("_last").isNotNull() & (F.col("_last.t") >= F.col("event_time") - F.make_dt_interval(secs=F.lit(float(lookback_seconds))))
    return found.select(
        "partition", "offset", "sensor_id", "event_time", "pm2_5", "site_code",
        F.when(near, F.col("_last.t")).alias("weather_time"),
        F.when(near, F.col("_last.m1")).alias("temperature"),
        F.when(near, F.col("_last.m2")).alias("humidity"),
    )
