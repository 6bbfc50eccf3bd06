"""Fault scoring of ten-minute sensor windows, trained on the maintenance fault log.

Features describe reading behaviour only: spread, repeats and jumps between
consecutive readings, and how far the window's mean sits from the fleet of
the same topic in the same window and from the sensor's own usual level.
The fault log supplies labels, never features.  Sensors whose id ends in
0, 1 or 2 are held out for testing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airpair.functions.expressions import epoch_floor
from airpair.operators.sensors import SENSOR_KEYS, named_sensors, normalized_id

UNIT_SECONDS = 600
FEATURES = ("n", "std_1", "std_2", "range_1", "repeat_share", "max_jump", "mean_jump",
            "fleet_dev", "fleet_z", "own_dev", "own_z", "std_ratio")
FAULT_KINDS = ("stuck", "spike", "drift")


def unit_features(readings: DataFrame, unit_seconds: int = UNIT_SECONDS) -> DataFrame:
    """Behaviour features per (topic, sensor, window of ``unit_seconds``).

    The measures of each window are written once into the session's checkpoint folder.
    """
    r = named_sensors(readings).withColumn("_w", epoch_floor(F.col("event_time"), unit_seconds))
    unit = [*SENSOR_KEYS, "_w"]
    order = Window.partitionBy(*unit).orderBy("event_time", "partition", "offset")
    r = r.withColumn("_p1", F.lag("measure_1").over(order)).withColumn("_p2", F.lag("measure_2").over(order))
    jump = F.abs(F.col("measure_1") - F.col("_p1"))
    same = F.when(F.col("_p1").isNull(), None).otherwise(
        F.when((F.col("measure_1") == F.col("_p1")) & (F.col("measure_2") == F.col("_p2")), 1.0).otherwise(0.0))
    u = r.groupBy(*unit).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("measure_1").alias("mean_1"),
        F.stddev_pop("measure_1").alias("std_1"),
        F.stddev_pop("measure_2").alias("std_2"),
        (F.max("measure_1") - F.min("measure_1")).alias("range_1"),
        F.avg(same).alias("repeat_share"),
        F.max(jump).alias("max_jump"),
        F.avg(jump).alias("mean_jump"),
    ).checkpoint()  # read several times below
    fleet = u.groupBy("topic", "_w").agg(F.avg("mean_1").alias("_fm"), F.stddev_pop("mean_1").alias("_fs"),
                                         F.expr("percentile_approx(std_1, 0.5)").alias("_fstd"))
    own = u.groupBy(*SENSOR_KEYS).agg(F.expr("percentile_approx(mean_1, 0.5)").alias("_om"),
                                       F.stddev_pop("mean_1").alias("_os"))
    out = u.join(fleet, ["topic", "_w"]).join(own, list(SENSOR_KEYS))
    return out.select(
        *SENSOR_KEYS, F.timestamp_seconds("_w").alias("window_start"), "n",
        F.coalesce("std_1", F.lit(0.0)).alias("std_1"), F.coalesce("std_2", F.lit(0.0)).alias("std_2"), "range_1",
        F.coalesce("repeat_share", F.lit(0.0)).alias("repeat_share"),
        F.coalesce("max_jump", F.lit(0.0)).alias("max_jump"), F.coalesce("mean_jump", F.lit(0.0)).alias("mean_jump"),
        (F.col("mean_1") - F.col("_fm")).alias("fleet_dev"),
        F.coalesce((F.col("mean_1") - F.col("_fm")) / F.when(F.col("_fs") > 0, F.col("_fs")), F.lit(0.0)).alias("fleet_z"),
        (F.col("mean_1") - F.col("_om")).alias("own_dev"),
        F.coalesce((F.col("mean_1") - F.col("_om")) / F.when(F.col("_os") > 0, F.col("_os")), F.lit(0.0)).alias("own_z"),
        F.coalesce(F.col("std_1") / F.when(F.col("_fstd") > 0, F.col("_fstd")), F.lit(1.0)).alias("std_ratio"),
    )


def unit_labels(units: DataFrame, faults: DataFrame, unit_seconds: int = UNIT_SECONDS) -> DataFrame:
    """Add ``label``: the unit overlaps a stuck, spike or drift period of its sensor."""
    f = faults.where(F.col("fault_kind").isin(list(FAULT_KINDS))).select(
        normalized_id().alias("_id"), "fault_start", "fault_end")
    u = units.withColumn("_id", normalized_id()).withColumn(
        "_end", F.col("window_start") + F.make_dt_interval(secs=F.lit(float(unit_seconds))))
    cond = (u["_id"] == f["_id"]) & (f["fault_start"] < u["_end"]) & (f["fault_end"].isNull() | (f["fault_end"] > u["window_start"]))
    hits = u.join(f, cond, "left_semi").select(*SENSOR_KEYS, "window_start").withColumn("label", F.lit(True))
    return units.join(hits, [*SENSOR_KEYS, "window_start"], "left").withColumn("label", F.coalesce("label", F.lit(False)))


def held_out() -> F.Column:
    """Test units: sensors whose id ends in 0, 1 or 2."""
    return F.substring(F.col("sensor_id"), -1, 1).isin("0", "1", "2")


def score_units(readings: DataFrame, faults: DataFrame, seed: int = 11) -> DataFrame:
    """Train a gradient-boosted classifier on the training sensors and score every held-out unit."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import GBTClassifier
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.functions import vector_to_array

    labelled = unit_labels(unit_features(readings), faults).withColumn("_y", F.col("label").cast("double")).persist()
    train = labelled.where(~held_out())
    test = labelled.where(held_out())
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=list(FEATURES), outputCol="_x", handleInvalid="keep"),
        GBTClassifier(featuresCol="_x", labelCol="_y", maxIter=40, maxDepth=4, seed=seed),
    ])
    if train.where(F.col("label")).limit(1).count() == 0 or train.where(~F.col("label")).limit(1).count() == 0:
        scored = test.withColumn("fault_score", F.lit(0.0))
    else:
        # The order of rows decides between equally good splits.
        scored = pipe.fit(train.orderBy(*SENSOR_KEYS, "window_start")).transform(test).withColumn("fault_score", vector_to_array("probability")[1])
    return scored.select(*SENSOR_KEYS, "window_start", F.col("fault_score").cast("double"), "label")
