"""Outages of feeders: times when many of a feeder's meters are silent together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MIN_SILENT = 3
# A feeder is out if at least one in so many of its meters in service is silent.
SILENT_ONE_IN = 5


def status_changes(sessions: DataFrame) -> DataFrame:
    """(mtr_number, at, service, silent): what each moment adds to the meters in service and to the silent ones."""
    order = Window.partitionBy("mtr_number").orderBy("session_start")
    near = sessions.select("mtr_number", "session_start", "session_end", F.lag("session_end").over(order).alias("before"), F.lead("session_start").over(order).alias("after"))
    # The first session puts a meter in service and the last takes it out; between two of them it is silent.
    starts = F.struct(F.col("session_start").alias("at"), F.col("before").isNull().cast("int").alias("service"), (-F.col("before").isNotNull().cast("int")).alias("silent"))
    ends = F.struct(F.col("session_end").alias("at"), (-F.col("after").isNull().cast("int")).alias("service"), F.col("after").isNotNull().cast("int").alias("silent"))
    return near.select("mtr_number", F.explode(F.array(starts, ends)).alias("c")).select("mtr_number", "c.*")


def _is_out(silent: Column, service: Column) -> Column:
    return (silent >= MIN_SILENT) & (SILENT_ONE_IN * silent >= service)


def feeder_outages(sessions: DataFrame, meter_feeders: DataFrame) -> DataFrame:
    """(feeder_code, outage_start, outage_end, max_silent) of every unbroken outage.

    A sweep over the moments at which a meter of the feeder changes its state.
    It runs hour by hour, each hour starting from the sums of those before, so
    that a feeder with very many meters is spread over tasks.
    """
    changes = status_changes(sessions).join(meter_feeders, "mtr_number").groupBy("feeder_code", "at").agg(F.sum("service").alias("service"), F.sum("silent").alias("silent"))
    changes = changes.withColumn("hour", F.date_trunc("HOUR", "at").cast("timestamp_ntz"))
    earlier = Window.partitionBy("feeder_code").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = changes.groupBy("feeder_code", "hour").agg(F.sum("service").alias("service"), F.sum("silent").alias("silent"))
    carried = hours.select("feeder_code", "hour", *(F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in ("service", "silent")))
    same = changes["feeder_code"].eqNullSafe(carried["feeder_code"]) & (changes["hour"] == carried["hour"])
    moments = changes.join(carried, same).select(changes["*"], "service_before", "silent_before")

    order = Window.partitionBy("feeder_code", "hour").orderBy("at")
    for c in ("service", "silent"):
        moments = moments.withColumn(c, F.sum(c).over(order) + F.col(f"{c}_before"))
    moments = moments.withColumn("out", _is_out(F.col("silent"), F.col("service")))
    was_out = F.coalesce(F.lag("out").over(order), _is_out(F.col("silent_before"), F.col("service_before")))
    moments = moments.withColumn("changed", F.col("out") != was_out).withColumn("part", F.count_if("changed").over(order))

    parts = moments.groupBy("feeder_code", "hour", "part", "out").agg(F.min("at").alias("at"), F.max("silent").alias("max_silent"), F.max("changed").alias("changed"))
    numbered = parts.withColumn("outage", F.count_if(F.col("out") & F.col("changed")).over(Window.partitionBy("feeder_code").orderBy("at")))
    return numbered.filter("outage > 0").groupBy("feeder_code", "outage").agg(
        F.min("at").alias("outage_start"), F.min(F.when(~F.col("out"), F.col("at"))).alias("outage_end"), F.max(F.when(F.col("out"), F.col("max_silent"))).alias("max_silent")
    ).drop("outage")
