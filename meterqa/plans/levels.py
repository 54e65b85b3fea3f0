"""Days on which a meter's consumption changes level."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MIN_DAYS = 7
# Differences below this share are rounding, not a level of its own or a better split.
ROUNDING = 1e-9


def energy_level_shifts(profile: DataFrame) -> DataFrame:
    """(mtr_number, change_date, before_kwh, after_kwh, shifted): the split of a meter's days into two levels that fits best.

    A day's level is the mean of its values. The squared distances to the
    means of both parts are least where the squared distance between the
    means, weighed by the parts' sizes, is greatest; running sums give it for
    every split at once. A meter has at most one row for each day here.
    """
    kwh = F.col("block_kwh")
    values = profile.filter(kwh.isNotNull() & ~F.isnan(kwh) & (F.abs(kwh) != float("inf")))
    levels = values.groupBy("mtr_number", "read_date").agg(F.avg("block_kwh").alias("level"))
    whole = Window.partitionBy("mtr_number")
    before = whole.orderBy("read_date").rowsBetween(Window.unboundedPreceding, -1)
    after = whole.orderBy("read_date").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    splits = levels.select(
        "mtr_number", F.col("read_date").alias("change_date"), F.count("level").over(before).alias("n"), F.count("level").over(after).alias("m"),
        F.avg("level").over(before).alias("before_kwh"), F.avg("level").over(after).alias("after_kwh"),
        (F.max("level").over(whole) - F.min("level").over(whole)).alias("spread"), F.max(F.abs("level")).over(whole).alias("size"),
    ).filter((F.col("n") >= MIN_DAYS) & (F.col("m") >= MIN_DAYS) & (F.col("spread") > ROUNDING * F.col("size")))
    apart = (F.col("after_kwh") - F.col("before_kwh")) / F.col("spread")
    gain = F.round(F.col("n") * F.col("m") / (F.col("n") + F.col("m")) * apart * apart, 9)
    best = splits.groupBy("mtr_number").agg(F.min(F.struct((-gain).alias("gain"), "change_date", "before_kwh", "after_kwh")).alias("b"))
    difference = F.abs(F.col("b.after_kwh") - F.col("b.before_kwh"))
    shifted = difference > F.greatest(F.abs("b.before_kwh"), F.abs("b.after_kwh")) / 2
    return best.select("mtr_number", "b.change_date", "b.before_kwh", "b.after_kwh", shifted.alias("shifted"))
