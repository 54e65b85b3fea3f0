"""Models over the validation outputs: prediction, clustering, anomaly scores and sampling.

Features are built with DataFrame aggregates and per-meter windows (one row
per day of the range in each partition); models are Spark ML estimators,
trained and applied on executors.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterqa.functions.dates import as_date, ntz_seconds_between
from meterqa.plans.feeds import off_grid_condition

NEXT_DAY_FEATURES = ("smoothed_rate", "prev_listed", "recent_rate", "peer_rate")

# Prior of the exception rate: one listed day in four, weighted as four days.
PRIOR_LISTED, PRIOR_DAYS = 1.0, 4.0


def next_day_features(
    hes_counts: DataFrame, exceptions: DataFrame, meter_peers: DataFrame
) -> DataFrame:
    """Per HES meter-day: its label and features drawn only from earlier days.

    ``label`` is 1 when the meter-day is on the exception list. Features of
    day d use days before d only: the meter's smoothed share of listed days,
    whether it was listed the day before, its share over the last seven
    days, and the smoothed share of its peer group (``meter_peers`` maps a
    meter to a peer key, such as its head-end vendor).
    """
    days = (
        hes_counts.select("read_date", "mtr_number")
        .join(exceptions.select("read_date", "mtr_number").withColumn("_listed", F.lit(1)), ["read_date", "mtr_number"], "left")
        .join(meter_peers, "mtr_number", "left")
        .select(
            "read_date",
            "mtr_number",
            F.coalesce(F.col("peer").cast("string"), F.lit("")).alias("peer"),
            F.coalesce(F.col("_listed"), F.lit(0)).cast("double").alias("label"),
            F.unix_date("read_date").alias("_day"),
        )
    )
    by_meter = Window.partitionBy("mtr_number").orderBy("_day")
    before = by_meter.rangeBetween(Window.unboundedPreceding, -1)
    prior_days = F.count(F.lit(1)).over(before)
    prior_listed = F.coalesce(F.sum("label").over(before), F.lit(0.0))
    peer_days = days.groupBy("peer", "_day").agg(F.sum("label").alias("_pl"), F.count(F.lit(1)).alias("_pn"))
    peer_before = Window.partitionBy("peer").orderBy("_day").rangeBetween(Window.unboundedPreceding, -1)
    peer_rate = peer_days.select(
        "peer",
        "_day",
        (
            (F.coalesce(F.sum("_pl").over(peer_before), F.lit(0.0)) + F.lit(PRIOR_LISTED))
            / (F.coalesce(F.sum("_pn").over(peer_before), F.lit(0.0)) + F.lit(PRIOR_DAYS))
        ).alias("peer_rate"),
    )
    return days.join(peer_rate, ["peer", "_day"], "left").select(
        "read_date",
        "mtr_number",
        "label",
        ((prior_listed + F.lit(PRIOR_LISTED)) / (prior_days + F.lit(PRIOR_DAYS))).alias("smoothed_rate"),
        F.coalesce(F.max("label").over(by_meter.rangeBetween(-1, -1)), F.lit(0.0)).alias("prev_listed"),
        F.coalesce(F.avg("label").over(by_meter.rangeBetween(-7, -1)), F.lit(PRIOR_LISTED / PRIOR_DAYS)).alias(
            "recent_rate"
        ),
        "peer_rate",
    )


def meter_vendor_peers(registry: DataFrame) -> DataFrame:
    """Each registered meter's peer key: the smallest vendor id among its registry rows."""
    return (
        registry.filter(F.col("mtr_number").isNotNull())
        .groupBy("mtr_number")
        .agg(F.min("vendor_id").alias("peer"))
    )


def predict_next_day_exception(
    features: DataFrame,
    train_start: dt.date | str,
    train_end: dt.date | str,
    score_start: dt.date | str,
    score_end: dt.date | str,
) -> DataFrame:
    """Train a logistic regression on the training days and score the scoring days.

    ``score`` is the predicted probability of being listed, in [0, 1].
    """
    day = F.col("read_date")
    train = features.filter((day >= F.lit(as_date(train_start))) & (day <= F.lit(as_date(train_end))))
    score = features.filter((day >= F.lit(as_date(score_start))) & (day <= F.lit(as_date(score_end))))
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(NEXT_DAY_FEATURES), outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="_features", labelCol="label", regParam=0.01, maxIter=100),
        ]
    )
    model = pipeline.fit(train)
    return model.transform(score).select(
        "read_date", "mtr_number", vector_to_array("probability")[1].alias("score")
    )


PROFILE_FEATURES = ("reported_share", "listed_share", "mean_fill", "fill_spread", "mdm_missing_share")


def completeness_profiles(
    active: DataFrame, hes_counts: DataFrame, mdm_counts: DataFrame, exceptions: DataFrame, n_days: int
) -> DataFrame:
    """Per active meter that reported: the shape of its daily completeness over the range.

    ``mean_fill`` and ``fill_spread`` are the mean and standard deviation of
    log2(1 + stored count as a share of a full 15-minute day): 1 for a full day.
    """
    days = (
        hes_counts.join(mdm_counts, ["read_date", "mtr_number"], "left")
        .join(exceptions.select("read_date", "mtr_number").withColumn("_listed", F.lit(1)), ["read_date", "mtr_number"], "left")
        .join(active, "mtr_number", "left_semi")
    )
    fill = F.log2(1 + F.coalesce(F.col("blp_cnt"), F.lit(0)) / F.lit(96.0))
    return days.groupBy("mtr_number").agg(
        (F.count(F.lit(1)) / F.lit(float(n_days))).alias("reported_share"),
        (F.count("_listed") / F.count(F.lit(1))).alias("listed_share"),
        F.avg(fill).alias("mean_fill"),
        F.coalesce(F.stddev_pop(fill), F.lit(0.0)).alias("fill_spread"),
        (F.sum(F.col("blp_cnt").isNull().cast("int")) / F.count(F.lit(1))).alias("mdm_missing_share"),
    )


def profile_clusters(profiles: DataFrame, k: int = 4, seed: int = 7, max_iter: int = 1000) -> DataFrame:
    """Group meters with k-means (Lloyd iterations until centres settle).

    Returns each meter's cluster, its profile and its distance to the centre.
    Fewer distinct profiles than ``k`` give fewer groups. Raises if the
    centres still move after ``max_iter`` iterations.
    """
    if profiles.isEmpty():
        return profiles.select(
            "mtr_number", F.lit(0).cast("long").alias("cluster"), *PROFILE_FEATURES, F.lit(0.0).alias("distance")
        )
    assembled = VectorAssembler(inputCols=list(PROFILE_FEATURES), outputCol="features").transform(profiles)
    # The row solver also takes fewer distinct profiles than groups.
    kmeans = KMeans(k=k, seed=seed, maxIter=max_iter, tol=1e-6, featuresCol="features", predictionCol="cluster", solver="row")
    model = kmeans.fit(assembled)
    if model.summary.numIter >= max_iter:
        raise RuntimeError(f"the meter groups did not settle within {max_iter} iterations")
    centres = model.clusterCenters()
    spark = profiles.sparkSession
    centre_df = spark.createDataFrame(
        [(i, [float(x) for x in c]) for i, c in enumerate(centres)], "cluster int, _centre array<double>"
    )
    out = model.transform(assembled).join(F.broadcast(centre_df), "cluster", "inner")
    diff = F.zip_with(vector_to_array("features"), F.col("_centre"), lambda a, b: (a - b) * (a - b))
    return out.select(
        "mtr_number",
        F.col("cluster").cast("long").alias("cluster"),
        *PROFILE_FEATURES,
        F.sqrt(F.aggregate(diff, F.lit(0.0), lambda acc, x: acc + x)).alias("distance"),
    )


ANOMALY_FEATURES = ("silent_share", "repeat_ratio", "median_lag_s", "off_grid_share", "fill_gap")


def delivery_features(
    active: DataFrame,
    counted_hes: DataFrame,
    hes_counts: DataFrame,
    mdm_counts: DataFrame,
    registry_vendor: DataFrame,
    n_days: int,
) -> DataFrame:
    """Per reporting active meter: silence, repeats, lateness, off-grid share and MDM shortfall.

    ``counted_hes`` carries ``received_at``. Each feature is one aggregate per
    meter; the lag median uses a bounded quantile summary.
    """
    per_row = counted_hes.groupBy("mtr_number").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.percentile_approx(ntz_seconds_between("meter_time", "received_at"), 0.5, 1000).alias("median_lag_s"),
        F.avg(off_grid_condition(F.col("meter_time")).cast("double")).alias("off_grid_share"),
    )
    per_day = hes_counts.join(mdm_counts, ["read_date", "mtr_number"], "left").groupBy("mtr_number").agg(
        F.count(F.lit(1)).alias("_days"),
        F.sum("hes_cnt").alias("_slots"),
        F.avg(F.greatest(F.col("hes_cnt") - F.coalesce(F.col("blp_cnt"), F.lit(0)), F.lit(0)) / F.col("hes_cnt")).alias(
            "fill_gap"
        ),
    )
    return (
        per_row.join(per_day, "mtr_number", "inner")
        .join(active, "mtr_number", "left_semi")
        .join(registry_vendor, "mtr_number", "left")
        .select(
            "mtr_number",
            "vendor_code",
            (F.lit(1.0) - F.col("_days") / F.lit(float(n_days))).alias("silent_share"),
            (F.col("_rows") / F.col("_slots")).alias("repeat_ratio"),
            F.col("median_lag_s").cast("double").alias("median_lag_s"),
            "off_grid_share",
            F.col("fill_gap").cast("double").alias("fill_gap"),
        )
    )


def peer_anomaly_scores(features: DataFrame, peer_col: str = "vendor_code") -> DataFrame:
    """Robust z-scores of each feature against the meter's peers; the score is ``log1p`` of the largest.

    Peers share ``peer_col`` (null forms its own group). Medians and median
    absolute deviations come from ``percentile_approx`` per peer group. The
    scale is floored at a tenth of the median (plus 0.001), so a feature on
    which all peers agree exactly does not turn tiny deviations into huge
    scores.
    """
    med = features.groupBy(peer_col).agg(
        *[F.percentile_approx(c, 0.5, 1000).alias(f"_med_{c}") for c in ANOMALY_FEATURES]
    )
    withmed = features.join(med, features[peer_col].eqNullSafe(med[peer_col]), "inner").drop(med[peer_col])
    dev = withmed.select(
        "*", *[F.abs(F.col(c) - F.col(f"_med_{c}")).alias(f"_dev_{c}") for c in ANOMALY_FEATURES]
    )
    mad = dev.groupBy(peer_col).agg(
        *[F.percentile_approx(f"_dev_{c}", 0.5, 1000).alias(f"_mad_{c}") for c in ANOMALY_FEATURES]
    )
    scored = dev.join(mad, dev[peer_col].eqNullSafe(mad[peer_col]), "inner").drop(mad[peer_col])
    z = [
        (
            F.col(f"_dev_{c}")
            / F.greatest(
                F.lit(1.4826) * F.col(f"_mad_{c}"),
                F.lit(0.1) * F.abs(F.col(f"_med_{c}")) + F.lit(1e-3),
            )
        ).alias(f"z_{c}")
        for c in ANOMALY_FEATURES
    ]
    scored = scored.select("mtr_number", peer_col, *ANOMALY_FEATURES, *z)
    return scored.withColumn(
        "score", F.log1p(F.greatest(*[F.col(f"z_{c}") for c in ANOMALY_FEATURES]))
    ).select("mtr_number", peer_col, *ANOMALY_FEATURES, "score")


def in_sample(meter: str, fraction: float, seed: int = 11) -> Column:
    """Whether a meter number belongs to the random sample of ``fraction`` of all meters.

    A hash of the number decides, so that a filter on each feed picks the same meters.
    """
    return F.pmod(F.xxhash64(F.lit(seed), meter), F.lit(1_000_000)) < F.lit(round(fraction * 1_000_000))


def sampled_exception_rate(
    active: DataFrame, hes_counts: DataFrame, exceptions: DataFrame, fraction: float, seed: int = 11
) -> DataFrame:
    """Daily exception rate estimated from the sampled active meters (see :func:`in_sample`).

    The counts and exceptions need to cover the sampled meters only. Returns
    the sample sizes, the estimate and its binomial standard error.
    """
    sample = active.filter(in_sample("mtr_number", fraction, seed))
    flagged = hes_counts.select("read_date", "mtr_number").join(sample, "mtr_number", "left_semi").join(
        exceptions.select("read_date", "mtr_number").withColumn("_listed", F.lit(1)),
        ["read_date", "mtr_number"],
        "left",
    )
    per_day = flagged.groupBy("read_date").agg(
        F.count(F.lit(1)).alias("sampled_meters"), F.count("_listed").alias("sampled_exceptions")
    )
    p = F.col("sampled_exceptions") / F.col("sampled_meters")
    return per_day.select(
        "read_date",
        "sampled_meters",
        "sampled_exceptions",
        p.cast("double").alias("estimated_rate"),
        F.sqrt(p * (F.lit(1.0) - p) / F.col("sampled_meters")).alias("std_error"),
    )
