"""Streaming sinks with exactly-once results across restarts.

* Append-only outputs use the Parquet file sink, whose commit log ties each
  written file to a micro-batch.
* Outputs updated in place are written from ``foreachBatch`` as per-batch
  partials keyed by the batch id, partitioned by ``(read_date, batch)``. A
  replayed batch overwrites its own partials, so it cannot be counted twice;
  the consolidated table of each touched day is then recomputed from the
  partials and replaced with dynamic partition overwrite.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

BATCH_COL = "batch"


def run_available(query_builder, checkpoint: str) -> StreamingQuery:
    """Start a stream over everything available now, wait until it has drained, return it."""
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return q


def append_to_parquet(df: DataFrame, path: str, checkpoint: str, partition_by: tuple[str, ...] = ()) -> StreamingQuery:
    """Append a stream's rows to a Parquet dataset, exactly once per row."""
    writer = df.writeStream.format("parquet").option("path", path).outputMode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return run_available(writer, checkpoint)


def replace_partitions(df: DataFrame, target: str, partition_by: tuple[str, ...] = ("read_date",)) -> None:
    """Write ``df``, replacing the partitions of ``target`` it has rows for."""
    (
        df.hint("rebalance", partition_by[0])
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(target)
    )


def write_batch_partials(batch: DataFrame, partials: str, batch_id: int) -> None:
    """Replace this batch's partials (one partition per touched day)."""
    replace_partitions(batch.withColumn(BATCH_COL, F.lit(int(batch_id))), partials, ("read_date", BATCH_COL))


def read_partials(spark: SparkSession, partials: str, days) -> DataFrame | None:
    try:
        df = spark.read.parquet(partials)
    except AnalysisException:
        return None
    return df.filter(F.col("read_date").isin(list(days)))


def merge_batch_by_day(
    batch: DataFrame,
    batch_id: int,
    partials: str,
    target: str,
    consolidate: Callable[[DataFrame], DataFrame],
) -> list:
    """Fold one micro-batch into a day-partitioned table.

    ``batch`` holds this batch's partial rows with a ``read_date``;
    ``consolidate`` turns all partials of some days into their final rows
    (with ``read_date``). Only the days the batch touches are rewritten.
    Returns the touched days; only those distinct days reach the driver.
    """
    spark = batch.sparkSession
    write_batch_partials(batch, partials, batch_id)
    days = sorted(r[0] for r in batch.select("read_date").distinct().collect())
    if not days:
        return []
    stored = read_partials(spark, partials, days)
    merged = consolidate(stored.drop(BATCH_COL))
    replace_partitions(merged, target)
    return days
