"""How far each feed of a stream has arrived."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterqa.streaming.sinks import BATCH_COL


class ArrivalClock:
    """The latest arrival of each feed, stored under ``folder`` with every batch."""

    def __init__(self, spark: SparkSession, folder: str, feeds: tuple[str, ...]):
        self.spark, self.folder, self.feeds = spark, folder, feeds
        self.schema = f"{BATCH_COL} long, " + ", ".join(f"{feed} timestamp_ntz" for feed in feeds)

    def read(self, before: int | None = None) -> dict[str, dt.datetime | None]:
        """Latest arrivals in all batches, or in those before a batch; none is null."""
        if before == 0:
            return dict.fromkeys(self.feeds)
        seen = self.spark.read.schema(self.schema).parquet(os.path.join(self.folder, "*"))
        if before is not None:
            seen = seen.filter(F.col(BATCH_COL) < before)
        return seen.agg(*(F.max(feed).alias(feed) for feed in self.feeds)).first().asDict()

    def advance(self, events: DataFrame, batch_id: int) -> tuple[dict[str, dt.datetime | None], dict[str, dt.datetime | None]]:
        """Adds a batch of events with ``feed`` and ``arrival``; returns the latest arrivals before and with it.

        A batch without rows changes nothing. Two files take turns, so that
        the clock of the batch before survives a crash.
        """
        before = self.read(batch_id)
        seen = events.agg(*(F.max(F.when(F.col("feed") == feed, F.col("arrival"))).alias(feed) for feed in self.feeds)).first()
        now = {feed: max(filter(None, (before[feed], seen[feed])), default=None) for feed in self.feeds}
        row = self.spark.createDataFrame([(batch_id, *now.values())], self.schema)
        row.coalesce(1).write.mode("overwrite").parquet(os.path.join(self.folder, str(batch_id % 2)))
        return before, now
