"""Settings of the standard validation run.

These mirror the constants an operator would set for a backfill: the
validated range, the entry type of smart meters and the success markers.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import SparkSession

from meterqa.rules import ValidationRules
from meterqa.sources.tables import MeterTables, read_tables

# Entry type id of smart meters in the registry.
SMART_ENTRY_TYPE = "3f9c2a71-5d0e-4b8a-9e62-0c1d7a4b58e3"

RULES = ValidationRules(entry_type=SMART_ENTRY_TYPE)

# Inclusive range of the standard backfill.
START = dt.date(2024, 2, 12)
END = dt.date(2024, 3, 12)


def tables(spark: SparkSession, tables_dir: str) -> MeterTables:
    return read_tables(spark, tables_dir)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from ``spark.checkpoint.dir``.

    Checkpoints and stored outputs of jobs go here; it must be reachable
    from every executor.
    """
    found = spark.sparkContext.getCheckpointDir()
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
        if found:
            spark.sparkContext.setCheckpointDir(found)
    if not found:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return found


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for one job run under the shared checkpoint folder."""
    base = shared_dir(spark)
    return os.path.join(base, "meterqa-runs", f"{label}-{uuid.uuid4().hex[:12]}")
