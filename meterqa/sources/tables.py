"""Parquet tables of a meter-data store, one dataset per table."""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from meterqa.schemas import INPUTS

TABLE_NAMES = ("meter_master", "hes_readings", "mdm_readings", "hes_vendors", "meter_entry_types")


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root`` (a file or a folder of files)."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str, infer_schema: bool = False) -> DataFrame:
    """Read one table lazily; filters and projections reach the scan.

    Known tables are read with their declared schema, which skips schema
    inference from file footers (a driver round trip per table).
    """
    reader = spark.read
    if name in INPUTS and not infer_schema:
        reader = reader.schema(INPUTS[name])
    return reader.parquet(table_path(root, name))


@dataclass(frozen=True)
class MeterTables:
    """The registry, both feeds and the two lookups, as lazy DataFrames."""

    meter_master: DataFrame
    hes_readings: DataFrame
    mdm_readings: DataFrame
    hes_vendors: DataFrame | None = None
    meter_entry_types: DataFrame | None = None


class TablesFolder:
    """The tables under one folder, each opened on first use."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def _open(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @cached_property
    def meter_master(self) -> DataFrame:
        return self._open("meter_master")

    @cached_property
    def hes_readings(self) -> DataFrame:
        return self._open("hes_readings")

    @cached_property
    def mdm_readings(self) -> DataFrame:
        return self._open("mdm_readings")

    @cached_property
    def hes_vendors(self) -> DataFrame:
        return self._open("hes_vendors")

    @cached_property
    def meter_entry_types(self) -> DataFrame:
        return self._open("meter_entry_types")


def read_tables(spark: SparkSession, root: str) -> TablesFolder:
    """The tables under ``root``, opened lazily with their declared schemas."""
    return TablesFolder(spark, root)
