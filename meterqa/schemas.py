"""Schemas of the inputs and outputs."""

from __future__ import annotations

from pyspark.sql import types as T

METER_MASTER = T.StructType(
    [
        T.StructField("mtr_number", T.StringType()),
        T.StructField("record_status", T.IntegerType()),
        T.StructField("mtr_installed_date", T.DateType()),
        T.StructField("mtr_entry_type", T.StringType()),
        T.StructField("vendor_id", T.IntegerType()),
        T.StructField("feeder_code", T.StringType()),
        T.StructField("updated_at", T.TimestampNTZType()),
    ]
)

HES_READINGS = T.StructType(
    [
        T.StructField("meter_number", T.StringType()),
        T.StructField("meter_time", T.TimestampNTZType()),
        T.StructField("status", T.StringType()),
        T.StructField("status_message", T.StringType()),
        T.StructField("block_kwh", T.DoubleType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("source_file", T.StringType()),
    ]
)

MDM_READINGS = T.StructType(
    [
        T.StructField("mtr_number", T.StringType()),
        T.StructField("lp_date", T.StringType()),
        T.StructField("lp_time", T.TimestampNTZType()),
        T.StructField("block_kwh", T.DoubleType()),
        T.StructField("load_ts", T.TimestampNTZType()),
    ]
)

HES_VENDORS = T.StructType(
    [
        T.StructField("vendor_id", T.IntegerType()),
        T.StructField("vendor_code", T.StringType()),
        T.StructField("vendor_name", T.StringType()),
        T.StructField("hes_system", T.StringType()),
        T.StructField("default_cadence_min", T.IntegerType()),
        T.StructField("onboarded_date", T.DateType()),
        T.StructField("interval_ending", T.BooleanType()),
    ]
)

METER_ENTRY_TYPES = T.StructType(
    [
        T.StructField("entry_type_id", T.StringType()),
        T.StructField("type_name", T.StringType()),
        T.StructField("description", T.StringType()),
    ]
)

INPUTS = {
    "meter_master": METER_MASTER,
    "hes_readings": HES_READINGS,
    "mdm_readings": MDM_READINGS,
    "hes_vendors": HES_VENDORS,
    "meter_entry_types": METER_ENTRY_TYPES,
}

HES_COUNTS = T.StructType(
    [
        T.StructField("read_date", T.DateType()),
        T.StructField("mtr_number", T.StringType()),
        T.StructField("hes_cnt", T.LongType()),
    ]
)

MDM_COUNTS = T.StructType(
    [
        T.StructField("read_date", T.DateType()),
        T.StructField("mtr_number", T.StringType()),
        T.StructField("blp_cnt", T.LongType()),
    ]
)

EXCEPTIONS = T.StructType(
    [
        T.StructField("read_date", T.DateType()),
        T.StructField("mtr_number", T.StringType()),
        T.StructField("rn", T.LongType()),
    ]
)

RUN_SUMMARY = T.StructType(
    [
        T.StructField("read_date", T.DateType()),
        T.StructField("hes_rows", T.LongType()),
        T.StructField("mdm_rows", T.LongType()),
        T.StructField("exception_rows", T.LongType()),
    ]
)
