"""Command-line backfills: ``python -m meterqa validate-range --tables DIR --store DIR ...``.

Run it with ``spark-submit`` (or plain ``python`` for a local session). The
store is any folder the cluster shares; set ``spark.checkpoint.dir`` to a
shared folder as well.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from meterqa.jobs.standard import new_run_dir
from meterqa.plans import backfill as b
from meterqa.rules import COMPLETE_COUNTS, SUCCESS_MESSAGE, SUCCESS_STATUS, ValidationRules
from meterqa.sources.tables import read_tables


def parse_args(argv: list[str]) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="python -m meterqa", description=__doc__.splitlines()[0])
    parser.add_argument("command", choices=["validate-range", "validate-day", "day-tables"])
    parser.add_argument("--tables", required=True, help="folder holding meter_master, hes_readings and mdm_readings")
    parser.add_argument("--store", required=True, help="output folder (day-partitioned outputs or per-day tables)")
    parser.add_argument("--start", required=True, help="first day, yyyy-MM-dd or yyyyMMdd")
    parser.add_argument("--end", help="last day (validate-range and day-tables; defaults to --start)")
    parser.add_argument("--entry-type", required=True, help="registry entry type of the meters to validate")
    parser.add_argument("--success-status", default=SUCCESS_STATUS)
    parser.add_argument("--success-message", default=SUCCESS_MESSAGE)
    parser.add_argument("--complete-counts", default=",".join(str(c) for c in COMPLETE_COUNTS))
    return parser.parse_args(argv)


def main(argv: list[str] | None = None) -> list[tuple]:
    """Run one backfill and print its summary; returns the summary rows."""
    args = parse_args(sys.argv[1:] if argv is None else argv)
    rules = ValidationRules(
        entry_type=args.entry_type,
        success_status=args.success_status,
        success_message=args.success_message,
        complete_counts=tuple(int(c) for c in args.complete_counts.split(",")),
    )
    spark = SparkSession.builder.appName(f"meterqa {args.command}").getOrCreate()
    tables = read_tables(spark, args.tables)
    end = args.end or args.start
    if args.command == "validate-day":
        summary = b.validate_day(spark, tables, args.start, rules, b.OutputStore(args.store))
    elif args.command == "validate-range":
        summary = b.validate_range(spark, tables, args.start, end, rules, b.OutputStore(args.store))
    else:
        summary = b.validate_range_day_tables(spark, tables, args.start, end, rules, args.store, new_run_dir(spark, "day-tables-staging"))
    rows = [tuple(r) for r in summary.orderBy(*summary.columns[:2]).collect()]
    for row in rows:
        print("\t".join(str(x) for x in row))
    return rows


if __name__ == "__main__":
    main()
