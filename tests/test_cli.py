import datetime as dt
import os

from meterqa.__main__ import main
from meterqa.jobs import standard as std


def test_cli_validate_day_and_range(spark, sf0001, scratch_dir):
    store = os.path.join(scratch_dir, "store")
    args = ["--tables", sf0001, "--store", store, "--entry-type", std.SMART_ENTRY_TYPE]
    day = main(["validate-day", "--start", "20240229", *args])
    assert len(day) == 1 and day[0][0] == dt.date(2024, 2, 29)
    rng = main(["validate-range", "--start", "2024-02-28", "--end", "2024-03-01", *args])
    assert [r[0] for r in rng] == [dt.date(2024, 2, 28), dt.date(2024, 2, 29), dt.date(2024, 3, 1)]
    assert rng[1] == day[0]
    tables = main(["day-tables", "--start", "2024-02-28", "--end", "2024-03-01", "--tables", sf0001,
                   "--store", os.path.join(scratch_dir, "t"), "--entry-type", std.SMART_ENTRY_TYPE])
    assert len(tables) == 9
