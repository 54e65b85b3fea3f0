import datetime as dt

import pytest

from meterqa.sources import jdbc


@pytest.mark.parametrize("n", [1, 7, 8, 200, 10_000])
def test_time_slices_cover_range_once(n):
    slices = jdbc.time_slices("2024-02-12", "2024-03-12", n)
    assert slices[0][0] == dt.datetime(2024, 2, 12)
    assert slices[-1][1] == dt.datetime(2024, 3, 13)
    for (a, b), (c, d) in zip(slices, slices[1:]):
        assert a < b == c < d
    assert len(slices) <= n


def test_every_instant_in_exactly_one_slice():
    slices = jdbc.time_slices("2024-02-28", "2024-03-01", 7)
    probe = dt.datetime(2024, 2, 28)
    while probe < dt.datetime(2024, 3, 2):
        assert sum(a <= probe < b for a, b in slices) == 1
        probe += dt.timedelta(minutes=17, seconds=3)


def test_predicates_are_quoted_and_typed():
    preds = jdbc.time_slice_predicates("meter_time", "2024-02-29", "2024-02-29", 2)
    assert preds == [
        "\"meter_time\" >= TIMESTAMP '2024-02-29 00:00:00' AND \"meter_time\" < TIMESTAMP '2024-02-29 12:00:00'",
        "\"meter_time\" >= TIMESTAMP '2024-02-29 12:00:00' AND \"meter_time\" < TIMESTAMP '2024-03-01 00:00:00'",
    ]
    assert jdbc.day_key_predicates("lp_date", ["2024-02-29", dt.date(2024, 2, 28), "20240229"]) == [
        "\"lp_date\" = '20240228'",
        "\"lp_date\" = '20240229'",
    ]
    assert jdbc.quote_identifier('bfd.blp_day"1') == '"bfd"."blp_day""1"'


def test_backwards_range_rejected():
    with pytest.raises(ValueError):
        jdbc.time_slices("2024-03-02", "2024-03-01", 4)
