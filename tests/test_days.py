from datetime import date

import pytest

from coread.days import Days


def test_range_includes_end_date():
    assert list(Days.ending(date(2019, 3, 1), "3")) == [
        date(2019, 2, 27),
        date(2019, 2, 28),
        date(2019, 3, 1),
    ]


@pytest.mark.parametrize("count", [0, -2, "-2", "x", "", "2.5", " 3"])
def test_range_is_empty_when_count_is_not_a_positive_integer(count):
    assert list(Days.ending(date(2019, 3, 1), count)) == []


@pytest.mark.parametrize("length", [0, 1, 2, 3, 10])
def test_split_covers_each_day_exactly_once(length):
    days = Days.ending(date(2020, 3, 1), length)
    assert [day for subrange in days.split(3) for day in subrange] == list(days)


def test_preceding_range_ends_one_day_before_start_date():
    assert Days(date(2019, 1, 1), date(2019, 1, 7)).before(2) == Days(
        date(2018, 12, 30), date(2018, 12, 31)
    )
