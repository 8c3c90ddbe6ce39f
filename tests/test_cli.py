from datetime import date, datetime

from tidewater.__main__ import  parse_value
from tidewater.plans.validation import check_orphan_orders


def test_parse_values():
    assert parse_value("3") == 3
    assert parse_value("2025-03-01") == date(2025, 3, 1)
    assert parse_value("2025-06-14T17:00:00") == datetime(2025, 6, 14, 17, 0)
    assert parse_value("id % 10 = 0") == "id % 10 = 0"
