import itertools
import random
import re
from datetime import date, datetime, timedelta
from storekeep.plans.scheduler.schedules import cron_fire_times

FIRST_DAY = date(2024, 4, 1)
FIELD_RANGES = [(0, 59), (0, 59), (0, 23), (1, 31), (1, 12), (1, 7), (1970, 2099)]
FIELD_ALIASES = {
    4: "jan feb mar apr may jun jul aug sep oct nov dec".split(),
    5: "sun mon tue wed thu fri sat".split(),
}
UNSUPPORTED = (False, None, None, None)


def expand_cron_item(item: str, field_index: int) -> range:
    low, high = FIELD_RANGES[field_index]

    def parse_value(token: str) -> int:
        value = (
            int(token)
            if re.fullmatch("[0-9]+", token)
            else FIELD_ALIASES.get(field_index, []).index(token.lower()) + 1
        )
        if not low <= value <= high:
            raise ValueError(token)
        return value

    if item == "*":
        return range(low, high + 1)
    if step_match := re.fullmatch("([^/]+)/([0-9]+)", item):
        return range(
            low if step_match[1] == "*" else parse_value(step_match[1]),
            high + 1,
            int(step_match[2]),
        )
    first, dash, last = item.partition("-")
    if values := range(parse_value(first), parse_value(last if dash else first) + 1):
        return values
    raise ValueError(item)


def enumerate_fires(expression: str) -> tuple:
    fields = expression.split()
    if len(fields) not in (6, 7):
        return UNSUPPORTED
    fields = [
        "*" if field == "?" and i in (3, 5) else field
        for i, field in enumerate([*fields, "*"][:7])
    ]
    try:
        field_values = [
            {v for item in field.split(",") for v in expand_cron_item(item, i)}
            for i, field in enumerate(fields)
        ]
    except ValueError:
        return UNSUPPORTED
    seconds, minutes, hours, days, months, weekdays, years = field_values
    fire_times = [
        datetime(day.year, day.month, day.day, *time)
        for day in (FIRST_DAY + timedelta(offset) for offset in range(7))
        if day.day in days
        and day.month in months
        and day.year in years
        and day.isoweekday() % 7 + 1 in weekdays
        for time in itertools.product(hours, minutes, seconds)
    ]
    return (
        True,
        len(fire_times),
        min(fire_times, default=None),
        max(fire_times, default=None),
    )


def test_cron_fire_times_match_brute_force(spark, sample_dir):
    rows = cron_fire_times(spark, sample_dir).collect()
    assert {row.supported for row in rows} == {True, False}
    assert [tuple(row[3:]) for row in rows] == [
        enumerate_fires(row.cron_expression) for row in rows
    ]
