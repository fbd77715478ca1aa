"""Column expressions that parse cron fields into the values they match."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_position,
    coalesce,
    flatten,
    get,
    least,
    lit,
    sequence,
    size,
    split,
    transform,
    trim,
    try_element_at,
    upper,
    when,
)


@dataclass(frozen=True)
class CronField:
    """A field of a cron expression, with its valid range and optional value aliases."""

    name: str
    low: int
    high: int
    value_names: tuple[str, ...] = ()
    takes_question_mark: bool = False

    def values(self, text: Column) -> Column:
        """Expand the field's text into the distinct values it matches, or null if it is unsupported.

        Supports a comma-separated list of ``*``, ``a``, ``a-b``, ``a/n`` and ``*/n``.
        """
        value_pattern = "(?:" + "|".join(("[0-9]+", *self.value_names)) + ")"
        item_pattern = (
            rf"(?:{value_pattern}-{value_pattern}|(?:\*|{value_pattern})(?:/[0-9]+)?)"
        )
        expanded_values = array_distinct(
            flatten(transform(split(text, ","), self._item_values))
        )
        return when(
            text.isin("*", "?") if self.takes_question_mark else text == "*",
            sequence(lit(self.low), lit(self.high)),
        ).when(
            text.rlike(rf"(?i)\A{item_pattern}(?:,{item_pattern})*+\z"), expanded_values
        )

    def _item_values(self, item: Column) -> Column:
        tokens = split(item, "[-/]")
        first_token = get(tokens, 0)
        last_token = try_element_at(tokens, lit(-1))
        start = when(first_token == "*", self.low).otherwise(self._number(first_token))
        end = when(item.rlike("[*/]"), self.high).otherwise(self._number(last_token))
        # A step larger than the field's range matches only the start value, even if it overflows an int.
        step = when(
            item.contains("/"), least(last_token.try_cast("int"), lit(self.high + 1))
        ).otherwise(1)
        in_range = (
            (start >= self.low) & (start <= end) & (end <= self.high) & (step > 0)
        )
        return when(in_range, sequence(start, end, step))

    def _number(self, token: Column) -> Column:
        number = token.try_cast("int")
        if not self.value_names:
            return number
        names = split(lit(" ".join(self.value_names)), " ")
        return coalesce(number, array_position(names, upper(token)).cast("int"))


MONTH_NAMES = (
    "JAN",
    "FEB",
    "MAR",
    "APR",
    "MAY",
    "JUN",
    "JUL",
    "AUG",
    "SEP",
    "OCT",
    "NOV",
    "DEC",
)
WEEKDAY_NAMES = ("SUN", "MON", "TUE", "WED", "THU", "FRI", "SAT")

CRON_FIELDS = (
    CronField("seconds", 0, 59),
    CronField("minutes", 0, 59),
    CronField("hours", 0, 23),
    CronField("days", 1, 31, takes_question_mark=True),
    CronField("months", 1, 12, MONTH_NAMES),
    CronField("weekdays", 1, 7, WEEKDAY_NAMES, takes_question_mark=True),
    CronField("years", 1970, 2099),
)


def split_cron_fields(expression: Column) -> Column:
    """Split a cron expression into seven fields, defaulting the year to ``*``. Null unless it has six or seven."""
    fields = split(trim(expression), " +")
    return when(size(fields) == 7, fields).when(
        size(fields) == 6, array_append(fields, "*")
    )
