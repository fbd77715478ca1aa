"""Strict number parsing and exact arithmetic."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, lit, try_divide, try_mod, when


def whole_number(text: Column) -> Column:
    """Parse ASCII digits with an optional minus sign as a bigint. Returns null for other input or on overflow.

    A plain cast would also accept surrounding whitespace and a plus sign.
    """
    return when(text.rlike(r"\A-?[0-9]+\z"), text.try_cast("bigint"))


def parse_unsigned_int(text: Column, max_digits: int | None = None) -> Column:
    """Parse up to ``max_digits`` ASCII digits as a bigint. Returns null for other input or on overflow."""
    return when(
        text.rlike(rf"\A[0-9]{{1,{max_digits or ''}}}\z"), text.try_cast("bigint")
    )


def integer_divide(dividend: Column, divisor: int) -> Column:
    """Divide integers, truncating toward zero, without converting to floating point."""
    return call_function("div", dividend, lit(divisor))


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` to four decimal places, or 0 if ``denominator`` is 0.

    Rounds half away from zero using integer arithmetic, because doubles misround ties such as 3 / 160 = 0.01875.
    """
    abs_num = F.abs(numerator.cast("decimal(19,0)"))
    abs_denom = F.abs(denominator.cast("decimal(19,0)"))
    dividend = abs_num * 20_000 + abs_denom
    divisor = abs_denom * 2
    ten_thousandths = try_divide(dividend - try_mod(dividend, divisor), divisor).cast(
        "decimal(24,0)"
    )
    signed_scale = when(
        (numerator < 0) == (denominator < 0), Decimal("0.0001")
    ).otherwise(Decimal("-0.0001"))
    return when(denominator == 0, Decimal("0.0000")).otherwise(
        ten_thousandths * signed_scale
    )
