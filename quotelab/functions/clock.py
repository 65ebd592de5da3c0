"""Time arithmetic on epoch microseconds, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MILLISECOND = 1_000
SECOND = 1_000 * MILLISECOND
MINUTE = 60 * SECOND
DAY = 1_440 * MINUTE


def floor_div(value: Column, divisor: int) -> Column:
    """Divide and round toward negative infinity."""
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def utc_date(micros: Column) -> Column:
    return F.date_from_unix_date(floor_div(micros, DAY).cast("int"))


def bin_start(micros: Column, width: int) -> Column:
    """Round a timestamp down to the start of its bin. Bins restart at each UTC midnight."""
    if width <= 0:
        raise ValueError(f"the bin width must be above 0, not {width}")
    since_midnight = micros if DAY % width == 0 else F.pmod(micros, F.lit(DAY))
    return micros - F.pmod(since_midnight, F.lit(width))


def next_bin_start(micros: Column, width: int) -> Column:
    """Return the first bin start at or after a timestamp."""
    start = bin_start(micros, width)
    return F.when(start == micros, micros).otherwise(start + width)
