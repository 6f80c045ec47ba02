"""Label formatting for dashboard panels."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    format_number,
    format_string,
    lit,
    replace,
    when,
)


def share_label(key: Column, share: Column) -> Column:
    """Format `<key> – <percent>%` to one decimal place, or return null if the share is null.

    format_number() rounds half to even, matching chart legends; format_string() would round
    half up.
    """
    percent = replace(format_number(share * 100, 1), lit(","), lit(""))
    return concat(key, lit(" – "), percent, lit("%"))


def hour_range_label(hour_of_day: Column) -> Column:
    """Format an hour as `9:00 - 10:00`, without zero padding. The last hour ends at `24:00`."""
    label = format_string("%d:00 - %d:00", hour_of_day, hour_of_day + 1)
    return when(hour_of_day.isNotNull(), label)
