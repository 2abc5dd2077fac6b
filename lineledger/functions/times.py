"""Order-time parsing and calendar keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# month/day/year hour:minute with 1-2 digit month, day and hour.
TIME_TEXT_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}$"
TIME_FORMAT = "M/d/yyyy H:mm"


def parse_timestamp(text: Column) -> Column:
    """Parse 'M/d/yyyy H:mm' (zero padding allowed); anything else, or an impossible date, gives NULL."""
    return F.when(text.rlike(TIME_TEXT_PATTERN), F.try_to_timestamp(text, F.lit(TIME_FORMAT)))


def date_key(d: Column, as_type: str = "int") -> Column:
    """Date to yyyyMMdd integer; NULL stays NULL."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast(as_type)
