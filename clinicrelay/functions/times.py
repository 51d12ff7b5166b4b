"""Date and timestamp helpers. Values are timezone-naive, so the session time zone has no effect."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from clinicrelay.functions.text import padded_pattern

# yyyy-MM-dd HH:mm:ss from year 1 onwards. Allows days up to 31 in any month, and 24:00:00.
_HEADER_TIME = padded_pattern(
    r"(?!0000)\d{4}-(0[1-9]|1[0-2])-(0[1-9]|[12]\d|3[01])"
    r" (([01]\d|2[0-3]):[0-5]\d:[0-5]\d|24:00:00)"
)
_LEADING_DATE = r"\A(19|20)\d\d-\d\d-\d\d"


def timestamp_ntz_literal(value: datetime) -> Column:
    """Convert a datetime to a ``timestamp_ntz`` literal."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def hours_interval(hours: Column | int) -> Column:
    """Return an interval of the given number of whole hours."""
    return F.make_dt_interval(hours=F.lit(hours))


def parse_header_time(text: Column | str) -> Column:
    """Parse a header timestamp, ignoring padding. Return null if it is missing or malformed.

    Days past the end of the month are clamped to its last day, and 24:00:00 rolls over to the next
    day. Spark's parser rejects both, so the timestamp is built from its components.
    """
    start = F.instr(text, "-") - 4

    def extract_int(offset: int, width: int = 2) -> Column:
        return F.substring(text, start + offset, width).try_cast("int")

    month = F.substring(text, start, 7).try_cast("date")
    day = F.least(F.date_add(month, extract_int(8) - 1), F.last_day(month))
    time_of_day = F.make_dt_interval(
        hours=extract_int(11), mins=extract_int(14), secs=extract_int(17)
    )
    return F.when(
        F.rlike(text, F.lit(_HEADER_TIME)), day.cast("timestamp_ntz") + time_of_day
    )


def parse_leading_date(text: Column | str) -> Column:
    """Parse a leading yyyy-MM-dd date. Return null unless it is a valid date from 1900 to 2099."""
    return F.when(
        F.rlike(text, F.lit(_LEADING_DATE)), F.substring(text, 1, 10).try_cast("date")
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in seconds, rounded down."""
    return F.floor((end - start).cast("decimal(20,6)")).cast("bigint")


def hours_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in hours, rounded down."""
    return F.floor(seconds_between(start, end) / 3600)


def month_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp or date to the first day of its month."""
    return F.trunc(F.to_date(timestamp), "month")


def time_bucket_start(timestamp: Column | str, bucket_minutes: int) -> Column:
    """Round a timestamp down to a multiple of ``bucket_minutes`` within its hour."""
    minute = F.minute(timestamp)
    time_of_day = F.make_dt_interval(
        hours=F.hour(timestamp), mins=minute - minute % bucket_minutes
    )
    return F.to_date(timestamp).cast("timestamp_ntz") + time_of_day


def utc_time(timestamp: Column | str) -> Column:
    """Convert a timezone-aware timestamp to a ``timestamp_ntz`` in UTC."""
    microsecond = F.expr("INTERVAL '0.000001' SECOND")
    return timestamp_ntz_literal(datetime(1970, 1, 1)) + microsecond * F.unix_micros(
        timestamp
    )


def epoch_millis(timestamp_col: str) -> Column:
    """Convert a ``timestamp_ntz`` in UTC to milliseconds since the Unix epoch, rounded down."""
    seconds = (F.col(timestamp_col) - timestamp_ntz_literal(datetime(1970, 1, 1))).cast(
        "decimal(20,6)"
    )
    return F.floor(seconds * 1000).cast("bigint")
