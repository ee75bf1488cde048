"""Timestamp expressions that use UTC regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def time_bucket(moment: Column | str, seconds: int) -> Column:
    """Return the number of whole intervals of length ``seconds`` between the Unix epoch and ``moment``."""
    return F.floor(F.unix_seconds(moment) / seconds)


def utc_date(moment: Column | str) -> Column:
    return F.date_from_unix_date(time_bucket(moment, DAY).cast("int"))


def format_utc_timestamp(moment: Column | str) -> Column:
    """Format a timestamp as ``YYYYMMDD_HHMMSS``, the format used in export file names."""
    day_seconds = F.pmod(F.unix_seconds(moment), DAY)
    hhmmss = (
        F.floor(day_seconds / HOUR) * 10_000
        + F.floor(day_seconds % HOUR / MINUTE) * 100
        + day_seconds % MINUTE
    )
    yyyymmdd = F.translate(utc_date(moment).cast("string"), "-", "")
    return F.concat_ws("_", yyyymmdd, F.lpad(hhmmss.cast("string"), 6, "0"))


def parse_utc(text: Column, millis: Column | int = 0) -> Column:
    """Parse ``YYYY-MM-DD HH:MM:SS`` as UTC and add ``millis``. Invalid timestamps become null."""
    # Casting to timestamp_ntz is several times faster than parsing a time zone for each value.
    epoch_seconds = F.unix_timestamp(text.try_cast("timestamp_ntz"))
    return F.when(
        ~text.startswith("0000"), F.timestamp_millis(epoch_seconds * 1000 + millis)
    )
