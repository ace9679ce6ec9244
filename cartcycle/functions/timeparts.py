"""UTC calendar parts of timestamps.

Everything is computed from the instant (microseconds since the epoch), so the
results do not depend on the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_MINUTE = 60_000_000


def utc_day(ts: Column) -> Column:
    """Days since 1970-01-01 of the UTC date of ``ts`` (an int)."""
    return F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int")


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of ``ts``."""
    return F.date_from_unix_date(utc_day(ts))


def utc_hour(ts: Column) -> Column:
    """Hour of day 0 to 23 in UTC; NULL for a NULL time."""
    return F.pmod(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_HOUR)), F.lit(24)).cast("int")


def utc_minute(ts: Column) -> Column:
    return F.pmod(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_MINUTE)), F.lit(60)).cast("int")


def is_weekend(ts: Column) -> Column:
    """1 when the UTC date is a Saturday or Sunday, else 0 (also for NULL).

    1970-01-01 was a Thursday, so (day + 3) mod 7 numbers Monday as 0 and
    Saturday and Sunday as 5 and 6.
    """
    weekday = F.pmod(utc_day(ts) + F.lit(3), F.lit(7))
    return F.when(weekday >= 5, F.lit(1)).otherwise(F.lit(0))


def day_diff(later: Column, earlier: Column) -> Column:
    """Calendar days between the UTC dates of two times: 23:59 to 00:01 the next day is 1."""
    return utc_day(later) - utc_day(earlier)


def parse_feed_time(text: Column) -> Column:
    """Parse ``yyyy-MM-dd H:mm`` text as a UTC time; any other text gives NULL.

    The year has four digits, month and day two, the hour one or two, the minutes
    two, and nothing else may follow. Impossible dates and times give NULL.
    """
    clock = F.substring(text, 12, 5)

    def number(part: Column) -> Column:
        return part.try_cast("int")

    return F.when(
        text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{1,2}:[0-9]{2}\z"),
        F.try_make_timestamp(
            number(F.substring(text, 1, 4)),
            number(F.substring(text, 6, 2)),
            number(F.substring(text, 9, 2)),
            number(F.substring_index(clock, ":", 1)),
            number(F.substring_index(clock, ":", -1)),
            F.lit(0),
            F.lit("UTC"),
        ),
    )


def format_feed_time(ts: Column) -> Column:
    """Write a time as ``yyyy-MM-dd H:mm`` in UTC (hour without a leading zero)."""
    return F.when(
        ts.isNotNull(),
        F.concat(
            F.date_format(utc_date(ts), "yyyy-MM-dd"),
            F.lit(" "),
            utc_hour(ts).cast("string"),
            F.lit(":"),
            F.lpad(utc_minute(ts).cast("string"), 2, "0"),
        ),
    )
