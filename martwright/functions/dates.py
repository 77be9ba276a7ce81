"""Date and timestamp_ntz expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    day,
    expr,
    hour,
    lit,
    make_timestamp_ntz,
    month,
    substring,
    trunc,
    when,
    year,
)

MICROS_PER_HOUR = 3_600_000_000


def iso_date(text: Column | str) -> Column:
    """Parse a leading YYYY-MM-DD as a date. Return null for other formats and invalid dates."""
    date_prefix = substring(text, 1, 10)
    return when(
        date_prefix.rlike("^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"),
        date_prefix.try_cast("date"),
    )


def month_start(date: Column | str) -> Column:
    return trunc(date, "month")


def hour_start(moment: Column | str) -> Column:
    """Truncate a timestamp_ntz to the hour. Avoids `date_trunc`, which is affected by the session time zone and DST."""
    parts = (year(moment), month(moment), day(moment), hour(moment))
    return make_timestamp_ntz(*parts, lit(0), lit(0))


def epoch_micros(moment: Column | str) -> Column:
    """Convert a timestamp_ntz to Unix epoch microseconds. Avoids `timestamp_diff`, which uses the session time zone."""
    elapsed = (col(moment) if isinstance(moment, str) else moment) - expr(
        "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
    )
    return (elapsed.cast("decimal(19,6)") * 1_000_000).cast("bigint")


def hours_interval(hours: int) -> Column:
    return expr(f"INTERVAL {hours:d} HOURS")
