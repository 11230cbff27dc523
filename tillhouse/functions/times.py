"""Date and time expressions for UTC TIMESTAMP_NTZ values, independent of the session time zone."""

from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions import ColumnOrName, as_column
from tillhouse.schemas.declare import TIMESTAMP

WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)


def moment(value: date | datetime) -> Column:
    """Return a TIMESTAMP_NTZ literal. A date is interpreted as midnight."""
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


@dataclass(frozen=True)
class DateRange:
    """An inclusive range of dates from ``first`` to ``last``."""

    first: date
    last: date

    @property
    def day_count(self) -> int:
        return max((self.last - self.first).days + 1, 0)

    def covers(self, timestamp: ColumnOrName) -> Column:
        """Return a range predicate on the raw column, so that it can be pushed down to the scan."""
        col = as_column(timestamp)
        return (col >= moment(self.first)) & (
            col < moment(self.last + timedelta(days=1))
        )

    def days(self) -> Column:
        """Return an array of all dates in the range, empty if the range is reversed."""
        return F.slice(
            F.sequence(F.lit(self.first), F.lit(self.last)), 1, self.day_count
        )


def date_id(timestamp: ColumnOrName) -> Column:
    """Return the date as a yyyyMMdd integer."""
    date_col = F.to_date(timestamp)
    return F.year(date_col) * 10000 + F.month(date_col) * 100 + F.dayofmonth(date_col)


def month_id(timestamp: ColumnOrName) -> Column:
    """Return the month as a yyyyMM integer."""
    date_col = F.to_date(timestamp)
    return F.year(date_col) * 100 + F.month(date_col)


def month_label(timestamp: ColumnOrName) -> Column:
    """Format the month as yyyy-MM, which sorts chronologically as a string."""
    return F.date_format(F.to_date(timestamp), "yyyy-MM")


def weekday_name(timestamp: ColumnOrName) -> Column:
    """Return the full English weekday name."""
    return F.date_format(F.to_date(timestamp), "EEEE")


def day_of_week(date_col: ColumnOrName) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return F.dayofweek(date_col) - 1


def is_weekend(date_col: ColumnOrName) -> Column:
    """Return whether the date is a Saturday or Sunday."""
    return F.weekday(date_col) >= WEEKDAYS.index("Saturday")


def time_of_day(timestamp: ColumnOrName) -> Column:
    """Format the time as HH:mm:ss, dropping fractional seconds."""
    return F.substring(
        F.substring_index(as_column(timestamp).cast("string"), " ", -1), 1, 8
    )


def truncate_to_hour(timestamp: ColumnOrName) -> Column:
    """Truncate to the hour. Avoids ``date_trunc``, which depends on the session time zone."""
    return F.to_date(timestamp).cast(TIMESTAMP) + F.make_dt_interval(
        hours=F.hour(timestamp)
    )


def days_before(timestamp: ColumnOrName, as_of_date: date) -> Column:
    """Return calendar days from ``timestamp`` to ``as_of_date``, negative for later timestamps."""
    return F.datediff(F.lit(as_of_date), F.to_date(timestamp))


def whole_days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of complete 24-hour periods from ``start`` to ``end``."""
    return F.extract(F.lit("DAY"), as_column(end) - as_column(start))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds from ``start`` to ``end``, with microsecond precision."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)")


def epoch_seconds(timestamp: ColumnOrName) -> Column:
    """Return the seconds since the Unix epoch, with microsecond precision."""
    return seconds_between(moment(date(1970, 1, 1)), timestamp)


def from_epoch_seconds(seconds: ColumnOrName) -> Column:
    """Convert seconds since the Unix epoch to a timestamp; the inverse of ``epoch_seconds``."""
    return moment(date(1970, 1, 1)) + F.make_dt_interval(secs=as_column(seconds))


def time_fields(timestamp: ColumnOrName) -> dict[str, Column]:
    """Return the time dimension columns used to group sales."""
    return {
        "sale_date": F.to_date(timestamp),
        "month": month_label(timestamp),
        "weekday": weekday_name(timestamp),
        "hour": F.hour(timestamp),
    }
