"""Time in UTC. Everything works on epoch microseconds, so the session's time zone never matters."""

from collections.abc import Collection
from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    collect_set,
    concat,
    date_from_unix_date,
    lit,
    lpad,
    overlay,
    pmod,
    regexp_extract,
    sort_array,
    timestamp_add,
    timestamp_micros,
    timestamp_seconds,
    trunc,
    unix_micros,
)

from flightstate.functions import ColumnOrName, as_column

MICROS_PER_SECOND = 1_000_000
MINUTE, HOUR, DAY = 60, 3600, 86400
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)

# Groups: the date with as much of the time of day as is given, and the offset.
ISO_8601 = r"^(\d{4}-\d\d-\d\d(?:[T ]\d\d:\d\d(?::\d\d(?:\.\d+)?)?|\z))(Z|[+-]\d\d(?::?\d\d)?|)\z"


def as_utc(moment: datetime | date) -> datetime:
    """A moment on the UTC clock. One without a zone is UTC already, and a date stands for its midnight."""
    if not isinstance(moment, datetime):
        moment = datetime.combine(moment, time())
    return (
        moment.astimezone(timezone.utc)
        if moment.tzinfo
        else moment.replace(tzinfo=timezone.utc)
    )


def timestamp_literal(moment: datetime | date) -> Column:
    """A timestamp literal for `as_utc(moment)`."""
    return timestamp_micros(lit((as_utc(moment) - EPOCH) // timedelta(microseconds=1)))


def get_min_timestamp(rows: DataFrame, moment: ColumnOrName) -> datetime:
    """The earliest value of a timestamp column, or the epoch without any. Runs a job."""
    return EPOCH + timedelta(
        microseconds=rows.agg(unix_micros(F.min(moment))).first()[0] or 0
    )


def get_max_timestamp(rows: DataFrame, moment: ColumnOrName) -> datetime:
    """The latest value of a timestamp column, or the epoch without any. Runs a job."""
    return EPOCH + timedelta(
        microseconds=rows.agg(unix_micros(F.max(moment))).first()[0] or 0
    )


def get_distinct_dates(rows: DataFrame, moment: ColumnOrName) -> list[date]:
    """The UTC dates on which a timestamp column has values, oldest first. Runs a job."""
    return rows.agg(sort_array(collect_set(utc_date(moment)))).first()[0]


def is_on_dates(moment: str, days: Collection[date]) -> Column:
    """Whether a moment lies on one of these UTC dates. The range that they span reaches the scan."""
    in_span = (col(moment) >= timestamp_literal(min(days))) & (
        col(moment) < add_seconds(timestamp_literal(max(days)), DAY)
    )
    return in_span & utc_date(moment).isin(*days)


def floor_div(number: Column, divisor: int) -> Column:
    """Exact integer division towards minus infinity."""
    return call_function("div", number, lit(divisor)) - (number % divisor < 0).cast(
        "int"
    )


def slot(moment: ColumnOrName, seconds: float) -> Column:
    """The number of the period that holds a moment, for periods of equal length since the epoch."""
    return floor_div(unix_micros(moment), int(seconds * MICROS_PER_SECOND))


def slot_start(number: ColumnOrName, seconds: int) -> Column:
    """The moment at which the `slot` of this number begins."""
    return timestamp_seconds(as_column(number).cast("bigint") * seconds)


def hour_start(moment: ColumnOrName) -> Column:
    """The start of the hour that holds a moment."""
    return slot_start(slot(moment, HOUR), HOUR)


def utc_date(moment: ColumnOrName) -> Column:
    """A moment's date in UTC."""
    return date_from_unix_date(slot(moment, DAY).cast("int"))


def utc_hour(moment: ColumnOrName) -> Column:
    """A moment's hour in UTC, from 0 to 23."""
    return pmod(slot(moment, HOUR), lit(24)).cast("int")


def week_start(day: ColumnOrName) -> Column:
    """The Monday on or before a date."""
    return trunc(day, "week")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Seconds from start to end, with fractions."""
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_SECOND


def add_seconds(moment: ColumnOrName, seconds: int) -> Column:
    """The moment that many seconds later."""
    return timestamp_micros(unix_micros(moment) + seconds * MICROS_PER_SECOND)


def parse_iso(text: ColumnOrName) -> Column:
    """The instant that ISO 8601 text names, in UTC if it has no offset; null for any other text."""
    local = regexp_extract(text, ISO_8601, 1)
    offset = regexp_extract(text, ISO_8601, 2)
    whole = overlay(lit("0000-00-00T00:00:00"), local, 1)
    return concat(whole, overlay(lit("Z"), offset, 1)).try_cast("timestamp")


def format_utc_timestamp(moment: ColumnOrName) -> Column:
    """'YYYY-MM-DD HH:MM:SS' on the UTC clock."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_add("SECOND", slot(moment, 1), epoch).cast("string")


def format_iso(moment: ColumnOrName) -> Column:
    """ISO 8601 text with microseconds and the offset +00:00."""
    fraction = lpad(
        pmod(unix_micros(moment), lit(MICROS_PER_SECOND)).cast("string"), 6, "0"
    )
    return concat(
        overlay(format_utc_timestamp(moment), lit("T"), 11),
        lit("."),
        fraction,
        lit("+00:00"),
    )
