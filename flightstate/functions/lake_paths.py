"""Helpers for the data lake path layout, `bucket/YYYY/MM/DD/HH/name`, partitioned by UTC upload time."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    translate,
    unix_date,
    when,
)

from flightstate.functions.clock import HOUR, slot_start, format_utc_timestamp

# Capture groups: date and hour.
DATED_PATH_PATTERN = r"^[^/]+/((?!0000)\d{4}/\d\d/\d\d)/([01]\d|2[0-3])/[^/]+\z"
# Same capture groups, but matches any object under a date prefix. The hour is optional.
DATE_PREFIX_PATTERN = r"^[^/]+/((?!0000)\d{4}/\d\d/\d\d)/(?:([01]\d|2[0-3])/)?"

# Escape rules for file names read by Spark: (character, pattern, replacement).
# Spark skips names that start with a dot or an underscore, and parses a colon as a URI scheme separator.
PATH_ESCAPES = (
    ("%", "%", "%25"),
    (":", ":", "%3A"),
    (".", r"(?<![^/])\.", "%2E"),
    ("_", "(?<![^/])_", "%5F"),
)


def folder_date(pattern: str = DATED_PATH_PATTERN) -> Column:
    """Parse the partition date from `object_path`; null if the path does not match or the date is invalid."""
    return translate(regexp_extract("object_path", pattern, 1), "/", "-").try_cast(
        "date"
    )


def parse_partition_hour(pattern: str = DATED_PATH_PATTERN) -> Column:
    """Parse the partition hour from `object_path`; null if the path does not match or the date or hour is invalid."""
    return when(
        folder_date(pattern).isNotNull(),
        regexp_extract("object_path", pattern, 2).try_cast("int"),
    )


def folder_time() -> Column:
    """Return the start time of the hourly partition in `object_path`."""
    return slot_start(unix_date(folder_date()) * 24 + parse_partition_hour(), HOUR)


def is_poll_file() -> Column:
    """Check whether `object_path` points to a JSON file in a valid hourly partition."""
    return col("object_path").endswith(".json") & folder_date().isNotNull()


def build_poll_path(collector_id: Column, fetched_at: Column) -> Column:
    """Build the object path for a collector's poll: `feed-<collector>/YYYY/MM/DD/HH/flights_MMSS.json`."""
    dated_path = regexp_replace(
        format_utc_timestamp(fetched_at),
        r"(.+)-(..)-(..) (..):(..):(..)",
        "$1/$2/$3/$4/flights_$5$6",
    )
    return concat(
        lit("feed-"), collector_id.cast("string"), lit("/"), dated_path, lit(".json")
    )


def to_file_path(object_path: Column) -> Column:
    """Escape an object path into a relative file path, preventing path traversal via `..`."""
    for _, pattern, replacement in PATH_ESCAPES:
        object_path = regexp_replace(object_path, pattern, replacement)
    return object_path


def to_object_path(file_path: Column) -> Column:
    """Unescape a file path into its object path. Inverse of `to_file_path`."""
    for character, _, replacement in reversed(PATH_ESCAPES):
        file_path = replace(file_path, lit(replacement), lit(character))
    return file_path
