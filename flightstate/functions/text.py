"""Normalization of callsigns and other feed text."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    lit,
    ltrim,
    substring,
    translate,
    trim,
    when,
)

from flightstate.functions import ColumnOrName, as_column

# Unicode whitespace characters.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode whitespace. Spaces are removed first with the much faster `trim`."""
    return btrim(trim(text), lit(WHITE_SPACE))


def null_if_empty(text: ColumnOrName) -> Column:
    """Convert empty strings to null."""
    return when(as_column(text) != "", as_column(text))


def ascii_upper(text: ColumnOrName) -> Column:
    """Uppercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, ascii_lowercase, ascii_uppercase)


def clean_callsign(callsign: ColumnOrName, blank_to_null: bool = False) -> Column:
    """Strip surrounding whitespace from a callsign; null if the input is null or empty.

    A whitespace-only callsign becomes an empty string, as in feed ingestion, or null with `blank_to_null`,
    as in page ingestion.
    """
    return (
        null_if_empty(strip(callsign))
        if blank_to_null
        else strip(null_if_empty(callsign))
    )


def standard_callsign(callsign: ColumnOrName = "callsign") -> Column:
    """Normalize a callsign to its canonical form: trimmed, uppercase, and null if blank."""
    # Fast path: most callsigns only need spaces trimmed, which is several times cheaper than full normalization.
    trimmed = trim(callsign)
    cleaned = ascii_upper(clean_callsign(callsign, blank_to_null=True))
    return when(trimmed.rlike(r"^[A-Z0-9]+\z"), trimmed).otherwise(cleaned)


def callsign_key(callsign: ColumnOrName = "callsign") -> Column:
    """Return the normalized callsign for use in a flight key, or an empty string if it is missing."""
    return coalesce(standard_callsign(callsign), lit(""))


def airline(callsign: ColumnOrName = "callsign") -> Column:
    """Extract the uppercase airline code from a callsign; null unless it starts with three letters."""
    code = substring(ltrim(callsign), 1, 3)
    return when(code.rlike("[A-Za-z]{3}"), ascii_upper(code))
