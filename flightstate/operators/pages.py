"""Extract flights from the tables of scraped traffic pages."""

from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    pandas_udf,
    posexplode,
    regexp_substr,
    size,
    struct,
    to_json,
    transform,
    when,
)

from flightstate.functions import evaluate_once
from flightstate.functions.clock import slot
from flightstate.functions.feed import to_vector
from flightstate.functions.text import clean_callsign, strip
from flightstate.primitives.markup import tokenize_html

# The fields of a flight's table row in cell order, and the patterns that extract their numeric values.
CELL_FIELDS = (
    "icao24",
    "callsign",
    "origin_country",
    "speed",
    "longitude",
    "latitude",
    "altitude",
)
COORDINATE_PATTERN = r"-?(?<!\d)\d++\.\d+"
ALTITUDE_PATTERN = r"\d+"

ROW_BOUNDARY_TAGS = ("tr", "thead", "tbody", "tfoot")


@dataclass
class _Cell:
    """A table cell, stored as a slice of the page's text fragments. An unclosed cell extends to the end of the page."""

    start: int
    end: int | None = None


@dataclass
class _Table:
    has_open_row: bool = False
    open_cell: _Cell | None = None


class _TableRowParser:
    """Extracts the leading cells of every table row, including rows of nested tables.

    As in a browser, a cell or row without an end tag is implicitly closed by the next one in the same table.
    """

    def __init__(self, html: str):
        self._texts: list[str] = []
        self._rows: list[list[_Cell]] = []
        self._open_rows: list[list[_Cell]] = []
        self._tables = [_Table()]
        for tag, is_end_tag, _, text in tokenize_html(html):
            self._follow(tag, is_end_tag)
            if text:
                self._texts.append(text)

    def full_rows(self) -> list[list[str]]:
        """Return the cell texts of each row that has a cell for every field in `CELL_FIELDS`."""
        complete_rows = (row for row in self._rows if len(row) == len(CELL_FIELDS))
        return [
            ["".join(self._texts[cell.start : cell.end]) for cell in row]
            for row in complete_rows
        ]

    def _follow(self, tag: str, is_end_tag: bool) -> None:
        table = self._tables[-1]
        ends_row = tag in ROW_BOUNDARY_TAGS or (tag == "table" and is_end_tag)
        if table.open_cell and (ends_row or tag in ("td", "th")):
            table.open_cell.end, table.open_cell = len(self._texts), None
        if table.has_open_row and ends_row:
            table.has_open_row = False
            self._open_rows.pop()
        if is_end_tag:
            if tag == "table" and len(self._tables) > 1:
                self._tables.pop()
        elif tag == "table":
            self._tables.append(_Table())
        elif tag == "tr":
            table.has_open_row = True
            self._rows.append([])
            self._open_rows.append(self._rows[-1])
        elif tag == "td":
            table.open_cell = _Cell(len(self._texts))
            # Outer rows include the cells of their nested rows, so stop at the first complete row.
            for row in reversed(self._open_rows):
                if len(row) == len(CELL_FIELDS):
                    break
                row.append(table.open_cell)


def _parse_table_rows(pages: pd.Series) -> pd.Series:
    return pages.fillna("").map(lambda html: _TableRowParser(html).full_rows())


def _parse_flight(cells: Column) -> Column:
    cells_by_field = {name: cells[index] for index, name in enumerate(CELL_FIELDS)}

    def extract_number(name: str, pattern: str) -> Column:
        return regexp_substr(cells_by_field[name], lit(pattern)).cast("double")

    return struct(
        strip(cells_by_field["icao24"]).alias("icao24"),
        clean_callsign(cells_by_field["callsign"], blank_to_null=True).alias(
            "callsign"
        ),
        strip(cells_by_field["origin_country"]).alias("origin_country"),
        slot("fetched_at", 1).alias("time_position"),
        extract_number("longitude", COORDINATE_PATTERN).alias("longitude"),
        extract_number("latitude", COORDINATE_PATTERN).alias("latitude"),
        coalesce(extract_number("altitude", ALTITUDE_PATTERN), lit(0.0)).alias(
            "altitude"
        ),
    )


def with_flights(pages: DataFrame) -> DataFrame:
    """Replace each page's `html` with `flights`: the table rows with an ICAO address and two non-zero coordinates."""
    parse_rows_udf = pandas_udf(_parse_table_rows, "array<array<string>>")
    table_rows = parse_rows_udf(when(col("html").rlike("(?i)<td"), col("html")))
    flights = F.filter(
        transform("flights", _parse_flight),
        lambda flight: (flight["icao24"] != "")
        & (flight["longitude"] != 0)
        & (flight["latitude"] != 0),
    )
    return (
        pages.withColumn("flights", evaluate_once(table_rows))
        .withColumn("flights", evaluate_once(flights))
        .drop("html")
    )


def extract_page_flights(pages: DataFrame) -> DataFrame:
    """Return one row per flight on each page, indexed from 0 in document order."""
    exploded = with_flights(pages).select(
        "poll_id", posexplode("flights").alias("flight_index", "flight")
    )
    return exploded.select("poll_id", "flight_index", "flight.*")


def convert_pages_to_documents(pages: DataFrame) -> DataFrame:
    """Replace each page's `html` with a JSON `body` in the feed's response format, or null if it has no flights."""

    def build_state_vector(flight: Column) -> Column:
        parsed_fields = (
            "icao24",
            "callsign",
            "origin_country",
            "time_position",
            "longitude",
            "latitude",
        )
        # Pages provide a single timestamp and altitude per flight, and list only airborne aircraft.
        inferred_fields = {
            "last_contact": flight["time_position"],
            "baro_altitude": flight["altitude"],
            "on_ground": lit(False),
            "geo_altitude": flight["altitude"],
            "spi": lit(False),
            "position_source": lit(0),
        }
        return to_vector(
            {name: flight[name] for name in parsed_fields} | inferred_fields
        )

    document = struct(
        slot("fetched_at", 1).alias("time"),
        transform("flights", build_state_vector).alias("states"),
    )
    return (
        with_flights(pages)
        .withColumn("body", when(size("flights") > 0, to_json(document)))
        .drop("flights")
    )
