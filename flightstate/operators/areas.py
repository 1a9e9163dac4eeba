"""Join reports to the bounding boxes of monitored areas, and compute traffic and alerts per box."""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    count,
    explode,
    floor,
    get,
    isnull,
    lit,
    parse_json,
    pmod,
    sequence,
    struct,
    when,
)

from flightstate.cluster import broadcast_if_small
from flightstate.functions import clamp
from flightstate.functions.clock import floor_div, utc_date
from flightstate.functions.geo import inside
from flightstate.settings import DEFAULT_RULE, VIETNAM, BoundingBox

INDEX_CELL_DEGREES = 2
WORD_BITS = 64
# Lookup table from each byte value to the positions of its set bits.
SET_BITS_BY_BYTE = json.dumps(
    [
        [bit_index for bit_index in range(8) if byte >> bit_index & 1]
        for byte in range(256)
    ]
)


def _index_cell(col_name: str, max_degrees: int) -> Column:
    """Return a coordinate's grid cell index, clamping out-of-range values so a box covers a bounded number of cells."""
    return floor(clamp(col_name, -max_degrees, max_degrees) / INDEX_CELL_DEGREES)


def join_bounding_boxes(reports: DataFrame, boxes: DataFrame) -> DataFrame:
    """Join each report to every box that contains it. `reports` may be a streaming DataFrame.

    Boxes are indexed by the grid cells they cover, which turns the range join into an equi-join.
    """
    grid_index = (
        boxes.filter(
            (col("lat_min") <= col("lat_max")) & (col("lon_min") <= col("lon_max"))
        )
        .withColumn(
            "_row",
            explode(sequence(_index_cell("lat_min", 90), _index_cell("lat_max", 90))),
        )
        .withColumn(
            "_column",
            explode(sequence(_index_cell("lon_min", 180), _index_cell("lon_max", 180))),
        )
    )
    bounds = BoundingBox(*map(col, ("lat_min", "lat_max", "lon_min", "lon_max")))
    return (
        reports.withColumns(
            {
                "_row": _index_cell("latitude", 90),
                "_column": _index_cell("longitude", 180),
            }
        )
        .join(broadcast_if_small(grid_index), ["_row", "_column"])
        .filter(inside(bounds))
        .drop("_row", "_column")
    )


def aggregate_box_traffic(positions: DataFrame, boxes: DataFrame) -> DataFrame:
    """Aggregate daily traffic per box, including the poll with the peak aircraft count.

    Grouping sets aggregate each aircraft per box and day, and per poll, in a single pass. Boxes overlap, so per-poll
    box membership is encoded as a bitmap with one word per 64 box IDs. Rows with a null `polled_at` are daily totals.
    """
    bitmask = call_function(
        "shiftleft", lit(1).cast("bigint"), pmod("box_id", lit(WORD_BITS)).cast("int")
    )
    box_positions = join_bounding_boxes(positions, boxes).withColumns(
        {
            "analysis_date": utc_date("polled_at"),
            "word": floor_div(col("box_id"), WORD_BITS),
            "bit": bitmask,
        }
    )
    key_cols = ["analysis_date", "word", "icao24"]
    grouped = box_positions.groupingSets(
        [[*key_cols, "box_id"], [*key_cols, "polled_at"]],
        *key_cols,
        "box_id",
        "polled_at",
    )
    period_counts = (
        _explode_set_bits(
            grouped.agg(
                bit_or("bit").alias("bits"), F.sum("positions").alias("positions")
            )
        )
        .groupBy(
            (col("word") * WORD_BITS + col("place")).alias("box_id"),
            "analysis_date",
            "polled_at",
        )
        .agg(count("*").alias("aircraft"), F.sum("positions").alias("positions"))
    )
    is_daily_total = isnull("polled_at")
    daily = period_counts.groupBy("box_id", "analysis_date").agg(
        *(
            F.max(when(is_daily_total, col(name))).alias(name)
            for name in ("positions", "aircraft")
        ),
        F.min(
            when(~is_daily_total, struct((-col("aircraft")).alias("rank"), "polled_at"))
        ).alias("peak"),
    )
    peak_cols = (-col("peak.rank")).alias("peak_aircraft"), col("peak.polled_at").alias(
        "peak_at"
    )
    return daily.join(boxes, "box_id").select(
        "box_id", "analysis_date", "box_name", "positions", "aircraft", *peak_cols
    )


def _explode_set_bits(df: DataFrame) -> DataFrame:
    """Explode `bits` into one row per set bit, with its position in `place`, using a per-byte lookup table."""
    byte = (
        call_function("shiftrightunsigned", col("bits"), col("shift"))
        .bitwiseAND(0xFF)
        .cast("int")
    )
    # The optimizer constant-folds this cast.
    bit_indices = get(parse_json(lit(SET_BITS_BY_BYTE)).cast("array<array<int>>"), byte)
    with_shifts = df.withColumn("shift", explode(lit(list(range(0, WORD_BITS, 8)))))
    return with_shifts.withColumn("place", explode(bit_indices)).withColumn(
        "place", col("shift") + col("place")
    )


def box_alerts(reports: DataFrame, boxes: DataFrame) -> DataFrame:
    """Return one rapid-descent alert per report and box whose thresholds it breaches. Null thresholds use the defaults."""
    thresholds = boxes.fillna(
        {
            "descent_threshold": DEFAULT_RULE.rate_threshold,
            "min_altitude": DEFAULT_RULE.min_altitude,
        }
    )
    is_rapid_descent = (col("vertical_rate") < col("descent_threshold")) & (
        col("baro_altitude") > col("min_altitude")
    )
    return (
        join_bounding_boxes(reports, thresholds)
        .filter(is_rapid_descent)
        .select(
            "state_id",
            "box_id",
            "box_name",
            "icao24",
            "polled_at",
            col("baro_altitude").alias("altitude"),
            (-col("vertical_rate")).alias("descent_rate"),
        )
    )


def filter_region_reports(
    reports: DataFrame, region: BoundingBox, airspace: BoundingBox = VIETNAM
) -> DataFrame:
    """Return the reports inside `region`, with their UTC date and a flag for those in the monitored `airspace`."""
    return reports.filter(inside(region)).select(
        "state_id",
        utc_date("polled_at").alias("analysis_date"),
        "polled_at",
        "icao24",
        "callsign",
        "origin_country",
        "longitude",
        "latitude",
        "geo_altitude",
        "velocity",
        inside(airspace).alias("in_vietnam"),
    )
