"""Materialized views updated incrementally from the report stream: density, statistics, positions and coverage."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_estimate,
    lit,
    max_by,
    struct,
    try_divide,
)
from pyspark.sql.streaming import DataStreamWriter

from flightstate.functions import is_true
from flightstate.functions.descent import is_alert
from flightstate.functions.geo import (
    grid_index,
    has_coordinates,
    inside,
    has_valid_position,
)
from flightstate.operators.sketches import aircraft_sketch
from flightstate.operators.traffic import density_columns
from flightstate.settings import DEFAULT_RULE, VIETNAM, AlertRule, BoundingBox
from flightstate.sinks.tables import LatestPerAircraftTable
from flightstate.streaming.job import (
    WATERMARK_DELAY,
    StreamJob,
    UpsertJob,
    deduplicate_stream,
    is_on_time,
)

# 2**12 registers give a standard error of 1.6 percent in 4 KB per cell.
CELL_SKETCH_BITS = 12


def _compute_window_increments(
    stream: DataFrame,
    time_col: str,
    window_duration: str,
    slide_duration: str,
    **metrics: Column
) -> DataFrame:
    """Return each micro-batch's increments per `window`: report metrics and a count of newly seen `aircraft`.

    Streaming aggregations do not support exact distinct counts, but first occurrences can be summed instead.
    """
    window = F.window(time_col, window_duration, slide_duration)
    new_aircraft = deduplicate_stream(
        stream.withWatermark(time_col, WATERMARK_DELAY), [window, "icao24"]
    )
    return stream.select(
        window, *(expr.alias(name) for name, expr in metrics.items())
    ).unionByName(
        new_aircraft.select("window", lit(1).alias("aircraft")),
        allowMissingColumns=True,
    )


class LiveDensity(UpsertJob):
    """Maintain exact hourly traffic density, including the current hour. Reports must be in arrival order.

    Late reports go to the 'untimely' table and are left to the batch layer.
    """

    schema = "hour_start timestamp, flight_count bigint, unique_aircraft bigint"

    def changes(self, source: DataFrame) -> DataFrame:
        positions = source.filter(is_on_time() & col("icao24").isNotNull())
        increments = _compute_window_increments(
            positions, "polled_at", "1 hour", "1 hour", positions=lit(1)
        )
        return increments.select("window.start", "positions", "aircraft")

    def merge(self, snapshot: DataFrame, changes: DataFrame) -> DataFrame:
        totals = (
            F.sum(name).alias(name) for name in ("flight_count", "unique_aircraft")
        )
        return snapshot.union(changes).groupBy("hour_start").agg(*totals)

    def writers(self, source: DataFrame) -> dict[str, DataStreamWriter]:
        return super().writers(source) | {
            "untimely": self.append_to("untimely", source.filter(~is_on_time()))
        }

    def read(self, spark: SparkSession) -> DataFrame:
        return super().read(spark).select(*density_columns("hour_start"))


@dataclass(frozen=True)
class LiveStatistics(UpsertJob):
    """Maintain dashboard metrics over five-minute windows sliding every minute. Reports must be in arrival order."""

    rule: AlertRule = DEFAULT_RULE
    schema = (
        "window_end timestamp, reports bigint, aircraft bigint, velocity_sum double, velocities bigint, "
        "alerts bigint, max_altitude double"
    )

    def changes(self, source: DataFrame) -> DataFrame:
        increments = _compute_window_increments(
            source,
            "received_at",
            "5 minutes",
            "1 minute",
            reports=lit(1),
            velocity_sum=col("velocity"),
            velocities=col("velocity").isNotNull().cast("int"),
            alerts=is_true(is_alert(self.rule)).cast("int"),
            max_altitude=col("baro_altitude"),
        )
        return increments.withColumn("window_end", col("window.end")).drop("window")

    def merge(self, snapshot: DataFrame, changes: DataFrame) -> DataFrame:
        totals = (
            F.sum(name).alias(name)
            for name in ("reports", "aircraft", "velocity_sum", "velocities", "alerts")
        )
        max_altitude = F.max("max_altitude").alias("max_altitude")
        return (
            snapshot.unionByName(changes)
            .groupBy("window_end")
            .agg(*totals, max_altitude)
        )

    def read(self, spark: SparkSession) -> DataFrame:
        stats = (
            super()
            .read(spark)
            .withColumn("avg_velocity", try_divide("velocity_sum", "velocities"))
        )
        active_aircraft = col("aircraft").alias("active_aircraft")
        return stats.select(
            "window_end",
            "reports",
            active_aircraft,
            "max_altitude",
            "avg_velocity",
            "alerts",
        )


@dataclass(frozen=True)
class LivePositions(StreamJob):
    """Maintain the latest position of each aircraft. A late report never overwrites a newer one."""

    airspace: BoundingBox = VIETNAM
    schema = (
        "icao24 string, state_id bigint, polled_at timestamp, callsign string, longitude double, latitude double, "
        "altitude double, velocity double, true_track double, in_vietnam boolean"
    )

    def read(self, spark: SparkSession) -> DataFrame:
        return self._table(spark).read()

    def writers(self, source: DataFrame) -> dict[str, DataStreamWriter]:
        positions = source.filter(col("icao24").isNotNull() & has_coordinates()).select(
            "icao24",
            "state_id",
            "polled_at",
            "callsign",
            "longitude",
            "latitude",
            col("baro_altitude").alias("altitude"),
            "velocity",
            "true_track",
            inside(self.airspace).alias("in_vietnam"),
        )
        return {
            "table": positions.writeStream.foreachBatch(
                self._table(source.sparkSession).upsert
            )
        }

    def _table(self, spark: SparkSession) -> LatestPerAircraftTable:
        return LatestPerAircraftTable(
            spark, self.path("table"), self.schema, ["polled_at", "state_id"]
        )


class LiveCoverage(UpsertJob):
    """Maintain the position count and approximate distinct aircraft count for each one-degree grid cell.

    The state is one fixed-size HLL sketch per cell, so no watermark is needed and late reports are never dropped.
    """

    schema = "cell_y int, cell_x int, positions bigint, last_polled_at timestamp, aircraft_estimate bigint"

    def changes(self, source: DataFrame) -> DataFrame:
        return (
            source.filter(has_valid_position())
            .groupBy(
                grid_index("latitude").alias("cell_y"),
                grid_index("longitude").alias("cell_x"),
            )
            .agg(
                count("*").alias("positions"),
                F.max("polled_at").alias("last_polled_at"),
                hll_sketch_estimate(aircraft_sketch(CELL_SKETCH_BITS)).alias(
                    "aircraft_estimate"
                ),
            )
        )

    def merge(self, snapshot: DataFrame, changes: DataFrame) -> DataFrame:
        latest_row = max_by(struct(*snapshot.columns), "positions").alias("cell")
        return (
            snapshot.unionByName(changes)
            .groupBy("cell_y", "cell_x")
            .agg(latest_row)
            .select("cell.*")
        )
