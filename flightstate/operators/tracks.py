"""Derive flight legs, movements, airspace visits and signal losses from each aircraft's time-ordered reports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    explode,
    lead,
    least,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    trim,
    unix_micros,
    when,
)

from flightstate.functions import is_true
from flightstate.functions.clock import (
    MICROS_PER_SECOND,
    MINUTE,
    floor_div,
    seconds_between,
    slot_start,
)
from flightstate.functions.geo import (
    distance_m,
    has_coordinates,
    inside,
    has_valid_position,
)
from flightstate.primitives.bursts import aggregate_bursts
from flightstate.primitives.sequences import Sequences, by_aircraft
from flightstate.settings import LEG_GAP_SECONDS, VIETNAM, BoundingBox

# The maximum plausible distance is the position error tolerance plus the distance flown at maximum speed.
POSITION_ERROR_M = 5000
MAX_SPEED_M_PER_S = 400

# Maximum gap between two reports for a change in `on_ground` to count as a movement.
MOVEMENT_STEP_SECONDS = 120


def seconds_since_previous() -> Column:
    """Return the seconds elapsed since the report in the `previous` struct column."""
    return seconds_between("previous.polled_at", "polled_at")


def metres_from(struct_name: str) -> Column:
    """Return the distance in metres to the coordinates in a struct column, such as `previous`."""
    return distance_m(
        f"{struct_name}.latitude", f"{struct_name}.longitude", "latitude", "longitude"
    )


def is_reachable(metres: Column, seconds: Column) -> Column:
    """Check whether an aircraft can cover the given distance in the given time."""
    return metres <= POSITION_ERROR_M + MAX_SPEED_M_PER_S * seconds


def split_flight_legs(
    reports: DataFrame, gap_seconds: int = LEG_GAP_SECONDS
) -> DataFrame:
    """Sessionize each aircraft's track into flight legs by time gap, with distance and maximum altitude per leg."""
    is_same_leg = is_true(seconds_since_previous() <= gap_seconds)
    callsign = trim("callsign")
    tracks = by_aircraft(reports.filter(has_valid_position())).with_previous(
        "polled_at", "latitude", "longitude"
    )
    legs = tracks.runs(
        ~is_same_leg,
        callsign=(
            F.min,
            when(
                callsign != "", struct("polled_at", "state_id", callsign.alias("text"))
            ),
        ),
        started_at=(F.min, "polled_at"),
        ended_at=(F.max, "polled_at"),
        reports=(F.sum, lit(1)),
        distance_m=(F.sum, when(is_same_leg, metres_from("previous")).otherwise(0.0)),
        max_altitude=(F.max, "baro_altitude"),
    )
    formatted_legs = legs.withColumns(
        {"run": col("run").cast("int"), "callsign": col("callsign.text")}
    )
    return formatted_legs.withColumnRenamed("run", "leg_number")


def detect_ground_transitions(
    reports: DataFrame, *lag_columns: str, max_step_seconds: int = MOVEMENT_STEP_SECONDS
) -> DataFrame:
    """Return reports where `on_ground` changed within `max_step_seconds`, including `lag_columns` in `previous`."""
    on_ground = col("on_ground")
    tracks = by_aircraft(reports.filter(on_ground.isNotNull())).with_previous(
        "polled_at", "on_ground", *lag_columns
    )
    return tracks.rows.filter(
        (on_ground != col("previous.on_ground"))
        & (seconds_since_previous() <= max_step_seconds)
    )


def detect_movements(
    reports: DataFrame, max_step_seconds: int = MOVEMENT_STEP_SECONDS
) -> DataFrame:
    """Detect take-offs and landings from `on_ground` changes between reports at most `max_step_seconds` apart."""
    is_landing = col("on_ground")
    return detect_ground_transitions(
        reports, "velocity", max_step_seconds=max_step_seconds
    ).select(
        "state_id",
        "icao24",
        when(is_landing, "landing").otherwise("takeoff").alias("movement"),
        "polled_at",
        "latitude",
        "longitude",
        when(is_landing, col("previous.velocity"))
        .otherwise(col("velocity"))
        .alias("airborne_velocity"),
    )


def detect_position_jumps(reports: DataFrame) -> DataFrame:
    """Return reports that are further from the previous position than the aircraft could have flown."""
    tracks = by_aircraft(reports.filter(has_valid_position())).with_previous(
        "state_id", "polled_at", "latitude", "longitude"
    )
    return tracks.rows.select(
        "state_id",
        col("previous.state_id").alias("previous_state_id"),
        "icao24",
        "polled_at",
        metres_from("previous").alias("distance_m"),
        seconds_since_previous().alias("elapsed_seconds"),
    ).filter(~is_reachable(col("distance_m"), col("elapsed_seconds")))


def _with_inside_flags(reports: DataFrame, airspace: BoundingBox) -> Sequences:
    """Keep reports with coordinates and flag whether the current and previous positions are `inside` the airspace."""
    flagged_reports = reports.filter(has_coordinates()).withColumn(
        "inside", inside(airspace)
    )
    return by_aircraft(flagged_reports).with_previous("polled_at", "inside")


def crossings(reports: DataFrame, airspace: BoundingBox = VIETNAM) -> DataFrame:
    """Return reports where the aircraft has entered or exited the airspace since its previous report."""
    return (
        _with_inside_flags(reports, airspace)
        .rows.filter(col("inside") != col("previous.inside"))
        .select(
            "state_id",
            "icao24",
            when(col("inside"), "entry").otherwise("exit").alias("crossing"),
            "polled_at",
            col("previous.polled_at").alias("previous_polled_at"),
            "latitude",
            "longitude",
        )
    )


def sessionize_airspace_visits(
    reports: DataFrame,
    airspace: BoundingBox = VIETNAM,
    gap_seconds: int = LEG_GAP_SECONDS,
) -> DataFrame:
    """Return one row per aircraft visit to an airspace, with flags for observed entry, ground contact and exit."""
    is_inside = col("inside")
    is_within_gap = is_true(seconds_since_previous() <= gap_seconds)
    was_inside = is_within_gap & col("previous.inside")
    is_visit_start = is_inside & ~was_inside
    visits = _with_inside_flags(reports, airspace).runs(
        is_visit_start,
        # Include the first report after a visit, which is needed to detect the exit.
        among=is_inside | was_inside,
        first_state_id=(F.min, when(is_visit_start, col("state_id"))),
        entered_at=(F.min, "polled_at"),
        last_inside_at=(F.max, when(is_inside, col("polled_at"))),
        reports=(F.sum, is_inside.cast("int")),
        touched_ground=(F.max, is_true(is_inside & col("on_ground"))),
        entry_seen=(F.max, is_visit_start & is_within_gap),
        exit_seen=(F.max, ~is_inside),
    )
    return visits.select(
        "first_state_id",
        "icao24",
        "entered_at",
        "last_inside_at",
        seconds_between("entered_at", "last_inside_at").alias("dwell_seconds"),
        "reports",
        "touched_ground",
        "entry_seen",
        "exit_seen",
    )


def detect_signal_losses(
    reports: DataFrame, as_of: Column, timeout_seconds: int
) -> DataFrame:
    """Return airborne reports followed by a reporting gap longer than `timeout_seconds`, measured up to `as_of`."""
    report = struct(
        "polled_at",
        "state_id",
        "on_ground",
        "latitude",
        "longitude",
        "baro_altitude",
        "vertical_rate",
    )
    next_report_at = lead("first_at").over(
        Window.partitionBy("icao24").orderBy("first_at")
    )
    return (
        aggregate_bursts(
            reports.filter(col("icao24").isNotNull()),
            ["icao24"],
            timeout_seconds,
            F.max(report).alias("last"),
        )
        .withColumn("silent_until", least(next_report_at, as_of))
        .filter(
            ~col("last.on_ground")
            & (seconds_between("last_at", "silent_until") > timeout_seconds)
        )
        .select(
            "last.state_id",
            "icao24",
            col("last_at").alias("last_heard_at"),
            "last.latitude",
            "last.longitude",
            col("last.baro_altitude").alias("altitude"),
            "last.vertical_rate",
        )
    )


def resample_to_minutes(reports: DataFrame, max_step_seconds: int = 300) -> DataFrame:
    """Resample each aircraft's position to minute boundaries by linear interpolation between adjacent reports.

    Only the first and last report of each minute affect the result, so only those are shuffled. Ties on poll time
    go to the last report received. Gaps over `max_step_seconds` and antimeridian crossings are not interpolated.
    """
    report = struct(
        "polled_at", "latitude", "longitude", col("baro_altitude").alias("altitude")
    )
    minute_ceiling = -floor_div(-unix_micros("polled_at"), MINUTE * MICROS_PER_SECOND)
    aircraft_window = Window.partitionBy("icao24").orderBy("minute")
    segments = (
        reports.filter(has_valid_position())
        .groupBy("icao24", minute_ceiling.alias("minute"))
        .agg(
            min_by(report, struct("polled_at", bitwise_not("state_id"))).alias("first"),
            max_by(report, struct("polled_at", "state_id")).alias("start"),
        )
        .withColumns(
            {
                "end": lead("first").over(aircraft_window),
                "end_minute": lead("minute").over(aircraft_window),
            }
        )
    )
    start, end = col("start"), col("end")
    duration = seconds_between(start["polled_at"], end["polled_at"])
    minute_at = slot_start("minute", MINUTE)
    elapsed_fraction = seconds_between(start["polled_at"], minute_at) / duration
    return (
        segments.filter(
            (duration <= max_step_seconds)
            & (F.abs(end["longitude"] - start["longitude"]) <= 180)
        )
        .withColumn("minute", explode(sequence("minute", col("end_minute") - 1)))
        .select(
            "icao24",
            minute_at.alias("minute_at"),
            *(
                (start[name] + (end[name] - start[name]) * elapsed_fraction).alias(name)
                for name in ("latitude", "longitude", "altitude")
            ),
        )
    )
