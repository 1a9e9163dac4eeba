"""Split the reports of a shared ICAO address into one track per aircraft.

Each position fix is linked to at most one other, and tracks are the connected components of these links. Most fixes
link to the previous fix with the same callsign. The rest, which have no callsign or are unreachable from that fix,
are matched to a nearby fix by dead reckoning from course and speed.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    cos,
    count,
    explode,
    floor,
    greatest,
    isnull,
    lit,
    min_by,
    radians,
    sequence,
    sin,
    sqrt,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from flightstate.cluster import prepare_skewed_lookup, checkpoint
from flightstate.functions.clock import slot
from flightstate.functions.geo import AXES, to_cartesian, inside, has_valid_position
from flightstate.functions.text import standard_callsign
from flightstate.operators.tracks import (
    POSITION_ERROR_M,
    MAX_SPEED_M_PER_S,
    is_reachable,
)
from flightstate.primitives.graphs import connected_components
from flightstate.primitives.neighbours import find_nearby_pairs
from flightstate.primitives.sequences import Sequences
from flightstate.settings import GLOBE, LEG_GAP_SECONDS

# Deduplication key for position fixes. `second` is the time of the fix.
FIX_COLUMNS = ("icao24", "callsign", "second", "latitude", "longitude")

# An address is considered shared if it has conflicting positions in at least this many polls.
MIN_CONFLICTS = 3

# Dead reckoning time window and error tolerance (a fixed distance plus drift per second).
DEAD_RECKONING_SECONDS = 120
DEAD_RECKONING_ERROR_M = 1000
DRIFT_M_PER_S = 50
# Fixes are compared within time slots of this length.
SLOT_SECONDS = 30


def find_shared_addresses(reports: DataFrame) -> DataFrame:
    """Return the addresses used by multiple aircraft at the same time."""
    extent = greatest(*(F.max(axis) - F.min(axis) for axis in AXES))
    positions = reports.filter(has_valid_position()).withColumns(to_cartesian())
    polls = positions.groupBy("icao24", "polled_at").agg(extent.alias("extent"))
    conflicts = polls.filter(col("extent") > POSITION_ERROR_M).groupBy("icao24").count()
    return conflicts.filter(col("count") >= MIN_CONFLICTS).select("icao24")


def split_shared_addresses(reports: DataFrame) -> DataFrame:
    """Assign each report of a shared address a `track_id`, the minimum `state_id` in its track.

    A track has at most one callsign. An unmatched report, such as a false position, forms its own track.
    """
    shared_reports = reports.join(
        prepare_skewed_lookup(find_shared_addresses(reports)), "icao24", "left_semi"
    ).withColumns(
        {
            "callsign": standard_callsign(),
            "second": coalesce("time_position", slot("polled_at", 1)).cast("double"),
        }
    )
    fixes = checkpoint(
        shared_reports.groupBy(*FIX_COLUMNS).agg(
            F.min("state_id").alias("node"),
            count("*").alias("reports"),
            *(
                min_by(name, "state_id").alias(name)
                for name in ("velocity", "true_track")
            ),
        )
    )
    track_fixes = checkpoint(
        fixes.join(connected_components(_link_fixes(fixes)), "node")
    )
    tracks = track_fixes.groupBy("component").agg(
        F.min("node").alias("track_id"),
        F.max("callsign").alias("track_callsign"),
        F.sum("reports").alias("track_reports"),
    )
    join_condition = [
        col(f"sent.{name}").eqNullSafe(col(f"fix.{name}")) for name in FIX_COLUMNS
    ]
    return (
        shared_reports.alias("sent")
        .join(track_fixes.alias("fix"), join_condition)
        .select(
            "state_id",
            "sent.icao24",
            "polled_at",
            "sent.latitude",
            "sent.longitude",
            "component",
        )
        .join(prepare_skewed_lookup(tracks), "component")
        .drop("component")
    )


def _velocity_vector() -> Column:
    """Return a report's Cartesian velocity in m/s. The components are null if speed or course is missing."""
    latitude = radians("latitude")
    longitude = radians("longitude")
    course = radians("true_track")
    east = col("velocity") * sin(course)
    north = col("velocity") * cos(course)
    return struct(
        (-east * sin(longitude) - north * sin(latitude) * cos(longitude)).alias("x"),
        (east * cos(longitude) - north * sin(latitude) * sin(longitude)).alias("y"),
        (north * cos(latitude)).alias("z"),
    )


def _vector_norm(components: Iterable[Column]) -> Column:
    return sqrt(sum(F.pow(component, 2) for component in components))


def _link_fixes(fixes: DataFrame) -> DataFrame:
    """Return edges from each fix (`a`) to the fix it continues (`b`), or to itself."""
    position = when(
        inside(GLOBE),
        struct(*(value.alias(axis) for axis, value in to_cartesian().items())),
    )
    keyed_fixes = fixes.withColumns(
        {"flight": struct("icao24", "callsign"), "place": position}
    )
    located_fix = when(col("place").isNotNull(), struct("second", "node", "place"))
    steps = (
        Sequences.of(keyed_fixes, ["flight"], ["second", "node"])
        .with_max_before("previous", located_fix)
        .rows
    )

    elapsed = col("second") - col("previous.second")
    distance_m = _vector_norm(
        col("place")[axis] - col("previous.place")[axis] for axis in AXES
    )
    is_plausible = isnull("place") | is_reachable(distance_m, elapsed)
    continues_track = (
        col("callsign").isNotNull() & (elapsed <= LEG_GAP_SECONDS) & is_plausible
    )
    predecessor = when(continues_track, col("previous.node")).alias("b")
    with_predecessor = checkpoint(
        steps.select(
            "flight.*",
            "second",
            "place.*",
            _velocity_vector().alias("motion"),
            "node",
            predecessor,
        )
    )

    located_fixes = with_predecessor.filter(col("x").isNotNull())
    callsign_edges = with_predecessor.select(
        col("node").alias("a"), coalesce("b", "node").alias("b")
    )
    return callsign_edges.union(
        _link_by_dead_reckoning(located_fixes.filter(isnull("b")), located_fixes)
    )


def _link_by_dead_reckoning(unmatched_fixes: DataFrame, fixes: DataFrame) -> DataFrame:
    """Link unmatched fixes by dead reckoning.

    Edges point back in time, or from a fix without a callsign to a fix with one, so they cannot form a cycle.
    """
    own, other = col("own"), col("other")
    elapsed = own["second"] - other["second"]
    error_m = _vector_norm(
        own[axis]
        - other[axis]
        - elapsed * coalesce(other["motion"][axis], own["motion"][axis], lit(0))
        for axis in AXES
    )
    can_link = (own["callsign"].eqNullSafe(other["callsign"]) & (elapsed > 0)) | (
        own["callsign"].isNull() & other["callsign"].isNotNull()
    )
    drift_m = DRIFT_M_PER_S * F.abs(elapsed)
    return (
        _find_link_candidates(unmatched_fixes, fixes)
        .filter(
            (own["icao24"] == other["icao24"])
            & can_link
            & (error_m <= DEAD_RECKONING_ERROR_M + drift_m)
        )
        .groupBy(own["node"].alias("a"))
        .agg(min_by(other["node"], struct(error_m + drift_m, other["node"])).alias("b"))
    )


def _find_link_candidates(unmatched_fixes: DataFrame, fixes: DataFrame) -> DataFrame:
    """Pair each unmatched fix (`own`) with every `other` in nearby time slots that could match by dead reckoning.

    The fix that supplies the velocity (`other` if it has one, otherwise `own`) is extrapolated to the midpoint of each
    slot. It is joined to that slot's fixes within the error tolerance plus half a slot of travel. A fix that reports
    more than the maximum speed is joined to all fixes in the slot.
    """
    has_motion = col("motion.x").isNotNull()
    other_moves = col("other_moves")
    fix_time = col("fix.second")

    def build_join_side(
        if_other_moves: DataFrame, if_own_moves: DataFrame, slots: Column
    ) -> DataFrame:
        df = if_other_moves.select(
            struct("*").alias("fix"), lit(True).alias("other_moves")
        )
        df = df.union(if_own_moves.select(struct("*"), lit(False))).withColumn(
            "slot", slots
        )
        return df.withColumn("meeting", xxhash64("fix.icao24", "slot", other_moves))

    window_slots = sequence(
        *(
            floor((fix_time + sign * DEAD_RECKONING_SECONDS) / SLOT_SECONDS)
            for sign in (-1, 1)
        )
    )
    sources = build_join_side(
        fixes.filter(has_motion), unmatched_fixes, explode(window_slots)
    )
    targets = build_join_side(
        unmatched_fixes, fixes.filter(~has_motion), floor(fix_time / SLOT_SECONDS)
    )
    sources = sources.join(
        prepare_skewed_lookup(targets.select("meeting").distinct()),
        "meeting",
        "left_semi",
    )

    velocity = {axis: zeroifnull(f"fix.motion.{axis}") for axis in AXES}
    is_too_fast = greatest(*map(F.abs, velocity.values())) > MAX_SPEED_M_PER_S
    time_offset = (col("slot") + 0.5) * SLOT_SECONDS - fix_time
    extrapolated = sources.filter(~is_too_fast).withColumns(
        {axis: col("fix")[axis] + time_offset * velocity[axis] for axis in AXES}
    )
    observed = targets.withColumns({axis: col("fix")[axis] for axis in AXES})
    # The outermost slots can extend up to one slot length beyond the dead reckoning window.
    max_error_m = DEAD_RECKONING_ERROR_M + DRIFT_M_PER_S * (
        DEAD_RECKONING_SECONDS + SLOT_SECONDS
    )
    tolerances = dict.fromkeys(AXES, max_error_m + MAX_SPEED_M_PER_S * SLOT_SECONDS / 2)
    source = col("own.fix")
    target = col("other.fix")
    is_swapped = col("own.other_moves")
    pair_cols = when(is_swapped, target).otherwise(source).alias("own"), when(
        is_swapped, source
    ).otherwise(target).alias("other")
    overspeed_pairs = (
        sources.filter(is_too_fast).alias("own").join(targets.alias("other"), "meeting")
    )
    return (
        find_nearby_pairs(extrapolated, observed, "meeting", tolerances)
        .select(*pair_cols)
        .union(overspeed_pairs.select(*pair_cols))
    )
