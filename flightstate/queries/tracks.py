"""Queries over individual aircraft, their flights and the route network."""

from pyspark.sql import DataFrame, SparkSession

from flightstate.cluster import create_scratch_dir
from flightstate.operators import (
    airfields,
    approaches,
    encounters,
    network,
    simplify,
    tracks,
)
from flightstate.plans.registry import AircraftRegistry, CallsignHistory
from flightstate.sources.tables import read_reports, read_table


def aircraft_registry_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all daily loads into the registry and return one record per aircraft with its latest known identity.

    Callsign, country and squawk each hold the latest non-null value, so neither a null nor a late report
    overwrites a newer value.
    """
    registry = AircraftRegistry(spark, create_scratch_dir(spark, "registry"))
    registry.merge_daily_loads(read_reports(spark, data_dir))
    return registry.read()


def callsign_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 callsign history per aircraft so past positions can be attributed to the right flight.

    One numbered version per sequence of consecutive reports with the same callsign, ignoring padding and case. Each
    version is valid until the next begins, and the current version is open-ended.
    """
    history = CallsignHistory(spark, create_scratch_dir(spark, "callsigns"))
    history.merge(read_reports(spark, data_dir), "initial")
    return history.read()


def flight_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flight legs with their duration, distance and maximum altitude.

    Each aircraft's reports with valid coordinates are split at gaps of more than 30 minutes. Distance is the sum
    of the great-circle distances between consecutive reports.
    """
    return tracks.split_flight_legs(read_reports(spark, data_dir))


def takeoffs_landings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect take-offs and landings from transitions of the on-ground flag.

    A transition counts if the two reports are at most two minutes apart, however briefly the new state lasts.
    """
    return tracks.detect_movements(read_reports(spark, data_dir))


def airspace_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each aircraft's reports into visits to the monitored airspace.

    A visit ends at a report outside the airspace or after 30 minutes of inactivity. Flags indicate whether the
    aircraft was ever on the ground and whether its entry and exit were observed.
    """
    return tracks.sessionize_airspace_visits(read_reports(spark, data_dir))


def holding_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect holding patterns, which indicate a congested or closed airfield.

    One row per segment in which a flight turns at least 360 degrees in one direction, in either the history or the
    approach reports. A single course reversal or alternating turns do not qualify. `kind` distinguishes a waiting
    flight's `hold` from the `circuit` back to the runway after a go-around.
    """
    return approaches.detect_holding_patterns(read_reports(spark, data_dir)).union(
        approaches.detect_holding_patterns(_read_approach_states(spark, data_dir))
    )


def go_arounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect approaches that end in a climb instead of a landing, so their alerts are not mistaken for emergencies.

    One row per local altitude minimum below 1,000 m, with a descent in the three minutes before, a climb in the
    three minutes after and no touchdown. Includes the alerts from the preceding ten minutes and the landing, if one
    follows within 30 minutes.
    """
    return approaches.detect_go_arounds(_read_approach_states(spark, data_dir))


def _read_approach_states(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "approach_states")


def close_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find airborne reports within five nautical miles horizontally and 300 m vertically of another aircraft.

    Only reports from the same poll and above 500 m are compared. Each aircraft in an encounter gets a row with the
    number of nearby aircraft and the nearest one.
    """
    return encounters.detect_separation_losses(read_reports(spark, data_dir))


def track_playback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample every track to whole minutes for smooth playback on the map.

    Position and altitude are interpolated between reports up to five minutes apart. There is no extrapolation and
    no interpolation across the antimeridian.
    """
    return tracks.resample_to_minutes(read_reports(spark, data_dir))


def track_simplify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify each track to the points needed to draw it.

    Tracks are keyed by day, ICAO address and callsign, and simplified using the Douglas-Peucker algorithm with a
    tolerance of 1/128 degree.
    """
    return simplify.simplify_tracks(read_reports(spark, data_dir))


def route_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the flight count and median duration for each origin-destination pair.

    Origins and destinations are one-degree grid cells. A flight counts if it starts and ends on the ground in
    different cells.
    """
    return network.aggregate_routes(read_reports(spark, data_dir))


def hub_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank hubs by their centrality in the route network.

    The score is the PageRank of a one-degree grid cell after twenty iterations, with each trip as an edge.
    """
    return network.rank_hubs(read_reports(spark, data_dir))


def traffic_corridors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find air corridors as connected components of grid cells with dense airborne traffic.

    One row per 1/8-degree cell with at least average traffic. Adjacent cells, including diagonal neighbours, form
    a corridor, which is identified by its minimum cell.
    """
    return network.find_corridors(read_reports(spark, data_dir))


def landing_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover airfields by clustering on-ground reports.

    Reports belong to the same site if they are connected by hops of at most 2 km. A site requires at least five
    reports and is identified by their minimum ID.
    """
    return airfields.cluster_ground_sites(read_reports(spark, data_dir))


def airfield_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily take-offs and landings at each discovered airfield to track traffic volume and growth.

    `site_id` matches `landing_sites`. On-ground flag transitions away from any site are excluded as glitches.
    """
    return airfields.count_site_movements(read_reports(spark, data_dir))
