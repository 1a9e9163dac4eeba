"""Machine learning queries over the historical state reports."""

from pyspark.sql import DataFrame, SparkSession

from flightstate.cluster import create_scratch_dir
from flightstate.models import (
    altitude,
    descent_anomalies,
    forecast,
    landing,
    phases,
    route_shapes,
    shared_addresses,
)
from flightstate.operators.traffic import to_positions
from flightstate.sources.tables import read_reports


def landing_predictor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict landing probability for descending reports from the most recent days, training on earlier days.

    A landing is an on-ground report within ten minutes. Each row has the true label and the predicted probability,
    which uses no data from later polls. The model is saved for scoring new reports.
    """
    return landing.train_and_test(
        read_reports(spark, data_dir), f"{create_scratch_dir(spark, 'landing')}/model"
    )


def density_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each country's hourly traffic for the last complete day from the preceding days.

    One row per country and hour, with the actual count and the previous day's count as a baseline.
    """
    return forecast.forecast_traffic(to_positions(read_reports(spark, data_dir)))


def flight_phase_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster airborne reports into five flight phases by altitude, speed and vertical rate.

    The features are standardized and clustered with k-means. Cluster IDs are arbitrary.
    """
    return phases.cluster_flight_phases(read_reports(spark, data_dir))


def geo_altitude_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing geometric (GNSS) altitudes from barometric altitudes using a per-day linear regression.

    One row per report that has only a barometric altitude. Each model is a least-squares fit to that day's reports
    with both values; no model is fitted for days with fewer than two distinct altitudes.
    """
    return altitude.fill_geo_altitudes(read_reports(spark, data_dir))


def descent_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each descent as a whole.

    This detects emergencies where no distress code is sent. The baseline is fitted on the rate, gradient,
    variability and altitude of descents without a distress code.
    """
    return descent_anomalies.score_descents(read_reports(spark, data_dir))


def route_shape_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster flights into routes by trajectory shape and measure each flight's deviation from its route.

    One row per flight, with or without a callsign. The verdict is 'usual', 'off_route', or 'rare_route' if the route
    has too few flights to establish a typical path.
    """
    return route_shapes.cluster_routes(read_reports(spark, data_dir))


def shared_address_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split reports from shared ICAO addresses into separate tracks per aircraft.

    Transponders left at a factory default mix many flights into one track. Flights are disambiguated by callsign,
    falling back to course and speed.
    """
    return shared_addresses.split_shared_addresses(read_reports(spark, data_dir))
