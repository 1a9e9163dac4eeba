"""Explicit schemas for the feed and the stored tables. Schema inference is never used."""

from collections.abc import Mapping

# Feed field names and types, in state vector order.
FEED_FIELDS = {
    "icao24": "string",
    "callsign": "string",
    "origin_country": "string",
    "time_position": "bigint",
    "last_contact": "bigint",
    "longitude": "double",
    "latitude": "double",
    "baro_altitude": "double",
    "on_ground": "boolean",
    "velocity": "double",
    "true_track": "double",
    "vertical_rate": "double",
    "sensors": "array<int>",
    "geo_altitude": "double",
    "squawk": "string",
    "spi": "boolean",
    "position_source": "int",
}


def to_ddl(fields: Mapping[str, str]) -> str:
    """Convert a mapping of field names to data types into a DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in fields.items())


REPORTS_SCHEMA = f"state_id bigint, polled_at timestamp, {to_ddl(FEED_FIELDS)}, received_at timestamp"
TABLE_SCHEMAS = {
    "flight_states": REPORTS_SCHEMA,
    "approach_states": REPORTS_SCHEMA,
    "flight_messages": "message_id bigint, topic_partition int, appended_at timestamp, payload string",
    "lake_files": "object_path string, modified_at timestamp, body string",
    "api_polls": "poll_id bigint, collector_id bigint, fetched_at timestamp, http_status int, body string",
    "scraped_pages": "poll_id bigint, collector_id bigint, fetched_at timestamp, html string",
    "airspace_boxes": (
        "box_id bigint, box_name string, lat_min double, lat_max double, lon_min double, lon_max double, "
        "descent_threshold double, min_altitude double"
    ),
}
