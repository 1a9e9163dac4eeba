"""Default bounding boxes, alert thresholds and intervals for jobs."""

from dataclasses import dataclass


@dataclass(frozen=True)
class BoundingBox:
    """A latitude/longitude bounding box in degrees. Bounds are inclusive."""

    lat_min: float
    lat_max: float
    lon_min: float
    lon_max: float


# The monitored airspace, the wider region retained by the batch layer, and the full range of valid coordinates.
VIETNAM = BoundingBox(8.5, 23.5, 102.0, 109.5)
SOUTHEAST_ASIA = BoundingBox(-11.0, 29.0, 92.0, 141.0)
GLOBE = BoundingBox(-90.0, 90.0, -180.0, 180.0)


@dataclass(frozen=True)
class AlertRule:
    """Rapid descent criteria: in `airspace`, vertical rate below `rate_threshold` m/s, above `min_altitude` metres."""

    airspace: BoundingBox = VIETNAM
    rate_threshold: float = -5.0
    min_altitude: float = 500.0

    def __post_init__(self):
        if self.rate_threshold > 0:
            raise ValueError(
                "rate_threshold is a vertical rate and must not be positive"
            )


DEFAULT_RULE = AlertRule()

# Feed polling interval and micro-batch trigger interval for live streams.
POLL_SECONDS = 15
TRIGGER_SECONDS = 30

# Reports whose poll-to-arrival delay exceeds this are too late for the live views.
MAX_DELAY_SECONDS = 600

# A gap longer than this between an aircraft's reports starts a new flight leg.
LEG_GAP_SECONDS = 1800

# Maximum altitude in metres at which the standard reports classify a rapid descent as a landing.
LANDING_CEILING = 3000.0

# Transponder codes for hijack, radio failure and general emergency.
DISTRESS_SQUAWKS = ("7500", "7600", "7700")
EMERGENCY_SQUAWK = "7700"
