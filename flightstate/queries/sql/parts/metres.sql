-- From (latitude, longitude) to (other_latitude, other_longitude).
2 * 6371000 * asin(least(1, sqrt(
    pow(sin(radians(latitude - other_latitude) / 2), 2)
    + cos(radians(latitude)) * cos(radians(other_latitude)) * pow(sin(radians(longitude - other_longitude) / 2), 2)
)))
