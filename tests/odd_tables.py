"""Small synthetic input tables covering ties, nulls, duplicates and boundary values."""

import json
import random
from pathlib import Path

import pyarrow.parquet as pq

from flightstate.schemas import FEED_FIELDS, TABLE_SCHEMAS
from tests.support import (
    DAY,
    make_arrow_table,
    at,
    make_lake_object,
    message,
    report,
    vector,
)

# Each list contains the thresholds the jobs apply to that quantity, plus values just above or below them.
POLL_INTERVALS = [
    0,
    0,
    15,
    15,
    15,
    15,
    45,
    60,
    60.000001,
    120,
    120.5,
    300,
    301,
    600,
    601,
    900,
    1200,
    1800,
    1800.000001,
    DAY,
]
ARRIVAL_DELAYS = [-1, 0, 5, 5, 5, 30, 59.999999, 60, 600, 600.000001, 2 * DAY]
EDGE_CASE_VALUES = {
    "icao24": ["000001"] * 6
    + ["abc123", "abc123", "ABC123", "def456", "abc123\n", "", None],
    "callsign": [
        "TST100  ",
        "TST100  ",
        "tst100",
        " OTH2",
        "\tOTH2\xa0",
        "N12",
        "ßé1",
        "   ",
        "",
        None,
    ],
    "origin_country": ["Testland", "Testland", "Testland ", "Đảo", " ", "", None],
    "longitude": [
        105.0,
        105.0,
        105.01,
        105.05,
        102.0,
        109.5,
        109.500001,
        141.0,
        0.0,
        -0.5,
        180.0,
        -180.0,
        181.0,
        None,
    ],
    "latitude": [
        20.0,
        20.0,
        20.0,
        20.01,
        8.5,
        23.5,
        8.499999,
        -11.0,
        0.0,
        90.0,
        -91.0,
        None,
    ],
    "baro_altitude": [
        -0.4,
        300.0,
        500.0,
        500.5,
        800.5,
        1001.5,
        3000.0,
        3000.5,
        3075.0,
        -1200.0,
        None,
    ],
    "on_ground": [False, False, False, True, True, None],
    "velocity": [0.0, 80.0, 200.0, -1.0, None],
    "true_track": [0.0, 90.0, 180.0, 270.0, 360.0, 361.0, None],
    "vertical_rate": [0.0, 4.0, -3.0, -5.0, -5.01, -8.0, -9.0, -15.0, -40.0, None],
    "sensors": [None, [], [1], [1, 1], [2, 1], [None], [3, None]],
    "geo_altitude": [400.0, 3100.0, None],
    "squawk": ["7700", "7700", "7600", "7500", "1000", "7800", "", None],
    "spi": [False, True, None],
    "position_source": [0, 0, 3, 4, None],
}


def write_tables(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write every input table as Parquet. Tables missing from `tables` are written empty."""
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])),
            output_dir / f"{name}.parquet",
            row_group_size=500,
        )
    return str(output_dir)


def generate_edge_case_tables(
    seed: int = 0, poll_count: int = 300
) -> dict[str, list[dict]]:
    """Generate history, messages, lake files, API responses and pages from the same polls, with independent data loss."""
    rng, poll_seconds = random.Random(seed), 0
    tables = {name: [] for name in TABLE_SCHEMAS} | {"airspace_boxes": _make_boxes()}
    for poll_id in range(poll_count):
        poll_seconds += rng.choice(POLL_INTERVALS)
        states = [
            _state(rng, poll_seconds) for _ in range(rng.choice([0, 1, 2, 5, 12]))
        ]
        states += states[: rng.randrange(2)]
        request = {
            "poll_id": poll_id,
            "collector_id": rng.choice([1, 1, 2]),
            "fetched_at": at(poll_seconds),
        }
        tables["flight_states"] += [
            report(poll_seconds, rng.choice(ARRIVAL_DELAYS), **state)
            for state in states
        ]
        tables["flight_messages"] += [
            _generate_message(rng, poll_seconds, state) for state in states
        ]
        tables["lake_files"].append(
            _generate_lake_file(rng, poll_id, poll_seconds, states)
        )
        tables["api_polls"] += [request | _generate_response(rng, states)] * rng.choice(
            [0, 1, 1, 2]
        )
        tables["scraped_pages"] += [
            request | {"html": _generate_page(rng, states)}
        ] * rng.randrange(2)

    # Add a circling flight, final reports received on the dashboard's window boundaries, and files that start a new day.
    circling_reports = [
        report(15 * step, true_track=float(-45 * step % 360), icao24="circle")
        for step in range(9)
    ]
    boundary_reports = [
        report(poll_seconds, 3 * DAY - age, vertical_rate=-9.0)
        for age in (0, 0, 60, 60.000001, 300, 300.000001)
    ]
    tables["flight_states"] += circling_reports + boundary_reports
    for day in (3, 4):
        path = f"feed-0/{at(poll_seconds + day * DAY):%Y/%m/%d/%H}/last.json"
        tables["lake_files"].append(
            make_lake_object(path, {"states": [vector(), ["short"], None]})
        )

    # Shuffle so that IDs are not assigned in time order.
    rng.shuffle(tables["flight_states"])
    tables["approach_states"] = tables["flight_states"][::2] + _generate_approaches(
        random.Random(seed)
    )
    messages = [
        row | {"message_id": -index}
        for index, row in enumerate(tables["flight_messages"])
    ]
    return tables | {"flight_messages": messages + rng.sample(messages, 50)}


def _generate_approaches(rng: random.Random) -> list[dict]:
    """Generate reports around an altitude minimum, with times, heights and vertical rates at the go-around thresholds."""
    rows = []
    for index in range(300):
        min_altitude = rng.choice([0.0, 0.0, 999.5, 1000.0])
        callsign = rng.choice([None, " "] if index % 2 else ["\tarr1 "])
        flight = {"icao24": f"arrival{index // 2}", "callsign": callsign}
        rows += [
            report(3600 + index, baro_altitude=min_altitude, **flight)
        ] * rng.randint(1, 2)
        for sign in (-1, 1):
            poll_seconds = (
                3600 + index + sign * rng.choice([0, 15, 90, 180, 180.000001])
            )
            altitude_delta = rng.choice([0, 149.5, 150, 600, 3000, 3000.5])
            vertical_rate = sign * rng.choice([2.0, 2.5, 9.0])
            rows.append(
                report(
                    poll_seconds,
                    baro_altitude=min_altitude + altitude_delta,
                    vertical_rate=vertical_rate,
                    **flight,
                )
            )
        rows.append(
            report(
                3600 + index - rng.choice([0, 600, 600.5]), vertical_rate=-9.0, **flight
            )
        )
        touchdown_offset = rng.choice([-181, 180, 180.5, 1800, 1800.5])
        rows.append(report(3600 + index + touchdown_offset, on_ground=True, **flight))
    return rows


def _state(rng: random.Random, poll_seconds: float) -> dict:
    epoch_values = [int(at(poll_seconds).timestamp()) // 100 * 100] * 4 + [
        0,
        -1,
        10**15,
        None,
    ]
    return {
        name: rng.choice(EDGE_CASE_VALUES.get(name, epoch_values))
        for name in FEED_FIELDS
    }


def _named(rng: random.Random, poll_seconds: float, state: dict) -> dict:
    timestamp = at(poll_seconds).isoformat()
    return {
        "timestamp": rng.choice(
            [timestamp, timestamp, timestamp[:-6], f"{timestamp[:-6]}Z", "unset", None]
        )
    } | state


def _generate_state_vector(rng: random.Random, state: dict) -> list | None:
    values = list(state.values())
    return rng.choice([values] * 4 + [[*values, 1], values[:16], values[:1], [], None])


def _maybe_corrupt_json(rng: random.Random, document: dict) -> str:
    text = json.dumps(document)
    return rng.choice(
        [text] * 12 + [text.replace("105.0,", '"n/a",'), text[:-1], "", "{}"]
    )


def _generate_message(rng: random.Random, poll_seconds: float, state: dict) -> dict:
    payload = _maybe_corrupt_json(rng, _named(rng, poll_seconds, state))
    return message(
        rng.choice([payload] * 20 + [None]), poll_seconds + rng.choice(ARRIVAL_DELAYS)
    )


def _generate_lake_file(
    rng: random.Random, poll_id: int, poll_seconds: float, states: list[dict]
) -> dict:
    vectors = [_generate_state_vector(rng, state) for state in states]
    objects = [_named(rng, poll_seconds, state) for state in states]
    document = {
        "states": rng.choice(
            [vectors, vectors, objects, objects, vectors + objects, None]
        )
    }
    document |= rng.choice([{"time": int(at(poll_seconds).timestamp())}, {}])
    partition_path = rng.choice(
        [f"{at(poll_seconds + rng.choice(ARRIVAL_DELAYS)):%Y/%m/%d/%H}"] * 12
        + ["2026/02/30/00", "tmp"]
    )
    filename = f"{poll_id}.{rng.choice(['json'] * 12 + ['tmp'])}"
    return make_lake_object(
        f"feed-{rng.randrange(2)}/{partition_path}/{filename}",
        _maybe_corrupt_json(rng, document),
    )


def _generate_response(rng: random.Random, states: list[dict]) -> dict:
    status = rng.choice([200, 200, 200, 429, 503, None])
    body = _maybe_corrupt_json(
        rng, {"states": [_generate_state_vector(rng, state) for state in states]}
    )
    return {"http_status": status, "body": status and body}


def _generate_page(rng: random.Random, states: list[dict]) -> str | None:
    columns = (
        "icao24",
        "callsign",
        "origin_country",
        "velocity",
        "longitude",
        "latitude",
        "baro_altitude",
    )
    rows = (
        "".join(f"<td>{state[name] or ''}</td>" for name in columns) for state in states
    )
    return rng.choice(["".join(f"<tr>{cells}</tr>" for cells in rows)] * 5 + [None])


def _make_boxes() -> list[dict]:
    base_box = {
        "box_name": "area",
        "lat_min": 8.5,
        "lat_max": 23.5,
        "lon_min": 102.0,
        "lon_max": 109.5,
    }
    return [
        base_box | {"box_id": -1},
        base_box | {"box_id": 63, "descent_threshold": -9.0, "min_altitude": 3000.0},
        base_box | {"box_id": 64, "lat_min": 20.0, "lat_max": 20.0},
        base_box | {"box_id": 65, "lon_min": 170.0, "lon_max": -170.0},
        base_box
        | {
            "box_id": 2**62,
            "lat_min": -1e9,
            "lat_max": 1e9,
            "lon_min": -1e9,
            "lon_max": 1e9,
        },
    ]
