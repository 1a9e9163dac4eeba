"""Test parsing of feed documents, messages and scraped pages. The malformed JSON and HTML inputs are synthetic."""

import json

from flightstate.operators import lake_checks
from flightstate.operators.documents import extract_lake_positions, extract_lake_states
from flightstate.operators.messages import decode, validate
from flightstate.operators.pages import convert_pages_to_documents, extract_page_flights
from flightstate.schemas import FEED_FIELDS
from tests.support import (
    CRUISING_STATE,
    START,
    at,
    collect_column,
    frame,
    make_lake_object,
    message,
    named,
    collect_records,
    collect_tuples,
    vector,
)

FOLDER = "feed-1/2026/01/05/01"
POLL_EPOCH_SECONDS = int(at(3700).timestamp())


def lake(spark, *bodies):
    return frame(
        spark,
        "lake_files",
        [
            make_lake_object(f"{FOLDER}/{n:02}.json", body)
            for n, body in enumerate(bodies)
        ],
    )


def test_vector_named_and_mixed_layouts_parse_to_same_state(spark):
    overrides = {
        "sensors": [3, 3, 1],
        "time_position": POLL_EPOCH_SECONDS,
        "spi": True,
        "squawk": "0017",
        "position_source": 2,
    }
    vector_state = vector(**overrides)
    named_state = named(3700, **overrides)
    objects_df = lake(
        spark,
        {
            "time": POLL_EPOCH_SECONDS,
            "states": [vector_state, [*vector_state, "extra"]],
        },
        json.dumps(
            {
                "states": [
                    dict(reversed(named_state.items()))
                    | {"unknown": {"icao24": "other"}}
                ]
            },
            indent=2,
        ),
        {"states": [vector_state, named_state], "time": POLL_EPOCH_SECONDS},
    )
    states = collect_records(
        extract_lake_states(objects_df).select("polled_at", *FEED_FIELDS)
    )
    assert states == [{"polled_at": at(3700)} | CRUISING_STATE | overrides] * 5


def test_skipped_elements_do_not_shift_state_index(spark):
    elements = [
        None,
        vector()[:16],
        7,
        json.dumps(vector()),
        vector(icao24=None),
        [],
        {},
        ["short"],
        vector(),
    ]
    objects_df = lake(spark, {"time": POLL_EPOCH_SECONDS, "states": elements})
    assert collect_tuples(extract_lake_states(objects_df), "state_index", "layout") == [
        (4, "vector"),
        (6, "named"),
        (8, "vector"),
    ]
    assert collect_tuples(
        extract_lake_positions(objects_df, "latitude"), "state_index", "latitude"
    ) == [(1, 20.0), (7, None), (8, 20.0)]


def test_invalid_value_nulls_only_its_own_field(spark):
    invalid_values = {
        "longitude": "n/a",
        "velocity": "NaN",
        "true_track": {"a": [1]},
        "sensors": [1, "x"],
        "on_ground": "yes",
    }
    expected = (
        CRUISING_STATE
        | dict.fromkeys(invalid_values)
        | {"icao24": "123456", "squawk": "7700"}
    )
    overrides = invalid_values | {"icao24": 123456, "squawk": "7700"}
    objects_df = lake(
        spark, {"states": [vector(**overrides)]}, {"states": [named(**overrides)]}
    )
    assert (
        collect_records(extract_lake_states(objects_df).select(*FEED_FIELDS))
        == [expected] * 2
    )
    messages_df = frame(spark, "flight_messages", [message(named(**overrides))])
    assert collect_records(decode(messages_df).select(*FEED_FIELDS)) == [expected]


def test_quoted_values_are_not_coerced_in_documents_or_messages(spark):
    quoted_values = {
        "latitude": "20.5",
        "time_position": " 7",
        "on_ground": "true",
        "sensors": "[1]",
    }
    string_values = {
        "icao24": "~00a1",
        "callsign": 'a\\"1',
        "origin_country": "Đảo",
        "squawk": "true",
    }
    overrides = quoted_values | string_values
    expected = CRUISING_STATE | dict.fromkeys(quoted_values) | string_values
    layouts = (
        [vector(**overrides)],
        [named(**overrides)],
        [vector(**overrides), named(**overrides)],
    )
    objects_df = lake(spark, *({"states": states} for states in layouts))
    assert (
        collect_records(extract_lake_states(objects_df).select(*FEED_FIELDS))
        == [expected] * 4
    )
    messages_df = frame(spark, "flight_messages", [message(named(**overrides))])
    assert collect_records(decode(messages_df).select(*FEED_FIELDS)) == [expected]


def test_duplicate_json_key_does_not_invalidate_file(spark):
    objects_df = lake(
        spark,
        f'{{"states": [{json.dumps(vector())}, {{"icao24": 1, "icao24": "last"}}]}}',
    )
    assert collect_column(extract_lake_states(objects_df), "icao24") == [
        "abc123",
        "last",
    ]
    json_types_df = lake_checks.profile_json_types(objects_df).filter(
        "layout = 'named'"
    )
    assert collect_tuples(json_types_df, "field", "json_kind") == [("icao24", "string")]


def test_timestamp_falls_back_from_state_to_document_to_folder(spark):
    objects_df = lake(
        spark,
        {"time": POLL_EPOCH_SECONDS, "states": [named(3650), named(timestamp="unset")]},
        {"time": "soon", "states": [vector()]},
        {"time": 10**30, "states": [vector()]},
    )
    assert collect_tuples(
        extract_lake_states(objects_df), "polled_at", "ts_source"
    ) == [
        (at(3600), "folder"),
        (at(3600), "folder"),
        (at(3650), "state"),
        (at(3700), "document"),
    ]


def test_audit_classifies_lake_objects(spark):
    valid_json = json.dumps({"states": [vector(), None, vector(icao24=None)]})
    unreadable_bodies = [
        "",
        valid_json[:-1],
        valid_json + " x",
        valid_json + valid_json,
        f"[{valid_json}]",
        "null",
        valid_json.replace('"', "'"),
    ]
    empty_bodies = [
        "{}",
        '{"states": null}',
        '{"states": []}',
        '{"states": {"icao24": "a"}}',
        '{"states": "[[1]]"}',
    ]
    invalid_path_df = frame(
        spark, "lake_files", [make_lake_object("z.json", valid_json)]
    )
    objects_df = lake(
        spark, valid_json, valid_json, *unreadable_bodies, *empty_bodies
    ).union(invalid_path_df)
    audit_rows = collect_records(
        lake_checks.with_duplicate_of(lake_checks.inspect_objects(objects_df)),
        "object_path",
    )
    assert [row["verdict"] for row in audit_rows] == ["ok"] * 2 + ["unreadable"] * 7 + [
        "empty"
    ] * 5 + ["stray"]
    assert [row["duplicate_of"] for row in audit_rows] == [
        None,
        f"{FOLDER}/00.json",
        *[None] * 13,
    ]
    counts = [
        (row["elements"], row["usable"], row["skipped"], row["without_address"])
        for row in audit_rows
    ]
    assert counts == [(3, 2, 1, 1)] * 2 + [(0, 0, 0, 0)] * 13


def test_profile_reports_raw_json_types(spark):
    objects_df = lake(
        spark,
        {"states": [["1", 1.5, None], {"a": [1], "A": {}, "": True}, 5, None, []]},
    )
    assert collect_tuples(
        lake_checks.profile_json_types(objects_df), "layout", "field", "json_kind"
    ) == [
        ("named", "", "boolean"),
        ("named", "A", "object"),
        ("named", "a", "array"),
        ("vector", "0", "string"),
        ("vector", "1", "number"),
        ("vector", "2", "null"),
    ]


def test_message_validation_reports_first_failed_check(spark):
    valid_json = json.dumps(named())
    cases = [
        (None, "empty"),
        ("", "empty"),
        (" ", "malformed"),
        (valid_json[:-1], "malformed"),
        (f"{valid_json},{valid_json}", "malformed"),
        (f"[{valid_json}]", "malformed"),
        ("null", "malformed"),
        (valid_json + ',{"_end_of_text":true}] junk', "malformed"),
        ("{}", "no_address"),
        (named(icao24="", timestamp=None), "no_address"),
        (named(timestamp=1767571200), "bad_time"),
        (named(latitude="20.0"), "no_position"),
        (named(longitude=180.5), "out_of_range"),
        (named(icao24=123, latitude=-90, velocity="fast"), None),
    ]
    messages_df = frame(
        spark, "flight_messages", [message(payload) for payload, _ in cases]
    )
    assert collect_column(validate(messages_df), "reason", "message_id") == [
        reason for _, reason in cases
    ]


def make_html_row(*cells):
    return "<tr>" + "".join(f"<td>{cell}</td>" for cell in cells) + "</tr>"


def pages(spark, *html_pages):
    return frame(
        spark,
        "scraped_pages",
        [
            {"collector_id": 1, "fetched_at": at(0.9), "html": html}
            for html in html_pages
        ],
    )


def test_extracts_flights_from_html_table_rows(spark):
    plain_row = make_html_row("aaa", "TST1", "Testland", "9", "105.5", "20.5", "900")
    link = '<a title="x>y"><b>bbb</b></a>'
    html = "".join(
        [
            f"<script>'{plain_row}'</script><!-- {plain_row} --><table><tr><th>Address</th></tr>",
            make_html_row(
                link,
                "&nbsp;",
                " A &amp; B\n",
                "",
                "-1.25&deg;",
                "<i>2</i>.5",
                "10,500 m",
            ),
            make_html_row(
                "ccc",
                "T<br>2",
                "",
                "",
                "1.5",
                "2.5",
                "-23",
                f"<table>{plain_row}</table>",
            ).replace("<td>", "<TD>"),
            make_html_row("ddd", "", "", "", "1.5", "2.5", "unknown"),
            make_html_row("six", "", "", "", "1.5", "2.5"),
            make_html_row("zero", "", "", "", "-0.00", "2.5", "1"),
            make_html_row("whole", "", "", "", "1.5", "2", "1"),
            make_html_row(" ", "", "", "", "1.5", "2.5", "1"),
        ]
    )
    flights_df = extract_page_flights(pages(spark, html, None, "<p>Nothing</p>"))
    assert collect_tuples(
        flights_df, *flights_df.drop("poll_id", "time_position").columns
    ) == [
        (0, "bbb", None, "A & B", -1.25, 2.5, 10.0),
        (1, "ccc", "T2", "", 1.5, 2.5, 23.0),
        (2, "aaa", "TST1", "Testland", 105.5, 20.5, 900.0),
        (3, "ddd", None, "", 1.5, 2.5, 0.0),
    ]


def test_malformed_html_does_not_drop_valid_rows(spark):
    valid_row = make_html_row("aaa", "", "", "", "1.5", "2.5", "3")
    malformed_fragments = [
        "<tr><td><![ x</td></tr>",
        "<![foo[x]]>",
        f"&#{'9' * 9000};",
        make_html_row("b", *["9" * 100_000] * 6),
    ]
    flights_df = extract_page_flights(
        pages(
            spark,
            *(valid_row + fragment + valid_row for fragment in malformed_fragments),
        )
    )
    assert collect_tuples(flights_df, "poll_id", "icao24") == [
        (poll_id, "aaa") for poll_id in (1, 1, 2, 2, 3, 3, 4, 4)
    ]


def test_parses_cells_and_rows_without_closing_tags(spark):
    html = "".join(
        f"<tr><td>a{n}<br><td><b>TST<td><th>no cell<td><td>1.5<td>2.5<td>{n}"
        for n in range(20_000)
    )
    flights_df = extract_page_flights(pages(spark, html))
    expected = [(n, f"a{n}", "TST", "") for n in range(20_000)]
    assert (
        collect_tuples(flights_df, "altitude", "icao24", "callsign", "origin_country")
        == expected
    )


def test_converts_page_to_feed_document(spark):
    (body,) = collect_column(
        convert_pages_to_documents(
            pages(spark, make_html_row("aaa", "", "Đảo", "", "105.5", "20.5", "900"))
        ),
        "body",
    )
    epoch_seconds = int(START.timestamp())
    state = [
        "aaa",
        None,
        "Đảo",
        epoch_seconds,
        epoch_seconds,
        105.5,
        20.5,
        900,
        False,
        None,
        None,
        None,
        None,
        900,
        None,
        False,
        0,
    ]
    assert json.loads(body) == {"time": epoch_seconds, "states": [state]}
