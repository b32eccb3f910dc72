"""Test validation, decoding and revision tracking of API responses."""

import json
import os

from stocktide.operators import feed
from stocktide.sources.inputs import read_response_files
from stocktide.sources.tables import PAYLOADS
from tests.building import (
    HEADER,
    timestamp_for_day,
    make_df,
    collect_by_key,
    make_payload,
    settings,
    make_sales_payload,
    values,
)


def decode(header, *records):
    return feed.decode_records(make_df(PAYLOADS, [make_payload(1, [header, *records])]))


def test_only_complete_array_of_arrays_is_valid(spark):
    # The malformed response bodies are synthetic.
    expected_statuses = {
        '[["a"],["1"]]': "ok",
        ' [["a"],\n[]]\n': "ok",
        '[["a"]]': "empty",
        '[["a"],["1"]': "invalid",
        '[["a"],["1"]] and more': "invalid",
        '[["a"],["1"]]}': "invalid",
        '[["a"],["1"]],"x":1': "invalid",
        '[["a"],["1"]],"end":0} <html>': "invalid",
        '[["a"],["1"]],[["b"]]': "invalid",
        '[["a"],["1"]],[["b"]]] <html>': "invalid",
        '[["a"],null]': "invalid",
        '[["a"],"1"]': "invalid",
        "[['a'],['1']]": "invalid",
        '{"error": "unknown area"}': "invalid",
        "[]": "invalid",
        "": "invalid",
        None: "invalid",
    }
    responses_df = make_df(
        PAYLOADS,
        [
            make_payload(payload_id, body)
            for payload_id, body in enumerate(expected_statuses)
        ],
    )
    actual = collect_by_key(
        feed.response_statuses(responses_df), "payload_id", "status"
    )
    assert actual == dict(enumerate(expected_statuses.values()))


def test_newer_failed_response_does_not_supersede_latest_valid_response(spark):
    responses = [
        make_sales_payload(1, "US", [1]) | {"fetched_at": timestamp_for_day(2)},
        make_sales_payload(2, "US", [1, 2]),
        make_sales_payload(2, "US", [1, 2]),
        make_sales_payload(3, "US", [1]) | {"http_status": 500},
        make_sales_payload(4, "US", [1]) | {"http_status": None},
    ]
    validated_df = feed.validate_responses(make_df(PAYLOADS, responses))
    assert collect_by_key(
        validated_df, "payload_id", "status", "records", "is_current"
    ) == {
        1: ("ok", 1, False),
        2: ("ok", 2, True),
        3: ("http_error", None, False),
        4: ("http_error", None, False),
    }


def test_ragged_records_map_to_header_by_position(spark):
    records_df = decode(
        ["cell_value", "time_slot_id", "category_code", "time"],
        ["10", "0", "448", "2024-01"],
        ["11", "2024-02", "448", ""],
        ["12", "0"],
        [13, "0", "448", "2024-04", "extra"],
        [],
    )
    assert collect_by_key(
        records_df,
        "record_no",
        "cell_value",
        "time_slot_id",
        "category_code",
        "error_data",
    ) == {
        1: ("10", "2024-01", "448", None),
        2: ("11", "2024-02", "448", None),
        3: ("12", "0", None, None),
        4: ("13", "2024-04", "448", None),
        5: (None, None, None, None),
    }


def test_duplicate_header_field_uses_last_value_present_in_record(spark):
    records_df = decode(
        ["cell_value", "us", "cell_value"],
        ["a", "1", "b"],
        ["a", "1"],
        ["a", "1", None],
    )
    assert collect_by_key(records_df, "record_no", "cell_value") == {
        1: "b",
        2: "a",
        3: None,
    }


def test_header_drift_reports_missing_extra_and_duplicate_fields(spark):
    drift_df = feed.header_drift(
        make_df(PAYLOADS, [make_payload(1, [[*HEADER[:-1], "Time", "us", "us"]])])
    )
    assert values(drift_df, "missing_fields", "extra_fields", "has_repeat") == [
        ("error_data,time", "Time", True)
    ]


def test_revisions_compare_consecutive_valid_responses(spark):
    responses = [
        make_sales_payload(1, "US", [10, 20, 30]),
        make_payload(2, "[]"),
        make_sales_payload(3, "US", [10, None]),
        make_sales_payload(4, "US", [10, None, 35]),
        make_sales_payload(5, "east", [1]),
    ]
    revisions_df = feed.revisions(make_df(PAYLOADS, responses))
    columns = (
        "payload_id",
        "previous_payload_id",
        "period",
        "change",
        "old_value",
        "new_value",
    )
    assert values(revisions_df, *columns) == [
        (3, 1, "2024-02", "revised", "20", None),
        (3, 1, "2024-03", "removed", "30", None),
        (4, 3, "2024-03", "added", None, "35"),
    ]


def test_response_files_get_area_from_partition_directory(spark, tmp_path):
    for area, offset_seconds in (("US", 0), ("007", 86_400)):
        response_path = tmp_path / f"geo_level={area}" / "response.json"
        response_path.parent.mkdir()
        response_path.write_text(
            json.dumps([["cell_value"], [f"for {area}"]], indent=1)
        )
        os.utime(response_path, (1_767_225_600 + offset_seconds,) * 2)
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        responses_df = read_response_files(spark, str(tmp_path))
        assert collect_by_key(responses_df, "geo_level", "fetched_at") == {
            "US": timestamp_for_day(0),
            "007": timestamp_for_day(1),
        }
    decoded = collect_by_key(
        feed.decode_records(responses_df), "geo_level", "cell_value"
    )
    assert decoded == {"US": "for US", "007": "for 007"}


def test_freshness_counts_rejections_since_latest_valid_response(spark):
    recovered = [make_payload(1, "[]"), make_sales_payload(2, "US", [1])]
    stale = [
        make_sales_payload(3, "stale", [1]),
        make_payload(5, "[]", "stale"),
        make_payload(9, None, "stale"),
    ]
    responses_df = make_df(
        PAYLOADS, [*recovered, *stale, *stale, make_payload(4, "[]", "never")]
    )
    freshness_df = feed.freshness(feed.response_statuses(responses_df))
    assert collect_by_key(
        freshness_df, "geo_level", "responses", "refused_since", "days_behind"
    ) == {
        "US": (2, 0, 0),
        "stale": (3, 2, 6),
        "never": (1, 1, None),
    }


def test_revision_profile_groups_by_observation_age(spark):
    vintages = [[100, 0, 50, 7], [150, 5, "(S)", 7], [112.5, 5, 60, 14]]
    responses = [
        make_sales_payload(payload_id, "US", sales)
        for payload_id, sales in enumerate(vintages)
    ]
    assert values(feed.revision_profile(make_df(PAYLOADS, responses))) == [
        (21, 1, 1, 1.0, 1.0, 1.0),
        (24, 2, 1, 0.125, 0.375, 0.5),
    ]
