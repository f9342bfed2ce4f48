"""Validating and translating service calls. All bodies here, sound or broken, are made up for the tests."""

import pytest

from riskloom.operators import requests
from riskloom.plans import calls
from tests.comparing import collect_sorted


@pytest.fixture
def log(frame):
    def build_log(*entries):
        rows = (
            [request_id, *entry, None, None][:5]
            for request_id, entry in enumerate(entries)
        )
        return frame(
            "request_id bigint, endpoint string, body string, threshold double, top_n bigint",
            *rows
        )

    return build_log


def test_rejects_bodies_with_malformed_json_or_wrong_shape(log):
    predict_bodies = [
        None,
        "",
        " ",
        "null",
        "3",
        '"{}"',
        "[]",
        "[{}]",
        "{} {}",
        "{},{}",
        "{}]",
        '{}],[{"seal":"1"}]]',
    ]
    predict_bodies += [
        '{"age_years":NaN}',
        '{"age_years":01}',
        '{"age_years":1,}',
        '{"gender":"M"',
        "{} trailing",
        "{'a':1}",
    ]
    batch_bodies = [
        None,
        "",
        "null",
        "{}",
        "[3]",
        "[null]",
        "[{},[]]",
        "[[{}]]",
        "[{}],[{}]",
        "[{}]]",
        '[{},""]',
    ]
    validated_df = requests.validate(
        log(
            *(("predict", body) for body in predict_bodies),
            *(("batch", body) for body in batch_bodies)
        )
    )
    assert (
        collect_sorted(
            validated_df.filter(
                "errors != 'bad_body' OR n_items IS NOT NULL OR is_valid"
            ),
            "body",
        )
        == []
    )


def test_each_error_code_is_reported_once(log):
    expected = {
        ("predict", " { } "): (1, ""),
        ("batch", "[]"): (0, ""),
        (
            "predict",
            '{"gender":null,"ext_source_1":"1.0","ext_source_2":0,"applicant_id":1e3}',
            1,
            99,
        ): (1, ""),
        ("predict", '{"applicant_id":123456789012345678901234567890}'): (1, ""),
        ("predict", '{"gender":"X","gender":"M"}'): (1, ""),
        ("predict", '{"Gender":null}'): (1, "unknown_field"),
        ("predict", '{"gender":["M"]}'): (1, "bad_choice"),
        ("predict", '{"education":"higher education"}'): (1, "bad_choice"),
        ("predict", '{"applicant_id":1.5}'): (1, "bad_number"),
        ("predict", '{"age_years":true}'): (1, "bad_number"),
        ("predict", '{"ext_source_1":"inf"}'): (1, "bad_number"),
        ("predict", '{"total_income":""}'): (1, "bad_number"),
        ("explain", "{}", None, 21): (1, "bad_parameter"),
        ("predict", "[", -0.1): (None, "bad_body,bad_parameter"),
        ("batch", '[{"x":1,"ext_source_3":1.01},{"y":2,"gender":1}]'): (
            2,
            "bad_choice,out_of_range,unknown_field",
        ),
    }
    actual = collect_sorted(
        requests.validate(log(*expected)), "request_id", "n_items", "errors"
    )
    assert {entry: result[1:] for entry, result in zip(expected, actual)} == expected


def test_numbers_are_validated_without_precision_loss(log):
    bodies = [
        '{"total_income":1e999}',
        '{"total_income":"1e999"}',
        '{"applicant_id":1.0000000000000000001}',
    ]
    bodies += [
        '{"applicant_id":9007199254740993.0,"total_income":-0.5E+1}',
        r'{"gender":"\" 1","applicant_id":2}',
    ]
    validated_df = requests.validate(log(*(("predict", body) for body in bodies)))
    assert collect_sorted(validated_df, "request_id", "errors") == list(
        enumerate(["", "", "bad_number", "", "bad_choice"])
    )
    items = collect_sorted(
        requests.to_applications(validated_df),
        "request_id",
        "sk_id_curr",
        "amt_income_total",
    )
    assert items == [(0, 0, None), (1, 0, None), (3, 9007199254740993, -5)]


def test_years_are_converted_to_negative_whole_days(log):
    validated_df = requests.validate(
        log(("batch", '[{"age_years":34.5},{"age_years":"35.5"},{"age_years":1e30}]'))
    )
    for rounding, expected in (
        ("rint", [-12592, -12958, None]),
        ("trunc", [-12592, -12957, None]),
    ):
        assert collect_sorted(
            requests.to_applications(validated_df, rounding), "item_no", "days_birth"
        ) == list(enumerate(expected))


def test_ids_default_to_item_index_only_when_all_are_missing(log):
    validated_df = requests.validate(
        log(
            ("batch", '[{},{"applicant_id":null}]'),
            ("batch", '[{},{"applicant_id":"7.0"}]'),
        )
    )
    items = collect_sorted(
        requests.to_applications(validated_df), "request_id", "item_no", "sk_id_curr"
    )
    assert items == [(0, 0, 0), (0, 1, 1), (1, 0, None), (1, 1, 7)]


def test_invalid_requests_are_quarantined_intact_without_duplicates(lake, log):
    requests_df = log(("predict", "{}"), ("predict", "{broken"))
    for _ in range(2):
        calls.validate_and_store_requests(lake, requests_df.union(requests_df))
    assert collect_sorted(
        lake.table(calls.REQUESTS_PATH).read("valid"), "request_id"
    ) == [(0,)]
    assert collect_sorted(
        lake.table(calls.REQUESTS_PATH).read("quarantine"), "body", "errors"
    ) == [("{broken", "bad_body")]
