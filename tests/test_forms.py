"""Tests for parsing JSON request payloads. All payloads, valid or malformed, are synthetic."""

from innledger.functions.forms import get_field_text, parse_payload
from innledger.jobs.guests import upsert_guests
from tests.support import make_hotel, make_requests, tuples

INVALID_PAYLOADS = [
    None,
    "",
    "null",
    "[]",
    '[{"a": "x"}]',
    '{"a": "x"',
    '{"a": "x"} y',
    "{}, {}",
    "{'a': 1}",
    '{"a": "x"},{"b": "y"}] junk',
    '{"a": "x"},null]',
    '{"a": 01}',
]
EXPECTED_FIELD_VALUES = {
    ' {"a": " x\\u00e9"}\n': " xé",
    '{"a": null}': None,
    '{"A": "x"}': "absent",
    '{"a": "first", "a": "last"}': "last",
    '{"a": "first", "a": null}': None,
    '{"a": 12}': "12",
    '{"b": "\\" 1", "a": 1.50}': "1.50",
    '{"a": -12345678901234567890.10e+2, "b": [1]}': "-12345678901234567890.10e+2",
    '{"a": {"b":1}}': '{"b":1}',
    '{"a": true}': "true",
    '{"a": ["x"]}': '["x"]',
}


def test_parse_payload_returns_null_unless_single_json_object(spark):
    payloads_df = spark.createDataFrame(
        [(text,) for text in INVALID_PAYLOADS], "payload string"
    )
    assert tuples(payloads_df.filter(parse_payload("payload").isNotNull())) == []


def test_get_field_text_returns_values_as_strings(spark):
    payloads_df = spark.createDataFrame(
        [(text,) for text in EXPECTED_FIELD_VALUES], "payload string"
    )
    parsed_df = payloads_df.withColumn("form", parse_payload("payload"))
    assert (
        dict(tuples(parsed_df, "payload", get_field_text("form", "a", "'absent'")))
        == EXPECTED_FIELD_VALUES
    )


def test_upsert_rejects_partial_edits_before_guest_exists(spark):
    full_payload = '{"full_name": "N", "email": "e", "phone": "p", "id_number": "i"}'
    payloads = [
        '{"nationality": "early"}',
        full_payload,
        '{"phone": "q"}',
        '{"email": null}',
        "{",
    ]
    edits = ({"customer_id": 5, "payload": payload} for payload in payloads)
    hotel = make_hotel(spark)
    changes = upsert_guests(hotel, make_requests(spark, "edit_guest", *edits))
    assert tuples(hotel.apply(changes)["guest"]) == [(5, "N", "e", "q", "i", None)]
    rejected = tuples(changes.outputs["refused"], "seq", "reason")
    assert rejected == [(1, "guest_not_found"), (4, "missing_value"), (5, "malformed")]
