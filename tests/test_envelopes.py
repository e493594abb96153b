"""Test JSON envelope parsing. Malformed inputs are intentional."""

import hashlib
import json
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.operators.envelopes import parse_batches
from tallyhouse.plans.ingestion.queries import parse_event_batch
from tallyhouse.sources.tables import BATCHES, EVENT_FIELDS
from tests.builders import at, batch, envelope, create_dataframe
from tests.one_at_a_time import parse_envelope
from tests.support import to_records, read_input_rows

JSON_VALUES = st.recursive(
    st.none()
    | st.booleans()
    | st.integers(-(10**45), 10**45)
    | st.floats(allow_nan=False, allow_infinity=False)
    | st.text('1.5e,]}"\\é '),
    lambda children: st.lists(children) | st.dictionaries(st.text('a1.":\\'), children),
    max_leaves=8,
)


def parsed(spark, envelopes: list[str | None]) -> list[dict]:
    parsed_df = parse_batches(create_dataframe(spark, BATCHES, [batch(1, envelopes)]))
    return sorted(to_records(parsed_df), key=lambda row: row["envelope_index"])


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_matches_reference_parser(spark, request, tables):
    folder = request.getfixturevalue(tables)
    actual = to_records(parse_event_batch(spark, folder))
    expected = {
        (row["batch_id"], index): parse_envelope(text)
        for row in read_input_rows(folder, BATCHES)
        for index, text in enumerate(row["envelopes"] or [])
    }
    assert len(actual) == len(expected)
    for row in actual:
        key = row.pop("batch_id"), row.pop("envelope_index")
        assert (
            row | {"properties": json.loads(row["properties"] or "null")}
            == expected[key]
        )


def test_fields_are_null_unless_input_is_a_single_json_object(spark):
    valid = envelope()
    invalid = [
        None,
        "",
        "null",
        "7",
        f"[{valid}]",
        valid[:-1],
        valid + "x",
        valid * 2,
        f"{valid},{valid}",
    ]
    invalid += ["{1.5: 2}", '{"a": 01.5}', '{"a": 1.}', '{"a": ' + "[" * 5000]
    for row in parsed(spark, invalid):
        assert row["parse_error"] == "not an object", row["envelope"]
        assert all(row[name] is None for name in EVENT_FIELDS)


def test_timestamp_parsing(spark):
    valid = {
        "2026-06-15T03:00:00": at("2026-06-15 03:00"),
        "2026-06-15 03:00:00.5Z": at("2026-06-15 03:00:00.5"),
        "2026-06-15T03:00:00.000001+05:30": at("2026-06-14 21:30:00.000001"),
        "2024-02-29T23:59:59-01:00": at("2024-03-01 00:59:59"),
    }
    invalid = [
        "2026-02-30T00:00:00",
        "2026-06-15T24:00:00",
        "0000-01-01T00:00:00",
        "2026-06-15",
        "2026-06-15T03:00:00.1234567",
        "2026-06-15T03:00:00+0530",
        "2026-06-15T03:00:00\n",
        "now",
        1781492400,
    ]
    rows = parsed(spark, [envelope(event_time=text) for text in [*valid, *invalid]])
    assert [(row["event_time"], row["parse_error"]) for row in rows] == [
        *((timestamp, None) for timestamp in valid.values()),
        *((None, "bad event_time") for _ in invalid),
    ]


def test_parse_error_reports_first_invalid_field_and_ignores_missing_fields(spark):
    rows = parsed(
        spark,
        [
            envelope(event_id="x", tenant_id="x", event_time="x"),
            envelope(event_id=None, tenant_id="x", event_time="x"),
            "{}",
        ],
    )
    assert [row["parse_error"] for row in rows] == [
        "bad event_id",
        "bad tenant_id",
        None,
    ]


def test_fields_parse_as_strings_and_duplicate_keys_use_last_value(spark):
    (row,) = parsed(
        spark,
        ['{"user_id": "a", "user_id": 7, "event_name": true, "session_id": 1.50}'],
    )
    assert (row["user_id"], row["event_name"], row["session_id"]) == (
        "7",
        "true",
        "1.50",
    )


def test_properties_preserve_exact_json_literals(spark):
    texts = [
        "null",
        '"1.50"',
        "1.50",
        "[1e400,10.0,-0.0]",
        f'{{"n":{"9" * 60}.{"1" * 60}}}',
    ]
    rows = parsed(spark, ["{}", *(f'{{"properties": {text}}}' for text in texts)])
    assert [row["properties"] for row in rows] == ["{}", *texts]


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(st.lists(JSON_VALUES, min_size=15, max_size=30))
def test_arbitrary_properties_round_trip(spark, values):
    def parse_exact(text):
        return json.loads(text, parse_float=lambda digits: Decimal(digits).as_tuple())

    rows = parsed(spark, [envelope(properties=value) for value in values])
    assert [parse_exact(row["properties"]) for row in rows] == [
        parse_exact(json.dumps(v)) for v in values
    ]


def test_strings_resembling_number_placeholders_are_preserved(spark):
    # Synthetic strings that mimic the placeholders used to preserve numbers during parsing.
    lookalikes = ["number-5d1f0c7be2a9:abc", f"{hashlib.md5(b'{}').hexdigest()}1.5"]
    envelopes = [
        envelope(user_id=text, properties={text: text, "n": 1.5}) for text in lookalikes
    ]
    for text, row in zip(lookalikes, parsed(spark, envelopes), strict=True):
        assert (row["user_id"], json.loads(row["properties"])) == (
            text,
            {text: text, "n": 1.5},
        )
