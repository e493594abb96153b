"""Test column expressions on hand-picked values. Malformed inputs are intentional."""

from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.errors import NumberFormatException
from pyspark.sql import functions as F

from tallyhouse.functions.dates import as_utc, month_start, time_bucket_start
from tallyhouse.functions.identifiers import canonical_uuid, deterministic_uuid
from tallyhouse.functions.json_text import is_valid_json
from tallyhouse.functions.payloads import purchase_amount, string_property
from tallyhouse.functions.ratios import percentage
from tallyhouse.sources.frames import create_small_dataframe
from tallyhouse.sources.tables import EVENTS
from tests.builders import NOW, at, event, create_dataframe, purchase
from tests.support import to_tuples


@pytest.fixture
def apply(spark):
    """Provide a helper that maps each ``properties`` value to the result of ``expression``."""

    def evaluate(expression, texts):
        df = create_small_dataframe(
            spark, [(text,) for text in texts], "properties string"
        )
        return dict(to_tuples(df.select("properties", expression.alias("result"))))

    return evaluate


def test_canonical_uuid_normalizes_supported_formats(apply):
    canonical = "0a1b2c3d-0000-4000-8000-00000000ffff"
    digits = canonical.replace("-", "")
    valid = [canonical, canonical.upper(), digits, f"{{{canonical}}}", "-".join(digits)]
    invalid = [
        None,
        "",
        digits[1:],
        digits + "0",
        digits + "\n",
        f" {digits}",
        "g" + digits[1:],
    ]
    invalid += ["{" + digits, digits + "}", "{{" + digits + "}}"]
    expected = dict.fromkeys(valid, canonical) | dict.fromkeys(invalid)
    assert apply(canonical_uuid(F.col("properties")), expected) == expected


def test_generated_uuids_are_canonical_unique_and_deterministic(spark):
    def generate_ids(num_partitions):
        df = spark.range(0, 2000, 1, num_partitions).select(
            deterministic_uuid("x", "id").alias("made")
        )
        return set(to_tuples(df.withColumn("read", canonical_uuid(F.col("made")))))

    assert len(generate_ids(1)) == 2000
    assert all(generated == canonical for generated, canonical in generate_ids(1))
    assert generate_ids(1) == generate_ids(7)


def test_json_must_be_exactly_one_value(apply):
    valid = ["{}", " [1] ", "null", '"x"', "1e999", '{"a": 1, "a": 2}']
    invalid = [
        None,
        "",
        " ",
        "{} x",
        "{}{}",
        "{},{}",
        "1]",
        "1,2",
        "{'a': 1}",
        "NaN",
        "01",
        "[1,]",
    ]
    expected = dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)
    assert apply(is_valid_json(F.col("properties")), expected) == expected


def test_string_property_extracts_only_top_level_strings(apply):
    expected = {
        '{"k": "v"}': "v",
        '{"k": ""}': "",
        '{"k": 1, "k": "last"}': "last",
        '{"k": "first", "k": null}': None,
        '{"k": 7}': None,
        '{"K": "v"}': None,
        '{"outer": {"k": "v"}}': None,
        '[{"k": "v"}]': None,
    }
    assert apply(string_property("k"), expected) == expected


def test_purchase_amount_preserves_decimal_precision(spark):
    amounts = {
        "123456789012345678.123456": Decimal("123456789012345678.123456"),
        '"-2.5"': Decimal("-2.5"),
        "1e2": Decimal(100),
        "0.0000005": Decimal("0.000001"),
        '1, "amount": 2': Decimal(2),
        "null": None,
    }
    df = create_dataframe(spark, EVENTS, [purchase(amount) for amount in amounts])
    assert to_tuples(df.select(purchase_amount())) == [
        (value,) for value in amounts.values()
    ]


@pytest.mark.parametrize("amount", ['"abc"', '""', "true", "[1]"])
def test_invalid_amount_raises_only_for_purchase_events(spark, amount):
    click_df = create_dataframe(
        spark, EVENTS, [event(properties=f'{{"amount": {amount}}}')]
    )
    assert to_tuples(click_df.select(purchase_amount())) == [(None,)]
    with pytest.raises(NumberFormatException):
        create_dataframe(spark, EVENTS, [purchase(amount)]).select(
            purchase_amount()
        ).collect()


def test_percentage_rounds_half_away_from_zero(spark):
    df = create_small_dataframe(
        spark, [(23, 160), (1, 3), (5, 5), (0, 0)], "part bigint, whole bigint"
    )
    actual = to_tuples(df.select(percentage(F.col("part"), F.col("whole"), 2)))
    assert actual == [
        (Decimal("14.38"),),
        (Decimal("33.33"),),
        (Decimal(100),),
        (None,),
    ]


def test_time_buckets_are_half_open_before_and_after_epoch(spark):
    bucket_starts_df = spark.range(-3, 4).select(
        time_bucket_start(F.col("id"), timedelta(microseconds=3))
    )
    assert to_tuples(bucket_starts_df) == [(-3,), (-3,), (-3,), (0,), (0,), (0,), (3,)]


def test_month_start_uses_utc():
    assert month_start(NOW, 12) == date(2025, 6, 1)
    assert month_start(NOW, 6) == date(2025, 12, 1)
    new_year_utc_plus_2 = datetime(2026, 1, 1, tzinfo=timezone(timedelta(hours=2)))
    assert month_start(new_year_utc_plus_2) == date(2025, 12, 1)
    assert as_utc(datetime(2026, 1, 1)) == at("2026-01-01")
