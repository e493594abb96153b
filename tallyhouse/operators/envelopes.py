"""Parse batches of JSON envelopes into typed event rows."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.identifiers import canonical_uuid
from tallyhouse.functions.json_text import (
    EMPTY_OBJECT,
    get_variant_field,
    number_tag,
    parse_json_strict,
    protect_numbers,
    restore_numbers,
    unwrap_parsed_json,
)
from tallyhouse.sources.tables import EVENT_FIELDS

# Stricter than Spark's cast, which also accepts a bare year, time zone names and extra digits.
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d{1,6})?(?:Z|[+-]\d\d:\d\d)?\z"
)


def _parse_timestamp(text: Column) -> Column:
    return F.regexp_extract(text, _TIMESTAMP_PATTERN, 0).try_cast("timestamp")


# Fields that can be present but fail to parse, in the order their errors are reported.
_FIELD_PARSERS = {
    "event_id": canonical_uuid,
    "tenant_id": canonical_uuid,
    "event_time": _parse_timestamp,
}


def parse_batches(batches: DataFrame) -> DataFrame:
    """Deduplicate batches and parse one row per envelope, with its batch and ``envelope_index``."""
    envelopes = batches.dropDuplicates(["batch_id"]).select(
        "batch_id",
        "received_at",
        F.posexplode("envelopes").alias("envelope_index", "envelope"),
    )
    return parse_envelopes(envelopes)


def parse_envelopes(df: DataFrame) -> DataFrame:
    """Add the event fields parsed from the JSON column ``envelope``, and a ``parse_error``.

    A field is null if it is missing, null or unparseable. ``properties`` remains JSON with full
    numeric precision and defaults to ``{}`` if missing. Malformed envelopes never fail the job.
    """
    document = F.col("document")
    raw_fields = {
        name: get_variant_field(document, name, "string") for name in EVENT_FIELDS
    }
    raw_fields["properties"] = F.when(
        document.isNotNull(),
        F.coalesce(
            F.to_json(get_variant_field(document, "properties")), F.lit(EMPTY_OBJECT)
        ),
    )
    default_parser = partial(restore_numbers, tag=F.col("tag"))
    parsed_fields = {
        name: _FIELD_PARSERS.get(name, default_parser)(F.col(f"{name}_text"))
        for name in raw_fields
    }
    error = F.when(document.isNull(), "not an object")
    for name in _FIELD_PARSERS:
        error = error.when(
            F.col(f"{name}_text").isNotNull() & F.col(name).isNull(), f"bad {name}"
        )

    is_object = F.col("envelope").rlike(r"\A\s*\{")
    return (
        df.withColumn("tag", number_tag(F.col("envelope")))
        .withColumn("protected", protect_numbers(F.col("envelope"), F.col("tag")))
        .withColumn("parsed", parse_json_strict(F.col("protected")))
        .withColumn("document", F.when(is_object, unwrap_parsed_json(F.col("parsed"))))
        .withColumns({f"{name}_text": text for name, text in raw_fields.items()})
        .withColumns(parsed_fields)
        .select(*df.columns, *EVENT_FIELDS, error.alias("parse_error"))
    )
