"""Upsert user profiles from events and imported files."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import timestamp_literal
from tallyhouse.functions.json_text import is_valid_json
from tallyhouse.operators.defaults import apply_defaults
from tallyhouse.operators.joins import with_match_flag, find_existing_keys
from tallyhouse.sources.tables import USER_KEY, USERS

# Columns that an import may update on an existing profile.
_UPDATABLE_COLUMNS = ("email", "display_name", "metadata")


def activity_bounds(events: DataFrame) -> DataFrame:
    """Return each user's ``first_seen_at`` and ``last_seen_at``. ``events`` may be a stream."""
    return (
        events.dropna(subset=[*USER_KEY, "event_time"])
        .groupBy(*USER_KEY)
        .agg(
            F.min("event_time").alias("first_seen_at"),
            F.max("event_time").alias("last_seen_at"),
        )
    )


def sync_user_activity(users: DataFrame, events: DataFrame) -> DataFrame:
    """Upsert ``users`` from ``events``, adding new users and extending existing activity bounds.

    A new profile's creation time is the earliest ``ingested_at`` of its events. Bounds never
    shrink, so the update is idempotent and independent of event order.
    """
    activity = events.groupBy(*USER_KEY).agg(
        F.min("event_time").alias("earliest"),
        F.max("event_time").alias("latest"),
        F.min("ingested_at").alias("arrived_at"),
    )
    merged = users.join(activity, list(USER_KEY), "full").withColumns(
        {
            "first_seen_at": F.least("first_seen_at", "earliest"),
            "last_seen_at": F.greatest("last_seen_at", "latest"),
        }
    )
    return apply_defaults(merged, USERS, F.col("arrived_at")).select(*USERS.columns)


def outermost_activity(events: DataFrame) -> DataFrame:
    """Reduce ``events`` to at most two rows per user: the earliest and latest event times.

    The result is equivalent to ``events`` as input to :func:`sync_user_activity`.
    """
    bounds = F.array_distinct(F.array(F.min("event_time"), F.max("event_time")))
    return (
        events.groupBy(*USER_KEY)
        .agg(bounds.alias("ends"), F.min("ingested_at").alias("ingested_at"))
        .select(*USER_KEY, F.explode("ends").alias("event_time"), "ingested_at")
    )


def validate_imports(imports: DataFrame, tenants: DataFrame) -> DataFrame:
    """Add ``reject_reason`` to imported profile rows; null for valid rows."""
    metadata = F.col("metadata")
    reason = (
        F.when(F.col("user_id").isNull(), "missing user_id")
        .when(~F.col("has_tenant"), "unknown tenant")
        .when(metadata.isNotNull() & ~is_valid_json(metadata), "invalid metadata")
    )
    flagged = with_match_flag(imports, tenants, ["tenant_id"], "has_tenant")
    return flagged.select(*imports.columns, reason.alias("reject_reason"))


def classify_imports(users: DataFrame, validated: DataFrame) -> DataFrame:
    """Label each distinct import as ``rejected``, ``superseded``, ``inserted`` or ``updated``."""
    is_rejected = F.col("reject_reason").isNotNull()
    by_user = validated.where(~is_rejected).groupBy(*USER_KEY)
    latest_imports = by_user.agg(F.max("import_id").alias("import_id"))
    existing_keys = find_existing_keys(latest_imports, users, USER_KEY)
    outcomes = with_match_flag(
        latest_imports, existing_keys, USER_KEY, "is_known"
    ).select(
        "import_id",
        F.when(F.col("is_known"), "updated").otherwise("inserted").alias("outcome"),
    )
    skipped_outcome = F.when(is_rejected, "rejected").otherwise("superseded")
    joined = validated.distinct().join(outcomes, "import_id", "left")
    return joined.withColumn("outcome", F.coalesce("outcome", skipped_outcome))


def merge_profiles(users: DataFrame, imports: DataFrame, as_of: datetime) -> DataFrame:
    """Upsert each user's latest import row into ``users``.

    Imported nulls do not overwrite existing values, and activity bounds are preserved.
    """
    latest_imports = imports.groupBy("user_id", "tenant_id").agg(
        F.max_by(F.struct(*_UPDATABLE_COLUMNS, "created_at"), "import_id").alias(
            "imported"
        )
    )
    merged = users.join(latest_imports, ["user_id", "tenant_id"], "full").withColumns(
        {name: F.coalesce(f"imported.{name}", name) for name in _UPDATABLE_COLUMNS}
        | {"created_at": F.coalesce("created_at", "imported.created_at")}
    )
    return apply_defaults(merged, USERS, timestamp_literal(as_of)).select(
        *USERS.columns
    )
