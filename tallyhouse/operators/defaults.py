"""Default values for columns that are missing or null in the input."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.identifiers import deterministic_uuid
from tallyhouse.functions.json_text import EMPTY_OBJECT
from tallyhouse.policy import DEFAULT_PLAN
from tallyhouse.sources.tables import ARCHIVE, DEDUP_LOG, EVENTS, TENANTS, USERS, Table


def apply_defaults(
    df: DataFrame, table: Table, now: Column, id_source_cols: Sequence[str] = ()
) -> DataFrame:
    """Return ``df`` with every column of ``table``, filling missing or null values with defaults.

    A missing tenant or event id is derived from ``id_source_cols`` (all columns by default), so
    their values must differ between rows that need different ids.
    """
    generated_id = deterministic_uuid(table.name, *(id_source_cols or df.columns))
    empty_json = F.lit(EMPTY_OBJECT)
    defaults = {
        TENANTS: {
            "tenant_id": generated_id,
            "plan_type": F.lit(DEFAULT_PLAN),
            "is_active": F.lit(True),
            "created_at": now,
            "updated_at": now,
        },
        USERS: {"metadata": empty_json, "created_at": now},
        EVENTS: {
            "event_id": generated_id,
            "properties": empty_json,
            "ingested_at": now,
        },
        ARCHIVE: {"properties": empty_json, "archived_at": now},
        DEDUP_LOG: {"received_at": now},
    }[table]

    def fill_column(name: str) -> Column:
        value = (
            F.col(name) if name in df.columns else F.lit(None).cast(table.columns[name])
        )
        return F.coalesce(value, defaults[name]) if name in defaults else value

    return df.withColumns({name: fill_column(name) for name in table.columns})
