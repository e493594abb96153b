"""Read-only integrity checks for a warehouse."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.errors import IntegrityError
from tallyhouse.functions.dates import truncate_to_month
from tallyhouse.operators.quality import SHORT_NAMES, compute_key_metrics
from tallyhouse.session import run_concurrently
from tallyhouse.sources.frames import create_small_dataframe
from tallyhouse.sources.tables import ARCHIVE, EVENTS, ROLLUPS, TENANTS, USERS
from tallyhouse.sources.warehouse import Warehouse

_CHECKED_TABLES = (TENANTS, USERS, EVENTS, ARCHIVE)
_MUST_BE_POSITIVE = ("tenants", "partitions")
_MUST_BE_ZERO = ("duplicate_keys", "null_tenant_ids", "unbuilt_rollups")

_log = logging.getLogger(__name__)


class HealthReport(NamedTuple):
    """The observed value of each integrity check."""

    observed: dict[str, int]

    @property
    def failures(self) -> list[str]:
        """The names of the checks that failed."""
        return [name for name in _MUST_BE_POSITIVE if self.observed[name] == 0] + [
            name for name in _MUST_BE_ZERO if self.observed[name] > 0
        ]

    def require_pass(self) -> None:
        """Raise ``IntegrityError`` if any check failed."""
        if self.failures:
            raise IntegrityError(f"integrity checks failed: {', '.join(self.failures)}")

    def report(self, spark: SparkSession) -> DataFrame:
        """Return one row per check, plus a final ``result`` row with the failure count."""
        failed_checks = {*self.failures, "result"} if self.failures else set()
        rows = [
            (name, value, "FAIL" if name in failed_checks else "PASS")
            for name, value in {**self.observed, "result": len(self.failures)}.items()
        ]
        return create_small_dataframe(
            spark, rows, "check_name string, observed bigint, status string"
        )


def verify_integrity(warehouse: Warehouse) -> HealthReport:
    """Count rows, monthly partitions, duplicate keys, null tenant ids and unbuilt rollups."""
    # Event time is part of the key, so months can be counted in the same pass as the key metrics.
    extra_aggs = {
        EVENTS: [F.size(F.collect_set(truncate_to_month("event_time"))).alias("months")]
    }
    metric_dfs = {
        SHORT_NAMES[table]: compute_key_metrics(
            warehouse.read(table), table.key, *extra_aggs.get(table, ())
        )
        for table in _CHECKED_TABLES
    }
    table_metrics = run_concurrently(
        warehouse.spark, lambda name: metric_dfs[name].first(), metric_dfs
    )
    health = HealthReport(
        {
            **{name: metrics.row_count for name, metrics in table_metrics.items()},
            "partitions": table_metrics[SHORT_NAMES[EVENTS]].months,
            "duplicate_keys": sum(
                metrics.duplicate_keys for metrics in table_metrics.values()
            ),
            "null_tenant_ids": sum(
                metrics.null_tenant_ids for metrics in table_metrics.values()
            ),
            "unbuilt_rollups": sum(not warehouse.has(rollup) for rollup in ROLLUPS),
        }
    )
    if health.failures:
        _log.warning("integrity check: FAIL (%s)", ", ".join(health.failures))
    else:
        _log.info("integrity check: PASS")
    return health
