"""Multi-tenant product analytics on Spark: ingestion, metrics, rollups and data lifecycle."""

from tallyhouse.session import build_session
from tallyhouse.sources.dataset import Dataset, open_tables
from tallyhouse.sources.warehouse import Warehouse

__all__ = ["Dataset", "Warehouse", "build_session", "open_tables"]
