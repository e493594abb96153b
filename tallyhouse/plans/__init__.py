"""Named queries. Each is a function that takes ``(spark, folder)`` and returns a DataFrame.

``folder`` is a warehouse or a directory with a ``<table name>.parquet`` for each input table. It is
never modified: queries that run a job use a working copy and read their results from it. Queries
that can be expressed in plain SQL have a ``.sql`` file of the same name in the same package.
"""

from datetime import UTC, datetime

# Defaults that make the named queries reproducible. They can be overridden by query arguments.
AS_OF = datetime(2026, 6, 15, 3, tzinfo=UTC)
TENANT_ID = "7c1e5a90-3b42-4d68-9f07-52a8c4e1b6d3"
