"""UUID parsing and generation. Output is always in canonical lowercase 8-4-4-4-12 form."""

import re
from uuid import UUID

from pyspark.sql import Column
from pyspark.sql import functions as F

_UUID_HEX_PATTERN = r"\A[0-9a-f]{32}\z|(?<=\A\{)[0-9a-f]{32}(?=\}\z)"


def canonical_uuid(text: Column) -> Column:
    """Normalize a UUID, accepting any case, hyphenation or one pair of braces; null if invalid."""
    digits = F.regexp_substr(
        F.lower(F.replace(text, F.lit("-"))), F.lit(_UUID_HEX_PATTERN)
    )
    return F.regexp_replace(digits, "(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5")


def parse_uuid(text: str) -> str | None:
    """Normalize a Python string using the same rules as :func:`canonical_uuid`."""
    digits = text.replace("-", "").lower()
    return (
        str(UUID(digits))
        if re.search(_UUID_HEX_PATTERN.replace(r"\z", r"\Z"), digits)
        else None
    )


def deterministic_uuid(namespace: str, *key_columns: Column | str) -> Column:
    """Generate a version 8 UUID from the SHA-256 of ``namespace`` and a row's key columns.

    A random id would change whenever Spark recomputes a lost partition or a job is rerun. This
    one is stable across evaluations, so it does not need to be materialized.
    """
    digest = F.sha2(
        F.concat(F.lit(namespace), F.struct(*key_columns).cast("string")), 256
    )
    return F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12}).*", "$1-$2-8$3-8$4-$5"
    )
