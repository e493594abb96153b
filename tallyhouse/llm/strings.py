"""String column expressions shared by several operators."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII whitespace: space and the control characters from tab through carriage return.
WHITESPACE = " \t\n\v\f\r"


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z in ``text``, leaving all other characters unchanged."""
    # Fast path: on pure ASCII, ``lower`` is equivalent to ``translate`` and much faster.
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )
