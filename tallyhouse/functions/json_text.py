"""JSON parsing with the variant type, which preserves value types and decimal precision."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EMPTY_OBJECT = "{}"

_STRING = r'"(?:[^"\\]++|\\.)*+"'
_SHORT_INTEGER = r"-?\d{1,38}+(?![\d.eE])"
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
_NEXT_LOSSY_NUMBER = (
    rf'\G((?:[^"\d-]++|{_STRING}|{_SHORT_INTEGER})*+)({_NUMBER})(?=\s*[,\]}}])'
)


def parse_json_strict(text: Column) -> Column:
    """Parse ``text`` in an array with a sentinel. Extract it with :func:`unwrap_parsed_json`.

    Spark's parser stops after the first value and so accepts ``{} junk``. Appending the text's
    hash as a sentinel makes trailing content detectable.
    """
    sentinel = F.xxhash64(text).cast("string")
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(","), sentinel, F.lit("]"))
    )
    return F.struct(wrapped.alias("sealed"), sentinel.alias("seal"))


def unwrap_parsed_json(parsed: Column) -> Column:
    """Extract the value from a :func:`parse_json_strict` result; null if the JSON was invalid."""
    sentinel_matches = (
        F.try_variant_get(parsed["sealed"], "$[1]", "string") == parsed["seal"]
    )
    return F.when(
        sentinel_matches, F.try_variant_get(parsed["sealed"], "$[0]", "variant")
    )


def is_valid_json(text: Column) -> Column:
    """Check whether ``text`` is exactly one JSON value."""
    return unwrap_parsed_json(parse_json_strict(text)).isNotNull()


def number_tag(text: Column) -> Column:
    """Return the digest of ``text`` as a marker that cannot occur in it, even in escaped form."""
    return F.md5(text)


def protect_numbers(text: Column, tag: Column) -> Column:
    """Encode numbers that a variant would reformat or round as strings prefixed with ``tag``."""
    return F.regexp_replace(
        text, _NEXT_LOSSY_NUMBER, F.concat(F.lit('$1"'), tag, F.lit('$2"'))
    )


def restore_numbers(text: Column, tag: Column) -> Column:
    """Undo :func:`protect_numbers` in JSON text, or in a single value extracted as a string."""
    pattern = F.concat(F.lit('"'), tag, F.lit(r'([^"]*)"|\A'), tag)
    return F.when(text.contains(tag), F.regexp_replace(text, pattern, "$1")).otherwise(
        text
    )


def get_variant_field(variant: Column, name: str, as_type: str = "variant") -> Column:
    """Extract the top-level field ``name`` from a variant; null if it is missing."""
    return F.try_variant_get(variant, f"$['{name}']", as_type)


def variant_to_map(variant: Column) -> Column:
    """Convert a variant's top-level fields to a map; null unless it is an object."""
    return F.try_variant_get(variant, "$", "map<string,variant>")


def string_value(variant: Column) -> Column:
    """Return a variant's value if it is a JSON string; null for any other type."""
    return F.when(F.schema_of_variant(variant) == "STRING", variant.cast("string"))


def json_type(variant_type: Column) -> Column:
    """Map a type reported by ``schema_of_variant`` to its JSON type name."""
    return (
        F.when(variant_type == "STRING", "string")
        .when(variant_type == "BOOLEAN", "boolean")
        .when(variant_type == "VOID", "null")
        .when(variant_type.startswith("OBJECT"), "object")
        .when(variant_type.startswith("ARRAY"), "array")
        .otherwise("number")
    )
