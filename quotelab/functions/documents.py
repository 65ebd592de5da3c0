"""Helpers for parsing JSON strings into VARIANT values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches up to the next unquoted NaN or Infinity. Possessive quantifiers keep matching linear.
NON_FINITE_PATTERN = (
    r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"NI-]++|-(?!I))*+)(?:NaN|-?Infinity)'
)


def try_parse_json(json_col: str) -> Column:
    """Parse exactly one JSON value, returning null if invalid. Python-style NaN and Infinity literals become null.

    Spark's parser ignores trailing content, so the input is wrapped in an array with its hash as a final sentinel.
    """
    sentinel = F.xxhash64(json_col)
    sanitized = F.regexp_replace(json_col, NON_FINITE_PATTERN, "$1null")
    parsed = F.try_parse_json(
        F.concat(F.lit("["), sanitized, F.lit(","), sentinel.cast("string"), F.lit("]"))
    )
    return F.when(
        F.try_variant_get(parsed, "$[1]", "bigint") == sentinel,
        F.variant_get(parsed, "$[0]", "variant"),
    )


def has_type(value: Column | str, *types: str) -> Column:
    """Check whether a variant has one of the given types, such as OBJECT or STRING. Never returns null."""
    return F.coalesce(
        F.schema_of_variant(value).rlike(f"^(?:{'|'.join(types)})"), F.lit(False)
    )
