"""Column expressions on texts, made of built-in functions only."""

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_ID = 2**63 - 1


def or_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def id_nulls_last(name: str = "doc_id") -> Column:
    """An id to order and join by: rows without one come after all others."""
    return F.coalesce(F.col(name).cast("bigint"), F.lit(MAX_ID))


def words(text: Column | str) -> Column:
    """The runs of characters between ASCII white space; none for null."""
    return F.array_remove(
        F.split(F.regexp_replace(or_empty(text), r"[\x09-\x0D]", " "), " "), ""
    )


def evaluate_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)` with the value computed once per row.

    The optimiser may copy a named column into a lambda that uses it, where it is computed again for every element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def map_windows(
    items: Column, width: int, body: Callable[[Column, Column], Column]
) -> Column:
    """`body(window, start)` for every `width` consecutive items, counted from 1. Fewer items are one short window."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(items) - (width - 1), F.lit(1)))
    return F.transform(starts, lambda start: body(F.slice(items, start, width), start))


def uniform(*keys: Column | str) -> Column:
    """A number in [0, 1) that depends on the keys alone, so that a retried task draws it again."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) / float(2**53)


def array_literal(values: list, data_type: str) -> Column:
    """A long list as one literal, without an expression for every element."""
    return F.from_json(F.lit(json.dumps(values)), data_type)
