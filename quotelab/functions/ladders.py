"""Parsing of order-book ladders, encoded as JSON strings `[[price, amount], ...]` with the best level first."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from quotelab.functions.values import evaluate_once

# Matches a JSON array of arrays of numbers. `from_json` would also accept nulls, "NaN" and trailing text, and would
# parse every level. Possessive quantifiers keep matching linear and stack-safe on ladders of any depth.
_WHITESPACE = r"[ \t\r\n]*+"
_NUMBER = rf"-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+{_WHITESPACE}"
_LEVEL = rf"\[{_WHITESPACE}(?:{_NUMBER}(?:,{_WHITESPACE}{_NUMBER})*+)?+\]{_WHITESPACE}"
LADDER_PATTERN = rf"\A{_WHITESPACE}\[{_WHITESPACE}(?:{_LEVEL}(?:,{_WHITESPACE}{_LEVEL})*+)?+\]{_WHITESPACE}\z"


def is_valid_ladder(ladder: str) -> Column:
    return F.col(ladder).rlike(LADDER_PATTERN)


def level_count(ladder: str) -> Column:
    """Return the number of levels, or null if the ladder is malformed."""
    bracket_count = F.expr(
        f"octet_length({ladder}) - octet_length(replace({ladder}, '[', ''))"
    )
    return F.when(is_valid_ladder(ladder), bracket_count - 1)


def best_level(ladder: str) -> Column:
    """Return the first level as an array, or null if the ladder is malformed or the level has fewer than two values."""
    level = F.expr(f"substring_index(substring_index({ladder}, ']', 1), '[', -1)")
    return F.when(
        is_valid_ladder(ladder) & level.contains(","),
        F.split(level, ",").cast("array<double>"),
    )


def parse_levels(ladder: str, sign: int) -> Column:
    """Parse bids (sign 1) or asks (sign -1) into (`price`, `amount`) structs, best first; empty if malformed.

    Entries without a positive price and amount are dropped. Levels are deduplicated by price, keeping the first.
    """

    def add_sort_key(entry: Column, index: Column) -> Column:
        price, amount = F.get(entry, 0), F.get(entry, 1)
        return F.struct(
            (-sign * price).alias("rank"), index.alias("listed"), amount.alias("amount")
        )

    def deduplicate_by_price(entries: Column) -> Column:
        deduped = F.filter(
            entries,
            lambda entry, i: ~F.get(entries, i - 1)["rank"].eqNullSafe(entry["rank"]),
        )
        return F.transform(
            deduped,
            lambda e: F.struct(
                F.abs(e["rank"]).alias("price"), e["amount"].alias("amount")
            ),
        )

    valid = F.filter(
        F.from_json(ladder, "array<array<double>>"),
        lambda e: (F.get(e, 0) > 0) & (F.get(e, 1) > 0),
    )
    levels = evaluate_once(
        F.sort_array(F.transform(valid, add_sort_key)), deduplicate_by_price
    )
    return F.coalesce(F.when(is_valid_ladder(ladder), levels), F.array()).alias(
        "levels"
    )
