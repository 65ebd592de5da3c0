"""Compute level changes between full-depth order book snapshots, and market order execution costs.

Ladders are shuffled as compact strings, then parsed and processed as arrays within each row. Levels are never
exploded and shuffled, so the number of shuffled rows is independent of book depth.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelab.functions import ladders, quotes
from quotelab.functions.quotes import SIDES
from quotelab.functions.values import evaluate_once
from quotelab.functions.variants import explode_variants
from quotelab.operators.feeds import SESSION, with_session_date
from quotelab.operators.series import Series, latest

SNAPSHOTS = Series(SESSION, ["ts_us", "snapshot_id"])
ORDER_SIZES = tuple(int(quotes.quantity(size_idx)) for size_idx in range(5))

# The side of the book that each market order takes liquidity from.
BOOK_SIDE_BY_ORDER_SIDE = {"buy": "ask", "sell": "bid"}

# An order is fully filled once its remaining quantity is within this tolerance, to allow for floating-point error.
QUANTITY_EPSILON = 1e-9


def _distinct_snapshots(books: DataFrame) -> DataFrame:
    return books.select(
        "snapshot_id", "exchange", "symbol", "ts_us", "bids", "asks"
    ).distinct()


def _diff_ladders(old: Column, new: Column) -> Column:
    """Return the levels that differ between two ladders. Sorting by price makes a level's two versions adjacent."""

    def tag_levels(levels: Column, is_new: bool) -> Column:
        def tag_level(level: Column, index: Column) -> Column:
            return F.struct(
                level["price"].alias("price"),
                F.lit(is_new).alias("is_new"),
                _level_struct(level, index + 1),
            )

        return F.transform(levels, tag_level)

    def find_changes(merged: Column) -> Column:
        def pair_versions(version: Column, index: Column) -> Column:
            def has_same_price(offset: int) -> Column:
                return F.get(merged, index + offset)["price"].eqNullSafe(
                    version["price"]
                )

            before = F.when(~version["is_new"], version["at"]).when(
                has_same_price(-1), F.get(merged, index - 1)["at"]
            )
            after = F.when(version["is_new"], version["at"])
            return F.when(
                ~has_same_price(1),
                F.struct(
                    version["price"].alias("price"),
                    before.alias("old"),
                    after.alias("new"),
                ),
            )

        pairs = F.transform(merged, pair_versions)
        return F.filter(
            pairs, lambda pair: ~pair["old"]["amount"].eqNullSafe(pair["new"]["amount"])
        )

    return evaluate_once(
        F.sort_array(F.concat(tag_levels(old, False), tag_levels(new, True))),
        find_changes,
    )


def _level_struct(level: Column, rank: Column) -> Column:
    return F.struct(level["amount"].alias("amount"), rank.alias("level")).alias("at")


def depth_changes(books: DataFrame) -> DataFrame:
    """Return one row per snapshot, side and price whose amount changed since the session's previous snapshot.

    Each side is compared with its last valid ladder, or an empty one at the start of a session. A level is `added`,
    `removed` or `resized`; an absent level has amount 0 and a null rank. Input rows are deduplicated.
    """
    ladder_by_side = {
        side: F.when(
            ladders.is_valid_ladder(f"{side}s"),
            F.struct("snapshot_id", ladders.parse_levels(f"{side}s", sign)),
        )
        for side, sign in SIDES.items()
    }
    series = SNAPSHOTS.fitted(with_session_date(books))
    snapshots = series.partitioned(with_session_date(_distinct_snapshots(books)))
    # A generator hides the lambdas from Spark's constraint propagation, which can fail on them below a union.
    parsed = snapshots.select("*", explode_variants([ladder_by_side])).drop(
        "bids", "asks"
    )
    previous_ladders = {f"{side}_before": latest(side, own_row=False) for side in SIDES}
    sides = explode_variants(
        {"side": side, "now": F.col(side), "before": F.col(f"{side}_before")}
        for side in SIDES
    )
    level_changes = _diff_ladders(
        F.coalesce("before.levels", F.array()), F.col("now.levels")
    )
    return (
        series.scan(parsed, **previous_ladders)
        .select("snapshot_id", "exchange", "symbol", "ts_us", sides)
        .select("*", F.inline(level_changes))
        .selectExpr(
            "snapshot_id",
            "side",
            "price",
            "exchange",
            "symbol",
            "timestamp_micros(ts_us) AS ts",
            "before.snapshot_id AS previous_snapshot_id",
            "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'resized' END AS change_type",
            "coalesce(old.amount, 0) AS old_amount",
            "coalesce(new.amount, 0) AS new_amount",
            "old.level AS old_level",
            "new.level AS new_level",
        )
    )


def _walk_book(levels: Column, quantity: Column) -> Column:
    """Consume liquidity level by level until the quantity is filled."""

    def build_state(*values: Column | float) -> Column:
        return F.struct(
            *map(
                Column.alias,
                map(F.lit, values),
                ("used", "filled", "value", "impact", "last_price"),
            )
        )

    def consume_level(acc: Column, level: Column) -> Column:
        remaining_qty = quantity - acc["filled"]
        price = level["price"]
        fill_qty = F.least(level["amount"], remaining_qty)
        slippage = F.abs(price - levels[0]["price"])
        totals = (
            acc["filled"] + fill_qty,
            acc["value"] + fill_qty * price,
            acc["impact"] + fill_qty * slippage,
        )
        return F.when(
            remaining_qty > QUANTITY_EPSILON,
            build_state(acc["used"] + 1, *totals, price),
        ).otherwise(acc)

    return F.aggregate(levels, build_state(0, 0.0, 0.0, 0.0, 0.0), consume_level)


def order_costs(books: DataFrame, sizes: Sequence[float] = ORDER_SIZES) -> DataFrame:
    """Simulate a market buy and sell of each size against every snapshot, excluding fees.

    `impact_cost` is the total slippage from the best price. An order is `complete` unless depth is insufficient; an
    invalid ladder yields no fills and null prices. Orders are simulated independently, and input rows are deduplicated.
    """
    sides = explode_variants(
        {"side": order, "levels": ladders.parse_levels(f"{side}s", SIDES[side])}
        for order, side in BOOK_SIDE_BY_ORDER_SIDE.items()
    )
    executions = explode_variants(
        {"qty": size, "walk": _walk_book(F.col("levels"), F.lit(size))}
        for size in sizes
    )
    return (
        _distinct_snapshots(books)
        .select("snapshot_id", "exchange", "symbol", "ts_us", sides)
        .select("*", executions)
        .selectExpr(
            "snapshot_id",
            "side",
            "qty",
            "exchange",
            "symbol",
            "timestamp_micros(ts_us) AS ts",
            "walk.used AS levels_used",
            "walk.filled AS filled_qty",
            f"qty - walk.filled <= {QUANTITY_EPSILON:e} AS complete",
            "get(levels, 0).price AS best_price",
            "if(walk.used > 0, walk.last_price, NULL) AS worst_price",
            "try_divide(walk.value, walk.filled) AS avg_price",
            "if(walk.used > 0, walk.impact, NULL) AS impact_cost",
        )
    )
