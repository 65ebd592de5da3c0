"""Tests comparing full-depth order book operators with Python reference loops. The malformed levels are synthetic."""

import json
import random

import pytest

from quotelab.operators import depth
from quotelab.operators.series import SLICE_ROWS_CONF
from quotelab.session import configured
from tests.comparison import assert_same_rows
from tests.odd_tables import MIDNIGHT_US, at

MALFORMED_LEVELS = [None, "", "[[9,1],[8", "[[9,null]]", '[[9,"1"]]']


@pytest.fixture(scope="module")
def books():
    """Return snapshots spanning midnight, with tied timestamps, unsorted or invalid levels and duplicate prices."""
    rng = random.Random(0)

    def make_levels_json():
        amounts = rng.choices((0, 0.1, 3.3, 6.7, 20), k=rng.randrange(14))
        levels = [[rng.randint(-1, 12) / 2, amount, 7] for amount in amounts]
        levels_json = json.dumps(
            [level[: rng.choice((0, 1, 2, 2, 2, 3))] for level in levels]
        )
        return rng.choice(MALFORMED_LEVELS) if rng.random() < 0.2 else levels_json

    def make_snapshot(snapshot_id):
        key_fields = dict(
            exchange="x",
            symbol=rng.choice("AAAB"),
            ts_us=MIDNIGHT_US + rng.randint(-20, 20),
        )
        return dict(
            snapshot_id=snapshot_id,
            **key_fields,
            bids=make_levels_json(),
            asks=make_levels_json(),
        )

    deep_asks = json.dumps([[100 + level / 100, 0.01] for level in range(1200)])
    return [*map(make_snapshot, range(150)), make_snapshot(150) | {"asks": deep_asks}]


def parse_levels(book: dict, side: str) -> dict[float, float]:
    amount_by_price = {}
    for level in (
        [] if book[f"{side}s"] in MALFORMED_LEVELS else json.loads(book[f"{side}s"])
    ):
        if len(level) >= 2 and min(level[:2]) > 0:
            amount_by_price.setdefault(level[0], float(level[1]))
    return dict(sorted(amount_by_price.items(), reverse=side == "bid"))


@pytest.mark.parametrize("slice_rows", [5, 10**6])
def test_depth_changes_match_diff_of_consecutive_snapshots(
    spark, table, books, slice_rows
):
    expected, latest_by_key = [], {}
    for book in sorted(books, key=lambda book: (book["ts_us"], book["snapshot_id"])):
        for side in (
            side for side in ("bid", "ask") if book[f"{side}s"] not in MALFORMED_LEVELS
        ):
            key, new = (book["symbol"], at(book["ts_us"]).date(), side), parse_levels(
                book, side
            )
            (prev_id, old), latest_by_key[key] = latest_by_key.get(key, (None, {})), (
                book["snapshot_id"],
                new,
            )
            for price in (
                price for price in old | new if old.get(price) != new.get(price)
            ):
                change_type = (
                    "added"
                    if price not in old
                    else "resized" if price in new else "removed"
                )
                ranks = (
                    list(levels).index(price) + 1 if price in levels else None
                    for levels in (old, new)
                )
                change = (
                    prev_id,
                    change_type,
                    old.get(price, 0.0),
                    new.get(price, 0.0),
                    *ranks,
                )
                expected.append(
                    (
                        book["snapshot_id"],
                        side,
                        price,
                        "x",
                        book["symbol"],
                        at(book["ts_us"]),
                        *change,
                    )
                )
    with configured(spark, SLICE_ROWS_CONF, slice_rows):
        assert_same_rows(
            depth.depth_changes(table("book_snapshots", books + books[::3])), expected
        )


def test_order_costs_match_reference_book_walk(table, books):
    expected = []
    for book in books:
        for order, side, qty in [
            (*sides, qty)
            for sides in (("buy", "ask"), ("sell", "bid"))
            for qty in (10, 30)
        ]:
            fills, unfilled = [], qty
            for price, amount in parse_levels(book, side).items():
                if unfilled > 1e-9:
                    fills.append((price, min(amount, unfilled)))
                    unfilled -= fills[-1][1]
            prices = [None] * 4
            if fills:
                vwap = sum(price * fill_qty for price, fill_qty in fills) / (
                    qty - unfilled
                )
                prices = (
                    fills[0][0],
                    fills[-1][0],
                    vwap,
                    abs(vwap - fills[0][0]) * (qty - unfilled),
                )
            expected.append(
                (
                    book["snapshot_id"],
                    order,
                    qty,
                    len(fills),
                    float(qty - unfilled),
                    unfilled <= 1e-9,
                    *prices,
                )
            )
    costs = depth.order_costs(table("book_snapshots", books + books[::3]), [10, 30])
    assert_same_rows(costs.drop("exchange", "symbol", "ts"), expected)
    assert (150, "buy", 10, 1000) in [row[:4] for row in expected]


def test_empty_input_returns_no_rows(table):
    assert depth.depth_changes(table("book_snapshots", [])).isEmpty()
    assert depth.order_costs(table("book_snapshots", [])).isEmpty()
