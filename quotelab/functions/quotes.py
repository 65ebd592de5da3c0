"""Agent state and action types, and conversion of actions to quote prices and sizes."""

from collections.abc import Callable
from typing import NamedTuple

from quotelab.functions.elementwise import Values

# The action space: offsets 0 to 9 in steps of 0.5 behind the best price, and sizes in lots of 10.
MAX_OFFSET = 9
OFFSET_STEP = 0.5
LOT_SIZE = 10.0

# The change in inventory per unit filled.
SIDES = {"bid": 1, "ask": -1}


class Action(NamedTuple):
    bid_off: Values
    ask_off: Values
    size_idx: Values


class State(NamedTuple):
    """Market state and the agent's position.

    `noise` holds one uniform sample per action component, and `lane` is the episode's index within its batch.
    A state may hold several consecutive ticks per episode.
    """

    mid: Values
    spread: Values
    inventory: Values
    elapsed: Values
    pnl: Values = 0.0
    mid_return: Values = 0.0
    vol: Values = 0.0
    diff_vol: Values = 0.0
    noise: Action | None = None
    lane: Values = 0


Agent = Callable[[State], Action]


def distance(offset: Values) -> Values:
    return OFFSET_STEP * offset


def proximity(quote_distance: Values) -> Values:
    """Return a score that decays linearly from 1 at the best price to 0 one step beyond the maximum offset."""
    return 1 - quote_distance / distance(MAX_OFFSET + 1)


def quantity(size_idx: Values) -> Values:
    return (size_idx + 1) * LOT_SIZE


def quote_price(
    sign: Values, mid: Values, spread: Values, quote_distance: Values = 0.0
) -> Values:
    """Return the price `quote_distance` below the best bid (sign 1) or above the best ask (sign -1)."""
    return mid - sign * (spread / 2 + quote_distance)
