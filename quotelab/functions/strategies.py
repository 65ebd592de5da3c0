"""Rule-based quoting strategies. Each maps a state to an action, as columns or as arrays."""

import math
from dataclasses import dataclass

from quotelab.functions.elementwise import (
    Values,
    absolute,
    clip_lower,
    clip_upper,
    floor,
    where,
)
from quotelab.functions.quotes import MAX_OFFSET, Action, State


@dataclass(frozen=True)
class FixedSpread:
    """Quotes at a constant offset, and steps back as far as it can while it holds too much."""

    offset: int = 2
    inventory_cap: float = 50.0

    def __call__(self, state: State) -> Action:
        capped = absolute(state.inventory) > self.inventory_cap
        offset = where(capped, MAX_OFFSET, self.offset)
        return Action(offset, offset, where(capped, 0, 2))


@dataclass(frozen=True)
class InventorySkew:
    """Shifts both quotes in the direction of its inventory, and quotes less as the inventory grows."""

    offset: int = 2
    sensitivity: float = 0.5
    max_inventory: float = 100.0

    def __call__(self, state: State) -> Action:
        held = absolute(state.inventory)
        skew = floor(clip_upper(self.sensitivity * held, MAX_OFFSET))
        near = clip_lower(self.offset - skew, 0)
        far = clip_upper(self.offset + skew, MAX_OFFSET)
        is_long = state.inventory > 0
        size = where(
            held > 0.8 * self.max_inventory,
            0,
            where(held > 0.5 * self.max_inventory, 1, 2),
        )
        return Action(where(is_long, near, far), where(is_long, far, near), size)


@dataclass(frozen=True)
class AvellanedaStoikov:
    """Quotes around a reservation price (Avellaneda and Stoikov, Quantitative Finance 8, 2008).

    The `AS` baseline leaves the midprice out of the reservation price, so its offsets are nearly always the
    widest. `include_mid` gives the form in the paper.
    """

    risk_aversion: float = 0.1
    volatility: float = 0.2
    liquidity: float = 1.0
    max_inventory: float = 100.0
    include_mid: bool = False

    def reservation(self, state: State) -> Values:
        shift = (
            -self.risk_aversion * self.volatility**2 * state.inventory * state.elapsed
        )
        return state.mid + shift if self.include_mid else shift

    def optimal_spread(self, state: State) -> Values:
        premium = (
            2 / self.risk_aversion * math.log(1 + self.risk_aversion / self.liquidity)
        )
        return self.risk_aversion * self.volatility**2 * state.elapsed + premium

    def __call__(self, state: State) -> Action:
        def offset(target: Values) -> Values:
            quarter_spreads = 4 * absolute(target - state.mid) / state.spread
            return where(
                state.spread > 0,
                floor(clip_upper(quarter_spreads, MAX_OFFSET)),
                MAX_OFFSET,
            )

        centre = self.reservation(state)
        half = self.optimal_spread(state) / 2
        held = absolute(state.inventory)
        full = self.max_inventory
        size = where(
            held < 0.2 * full,
            4,
            where(held < 0.5 * full, 3, where(held < 0.8 * full, 2, 1)),
        )
        return Action(offset(centre - half), offset(centre + half), size)


@dataclass(frozen=True)
class RandomQuotes:
    """Picks every part of the action at random, sizes from a wider range than the other agents use."""

    sizes: int = 10
    uses_noise = True

    def __call__(self, state: State) -> Action:
        choices = (MAX_OFFSET + 1, MAX_OFFSET + 1, self.sizes)
        return Action(
            *(floor(count * draw) for count, draw in zip(choices, state.noise))
        )
