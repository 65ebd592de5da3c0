"""Three feature sets, each mapping a state to the network's five observation features."""

from collections.abc import Callable

from quotelab.functions.elementwise import Values, where
from quotelab.functions.quotes import State

NUM_FEATURES = 5


def market(state: State, max_inventory: float = 1000.0) -> tuple[Values, ...]:
    relative_spread = where(state.mid > 0, state.spread / state.mid, 0.0)
    scaled_inventory = state.inventory / max_inventory
    return (
        state.mid_return,
        state.diff_vol,
        relative_spread,
        scaled_inventory,
        1 - state.elapsed,
    )


def realistic(state: State, max_inventory: float = 300.0) -> tuple[Values, ...]:
    return (
        state.mid_return,
        state.vol,
        state.spread,
        state.inventory / max_inventory,
        1 - state.elapsed,
    )


def replay(state: State, max_inventory: float = 100.0) -> tuple[Values, ...]:
    scaled_inventory = state.inventory / max_inventory
    return (
        state.mid / 100,
        state.spread / 0.01,
        scaled_inventory,
        state.pnl / 1000,
        state.elapsed,
    )


FEATURE_SETS: dict[str, Callable[..., tuple[Values, ...]]] = {
    "market": market,
    "realistic": realistic,
    "replay": replay,
}
