"""Fill models: a quote's fill probability as a function of volatility and its distance from the best price."""

from collections.abc import Callable
from dataclasses import dataclass

from quotelab.functions.elementwise import Values, clip_lower, clip_upper, exp, where

FillModel = Callable[[Values, Values], Values]

# Fill probability at the best price, for models that special-case it.
TOUCH_FILL_PROBABILITY = 0.8


@dataclass(frozen=True)
class ExponentialFill:
    """Fill probability of `alpha * exp(-beta * distance - vol_penalty * volatility)`, capped at 1."""

    alpha: float = 1.0
    beta: float = 2.0
    vol_penalty: float = 0.0
    at_touch: float | None = None

    def __call__(self, distance: Values, volatility: Values = 0.0) -> Values:
        probability = clip_upper(
            self.alpha * exp(-self.beta * distance - self.vol_penalty * volatility), 1.0
        )
        return (
            probability
            if self.at_touch is None
            else where(distance == 0, self.at_touch, probability)
        )


@dataclass(frozen=True)
class LinearFill:
    """Fill probability that decays linearly from 1 at the best price to 0 at `max_distance`."""

    max_distance: float = 10.0

    def __call__(self, distance: Values, volatility: Values = 0.0) -> Values:
        return clip_lower(1 - distance / self.max_distance, 0.0)


@dataclass(frozen=True)
class TieredFill:
    """Fixed fill probabilities at the best price, within one tick, within two ticks and beyond."""

    tick: float = 0.01
    chances: tuple[float, float, float, float] = (0.15, 0.05, 0.02, 0.01)

    def __call__(self, distance: Values, volatility: Values = 0.0) -> Values:
        p_touch, p_one_tick, p_two_ticks, p_beyond = self.chances
        p_off_touch = where(
            distance <= self.tick,
            p_one_tick,
            where(distance <= 2 * self.tick, p_two_ticks, p_beyond),
        )
        return where(distance == 0, p_touch, p_off_touch)


FILL_MODEL_TYPES = {
    "exponential": ExponentialFill,
    "linear": LinearFill,
    "tiered": TieredFill,
}

STANDARD_MODELS: dict[str, FillModel] = {
    "exponential": ExponentialFill(),
    "touch": ExponentialFill(at_touch=TOUCH_FILL_PROBABILITY),
    "linear": LinearFill(),
    "volatility_aware": ExponentialFill(alpha=0.7, beta=3.0, vol_penalty=0.75),
    "tiered": TieredFill(),
}
