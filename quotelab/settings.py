"""Backtest market settings and presets, with overrides from JSON or YAML config files."""

import dataclasses
import json
from collections.abc import Mapping
from dataclasses import dataclass
from pathlib import Path
from typing import Any, TypeVar

from quotelab.functions.fills import (
    TOUCH_FILL_PROBABILITY,
    FILL_MODEL_TYPES,
    ExponentialFill,
    FillModel,
    TieredFill,
)
from quotelab.functions.observations import FEATURE_SETS
from quotelab.functions.rewards import (
    REWARD_TYPES,
    AdaptiveReward,
    ReplayReward,
    Reward,
    RiskLimits,
)

Settings = TypeVar("Settings")

KINDS = FILL_MODEL_TYPES | REWARD_TYPES


@dataclass(frozen=True)
class MarketSettings:
    """Episode, fill model, risk limit and observation settings for a simulated market.

    Attributes:
        feed: `recorded` (consecutive episodes) or `sampled` (rescaled random windows).
        latency: ticks between the step after an action and its execution.
        fee_rate: fee deducted from cash, as a fraction of a fill's notional value.
        slippage: standard deviation of the fill price per unit of volatility.
        adverse_shift: how far a fill at the best price moves the next midprice against the agent.
        reward: reward function for the steps of a trace. It does not affect actions, fills or termination.
        feature_set: observation features for policy networks; `normalise` applies their saved statistics.
        inventory_divisor: divisor applied to the inventory that baseline agents observe.
        sizing_inventory: inventory that baseline agents treat as a full position when sizing orders.
    """

    feed: str = "recorded"
    episode_length: int = 1000
    warmup: int = 100
    latency: int = 1
    fill_model: FillModel = TieredFill()
    fee_rate: float = 0.0001
    slippage: float = 0.0
    adverse_shift: float = 0.0
    limits: RiskLimits = RiskLimits(max_inventory=150, max_loss=1000)
    reward: Reward = ReplayReward()
    feature_set: str = "replay"
    normalise: bool = False
    inventory_divisor: float = 1.0
    sizing_inventory: float = 100.0

    def __post_init__(self):
        if self.episode_length < 1 or self.warmup < 0 or self.latency < 0:
            raise ValueError(
                "episode_length must be above 0, and warmup and latency not below 0"
            )
        if self.feature_set not in FEATURE_SETS:
            raise ValueError(
                f"unknown feature set {self.feature_set!r}; choose from {list(FEATURE_SETS)}"
            )


# Recorded quotes: rare fills and a fee of one basis point.
REPLAY = MarketSettings()
# Recorded exchange sessions: a shorter warm-up and twice the fee.
SESSIONS = MarketSettings(warmup=50, fee_rate=0.0002)
# Exponential fill model, no transaction costs and wide risk limits.
PLAIN = MarketSettings(
    fill_model=ExponentialFill(at_touch=TOUCH_FILL_PROBABILITY),
    fee_rate=0.0,
    limits=RiskLimits(max_inventory=1000, max_loss=1000),
    feature_set="market",
    inventory_divisor=10.0,
)
# Fill probability decreases with volatility, and fills incur slippage and market impact.
REALISTIC = MarketSettings(
    fill_model=ExponentialFill(
        alpha=1.2, beta=1.0, vol_penalty=0.3, at_touch=TOUCH_FILL_PROBABILITY
    ),
    fee_rate=0.0,
    slippage=0.02,
    adverse_shift=0.00005,
    limits=RiskLimits(max_inventory=300, max_loss=300),
    feature_set="realistic",
    normalise=True,
    inventory_divisor=3.0,
)
# REALISTIC with the reward function used in logged backtests.
LOGGED = dataclasses.replace(
    REALISTIC, reward=AdaptiveReward(lambda_inv=0.0015, soft_limit=50)
)
# REALISTIC with higher latency, fewer fills, and more slippage and market impact.
HARSH = dataclasses.replace(
    REALISTIC,
    latency=2,
    fill_model=ExponentialFill(
        alpha=0.7, beta=3.0, vol_penalty=0.75, at_touch=TOUCH_FILL_PROBABILITY
    ),
    slippage=0.3,
    adverse_shift=0.0005,
    inventory_divisor=1.0,
    sizing_inventory=300.0,
)

PRESETS = {
    "replay": REPLAY,
    "sessions": SESSIONS,
    "plain": PLAIN,
    "realistic": REALISTIC,
    "harsh": HARSH,
}


def apply_overrides(settings: Settings, overrides: Mapping[str, Any]) -> Settings:
    """Return a copy of `settings` with overrides applied recursively. Unknown keys raise ValueError.

    In market settings, `preset` selects the base preset. In a fill model or reward, `kind` selects the type.
    """
    overrides = dict(overrides)
    if isinstance(settings, MarketSettings) and "preset" in overrides:
        settings = PRESETS[overrides.pop("preset")]
    if type(settings) in KINDS.values() and "kind" in overrides:
        settings = KINDS[overrides.pop("kind")]()
    unknown_keys = overrides.keys() - {
        field.name for field in dataclasses.fields(settings)
    }
    if unknown_keys:
        raise ValueError(
            f"{type(settings).__name__} has no settings {sorted(unknown_keys)}"
        )
    for name, value in overrides.items():
        if isinstance(value, Mapping):
            overrides[name] = apply_overrides(getattr(settings, name), value)
        elif isinstance(value, list):
            overrides[name] = tuple(value)
    return dataclasses.replace(settings, **overrides)


def load(defaults: Settings, *paths: str) -> Settings:
    """Apply JSON or YAML config files to default settings. Later files replace whole sections of earlier ones."""
    overrides = {}
    for path in map(Path, paths):
        if path.suffix in (".yaml", ".yml"):
            try:
                import yaml
            except ImportError as error:
                raise RuntimeError(
                    f"reading {path} needs PyYAML; JSON files work without it"
                ) from error
            overrides.update(yaml.safe_load(path.read_text("utf-8")) or {})
        else:
            overrides.update(json.loads(path.read_text("utf-8")))
    return apply_overrides(defaults, overrides)


def settings_to_json(settings: Any) -> str:
    """Serialize settings to JSON that `load` can read. A custom fill model is serialized by name only."""

    def serialize(value: Any) -> dict[str, Any] | str:
        if not dataclasses.is_dataclass(value):
            return getattr(value, "__qualname__", type(value).__qualname__)
        return {
            "kind": kind for kind, model in KINDS.items() if type(value) is model
        } | vars(value)

    return json.dumps(settings, indent=2, sort_keys=True, default=serialize)
