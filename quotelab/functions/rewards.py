"""Risk limits and reward functions for training and evaluating agents."""

import math
from abc import ABC, abstractmethod
from dataclasses import dataclass
from typing import NamedTuple

from quotelab.functions.elementwise import Values, absolute, clip_lower, where


@dataclass(frozen=True)
class RiskLimits:
    """Inventory and PnL limits. Exceeding any of them is a breach."""

    max_inventory: float = math.inf
    max_loss: float = math.inf
    max_gain: float = math.inf

    def holds_too_much(self, inventory: Values) -> Values:
        return absolute(inventory) > self.max_inventory

    def breached(self, inventory: Values, pnl: Values) -> Values:
        return (
            self.holds_too_much(inventory)
            | (pnl < -self.max_loss)
            | (pnl > self.max_gain)
        )

    def reason(self, inventory: Values, pnl: Values) -> Values:
        """Return which limit was exceeded, assuming the position is in breach."""
        return where(
            self.holds_too_much(inventory), "inventory", where(pnl < 0, "loss", "gain")
        )


@dataclass(frozen=True)
class RiskPenalty:
    """Fixed per-step penalties for exceeding the inventory limit, the loss limit and the kill-switch threshold."""

    inventory_charge: float
    loss_charge: float
    kill_charge: float
    max_inventory: float = 300.0
    max_loss: float = 300.0
    kill_loss: float = 1000.0

    def __call__(self, inventory: Values, pnl: Values) -> Values:
        return (
            where(absolute(inventory) > self.max_inventory, self.inventory_charge, 0.0)
            + where(pnl < -self.max_loss, self.loss_charge, 0.0)
            + where(pnl < -self.kill_loss, self.kill_charge, 0.0)
        )


class StepOutcome(NamedTuple):
    """Result of one step. Fills are marked to the post-step midprice; `spread_captured` is their edge over it."""

    pnl_change: Values
    inventory: Values
    pnl: Values = 0.0
    vol_z: Values = 0.0
    traded_value: Values = 0.0
    spread_captured: Values = 0.0


class RewardTerms(NamedTuple):
    """Penalties, fees and bonus applied to a step's PnL change to compute its reward."""

    inventory_penalty: Values
    risk_penalty: Values = 0.0
    fees: Values = 0.0
    spread_bonus: Values = 0.0


class Reward(ABC):
    """Base reward function. Subclasses are config dataclasses that compute terms from the outcome fields in `inputs`."""

    inputs = StepOutcome._fields

    @abstractmethod
    def terms(self, step: StepOutcome) -> RewardTerms: ...

    def __call__(self, *args: Values, **kwargs: Values) -> Values:
        step = StepOutcome(*args, **kwargs)
        terms = self.terms(step)
        return (
            step.pnl_change
            - terms.inventory_penalty
            - terms.risk_penalty
            + (terms.spread_bonus - terms.fees)
        )


@dataclass(frozen=True)
class ReplayReward(Reward):
    """PnL change minus a quadratic inventory penalty."""

    inputs = ("pnl_change", "inventory")
    lambda_inv: float = 0.001

    def terms(self, step: StepOutcome) -> RewardTerms:
        return RewardTerms(self.lambda_inv * (step.inventory * step.inventory))


@dataclass(frozen=True)
class BaseReward(Reward):
    """PnL change minus a quadratic inventory penalty, fees and the risk penalty."""

    inputs = ("pnl_change", "inventory", "pnl", "traded_value")
    lambda_inv: float = 0.001
    fee_rate: float = 0.0002
    risk_penalty: RiskPenalty = RiskPenalty(
        inventory_charge=100.0, loss_charge=500.0, kill_charge=1000.0
    )

    def inventory_penalty(self, inventory: Values) -> Values:
        return self.lambda_inv * (inventory * inventory)

    def capped_penalty(self, inventory: Values) -> Values:
        """Return the quadratic inventory penalty, or the fixed penalty if inventory exceeds the limit."""
        over_limit = absolute(inventory) > self.risk_penalty.max_inventory
        return where(
            over_limit,
            self.risk_penalty.inventory_charge,
            self.inventory_penalty(inventory),
        )

    def terms(self, step: StepOutcome) -> RewardTerms:
        penalties = self.inventory_penalty(step.inventory), self.risk_penalty(
            step.inventory, step.pnl
        )
        return RewardTerms(*penalties, self.fee_rate * step.traded_value)


@dataclass(frozen=True)
class AdaptiveReward(Reward):
    """Reward whose inventory penalty grows with the volatility z-score and rises steeply above a soft limit.

    Optionally deducts fees and adds a bonus of `spread_weight` times the captured spread.
    """

    lambda_inv: Values = 0.0025
    soft_limit: Values = 30
    vol_sensitivity: float = 0.3
    excess_square_weight: float = 3.0
    excess_weight: float = 0.5
    risk_penalty: RiskPenalty = RiskPenalty(
        inventory_charge=200.0, loss_charge=1000.0, kill_charge=2000.0
    )
    fee_rate: float = 0.0
    spread_weight: float = 0.0

    def inventory_penalty(self, inventory: Values, vol_z: Values) -> Values:
        excess = clip_lower(absolute(inventory) - self.soft_limit, 0.0)
        holding_cost = (1 + self.vol_sensitivity * vol_z) * inventory * inventory
        return self.lambda_inv * (
            holding_cost
            + excess * (self.excess_square_weight * excess + self.excess_weight)
        )

    def terms(self, step: StepOutcome) -> RewardTerms:
        penalties = self.inventory_penalty(
            step.inventory, step.vol_z
        ), self.risk_penalty(step.inventory, step.pnl)
        return RewardTerms(
            *penalties,
            self.fee_rate * step.traded_value,
            self.spread_weight * step.spread_captured
        )


REWARD_TYPES = {"replay": ReplayReward, "base": BaseReward, "adaptive": AdaptiveReward}
