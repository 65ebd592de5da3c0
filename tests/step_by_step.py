"""Scalar reference implementation for the backtests, simulating one episode one step at a time."""

import hashlib
import itertools
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from types import SimpleNamespace

import numpy as np


def draw(*key) -> float:
    hash_input = "|".join(map(str, (42, *key)))
    return int(hashlib.md5(hash_input.encode()).hexdigest()[:13], 16) / 2**52


@dataclass(frozen=True)
class MarketConfig:
    chance: Callable[[float, float], float]
    delay: int = 2
    fee: float = 0.0
    slippage: float = 0.0
    shift: float = 0.0
    max_inventory: float = 300
    max_loss: float = 300
    seen: float = 1
    sizing: float = 1


REPLAY_MARKET = MarketConfig(
    lambda d, vol: 0.01 if d else 0.15, fee=0.0001, max_inventory=150, max_loss=1000
)
SIMPLE_MARKET = MarketConfig(
    lambda d, vol: math.exp(-2 * d) if d else 0.8,
    max_inventory=1000,
    max_loss=1000,
    seen=10,
)
REALISTIC_MARKET = MarketConfig(
    lambda d, vol: 1.2 * math.exp(-d - 0.3 * vol) if d else 0.8,
    slippage=0.02,
    shift=0.00005,
    seen=3,
)
HARSH_MARKET = MarketConfig(
    lambda d, vol: 0.7 * math.exp(-3 * d - 0.75 * vol) if d else 0.8,
    delay=3,
    slippage=0.3,
    shift=0.0005,
    sizing=3,
)


def fixed(state) -> tuple:
    return (9, 9, 0) if abs(state.q) > 50 else (2, 2, 2)


def skewed(state) -> tuple:
    skew = math.floor(0.5 * abs(state.q))
    exposure = abs(state.q) / state.sizing
    offsets = (max(0, 2 - skew), min(9, 2 + skew))
    return *(offsets if state.q > 0 else offsets[::-1]), 2 - (exposure > 50) - (
        exposure > 80
    )


def reserving(state) -> tuple:
    horizon = state.t / 1000
    exposure = abs(state.q) / state.sizing
    centre = -0.004 * state.q * horizon
    half_spread = (0.004 * horizon + 20 * math.log(1.1)) / 2
    offsets = [
        min(9, math.floor(4 * abs(centre + d - state.mid) / state.spread))
        for d in (-half_spread, half_spread)
    ]
    return *offsets, 1 + (exposure < 20) + (exposure < 50) + (exposure < 80)


def at_random(state) -> tuple:
    return tuple(
        math.floor(10 * draw(*state.key, state.t, name))
        for name in ("bid_off", "ask_off", "size_idx")
    )


RULE_BASED_AGENTS = {"FIXED": fixed, "INV": skewed, "AS": reserving}


def outputs(checkpoint: dict, obs, normalise: bool = True) -> np.ndarray:
    x = np.array(obs, float)
    if normalise and checkpoint["obs_count"]:
        x = (x - checkpoint["obs_mean"]) / np.sqrt(checkpoint["obs_var"] + 1e-8)
    hidden = np.tanh(
        checkpoint["w2"] @ np.tanh(checkpoint["w1"] @ x + checkpoint["b1"])
        + checkpoint["b2"]
    )
    return checkpoint["w3"] @ hidden + checkpoint["b3"]


def select_greedy_action(logits: np.ndarray) -> tuple:
    return tuple(
        int(head.argmax()) for head in (logits[:10], logits[10:20], logits[20:25])
    )


def make_replay_policy(checkpoint: dict) -> Callable:
    return lambda s: select_greedy_action(
        outputs(
            checkpoint,
            (s.mid / 100, s.spread / 0.01, s.inventory / 100, s.pnl / 1000, s.t / 1000),
            False,
        )
    )


def make_realistic_policy(checkpoint: dict) -> Callable:
    return lambda s: select_greedy_action(
        outputs(checkpoint, (s.ret, s.vol, s.spread, s.inventory / 300, 1 - s.t / 1000))
    )


def volatility(mids: list[float]) -> float:
    return (
        math.sqrt(252) * float(np.diff(np.log(mids[-20:])).std())
        if len(mids) >= 10
        else 0.0
    )


def simulate_episode(
    key: tuple, ticks: list[tuple[float, float]], agent: Callable, market: MarketConfig
) -> Iterator[dict]:
    """Simulate one agent over an episode's (midprice, spread) ticks, yielding one record per step."""
    mids, actions = [ticks[0][0]], []
    inventory = cash = pnl = 0.0
    for t, ((_, spread), (next_mid, _)) in enumerate(itertools.pairwise(ticks)):
        mid = mids[-1]
        vol = volatility(mids)
        obs = dict(
            mid=mid,
            spread=spread,
            vol=vol,
            ret=mid / mids[-2] - 1 if t else 0,
            inventory=inventory,
            pnl=pnl,
        )
        actions.append(
            agent(
                SimpleNamespace(
                    key=key, t=t, q=inventory / market.seen, sizing=market.sizing, **obs
                )
            )
        )

        exec_prices, price_impact = {"bid": None, "ask": None}, 0.0
        if t >= market.delay:
            *offsets, size_idx = actions[t - market.delay]
            for side, sign, offset in zip(exec_prices, (1, -1), offsets):
                distance, qty = 0.5 * offset, (size_idx + 1) * 10
                if draw(*key, t, side) < market.chance(distance, vol):
                    u1 = draw(*key, t, f"{side}_a")
                    u2 = draw(*key, t, f"{side}_b")
                    z = math.sqrt(-2 * math.log(1 - u1)) * math.cos(2 * math.pi * u2)
                    exec_prices[side] = price = mid - sign * (
                        spread / 2 + distance + market.slippage * vol * z
                    )
                    inventory += sign * qty
                    cash -= sign * qty * price + market.fee * qty * price
                    price_impact = -sign * market.shift * (1 - distance / 5)

        mids.append(next_mid + price_impact)
        prev_pnl, pnl = pnl, cash + inventory * mids[-1]
        stopped = abs(inventory) > market.max_inventory or pnl < -market.max_loss
        yield (
            dict(zip(("bid_off", "ask_off", "size_idx"), actions[t]))
            | dict(
                t=t,
                mid=mid,
                vol=vol,
                inventory=inventory,
                cash=cash,
                pnl=pnl,
                stopped=stopped,
            )
            | dict(
                reward=pnl - prev_pnl - 0.001 * inventory**2,
                pnl_change=pnl - prev_pnl,
                mid_after=mids[-1],
            )
            | dict(
                vol_after=volatility(mids),
                qty=(actions[max(t - market.delay, 0)][2] + 1) * 10,
            )
            | dict(obs=(obs["ret"], vol, spread, obs["inventory"] / 300, 1 - t / 1000))
            | {f"exec_{side}": price for side, price in exec_prices.items()}
            | {
                f"filled_{side}": price is not None
                for side, price in exec_prices.items()
            }
        )
        if stopped:
            return


def with_reward_terms(episodes: list[list[dict]]) -> list[list[dict]]:
    """Add (inventory penalty, risk penalty, fee, bonus) for each reward function to every step of a run, in place."""
    vols = []
    for step in itertools.chain(*episodes):
        vols = [*vols[-99:], step["vol_after"]]
        z = (
            (vols[-1] - np.mean(vols)) / (np.std(vols) + 1e-8)
            if len(vols) > 10 and len(set(vols)) > 1
            else 0
        )
        exposure, pnl, mid = abs(step["inventory"]), step["pnl"], step["mid_after"]
        edges = [
            sign * (mid - step[f"exec_{side}"])
            for side, sign in (("bid", 1), ("ask", -1))
            if step[f"filled_{side}"]
        ]
        excess = max(0, exposure - 50)
        fee = 0.0002 * mid * step["qty"] * len(edges)
        risk_penalty = (
            100 * (exposure > 300) + 500 * (pnl < -300) + 1000 * (pnl < -1000)
        )
        step["replay"], step["base"] = (0.001 * exposure**2, 0, 0, 0), (
            0.001 * exposure**2,
            risk_penalty,
            fee,
            0,
        )
        inventory_penalty = 0.0015 * (
            (1 + 0.3 * z) * exposure**2 + 3 * excess**2 + 0.5 * excess
        )
        step["adaptive"] = (
            inventory_penalty,
            2 * risk_penalty,
            fee,
            0.1 * step["qty"] * sum(edges),
        )
    return episodes
