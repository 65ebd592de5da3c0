"""Tests for open-loop replay of logged actions (fills, slippage, drift and rewards) against the reference simulator."""

import dataclasses
import random

from quotelab.functions.rewards import AdaptiveReward
from quotelab.operators.open_loop import rewarded_replay
from quotelab.settings import HARSH
from tests import step_by_step as plain
from tests.comparison import assert_same_rows


def test_open_loop_replay_reproduces_closed_loop_run(table):
    """The log contains the run's actions and volatility, but its midprices exclude the price impact of fills."""
    rng = random.Random(0)
    episodes = []
    trace_rows = []
    for episode_id in range(4):
        ticks = [(100 + rng.gauss(0, 0.3), rng.uniform(0.01, 0.2)) for _ in range(60)]
        actions = [(*rng.choices((0, 0, 1), k=2), rng.randrange(5)) for _ in ticks]
        steps = plain.simulate_episode(
            (7, episode_id), ticks, lambda state: actions[state.t], plain.HARSH_MARKET
        )
        episodes.append([step | {"episode": episode_id} for step in steps])
        for step, (mid, spread) in zip(episodes[-1], ticks[1:]):
            action_fields = {
                name: step[name]
                for name in ("episode", "t", "bid_off", "ask_off", "size_idx")
            }
            trace_rows.append(
                dict(
                    run_id=7,
                    mid=mid,
                    spread=spread,
                    vol=step["vol_after"],
                    **action_fields
                )
            )

    expected = []
    for step in (
        step for episode in plain.with_reward_terms(episodes) for step in episode
    ):
        *penalties, bonus = step["adaptive"]
        columns = "episode t filled_bid filled_ask inventory cash pnl stopped mid_after".split()
        expected.append(
            (
                *[step[name] for name in columns],
                step["pnl_change"] - sum(penalties) + bonus,
            )
        )
    assert {row[2:4] for row in expected} == {
        (False, False),
        (False, True),
        (True, False),
        (True, True),
    }
    market = dataclasses.replace(
        HARSH, reward=AdaptiveReward(0.0015, 50, fee_rate=0.0002, spread_weight=0.1)
    )
    assert_same_rows(
        rewarded_replay(table("step_traces", trace_rows), market).drop(
            "run_id", "vol_z"
        ),
        expected,
        1e-6,
    )
