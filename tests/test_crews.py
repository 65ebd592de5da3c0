"""Tests that lockstep training produces the same updates as individual training in fewer passes over the ticks."""

import dataclasses
from unittest import mock

import numpy as np
import pytest

from quotelab.learning import practice
from quotelab.learning.network import Network, NetworkAgent
from quotelab.learning.updates import Learner, Optimiser
from quotelab.operators.backtest import trade_episodes
from quotelab.settings import REALISTIC

SMALL_SETTINGS = practice.RolloutSettings(
    dataclasses.replace(REALISTIC, episode_length=40), buffer_size=100
)


def episode_at(place: int) -> practice.Episode:
    """Build a synthetic episode of 2 to 40 ticks for the given index."""
    num_ticks = 2 + 17 * (place + 1) % 39
    return practice.Episode(
        "A", place, 100 + np.sin(np.arange(num_ticks) + place), np.full(num_ticks, 0.02)
    )


@pytest.mark.parametrize("members, passes", [(5, 1), (20, 2)])
def test_lockstep_updates_match_individual_updates(members, passes):
    trainees = [
        practice.Trainee(Learner.fresh(Network.untrained(seed, 8)))
        for seed in range(members)
    ]
    for _ in range(3):
        tasks = [
            (trainee, episode_at, SMALL_SETTINGS, Optimiser(), [seed])
            for seed, trainee in enumerate(trainees)
        ]
        with mock.patch.object(
            practice, "trade_episodes", wraps=trade_episodes
        ) as trade_episodes_spy:
            lockstep_updates = practice.run_in_lockstep(
                [practice.update_job(*task) for task in tasks], SMALL_SETTINGS.market
            )
        assert trade_episodes_spy.call_count == passes
        for update, task in zip(lockstep_updates, tasks, strict=True):
            expected = practice.run_update(*task)
            assert update[1:] == expected[1:]
            np.testing.assert_array_equal(
                update.trainee.learner.state(), expected.trainee.learner.state()
            )
        trainees = [update.trainee for update in lockstep_updates]


@pytest.mark.parametrize("size", [17, 18, 19, 53, 100])
def test_stopping_surplus_episodes_early_does_not_change_buffer(size):
    network = Network.untrained(1, 8).having_seen(9, np.full(5, 0.1), np.full(5, 0.5))
    task = (
        practice.Trainee(Learner.fresh(network)),
        episode_at,
        dataclasses.replace(SMALL_SETTINGS, buffer_size=size),
        [1],
    )

    def trade_to_completion(ticks, _, market, columns, states, wanted):
        return trade_episodes(
            ticks,
            [NetworkAgent(network, market, uses_noise=True)],
            market,
            columns,
            states=states,
        )

    with mock.patch.object(practice, "trade_episodes", trade_to_completion):
        expected = practice.fill_buffer(*task)
    np.testing.assert_equal(practice.fill_buffer(*task)[:2], expected[:2])
