"""Network back-testing and reconstruction of per-step observations."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from quotelab.functions.elementwise import Values
from quotelab.functions.observations import FEATURE_SETS
from quotelab.functions.quotes import State
from quotelab.learning.network import Network, NetworkAgent
from quotelab.operators.backtest import OBSERVATION_COLUMNS, backtest
from quotelab.operators.evaluation import OUTCOME_INPUTS, episode_outcomes
from quotelab.settings import MarketSettings

# Trace columns required by `build_observations`, in addition to `t`.
OBSERVATION_INPUTS = (*OBSERVATION_COLUMNS, "inventory_before", "pnl", "pnl_change")


def build_observations(
    steps: Mapping[str, Values], market: MarketSettings
) -> tuple[Values, ...]:
    """Build the features of the pre-action state for each step of a trace."""
    state = State(
        **{name: steps[name] for name in OBSERVATION_COLUMNS},
        inventory=steps["inventory_before"],
        elapsed=steps["t"] / market.episode_length,
        pnl=steps["pnl"] - steps["pnl_change"],
    )
    return FEATURE_SETS[market.feature_set](state)


def evaluate(
    episodes: DataFrame,
    keys: Sequence[str],
    networks: Mapping[int, Network],
    market: MarketSettings,
    seed: int | str = 42,
) -> DataFrame:
    """Return the outcome of every episode under each network's greedy policy."""
    return episode_outcomes(
        backtest_networks(episodes, keys, networks, market, OUTCOME_INPUTS, seed), keys
    )


def backtest_networks(
    episodes: DataFrame,
    keys: Sequence[str],
    networks: Mapping[int, Network],
    market: MarketSettings,
    columns: Sequence[str],
    seed: int | str = 42,
) -> DataFrame:
    """Back-test networks using greedy actions. The `agent` column holds the policy id."""
    agents = {
        str(key): NetworkAgent(network, market) for key, network in networks.items()
    }
    return backtest(episodes, keys, agents, market, columns, seed)
