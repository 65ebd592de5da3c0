"""Online training on recorded ticks: single runs, multi-seed runs, risk grid search and per-symbol fine-tuning."""

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelab.functions.variants import parameter_grid
from quotelab.learning import experience
from quotelab.learning.adaptation import AdaptationSettings, adapt, compute_value_errors
from quotelab.learning.network import WEIGHT_NAMES, Network, map_network_batches
from quotelab.learning.training import Run, Syllabus, TrainingSettings, train
from quotelab.learning.updates import Learner
from quotelab.operators import experiments
from quotelab.operators.evaluation import network_metrics
from quotelab.operators.stopping import ENTROPY_WEIGHT, LEARNING_RATE
from quotelab.plans.backtests.agents import load_checkpoint
from quotelab.plans.backtests.episodes import read_episodes
from quotelab.session import materialize, scratch_path, create_small_df
from quotelab.settings import settings_to_json
from quotelab.sources.store import Store, publish
from quotelab.sources.tables import table_path, table_paths

EARLY_STOP_SETTINGS = TrainingSettings(evaluate_every=1, patience=3)
DECAY_SETTINGS = TrainingSettings(
    learning_rate=LEARNING_RATE, entropy_weight=ENTROPY_WEIGHT, max_kl=0.02
)


def _train_and_evaluate(
    spark: SparkSession,
    ticks: str,
    output: str,
    runs: Sequence[Run],
    settings: TrainingSettings,
) -> DataFrame:
    """Train each run, then evaluate its best checkpoint (falling back to its latest) on the held-out episodes.

    Writes a `settings` snapshot and per-run `results` to the output folder, in addition to the training outputs.
    """
    market = settings.market
    episode_split = Syllabus.of(read_episodes(spark, ticks, market), settings)
    store = Store(spark, output)
    final_run_states = train(episode_split, runs, settings, store)

    eval_checkpoints = store.read("checkpoints")
    if "best" in store:
        best_checkpoints = store.read("best")
        eval_checkpoints = eval_checkpoints.join(
            best_checkpoints, "policy_id", "left_anti"
        ).unionByName(best_checkpoints)
    eval_results = map_network_batches(
        eval_checkpoints,
        lambda networks: experience.evaluate(
            episode_split.held_out, ["symbol"], networks, market, "final"
        ),
    )
    metrics = network_metrics(eval_results).selectExpr(
        "bigint(agent) AS policy_id", "* EXCEPT (agent)"
    )
    config_json = settings_to_json(settings)
    config_hash = hashlib.md5(config_json.encode(), usedforsecurity=False).hexdigest()[
        :8
    ]
    results = final_run_states.join(metrics, "policy_id", "left").withColumn(
        "config_hash", F.lit(config_hash)
    )
    with store.commit() as draft:
        snapshot = [{"config_hash": config_hash, "config_text": config_json}]
        draft.replace(
            "settings",
            create_small_df(spark, snapshot, "config_hash string, config_text string"),
            "json",
        )
        draft.replace("results", results, "csv")
    return draft.read("results")


def train_policy(
    spark: SparkSession,
    ticks: str,
    output: str,
    settings: TrainingSettings = TrainingSettings(),
    seed: int = 42,
) -> DataFrame:
    """Train one network, or resume training from the output folder, and return its final metrics."""
    return _train_and_evaluate(spark, ticks, output, [Run(seed)], settings)


def train_seeds(
    spark: SparkSession,
    ticks: str,
    output: str,
    seeds: Sequence[int] = experiments.DEFAULT_SEEDS,
    settings: TrainingSettings = EARLY_STOP_SETTINGS,
) -> DataFrame:
    """Train one network per seed with early stopping, and write the `summary` of their results as CSV."""
    results = _train_and_evaluate(
        spark, ticks, output, [Run(seed) for seed in seeds], settings
    )
    publish(
        experiments.aggregate_across_seeds(results, "config_hash"),
        output,
        "summary",
        "csv",
    )
    return results


def train_risk_grid(
    spark: SparkSession,
    ticks: str,
    output: str,
    penalties: Sequence[float] = experiments.SWEEP_PENALTIES,
    limits: Sequence[int] = experiments.SWEEP_LIMITS,
    seeds: Sequence[int] = experiments.SWEEP_SEEDS,
    settings: TrainingSettings = DECAY_SETTINGS,
) -> DataFrame:
    """Train one network per penalty, limit and seed. Failed runs stay in the results with their failure reason."""
    runs = [
        Run(**params)
        for params in parameter_grid(
            lambda_inv=penalties, soft_limit=limits, seed=seeds
        )
    ]
    return _train_and_evaluate(spark, ticks, output, runs, settings)


def train_symbols(
    spark: SparkSession,
    ticks: str,
    checkpoints: str,
    output: str,
    policy_id: int | None = None,
    settings: AdaptationSettings = AdaptationSettings(),
    seed: int = 42,
) -> DataFrame:
    """Fine-tune a checkpoint (the latest by default) on each symbol, or resume fine-tuning from the output folder.

    Returns each symbol's final network with its state-value error before and after, or an empty DataFrame if there is
    no checkpoint. `settings` defines the market, reward and timestep budget.
    """
    checkpoint = load_checkpoint(spark, checkpoints, policy_id)
    initial_learner = (
        Learner.from_row(checkpoint)
        if checkpoint
        else Learner.fresh(Network.untrained(seed))
    )
    episodes = materialize(
        read_episodes(spark, ticks, settings.market, seed).where(
            F.lit(bool(checkpoint))
        ),
        "episodes",
    )
    adapted_df = adapt(
        episodes,
        initial_learner,
        checkpoint and checkpoint["policy_id"],
        settings,
        seed,
        Store(spark, output),
    )
    count_cols = ["updates", "timesteps", "optimizer_steps"]
    error_cols = ["error_before", "error_after"]
    scored_df = adapted_df.join(
        compute_value_errors(
            episodes, initial_learner.network, adapted_df, settings, seed
        ),
        "symbol",
    )
    return scored_df.select(
        "symbol",
        *count_cols,
        *error_cols,
        "obs_count",
        "obs_mean",
        "obs_var",
        *WEIGHT_NAMES
    )


def policy_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a network on all recorded ticks and return its training log."""
    output = scratch_path(spark, "policy-training")
    train_policy(
        spark,
        table_path(data_dir, "quote_ticks"),
        output,
        TrainingSettings(evaluate_every=2),
    )
    return Store(spark, output).read("training_log")


def multi_seed_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train networks for three seeds with early stopping and return the results of each seed's best checkpoint."""
    return train_seeds(
        spark, table_path(data_dir, "quote_ticks"), scratch_path(spark, "seed-training")
    )


def risk_sweep_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a network for each parameter combination in the risk grid and return the results per combination."""
    return train_risk_grid(
        spark,
        table_path(data_dir, "quote_ticks"),
        scratch_path(spark, "sweep-training"),
    )


def symbol_policy_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fine-tune the latest checkpoint on each symbol, using the symbol's tick count as the timestep budget."""
    inputs = table_paths(data_dir, "quote_ticks", "policy_checkpoints")
    return train_symbols(spark, *inputs, scratch_path(spark, "symbol-training"))
