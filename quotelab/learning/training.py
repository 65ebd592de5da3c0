"""Proximal policy optimisation (PPO) training loop for many runs in parallel.

Episodes are assigned to shards by hash. In each cycle, every worker of a run takes the next shard and performs a fixed
number of updates on it, then Spark averages the workers' weights and Adam moments. Worker ids are derived from the
data, so the result doesn't depend on the cluster. A worker carries its in-progress episode over to the next cycle.
Each cycle is committed while the next one runs, and training resumes from the last commit.
"""

import itertools
import math
from collections.abc import Generator, Iterator, Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelab.learning import experience
from quotelab.learning.network import TEAM_SIZE, Network
from quotelab.learning.practice import (
    ROLLOUT_STATE_SCHEMA,
    EPISODE_LOG_SCHEMA,
    UPDATE_LOG_SCHEMA,
    RolloutSettings,
    RolloutRequest,
    Trainee,
    run_in_lockstep,
    pack_episodes,
    unpack_episodes,
    update_job,
)
from quotelab.learning.scoring import PPOObjective
from quotelab.learning.updates import (
    Learner,
    Optimiser,
    TrainingMetrics,
    Rota,
    average_learners,
    build_learner_table,
)
from quotelab.operators.backtest import Arrays
from quotelab.operators.evaluation import network_metrics
from quotelab.operators.series import POSITION, Series
from quotelab.operators.stopping import LinearDecay
from quotelab.session import (
    arrow_schema,
    materialize,
    run_concurrently,
    create_small_df,
)
from quotelab.sources.store import Store

HASH_ORDER = Series(["corpus"], ["draw", "symbol", "episode"], slice_width=2**52)

# Maximum number of workers per task. Workers in the same task run their rollouts in lockstep.
NETWORKS_PER_TASK = 8

# A worker's episodes take about 50 KB per cycle, so this many workers share one output file and write task.
WORKERS_PER_FILE = 64

TRAINING_LOG_SCHEMA = (
    f"policy_id bigint, {UPDATE_LOG_SCHEMA}, eval_sharpe double, eval_pnl double"
)
WORKER_RESULT_SCHEMA = f"""
    policy_id bigint, worker int, weight double, state array<double>, reward_scale double, diverged boolean,
    updates array<struct<{UPDATE_LOG_SCHEMA}>>, episodes array<struct<{EPISODE_LOG_SCHEMA}>>, {ROLLOUT_STATE_SCHEMA}
"""
WORKER_KEYS = ["policy_id", "worker"]
WORKER_STATE_SCHEMA = f"policy_id bigint, worker int, {ROLLOUT_STATE_SCHEMA}"
RUNS_SCHEMA = """
    policy_id bigint, seed int, lambda_inv double, soft_limit int, status string, error_text string,
    updates int, timesteps bigint, best_update int
"""


@dataclass(frozen=True)
class TrainingSettings(RolloutSettings):
    """Training schedule, hyperparameters and early stopping criteria.

    Attributes:
        timesteps: minimum number of steps each worker collects. Training continues until every episode has been used.
        sync_every: number of updates per cycle, after which the workers are averaged.
        workers: number of parallel workers per run; defaults to the square root of the number of shards.
        hold_out_every: one in this many episodes is held out for evaluation.
        evaluate_every: cycles between evaluations, after which the best network so far is saved. If the data extends
            the schedule beyond `timesteps`, the interval scales with it, so the number of evaluations doesn't grow.
        patience: number of consecutive evaluations without a better Sharpe ratio after which a run stops.
        max_kl: a run stops when the KL divergence of a single update exceeds this threshold.
    """

    timesteps: int = 65_536
    sync_every: int = 4
    workers: int | None = None
    hold_out_every: int = 5
    epochs: int = 4
    batch_size: int = 64
    hidden: int = 128
    learning_rate: LinearDecay = LinearDecay(0.0003, 0.0003)
    entropy_weight: LinearDecay = LinearDecay(0.01, 0.01)
    objective: PPOObjective = PPOObjective()
    evaluate_every: int | None = None
    patience: int | None = None
    max_kl: float | None = None

    def __post_init__(self):
        if self.sync_every * self.buffer_size < self.market.episode_length:
            raise ValueError(
                "the buffers of a cycle must hold a whole episode; raise sync_every or buffer_size"
            )

    @property
    def least_cycles(self) -> int:
        return math.ceil(self.timesteps / (self.sync_every * self.buffer_size))

    def evaluates_after(self, cycles_done: int, updates: int) -> bool:
        interval_scale = math.ceil(
            updates / self.sync_every / max(self.least_cycles, self.evaluate_every or 1)
        )
        return (
            bool(self.evaluate_every)
            and cycles_done % (self.evaluate_every * interval_scale) == 0
        )

    def optimiser(self, updates_done: int, updates: int) -> Optimiser:
        """Return the optimiser for the next update. Each decay starts at the first update and ends at the last."""
        progress = updates_done / max(updates - 1, 1)
        objective = replace(
            self.objective, entropy_weight=self.entropy_weight.at(progress)
        )
        return Optimiser(
            objective, self.learning_rate.at(progress), self.epochs, self.batch_size
        )


@dataclass
class Run:
    """Configuration and progress of one network's training run. A run continues while its status is `ok`.

    `lambda_inv` and `soft_limit`, if set, override the values in the reward settings.
    """

    seed: int
    lambda_inv: float | None = None
    soft_limit: int | None = None
    status: str = "ok"
    error_text: str | None = None
    updates: int = 0
    timesteps: int = 0
    best_update: int | None = None
    best_sharpe: float | None = None
    stale_evaluations: int = 0
    reward_scale: float | None = None

    def fail(self, reason: str) -> None:
        self.status, self.error_text = "failed", reason

    def adjust(self, settings: TrainingSettings) -> TrainingSettings:
        overrides = {
            name: value
            for name in ("lambda_inv", "soft_limit")
            if (value := getattr(self, name)) is not None
        }
        return replace(settings, reward=replace(settings.reward, **overrides))

    def record_evaluation(self, sharpe: float, patience: int | None) -> None:
        if self.best_sharpe is None or sharpe > self.best_sharpe:
            self.best_sharpe, self.best_update, self.stale_evaluations = (
                sharpe,
                self.updates,
                0,
            )
            return
        self.stale_evaluations += 1
        if (
            self.status == "ok"
            and patience is not None
            and self.stale_evaluations >= patience
        ):
            self.status = "stagnated"


@dataclass(frozen=True)
class Syllabus:
    """Training plan: packed episodes sharded by `turn` and `worker`, held-out ticks, and the number of updates."""

    shards: DataFrame
    held_out: DataFrame
    turns: int
    updates: int
    workers: int

    @classmethod
    def of(cls, ticks: DataFrame, settings: TrainingSettings) -> "Syllabus":
        """Split episodes with at least one step into shards and a held-out set. A single episode is used for both."""
        packed = (
            pack_episodes(ticks)
            .where("ticks > 1")
            .selectExpr("*", "0 AS corpus", "xxhash64(symbol, episode) AS draw")
        )
        packed = materialize(
            HASH_ORDER.number(materialize(packed, "episodes")).drop("corpus", "draw"),
            "dealt-episodes",
        )
        count = packed.count()
        interval = settings.hold_out_every
        train_count = count - math.ceil(count / interval) if count > 1 else count
        episodes_per_shard = (
            settings.sync_every * settings.buffer_size // settings.market.episode_length
        )
        schedule = Rota.of(
            math.ceil(train_count / episodes_per_shard), settings.workers
        )
        rank = F.expr(f"{POSITION} - {POSITION} div {interval} - 1")
        shards = packed.where(
            f"{POSITION} % {interval} != 0 OR {count} = 1"
        ).withColumns(schedule.places(rank))
        held_out = packed.where(f"{POSITION} % {interval} = 0").selectExpr(
            "symbol", "episode", "posexplode(arrays_zip(midprice, spread)) AS (t, tick)"
        )
        held_out = materialize(
            held_out.select("symbol", "episode", "t", "tick.*"), "held-out"
        )
        shards = materialize(shards.hint("rebalance", "turn"), "shards", "turn")
        updates = max(schedule.turns, settings.least_cycles) * settings.sync_every
        return cls(shards, held_out, schedule.turns, updates, schedule.workers)


class CycleResult(NamedTuple):
    """Result of one cycle for a group of runs. `log` excludes failed runs; `best` lists runs with a new best score."""

    policy_ids: list[int]
    work: DataFrame
    learners: dict[int, Learner]
    log: dict[int, list[dict]]
    best: list[int]


def train(
    syllabus: Syllabus,
    planned_runs: Sequence[Run],
    settings: TrainingSettings,
    store: Store,
) -> DataFrame:
    """Train or resume the runs and return the final state of each. Policy ids start at 1.

    Writes these tables to the store: `checkpoints` (the latest networks and optimiser state; its history holds every
    cycle, by `timesteps`), `best` (the best evaluated networks), `workers` (in-progress episodes), `episode_log` and
    `training_log`. A failed run doesn't affect the others.
    """
    runs = dict(enumerate(_resume_runs(planned_runs, store), 1))

    def get_active_runs(policy_ids: Sequence[int]) -> dict[int, Run]:
        return {
            key: runs[key]
            for key in policy_ids
            if runs[key].status == "ok" and runs[key].updates < syllabus.updates
        }

    while pending := get_active_runs(list(runs)):
        min_updates = min(run.updates for run in pending.values())
        batch_ids = list(
            itertools.islice(
                (key for key, run in pending.items() if run.updates == min_updates),
                TEAM_SIZE,
            )
        )
        learners = _load_learners(get_active_runs(batch_ids), settings, store)
        workers = _load_workers(store)
        pending_commits = []
        while active_runs := get_active_runs(batch_ids):
            run_next_cycle = partial(
                _run_cycle, syllabus, active_runs, learners, workers, settings
            )
            cycle, *_ = run_concurrently(store.spark, run_next_cycle, *pending_commits)
            learners = cycle.learners
            workers = cycle.work.select(*workers.columns)
            pending_commits = [
                partial(
                    _commit_cycle,
                    syllabus,
                    cycle,
                    [asdict(run) for run in runs.values()],
                    store,
                )
            ]
        for commit in pending_commits:
            commit()
    return create_small_df(
        store.spark,
        [{"policy_id": key, **asdict(run)} for key, run in runs.items()],
        RUNS_SCHEMA,
    )


def _resume_runs(planned_runs: Sequence[Run], store: Store) -> list[Run]:
    if "runs" not in store.notes:
        return [replace(run) for run in planned_runs]
    stored_runs = [Run(**fields) for fields in store.notes["runs"]]
    if [Run(run.seed, run.lambda_inv, run.soft_limit) for run in stored_runs] != list(
        planned_runs
    ):
        raise ValueError("the output folder holds the training of other runs")
    return stored_runs


def _load_learners(
    runs: dict[int, Run], settings: TrainingSettings, store: Store
) -> dict[int, Learner]:
    learners = {
        key: Learner.fresh(Network.untrained(run.seed, settings.hidden))
        for key, run in runs.items()
    }
    if "checkpoints" in store:
        for row in (
            store.read("checkpoints")
            .where(F.col("policy_id").isin(list(runs)))
            .collect()
        ):
            learners[row["policy_id"]] = Learner.from_row(row)
    return learners


def _load_workers(store: Store) -> DataFrame:
    return (
        store.read("workers")
        if "workers" in store
        else create_small_df(store.spark, [], WORKER_STATE_SCHEMA)
    )


def _partition_workers(
    df: DataFrame, policy_ids: Sequence[int], workers: int
) -> DataFrame:
    """Partition workers round-robin, with the same number of tasks per core. Hashing would leave some cores idle."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    total_workers = len(policy_ids) * workers
    num_partitions = min(
        total_workers, cores * math.ceil(total_workers / (cores * NETWORKS_PER_TASK))
    )
    run_index = (
        F.array_position(
            F.lit(list(policy_ids)).cast("array<bigint>"), F.col("policy_id")
        )
        - 1
    )
    return df.repartitionById(
        num_partitions,
        ((run_index * workers + F.col("worker")) % num_partitions).cast("int"),
    )


def _work(
    syllabus: Syllabus,
    cycle: int,
    runs: dict[int, Run],
    learners: dict[int, Learner],
    carried: DataFrame,
    settings: TrainingSettings,
) -> DataFrame:
    """Train each worker on its shard for a cycle, stopping it if it diverges. Return one row per run and worker."""
    schema = arrow_schema(WORKER_RESULT_SCHEMA)
    total_updates = syllabus.updates

    def train_worker(
        key: int, worker: int, partition: pa.Table
    ) -> Generator[RolloutRequest, Arrays, pa.Table]:
        worker_rows = partition.filter(
            (pc.field("policy_id") == key) & (pc.field("worker") == worker)
        )
        previous_state = worker_rows.filter(worker_rows[POSITION].is_null())
        episodes = unpack_episodes(
            worker_rows.filter(worker_rows[POSITION].is_valid()).sort_by(POSITION)
        )
        if not episodes:
            return pa.Table.from_pylist(previous_state.to_pylist(), schema)
        run = runs[key]
        trainee, update_log, episode_log, diverged = (
            Trainee(learners[key], run.reward_scale, run.updates),
            [],
            [],
            False,
        )
        for row in previous_state.to_pylist():
            trainee = trainee.carrying(row)
        while (
            len(update_log) < settings.sync_every
            and not diverged
            and trainee.learner.network.is_finite()
        ):
            trainee, update_entry, episode_entries = yield from update_job(
                trainee,
                lambda position: episodes[position % len(episodes)],
                run.adjust(settings),
                settings.optimiser(trainee.updates, total_updates),
                seed=[run.seed, worker, cycle],
            )
            update_log = [*update_log, update_entry]
            episode_log = episode_log + episode_entries
            diverged = (
                settings.max_kl is not None and update_entry["kl_div"] > settings.max_kl
            )
        row = (
            key,
            worker,
            1.0,
            trainee.learner.state(),
            trainee.reward_scale,
            diverged,
            update_log,
            episode_log,
        )
        return pa.table(
            [[value] for value in (*row, *trainee.carried().values())], schema=schema
        )

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if buffered := list(batches):
            partition = pa.Table.from_batches(buffered)
            worker_keys = sorted(
                set(zip(*(partition[name].to_pylist() for name in WORKER_KEYS)))
            )
            for row in run_in_lockstep(
                [train_worker(*worker_key, partition) for worker_key in worker_keys],
                settings.market,
            ):
                yield from row.to_batches()

    shards = syllabus.shards.where(F.col("turn") == cycle % syllabus.turns)
    shards = shards.withColumn(
        "policy_id", F.explode(F.lit(list(runs)).cast("array<bigint>"))
    )
    partitioned_df = _partition_workers(
        shards.unionByName(carried, allowMissingColumns=True),
        list(runs),
        syllabus.workers,
    )
    return materialize(
        partitioned_df.mapInArrow(train_partition, WORKER_RESULT_SCHEMA),
        "training-cycle",
    )


def _aggregate_update_logs(results_df: DataFrame) -> list[dict]:
    """Return each run's update log in order, with metrics averaged over its workers."""
    metric_columns = [
        "reward",
        *TrainingMetrics._fields,
        "learning_rate",
        "entropy_coef",
    ]
    updates_df = results_df.select(
        "policy_id", "worker", "reward_scale", "diverged", F.inline("updates")
    )
    summary_df = updates_df.groupBy("policy_id", "update").agg(
        F.expr("count(*) AS buffers"),
        F.expr("sum(episodes) AS episodes"),
        F.expr("min_by(reward_scale, worker) AS reward_scale"),
        F.expr("max(diverged) AS diverged"),
        *[F.avg(name).alias(name) for name in metric_columns],
    )
    return [row.asDict() for row in sorted(summary_df.collect())]


def _run_cycle(
    syllabus: Syllabus,
    runs: dict[int, Run],
    learners: dict[int, Learner],
    workers: DataFrame,
    settings: TrainingSettings,
) -> CycleResult:
    """Run one training cycle for runs that have completed the same number of updates."""
    cycle = next(iter(runs.values())).updates // settings.sync_every
    results_df = _work(
        syllabus,
        cycle,
        runs,
        learners,
        workers.where(F.col("policy_id").isin(list(runs))),
        settings,
    )
    trained_df = results_df.where("weight > 0")
    log = {}
    best_ids = []
    averaged, entries = run_concurrently(
        results_df.sparkSession,
        lambda: average_learners(trained_df, learners),
        lambda: _aggregate_update_logs(trained_df),
    )
    for key, run in runs.items():
        run_log = [entry for entry in entries if entry["policy_id"] == key]
        if not run_log:
            run.fail("there are no episodes to trade")
        elif not averaged[key].network.is_finite():
            run.fail("the reward or the loss is not finite")
        else:
            log[key], run.updates, run.reward_scale = (
                run_log,
                run_log[-1]["update"],
                run_log[0]["reward_scale"],
            )
            run.status = "diverged" if run_log[0]["diverged"] else "ok"
            for entry in run_log:
                entry["timesteps"] = run.timesteps = (
                    run.timesteps + entry["buffers"] * settings.buffer_size
                )

    if settings.evaluates_after(cycle + 1, syllabus.updates):
        networks = {key: averaged[key].network for key in log}
        outcomes = experience.evaluate(
            syllabus.held_out, ["symbol"], networks, settings.market
        )
        for row in network_metrics(outcomes).collect():
            runs[int(row.agent)].record_evaluation(row.sharpe, settings.patience)
            log[int(row.agent)][-1].update(eval_sharpe=row.sharpe, eval_pnl=row.pnl)
        best_ids = [key for key in log if runs[key].best_update == runs[key].updates]
    return CycleResult(list(runs), results_df, averaged, log, best_ids)


def _commit_cycle(
    syllabus: Syllabus, cycle: CycleResult, run_states: list[dict], store: Store
) -> None:
    """Commit a cycle's results together with the state of all runs at the end of that cycle."""
    spark = store.spark
    log_entries = itertools.chain(*cycle.log.values())
    other_workers = _load_workers(store).where(
        ~F.col("policy_id").isin(cycle.policy_ids)
    )
    num_files = math.ceil(len(run_states) * syllabus.workers / WORKERS_PER_FILE)
    workers = (
        cycle.work.select(*other_workers.columns)
        .union(other_workers)
        .coalesce(num_files)
    )
    episodes = (
        cycle.work.where("weight > 0")
        .select("policy_id", F.inline("episodes"))
        .coalesce(num_files)
    )

    def build_checkpoints(policy_ids: Sequence[int]) -> DataFrame:
        rows = [
            (
                cycle.learners[key],
                {"policy_id": key, "timesteps": cycle.log[key][-1]["timesteps"]},
            )
            for key in policy_ids
        ]
        return build_learner_table(spark, rows, "timesteps bigint")

    with store.commit() as transaction:
        run_concurrently(
            spark,
            lambda: transaction.replace("workers", workers),
            lambda: transaction.append("episode_log", episodes, "csv"),
            lambda: transaction.upsert(
                "checkpoints", build_checkpoints(list(cycle.log)), ["policy_id"]
            ),
            lambda: transaction.append(
                "training_log",
                create_small_df(spark, log_entries, TRAINING_LOG_SCHEMA),
                "csv",
            ),
        )
        if cycle.best:
            transaction.upsert("best", build_checkpoints(cycle.best), ["policy_id"])
        transaction.notes["runs"] = run_states
