"""Small input tables of edge-case rows. All data here, including the malformed strings, is synthetic test data."""

import json
import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quotelab.learning.network import Network
from quotelab.sources import schemas

NAN = math.nan
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
MIDNIGHT = datetime(2024, 3, 2, tzinfo=UTC)
MIDNIGHT_US = (MIDNIGHT - EPOCH) // timedelta(microseconds=1)
SYMBOLS = ["HOT", "007", "é 币=%+", "hot"]
BOOK_LEVELS_JSON = [
    None,
    "",
    "[]",
    "[[]]",
    "[[1.5],[2,3]]",
    "[[9.5,1],[9.4,",
    "[[9.5,1]]x",
    "{}",
    "[[0,0]]",
    "[1,2]",
]
REPORTS_JSON = [
    None,
    '{"agent_name": "PPO", "metrics": {"pnl": 1.5, "steps": 7, "note": "3", "none": null}}',
    '{"results": {"A": {"pnl": 1}, "B": {}, "C": 5}}',
    '{"agent_name": "PPO", "metrics": {"pnl": 1',
]


def at(micros: int) -> datetime:
    return EPOCH + timedelta(microseconds=micros)


def to_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(schemas.TABLES[name]))
    )


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write every input table to the folder as Parquet. Tables that are not provided are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in schemas.TABLES:
        pq.write_table(
            to_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


class EdgeCaseTableGenerator:
    """Generates all input tables deterministically from a random seed."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.ids = iter(self.random.sample(range(1, 100_000), 20_000))

    def all(self) -> dict[str, list[dict]]:
        return {
            **self.exchange_feeds(),
            "quote_ticks": self.with_copies(self.quote_ticks()),
            "kline_bars": self.kline_bars(),
            "strategy_runs": self.strategy_runs(),
            "step_traces": self.step_traces(),
            "order_events": self.with_copies(self.order_events()),
            "rollout_steps": self.rollout_steps(),
            "policy_checkpoints": self.policy_checkpoints(),
            "episode_logs": self.with_copies(self.episode_logs()),
            "training_logs": self.training_logs(),
        }

    def mostly(self, typical, *edge_cases):
        return (
            self.random.choice(edge_cases) if self.random.random() < 0.08 else typical
        )

    def with_copies(self, rows: list[dict]) -> list[dict]:
        """Return the rows shuffled, with some duplicated once and one duplicated many times."""
        with_duplicates = (
            rows
            + self.random.sample(rows, len(rows) // 10)
            + [rows[len(rows) // 2]] * (len(rows) // 3)
        )
        self.random.shuffle(with_duplicates)
        return with_duplicates

    def times(
        self, count: int, start_s: float, end_s: float, resolution_us: int
    ) -> list[tuple[int, int]]:
        """Generate (event, arrival) times between two offsets from midnight, with ties and early or late arrivals."""
        start_us = int(start_s * 1e6)
        end_us = int(end_s * 1e6)
        events = [
            MIDNIGHT_US + self.random.randrange(start_us, end_us, resolution_us)
            for _ in range(count)
        ]
        delays = (60_000_000, 60_000_001, 7_000_000_000, -200_000_000)
        return [
            (event, event + self.mostly(self.random.randrange(50_000_000), *delays))
            for event in events
        ]

    def ladder(self, price: float, price_step: float) -> str | None:
        depth = self.mostly(3, 1, 1500)
        levels = [
            [round(price + price_step * i, 2), self.random.randint(1, 9)]
            for i in range(depth)
        ]
        return self.mostly(
            self.mostly(json.dumps(levels), json.dumps(levels, indent=1)),
            *BOOK_LEVELS_JSON,
        )

    def exchange_feeds(self) -> dict[str, list[dict]]:
        # (trade, book) time ranges in seconds: crossing midnight, disjoint in either order, nested, and one feed only.
        spans = [
            ((-25, 25), (-30, 20)),
            ((40, 44), (30, 33)),
            ((1, 4), (9, 12)),
            ((5, 9), (2, 15)),
        ]
        spans += [
            ((1, 5), None),
            (None, (1, 5)),
            ((-9, -1), (-8.97, -8.91)),
            ((0, 200), (0, 150)),
        ]
        instruments = [
            (exchange, symbol) for exchange in ("north", "south") for symbol in SYMBOLS
        ]
        file_ids, trades, books = {}, [], []

        def make_row(
            exchange: str, symbol: str, dataset: str, event_us: int, arrival_us: int
        ) -> dict:
            path = f"{exchange}/{symbol}/{dataset}/{symbol}_{dataset}_{at(event_us).date()}.csv.gz"
            file_id = file_ids.setdefault(path, len(file_ids) + 1)
            file_id = self.mostly(file_id, 999, 1, 500)
            return dict(
                file_id=file_id,
                exchange=exchange,
                symbol=symbol,
                ts_us=event_us,
                received_us=arrival_us,
            )

        for (exchange, symbol), (trade_span, book_span) in zip(instruments, spans):
            for times in self.times(90, *trade_span, 25_000) if trade_span else []:
                price = self.mostly(
                    round(self.random.uniform(9, 11), 2), None, NAN, 0.0, -1.0
                )
                amount = self.mostly(
                    float(self.random.randint(1, 5)), None, NAN, 0.0, -2.0
                )
                side = self.mostly("buy", " Sell ", None, "", "\tbuy", 'a,"b"\n')
                trade = dict(
                    trade_id=next(self.ids), side=side, price=price, amount=amount
                )
                trades.append(make_row(exchange, symbol, "trades", *times) | trade)
            for times in self.times(60, *book_span, 50_000) if book_span else []:
                mid, dataset = self.random.uniform(9, 11), self.mostly(
                    "book_snapshot_25", "book_snapshot_5"
                )
                levels = dict(
                    bids=self.ladder(mid - 0.02, -0.01),
                    asks=self.ladder(self.mostly(mid, 8), 0.01),
                )
                books.append(
                    make_row(exchange, symbol, dataset, *times)
                    | levels
                    | {"snapshot_id": next(self.ids)}
                )

        edge_paths = [
            "north/HOT/trades/HOT_trades_2024-02-30.csv.gz",
            "north/HOT/trades/hot_trades_2024-03-01.csv.gz",
        ]
        edge_paths += [
            "north/X/trades/X_trades_2024-03-01.csv.gz.tmp",
            "/X/trades/X_trades_2024-03-01.csv.gz",
        ]
        edge_paths += [
            "north/X/trades/X_trades_2024-03-01.csv.gz\n",
            "_west/Y/quotes/Y_quotes_2023-01-01.csv.gz",
        ]
        manifest = [
            *file_ids.items(),
            (next(iter(file_ids)), 500),
            *zip(edge_paths, range(600, 700)),
        ]
        landed_files = [
            dict(
                file_id=file_id,
                file_path=path,
                size_bytes=self.random.choice((0, 10, 10)),
                landed_at=MIDNIGHT
                + timedelta(hours=self.random.choice((-1, -1, 0, 1))),
            )
            for path, file_id in manifest
        ]
        return {
            "landed_files": landed_files,
            "trade_prints": self.with_copies(trades),
            "book_snapshots": self.with_copies(books),
        }

    def quote_ticks(self) -> list[dict]:
        rows = []
        for symbol, count, sign in zip(
            [*SYMBOLS, ""], (1500, 260, 200, 1, 160), (1, 1, -1, 1, 1)
        ):
            mid = 50.0
            for event_us, arrival_us in sorted(self.times(count, -300, 300, 250_000)):
                mid = round(mid + self.random.choice((-0.015, 0, 0, 0.02)), 3)
                trade = self.mostly(
                    {
                        "size": self.mostly(2.0, None, NAN),
                        "price": self.mostly(mid, None),
                    },
                    None,
                )
                rows.append(
                    dict(
                        tick_id=next(self.ids),
                        symbol=symbol,
                        ts=at(event_us),
                        received_at=at(arrival_us),
                        midprice=self.mostly(mid, None, NAN, 0.0),
                        spread=self.mostly(
                            sign * self.random.randint(1, 24) / 100,
                            None,
                            NAN,
                            0.0,
                            -0.02,
                        ),
                        bid_size=self.mostly(
                            float(self.random.randint(0, 9)), None, NAN
                        ),
                        ask_size=self.mostly(
                            float(self.random.randint(0, 9)), None, NAN
                        ),
                        trades=self.mostly([trade] * self.random.randint(0, 3), None),
                        volume=self.mostly(float(self.random.randint(0, 9)), None, NAN),
                        volatility=self.mostly(
                            0.1 if symbol == "007" else self.random.random(), None, NAN
                        ),
                    )
                )
        return rows

    def kline_bars(self) -> list[dict]:
        rows = []
        for symbol in SYMBOLS[:3]:
            for minute in [
                *self.random.sample(range(-70, 70), 130),
                *self.random.sample(range(-70, 70), 20),
            ]:
                price = self.random.uniform(9, 11)
                open_ms = MIDNIGHT_US // 1000 + 60_000 * minute
                bar = dict.fromkeys(
                    ("open_px", "close_px", "quote_volume", "taker_buy_base"),
                    f"{price:.2f}",
                )
                bar |= dict(
                    high_px=f" {price + 0.1:.2f} ",
                    low_px=f"{price - 0.1:.2f}",
                    taker_buy_quote="-1",
                )
                bar |= dict(
                    volume=str(self.random.randint(0, 600)),
                    trade_count=str(self.random.randint(0, 30)),
                )
                if minute > 35 and self.random.random() < 0.5:
                    invalid_values = (
                        None,
                        "",
                        "NaN",
                        "1,204.50",
                        "1e3",
                        "5.",
                        "7\n",
                        "٣",
                        "0",
                        "9" * 19,
                    )
                    bar[self.random.choice(("close_px", "open_px", "trade_count"))] = (
                        self.random.choice(invalid_values)
                    )
                fetched_at = MIDNIGHT + timedelta(days=self.random.randint(0, 2))
                times = dict(
                    fetched_at=fetched_at, open_ms=open_ms, close_ms=open_ms + 59_999
                )
                rows.append(dict(bar_id=next(self.ids), symbol=symbol, **times, **bar))
        return rows

    def strategy_runs(self) -> list[dict]:
        def make_config_entry() -> dict | None:
            param = self.random.choice(
                ("a", "a.x", "a.y", "A.x", "b.c.d", "", ".", None)
            )
            setting = self.mostly(str(self.random.random()), None)
            layer = self.mostly(self.random.randint(-1, 1), None)
            return self.mostly(dict(layer=layer, param=param, setting=setting), None)

        return [
            dict(
                run_id=run_id,
                experiment_id=run_id % 3,
                kind=self.random.choice(
                    ("sweep", "sweep", "repeat", "Sweep", "compare")
                ),
                agent=self.random.choice(
                    ("ppo", "PPO", "As", "fixed", "INV", "random", " ppo")
                ),
                trial=self.random.choice((11, 23)),
                symbol=self.random.choice(SYMBOLS),
                started_at=MIDNIGHT + timedelta(hours=self.random.randint(0, 2)),
                lambda_inv=self.mostly(self.random.choice((0.0025, 0.003)), None, 0.01),
                soft_limit=self.mostly(self.random.choice((25, 40)), None),
                planned_steps=self.random.choice((None, 0, 10_000)),
                error_text=self.random.choice(
                    (None,) * 6 + ("", ' "bad",\r\n  line\\ ')
                ),
                config_text=self.mostly(f"λ: {run_id % 4}\r\n", None, ""),
                config_entries=self.mostly(
                    [make_config_entry() for _ in range(self.random.randint(0, 9))],
                    None,
                ),
                report_json=self.random.choice(REPORTS_JSON),
            )
            for run_id in range(1, 41)
        ]

    def step_traces(self) -> list[dict]:
        rows = []
        for run_id in [*range(1, 14), 77]:
            for episode in (
                self.random.sample(range(-70, 200, 9), 12)
                if run_id == 1
                else range(run_id % 3 + 1)
            ):
                length = self.random.choice((1, 4, 30, 60))
                inventory = pnl = 0.0
                for t in sorted(self.random.sample(range(length + 2), length)):
                    if run_id != 3:
                        inventory += self.random.randint(-9, 9) * 10
                        pnl += self.random.uniform(-250, 240)
                    mid = self.mostly(self.random.uniform(0.5, 1.5), 0.0, -1.0)
                    rows.append(
                        dict(
                            run_id=run_id,
                            episode=episode,
                            t=t,
                            mid=mid,
                            inventory=inventory,
                            cum_pnl=pnl,
                        )
                        | {
                            name: self.random.choice((0, 0, 1, 2, 9))
                            for name in ("bid_off", "ask_off", "size_idx")
                        }
                        | {
                            name: self.random.randint(0, 1)
                            for name in ("filled_bid", "filled_ask")
                        }
                        | {
                            name: self.mostly(mid + self.random.random(), None)
                            for name in ("exec_bid", "exec_ask")
                        }
                        | {
                            name: self.random.random() < 0.02
                            for name in ("is_terminated", "is_truncated")
                        }
                        | dict(
                            bid_quote=mid - 0.3,
                            ask_quote=mid + 0.4,
                            fill_qty=self.mostly(10.0, 0.0, -5.0),
                        )
                        | dict(
                            spread=self.mostly(0.7, 0.0, -0.1),
                            vol=0.1 if run_id == 2 else self.random.random(),
                        )
                        | dict(
                            reward=(
                                None
                                if run_id == 5
                                else self.mostly(self.random.gauss(0, 5), None)
                            )
                        )
                    )
        self.random.shuffle(rows)
        return rows

    def order_events(self) -> list[dict]:
        rows = []
        for event_us, arrival_us in self.times(900, -330, 330, 250_000):
            distance = self.random.choice(
                (0.0, 0.01, 0.02, 0.5, self.random.uniform(0, 3))
            )
            symbol = self.mostly(
                self.random.choice(SYMBOLS[:2]), "UNQUOTED", *SYMBOLS[2:]
            )
            rows.append(
                dict(
                    order_id=next(self.ids),
                    run_id=self.random.choice((2, 2, 3)),
                    symbol=symbol,
                )
                | dict(
                    ts=at(event_us),
                    received_at=at(arrival_us),
                    side=self.random.choice(("bid", "ask")),
                )
                | dict(
                    distance=self.mostly(distance, None, -1.0, 9.5, 12.0),
                    qty=self.mostly(50.0, None, 0.0),
                )
                | {
                    name: self.mostly(self.random.uniform(45, 55), None)
                    for name in ("price", "exec_price")
                }
                | dict(volatility=self.mostly(self.random.random(), None, 0.0, -3.0))
                | dict(
                    filled=self.mostly(
                        self.random.random() < 0.8 * math.exp(-distance), None
                    )
                )
            )
        return rows

    def rollout_steps(self) -> list[dict]:
        buffers = [
            (1, 0, 130),
            (1, 3, 64),
            (1, 5000, 63),
            (1, 9000, 1),
            (2, 7, 70),
            (3, 0, 20),
            (3, 1, 40),
        ]
        return [
            dict(
                run_id=run_id,
                rollout=rollout,
                t=t,
                policy_id=self.mostly(run_id, 1, 44),
            )
            | dict(
                obs=[self.random.gauss(i, 1) for i in range(4)] + [0.5],
                done=self.random.random() < 0.1,
            )
            | dict(
                actions=[self.random.randrange(n) for n in (10, 10, 5)],
                log_probs=[-2.3, -2.2, -1.6],
            )
            | dict(
                reward=self.mostly(self.random.gauss(0, 3), 1500.0, -1500.0),
                value_est=self.random.gauss(0, 3),
            )
            for run_id, rollout, size in buffers
            for t in self.random.sample(range(size + 3), size)
        ]

    def policy_checkpoints(self) -> list[dict]:
        networks = {policy_id: Network.untrained(policy_id) for policy_id in (1, 2, 9)}
        networks[2] = networks[2].having_seen(
            10, [0, 0.1, 0.1, 0, 0.5], [1e-6, 0.01, 0.004, 0.05, 0.0001]
        )
        return [
            {"policy_id": policy_id, **network.to_row()}
            for policy_id, network in networks.items()
        ]

    def episode_logs(self) -> list[dict]:
        rows = []
        for run_id in [*range(1, 38), 77]:
            for episode in range(run_id % 5):
                row = dict(run_id=run_id, episode=episode)
                row |= {
                    n: self.mostly(self.random.gauss(2, 5), None, NAN)
                    for n in ("pnl", "sharpe", "inv_var")
                }
                row |= dict(
                    fill_rate=self.mostly(self.random.random(), NAN),
                    max_dd=self.mostly(None, 3.0),
                )
                if run_id % 3:
                    row |= dict(
                        episode_length=self.mostly(9, None),
                        mean_inventory=self.mostly(1.0 * episode, NAN),
                    )
                if run_id % 3 != 1:
                    row["timesteps"] = 100 * episode
                rows.append(row | ({"pnl": 0.1} if run_id % 7 == 0 else {}))
        return rows

    def training_logs(self) -> list[dict]:
        return [
            dict(
                run_id=run_id,
                timesteps=timesteps,
                kl_div=self.mostly(0.01, None, NAN, 0.02, 0.03, -0.5),
            )
            | dict(
                eval_sharpe=self.mostly(
                    float(self.random.randint(0, 3) + i // 2), None, NAN
                )
            )
            | dict(eval_pnl=self.random.choice((None, NAN, self.random.random())))
            for run_id in [*range(1, 12), 77]
            for i, timesteps in enumerate(
                sorted(self.random.sample(range(0, 2**27, 2048), 3 * run_id % 31))
            )
        ]
