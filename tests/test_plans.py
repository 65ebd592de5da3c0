"""Tests for the physical plan properties needed to scale to large inputs."""

import re
from datetime import date

import pytest

from quotelab.operators.documents import parse_reports
from quotelab.operators.replay import quote_replay
from quotelab.plans.index import QUERIES
from quotelab.plans.market.candles import read_candles
from quotelab.sources.tables import read_table, table_path


@pytest.fixture
def plan(spark, sample_dir, capsys):
    def explain(name: str) -> str:
        QUERIES[name](spark, sample_dir).explain("formatted")
        return re.sub(r"#\d+L?", "", capsys.readouterr().out)

    return explain


@pytest.mark.parametrize(
    "name", ["replay_episodes", "fill_rate_by_distance", "tick_realized_volatility"]
)
def test_ticks_are_scanned_and_deduplicated_once(spark, sample_dir, capsys, name):
    df = QUERIES[name](spark, sample_dir)
    df.collect()
    df.explain()
    assert capsys.readouterr().out.split("Initial Plan")[0].count("FileScan") == 1


def test_scans_use_column_pruning_and_predicate_pushdown(plan):
    plan_text = plan("tick_realized_volatility")
    assert set(re.findall(r"ReadSchema: (.*)", plan_text)) == {
        "struct<tick_id:bigint,symbol:string,ts:timestamp,midprice:double>"
    }
    assert "GreaterThan(midprice,0.0)" in plan_text


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("rule_strategy_quotes", 0),
        ("policy_batch_scoring", 0),
        ("logged_quote_replay", 1),
        ("episode_summary", 1),
    ],
)
def test_number_of_shuffles(plan, name, shuffles):
    assert len(re.findall(r"^\(\d+\) Exchange", plan(name), re.MULTILINE)) == shuffles


def test_quote_replay_shuffles_ticks_and_steps_once_each(spark, sample_dir, capsys):
    df = quote_replay(read_table(spark, sample_dir, "quote_ticks"))
    df.collect()
    df.explain()
    keys = re.findall(
        r"- Exchange hashpartitioning\((\w+)",
        capsys.readouterr().out.split("Initial Plan")[0],
    )
    # After each of the two shuffles, the slice summaries are shuffled by symbol and then back by slice.
    assert sorted(keys) == sorted(2 * ["_slice", "symbol", "_slice"])


def test_reports_are_parsed_without_python_udfs(spark, sample_dir, capsys):
    parse_reports(read_table(spark, sample_dir, "strategy_runs"), "run_id").explain()
    assert "Python" not in capsys.readouterr().out


def test_candle_date_filter_is_pushed_down(spark, sample_dir, capsys):
    read_candles(
        spark, table_path(sample_dir, "kline_bars"), date(1970, 1, 2), date(1970, 1, 2)
    ).explain("formatted")
    assert (
        "GreaterThanOrEqual(open_ms,86400000), LessThan(open_ms,172800000)"
        in capsys.readouterr().out
    )
