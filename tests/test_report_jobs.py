"""Tests for the reporting jobs and the CLI that runs them."""

import csv
import json

import pytest

from quotelab import cli
from quotelab.plans.experiments import records, results
from quotelab.plans.traces import performance
from quotelab.sources import files
from quotelab.sources.store import Store
from quotelab.sources.tables import read_table, table_path, table_paths
from tests.comparison import assert_same_rows
from tests.odd_tables import write_tables


def test_rerun_overwrites_metrics_and_trace_for_that_run(spark, odd_dir, tmp_path):
    steps_df = read_table(spark, odd_dir, "step_traces")
    output_dir = tmp_path / "out"
    performance.publish_runs(spark, table_path(odd_dir, "step_traces"), str(output_dir))
    steps_df.where("run_id = 1 AND t < 3").write.parquet(str(tmp_path / "shorter"))
    performance.publish_runs(spark, str(tmp_path / "shorter"), str(output_dir))
    expected_df = steps_df.where("run_id != 1 OR t < 3")
    store = Store(spark, output_dir)
    assert_same_rows(store.read("trace"), expected_df)
    assert_same_rows(
        store.read("metrics").select("run_id", "total_orders"),
        expected_df.groupBy("run_id").count(),
    )
    assert {path.suffix for path in output_dir.glob("*/*/run_id=2/part-*")} == {
        ".csv",
        ".json",
    }


def test_target_check_results_are_appended_to_summary(spark, odd_dir, tmp_path):
    inputs = table_paths(odd_dir, "step_traces", "strategy_runs")
    strict_df = performance.check_targets(spark, *inputs, str(tmp_path))
    performance.check_targets(
        spark, *inputs, str(tmp_path), performance.Targets(-1e9, 1, -1e9, 1e9)
    )
    rows = [
        row
        for path in tmp_path.glob("*.csv")
        for row in csv.DictReader(path.read_text().splitlines())
    ]
    assert all(list(row) == strict_df.columns for row in rows)
    assert (
        sorted(row["meets_targets"] for row in rows) == ["false"] * 14 + ["true"] * 14
    )


def test_trace_files_are_summarised_per_run(spark, table, tmp_path):
    fills = dict(run_id=1, filled_bid=1, filled_ask=1)
    steps = [
        dict(episode=2, t=0, cum_pnl=5.0, inventory=-3.0, reward=4.0, **fills),
        dict(episode=1, t=9, cum_pnl=7.0, inventory=-3.0, **fills),
    ]
    files.writer(table("step_traces", steps), "csv").save(str(tmp_path / "traces"))
    summary_df = performance.summarise_trace_files(spark, str(tmp_path / "traces"))
    assert_same_rows(
        summary_df, [(1, 2, 5.0, -3.0, -3.0, -3.0, 0.0, 2, 2, 2.0, 4.0, None)]
    )


def test_episode_logs_with_different_schemas_merge_into_one_report(
    spark, odd_dir, tmp_path
):
    (tmp_path / "logs").mkdir()
    (tmp_path / "logs" / "a.csv").write_text(
        "run_id,episode,pnl,episode_length\n3,0,1,10\n3,0,1,10\n999,0,5,5\n"
    )
    (tmp_path / "logs" / "b.csv").write_text(
        "episode,run_id,sharpe,pnl\n0,6,2,NaN\n1,6,4,1\n"
    )
    runs_path = table_path(odd_dir, "strategy_runs")
    report_df = results.report_episode_logs(
        spark, str(tmp_path / "logs"), runs_path, str(tmp_path / "out")
    )
    assert_same_rows(report_df, [(0, 2, 3, 10, 1.0, 0.0, 3.0, None, None, 1.0, 1.0)])


def test_equity_curves_are_filtered_by_seed_and_episode(spark, tmp_path):
    steps = [
        dict(run_id=run, episode=episode, t=0, cum_pnl=10 * run + episode)
        for run in (1, 2, 3)
        for episode in (0, 1)
    ]
    folder = write_tables(
        tmp_path,
        step_traces=steps,
        strategy_runs=[dict(run_id=run, trial=run) for run in (1, 2, 3)],
    )
    (tmp_path / "results.csv").write_text("seed,pnl\n2,0.5\n3,0.5\n")
    inputs = table_paths(folder, "step_traces", "strategy_runs")
    curves_df = performance.report_equity_curves(
        spark, *inputs, [1, 2], [1], str(tmp_path / "results.csv")
    )
    assert_same_rows(curves_df.select("trial", "mean_pnl"), [(2, 21.0)])


def test_episode_curves_use_default_seeds_when_results_file_is_missing(spark, tmp_path):
    seeds = (11, 12, 37)
    steps = [
        dict(run_id=run, episode=episode, t=0, cum_pnl=run + episode)
        for run in seeds
        for episode in (0, 1, 5)
    ]
    runs = [dict(run_id=seed, trial=seed, agent="ppo") for seed in seeds]
    inputs = table_paths(
        write_tables(tmp_path, step_traces=steps, strategy_runs=runs),
        "step_traces",
        "strategy_runs",
    )
    curves_df = performance.report_episode_curves(
        spark, *inputs, episodes=[1, 5], results=str(tmp_path / "absent.csv")
    )
    expected = [
        (seed, episode, seed + 3.0, episode - 3.0)
        for seed in (11, 37)
        for episode in (1, 5)
    ]
    assert_same_rows(curves_df.select("trial", "episode", "mean_pnl", "lead"), expected)


def test_manifests_include_config_text(spark, odd_dir, odd_rows, tmp_path):
    results.publish_manifests(
        spark, *table_paths(odd_dir, "strategy_runs", "episode_logs"), str(tmp_path)
    )
    manifests = [
        json.loads(line)
        for path in tmp_path.rglob("part-*.json")
        for line in path.read_bytes().splitlines()
    ]
    config_by_run = {
        run["run_id"]: run["config_text"] for run in odd_rows["strategy_runs"]
    }
    assert manifests and all(
        record["config_text"] == config_by_run[record["run_id"]] for record in manifests
    )


def test_evaluation_documents_are_flattened_and_invalid_json_is_reported(
    spark, table, tmp_path, caplog
):
    # All documents, valid or invalid, are synthetic.
    documents = [
        '{"agent_name": " P\\u00e9", "metrics": {"a": 1, "a": 2, "b": "3", "c": true, "d": [1], "e": null}}',
        '{"results": {"A": {"x": 1}, "A": {"y": -2e1}, "B": 3}, "agent_name": "C", "metrics": {"z": 1}}',
        '{"results": [],\n "agent_name": "D", "metrics": {"x": 1, "x": "gone", "": 0.5}}',
        '{"agent_name": 5, "metrics": {"x": 1}}',
        '[{"agent_name": "E", "metrics": {"x": 1}}]',
        None,
        '{"agent_name": "F", "metrics": {"x": 1}} x',
        '{"agent_name": "G", "metrics": {"x": NaN, "y": -Infinity, "a \\" NaN": -1, "z": Infinity}}',
        '{"agent_name": "H", "metrics": {"x": 1',
    ]
    runs_dir = str(tmp_path / "runs")
    output_dir = str(tmp_path / "out")
    table(
        "strategy_runs",
        [dict(run_id=i, report_json=doc) for i, doc in enumerate(documents)],
    ).write.parquet(runs_dir)
    expected = [
        (0, " Pé", "a", "evaluation", 2.0),
        (1, "A", "y", "comparison", -20.0),
        (2, "D", "", "evaluation", 0.5),
    ]
    expected.append((7, "G", 'a " NaN', "evaluation", -1.0))
    assert_same_rows(records.flatten_reports(spark, runs_dir, output_dir), expected)
    invalid_df = (
        Store(spark, output_dir).read("reports").where("report_kind = 'invalid'")
    )
    assert_same_rows(invalid_df.select("run_id"), [(6,), (8,)])
    assert "2 evaluation documents are not valid JSON" in caplog.text


def test_evaluation_files_are_flattened_by_file_name(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "one.json").write_text(
        json.dumps({"results": {"A": {"pnl": 2}}}, indent=2)
    )
    metrics_df = records.flatten_report_files(
        spark, str(tmp_path / "in"), str(tmp_path / "out")
    )
    assert_same_rows(metrics_df, [("one.json", "A", "pnl", "comparison", 2.0)])


def test_cli_parses_list_and_date_arguments(spark, odd_dir, capsys):
    date_args = ["--first-day", "2030-01-01", "--last-day", "2030-01-01"]
    cli.main(
        [
            "plan-backfill",
            "--files",
            table_path(odd_dir, "landed_files"),
            "--datasets",
            "a",
            "b",
            *date_args,
        ]
    )
    assert capsys.readouterr().out.count("missing") == 18


def test_cli_applies_settings_files(spark, odd_dir, tmp_path):
    (tmp_path / "short.json").write_text('{"episode_length": 5}')
    options = [
        "--ticks",
        table_path(odd_dir, "quote_ticks"),
        "--settings",
        str(tmp_path / "short.json"),
    ]
    cli.main(
        [
            "backtest-baselines",
            *options,
            "--agents",
            "as",
            "--output",
            str(tmp_path / "out"),
        ]
    )
    cli.main(
        [
            "read",
            "--source",
            str(tmp_path / "out"),
            "--dataset",
            "trace",
            "--output",
            str(tmp_path / "plain"),
        ]
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "plain")).groupBy("agent").max("t"),
        [("AS", 3)],
    )


def test_cli_runs_queries_by_name(spark, odd_dir, capsys):
    cli.main(["query", "--name", "order_fill_metrics", "--data-dir", odd_dir])
    assert "mean_fill_price" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="unknown query"):
        cli.main(["query", "--name", "nothing", "--data-dir", odd_dir])
