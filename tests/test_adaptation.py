"""Tests for how per-symbol training reads its previously stored checkpoints."""

from quotelab.learning import adaptation
from quotelab.learning.network import Network
from quotelab.learning.updates import Learner
from quotelab.session import configured, materialize
from quotelab.sources.store import Store
from tests.comparison import assert_same_rows


def test_training_round_reads_only_previous_checkpoint_version(
    spark, tmp_path, monkeypatch, capsys
):
    key_exprs = (
        "if(id < 24, 'LONG', 'SHORT') AS symbol",
        "id % 24 div 8 AS episode",
        "int(id % 8) AS t",
    )
    ticks = spark.range(32).selectExpr(
        *key_exprs, "100 + sin(id) AS midprice", "0.02D AS spread"
    )
    versions = []

    def materialize_spy(df, label, *folders):
        if label == "pending":
            versions.append(
                {
                    path.split("/")[-2]
                    for path in df.inputFiles()
                    if "/checkpoints/version=" in path
                }
            )
        return materialize(df, label, *folders)

    monkeypatch.setattr(adaptation, "materialize", materialize_spy)
    settings = adaptation.AdaptationSettings(
        buffer_size=8, checkpoint_every=8, checkpoints_per_leg=1
    )
    result = adaptation.adapt(
        ticks,
        Learner.fresh(Network.untrained(1, 8)),
        1,
        settings,
        42,
        Store(spark, tmp_path),
    )
    assert versions == [set(), {"version=1"}, {"version=2"}]
    with configured(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        result.explain()
    assert "SortMergeJoin" not in capsys.readouterr().out
    assert_same_rows(result.select("symbol", "timesteps"), [("LONG", 24), ("SHORT", 8)])
