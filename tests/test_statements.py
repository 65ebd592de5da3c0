"""Check that every query with a SQL equivalent matches the result of running that SQL in DuckDB."""

import pytest

from quotelab.operators.series import SLICE_ROWS_CONF, DEFAULT_SLICE_ROWS
from quotelab.plans.index import QUERIES
from quotelab.plans.statements import SQL_DIR, load_statement
from quotelab.session import configured
from tests.comparison import assert_matches_sql

QUERIES_WITH_SQL = sorted(
    QUERIES.keys() & {path.stem for path in SQL_DIR.rglob("*.sql")}
)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, data_dir, name):
    assert_matches_sql(QUERIES[name](spark, data_dir), load_statement(name), data_dir)


@pytest.mark.parametrize(
    "name",
    """quote_replay_etl replay_episodes tick_realized_volatility trades_with_prevailing_book feed_quality_report
    fill_adverse_selection position_ledger risk_sweep_rescore harsh_quote_replay""".split(),
)
def test_query_matches_reference_sql_without_series_slicing(spark, odd_dir, name):
    with configured(spark, SLICE_ROWS_CONF, DEFAULT_SLICE_ROWS):
        assert_matches_sql(QUERIES[name](spark, odd_dir), load_statement(name), odd_dir)
