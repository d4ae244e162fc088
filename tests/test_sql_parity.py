"""Parity tests between DataFrame queries and their plain SQL equivalents."""

import pytest

from roomtide.queries import asof, feeds, folds, interval
from roomtide.queries.sql import build_standalone_sql
from tests.compare import assert_same_rows, run_sql


@pytest.mark.parametrize(
    "query",
    [
        feeds.competitor_map,
        interval.interval_long_panel,
        asof.asof_long_panel,
        asof.competitor_price_features,
        folds.model_input_load,
    ],
)
def test_query_matches_sql_on_sample_portfolio(spark, small_tables, query):
    assert_same_rows(
        query(spark, small_tables),
        run_sql(build_standalone_sql(query.__name__), small_tables),
    )
