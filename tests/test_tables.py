"""Versioned Gold reads and market queries against SQL statements of the same result."""

import pytest
from pyspark.sql import types as T

from conftest import assert_matches_sql
from tickforge.plans import market as PM
from tickforge.plans import tables as PT

CASES = [
    (PT.table_snapshot, PT.TABLE_SNAPSHOT_SQL),
    (PT.bars_as_of_version, PT.BARS_AS_OF_VERSION_SQL),
    (PT.bars_added_between_versions, PT.BARS_ADDED_BETWEEN_VERSIONS_SQL),
    (PT.table_history, PT.TABLE_HISTORY_SQL),
    (PT.latest_table_version, PT.LATEST_TABLE_VERSION_SQL),
    (PT.schema_evolution_read, PT.SCHEMA_EVOLUTION_READ_SQL),
    (PM.latest_bars, PM.LATEST_BARS_SQL),
    (PM.rolling_24h_ticker, PM.ROLLING_24H_TICKER_SQL),
    (PM.bar_counts, PM.BAR_COUNTS_SQL),
    (PM.symbol_readiness, PM.SYMBOL_READINESS_SQL),
    (PM.bars_for_symbol, PM.BARS_FOR_SYMBOL_SQL),
    (PM.last_n_bars, PM.LAST_N_BARS_SQL),
    (PM.bars_time_ordered, PM.BARS_TIME_ORDERED_SQL),
    (PM.time_travel_history, PM.TIME_TRAVEL_HISTORY_SQL),
    (PM.current_price_as_of, PM.CURRENT_PRICE_AS_OF_SQL),
]


@pytest.mark.parametrize("plan,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, plan, sql):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(plan(spark, data_dir), data_dir, sql)


def test_unknown_version_is_an_error(spark, sf001):
    with pytest.raises(ValueError):
        PT.bars_as_of_version(spark, sf001, version=10**9)


def test_as_of_is_contained_in_later_versions(spark, sf001):
    early = PT.bars_as_of_version(spark, sf001)
    later = PT.table_snapshot(spark, sf001)
    assert early.exceptAll(later).count() == 0


def test_between_plus_as_of_equals_later(spark, sf001):
    a = PT.middle_version(PT.bars_and_commits(spark, sf001)[1], 0.25)
    b = PT.middle_version(PT.bars_and_commits(spark, sf001)[1], 0.5)
    left = PT.bars_as_of_version(spark, sf001, a).unionByName(
        PT.bars_added_between_versions(spark, sf001, a, b))
    right = PT.bars_as_of_version(spark, sf001, b)
    assert left.exceptAll(right).count() == 0 and right.exceptAll(left).count() == 0


def test_symbol_lookup_ignores_argument_case(spark, sf001):
    upper = PM.bars_for_symbol(spark, sf001, "ETHUSDT")
    lower = PM.bars_for_symbol(spark, sf001, "ethusdt")
    assert upper.count() > 0 and upper.exceptAll(lower).count() == 0


def test_bootstrap_creates_then_reports(spark, tmp_path):
    folder = str(tmp_path)
    first = {r.table_name: r for r in PT.table_bootstrap(spark, folder).collect()}
    assert first["silver"].version == 0 and first["silver"].row_count == 0
    assert first["gold"].partition_by == "symbol"
    assert first["silver"].columns == "timestamp,symbol,price,volume,m,trade_id"
    again = {r.table_name: r for r in PT.table_bootstrap(spark, folder).collect()}
    assert again == first


def test_bootstrap_reports_existing_tables(spark, sf001):
    rows = {r.table_name: r for r in PT.table_bootstrap(spark, sf001).collect()}
    assert rows["gold"].version == PT.latest_table_version(spark, sf001).first()[0]
    assert rows["gold"].row_count == PT.table_snapshot(spark, sf001).count()
    assert rows["gold"].columns == "window_start,symbol,open,high,low,close,total_volume"


def test_history_of_an_unknown_symbol_is_empty(spark, sf001):
    rows = {r.symbol: r for r in PM.time_travel_history(spark, sf001, symbols=["btcusdt", "nosuchusdt"]).collect()}
    assert rows["NOSUCHUSDT"].status == "empty" and rows["NOSUCHUSDT"].version is None
    assert rows["NOSUCHUSDT"].points == []
    assert rows["BTCUSDT"].status == "success" and 1 <= len(rows["BTCUSDT"].points) <= 20


def test_version_zero_holds_no_bars(spark, sf001):
    assert PT.bars_as_of_version(spark, sf001, version=0).count() == 0
