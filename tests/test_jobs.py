"""Tests for maintenance jobs on populated tables, including idempotency across reruns."""

from datetime import date

import pytest

from afterbell.functions.indicators import macd, rsi
from afterbell.operators.bars import dedupe_bars, first_bars
from afterbell.operators.corrections import correct_bars
from afterbell.operators.indicators import with_indicators
from afterbell.plans import loading, maintenance
from afterbell.queries.catalog import all_queries
from afterbell.queries.statements import load_statement
from afterbell.schemas import BARS
from afterbell.sources.export import read_table, read_tables
from afterbell.sources.warehouse import Warehouse
from tests.builders import data_files, values
from tests.comparison import assert_same_rows, run_sql


@pytest.fixture
def warehouse(spark, tmp_path):
    """Use monthly partitions, the harder case: jobs must preserve other dates in a partition."""
    return Warehouse(spark, tmp_path / "the warehouse", grain="month")


@pytest.fixture
def bars(spark, odd_dir):
    return dedupe_bars(read_table(spark, odd_dir, "price_bars"))


@pytest.fixture
def securities(spark, odd_dir):
    return read_table(spark, odd_dir, "securities")


@pytest.fixture
def raw_quotes(spark, odd_dir):
    return read_tables(spark, odd_dir, "listed_quotes", "otc_quotes")


def test_every_quote_is_stored_or_quarantined_once(warehouse, raw_quotes):
    for _ in range(2):
        quarantine = loading.quarantine_quotes(warehouse, *raw_quotes)
    valid_df = warehouse.spark.read.parquet(f"{warehouse.root}/converted_quotes")
    assert valid_df.count() + quarantine.read().count() == sum(
        df.count() for df in raw_quotes
    )
    assert values(warehouse.error_log.read(), "message") == values(
        quarantine.read(), "message"
    )


def test_upsert_quotes_is_idempotent(odd_dir, warehouse, raw_quotes):
    maintenance.import_tables(warehouse, odd_dir, "price_bars", "securities")
    first_run_df = loading.upsert_quotes(warehouse, *raw_quotes)
    assert set(values(first_run_df, "action")) == {"inserted", "updated", "unchanged"}
    first_run_files = data_files(warehouse.root)
    assert set(values(loading.upsert_quotes(warehouse, *raw_quotes), "action")) == {
        "unchanged"
    }
    assert data_files(warehouse.root) == first_run_files


def test_replay_rejects_inserts_once_without_overwriting_bars(
    spark, odd_dir, warehouse, bars
):
    maintenance.import_tables(warehouse, odd_dir, "price_bars")
    for _ in range(2):
        loading.replay_rejects(warehouse, read_table(spark, odd_dir, "error_log"))
    inserted_df = warehouse.bars.read().exceptAll(bars.select(*BARS))
    assert values(inserted_df, "stock_id") == ["", "a,b", "lost", "t|", "v 7 ", "v7"]


def test_corrections_apply_in_place_and_are_idempotent(spark, odd_dir, warehouse, bars):
    maintenance.import_tables(warehouse, odd_dir, "price_bars")
    maintenance.import_tables(warehouse, odd_dir, "bar_corrections")
    maintenance.apply_corrections(warehouse)
    expected_df = correct_bars(bars, read_table(spark, odd_dir, "bar_corrections"))
    assert_same_rows(warehouse.bars.read(), expected_df.select(*BARS))
    first_run_files = data_files(warehouse.bars.path)
    maintenance.apply_corrections(warehouse)
    assert data_files(warehouse.bars.path) == first_run_files


def test_security_master_update_is_idempotent(odd_dir, warehouse, raw_quotes):
    maintenance.import_tables(warehouse, odd_dir, "securities")
    first_run_df = maintenance.update_master(warehouse, *raw_quotes)
    assert set(values(first_run_df, "action")) == {"added", "kept", "renamed"}
    assert set(values(maintenance.update_master(warehouse, *raw_quotes), "action")) == {
        "kept"
    }
    assert_same_rows(warehouse.securities.read(), first_run_df.drop("action"))


@pytest.mark.parametrize("name", ["upsert_quotes", "stream_quote_upsert"])
def test_table_rewrite_jobs_tolerate_cache_eviction(
    spark, odd_dir, bars, monkeypatch, name
):
    monkeypatch.setattr(type(bars), "persist", lambda df: df)
    assert_same_rows(
        all_queries()[name](spark, odd_dir), run_sql(load_statement(name), odd_dir)
    )
