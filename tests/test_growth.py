"""Scalability tests for shuffles, task sizing and worker memory. All rows are synthetic."""

import re

import numpy as np
import pyarrow as pa
import pytest

from afterbell.functions import smoothing
from afterbell.operators import skew
from afterbell.plans import maintenance
from afterbell.queries.catalog import all_queries
from afterbell.schemas import CORRECTIONS
from afterbell.sources import sizing
from afterbell.sources.export import read_table, table_path
from afterbell.sources.filesystem import Folder
from afterbell.sources.tables import Table
from tests.builders import (
    make_bar,
    assign_ids,
    security,
    values,
    weekdays,
    write_export,
)

DAYS = weekdays(6)
CODES = [f"{number:04}" for number in range(40)]


@pytest.fixture(scope="module")
def export(tmp_path_factory):
    bars = [
        make_bar(code, day, close)
        for close in (100.0, 7.0)
        for code in CODES
        for day in DAYS
    ]
    return write_export(
        tmp_path_factory.mktemp("the export"),
        price_bars=assign_ids("bar_id", bars),
        securities=list(map(security, CODES)),
    )


@pytest.fixture
def shuffles(capsys):
    """Return a function listing (kind, keys, partition count, origin) per shuffle, last first."""

    def parse_shuffles(df):
        df.explain()
        pattern = r"Exchange (\w+)partitioning\((.*), (\d+)\), (\w+)"
        return re.findall(pattern, re.sub(r"#\w+", "", capsys.readouterr().out))

    return parse_shuffles


@pytest.fixture
def written(monkeypatch, shuffles):
    """Record the shuffles in the latest write to each table, keyed by table path."""
    shuffles_by_path = {}
    original_writer = Table._writer

    def spy_writer(table, *args):
        writer = original_writer(table, *args)
        shuffles_by_path[table.path] = shuffles(writer._df)
        return writer

    monkeypatch.setattr(Table, "_writer", spy_writer)
    return shuffles_by_path


@pytest.fixture
def many_tasks(spark, export, monkeypatch):
    """Lower TASK_BYTES so the exported bars need three waves of tasks; return the task count."""
    num_tasks = 3 * spark.sparkContext.defaultParallelism
    size_bytes = Folder(spark, table_path(export, "price_bars")).size_in_bytes()
    monkeypatch.setattr(sizing, "TASK_BYTES", size_bytes / num_tasks)
    return num_tasks


def test_imported_bars_are_shuffled_once(warehouse, export, written):
    maintenance.import_tables(warehouse, export, "price_bars")
    assert len(written[warehouse.bars.path]) == 1
    assert values(warehouse.bars.read(), "close_price") == [100.0] * 240


@pytest.mark.parametrize("name", ["rolling_highs_lows", "top_movers"])
def test_partition_count_for_repeated_sorts_scales_with_input_size(
    spark, export, shuffles, many_tasks, name
):
    df = all_queries()[name](spark, export)
    ((num_tasks, origin),) = (
        rest for _, keys, *rest in shuffles(df) if keys == "stock_id"
    )
    assert int(num_tasks) >= many_tasks and origin == "REPARTITION_BY_NUM"


def history(bars, **columns):
    """Build an Arrow batch of one stock's consecutive daily bars for the recursive averages."""
    days = np.arange(bars)
    defaults = {
        "bar_no": days + 1,
        "trade_date": days.astype("datetime64[D]"),
        "wanted": days >= 0,
    }
    return pa.record_batch(defaults | {"close_price": days + 1.0} | columns)


def test_lookback_windows_with_same_start_share_computation():
    step_sizes = []

    class CountingRsiAverages(smoothing.RsiAverages):
        def step(self, state, close, bar_no):
            step_sizes.append(len(close))
            super().step(state, close, bar_no)

    (batch,) = smoothing.restarted_states(
        [CountingRsiAverages(3)], 97, iter([history(100)])
    )
    assert batch["state"].field("bars_seen").to_pylist() == [*range(1, 99), 98, 98]
    assert sum(step_sizes) == 3 * 98


def test_worker_buffer_size_is_bounded_for_wide_rows():
    batch = history(500, **{f"measure{number}": np.zeros(500) for number in range(40)})
    batches = iter([batch] * 400)
    next(smoothing.restarted_states([smoothing.RsiAverages(3)], 5, batches))
    assert (400 - len(list(batches))) * batch.nbytes < 10e6


def test_compaction_shuffles_once_into_bounded_tasks(
    spark, warehouse, export, written, many_tasks
):
    table = maintenance.write_compacted(
        warehouse, read_table(spark, export, "price_bars")
    )
    ((kind, _, num_tasks, origin),) = written[table.path]
    assert (kind, origin) == ("range", "REPARTITION_BY_NUM") and int(
        num_tasks
    ) >= many_tasks
    assert values(table.read(), "close_price", "copies") == [(100.0, 2)] * 240


@pytest.mark.parametrize(("words", "most_rows"), [(1 << 18, 110), (1, 10_000)])
def test_bloom_filter_has_no_false_negatives_even_if_saturated(
    spark, monkeypatch, words, most_rows
):
    monkeypatch.setattr(skew, "_FILTER_WORDS", words)
    lookup = spark.range(0, 10_000, 100)
    candidate_ids = values(
        skew.bloom_prefilter(spark.range(10_000), lookup.union(lookup), ["id"]), "id"
    )
    assert set(candidate_ids) >= set(range(0, 10_000, 100))
    assert len(candidate_ids) == len(set(candidate_ids)) <= most_rows
