"""Sketches and correlations against brute force, on the sample and on made-up markets."""

import math
from datetime import timedelta

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from afterbell.models import comovement
from afterbell.operators.bars import priced_bars
from afterbell.queries import market, models
from afterbell.queries.statements import load_statement
from afterbell.sources.export import read_table
from tests.builders import (
    make_bar,
    assign_ids,
    security,
    values,
    weekdays,
    write_export,
)
from tests.comparison import run_sql


@pytest.fixture(scope="module")
def herd_dir(tmp_path_factory):
    """A crowd of identical stocks, a chain in which only neighbours correlate, and loners."""
    rng = np.random.default_rng(5)
    shocks = rng.normal(0, 0.005, (60, 200))
    returns = {f"twin{n}": shocks[0] for n in range(20)}
    returns |= {
        f"link{n * 7 % 24}": shocks[1 + n : 9 + n].sum(axis=0) for n in range(24)
    }
    returns |= {f"loner{n}": shocks[40 + n] for n in range(15)}
    returns |= {"mirror": -shocks[0], "brief": shocks[0, :59], "flat": np.zeros(200)}
    rows = [
        make_bar(code, day, close)
        for code, moves in returns.items()
        for day, close in zip(weekdays(200), (100 * np.cumprod(1 + moves)).tolist())
    ]
    industries = {"twin0": "steel", "twin1": "steel", "twin2": None, "twin3": "chips "}
    master = [
        security(code, industry=industries.get(code, "chips")) for code in returns
    ]
    master.append(security("twin4"))
    folder = tmp_path_factory.mktemp("herd")
    return write_export(
        folder, price_bars=assign_ids("bar_id", rows), securities=master
    )


@pytest.fixture(params=["sample_dir", "odd_dir", "herd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def load_daily_returns(data_dir):
    return (
        run_sql(load_statement("priced_bars"), data_dir)
        .to_pandas()
        .dropna(subset="daily_return")
    )


def exact_correlations(data_dir):
    returns = load_daily_returns(data_dir).query("abs(daily_return) <= 0.25")
    profiles = returns.pivot(
        index="trade_date", columns="stock_id", values="daily_return"
    )
    profiles = profiles.loc[:, profiles.count() >= 60].fillna(0)
    return profiles.loc[:, profiles.nunique() > 1].corr()


def exact_correlated_pairs(data_dir):
    pairs = exact_correlations(data_dir).rename_axis(columns="other").stack().items()
    return {(a, b): value for (a, b), value in pairs if a < b and value >= 0.8}


def build_return_profiles(spark, data_dir):
    priced = priced_bars(read_table(spark, data_dir, "price_bars"))
    return comovement.ReturnProfiles.from_bars(priced)


def test_quantiles_are_within_their_rank_error(spark, data_dir):
    returns = load_daily_returns(data_dir)
    months = returns.groupby(
        returns.trade_date.map(lambda day: day.replace(day=1))
    ).daily_return
    rows = market.approx_return_quantiles(spark, data_dir).collect()
    assert {
        row.month_start: row.return_count for row in rows
    } == months.size().to_dict()
    for row in rows:
        ordered = sorted(months.get_group(row.month_start))
        n = row.return_count
        for name, q in {
            "p01": 0.01,
            "p05": 0.05,
            "p50": 0.5,
            "p95": 0.95,
            "p99": 0.99,
        }.items():
            low = max(math.floor((q - 0.002) * n), 1)
            high = min(math.ceil((q + 0.002) * n) + 1, n)
            assert ordered[low - 1] <= row[name] <= ordered[high - 1]


def test_active_stocks_are_within_two_percent(spark, data_dir):
    sql = "SELECT trade_date, list(DISTINCT stock_id) FROM price_bars WHERE volume > 0 GROUP BY 1"
    active = dict(zip(*run_sql(sql, data_dir).to_pydict().values()))
    rows = market.approx_active_stocks(spark, data_dir).collect()
    assert sorted(row.trade_date for row in rows) == sorted(active)
    for row in rows:
        for name, back in {"active_day": 0, "active_4w": 27, "active_60w": 420}.items():
            days = (row.trade_date - timedelta(n) for n in range(back + 1))
            exact = len(set().union(*(active.get(day, ()) for day in days)))
            assert row[name] == pytest.approx(exact, rel=0.02)


@pytest.mark.parametrize("block_stocks", [comovement.BLOCK_STOCKS, 6])
def test_correlated_pairs_are_true_and_nearly_complete(spark, data_dir, block_stocks):
    pairs = comovement.find_correlated_pairs(
        build_return_profiles(spark, data_dir), block_stocks=block_stocks
    )
    rows = pairs.collect()
    expected = exact_correlated_pairs(data_dir)
    found = {(row.stock_a, row.stock_b): row.correlation for row in rows}
    assert len(rows) == len(found) >= math.floor(0.97 * len(expected))
    assert found == pytest.approx(
        {pair: expected.get(pair) for pair in found}, abs=1e-12
    )


@pytest.mark.parametrize("block_stocks", [comovement.BLOCK_STOCKS, 6])
def test_groups_miss_no_link(spark, data_dir, block_stocks):
    sql = (
        "SELECT stock_id, max(industry) FROM securities GROUP BY 1 HAVING count(*) = 1"
    )
    industry = dict(zip(*run_sql(sql, data_dir).to_pydict().values()))
    group = {code: {code} for code in exact_correlations(data_dir)}
    for a, b in exact_correlated_pairs(data_dir):
        if industry.get(a) is not None and industry.get(a) == industry.get(b):
            united = group[a] | group[b]
            group |= dict.fromkeys(united, united)
    securities = read_table(spark, data_dir, "securities")
    found = comovement.find_comovement_groups(
        build_return_profiles(spark, data_dir), securities, block_stocks=block_stocks
    )
    assert values(found, "stock_id", "group_id", "group_size") == sorted(
        (code, min(members), len(members)) for code, members in group.items()
    )


def store_return_profiles(spark, folder, returns):
    """The profiles of a matrix with one row per stock, whose codes are the row numbers."""
    calendar = np.array(weekdays(returns.shape[1]), "datetime64[D]")
    moves = pa.StructArray.from_arrays(
        [np.tile(calendar, len(returns)), returns.ravel()],
        ["trade_date", "daily_return"],
    )
    offsets = np.arange(len(returns) + 1, dtype=np.int32) * len(calendar)
    codes = [f"{n:04}" for n in range(len(returns))]
    table = pa.table(
        {"stock_id": codes, "moves": pa.ListArray.from_arrays(offsets, moves)}
    )
    pq.write_table(table, folder / "profiles.parquet", row_group_size=500)
    return comovement.ReturnProfiles(
        spark.read.parquet(str(folder / "profiles.parquet")), calendar
    )


def test_a_correlated_market_needs_few_exact_comparisons(spark, tmp_path):
    rng = np.random.default_rng(9)
    market = rng.normal(size=480)
    own = rng.normal(size=(4000, 480))
    own[1:600:2] = 0.53 * own[:600:2] + math.sqrt(1 - 0.53**2) * own[1:600:2]
    returns = math.sqrt(0.6) * market / market.std() + math.sqrt(0.4) * own
    close = zip(*np.nonzero(np.triu(np.corrcoef(returns), 1) >= 0.8))
    expected = {(f"{a:04}", f"{b:04}") for a, b in close}
    compared = set(
        comovement.find_candidate_pairs(
            store_return_profiles(spark, tmp_path, returns)
        ).collect()
    )
    assert len(expected) > 150
    assert len(expected & compared) >= 0.95 * len(expected)
    assert len(compared) < 0.02 * math.comb(4000, 2)


def test_a_sketch_travels_no_more_often_in_a_larger_market():
    plans = (
        comovement._plan_lsh_search(10**n, 1.3, math.sqrt(0.4), 0.01)[0]
        for n in (4, 5, 6, 7)
    )
    (tables,) = {plan.tables for plan in plans}
    assert tables <= 50


@pytest.mark.parametrize("block_stocks", [comovement.BLOCK_STOCKS, 12])
def test_large_buckets_keep_the_pairs_near_the_threshold(spark, tmp_path, block_stocks):
    rng = np.random.default_rng(11)
    shared = np.repeat(rng.normal(size=(4000, 400)), 2, axis=0)
    returns = math.sqrt(0.8) * shared + math.sqrt(0.2) * rng.normal(size=shared.shape)
    close = (
        a for a in range(0, 8000, 2) if np.corrcoef(returns[a : a + 2])[0, 1] >= 0.8
    )
    expected = {(f"{a:04}", f"{a + 1:04}") for a in close}
    profiles = store_return_profiles(spark, tmp_path, returns)
    compared = set(
        comovement.find_candidate_pairs(profiles, block_stocks=block_stocks).collect()
    )
    assert len(expected & compared) >= 0.98 * len(expected) > 1500
    assert len(compared) <= 4000


def test_herds_that_are_far_apart_never_share_a_tile(spark, tmp_path):
    rng = np.random.default_rng(10)
    returns = np.repeat(rng.normal(size=(8, 400)), 50, axis=0)
    profiles = store_return_profiles(spark, tmp_path, returns)
    master = profiles.stocks.selectExpr("stock_id", "'chips' AS industry")
    tiles = comovement.build_industry_tiles(profiles, master, block_stocks=50)
    assert values(tiles.groupBy("low", "high").count(), "count") == [50] * 8


def test_the_principal_factor_is_the_leading_eigenvector(spark, data_dir):
    matrix = exact_correlations(data_dir)
    eigenvalues, eigenvectors = np.linalg.eigh(matrix)
    leading = eigenvectors[:, -1] * np.sign(eigenvectors[:, -1].sum())
    rows = models.principal_return_factor(spark, data_dir).collect()
    assert {row.stock_id: row.loading for row in rows} == pytest.approx(
        dict(zip(matrix, leading)), abs=1e-9
    )
    assert [row.explained_share for row in rows] == pytest.approx(
        [eigenvalues[-1] / len(matrix)] * len(matrix)
    )
