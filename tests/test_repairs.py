"""Tests for rule-based bar repair, using synthetic errors and manually issued corrections."""

import pandas as pd
import pytest

from afterbell.operators.corrections import RepairRule, repair_bars
from afterbell.plans.maintenance import apply_repair_rules, import_tables
from afterbell.queries.prices import rule_based_price_correction
from afterbell.queries.statements import load_statement
from afterbell.schemas import BAR_KEY, BAR_VALUES, BARS, PRICES
from tests.builders import RUN_DATE, make_bar, make_df, values
from tests.comparison import run_sql

OHLCV_AND_AMOUNT = ["volume", "amount", *PRICES]
LISTED_BAR = make_bar(
    "x", RUN_DATE, 50.5, open_price=50.25, spread=0.25, amount=50437.5
)
OTC = LISTED_BAR | {"volume": 1.0, "spread": None, "direction": "+0.25 "}
CORRUPTION_CASES = [
    ({"close_price": 505.0}, "close_price_scale"),
    ({"close_price": 0.505}, "close_price_scale"),
    ({"open_price": 502.5}, "open_price_scale"),
    ({"open_price": 0.0}, "missing_open"),
    ({"amount": -50437.5}, "negative_amount"),
    ({"amount": 0.0}, "missing_amount"),
    ({"volume": 1e6}, "volume_scale"),
    ({"high_price": 49.5, "low_price": 51.5}, "swapped_high_low"),
    (
        {"high_price": 49.5, "low_price": 51.5, "amount": 0.0},
        "swapped_high_low,missing_amount",
    ),
]


@pytest.mark.parametrize("sound", [LISTED_BAR, OTC], ids=["listed", "otc"])
def test_corrupt_values_are_repaired(spark, sound):
    rows = [
        sound | overrides | {"stock_id": str(n)}
        for n, (overrides, _) in enumerate(CORRUPTION_CASES)
    ]
    repaired = repair_bars(make_df(spark, BARS, rows)).orderBy("stock_id").collect()
    assert [row.repairs for row in repaired] == [
        rule_names for _, rule_names in CORRUPTION_CASES
    ]
    for row in repaired:
        assert [row[column] for column in BAR_VALUES] == [
            sound[column] for column in BAR_VALUES
        ]


def test_bars_matching_no_repair_rule_are_unchanged(spark):
    rows = [
        LISTED_BAR,
        OTC,
        LISTED_BAR | dict.fromkeys(BAR_VALUES, 0.0),
        LISTED_BAR | {"close_price": 170.0},
        LISTED_BAR | {"close_price": -50.5},
        LISTED_BAR | {"high_price": 0.0},
        LISTED_BAR | {"spread": None},
    ]
    bars = make_df(spark, BARS, rows)
    repaired = repair_bars(bars)
    assert set(values(repaired, "repairs")) == {""}
    assert values(repaired, *BARS) == values(bars, *BARS)


def test_repair_accepts_custom_rules(spark):
    rounding_rule = RepairRule(
        "whole_trades", "trade_count % 1 > 0", {"trade_count": "rint(trade_count)"}
    )
    repaired = repair_bars(
        make_df(spark, BARS, [LISTED_BAR | {"trade_count": 4.9}]), [rounding_rule]
    )
    assert values(repaired, "trade_count", "repairs") == [(5.0, "whole_trades")]


def test_repair_is_idempotent(sample_dir, warehouse):
    import_tables(warehouse, sample_dir, "price_bars")
    assert apply_repair_rules(warehouse).count() > 0
    assert apply_repair_rules(warehouse).count() == 0


def test_repairs_match_most_manual_corrections(spark, sample_dir):
    repaired = rule_based_price_correction(spark, sample_dir).toArrow().to_pandas()
    expected = run_sql(load_statement("correct_bars"), sample_dir).to_pandas()
    joined = repaired.merge(
        expected, on=BAR_KEY, suffixes=("", "_issued"), validate="one_to_one"
    )
    assert len(joined) == len(expected) == len(repaired)
    is_repaired = joined.repairs != ""
    assert is_repaired[joined.corrected].mean() > 0.85
    assert joined.corrected[is_repaired].mean() > 0.75
    true_positives = joined[is_repaired & joined.corrected]
    for column in OHLCV_AND_AMOUNT:
        assert (
            (true_positives[column] / true_positives[f"{column}_issued"] - 1).abs()
            < 0.05
        ).mean() > 0.95


def find_violations(bars):
    prices = bars[PRICES]
    return pd.concat(
        [
            (bars[BAR_VALUES] < 0).any(axis=1),
            bars.high_price < bars.low_price,
            ~bars.open_price.between(bars.low_price, bars.high_price),
            ~bars.close_price.between(bars.low_price, bars.high_price),
            (bars.volume > 0) & (prices == 0).any(axis=1),
            (bars.volume == 0) != (bars.amount == 0),
        ],
        axis=1,
        ignore_index=True,
    )


def is_valid_bar(bars):
    vwap = bars.amount / (bars.volume * bars.spread.isna().map({True: 1000, False: 1}))
    vwap_in_range = vwap.between(0.9 * bars.low_price, 1.1 * bars.high_price)
    is_valid_traded = (
        (bars[OHLCV_AND_AMOUNT] > 0).all(axis=1)
        & vwap_in_range
        & ~find_violations(bars).any(axis=1)
    )
    return is_valid_traded | (bars[OHLCV_AND_AMOUNT] == 0).all(axis=1)


def test_rules_repair_invalid_bars_and_preserve_valid_bars(spark, sample_dir):
    tables = [
        run_sql(load_statement(name), sample_dir)
        for name in ("first_bars", "correct_bars")
    ]
    tables.append(rule_based_price_correction(spark, sample_dir).toArrow())
    stored, expected, repaired = (
        table.to_pandas().set_index(BAR_KEY).sort_index() for table in tables
    )
    assert (repaired[OHLCV_AND_AMOUNT] != stored[OHLCV_AND_AMOUNT]).any(axis=1)[
        is_valid_bar(stored)
    ].mean() <= 1e-4
    assert not (find_violations(repaired) & ~find_violations(stored)).any(axis=None)
    within_tolerance = (
        repaired[OHLCV_AND_AMOUNT] - expected[OHLCV_AND_AMOUNT]
    ).abs() <= 0.03 * expected[OHLCV_AND_AMOUNT]
    is_restored = (is_valid_bar(repaired) & within_tolerance.all(axis=1))[
        is_valid_bar(expected) & ~is_valid_bar(stored)
    ]
    assert len(is_restored) >= 10 and is_restored.mean() >= 0.9
