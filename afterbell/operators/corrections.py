"""Correct bars with explicit keyed overrides or automatic repair rules."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from afterbell.functions.sql import labels_where, alias_exprs, summarize, with_columns
from afterbell.operators.series import KNOWN_UNIT_SHARES, PRICE_CHANGE
from afterbell.operators.skew import salted_join
from afterbell.schemas import BAR_KEY, BAR_VALUES


def _last_override_expr(column: str, condition: str = "true") -> str:
    return f"max_by({column}, correction_id) FILTER (WHERE {column} IS NOT NULL AND {condition})"


def _apply_overrides(bars: DataFrame, corrections: DataFrame, how: str) -> DataFrame:
    overrides = summarize(
        corrections,
        BAR_KEY,
        corrections="count(*)",
        **{f"new_{name}": _last_override_expr(name) for name in BAR_VALUES},
    )
    select_exprs = (
        f"coalesce(new_{name}, {name}) AS {name}" if name in BAR_VALUES else name
        for name in bars.columns
    )
    is_changed = " OR ".join(f"new_{name} != {name}" for name in BAR_VALUES)
    return bars.join(overrides, BAR_KEY, how).selectExpr(
        *select_exprs, f"({is_changed}) IS TRUE AS corrected", "corrections"
    )


def correct_bars(bars: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return all bars with the latest non-null correction applied to each field.

    ``corrected`` flags bars where a value actually changed. Corrections never insert a bar.
    """
    return _apply_overrides(bars, corrections, "left").drop("corrections")


def get_overridden_bars(bars: DataFrame, corrections: DataFrame) -> DataFrame:
    """Like ``correct_bars``, but return only bars with corrections, counted in ``corrections``."""
    return _apply_overrides(bars, corrections, "inner")


def audit_corrections(bars: DataFrame, corrections: DataFrame) -> DataFrame:
    """Report the ``outcome`` and ``changed_fields`` of each correction.

    The outcome is the first match among no_key, no_values, no_bar, superseded (later corrections
    overwrite all its fields), no_change (the bar already had these values) and applied.
    """
    last_id_exprs = {
        f"last_{name}": f"max(correction_id) FILTER (WHERE {name} IS NOT NULL)"
        for name in BAR_VALUES
    }
    stored_bars = bars.selectExpr(*BAR_KEY, f"struct({', '.join(BAR_VALUES)}) AS bar")
    targets = summarize(corrections, BAR_KEY, **last_id_exprs).join(
        stored_bars, BAR_KEY
    )
    changes_expr = labels_where(
        {n: f"correction_id = last_{n} AND {n} != bar.{n}" for n in sorted(BAR_VALUES)}
    )
    outcome_expr = f"""CASE
        WHEN stock_id IS NULL OR trade_date IS NULL THEN 'no_key'
        WHEN coalesce({', '.join(BAR_VALUES)}) IS NULL THEN 'no_values'
        WHEN bar IS NULL THEN 'no_bar'
        WHEN (correction_id IN ({', '.join(last_id_exprs)})) IS NOT TRUE THEN 'superseded'
        WHEN changed_fields = '' THEN 'no_change'
        ELSE 'applied' END"""
    joined = salted_join(
        corrections, targets, BAR_KEY, spread_by="correction_id", how="left"
    )
    return with_columns(
        joined, changed_fields=f"array_join({changes_expr}, ',')"
    ).selectExpr(
        "correction_id", *BAR_KEY, f"{outcome_expr} AS outcome", "changed_fields"
    )


def get_point_in_time_bars(
    stored_bars: DataFrame, corrections: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the corrected bars as of a local timestamp, flagging those ``restated`` since.

    The as-of and current versions come from the same aggregations, so each table is scanned once.
    """
    cutoff = f"TIMESTAMP_NTZ'{as_of.isoformat()}'"
    bar_exprs, override_exprs = {}, {}
    for name in BAR_VALUES:
        bar_exprs[f"then_{name}"] = (
            f"min_by({name}, bar_id) FILTER (WHERE loaded_at <= {cutoff})"
        )
        bar_exprs[f"now_{name}"] = f"min_by({name}, bar_id)"
        override_exprs[f"new_then_{name}"] = _last_override_expr(
            name, f"issued_at <= {cutoff}"
        )
        override_exprs[f"new_now_{name}"] = _last_override_expr(name)

    def value_expr(version: str, name: str) -> str:
        return f"coalesce(new_{version}_{name}, {version}_{name})"

    is_restated = " OR ".join(
        f"{value_expr('then', name)} != {value_expr('now', name)}"
        for name in BAR_VALUES
    )
    return (
        summarize(stored_bars, BAR_KEY, first_loaded_at="min(loaded_at)", **bar_exprs)
        .where(f"first_loaded_at <= {cutoff}")
        .join(summarize(corrections, BAR_KEY, **override_exprs), BAR_KEY, "left")
        .selectExpr(
            *BAR_KEY,
            *alias_exprs({name: value_expr("then", name) for name in BAR_VALUES}),
            f"{is_restated} AS restated",
        )
    )


@dataclass(frozen=True)
class RepairRule:
    """A rule that sets columns to ``values`` on bars matching the SQL condition ``applies``."""

    name: str
    applies: str
    values: dict[str, str]


_MID_PRICE = "((high_price + low_price) / 2)"


def _scale_exponent_expr(price: str) -> str:
    """Build SQL for a price's order of magnitude relative to the midpoint of the day's range."""
    return f"rint(log10(try_divide({price}, {_MID_PRICE})))"


def _shift_decimal_point(value: str, exponent: str) -> str:
    # Dividing by 10 is correctly rounded, whereas multiplying by 0.1 can lose precision.
    return f"IF({exponent} < 0, {value} / pow(10, -{exponent}), {value} * pow(10, {exponent}))"


def _has_misplaced_decimal(price: str, tolerance: float) -> str:
    """Build a predicate for a price that is within the day's range only after a decimal shift."""
    in_range = f"BETWEEN low_price * {1 - tolerance} AND high_price * {1 + tolerance}"
    rescaled = f"{price} * pow(10, -{_scale_exponent_expr(price)})"
    return f"low_price > 0 AND {price} NOT {in_range} AND {rescaled} {in_range}"


def _build_decimal_point_rule(price: str) -> RepairRule:
    rescaled = f"round({price} * pow(10, -{_scale_exponent_expr(price)}), 9)"
    return RepairRule(
        f"{price}_scale", _has_misplaced_decimal(price, 1e-9), {price: rescaled}
    )


_AVERAGE_PRICE = f"try_divide(amount, {KNOWN_UNIT_SHARES})"
_PREVIOUS_CLOSE = f"round(close_price - coalesce({PRICE_CHANGE}, 0), 9)"

# Each rule runs on the previous rule's output, and fires only when one field is inconsistent with
# the rest of the bar. The two missing-value rules impute estimates; the others restore the value.
REPAIR_RULES = (
    RepairRule(
        "swapped_high_low",
        "high_price > 0 AND high_price < low_price",
        {"high_price": "low_price", "low_price": "high_price"},
    ),
    _build_decimal_point_rule("close_price"),
    _build_decimal_point_rule("open_price"),
    RepairRule(
        "missing_open",
        "open_price = 0 AND low_price > 0 AND close_price BETWEEN low_price AND high_price",
        {"open_price": f"least(greatest({_PREVIOUS_CLOSE}, low_price), high_price)"},
    ),
    RepairRule("negative_amount", "amount < 0 AND volume > 0", {"amount": "-amount"}),
    RepairRule(
        "volume_scale",
        _has_misplaced_decimal(_AVERAGE_PRICE, 0.05),
        {
            "volume": _shift_decimal_point(
                "volume", _scale_exponent_expr(_AVERAGE_PRICE)
            )
        },
    ),
    RepairRule(
        "missing_amount",
        f"amount = 0 AND {KNOWN_UNIT_SHARES} > 0 AND low_price > 0",
        {
            "amount": f"{KNOWN_UNIT_SHARES} * (open_price + high_price + low_price + close_price) / 4"
        },
    ),
)


def repair_bars(
    bars: DataFrame, rules: Sequence[RepairRule] = REPAIR_RULES
) -> DataFrame:
    """Apply the rules in order to every bar. ``repairs`` lists those that fired, comma-separated.

    Rules are row-level, so no shuffle is needed and each date can be repaired independently.
    """
    repaired = bars
    for index, rule in enumerate(rules):
        flag_col = f"rule{index}"
        updates = {
            name: f"IF({flag_col}, {value}, {name})"
            for name, value in rule.values.items()
        }
        repaired = with_columns(
            repaired.selectExpr("*", f"{rule.applies} AS {flag_col}"), **updates
        )
    applied_rules = labels_where(
        {rule.name: f"rule{index}" for index, rule in enumerate(rules)}
    )
    return repaired.selectExpr(
        *bars.columns, f"array_join({applied_rules}, ',') AS repairs"
    )
