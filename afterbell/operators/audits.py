"""Is what is there right? Conflicting copies, impossible values, stale days and suspect moves."""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from afterbell.functions.sql import labels_where, summarize, with_columns
from afterbell.functions.windows import lag
from afterbell.operators.bars import with_returns
from afterbell.operators.series import FROM_LISTED_FEED
from afterbell.schemas import BAR_KEY, BAR_VALUES, PRICES

# Ship this module with its tasks, so that executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BAR_PROBLEMS = {
    "negative_value": f"least({', '.join(BAR_VALUES)}) < 0",
    "high_below_low": "high_price < low_price",
    "open_outside_range": "open_price NOT BETWEEN low_price AND high_price",
    "close_outside_range": "close_price NOT BETWEEN low_price AND high_price",
    "volume_without_price": f"volume > 0 AND ({' OR '.join(f'{p} = 0' for p in PRICES)})",
    "volume_amount_mismatch": "(volume = 0) != (amount = 0)",
}

# The values by which two days' quotes are recognised as the same download.
SNAPSHOT_VALUES = ["volume", "amount", *PRICES]

# A return must pass its limit by more than float noise to count as an outlier.
_OUTLIER_MARGIN = 1e-12


def find_duplicate_conflicts(stored: DataFrame) -> DataFrame:
    """The stocks and dates stored more than once; a single variant means harmless repeats."""
    variants = summarize(
        stored,
        [*BAR_KEY, *BAR_VALUES],
        copies="count(*)",
        first_id="min(bar_id)",
        last_id="max(bar_id)",
    )
    return summarize(
        variants,
        BAR_KEY,
        copies="sum(copies)",
        variants="count(*)",
        first_close="min_by(close_price, first_id)",
        last_close="max_by(close_price, last_id)",
        min_volume="min(volume)",
        max_volume="max(volume)",
    ).where("copies > 1")


def audit_bars(stored: DataFrame) -> DataFrame:
    """One row for each stored row and each of the ``BAR_PROBLEMS`` that it has."""
    return (
        stored.where(" OR ".join(f"({test})" for test in BAR_PROBLEMS.values()))
        .selectExpr(
            "bar_id", *BAR_KEY, f"explode({labels_where(BAR_PROBLEMS)}) AS problem"
        )
        .where("problem IS NOT NULL")
    )


def detect_stale_snapshots(bars: DataFrame) -> DataFrame:
    """For each date, how many traded listed bars merely repeat those of the date before.

    The listed feed carries no date, so a run on a holiday stores the last trading day again.
    """
    values = f"struct({', '.join(SNAPSHOT_VALUES)})"
    paired = with_columns(
        bars.where(f"{FROM_LISTED_FEED} AND volume > 0"),
        since=lag("trade_date"),
        same=f"{values} = {lag(values)}",
    )
    steps = summarize(
        paired, ["trade_date", "since"], pairs="count(*)", same="count_if(same)"
    )
    # Only a date's shortest step can start at the market's previous date.
    days = summarize(
        steps, ["trade_date"], step="max_by(struct(since, pairs, same), since)"
    )
    return (
        with_columns(days, previous_date="lag(trade_date) OVER (ORDER BY trade_date)")
        .selectExpr(
            "trade_date",
            "previous_date",
            "IF(step.since = previous_date, step.pairs, 0) AS compared",
            "IF(step.since = previous_date, step.same, 0) AS identical",
        )
        .selectExpr("*", "2 * identical > compared AS stale")
    )


def _sigma_clip(returns: np.ndarray, deviations: float) -> np.ndarray:
    """The pass of sigma clipping that removes each value, or 0 for a value that stays."""
    removed_in = np.zeros(len(returns), np.int32)
    left = np.arange(len(returns))
    while len(left):
        values = returns[left]
        outside = (
            np.abs(values - values.mean()) - deviations * values.std() > _OUTLIER_MARGIN
        )
        if not outside.any():
            break
        removed_in[left[outside]] = removed_in.max() + 1
        left = left[~outside]
    return removed_in


def find_return_outliers(priced: DataFrame, deviations: float = 3.0) -> DataFrame:
    """The returns that repeated sigma clipping removes, with the pass that did as ``round_no``.

    One large misprint inflates the deviation and hides smaller ones, hence the repetition. Stocks
    converge on their own, so each iterates inside its task instead of once per cluster-wide job.
    """

    def removal_passes(stocks: pa.Array) -> pa.Array:
        passes = [
            _sigma_clip(returns.values.to_numpy(), deviations) for returns in stocks
        ]
        return pa.array(passes, pa.list_(pa.int32()))

    returns = with_returns(priced).where("daily_return IS NOT NULL")
    moves = "sort_array(collect_list(struct(trade_date, daily_return)))"
    return (
        summarize(returns, ["stock_id"], moves=moves)
        .withColumn(
            "passes", arrow_udf(removal_passes, "array<int>")("moves.daily_return")
        )
        .selectExpr("stock_id", "inline(arrays_zip(moves, passes)) AS (move, round_no)")
        .where("round_no > 0")
        .select("stock_id", "move.*", "round_no")
    )
