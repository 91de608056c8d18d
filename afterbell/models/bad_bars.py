"""Anomaly scoring that flags stored bars for review, trained on past corrections."""

from datetime import date

from pyspark.sql import DataFrame

from afterbell.functions.sql import date_literal, summarize, with_columns
from afterbell.models.linear import fit_logistic
from afterbell.operators.audits import BAR_PROBLEMS
from afterbell.operators.corrections import correct_bars
from afterbell.operators.series import TRADED_SHARES
from afterbell.schemas import BAR_KEY

# Predicates that detect internally inconsistent bars.
_CONSISTENCY_CHECKS = BAR_PROBLEMS | {
    "average_outside_range": f"""try_divide(amount, {TRADED_SHARES})
        NOT BETWEEN least(low_price, high_price) / 2 AND greatest(low_price, high_price) * 2""",
}

# The combined flag lets the model generalize to inconsistencies that have no past corrections.
_ANOMALY_FEATURES = _CONSISTENCY_CHECKS | {
    "contradictory": " OR ".join(
        f"({predicate})" for predicate in _CONSISTENCY_CHECKS.values()
    ),
    "untraded": "volume = 0 AND close_price = 0",
}


def _with_anomaly_features(bars: DataFrame) -> DataFrame:
    return with_columns(
        bars,
        **{
            name: f"IF({predicate}, 1D, 0D)"
            for name, predicate in _ANOMALY_FEATURES.items()
        },
    )


def score_bad_bars(
    bars: DataFrame, corrections: DataFrame, split_date: date
) -> DataFrame:
    """Compute a ``suspicion`` score for raw bars from ``split_date`` on, training on earlier bars.

    Features are binary, so a training set of any size aggregates to a few weighted rows. The
    ``corrected`` column is the bar's actual outcome and does not affect its score.
    """
    examples = correct_bars(_with_anomaly_features(bars), corrections)
    is_scored = f"trade_date >= {date_literal(split_date)}"
    training = summarize(
        examples.where(f"NOT {is_scored}"),
        _ANOMALY_FEATURES,
        share="avg(int(corrected))",
        bars="count(*)",
    )
    model = fit_logistic(training, list(_ANOMALY_FEATURES), "share", weight="bars")
    return examples.where(is_scored).selectExpr(
        *BAR_KEY, "corrected", f"{model.probability()} AS suspicion"
    )
