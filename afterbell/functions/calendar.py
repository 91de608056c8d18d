"""Date and trading calendar helpers. Trading days are weekdays, excluding market holidays."""

import math
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from afterbell.functions.sql import date_in, date_array


def date_range(start: str, end: str) -> str:
    """Build an array of dates from ``start`` to ``end`` inclusive. Requires ``start <= end``.

    Uses epoch days because ``sequence`` over dates depends on the session time zone.
    """
    epoch_days = f"sequence(unix_date({start}), unix_date({end}))"
    return f"transform({epoch_days}, day_no -> date_from_unix_date(day_no))"


def collect_distinct_dates(df: DataFrame, column: str = "trade_date") -> list[date]:
    """Collect a column's distinct dates, sorted. The date range bounds the result size."""
    (dates,) = df.selectExpr(f"collect_set({column})").collect()[0]
    return sorted(dates)


def create_dates_df(
    spark: SparkSession,
    dates: list[date],
    column: str = "trade_date",
    partition_size: int = 30,
) -> DataFrame:
    """Create a DataFrame with one row per distinct date."""
    num_dates = len(set(dates))
    index_df = spark.range(
        num_dates, numPartitions=max(1, math.ceil(num_dates / partition_size))
    )
    return index_df.selectExpr(f"{date_array(dates)}[int(id)] AS {column}")


def fill_missing_dates(
    daily_df: DataFrame, column: str, lead_in_days: int = 0
) -> DataFrame:
    """Fill date gaps in a one-row-per-day DataFrame with null-valued rows.

    Also adds ``lead_in_days`` null-valued rows before the first date.
    """
    value_columns = [name for name in daily_df.columns if name != column]
    day_after_previous = f"date_add(lag({column}) OVER (ORDER BY {column}), 1)"
    fill_start = f"coalesce({day_after_previous}, date_sub({column}, {lead_in_days}))"
    return (
        daily_df.selectExpr("*", f"{fill_start} AS since_day")
        .selectExpr("*", f"explode({date_range('since_day', column)}) AS calendar_day")
        .selectExpr(
            f"calendar_day AS {column}",
            *(
                f"IF(calendar_day = {column}, {name}, NULL) AS {name}"
                for name in value_columns
            ),
        )
    )


@dataclass(frozen=True)
class TradingCalendar:
    """Builds trading-day SQL expressions. Holidays are inlined as literals to avoid a join."""

    holidays: tuple[date, ...] = ()

    @classmethod
    def from_table(cls, holidays_df: DataFrame) -> "TradingCalendar":
        """Create a calendar from a DataFrame with a ``holiday_date`` column."""
        return cls(tuple(collect_distinct_dates(holidays_df, "holiday_date")))

    def is_open(self, day: str) -> str:
        """Build a predicate that is true if ``day`` is a trading day."""
        return f"(weekday({day}) < 5 AND NOT {date_in(day, self.holidays)})"

    def open_days(self, start: str, end: str) -> str:
        """Build an array of trading days in ``[start, end]``, empty unless ``start <= end``."""
        dates = date_range(start, end)
        return f"IF({start} <= {end}, filter({dates}, day -> {self.is_open('day')}), array())"

    def days_spanned(self, df: DataFrame) -> DataFrame:
        """Return one row per trading day from the earliest to the latest ``trade_date``."""
        range_df = df.selectExpr(
            "min(trade_date) AS earliest", "max(trade_date) AS latest"
        )
        return range_df.selectExpr(
            f"explode({self.open_days('earliest', 'latest')}) AS trade_date"
        )

    def open_days_between(self, start: str, end: str) -> str:
        """Build an array of the trading days strictly between two dates."""
        return self.open_days(f"date_add({start}, 1)", f"date_sub({end}, 1)")

    def are_adjacent(self, earlier: str, later: str) -> str:
        """Build a predicate: ``earlier`` is not null and no trading day lies between the dates."""
        return f"({earlier} IS NOT NULL AND size({self.open_days_between(earlier, later)}) = 0)"
