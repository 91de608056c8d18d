"""Market-wide indices, rankings and statistics."""

from pyspark.sql import DataFrame, SparkSession

from afterbell.operators import market
from afterbell.operators.bars import first_bars, priced_bars
from afterbell.sources.export import read_table, read_tables


def _read_priced_bars(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return priced_bars(read_table(spark, data_dir, "price_bars"), *columns)


def industry_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly turnover by market and industry, with subtotals and share of total."""
    stored_bars, securities = read_tables(spark, data_dir, "price_bars", "securities")
    return market.compute_industry_turnover(
        first_bars(stored_bars, "amount"), securities
    )


def equal_weight_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compound the daily returns of listed stocks into an equal-weight index."""
    securities = read_table(spark, data_dir, "securities")
    return market.equal_weight_index(_read_priced_bars(spark, data_dir), securities)


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily advances, declines, the A/D line and stocks above their 20-bar average."""
    securities = read_table(spark, data_dir, "securities")
    return market.compute_market_breadth(_read_priced_bars(spark, data_dir), securities)


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten gainers, top ten losers and ten most traded stocks."""
    return market.top_movers(_read_priced_bars(spark, data_dir, "amount"))


def relative_strength_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all stocks by 60-bar return on each trade date."""
    return market.rank_by_strength(_read_priced_bars(spark, data_dir))


def stock_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's volatility, market beta and maximum drawdown."""
    return market.compute_risk_profiles(_read_priced_bars(spark, data_dir))


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly percentiles of all daily returns, for setting alert thresholds."""
    return market.estimate_return_quantiles(_read_priced_bars(spark, data_dir))


def approx_active_stocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct stocks traded per date and over trailing 4- and 60-week windows."""
    return market.estimate_active_stocks(read_table(spark, data_dir, "price_bars"))
