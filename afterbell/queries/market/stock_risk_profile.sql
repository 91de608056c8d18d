WITH bars AS (
    SELECT stock_id, if(abs(daily_return) <= 0.25, daily_return, NULL) AS own,
        if(own IS NULL, NULL, avg(own) OVER (PARTITION BY trade_date)) AS market,
        1 - close_price / max(close_price) OVER (PARTITION BY stock_id ORDER BY bar_no) AS drawdown
    FROM ${priced_bars}
)
SELECT stock_id, count(own) AS return_count,
    if(count(own) >= 20, stddev_samp(own) * sqrt(240), NULL) AS volatility,
    if(count(own) >= 20 AND min(market) < max(market), regr_slope(own, market), NULL) AS beta,
    max(drawdown) AS max_drawdown
FROM bars
GROUP BY stock_id
