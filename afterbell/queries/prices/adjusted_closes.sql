WITH dated_rows AS (FROM price_bars),
bars AS (FROM ${priced_bars} JOIN ${trading_days} ON trade_date = day),
factors AS (
    SELECT bar.stock_id, bar.trade_date, bar.close_price, bar.close_price - bar.spread AS base,
        CASE WHEN base > 0 AND abs(base - earlier.close_price) > 0.005
            THEN base / earlier.close_price ELSE 1 END AS factor
    FROM bars AS bar
    LEFT JOIN bars AS earlier ON earlier.stock_id = bar.stock_id AND earlier.day_no = bar.day_no - 1
)
SELECT stock_id, trade_date, close_price, factor,
    close_price * coalesce(product(factor) OVER (
        PARTITION BY stock_id ORDER BY trade_date
        ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 1) AS adjusted_close
FROM factors
