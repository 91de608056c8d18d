WITH base_bars AS ${first_bars}, overrides AS (FROM bar_corrections)
SELECT stock_id, trade_date, bar_id, volume, amount, open_price, high_price, low_price, close_price,
    trade_count, corrections
FROM ${overridden_bars}
JOIN (SELECT stock_id, trade_date, count(*) AS corrections FROM overrides GROUP BY ALL)
    USING (stock_id, trade_date)
