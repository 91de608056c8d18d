-- The first stored row of each stock and date.
SELECT * FROM price_bars
WHERE bar_id IN (SELECT min(bar_id) FROM price_bars GROUP BY stock_id, trade_date)
