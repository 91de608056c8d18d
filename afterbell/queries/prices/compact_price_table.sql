SELECT *, count(*) OVER (PARTITION BY stock_id, trade_date) AS copies
FROM price_bars
QUALIFY bar_id = min(bar_id) OVER (PARTITION BY stock_id, trade_date)
