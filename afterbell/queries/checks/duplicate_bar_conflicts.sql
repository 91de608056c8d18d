SELECT stock_id, trade_date, count(*) AS copies,
    count(DISTINCT (volume, amount, open_price, high_price, low_price, close_price, trade_count))
        AS variants,
    arg_min(close_price, bar_id) AS first_close, arg_max(close_price, bar_id) AS last_close,
    min(volume) AS min_volume, max(volume) AS max_volume
FROM price_bars
GROUP BY stock_id, trade_date
HAVING count(*) > 1
