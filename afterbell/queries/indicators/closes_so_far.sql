SELECT stock_id, trade_date,
    list(close_price) OVER (PARTITION BY stock_id ORDER BY trade_date) AS closes
FROM ${first_bars}
