SELECT bar_id, stock_id, trade_date, listed_on, open_price, high_price, low_price, close_price, volume
FROM price_bars
JOIN ${select_universe} USING (stock_id)
WHERE trade_date BETWEEN DATE '2023-10-20' AND DATE '2024-12-13'
