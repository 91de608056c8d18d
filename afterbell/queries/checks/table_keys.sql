SELECT 'bars' AS table_name, stock_id, trade_date FROM price_bars
UNION ALL
SELECT 'indicators', stock_id, trade_date FROM indicator_keys
