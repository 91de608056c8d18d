WITH present AS ${table_keys}
SELECT trade_date, table_name, count(stock_id) AS row_count, count(DISTINCT stock_id) AS stocks
FROM (SELECT DISTINCT trade_date, unnest(['bars', 'indicators']) AS table_name FROM present)
LEFT JOIN present USING (trade_date, table_name)
GROUP BY trade_date, table_name
