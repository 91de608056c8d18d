WITH present AS ${table_keys}
SELECT trade_date, table_name, stock_id AS missing_stock_id
FROM ${expected_stocks}
JOIN (SELECT table_name, min(trade_date) AS first_date FROM present GROUP BY table_name)
    USING (table_name)
JOIN run_log ON market = 'TWSE' AND trade_date >= listed_on AND trade_date >= first_date
EXCEPT
SELECT trade_date, table_name, stock_id FROM present
