WITH missing AS (
    SELECT table_name, stock_id FROM ${expected_stocks} WHERE listed_on <= DATE '2024-12-13'
    EXCEPT
    SELECT table_name, stock_id FROM ${table_keys} WHERE trade_date = DATE '2024-12-13'
),
numbered AS (
    SELECT *, (row_number() OVER (PARTITION BY table_name ORDER BY stock_id) + 99) // 100 AS line_no
    FROM missing
)
SELECT DATE '2024-12-13' AS trade_date, table_name, line_no::INT AS line_no,
    table_name || ' misses ' || string_agg(stock_id, ',' ORDER BY stock_id) AS line
FROM numbered
GROUP BY table_name, line_no
