WITH present AS (FROM ${table_keys} WHERE trade_date = DATE '2024-12-13'),
missing AS (
    SELECT table_name, stock_id FROM ${expected_stocks} WHERE listed_on <= DATE '2024-12-13'
    EXCEPT
    SELECT table_name, stock_id FROM present
),
findings AS (
    SELECT 2 AS part, 'bars has ' || count(*) AS line FROM present WHERE table_name = 'bars'
    UNION ALL
    SELECT 2, 'indicators has ' || count(*) FROM present WHERE table_name = 'indicators'
    UNION ALL
    SELECT 3, table_name || ' misses ' || string_agg(stock_id, ',' ORDER BY stock_id)
    FROM missing
    GROUP BY table_name
)
SELECT (row_number() OVER (ORDER BY part, line))::INT AS line_no, line
FROM (
    SELECT 1 AS part, 'Daily check on 2024-12-13' AS line
    UNION ALL
    SELECT 2, '2024-12-13 is holiday' WHERE NOT EXISTS (FROM present WHERE table_name = 'bars')
    UNION ALL
    FROM findings WHERE EXISTS (FROM present WHERE table_name = 'bars')
)
