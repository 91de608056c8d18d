SELECT stock_id,
    count(*) FILTER (trade_date BETWEEN DATE '2023-10-20' AND DATE '2024-12-13') AS history_rows,
    count(*) FILTER (trade_date = DATE '2024-12-13') AS day_rows,
    CASE WHEN history_rows = 0 THEN 'no_history'
        WHEN day_rows = 0 THEN 'no_bar'
        WHEN day_rows > 1 THEN 'duplicate'
        ELSE 'ok' END AS status
FROM ${listed_codes} LEFT JOIN price_bars USING (stock_id)
GROUP BY stock_id
