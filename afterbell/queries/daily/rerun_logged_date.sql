WITH records AS (
    FROM ${converted_records} WHERE feed_date = DATE '2024-12-13' AND trade_date = DATE '2024-12-13'
)
SELECT trade_date, count(*) AS bar_rows, count(DISTINCT stock_id) AS stocks, sum(volume) AS volume,
    sum(amount) AS amount
FROM (
    FROM price_bars WHERE trade_date != DATE '2024-12-13'
    UNION ALL BY NAME
    FROM ${filed_bars}
)
GROUP BY trade_date
