-- Numbered trading days. The including statement defines dated_rows(trade_date), which they span.
SELECT day, row_number() OVER (ORDER BY day) AS day_no
FROM (
    SELECT unnest(generate_series(min(trade_date), max(trade_date), INTERVAL 1 DAY))::DATE AS day
    FROM dated_rows
)
WHERE isodow(day) <= 5 AND day NOT IN (SELECT holiday_date FROM market_holidays)
