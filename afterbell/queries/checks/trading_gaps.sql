WITH dated_rows AS (SELECT DISTINCT stock_id, trade_date FROM price_bars),
days AS ${trading_days},
steps AS (
    SELECT stock_id, day_no AS later, lag(day_no) OVER (PARTITION BY stock_id ORDER BY day) AS earlier
    FROM dated_rows JOIN days ON trade_date = day
)
SELECT stock_id, min(day) AS gap_start, max(day) AS gap_end, count(*)::INT AS missed_days
FROM steps JOIN days ON day_no > earlier AND day_no < later
GROUP BY stock_id, later
