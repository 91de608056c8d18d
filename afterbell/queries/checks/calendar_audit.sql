WITH dated_rows AS (FROM price_bars),
days AS (
    SELECT day AS trade_date, day IN (SELECT day FROM ${trading_days}) AS trading_day,
        count(spread) AS listed_rows, count(bar_id) - count(spread) AS otc_rows,
        day IN (SELECT trade_date FROM run_log WHERE market = 'TWSE') AS logged
    FROM (
        SELECT unnest(generate_series(min(trade_date), max(trade_date), INTERVAL 1 DAY))::DATE AS day
        FROM price_bars
    )
    LEFT JOIN price_bars ON price_bars.trade_date = day
    GROUP BY day
)
SELECT *, CASE
    WHEN NOT trading_day AND listed_rows + otc_rows = 0 THEN 'closed'
    WHEN NOT trading_day THEN 'unexpected'
    WHEN listed_rows + otc_rows = 0 THEN 'missed'
    WHEN least(listed_rows, otc_rows) = 0 THEN 'partial'
    WHEN NOT logged THEN 'unlogged'
    ELSE 'ok' END AS status
FROM days
