WITH kept AS (
    SELECT stock_id, trade_date, [volume, amount, open_price, high_price, low_price, close_price] AS v
    FROM ${first_bars}
    WHERE spread IS NOT NULL AND volume > 0
),
days AS (
    SELECT trade_date, lag(trade_date) OVER (ORDER BY trade_date) AS previous_date
    FROM (SELECT DISTINCT trade_date FROM kept)
)
SELECT days.trade_date, previous_date, count(earlier.stock_id) AS compared,
    count(*) FILTER (earlier.v = kept.v) AS identical, identical > compared / 2 AS stale
FROM days
JOIN kept USING (trade_date)
LEFT JOIN kept AS earlier ON earlier.stock_id = kept.stock_id AND earlier.trade_date = previous_date
GROUP BY days.trade_date, previous_date
