WITH states AS (
    SELECT *, max(trade_date) OVER (PARTITION BY stock_id) AS last_date,
        CASE WHEN slow_k - 80 > 1e-9 THEN 'overbought' WHEN 20 - slow_k > 1e-9 THEN 'oversold' END
            AS state
    FROM ${stochastic_kd}
),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY stock_id ORDER BY trade_date)
        - row_number() OVER (PARTITION BY stock_id, state ORDER BY trade_date) AS run_no
    FROM states
)
SELECT stock_id, min(trade_date) AS start_date, max(trade_date) AS end_date, state,
    count(*)::INT AS bars, bool_or(trade_date = last_date) AS ongoing
FROM runs
WHERE state IS NOT NULL
GROUP BY stock_id, state, run_no
HAVING count(*) >= 3
