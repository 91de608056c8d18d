WITH ranges AS (
    SELECT *, max(high_price) OVER recent AS highest, min(low_price) OVER recent AS lowest
    FROM ${numbered_bars}
    WINDOW recent AS (PARTITION BY stock_id ORDER BY trade_date ROWS 8 PRECEDING)
),
smoothed AS (
    SELECT *, avg(if(highest = lowest, 0, 100 * (close_price - lowest) / (highest - lowest)))
        OVER (PARTITION BY stock_id ORDER BY trade_date ROWS 2 PRECEDING) AS k
    FROM ranges
)
SELECT stock_id, trade_date, if(bar_no >= 13, k, NULL) AS slow_k,
    if(bar_no >= 13,
        avg(k) OVER (PARTITION BY stock_id ORDER BY trade_date ROWS 2 PRECEDING), NULL) AS slow_d,
    if(slow_k - slow_d > 1e-9, 1, 0) AS kd_signal
FROM smoothed
