SELECT stock_id, trade_date, mtm,
    if(bar_no >= 20,
        avg(mtm) OVER (PARTITION BY stock_id ORDER BY trade_date ROWS 9 PRECEDING), NULL) AS mtm_ma,
    if(mtm - mtm_ma > 1e-9, 1, 0) AS mtm_signal
FROM (
    SELECT *, close_price - lag(close_price, 10) OVER (PARTITION BY stock_id ORDER BY trade_date) AS mtm
    FROM ${numbered_bars}
)
