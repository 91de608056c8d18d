SELECT stock_id, trade_date,
    if(bar_no >= 5, avg(volume) OVER (stock ROWS 4 PRECEDING), NULL) AS vol_ma5,
    if(bar_no >= 10, avg(volume) OVER (stock ROWS 9 PRECEDING), NULL) AS vol_ma10,
    if(bar_no >= 20, avg(volume) OVER (stock ROWS 19 PRECEDING), NULL) AS vol_ma20,
    if(bar_no >= 60, avg(volume) OVER (stock ROWS 59 PRECEDING), NULL) AS vol_ma60
FROM ${numbered_bars}
WINDOW stock AS (PARTITION BY stock_id ORDER BY trade_date)
