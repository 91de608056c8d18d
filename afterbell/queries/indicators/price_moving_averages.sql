SELECT stock_id, trade_date,
    if(bar_no >= 5, avg(close_price) OVER (stock ROWS 4 PRECEDING), NULL) AS price_ma5,
    if(bar_no >= 10, avg(close_price) OVER (stock ROWS 9 PRECEDING), NULL) AS price_ma10,
    if(bar_no >= 20, avg(close_price) OVER (stock ROWS 19 PRECEDING), NULL) AS price_ma20,
    if(bar_no >= 60, avg(close_price) OVER (stock ROWS 59 PRECEDING), NULL) AS price_ma60,
    if(bar_no >= 120, avg(close_price) OVER (stock ROWS 119 PRECEDING), NULL) AS price_ma120,
    if(bar_no >= 240, avg(close_price) OVER (stock ROWS 239 PRECEDING), NULL) AS price_ma240
FROM ${numbered_bars}
WINDOW stock AS (PARTITION BY stock_id ORDER BY trade_date)
