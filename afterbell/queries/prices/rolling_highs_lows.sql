SELECT stock_id, trade_date,
    if(bar_no >= 20, max(close_price) OVER recent, NULL) AS high20,
    if(bar_no >= 20, min(close_price) OVER recent, NULL) AS low20,
    max(close_price) OVER last_year AS high52w,
    min(close_price) OVER last_year AS low52w,
    coalesce(close_price > high52w, false) AS new_high,
    coalesce(close_price < low52w, false) AS new_low
FROM ${priced_bars}
WINDOW recent AS (PARTITION BY stock_id ORDER BY trade_date ROWS 19 PRECEDING),
    last_year AS (PARTITION BY stock_id ORDER BY trade_date
        RANGE BETWEEN INTERVAL 364 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)
