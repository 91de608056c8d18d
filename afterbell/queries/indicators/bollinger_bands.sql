SELECT stock_id, trade_date, mean + 2 * deviation AS bb_upper, mean AS bb_middle,
    mean - 2 * deviation AS bb_lower
FROM (
    SELECT *, if(bar_no >= 20, avg(close_price) OVER recent, NULL) AS mean,
        stddev_pop(close_price) OVER recent AS deviation
    FROM ${numbered_bars}
    WINDOW recent AS (PARTITION BY stock_id ORDER BY trade_date ROWS 19 PRECEDING)
)
