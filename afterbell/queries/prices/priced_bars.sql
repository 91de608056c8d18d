-- The bars with a real close, numbered, each with its return since the previous such bar.
SELECT *,
    row_number() OVER stock AS bar_no,
    lag(close_price) OVER stock AS previous_close,
    close_price / lag(close_price) OVER stock - 1 AS daily_return
FROM ${first_bars}
WHERE close_price > 0
WINDOW stock AS (PARTITION BY stock_id ORDER BY trade_date)
