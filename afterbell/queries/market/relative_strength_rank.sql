SELECT stock_id, trade_date, strength,
    rank() OVER (PARTITION BY trade_date ORDER BY strength DESC) AS place,
    percent_rank() OVER (PARTITION BY trade_date ORDER BY strength) AS strength_percentile
FROM (
    SELECT *, round(
        close_price / lag(close_price, 60) OVER (PARTITION BY stock_id ORDER BY bar_no), 9) AS strength
    FROM ${priced_bars}
)
WHERE bar_no > 60
