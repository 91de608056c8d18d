WITH daily AS (
    SELECT trade_date, count(*) AS stocks,
        count(*) FILTER (close_price > previous_close) AS advances,
        count(*) FILTER (close_price < previous_close) AS declines,
        count(*) FILTER (close_price = previous_close) AS unchanged,
        count(*) FILTER (bar_no >= 20 AND close_price - mean > 1e-9) AS above_ma20
    FROM (
        SELECT *, avg(close_price)
            OVER (PARTITION BY stock_id ORDER BY bar_no ROWS 19 PRECEDING) AS mean
        FROM ${priced_bars}
        WHERE stock_id IN ${listed_codes}
    )
    GROUP BY trade_date
)
SELECT * EXCLUDE (above_ma20),
    (sum(advances - declines) OVER (ORDER BY trade_date))::BIGINT AS ad_line, above_ma20
FROM daily
