WITH bars AS ${numbered_bars},
events AS (
    SELECT event.*, bar_no, unnest([5, 20, 60]) AS horizon
    FROM ${signal_crossovers} AS event JOIN bars USING (stock_id, trade_date)
),
outcomes AS (
    SELECT indicator, crossing, horizon, later.close_price / events.close_price - 1 AS outcome
    FROM events
    JOIN bars AS later ON later.stock_id = events.stock_id AND later.bar_no = events.bar_no + horizon
    WHERE later.close_price > 0 AND events.close_price > 0
)
SELECT indicator, crossing, horizon, count(*) AS outcomes, avg(outcome) AS mean_return,
    median(outcome) AS median_return, avg((outcome > 0)::INT) AS win_rate
FROM outcomes
GROUP BY indicator, crossing, horizon
