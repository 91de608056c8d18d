WITH periods AS (
    SELECT day AS rebalance_date, lag(day) OVER (ORDER BY day) AS previous_date,
        lead(day) OVER (ORDER BY day) AS end_date
    FROM (SELECT max(trade_date) AS day FROM price_bars GROUP BY date_trunc('week', trade_date))
),
bars AS ${first_bars},
targets AS (FROM bars WHERE close_price > 0 AND trade_date IN (SELECT rebalance_date FROM periods)),
candidates AS (
    SELECT stock_id, trade_date AS day, len(${bullish_signals}) >= 4 AS held
    FROM ${indicator_rows} JOIN bars USING (stock_id, trade_date)
),
growths AS (
    SELECT day, held, coalesce(product(1 + daily_return), 1) AS growth
    FROM candidates
    JOIN periods ON day = rebalance_date
    LEFT JOIN ${priced_bars} AS bar ON bar.stock_id = candidates.stock_id
        AND trade_date > day AND trade_date <= end_date AND abs(daily_return) <= 0.25
    GROUP BY candidates.stock_id, day, held
),
portfolios AS (SELECT day, list(stock_id) AS codes FROM candidates WHERE held GROUP BY day),
results AS (
    SELECT rebalance_date, end_date,
        coalesce((SELECT codes FROM portfolios WHERE day = rebalance_date), []) AS now,
        coalesce((SELECT codes FROM portfolios WHERE day = previous_date), []) AS before,
        (SELECT coalesce(avg(growth) - 1, 0) FROM growths WHERE day = rebalance_date AND held)
            AS period_return,
        (SELECT coalesce(avg(growth) - 1, 0) FROM growths WHERE day = rebalance_date)
            AS benchmark_return
    FROM periods
    WHERE end_date IS NOT NULL
)
SELECT rebalance_date, end_date, len(now) AS holdings,
    len(list_filter(now, lambda code: NOT list_contains(before, code))) AS bought,
    len(list_filter(before, lambda code: NOT list_contains(now, code))) AS sold,
    period_return, benchmark_return,
    100 * product(1 + period_return) OVER (ORDER BY rebalance_date) AS equity,
    100 * product(1 + benchmark_return) OVER (ORDER BY rebalance_date) AS benchmark_equity
FROM results
