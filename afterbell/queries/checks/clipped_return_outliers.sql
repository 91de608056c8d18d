WITH RECURSIVE passes AS (
    SELECT stock_id, trade_date, daily_return, 0 AS round_no, false AS removed, true AS unsettled
    FROM ${priced_bars}
    WHERE daily_return IS NOT NULL
    UNION ALL
    SELECT *, bool_or(outside) OVER (PARTITION BY stock_id)
    FROM (
        SELECT stock_id, trade_date, daily_return, round_no + 1,
            abs(daily_return - avg(daily_return) OVER stock)
                - 3 * stddev_pop(daily_return) OVER stock > 1e-12 AS outside
        FROM passes
        WHERE unsettled AND NOT removed
        WINDOW stock AS (PARTITION BY stock_id)
    )
)
SELECT stock_id, trade_date, daily_return, round_no FROM passes WHERE removed
