-- The including statement defines base_bars and overrides.
SELECT
    bar.* REPLACE (
        coalesce(fix.volume, bar.volume) AS volume,
        coalesce(fix.amount, bar.amount) AS amount,
        coalesce(fix.open_price, bar.open_price) AS open_price,
        coalesce(fix.high_price, bar.high_price) AS high_price,
        coalesce(fix.low_price, bar.low_price) AS low_price,
        coalesce(fix.close_price, bar.close_price) AS close_price,
        coalesce(fix.trade_count, bar.trade_count) AS trade_count
    ),
    coalesce(
        fix.volume != bar.volume OR fix.amount != bar.amount OR fix.open_price != bar.open_price
        OR fix.high_price != bar.high_price OR fix.low_price != bar.low_price
        OR fix.close_price != bar.close_price OR fix.trade_count != bar.trade_count,
        false
    ) AS corrected
FROM base_bars AS bar
LEFT JOIN (
    -- arg_max passes over null values.
    SELECT stock_id, trade_date, arg_max(COLUMNS('volume|amount|_price|trade_count'), correction_id)
    FROM overrides
    GROUP BY stock_id, trade_date
) AS fix USING (stock_id, trade_date)
