WITH bars AS ${first_bars},
runs AS (SELECT stock_id, trade_date, max(computed_at) AS computed_at FROM indicator_keys GROUP BY ALL),
targets AS (
    SELECT stock_id, trade_date, if(computed_at IS NULL, 'missing', 'stale') AS reason
    FROM bars AS bar LEFT JOIN runs USING (stock_id, trade_date)
    WHERE trade_date >= (SELECT min(trade_date) FROM indicator_keys)
        AND (computed_at IS NULL OR EXISTS (
            FROM bars AS late
            WHERE late.stock_id = bar.stock_id AND late.loaded_at > computed_at
                AND late.trade_date BETWEEN bar.trade_date - 420 AND bar.trade_date
        ))
)
SELECT * FROM ${indicator_rows} JOIN targets USING (stock_id, trade_date)
