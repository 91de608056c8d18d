WITH bars AS ${correct_bars},
targets AS (
    FROM bars AS bar
    WHERE EXISTS (
        FROM bars
        WHERE corrected AND stock_id = bar.stock_id
            AND trade_date BETWEEN bar.trade_date - 420 AND bar.trade_date
    )
)
SELECT * FROM ${indicator_rows}
