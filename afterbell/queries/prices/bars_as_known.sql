WITH latest AS ${correct_bars},
base_bars AS (
    SELECT * FROM price_bars
    WHERE loaded_at <= TIMESTAMP '2024-06-28 18:00:00'
    QUALIFY row_number() OVER (PARTITION BY stock_id, trade_date ORDER BY bar_id) = 1
),
overrides AS (FROM bar_corrections WHERE issued_at <= TIMESTAMP '2024-06-28 18:00:00')
SELECT stock_id, trade_date, k.volume, k.amount, k.open_price, k.high_price, k.low_price,
    k.close_price, k.trade_count,
    [k.volume, k.amount, k.open_price, k.high_price, k.low_price, k.close_price, k.trade_count]
    != [l.volume, l.amount, l.open_price, l.high_price, l.low_price, l.close_price, l.trade_count]
        AS restated
FROM ${overridden_bars} AS k
JOIN latest AS l USING (stock_id, trade_date)
