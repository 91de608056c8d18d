WITH bars AS ${priced_bars}
SELECT stock_id, kind AS bar_period, period_start,
    first(open_price ORDER BY trade_date) AS open_price, max(high_price) AS high_price,
    min(low_price) AS low_price, last(close_price ORDER BY trade_date) AS close_price,
    sum(volume) AS volume, sum(amount) AS amount, sum(trade_count) AS trade_count,
    count(*)::INT AS bars
FROM (
    SELECT *, 'Weekly' AS kind, date_trunc('week', trade_date)::DATE AS period_start FROM bars
    UNION ALL
    SELECT *, 'Monthly', date_trunc('month', trade_date)::DATE FROM bars
)
GROUP BY stock_id, kind, period_start
