SELECT stock_id, trade_date, biases[1] AS bias20, biases[2] AS bias60, biases[3] AS bias240
FROM (
    SELECT *, list_transform(
        [
            avg(close_price) OVER (stock ROWS 19 PRECEDING),
            avg(close_price) OVER (stock ROWS 59 PRECEDING),
            avg(close_price) OVER (stock ROWS 239 PRECEDING)
        ],
        lambda mean: round_even((close_price - mean) / nullif(mean, 0) * 100 * 100, 0) / 100) AS biases
    FROM ${first_bars}
    WINDOW stock AS (PARTITION BY stock_id ORDER BY trade_date)
)
