WITH screened AS (
    SELECT stock_id, close_price, amount, ${bullish_signals} AS bullish
    FROM ${daily_indicators} JOIN ${first_bars} USING (stock_id, trade_date)
)
SELECT stock_id, close_price, amount, len(bullish)::INT AS score,
    coalesce(array_to_string(bullish, ','), '') AS signals,
    row_number() OVER (ORDER BY len(bullish) DESC, amount DESC, stock_id) AS place
FROM screened
