SELECT stock_id, trade_date, e[1] - e[2] AS macd, e[3] AS macd_signal,
    macd - macd_signal AS macd_hist, lines[1] AS rsi6, lines[2] AS rsi12
FROM (
    SELECT *, ${macd_of_closes} AS e, ${rsi_of_closes} AS lines
    FROM ${closes_so_far}
    WHERE trade_date > DATE '2024-11-29'
)
