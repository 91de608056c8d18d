SELECT stock_id, trade_date, lines[1] AS rsi6, lines[2] AS rsi12,
    if(rsi6 - rsi12 > 1e-9, 1, 0) AS rsi_signal
FROM (SELECT *, ${rsi_of_closes} AS lines FROM ${closes_so_far})
