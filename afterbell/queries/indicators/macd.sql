SELECT stock_id, trade_date, e[1] - e[2] AS macd, e[3] AS macd_signal,
    macd - macd_signal AS macd_hist, if(macd_hist < -1e-9, 0, 1) AS macd_color
FROM (SELECT *, ${macd_of_closes} AS e FROM ${closes_so_far})
