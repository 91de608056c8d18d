SELECT *
FROM (SELECT stock_id, trade_date, close_price FROM ${first_bars})
JOIN ${stochastic_kd} USING (stock_id, trade_date)
JOIN ${macd} USING (stock_id, trade_date)
JOIN ${bollinger_bands} USING (stock_id, trade_date)
