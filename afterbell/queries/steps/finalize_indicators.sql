SELECT stock_id, trade_date, coalesce(COLUMNS(* EXCLUDE (stock_id, trade_date)), 0),
    0 AS fi_balance, 0 AS fi_hold, 0 AS it_balance, 0 AS it_hold, 0 AS dealer_balance,
    0 AS dealer_hold
FROM (
    FROM ${price_moving_averages}
    JOIN ${price_bias} USING (stock_id, trade_date)
    JOIN ${momentum} USING (stock_id, trade_date)
    JOIN ${volume_moving_averages} USING (stock_id, trade_date)
    JOIN ${stochastic_kd} USING (stock_id, trade_date)
    JOIN ${macd} USING (stock_id, trade_date)
    JOIN ${rsi} USING (stock_id, trade_date)
    JOIN ${bollinger_bands} USING (stock_id, trade_date)
)
