WITH gaps AS (
    SELECT stock_id, trade_date, 'kd' AS indicator, slow_k - slow_d AS gap FROM ${stochastic_kd}
    UNION ALL SELECT stock_id, trade_date, 'macd', macd - macd_signal FROM ${macd}
    UNION ALL SELECT stock_id, trade_date, 'mtm', mtm - mtm_ma FROM ${momentum}
    UNION ALL SELECT stock_id, trade_date, 'rsi', rsi6 - rsi12 FROM ${rsi}
    UNION ALL SELECT stock_id, trade_date, 'ma', price_ma5 - price_ma20 FROM ${price_moving_averages}
)
SELECT stock_id, trade_date, indicator, if(gap > 1e-9, 'golden', 'death') AS crossing, close_price
FROM gaps JOIN ${first_bars} USING (stock_id, trade_date)
QUALIFY (gap > 1e-9) != (lag(gap) OVER (PARTITION BY stock_id, indicator ORDER BY trade_date) > 1e-9)
