WITH usual AS (
    SELECT *, lag(vol_ma20) OVER (PARTITION BY stock_id ORDER BY trade_date) AS usual_volume
    FROM ${volume_moving_averages}
)
SELECT stock_id, trade_date, if(close_price > bb_upper, 'up', 'down') AS side, close_price,
    if(close_price > bb_upper, bb_upper, bb_lower) AS band, volume / usual_volume AS volume_ratio
FROM ${first_bars}
JOIN ${bollinger_bands} USING (stock_id, trade_date)
JOIN usual USING (stock_id, trade_date)
WHERE close_price > 0 AND usual_volume > 1e-6 AND volume / usual_volume - 2 > 1e-9
    AND (close_price - bb_upper > 1e-6 OR bb_lower - close_price > 1e-6)
