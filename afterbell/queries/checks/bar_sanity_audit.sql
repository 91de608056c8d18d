SELECT bar_id, stock_id, trade_date, problem
FROM (
    SELECT bar_id, stock_id, trade_date,
        least(open_price, high_price, low_price, close_price, volume, amount, trade_count) < 0
            AS negative_value,
        high_price < low_price AS high_below_low,
        open_price < low_price OR open_price > high_price AS open_outside_range,
        close_price < low_price OR close_price > high_price AS close_outside_range,
        volume > 0 AND 0 IN (open_price, high_price, low_price, close_price) AS volume_without_price,
        (volume = 0) != (amount = 0) AS volume_amount_mismatch
    FROM price_bars
) UNPIVOT (found FOR problem IN (
    negative_value, high_below_low, open_outside_range, close_outside_range, volume_without_price,
    volume_amount_mismatch
))
WHERE found
