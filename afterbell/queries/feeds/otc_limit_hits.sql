WITH dated_rows AS (
    SELECT bar.stock_id, bar.trade_date, bar.close_price,
        list_transform([next_limit_up, next_limit_down], lambda cell: ${cell_number}) AS limits
    FROM ${normalize_otc_quotes} AS bar JOIN otc_quotes USING (quote_id)
    QUALIFY quote_id = max(quote_id) OVER (PARTITION BY bar.stock_id, bar.trade_date)
),
paired AS (
    SELECT quote.stock_id, quote.trade_date, quote.close_price, earlier.limits,
        CASE WHEN earlier.limits[1] > 0 AND quote.close_price >= earlier.limits[1] THEN 'up'
            WHEN earlier.limits[2] > 0 AND quote.close_price <= earlier.limits[2] THEN 'down'
        END AS side
    FROM dated_rows AS quote
    ASOF JOIN ${trading_days} ON quote.trade_date > day
    JOIN dated_rows AS earlier ON earlier.stock_id = quote.stock_id AND earlier.trade_date = day
)
SELECT stock_id, trade_date, side, close_price, limits[if(side = 'up', 1, 2)] AS limit_price
FROM paired
WHERE close_price > 0 AND side IS NOT NULL
