SELECT bar.stock_id, bar.trade_date, earlier.close_price AS previous_close,
    if(bar.close_price > 0, 100 * (bar.high_price - bar.low_price) / earlier.close_price, NULL)
        AS amplitude,
    if(bar.close_price > 0, 100 * (bar.close_price - earlier.close_price) / earlier.close_price, NULL)
        AS extent
FROM ${first_bars} AS bar
ASOF LEFT JOIN ${priced_bars} AS earlier
    ON bar.stock_id = earlier.stock_id AND bar.trade_date > earlier.trade_date
