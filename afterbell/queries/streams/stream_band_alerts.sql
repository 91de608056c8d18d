SELECT quote_id, quote.stock_id, quote.trade_date, if(close_price > bb_upper, 'up', 'down') AS side,
    close_price, if(close_price > bb_upper, bb_upper, bb_lower) AS band, bands.trade_date AS band_date
FROM ${normalize_listed_quotes} AS quote
ASOF JOIN ${bollinger_bands} AS bands
    ON quote.stock_id = bands.stock_id AND quote.trade_date > bands.trade_date
WHERE close_price > 0 AND (close_price - bb_upper > 1e-6 OR bb_lower - close_price > 1e-6)
