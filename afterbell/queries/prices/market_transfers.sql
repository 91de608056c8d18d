SELECT stock_id, trade_date, lag(trade_date) OVER stock AS previous_date,
    lag(market) OVER stock AS from_market, market AS to_market,
    if(market = 'TWSE', 1000, 0.001)::DOUBLE AS volume_factor
FROM (SELECT *, if(spread IS NULL, 'OTC', 'TWSE') AS market FROM ${first_bars})
WHERE spread IS NOT NULL OR direction IS NOT NULL
WINDOW stock AS (PARTITION BY stock_id ORDER BY trade_date)
QUALIFY from_market != to_market
