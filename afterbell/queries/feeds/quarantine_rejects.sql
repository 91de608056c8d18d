WITH raw_listed AS (FROM listed_quotes), raw_otc AS (FROM otc_quotes)
SELECT 'TWSE' AS market, raw.quote_id, raw.feed_date, raw.stock_id, 'bars' AS table_name,
    array_to_string(bad, ',') AS bad_fields,
    concat('Stock_ID:', raw.stock_id, ', the_dt:', raw.feed_date, ', Volume:', raw.volume,
        ',Amount:', raw.amount, ',Opening_Price:', raw.open_price, ',Highest_Price:', raw.high_price,
        ',Lowest_Price:', raw.low_price, ',Closing_Price:', raw.close_price, ',Spread:', raw.spread,
        ',Transactions:', raw.trade_count) AS message
FROM ${listed_conversion}
WHERE len(bad) > 0
UNION ALL
SELECT 'OTC', raw.quote_id, raw.feed_date, raw.stock_id, 'bars', array_to_string(bad, ','),
    concat('Stock_ID:', raw.stock_id, ', the_dt:', raw.roc_date, ', Volume:', raw.traded_shares,
        ',Amount:', raw.amount, ',Opening_Price:', raw.open_price, ',Highest_Price:', raw.high_price,
        ',Lowest_Price:', raw.low_price, ',Closing_Price:', raw.close_price,
        ',direction:', raw.price_change, ',Transactions:', raw.trade_count)
FROM ${otc_conversion}
WHERE len(bad) > 0
