SELECT * EXCLUDE (market, quote_id, feed_date, received_at, raw_stock_id, bad), received_at,
    count(*) OVER (PARTITION BY stock_id, trade_date) AS deliveries
FROM ${converted_quotes}
WHERE len(bad) = 0 AND (market = 'TWSE' OR stock_id IN ${registered_codes})
QUALIFY row_number() OVER (
    PARTITION BY stock_id, trade_date ORDER BY received_at DESC, market DESC, quote_id DESC) = 1
