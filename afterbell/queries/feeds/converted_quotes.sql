WITH raw_listed AS (FROM listed_quotes), raw_otc AS (FROM otc_quotes)
SELECT 'TWSE' AS market, raw.quote_id, raw.feed_date, raw.received_at, raw.stock_id AS raw_stock_id,
    * EXCLUDE (raw)
FROM ${listed_conversion}
UNION ALL
SELECT 'OTC', raw.quote_id, raw.feed_date, raw.received_at, raw.stock_id, * EXCLUDE (raw)
FROM ${otc_conversion}
