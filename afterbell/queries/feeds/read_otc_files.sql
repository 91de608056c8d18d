SELECT file_id, record_no::INT AS record_no, feed_date, o ->> 'Date' AS roc_date,
    o ->> 'SecuritiesCompanyCode' AS stock_id, o ->> 'Close' AS close_price,
    o ->> 'Change' AS price_change, o ->> 'Open' AS open_price, o ->> 'High' AS high_price,
    o ->> 'Low' AS low_price, o ->> 'TradingShares' AS traded_shares,
    o ->> 'TransactionAmount' AS amount, o ->> 'TransactionNumber' AS trade_count
FROM (
    SELECT file_id, feed_date, unnest(objects) AS o, generate_subscripts(objects, 1) AS record_no
    FROM ${json_arrays}
    WHERE width = 16
)
