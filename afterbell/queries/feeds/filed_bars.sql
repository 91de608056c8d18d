-- The winning bars among records, which the including statement selects from converted_records.
SELECT * EXCLUDE (market, file_id, record_no, feed_date, rejected), market, file_id
FROM records
WHERE NOT rejected AND (market = 'TWSE' OR stock_id IN ${registered_codes})
QUALIFY row_number() OVER (
    PARTITION BY stock_id, trade_date ORDER BY market DESC, file_id, record_no) = 1
