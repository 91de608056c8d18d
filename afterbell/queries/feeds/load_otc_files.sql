WITH records AS (FROM ${converted_records} WHERE market = 'OTC')
SELECT * EXCLUDE (market, file_id) FROM ${filed_bars}
